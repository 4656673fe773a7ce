"""Texts of the documents table without Spark."""

from __future__ import annotations

import pyarrow.parquet as pq


def documents(folder: str) -> list[str]:
    return [t or "" for t in pq.read_table(f"{folder}/documents.parquet")["text"].to_pylist()]
