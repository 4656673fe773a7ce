"""Tests of the text operators need a shared folder for checkpoints and tables."""

from __future__ import annotations

import pytest

ODD_TEXTS = [
    (1, "one two three four five six seven eight nine ten"),
    (2, ""),
    (3, None),
    (None, "no id here but words enough to read"),
    (4, "été \U0001f600 naïve line\ttab  double"),
    (4, "été \U0001f600 naïve line\ttab  double"),
    (5, "word " * 30_000),
    (6, "one two three four five six seven eight nine ten"),
]


@pytest.fixture(scope="session", autouse=True)
def shared_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("shared"))
    spark.sparkContext.setCheckpointDir(folder)
    return folder


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, empty and very long texts, repeated rows, and further columns named like internal ones."""
    rows = [(i, t, "en", "src", len(t or ""), i, "x") for i, t in ODD_TEXTS]
    columns = "doc_id long, text string, lang string, source string, n_chars long, words long, component string"
    return spark.createDataFrame(rows, columns)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
