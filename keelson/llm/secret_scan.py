"""Secret scanning of every version of a file through a ledger of scanned contents.

Contents are addressed by their SHA-256. The ledger holds the findings of each
(content, rule version) pair scanned so far; a scan reads only pairs it lacks,
each once however many paths or versions share the content, and the findings
are joined back to all of them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.joining import unused
from keelson.session import run_dir

KINDS = ("assign", "access", "hex")
ASSIGNED = re.compile(
    r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
KEYWORDS = ("passw", "secret", "token", "api")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_RUN = re.compile(r"[0-9a-f]{24,}")
SHORTEST_VALUE = 6
SHORTEST_ACCESS_KEY = 20

#: Up to so many secrets (some 50 MB) are sent to every executor to be cut out; more are joined by a shuffle.
BROADCAST_SPANS = 300_000

#: Changes whenever a rule does, so every content is scanned again by new rules.
RULE_VERSION = hashlib.sha256(
    repr(
        (ASSIGNED.pattern, SHORTEST_VALUE, ACCESS_KEY.pattern, SHORTEST_ACCESS_KEY, HEX_RUN.pattern)
    ).encode()
).hexdigest()[:16]

SPANS = "array<struct<kind:string,start:int,end:int>>"
LEDGER = f"blob string, rule_version string, spans {SPANS}"


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret, by start, then in the order of KINDS."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in KEYWORDS):
        found += [
            (m.start(), 0, m.end())
            for m in ASSIGNED.finditer(text)
            if m.end(1) - m.start(1) >= SHORTEST_VALUE
        ]
    if "AKIA" in text:
        found += [
            (m.start(), 1, m.end())
            for m in ACCESS_KEY.finditer(text)
            if m.end() - m.start() >= SHORTEST_ACCESS_KEY
        ]
    found += [(m.start(), 2, m.end()) for m in HEX_RUN.finditer(text)]
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame(
            {
                "blob": batch["blob"],
                "rule_version": RULE_VERSION,
                "spans": [
                    [{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t)]
                    for t in batch["content"]
                ],
            }
        )


def blob_id(content: Column) -> Column:
    """Address of a content; null counts as empty."""
    return F.sha2(F.coalesce(content, F.lit("")), 256)


def update_ledger(contents: DataFrame, ledger: str) -> DataFrame:
    """Scan what the ledger lacks and return its rows (blob, spans) for the current rules.

    ``contents`` has one column of texts, repeats and nulls allowed. The ledger
    is a Parquet folder; it is created when missing, rows are only added, and a
    run that fails adds none, so the next one scans the same contents again.
    """
    spark = contents.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger)
    current = F.col("rule_version") == RULE_VERSION
    seen = spark.read.schema(LEDGER).parquet(ledger).where(current).select("blob")
    content = F.coalesce(F.col(contents.columns[0]), F.lit(""))
    unseen = (
        contents.select(blob_id(content).alias("blob"), content.alias("content"))
        .join(seen, "blob", "left_anti")
        .dropDuplicates(["blob"])
    )
    unseen.mapInPandas(_scan, LEDGER).write.mode("append").parquet(ledger)
    # Two scans at once can both store a content. The key is rebuilt after that, so that a join gets a shuffle
    # of its own, whose partitions Spark can split where one content has very many copies.
    found = spark.read.schema(LEDGER).parquet(ledger).where(current).dropDuplicates(["blob"])
    return found.select(F.concat("blob", F.lit("")).alias("blob"), "spans")


def scan_documents(docs: DataFrame, ledger: str) -> DataFrame:
    """doc_id and spans of every row of ``docs``, scanning only contents new to the ledger.

    Offsets count code points, ends exclusive. A null or empty text has no span;
    repeated rows stay repeated.
    """
    findings = update_ledger(docs.select("text"), ledger)
    addressed = docs.select("doc_id", blob_id(F.col("text")).alias("blob"))
    return addressed.join(findings, "blob").select("doc_id", "spans")


def redact(docs: DataFrame, ledger: str, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in column text replaced by ``mark``, all else unchanged.

    Overlapping spans are replaced together. Rows without a secret, null texts
    included, pass through.
    """
    blob, spans, done = (unused(docs, name) for name in ("_blob", "_spans", "_done"))
    findings = update_ledger(docs.select("text"), ledger).where(F.size("spans") > 0).toDF(blob, spans)
    if (findings.agg(F.sum(F.size(spans))).first()[0] or 0) <= BROADCAST_SPANS:
        findings = F.broadcast(findings)

    def cut(so_far: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), so_far["at"] + 1, span["start"] - so_far["at"])
        later = span["start"] >= so_far["at"]
        return F.struct(
            F.when(later, F.concat(so_far["kept"], gap, F.lit(mark))).otherwise(so_far["kept"]).alias("kept"),
            F.greatest(so_far["at"], span["end"]).alias("at"),
        )

    begin = F.struct(F.lit("").alias("kept"), F.lit(0).alias("at"))
    rest = F.substring(F.col("text"), F.col(done)["at"] + 1, F.length("text"))
    text = F.when(F.col(spans).isNull(), F.col("text")).otherwise(F.concat(F.col(done)["kept"], rest))
    return (
        docs.join(findings, blob_id(docs["text"]) == F.col(blob), "left")
        .withColumn(done, F.aggregate(spans, begin, cut))
        .withColumn("text", text)
        .select(*docs.columns)
    )


def _joined(spans: Column) -> Column:
    each = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    return F.concat_ws(",", each)


def span_report(scanned: DataFrame) -> DataFrame:
    """Counts per kind, the digest of the joined spans and the spans as text."""
    counts = [
        F.size(F.filter(F.col("spans.kind"), lambda k: k == kind)).cast("long").alias(f"n_{kind}")
        for kind in KINDS
    ]
    text = _joined(F.col("spans"))
    return scanned.select("doc_id", *counts, F.sha2(text, 256).alias("base_sha256"), text.alias("spans"))


def run_secret_scan(spark: SparkSession, root: str, ledger: str | None = None) -> DataFrame:
    """Secrets of all documents under ``root``; pass ``ledger`` to scan only what is new to it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return span_report(scan_documents(docs, ledger or run_dir(spark, "secret-ledger")))
