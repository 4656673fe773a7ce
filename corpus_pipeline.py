"""Clean a corpus of documents for training and turn it into token ids.

Each stage takes all documents its predecessor kept, as a table, and returns a
DataFrame; ``run`` writes every result as Parquet and reads it back for the
next stage, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import decontamination, language, pieces, secret_scan, simhash
from keelson.session import run_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no learnt language; see ``language.keep_identified``."""
    return language.keep_identified(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one_per_group(docs)


def drop_test_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a test set."""
    return decontamination.without_overlaps(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, access keys and long hexadecimal values in the texts."""
    return secret_scan.redact(docs, run_dir(spark, "secret-ledger"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document."""
    return pieces.encode_documents(docs, pieces.read_model())


STAGES = [
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_test_passages),
    ("secret scans", mask_secrets),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under ``sf_dir``; returns doc_id and ids of those kept."""
    folder = run_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
