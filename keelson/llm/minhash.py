"""MinHash fingerprints of documents, their likeness, and pairs of similar documents.

A fingerprint keeps, for each of HASHES universal hash permutations, the least
value over the text's word shingles. The share of equal places in two
fingerprints estimates the Jaccard similarity of the shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

HASHES = 64
BAND_ROWS = 4
SHINGLE_WORDS = 5
SIMILARITY = 0.8
BLOCK = 2048
ROWS_OUT = 1000
TABLE_WORDS = 500_000
LONGEST_KEPT = 64

FINGERPRINTS = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_chars", pa.int64()),
        ("edited_sha256", pa.string()),
        ("fingerprint", pa.string()),
        ("edited_fingerprint", pa.string()),
        ("near_edited", pa.float64()),
        ("near_next", pa.float64()),
    ]
)

_draws = np.random.default_rng(1)
_FACTORS = _draws.integers(0, 1 << 32, (HASHES, 1), np.uint32) | np.uint32(1)
_OFFSETS = _draws.integers(0, 1 << 32, (HASHES, 1), np.uint32)
_PLACES = _draws.integers(0, 1 << 63, SHINGLE_WORDS, np.uint64) | np.uint64(1)


class WordHashes(dict):
    """Hashes of lower-cased words, filled on first use; emptied when full."""

    def __missing__(self, word: str) -> int:
        value = xxhash.xxh64_intdigest(word.lower())
        if len(word) <= LONGEST_KEPT:
            if len(self) >= TABLE_WORDS:
                self.clear()
            self[word] = value
        return value

    def of(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def shingles(words: np.ndarray) -> np.ndarray:
    """32-bit hashes of all runs of SHINGLE_WORDS word hashes; of the whole if it is shorter."""
    if not len(words):
        return np.zeros(0, np.uint32)
    size = min(SHINGLE_WORDS, len(words))
    count = len(words) - size + 1
    mixed = np.full(count, size, np.uint64)
    for place in range(size):
        mixed += words[place : place + count] * _PLACES[place]
    mixed ^= mixed >> np.uint64(29)
    return (mixed * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)).astype(np.uint32)


def signature(hashes: np.ndarray) -> np.ndarray:
    """Least value of each permutation over some shingle hashes; the greatest number for none."""
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(hashes), BLOCK):
        values = hashes[None, at : at + BLOCK] * _FACTORS + _OFFSETS
        np.minimum(least, values.min(axis=1), out=least)
    return least


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    return float(np.mean(a == b))


def edited_text(text: str, following: str) -> str:
    """``text`` with its last third replaced by as many first characters of ``following``."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


def beside_next(docs: DataFrame, partitions: int) -> DataFrame:
    """``docs`` (doc_id, text) dealt so that each task meets every row's successor by descending doc_id.

    Rows go to ranges of doc_id; the greatest row of a range is also sent to
    the range above, as its guest, where it follows the last row. The greatest
    of all is the guest of the lowest range, which closes the circle. Each
    partition is sorted by bucket, guests last. Only one doc_id per range passes
    through the driver. A null doc_id counts as the least.
    """
    place = F.coalesce(F.col("doc_id"), F.lit(-(1 << 63)))
    cuts = [i / (4 * partitions) for i in range(1, 4 * partitions)]
    found = docs.select(place.alias("p")).agg(F.percentile_approx("p", cuts, 100 * len(cuts)), F.max("p")).first()
    ends = np.unique(np.array([*(found[0] or []), *([found[1]] if found[1] is not None else [])], np.int64))

    @F.pandas_udf("array<int>")
    def buckets(places: pd.Series) -> pd.Series:
        values = places.to_numpy(np.int64)
        own = np.searchsorted(ends, values)
        last = ends[own] == values
        return pd.Series([[k, (k + 1) % len(ends)] if end else [k] for k, end in zip(own.tolist(), last)])

    return (
        docs.select("doc_id", "text", place.alias("place"))
        .select("*", F.posexplode(buckets("place")).alias("guest", "bucket"))
        .repartition(partitions, "bucket")
        .sortWithinPartitions("bucket", "guest", F.desc("place"), F.xxhash64("text"))
    )


def _compared(row: dict, following: str, next_print: np.ndarray, sign) -> dict:
    edited = edited_text(row["text"], following)
    changed = sign(edited)
    return {
        "doc_id": row["doc_id"],
        "n_chars": len(row["text"]),
        "edited_sha256": hashlib.sha256(edited.encode("utf-8")).hexdigest(),
        "fingerprint": row["own"].astype(">u4").tobytes().hex(),
        "edited_fingerprint": changed.astype(">u4").tobytes().hex(),
        "near_edited": likeness(row["own"], changed),
        "near_next": likeness(row["own"], next_print),
    }


def fingerprints(docs: DataFrame, partitions: int | None = None) -> DataFrame:
    """Fingerprint of every row of ``docs`` (doc_id, text), of an edited copy, and their likeness.

    In the copy the last third of the text is replaced by the start of the next
    document by descending doc_id; the first follows the last. near_edited and
    near_next compare the fingerprint with the copy's and the next document's.
    A null text counts as empty; all texts without a word have the same
    fingerprint. Rows that share a doc_id follow each other by a hash of the text.
    """
    partitions = partitions or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, rows, held = WordHashes(), [], None
        sign = lambda text: signature(shingles(table.of(text.split())))
        for batch in batches:
            columns = [batch.column(name) for name in ("doc_id", "text", "guest", "bucket")]
            for doc_id, text, guest, bucket in zip(*columns):
                text, bucket = text.as_py() or "", bucket.as_py()
                if guest.as_py() and (held is None or held["bucket"] != bucket):
                    continue
                own = sign(text)
                if held and held["bucket"] == bucket:
                    rows.append(_compared(held, text, own, sign))
                held = None if guest.as_py() else {"doc_id": doc_id.as_py(), "text": text, "own": own, "bucket": bucket}
                if len(rows) == ROWS_OUT:
                    yield pa.RecordBatch.from_pylist(rows, FINGERPRINTS)
                    rows = []
        if rows:
            yield pa.RecordBatch.from_pylist(rows, FINGERPRINTS)

    typed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return beside_next(typed, partitions).mapInArrow(
        run,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string,"
        " edited_fingerprint string, near_edited double, near_next double",
    )


@F.pandas_udf(T.ArrayType(T.LongType()))
def _bands(text: pd.Series) -> pd.Series:
    table = WordHashes()
    found = [signature(shingles(table.of((t or "").split()))).reshape(-1, BAND_ROWS) for t in text]
    return pd.Series([[xxhash.xxh64_intdigest(b.tobytes(), n) >> 1 for n, b in enumerate(s)] for s in found])


@F.pandas_udf(T.DoubleType())
def _jaccard(a: pd.Series, b: pd.Series) -> pd.Series:
    table = WordHashes()
    sets = lambda t: set(shingles(table.of((t or "").split())).tolist())
    both = [(sets(x), sets(y)) for x, y in zip(a, b)]
    return pd.Series([len(x & y) / len(x | y) if x | y else 1.0 for x, y in both])


def similar_texts(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Pairs (a, b, similarity) of different texts of ``docs`` (doc_id, text), a < b.

    Equal texts are folded into their least doc_id first. Texts that share a band
    of their signatures are compared by the Jaccard similarity of their whole
    shingle sets. Null and empty texts count as one text.
    """
    texts = docs.groupBy(F.coalesce("text", F.lit("")).alias("text")).agg(F.min("doc_id").alias("doc_id"))
    bands = texts.select("doc_id", F.explode(_bands("text")).alias("band"))
    left, right = bands.toDF("a", "band"), bands.toDF("b", "band")
    pairs = left.join(right, "band").where("a < b").select("a", "b").distinct()
    first = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return (
        pairs.join(first, "a")
        .join(second, "b")
        .select("a", "b", _jaccard("text_a", "text_b").alias("similarity"))
        .where(F.col("similarity") >= similarity)
    )


def run_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents under ``root``."""
    return fingerprints(spark.read.parquet(f"{root}/documents.parquet"))
