"""Find passages of test sets inside training documents with spaced seeds.

A spaced seed is a window of words of which a fixed mask reads only some. Two
windows that differ in a word the mask skips still have the same seed hash, so
passages are found although single words were replaced. Around every hit the
aligned words of both texts are then compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.joining import key_list

#: Word places each mask reads, within a window of WINDOW words. Whichever words an overlap of 9
#: or more words may differ in, one of these masks reads none of them in one of its windows.
MASKS = ((0, 1, 3, 6, 7), (0, 3, 4, 5, 7), (0, 1, 2, 4, 6))
WINDOW = 8
#: Least number of neighbouring words an overlap has, and the least share of them that agree.
OVERLAP_WORDS = 13
SIMILARITY = 0.8
#: Passages of fewer words are looked for as whole lines or texts, word by word the same.
SHORT_WORDS = 9
#: Up to so many test seeds are sent to every executor (some 100 MB); more are joined by a shuffle.
BROADCAST_SEEDS = 2_000_000

WORD_BREAK = r"[^\p{L}\p{M}\p{N}]+"


def words_of(text: Column) -> Column:
    """Lower-case runs of letters, marks and digits; an empty array for null."""
    return F.array_remove(F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), WORD_BREAK), "")


def _seeds(rows: DataFrame) -> DataFrame:
    """``rows`` (with array column words) per window and mask, as columns at and seed."""
    starts = F.sequence(F.lit(0), F.size("words") - WINDOW)
    windows = rows.where(F.size("words") >= WINDOW).select("*", F.explode(starts).alias("at"))
    seeds = [
        F.xxhash64(F.lit(n), *[F.get("words", F.col("at") + place) for place in mask])
        for n, mask in enumerate(MASKS)
    ]
    return windows.select("*", F.explode(F.array(*seeds)).alias("seed"))


def _surroundings(items: DataFrame) -> DataFrame:
    """Rows (item_id, seed, place, lead, size, wanted): each window of a passage with the words around it.

    place identifies the words around the window and lead is where it begins
    among them, so windows that passages share are compared with documents once.
    """
    margin = OVERLAP_WORDS - WINDOW
    lead = F.least(F.lit(margin), F.col("at"))
    size = F.least(F.lit(OVERLAP_WORDS), F.size("words"))
    wanted = F.slice("words", F.col("at") - lead + 1, lead + WINDOW + margin)
    found = _seeds(items).select("item_id", "seed", lead.alias("lead"), size.alias("size"), wanted.alias("wanted"))
    return found.withColumn("place", F.xxhash64("wanted", "lead", "size"))


def _short_overlaps(docs: DataFrame, short: DataFrame) -> DataFrame:
    """Short passages that are a whole line or text, in the form of ``overlaps``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    parts = F.array_union(F.split(text, r"[\r\n]+"), F.array(text))
    lines = docs.select("doc_id", F.xxhash64(F.col("text").cast("string")).alias("text_id"), F.explode(parts).alias("line"))
    same = lines.select("doc_id", "text_id", words_of(F.col("line")).alias("words")).where(F.size("words") < SHORT_WORDS)
    found = same.join(short, "words").groupBy("doc_id", "text_id", "item_id")
    return found.agg(F.lit(1.0).alias("similarity"), F.count("*").alias("hits"))


def _most_equal(a: Column, b: Column, size: Column) -> Column:
    """Most places that agree among any ``size`` neighbouring ones of two short aligned arrays."""
    equal = F.zip_with(a, b, lambda x, y: F.when(x == y, 1).otherwise(0))
    total = lambda part: F.aggregate(part, F.lit(0), lambda done, one: done + one)
    starts = F.sequence(F.lit(1), F.size(a) - size + 1)
    return F.array_max(F.transform(starts, lambda start: total(F.slice(equal, start, size))))


def overlaps(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Rows (doc_id, text_id, item_id, similarity, hits) for each test passage found in a document.

    ``docs`` has columns doc_id and text, ``benchmark`` item_id and text; others
    are ignored. A document overlaps a passage if OVERLAP_WORDS neighbouring
    words (all words of a shorter passage) agree in at least ``similarity`` of
    their places. Words are compared in lower case without punctuation. The
    result has the largest share found and the number of windows that reached
    the limit. A passage of fewer than SHORT_WORDS words is found only where it
    is a whole line or text. text_id is the XXH64 of the document's text; with
    it, rows that share a doc_id or have none stay apart. Empty and null texts
    and passages have no overlap. Repeated rows give one result.
    """
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).distinct()
    short = items.where(F.size("words").between(1, SHORT_WORDS - 1))
    around = _surroundings(items.where(F.size("words") >= SHORT_WORDS))
    places = around.select("place", "wanted").distinct()
    known = around.select("seed", "place", "lead", "size", F.size("wanted").alias("width")).distinct()
    if known.count() <= BROADCAST_SEEDS:
        known = F.broadcast(known)
    texts = docs.select(
        "doc_id", F.xxhash64(F.col("text").cast("string")).alias("text_id"), words_of(F.col("text")).alias("words")
    )
    before = F.least("lead", "at")
    after = F.least(F.col("width") - F.col("lead"), F.size("words") - F.col("at"))
    hits = (
        _seeds(texts)
        .join(known, "seed")
        .select(
            "doc_id",
            "text_id",
            "place",
            "size",
            (F.col("lead") - before).alias("skipped"),
            F.slice("words", F.col("at") - before + 1, before + after).alias("found"),
        )
        .where(F.size("found") >= F.col("size"))
    )
    aligned = F.slice("wanted", F.col("skipped") + 1, F.size("found"))
    share = _most_equal(F.col("found"), aligned, F.col("size")) / F.col("size")
    similar = (
        hits.join(places, "place")
        .select("doc_id", "text_id", "place", share.alias("share"))
        .where(F.col("share") >= similarity)
        .groupBy("doc_id", "text_id", "place")
        .agg(F.max("share").alias("share"), F.count("*").alias("windows"))
    )
    found = (
        similar.join(around.select("item_id", "place").distinct(), "place")
        .groupBy("doc_id", "text_id", "item_id")
        .agg(F.max("share").alias("similarity"), F.sum("windows").alias("hits"))
    )
    return found if short.isEmpty() else found.union(_short_overlaps(docs, short))


def without_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that overlap no test passage, unchanged."""
    found = overlaps(docs, benchmark).select(
        F.col("doc_id").alias("_leaked_id"), F.col("text_id").alias("_leaked_text")
    )
    same = docs["doc_id"].eqNullSafe(F.col("_leaked_id")) & (
        F.xxhash64(docs["text"].cast("string")) == F.col("_leaked_text")
    )
    return docs.join(key_list(found.distinct()), same, "left_anti")


def run_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Test passages found in all documents under ``root``."""
    return overlaps(
        spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet")
    )
