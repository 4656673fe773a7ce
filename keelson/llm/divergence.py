"""How far the word use of each source of documents differs from that of other sources of its language.

Tasks fold whole documents into a table of stripes: for every term the number of
documents that hold it and its occurrences by source. A full table is written
out and Spark adds the stripes of a term up. The merged stripes then give every
source's share of a term and with it the divergences, in whole numbers: shares
are parts of a thousand million, smoothed by one occurrence of every term.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.session import run_dir

#: Documents of a language that must hold a term for it to count.
LEAST_DOCUMENTS = 3
#: Terms listed per source.
TOP_TERMS = 200
#: Stripes a task holds before it writes them out, some 100 MB.
TABLE_TERMS = 100_000
#: Bytes of a text split into words at a time, and pairs of sources looked at at a time.
SLICE = 2**20
#: Letters, with A to Z as small ones, and all bytes of other characters; the rest separates terms.
TERM_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(128)) + bytes(range(128, 256))
#: Two factors of a thousand million: exact shares without leaving 64 bits, up to 2.9e14 occurrences.
PARTS = (31_250, 32_000)
#: The term of stripes that only name the sources of a language.
NO_TERM = ""


def count_terms(text: bytes) -> Counter:
    """Occurrences of every term of a UTF-8 text, split slice by slice."""
    words, start, counts = text.translate(TERM_BYTES), 0, Counter()
    while start < len(words):
        end = words.find(b" ", start + SLICE)
        end = len(words) if end < 0 else end
        counts.update(words[start:end].split())
        start = end
    return counts


def _rows(stripes: dict[tuple[str, bytes], dict]) -> Iterator[pa.RecordBatch]:
    """A row per term and source; the number of documents stands in the first row of a term."""
    columns = [], [], [], [], []
    for (lang, term), stripe in stripes.items():
        documents = stripe.pop(None)
        for source, count in stripe.items():
            for column, value in zip(columns, (lang, term, source, count, documents)):
                column.append(value)
            documents = 0
    kinds = pa.string(), pa.binary(), pa.string(), pa.int64(), pa.int64()
    lang, term, *rest = (pa.array(column, kind) for column, kind in zip(columns, kinds))
    names = ["lang", "term", "source", "n", "documents"]
    whole = pa.RecordBatch.from_arrays([lang, term.cast(pa.string()), *rest], names)
    for start in range(0, whole.num_rows, 10_000):
        yield whole.slice(start, 10_000)


def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stripes of the documents of a task, written out whenever the table is full."""
    stripes: dict[tuple[str, bytes], dict] = {}
    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns[:2]), batch.column(2)):
            counts = count_terms(text.as_py())
            counts[b""] = 0
            for term, count in counts.items():
                stripe = stripes.setdefault((lang, term), {None: 0})
                stripe[None] += 1
                stripe[source] = stripe.get(source, 0) + count
            if len(stripes) >= TABLE_TERMS:
                yield from _rows(stripes)
                stripes = {}
    yield from _rows(stripes)


def merged_stripes(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """lang, term, n and sources (source, n) of every term in at least ``least_documents`` documents of its language.

    Each language has one more row, with an empty term, that lists its sources.
    """
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("lang", "source", "text")]
    read = docs.select(text[0].alias("lang"), text[1].alias("source"), text[2].cast("binary").alias("text"))
    parts = read.mapInArrow(fold, "lang string, term string, source string, n bigint, documents bigint")
    summed = parts.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    return (
        summed.groupBy("lang", "term")
        .agg(F.sum("documents").alias("documents"), F.sum("n").alias("total"), F.collect_list(F.struct("source", "n")).alias("sources"))
        .where((F.col("documents") >= least_documents) | (F.col("term") == NO_TERM))
        .select("lang", "term", F.col("total").alias("n"), "sources")
    )


def share(count: str, size: str) -> str:
    """SQL for 1 + floor(10**9 * (count + 1) / size) in whole numbers of 64 bits; null for a size of 0."""
    first, second = PARTS
    scaled, size = f"(({count} + 1) * {first}L)", f"nullif({size}, 0L)"
    return f"(1L + ({scaled} div {size}) * {second}L + (({scaled} % {size}) * {second}L) div {size})"


def divergence(own: str, other: str) -> str:
    """SQL for floor((own - other)**2 / other)."""
    return f"((({own}) - ({other})) * (({own}) - ({other})) div ({other}))"


def _shared_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For terms that two sources use: their divergence less what either source's use alone would give.

    Reads lang and sources (source, p, rare) of every stripe, rare being the
    source's share of a term it lacks, and sums up pairs of sources.
    """

    def f(own: np.ndarray, other: np.ndarray) -> np.ndarray:
        return (own - other) ** 2 // other

    for batch in batches:
        stripes, entries = batch.column(1), batch.column(1).flatten()
        sizes = np.asarray(pc.list_value_length(stripes), np.int64)
        lang, source = batch.column(0).dictionary_encode(), entries.field("source").dictionary_encode()
        langs, names = lang.dictionary.to_pylist(), source.dictionary.to_pylist()
        place = np.repeat(np.asarray(lang.indices, np.int64), sizes) * len(names) + np.asarray(source.indices, np.int64)
        p, rare = (np.asarray(entries.field(c), np.int64) for c in ("p", "rare"))
        partners = np.repeat(sizes, sizes)
        first = np.repeat(np.cumsum(sizes) - sizes, sizes)
        bounds = np.searchsorted(np.cumsum(partners), np.arange(0, partners.sum() + SLICE, SLICE)).tolist()
        for start, end in zip(bounds, [*bounds[1:], len(partners)]):
            own = np.repeat(np.arange(start, end), partners[start:end])
            if not len(own):
                continue
            other = first[own] + np.arange(len(own)) - np.repeat(np.cumsum(partners[start:end]) - partners[start:end], partners[start:end])
            value = f(p[own], p[other]) - f(p[own], rare[other]) - f(rare[own], p[other]) + f(rare[own], rare[other])
            pair = place[own] * (len(langs) * len(names)) + place[other]
            found, inverse = np.unique(pair, return_inverse=True)
            total = np.zeros(len(found), np.int64)
            np.add.at(total, inverse, value)
            a, b = np.divmod(found, len(langs) * len(names))
            yield pa.RecordBatch.from_pydict(
                {
                    "lang": [langs[i] for i in a // len(names)],
                    "source": [names[i] for i in a % len(names)],
                    "item": [names[i] for i in b % len(names)],
                    "value": total,
                }
            )


def source_divergences(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Divergences of every source of a language from its other sources, and the terms that set it apart.

    Reads columns lang, source and text; nulls count as empty text, and an
    empty language or source is one like any other. A term is a run of letters
    or of characters beyond ASCII, A to Z read as small letters. Repeated
    documents count each time. Rows of part ``pair`` have another source as
    item, those of part ``term`` one of the ``top_terms`` terms used more than
    in the language as a whole; rank counts from 1 per source and part, largest
    value first. A language without terms has pairs of value 0.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "divergence")
    merged_stripes(docs, least_documents).write.parquet(folder)
    stripes = spark.read.parquet(folder)
    langs = stripes.groupBy("lang").agg(F.sum("n").alias("lang_size"), F.count_if(F.col("term") != NO_TERM).alias("terms"))
    sizes = stripes.select("lang", F.inline("sources")).groupBy("lang", "source").agg(F.sum("n").alias("size"))
    groups = (
        sizes.join(langs, "lang")
        .selectExpr("lang", "source", "terms", "size + terms AS size", "lang_size + terms AS lang_size")
        .withColumn("rare", F.expr(share("0L", "size")))
        .checkpoint()
    )
    used = (
        stripes.where(F.col("term") != NO_TERM)
        .select("lang", "term", F.col("n").alias("lang_n"), F.inline("sources"))
        .join(groups, ["lang", "source"])
        .withColumn("p", F.expr(share("n", "size")))
    )
    terms = used.withColumn("q", F.expr(share("lang_n", "lang_size"))).where("p > q").selectExpr(
        "lang", "source", "term AS item", f"{divergence('p', 'q')} AS value"
    )
    others = groups.selectExpr("lang", "source AS item", "rare AS item_rare")
    # Terms that a source lacks have one share each, so those of the other source are counted by share.
    alone = used.groupBy("lang", "source", "rare", "p").count().join(others, "lang")
    both_lack = divergence("rare", "item_rare")
    swapped = divergence("item_rare", "p"), divergence("item_rare", "rare")
    lacked = groups.join(others, "lang").selectExpr("lang", "source", "item", f"coalesce(terms * {both_lack}, 0L) AS value")
    by_source = alone.selectExpr("lang", "source", "item", f"count * ({divergence('p', 'item_rare')} - {both_lack}) AS value")
    by_other = alone.selectExpr("lang", "item AS source", "source AS item", f"count * ({swapped[0]} - {swapped[1]}) AS value")
    together = used.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p", "rare")).alias("sources"))
    shared = together.select("lang", "sources").mapInArrow(_shared_terms, "lang string, source string, item string, value bigint")
    pairs = lacked.union(by_source).union(by_other).union(shared).where("source <> item")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [
        rows.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit(part))
        for rows, part in ((pairs, "pair"), (terms, "term"))
    ]
    return ranked[0].union(ranked[1].where(F.col("rank") <= top_terms)).select("lang", "source", "part", "item", "value", "rank")


def run_divergences(spark: SparkSession, root: str) -> DataFrame:
    """Divergences of the sources of the documents under ``root``."""
    return source_divergences(spark.read.parquet(f"{root}/documents.parquet"))
