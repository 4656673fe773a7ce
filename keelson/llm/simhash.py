"""SimHash near-duplicate detection over whole documents.

A document's 64-bit fingerprint keeps, per bit, the majority over the XXH64
hashes of its word shingles. Documents whose fingerprints differ in at most
``distance`` bits are linked, and linked documents form one component.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.llm.components import connected_components
from keelson.llm.joining import key_list

SHINGLE_WORDS = 4
HASH_SEED = 42
BLOCK = 1 << 16

_LANES = np.arange(8, dtype=np.uint64)[:, None]
_LOW_BITS = np.uint64(0x0101010101010101)


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each of the 64 bits set.

    Bit b of every byte is moved to the byte's lowest place, so adding up to
    255 words counts eight bits at once without a carry between bytes.
    """
    lanes = (hashes[None, :] >> _LANES) & _LOW_BITS
    sums = np.add.reduceat(lanes, np.arange(0, len(hashes), 255), axis=1)
    per_byte = sums.view(np.uint8).reshape(8, -1, 8).sum(axis=1, dtype=np.int64)
    return per_byte.T.reshape(64)


def text_fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Unsigned SimHash of one text; 0 when it has no word."""
    tokens = (text or "").encode("utf-8").lower().split()
    if not tokens:
        return 0
    size = min(words, len(tokens))
    joined = b" ".join(tokens)
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: len(tokens) - size + 1]
    ends = ends[size - 1 :]
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, np.int64)
    for at in range(0, len(starts), BLOCK):
        spans = zip(starts[at : at + BLOCK].tolist(), ends[at : at + BLOCK].tolist())
        hashes = [digest(joined[a:b], HASH_SEED) for a, b in spans]
        counts += _bit_counts(np.array(hashes, np.uint64))
    majority = (2 * counts > len(starts)).astype(np.uint8)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


@F.pandas_udf(T.LongType())
def fingerprint(text: pd.Series) -> pd.Series:
    """SimHash of each text as a signed 64-bit integer."""
    values = np.fromiter((text_fingerprint(t) for t in text), np.uint64, len(text))
    return pd.Series(values.view(np.int64))


def _ring_masks(distance: int, segments: int) -> tuple[list[list[int]], list[tuple[int, int]]]:
    """Bit masks of all chains of a ring of segments, and the join signatures.

    chains[l - 1][i] covers the l segments from segment i on. If two values
    differ in at most ``distance`` bits, some start i has, for every l, at most
    l * distance / segments differing bits in that chain. So the first segments
    agree, and of those up to where the budget reaches two at most one differs:
    each signature (i, mask) leaves out one segment that may be that one.
    """
    if not 0 <= distance < segments <= 64:
        raise ValueError("segments must exceed the distance and be at most 64")
    cuts = [i * 64 // segments for i in range(segments + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    chains = [
        [sum(parts[(i + j) % segments] for j in range(length)) for i in range(segments)]
        for length in range(1, segments + 1)
    ]
    equal = max(n for n in range(1, segments + 1) if n * distance < segments)
    single = max(n for n in range(1, segments + 1) if n * distance < 2 * segments)
    signatures = []
    for i in range(segments):
        if single == equal:
            signatures.append((i, chains[equal - 1][i]))
        for j in range(equal, single):
            signatures.append((i, chains[single - 1][i] & ~parts[(i + j) % segments]))
    return chains, signatures


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def fingerprint_links(
    prints: DataFrame, distance: int = 4, segments: int = 12, spanning: bool = False
) -> DataFrame:
    """All pairs (a, b) of distinct values in column ``fp`` within ``distance`` bits, a < b.

    Candidates share a signature of the segment ring; a candidate must then
    keep within the proportional budget of every chain from its start segment
    before all 64 bits are compared. No link is lost, and only pairs that pass
    every check leave the join. More segments give more, but longer signatures,
    which suits larger inputs.

    With ``spanning`` the links are fewer but join the same values into
    components: of the values that share a signature, those close to the least
    one are linked to it and not to each other. Only values far from it are
    compared with all. A large group of near copies then gives a few links a
    value instead of every pair.
    """
    chains, signatures = _ring_masks(distance, segments)
    fp = F.col("fp")
    signed = prints.select(
        "fp",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(n).alias("part"),
                        F.lit(i).alias("start"),
                        fp.bitwiseAND(F.lit(_signed(mask))).alias("bits"),
                    )
                    for n, (i, mask) in enumerate(signatures)
                ]
            )
        ).alias("s"),
    ).select("fp", "s.*")
    each_once = F.col("a.fp") < F.col("b.fp")
    # Spark takes the signed values to be as small as the plain ones and might
    # broadcast them, though they have dozens of rows a value: merge joins it is.
    first = signed
    if spanning:
        heads = signed.groupBy("part", "bits").agg(F.min("fp").alias("head"))
        close = F.bit_count(F.col("fp").bitwiseXOR(F.col("head"))) <= distance
        signed = signed.hint("merge").join(heads, ["part", "bits"]).withColumn("close", close)
        first = signed.where("not close")
        each_once = F.col("b.close") | each_once
    a, b = first.alias("a"), signed.alias("b")
    differing = F.col("a.fp").bitwiseXOR(F.col("b.fp"))
    within = F.lit(True)
    budget = -1
    for length in range(segments, 0, -1):
        if length * distance // segments == budget:
            continue
        budget = length * distance // segments
        masks = F.array(*[F.lit(_signed(m)) for m in chains[length - 1]])
        chain = differing.bitwiseAND(F.get(masks, F.col("a.start")))
        within = (F.bit_count(chain) <= budget) & within
    same = (F.col("a.part") == F.col("b.part")) & (F.col("a.bits") == F.col("b.bits"))
    links = a.join(b.hint("merge"), same & each_once & within).select(
        F.least("a.fp", "b.fp").alias("a"), F.greatest("a.fp", "b.fp").alias("b")
    )
    if spanning:
        links = links.union(signed.where("close and fp > head").select(F.col("head").alias("a"), F.col("fp").alias("b")))
    return links.distinct()


def near_duplicates(
    docs: DataFrame, distance: int = 4, segments: int = 12, spanning: bool = False
) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every row of ``docs``.

    Reads columns doc_id and text. Fingerprints within ``distance`` bits are
    linked; component_id is the smallest doc_id reachable over links, the row's
    own included. Copies are folded into their fingerprint first, so a group of
    equal texts costs one comparison. A null or empty text has fingerprint zero,
    linked like any other. Repeated rows stay repeated. A null doc_id never is
    a component_id unless the whole component has none. ``spanning`` gives the
    same result and suits corpora with very large groups of near copies.
    """
    prints = docs.select("doc_id", fingerprint("text").alias("fp")).checkpoint()
    classes = prints.groupBy("fp").agg(F.min("doc_id").alias("low"))
    found = connected_components(fingerprint_links(classes.select("fp"), distance, segments, spanning))
    members = classes.join(found, F.col("fp") == F.col("node"), "left").select(
        "fp", "low", F.coalesce("component", "fp").alias("component")
    )
    roots = members.groupBy("component").agg(F.min("low").alias("component_id"))
    ids = members.join(roots, "component").select("fp", "component_id")
    return prints.join(ids, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, distance: int = 4, segments: int = 12) -> DataFrame:
    """The rows of ``docs`` without near copies: of each component the row with the smallest doc_id stays.

    Of rows that share that doc_id, one stays. Rows without a doc_id are not
    compared with others; one of each text stays.
    """
    rows = near_duplicates(docs.where("doc_id is not null"), distance, segments)
    ids = rows.groupBy("doc_id").agg(F.min("component_id").alias("component_id"), F.count("*").alias("n"))
    gone = key_list(ids.where("doc_id <> component_id or n > 1").select("doc_id", "component_id"))
    repeated = key_list(gone.where("doc_id = component_id").select("doc_id"))
    once = docs.where("doc_id is not null").join(gone.select("doc_id"), "doc_id", "left_anti")
    first = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    nameless = docs.where("doc_id is null").dropDuplicates(["text"])
    return once.union(first).union(nameless).select(docs.columns)


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of all documents under ``root``."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
