"""Exact byte-level BPE encoding and decoding that encodes passages shared by documents once.

A rolling hash cuts every text where its own characters say so, hence a passage
that occurs in several documents is cut into the same chunks in each. A worker
keeps the ids of the chunks it has seen. Words that a cut runs through belong
to neither side: the join is encoded again from the last place in one chunk to
the first place in the next at which every encoding has to break, which is
where the ids of both sides agree with those of the whole text.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

VOCABULARY_FILE = "byte_bpe_50k.json"
#: One place in 2**CUT_BITS is a cut.
CUT_BITS = 8
#: Shortest distance of two cuts, so that monotonous texts are not cut at every character.
SHORTEST = 32
#: Chunks and joins a worker keeps, some 60 MB; longer chunks than LONGEST_KEPT are never kept.
TABLE_CHUNKS = 50_000
LONGEST_KEPT = 2_000
ROWS_OUT = 512
#: A space after a printable character always begins a new word, whatever lies around the two.
BREAK = re.compile("(?<=[!-~]) ")
#: How byte-level tokenizers split texts into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters whose class is the same in every edition of Unicode that libraries use.
SETTLED = re.compile("[\x00-\u036f]*")


def cuts(text: str) -> list[int]:
    """Places at which the hash of the 16 characters before them says to cut, and the end of the text."""
    rolling = np.frombuffer(text.encode("utf-32-le"), "<u4") * np.uint32(2654435761)
    for shift in (1, 2, 4, 8):
        older = np.zeros_like(rolling)
        older[shift:] = rolling[:-shift]
        rolling = rolling + (older << np.uint32(shift))
    places, last = [], 0
    for place in (np.flatnonzero(rolling >> np.uint32(32 - CUT_BITS) == 0) + 1).tolist():
        if place - last >= SHORTEST and place < len(text):
            places.append(place)
            last = place
    return [*places, len(text)]


def breaks_at_spaces(spec: dict) -> bool:
    """Whether the tokenizer splits texts into words as ``BREAK`` takes for granted."""
    words = spec["pre_tokenizer"] or {}
    plain = words.get("type") == "ByteLevel" and words.get("use_regex", True) and not words.get("add_prefix_space", True)
    return plain and spec["normalizer"] is None and spec["post_processor"] is None


def byte_of_symbol() -> dict[str, int]:
    """The byte each symbol of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, are written as the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


def merged_in_order(spec: dict) -> bool:
    """Whether ids count the merges, so that merging by id equals merging by rank."""
    merges = [pair if isinstance(pair, str) else " ".join(pair) for pair in spec["model"]["merges"]]
    return all(spec["model"]["vocab"].get(pair.replace(" ", "")) == 256 + n for n, pair in enumerate(merges))


class Codec:
    """Encode texts to packed little-endian 32-bit ids, and decode them."""

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parsed = json.loads(spec)
        self.chunked = breaks_at_spaces(parsed)
        self.chunks: dict[str, tuple[str, bytes, str] | None] = {}
        self.joins: dict[str, bytes] = {}
        added = {number: token.content for number, token in self.tokenizer.get_added_tokens_decoder().items()}
        self.special = list(added.values())
        self.bytes_of = [b""] * (max(self.tokenizer.get_vocab().values()) + 1)
        symbols = byte_of_symbol()
        for token, number in self.tokenizer.get_vocab().items():
            self.bytes_of[number] = token.encode() if number in added else bytes(map(symbols.__getitem__, token))
        self.quick = None
        if self.chunked and merged_in_order(parsed):
            ranks = {token: n for n, token in enumerate(self.bytes_of) if n not in added}
            self.quick = tiktoken.Encoding("chunks", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def _plain(self, text: str) -> bytes:
        """Ids of a text on its own; short texts of settled characters by the quicker of two equal encoders."""
        if self.quick and len(text) <= LONGEST_KEPT and SETTLED.fullmatch(text) and not any(t in text for t in self.special):
            return np.array(self.quick.encode_ordinary(text), "<u4").tobytes()
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _chunk(self, chunk: str) -> tuple[str, bytes, str] | None:
        """Text before the first break, ids up to the last one, and text after it; None without a break."""
        if chunk in self.chunks:
            return self.chunks[chunk]
        first, parts = BREAK.search(chunk), None
        if first:
            start, end = first.start(), chunk.rfind(" ")
            while not BREAK.match(chunk, end):
                end = chunk.rfind(" ", 0, end)
            parts = chunk[:start], self._plain(chunk[start:end]), chunk[end:]
        if len(chunk) <= LONGEST_KEPT:
            if len(self.chunks) >= TABLE_CHUNKS:
                self.chunks.clear()
            self.chunks[chunk] = parts
        return parts

    def _join(self, text: str) -> bytes:
        if text in self.joins:
            return self.joins[text]
        ids = self._plain(text)
        if len(text) <= 64:
            if len(self.joins) >= TABLE_CHUNKS:
                self.joins.clear()
            self.joins[text] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text, as the tokenizer itself gives them without special tokens around it."""
        text = text or ""
        if not self.chunked or any(token in text for token in self.special):
            return self._plain(text)
        found, open_words, start = [], [], 0
        for end in cuts(text):
            chunk = text[start:end]
            start, parts = end, self._chunk(chunk)
            if parts is None:
                open_words.append(chunk)
                continue
            head, ids, tail = parts
            found += [self._join("".join([*open_words, head])), ids]
            open_words = [tail]
        return b"".join([*found, self._join("".join(open_words))])

    def decode(self, ids: bytes) -> str:
        """Text of the ids, special tokens included; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@functools.lru_cache(maxsize=1)
def worker_codec(spec: str) -> Codec:
    """The codec of this process; its chunks stay for the tasks that follow."""
    return Codec(spec)


def _per_text(docs: DataFrame, spec: str, result: Callable[[Codec, list], list[pa.Array]], columns: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [column.split()[0] for column in columns.split(", ")]
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_OUT):
                keys, texts = batch.slice(start, ROWS_OUT).columns
                yield pa.RecordBatch.from_arrays([keys, *result(worker_codec(spec), texts)], names)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, columns)


def _id_lists(codec: Codec, texts: pa.Array) -> list[pa.Array]:
    packed = [codec.encode(text.as_py()) for text in texts]
    ends = np.cumsum([0] + [len(ids) // 4 for ids in packed], dtype=np.int32)
    return [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), "<i4")))]


def _digests(codec: Codec, texts: pa.Array) -> list[pa.Array]:
    counts, ids_hex, text_hex = [], [], []
    for text in texts:
        packed = codec.encode(text.as_py())
        ids = np.frombuffer(packed, "<u4").tolist()
        counts.append(len(ids))
        ids_hex.append(hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        text_hex.append(hashlib.sha256(codec.decode(packed).encode()).hexdigest())
    return [pa.array(counts, pa.int64()), pa.array(ids_hex, pa.string()), pa.array(text_hex, pa.string())]


def encode_documents(docs: DataFrame, spec: str) -> DataFrame:
    """doc_id and ids of every row of ``docs``; ``spec`` is the tokenizer as JSON text.

    Reads columns doc_id and text. A null or empty text has no ids. Repeated
    rows stay repeated, and texts of any length are encoded whole.
    """
    return _per_text(docs, spec, _id_lists, "doc_id bigint, ids array<int>")


def round_trip_digests(docs: DataFrame, spec: str) -> DataFrame:
    """Per row: number of ids, SHA-256 of the ids joined by commas, and of the text decoded from them.

    Rows are treated as by ``encode_documents``.
    """
    return _per_text(docs, spec, _digests, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def read_tokenizer(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


def run_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode all documents under ``root`` and return the digests."""
    return round_trip_digests(spark.read.parquet(f"{root}/documents.parquet"), read_tokenizer())
