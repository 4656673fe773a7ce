"""Exact SentencePiece encoding and decoding of whole texts with a table of distinct words.

A BPE model whose pieces never run across a space marker segments every marked
word alone. Each task therefore segments a distinct word once, keeps its ids in
a table of bounded size and joins the ids of a text's words in text order.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

MARK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Words a task keeps by default, some 20 MB; more save time where texts use more words.
TABLE_WORDS = 100_000
LARGE_TABLE_WORDS = 250_000
LONGEST_KEPT = 64
ROWS_OUT = 512
USER_DEFINED = 4


class WordTable(dict):
    """Ids of words, as packed little-endian 32-bit integers, filled on first use.

    The key is a marked word without its first marker. The table is emptied
    when full, and very long words are never kept, so its memory is bounded;
    neither changes a result.
    """

    def __init__(self, encoder: sentencepiece.SentencePieceProcessor, size: int = TABLE_WORDS):
        super().__init__()
        self.encoder, self.size = encoder, size
        self.lone_mark = np.array([encoder.piece_to_id(MARK)], "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.encoder.encode(word), "<u4").tobytes() if word else self.lone_mark
        if len(word) <= LONGEST_KEPT:
            if len(self) >= self.size:
                self.clear()
            self[word] = ids
        return ids


def separable(model: bytes) -> bool:
    """Whether the model segments marked words independently of each other."""
    spec = sentencepiece_model_pb2.ModelProto.FromString(model)
    plain = spec.normalizer_spec
    return (
        not plain.precompiled_charsmap
        and plain.add_dummy_prefix
        and plain.escape_whitespaces
        and not plain.remove_extra_whitespaces
        and not spec.trainer_spec.treat_whitespace_as_suffix
        and not any(MARK in p.piece.lstrip(MARK) or p.type == USER_DEFINED for p in spec.pieces)
        and any(p.piece == MARK for p in spec.pieces)
    )


class Codec:
    """Encode texts to packed ids with begin and end ids, and decode them."""

    def __init__(self, model: bytes, table_words: int = TABLE_WORDS):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.words = WordTable(self.model, table_words) if separable(model) else None
        self.begin = np.array([self.model.bos_id()], "<u4").tobytes()
        self.end = np.array([self.model.eos_id()], "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        text = text or ""
        if self.words is None:
            return self.begin + np.array(self.model.encode(text), "<u4").tobytes() + self.end
        if not text:
            return self.begin + self.end
        if MARK in text:
            text = text.replace(MARK, " ")
        if "  " in text or text[0] == " ":
            words = [w[1:] for w in re.findall(" +[^ ]*", " " + text)]
        else:
            words = text.split(" ")
        return self.begin + b"".join(map(self.words.__getitem__, words)) + self.end

    def decode(self, ids: bytes) -> str:
        return self.model.decode(np.frombuffer(ids, "<u4").tolist())


def _pieces_of(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, list]]:
    for at in range(0, batch.num_rows, ROWS_OUT):
        part = batch.slice(at, ROWS_OUT)
        yield part.column(0), part.column(1)


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id and ids (with begin and end ids) of every row of ``docs``.

    Reads columns doc_id and text. A null or empty text has only the begin and
    end id. Repeated rows stay repeated.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(model)
        for batch in batches:
            for keys, texts in _pieces_of(batch):
                packed = [codec.encode(t.as_py()) for t in texts]
                ends = np.cumsum([0] + [len(p) // 4 for p in packed], dtype=np.int32)
                flat = np.frombuffer(b"".join(packed), "<i4")
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))
                yield pa.RecordBatch.from_arrays([keys, ids], ["doc_id", "ids"])

    return _keyed(docs).mapInArrow(run, "doc_id bigint, ids array<int>")


def round_trip_digests(docs: DataFrame, model: bytes, table_words: int = TABLE_WORDS) -> DataFrame:
    """Per row: number of ids, SHA-256 of the packed ids, and of the text decoded from them.

    Null, empty and repeated rows are treated as by ``encode_documents``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(model, table_words)
        for batch in batches:
            for keys, texts in _pieces_of(batch):
                counts, ids_hex, text_hex = [], [], []
                for text in texts:
                    ids = codec.encode(text.as_py())
                    counts.append(len(ids) // 4)
                    ids_hex.append(hashlib.sha256(ids).hexdigest())
                    text_hex.append(hashlib.sha256(codec.decode(ids).encode("utf-8")).hexdigest())
                columns = [keys, pa.array(counts, pa.int64()), pa.array(ids_hex), pa.array(text_hex)]
                yield pa.RecordBatch.from_arrays(
                    columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
                )

    return _keyed(docs).mapInArrow(
        run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))


def read_model(folder: str | None = None) -> bytes:
    """The model file in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def run_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode all documents under ``root`` and return the digests."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return round_trip_digests(docs, read_model(), LARGE_TABLE_WORDS)
