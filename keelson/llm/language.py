"""Language identification with error-correcting output codes.

Every language has a binary codeword. One classifier per bit, over hashed
letter trigrams, tells which side of the bit a text is on; the language whose
codeword costs least under the weighted logistic loss of all bits wins, so a
few wrong bits are corrected.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEATURES = 1 << 12
TRAINING_ROWS = 2000
STEPS = 150
BLOCK = 1 << 20
UNKNOWN = "und"
SPACE = 32
#: A winner ahead of the next language by less than this share of the loss weights is ambiguous.
NARROW = 0.1


@cache
def _letters() -> np.ndarray:
    """Each code point's lower-case letter, or a space if it is no letter."""
    table = np.full(0x110000, SPACE, np.uint32)
    for code in range(0x30000):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0])
    return table


def trigram_counts(text: str | None) -> np.ndarray | None:
    """Hashed counts of the text's letter trigrams; None if it has no letter."""
    counts = np.zeros(FEATURES, np.float32)
    any_letter = False
    for at in range(0, len(text or ""), BLOCK):
        codes = np.frombuffer(text[at : at + BLOCK].encode("utf-32-le"), np.uint32)
        codes = np.concatenate([[SPACE], _letters()[codes], [SPACE]]).astype(np.uint32)
        letter = codes != SPACE
        any_letter = any_letter or bool(letter.any())
        codes = codes[letter | np.concatenate([[True], letter[:-1]])]
        mixed = (
            codes[:-2] * np.uint32(0x9E3779B1)
            ^ codes[1:-1] * np.uint32(0x85EBCA77)
            ^ codes[2:] * np.uint32(0xC2B2AE3D)
        ) * np.uint32(0x27D4EB2F)
        counts += np.bincount(mixed >> np.uint32(20), minlength=FEATURES)
    return counts if any_letter else None


def _normalised(counts: np.ndarray) -> np.ndarray:
    root = np.sqrt(counts)
    return root / max(float(np.linalg.norm(root)), 1e-9)


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 per language; columns are distinct two-way splits of the languages.

    Up to six languages get every split, more a fixed pseudo-random choice of
    splits long enough to keep codewords far apart.
    """
    if languages <= 6:
        splits = [[s >> i & 1 for i in range(languages)] for s in range(1, 2 ** max(0, languages - 1))]
        bits = np.array(splits, np.int8).reshape(len(splits), languages).T
    else:
        length = 12 * int(np.ceil(np.log2(languages)))
        order = np.random.default_rng(7)
        bits = np.stack([order.permutation(languages) % 2 for _ in range(length)], axis=1)
    return (2 * bits - 1).astype(np.float32)


@dataclass(frozen=True)
class Model:
    """Per language a codeword, per bit a linear classifier and the weight of its loss."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether the next language is nearly as likely."""
        counts = trigram_counts(text)
        if counts is None or not self.languages:
            return UNKNOWN, 0.0, True
        if len(self.languages) == 1:
            return self.languages[0], 1.0, False
        margins = _normalised(counts) @ self.weights + self.bias
        losses = np.logaddexp(0, -self.codes * margins) @ self.trust
        likely = np.exp(losses.min() - losses)
        first, second = np.partition(losses, 1)[:2]
        narrow = second - first < NARROW * self.trust.sum()
        return self.languages[int(losses.argmin())], float(1 / likely.sum()), bool(narrow)


def fit(languages: list[str], label: np.ndarray, profiles: np.ndarray) -> Model:
    """Fit all bits at once by accelerated gradient descent on the logistic loss.

    Every language weighs the same however many rows it has.
    """
    codes = codewords(len(languages))
    bits = codes.shape[1]
    weights = np.zeros((profiles.shape[1], bits), np.float32)
    bias, speed_w, speed_b = np.zeros(bits, np.float32), np.zeros_like(weights), np.zeros(bits, np.float32)
    if not bits:
        return Model(languages, codes, weights, bias, np.ones(0, np.float32))
    share = 1 / (np.bincount(label, minlength=len(languages))[label] * len(languages))
    share = share.astype(np.float32)[:, None]
    target = codes[label]
    for _ in range(STEPS):
        margins = profiles @ (weights + 0.9 * speed_w) + bias + 0.9 * speed_b
        pull = share * target / (1 + np.exp(np.clip(target * margins, -30, 30)))
        speed_w = 0.9 * speed_w + 4.0 * (profiles.T @ pull - 1e-5 * weights)
        speed_b = 0.9 * speed_b + 0.5 * pull.sum(axis=0)
        weights, bias = weights + speed_w, bias + speed_b
    right = (share * (target * (profiles @ weights + bias) > 0)).sum(axis=0)
    return Model(languages, codes, weights, bias, np.maximum(2 * right - 1, 0.01).astype(np.float32))


@F.pandas_udf(T.BinaryType())
def _profile(text: pd.Series) -> pd.Series:
    counts = map(trigram_counts, text)
    return pd.Series([None if c is None else _normalised(c).astype(np.float16).tobytes() for c in counts])


def train(labelled: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Fit a model on about ``rows`` rows of ``labelled`` (doc_id, text, lang), equally per language.

    The sample is chosen by a hash of doc_id, so the same rows give the same
    model. Only hashed profiles of the sample, 8 kB a row, reach the driver. Rows with a null
    language or without a letter are left out; without any row left the model
    answers ``und``.
    """
    labelled = labelled.where("lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return fit([], np.zeros(0, int), np.zeros((0, FEATURES), np.float32))
    each = max(1, rows // len(sizes))
    range_ = 1 << 30
    limits = F.create_map(
        *[F.lit(x) for lang, n in sizes.items() for x in (lang, min(range_, range_ * each // n + 1))]
    )
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(range_)) < limits[F.col("lang")]
    sample = labelled.where(chosen).select("lang", _profile("text").alias("profile"))
    found = sample.where("profile is not null").orderBy("lang", "profile").collect()
    languages = sorted({r["lang"] for r in found})
    label = np.array([languages.index(r["lang"]) for r in found], int)
    profiles = np.zeros((len(found), FEATURES), np.float32)
    for row, r in zip(profiles, found):
        row[:] = np.frombuffer(r["profile"], np.float16)
    del found
    return fit(languages, label, profiles)


def predict(model: Model):
    """Column function from text to a struct (lang_pred, score, ambiguous)."""

    @F.pandas_udf(
        T.StructType(
            [
                T.StructField("lang_pred", T.StringType()),
                T.StructField("score", T.DoubleType()),
                T.StructField("ambiguous", T.BooleanType()),
            ]
        )
    )
    def apply(text: pd.Series) -> pd.DataFrame:
        found = [model.predict(t) for t in text]
        return pd.DataFrame(found, columns=["lang_pred", "score", "ambiguous"])

    return apply


def held_out(doc_id: Column) -> Column:
    """The third of documents never learnt from; a null doc_id is not in it."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def identify(docs: DataFrame) -> DataFrame:
    """Predicted language of every row of ``docs`` (doc_id, text, lang).

    The model is fitted on a bounded sample of the labelled rows outside the
    held-out third. A null text or one without a letter is ``und`` with score 0.
    Repeated rows stay repeated.
    """
    rest = docs.where(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull())
    model = train(rest.select("doc_id", "text", "lang"))
    found = docs.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        predict(model)(F.col("text").cast("string")).alias("found"),
    )
    return found.select("doc_id", "held_out", "found.*")


def keep_identified(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is in one of the learnt languages, unchanged.

    Documents without a letter and null texts go. A text whose best languages
    are close stays: it is in one of them. Without any labelled row no language is
    learnt, so nothing stays.
    """
    rest = docs.where(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull())
    model = train(rest.select("doc_id", "text", "lang"))
    found = predict(model)(F.col("text").cast("string"))
    return docs.where(found["lang_pred"] != UNKNOWN)


def run_identify(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of all documents under ``root``."""
    return identify(spark.read.parquet(f"{root}/documents.parquet"))
