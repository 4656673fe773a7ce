from __future__ import annotations

import hashlib

import numpy as np

from keelson.llm.minhash import WordHashes, fingerprints, likeness, shingles, signature, similar_texts
from tests_data import documents


def test_likeness_estimates_jaccard():
    table, words = WordHashes(), [f"w{i}" for i in range(4000)]
    a, b = (shingles(table.of(part)) for part in (words[:3000], words[1000:]))
    true = len({*a.tolist()} & {*b.tolist()}) / len({*a.tolist()} | {*b.tolist()})
    assert abs(likeness(signature(a), signature(b)) - true) < 0.2
    assert np.array_equal(signature(a), np.minimum(signature(a[:1000]), signature(a[1000:])))


def test_edited_texts_over_any_number_of_partitions(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    texts = documents(sf001)
    ids = [r.doc_id for r in docs.select("doc_id").orderBy("doc_id").collect()]
    by_id = dict(zip([r.doc_id for r in docs.select("doc_id").collect()], texts))
    want = {}
    for i, doc_id in enumerate(ids):
        text, following = by_id[doc_id], by_id[ids[i - 1]]
        third = len(text) // 3
        want[doc_id] = hashlib.sha256((text[: len(text) - third] + following[:third]).encode()).hexdigest()
    for partitions in (1, 7):
        assert {r.doc_id: r.edited_sha256 for r in fingerprints(docs, partitions).collect()} == want


def test_odd_rows(spark, odd_docs, no_docs):
    found = fingerprints(odd_docs, 3).collect()
    prints = {r.doc_id: r.fingerprint for r in found}
    assert len(found) == odd_docs.count() and prints[2] == prints[3] and prints[1] == prints[6]
    assert fingerprints(no_docs, 3).count() == 0
    alone = fingerprints(odd_docs.where("doc_id = 1"), 3).first()
    assert alone.near_next == 1.0


def test_similar_texts_equal_all_pairs(spark):
    words = [f"w{i}" for i in range(300)]
    texts = [words, words[:290] + ["x"] * 10, words[:150], ["y"] + words, words, []]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {(r.a, r.b) for r in similar_texts(docs).collect()} == {(0, 1), (0, 3), (1, 3)}
