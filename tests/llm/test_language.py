from __future__ import annotations

from pyspark.sql import functions as F

from keelson.llm.language import identify, keep_identified


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = identify(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out and lang is not null")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_odd_rows(spark, odd_docs, no_docs):
    found = {r.doc_id: (r.lang_pred, r.score) for r in identify(odd_docs).collect()}
    assert found[2] == found[3] == ("und", 0.0)
    assert all(0 <= score <= 1 for _, score in found.values())
    assert sorted((r.doc_id for r in keep_identified(odd_docs).collect()), key=str) == [1, 4, 4, 5, 6, None]
    assert identify(no_docs).count() == 0
    assert {r.lang_pred for r in identify(odd_docs.withColumn("lang", F.lit(None).cast("string"))).collect()} == {"und"}
