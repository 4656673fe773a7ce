from __future__ import annotations

from corpus_pipeline import STAGES, run


def test_stages_on_odd_rows(spark, sf001, odd_docs, no_docs):
    for docs in (odd_docs, no_docs):
        for _, stage in STAGES[:-1]:
            kept = stage(spark, docs, sf001)
            assert kept.columns == docs.columns
        assert STAGES[-1][1](spark, docs, sf001).count() == docs.count()


def test_run_keeps_most_documents(spark, sf001):
    kept = run(spark, sf001)
    total = spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert 0.8 * total < kept.count() < total
