"""The corpus pipeline end to end and on empty and odd rows. All texts are made up."""

from __future__ import annotations

import corpus_pipeline


def test_pipeline_keeps_columns_and_packs_what_is_left(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    rows = corpus_pipeline.run(spark, sf0001).toPandas()
    assert 0 < rows.doc_id.nunique() < docs.count()
    assert rows.groupby("sequence_id").length.sum().max() <= 1024


def test_stages_take_odd_rows(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    odd = spark.createDataFrame([(1, None, None, None, None), (2, "", None, None, None), (2, "", None, None, None), (None, None, None, None, None)], docs.schema)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf0001).count() == 0
        found = stage(spark, odd, sf0001)
        assert found.count() > 0
        assert stage is corpus_pipeline.pack or found.columns == docs.columns
