import os

import corpus_pipeline
from referlens.llm import corpus_queries


def test_stages_keep_the_columns(spark, data_root):
    for folder in ("sf0.001", "odd"):
        tables = os.path.join(data_root, folder)
        if not os.path.isdir(tables):
            continue
        docs = spark.read.parquet(f"{tables}/documents.parquet")
        columns, before = docs.columns, docs.count()
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = corpus_pipeline.stored(stage(spark, docs, tables), "stage")
            assert docs.columns == columns, name
            assert 0.5 * before < docs.count() <= before, name
        mixed = corpus_pipeline.mix_sources(spark, docs, tables)
        assert mixed.columns == [*columns, "domain", "epochs"]
        assert 0 < mixed.count() <= docs.count()


def test_stages_take_an_empty_table(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0, name


def test_model_beats_single_tokens_on_held_out_texts(spark, data_root):
    rows = corpus_queries.text_likelihoods(spark, os.path.join(data_root, "sf0.001")).where("held_out").collect()
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)
