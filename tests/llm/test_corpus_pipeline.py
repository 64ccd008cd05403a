"""The corpus pipeline over a small folder of made-up tables."""

import random

import corpus_pipeline
from tests.llm.rows import SCHEMA, documents, prose


def test_every_stage_keeps_clean_documents(spark, tmp_path):
    docs = spark.createDataFrame(documents(), SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    leaked = docs.where("doc_id = 9").first().text
    spark.createDataFrame([(1, leaked)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed.columns == [*docs.columns, "position", "repeat", "taken"]
    kept = {r.doc_id for r in mixed.collect()}
    assert 9 not in kept and not {r.doc_id for r in docs.where("text is null").collect()} & kept
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0, name


def test_rows_are_removed_one_by_one(spark, tmp_path):
    rng = random.Random(10)
    one, two, leaked, german = prose(rng, "aa", 45), prose(rng, "aa", 45), prose(rng, "aa", 40), prose(rng, "bb", 45)
    rows = [(1, one, "aa"), (2, one + " ka", "aa"), (None, one, "aa"), (3, two, "aa"), (3, leaked, "aa"), (None, leaked, "aa"), (4, german, None),
            (5, prose(rng, "bb", 45), "bb"), (6, None, "aa"), (7, "12 ?", "aa"), (3, two, "aa"), (None, prose(rng, "aa", 45), "aa")]
    docs = spark.createDataFrame([(*r, "s", 0) for r in rows], "doc_id long, text string, lang string, source string, n_chars int")
    spark.createDataFrame([(1, leaked)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
    kept = sorted(((r.doc_id, r.text, r.lang) for r in docs.collect()), key=str)
    assert kept == sorted([(1, one, "aa"), (3, two, "aa"), (4, german, "bb"), rows[7], rows[11]], key=str)
    unlabelled = spark.createDataFrame([(*r[:2], None, "s", 0) for r in rows], docs.schema)
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, unlabelled, "").collect()} == {1, 2, 3, 4, 5, None}


def test_language_stage_hands_every_text_on_once(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    plan = corpus_pipeline.keep_known_languages(spark, docs, "")._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInArrow" in plan and "text, text#" not in plan
