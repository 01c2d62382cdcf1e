import corpus_pipeline
from mendspark.session import new_run_dir
from tests.llm.conftest import SCHEMA


def test_stages_keep_columns_and_only_drop_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    folder = new_run_dir(spark, "test")
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, sf0001).write.parquet(f"{folder}/{k}")
        after = spark.read.parquet(f"{folder}/{k}")
        assert after.dtypes == docs.dtypes
        assert 0.5 * docs.count() < after.count() <= docs.count()
        assert after.join(docs, "doc_id", "left_anti").count() == 0
        docs = after


def test_run_packs_what_is_left(spark, sf0001):
    rows = corpus_pipeline.run(spark, sf0001).collect()
    assert rows and max(r.offset + r.length for r in rows) <= 2048


def test_odd_documents(spark, odd_documents, sf0001):
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, odd_documents, sf0001).columns == odd_documents.columns
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, odd_documents, sf0001)
    assert len({r.doc_id for r in kept.collect()}) == kept.count()


def test_texts_of_their_own_stay_whatever_their_doc_id(spark, sf0001):
    ants, bees, cows, dogs = "ants build hills in the woods", "bees make honey all summer", "cows give milk", "dogs bark at night"
    rows = [(7, ants), (7, bees), (None, cows), (None, dogs), (None, ants), (3, bees), (3, bees)]
    docs = spark.createDataFrame([(k, text, *[None] * 6) for k, text in rows], SCHEMA)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, sf0001).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == [(ants, 7), (bees, 3), (cows, None), (dogs, None)]
