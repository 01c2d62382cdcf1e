from pyspark.sql import functions as F

from mendspark.llm import jobs, quality_model


def test_held_out_documents_are_told_apart(spark, sf001):
    rows = jobs.quality_scores(spark, sf001).where("held_out").join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").collect()
    assert len(rows) > 50
    assert sum(r.predicted == r.quality for r in rows) >= 0.97 * len(rows)


def test_odd_rows(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(1, 1), (2, 1), (5, 0), (7, 0), (8, None), (None, 1), (1, 1)], "doc_id long, quality int")
    model = quality_model.fit(odd_documents, labels)
    rows = odd_documents.select("doc_id", quality_model.probability(spark, model, F.col("text")).alias("p")).collect()
    assert all(0 <= r.p <= 1 for r in rows)
    assert len({r.p for r in rows if r.doc_id in (3, 4, 6)}) == 1
    nothing = quality_model.fit(no_documents, labels)
    assert no_documents.select(quality_model.probability(spark, nothing, F.col("text"))).count() == 0
    assert spark.createDataFrame([(1, "a")], "doc_id long, text string").select(
        quality_model.probability(spark, nothing, F.col("text"))).first()[0] == 0.5


def test_long_texts_make_the_sample_smaller(spark):
    rows = [(k, " ".join(f"{'good' if k % 2 else 'bad'}{n}" for n in range(200)), k % 2) for k in range(200)]
    documents = spark.createDataFrame([row[:2] for row in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(k, y) for k, _, y in rows], "doc_id long, quality int")
    drawn = labels.select("doc_id", "quality")
    assert quality_model._within_budget(documents, drawn, 10 ** 9) is drawn
    assert quality_model._within_budget(documents, drawn, 30_000).count() < 12
    assert quality_model._within_budget(documents, drawn, 1).count() == 1
    model = quality_model.fit(documents, labels, budget=200_000)
    assert model.score("good1 good2 good3") > 0.5 > model.score("bad1 bad2 bad3")
