"""From raw documents to packed training sequences, stage by stage.

Each stage works on everything its predecessor kept and is stored before the next begins, so a lost executor repeats
part of one stage only.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mendspark.llm import jobs, line_templates, mixing, quality_model, simhash
from mendspark.llm.text import or_empty
from mendspark.session import new_run_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, accepts."""
    model = quality_model.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality_model.probability(spark, model, F.col("text")) >= jobs.GOOD_SCORE)


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents without the lines whose template recurs in earlier ones; ``n_chars`` follows the text."""
    cut = line_templates.drop_recurring_lines(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest doc_id, then text hash.

    Groups follow from the texts alone, so rows without a doc_id, or with one that other texts have too, stay if nothing
    resembles them.  A row with a doc_id goes before one without.
    """
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64(or_empty(F.col("text"))).alias("text_hash"))
    groups = simhash.near_duplicates(rows.select(F.col("text_hash").alias("doc_id"), "row.text")).select(
        F.col("doc_id").alias("text_hash"), "component_id").distinct()
    first = rows.groupBy("text_hash").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id")).alias("id"))
    kept = (first.join(groups, "text_hash").groupBy("component_id").agg(F.min(F.struct("id", "text_hash")).alias("kept"))
            .select(F.col("kept.id.doc_id").alias("kept_id"), F.col("kept.text_hash").alias("kept_hash")))
    same = (F.col("text_hash") == F.col("kept_hash")) & F.col("doc_id").eqNullSafe(F.col("kept_id"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["text_hash"]).select("row.*")


def sample_to_target_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample whose sources, languages and topics have their target shares of all tokens."""
    return mixing.sampling_probabilities(docs).where("kept").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return jobs.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_recurring_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("source mixture", sample_to_target_mixture),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the packed pieces."""
    folder, docs = new_run_dir(spark, "corpus_pipeline"), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
