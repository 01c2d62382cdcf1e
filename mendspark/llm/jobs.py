"""Corpus jobs: each applies one text operator to a whole table of a folder and returns its full result.

A job takes ``(spark, base_dir)``; ``base_dir`` holds one Parquet dataset per table.  Texts, spans and files stay with
the operators; the jobs return keys, counts and digests, which are small enough to keep and compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mendspark.llm import (line_templates, main_text, minhash, mixing, packing, personal_data, quality_model, quality_rules,
                           simhash, web_archive, whitening, winnowing)
from mendspark.llm.text import unsigned_hex
from mendspark.session import new_run_dir

GOOD_SCORE = 0.3
TOKENIZER = "byte_bpe_50k.json"  # that sequences are packed with


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def pack_documents(documents: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """``documents`` packed with a tokenizer file from ``tokenizers``, by default the folder TOKENIZER_DIR names."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return packing.pack(documents, os.path.join(folder, TOKENIZER))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's SimHash and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(_table(spark, base_dir, "documents"))
    return found.withColumn("fingerprint", unsigned_hex(F.col("fingerprint")))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Winnowing fingerprints of every text and of an edited form of it, and how alike they are."""
    return winnowing.compare_with_edited(_table(spark, base_dir, "documents"))


def recurring_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document how many lines and characters go because their template recurs in earlier documents."""
    documents = _table(spark, base_dir, "documents").select("doc_id", "text", F.length("text").alias("n_before"))
    return line_templates.drop_recurring_lines(documents, count_as="n_dropped").select(
        "doc_id", "n_dropped", "n_before", F.length("text").alias("n_after"), F.sha2("text", 256).alias("text_sha256"))


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's sampling probability under the target mixture, and whether it was drawn."""
    found = mixing.sampling_probabilities(_table(spark, base_dir, "documents").select("doc_id", "source", "lang", "text"))
    return found.select("row.doc_id", "row.source", "row.lang", "topic", "tokens", "weight", "probability", "kept")


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every text holds personal data: counts and a digest of the rule matches, and all spans."""
    found = personal_data.find_personal_data(_table(spark, base_dir, "documents"))
    return found.select(
        "doc_id", *(personal_data.count(F.col("base"), kind).alias(f"n_{kind}") for kind in personal_data.RULES),
        F.sha2(personal_data.as_text(F.col("base")), 256).alias("base_sha256"),
        personal_data.as_text(F.col("spans")).alias("spans"))


def rule_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts of every text and the verdict of the rule table."""
    return quality_rules.assess(_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_stop_words", "n_shouted", "n_lines")


def page_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page, storing equal payloads once, and report the records read back from the archives."""
    records = web_archive.as_records(_table(spark, base_dir, "pages"))
    archives = web_archive.write_archives(records, new_run_dir(spark, "page_archive"))
    return web_archive.read_archives(archives, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every piece of every tokenized document lies in the packed training sequences."""
    return pack_documents(_table(spark, base_dir, "documents"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """A learned quality score for every document."""
    documents = _table(spark, base_dir, "documents").select("doc_id", "text")
    model = quality_model.fit(documents, _table(spark, base_dir, "labels"))
    scored = documents.select("doc_id", quality_model.probability(spark, model, F.col("text")).alias("score"))
    return scored.select(
        "doc_id", quality_model.held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, base_dir, "pages")
    return main_text.extract(pages, main_text.fit(pages)).withColumn("n_chars", F.length("text").cast("long"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's group of documents that share most of its word shingles, and whether it stands for the group."""
    return minhash.near_duplicates(_table(spark, base_dir, "documents"))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding on the main directions of their spread, scaled to equal variance."""
    return whitening.whiten(_table(spark, base_dir, "embeddings"))
