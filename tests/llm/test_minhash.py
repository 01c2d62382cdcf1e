"""Near-duplicates by shingle sets: equal to comparing all pairs, on made-up texts around the threshold."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from mendspark.llm import grouping, minhash
from tests.llm.conftest import SCHEMA, rows_of


def plain_components(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    """Set size and smallest linked id per document, by comparing every pair."""
    sets = {}
    for key, text in texts.items():
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets[key] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {key: key for key in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and root[a] != root[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {key: new if value == old else value for key, value in root.items()}
    return {key: (len(sets[key]), root[key]) for key in texts}


def edited_copies(seed: int, copies: int) -> list[str]:
    """One text and copies of it with up to twelve words replaced, so that some are linked only through others."""
    random.seed(seed)
    base = [f"w{random.randrange(500)}" for _ in range(220)]
    texts = [" ".join(base)]
    for _ in range(copies):
        words = base[:]
        for _ in range(random.randrange(12)):
            words[random.randrange(len(words))] = f"e{random.randrange(10_000)}"
        texts.append(" ".join(words))
    return texts


def as_dict(found) -> dict[int, tuple[int, int]]:
    return {row.doc_id: (row.n_shingles, row.component_id) for row in found.collect()}


def test_links_equal_those_of_all_pairs(spark):
    texts = [*edited_copies(1, 60), *edited_copies(2, 40), "Short text", "short TEXT", "short text too", "É b c d e f", "é b c d e f"]
    found = minhash.near_duplicates(spark.createDataFrame(rows_of(texts), SCHEMA))
    assert as_dict(found) == plain_components(dict(enumerate(texts, 1)))
    assert found.where("kept <> (doc_id = component_id)").count() == 0


def test_large_buckets_and_clusters_are_split(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BUCKET_MEMBERS", 20)
    monkeypatch.setattr(minhash, "BLOCK_SETS", 15)
    texts = [*edited_copies(3, 90), *edited_copies(4, 5)]
    found = minhash.near_duplicates(spark.createDataFrame(rows_of(texts), SCHEMA))
    assert as_dict(found) == plain_components(dict(enumerate(texts, 1)))


def test_odd_documents(spark, odd_documents, no_documents):
    found = minhash.near_duplicates(odd_documents).collect()
    assert len(found) == odd_documents.count()
    by_id = {row.doc_id: row for row in found if row.doc_id is not None}
    assert by_id[1].component_id == by_id[2].component_id == 1 and not by_id[2].kept
    for empty in (3, 4, 6):
        assert (by_id[empty].n_shingles, by_id[empty].component_id, by_id[empty].kept) == (0, empty, True)
    unnamed = sorted((row.n_shingles, row.component_id, row.kept) for row in found if row.doc_id is None and row.n_shingles)
    assert unnamed == [(by_id[1].n_shingles, 1, False)]
    assert minhash.near_duplicates(no_documents).count() == 0


def test_fewest_agreements_rise_with_the_similarity_asked_for():
    low, high = minhash.least_agreements(0.5), minhash.least_agreements(0.85)
    assert all(a < b for a, b in zip(low, high)) and sorted(high) == high
    # A pair right at the threshold agrees in a binomial number of hashes, which is almost never that low.
    agreeing = np.random.default_rng(0).binomial(minhash.BATCH, 0.85, 100_000)
    assert (agreeing < high[0]).mean() < 0.001


@pytest.mark.parametrize("hot_share", [0, 2])
def test_join_per_key_finds_frequent_and_rare_keys(spark, hot_share):
    rows = spark.range(3000).select("id", F.when(F.col("id") % 3 < hot_share, 7).otherwise(F.col("id")).alias("key"))
    rows = rows.unionByName(spark.sql("SELECT 5000L AS id, CAST(NULL AS BIGINT) AS key"))
    per_key = rows.where("key IS NOT NULL AND key % 5 != 1").groupBy("key").agg(F.count("*").alias("n"), F.max("id").alias("last"))
    want = {row.id: row.last for row in rows.join(per_key, "key", "left").collect()}
    assert {row.id: row.last for row in grouping.join_per_key(rows, per_key, "key", "n").collect()} == want
