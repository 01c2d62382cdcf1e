import pytest
from pyspark.sql import functions as F

from mendspark.llm import mixing


def test_raked_weights_meet_every_marginal(spark):
    cells = spark.createDataFrame([(s, l, t, 10 * i + 100 * j + 7 * k + 5) for i, s in enumerate("abc") for j, l in enumerate("xy")
                                   for k, t in enumerate("pq")], "source string, lang string, topic string, tokens long")
    rows = mixing.rake(cells).collect()
    total = sum(r.tokens for r in rows)
    for m in mixing.MARGINALS:
        tokens = {}
        for r in rows:
            tokens[r[m]] = tokens.get(r[m], 0) + r.tokens
        goal = {v: n ** mixing.FLATTEN for v, n in tokens.items()}
        for value in tokens:
            share = sum(r.weight for r in rows if r[m] == value) / total
            assert share == pytest.approx(goal[value] / sum(goal.values()), rel=0.01)


def test_stated_targets_equal_a_plain_fitting_loop(spark):
    cells = {(s, l): 10 * i + 100 * j + 5 for i, s in enumerate("abc") for j, l in enumerate("xy")}
    frame = spark.createDataFrame([(*cell, n) for cell, n in cells.items()], "source string, lang string, tokens long")
    targets = spark.createDataFrame([("source", "a", 0.5), ("source", "b", 0.2), ("lang", "x", 0.7), ("lang", "y", 0.3), ("lang", "z", 0.0)],
                                    "marginal string, value string, share double")
    found = mixing.rake(frame, ("source", "lang"), targets=targets, max_rounds=50, tolerance=1e-6)
    total, weight = sum(cells.values()), dict(cells)
    for _ in range(200):
        for place, shares in enumerate(({"a": 0.5, "b": 0.2, "c": 0.3}, {"x": 0.7, "y": 0.3})):
            for value, share in shares.items():
                now = sum(w for cell, w in weight.items() if cell[place] == value)
                weight |= {cell: w * share * total / now for cell, w in weight.items() if cell[place] == value}
    assert {(r.source, r.lang): r.weight for r in found.collect()} == pytest.approx(weight, rel=1e-4)
    assert mixing.missed_targets(found, ("source", "lang")).count() == 0


def test_conflicting_targets_are_named(spark):
    cells = spark.createDataFrame([("a", "x", 10), ("b", "y", 10)], "source string, lang string, tokens long")
    targets = spark.createDataFrame([("source", "a", 0.9), ("lang", "x", 0.1)], "marginal string, value string, share double")
    found = mixing.missed_targets(mixing.rake(cells, ("source", "lang"), targets=targets), ("source", "lang"))
    assert {(r.marginal, r.value) for r in found.collect()} == {("source", "a"), ("source", "b")}


def test_cells_of_one_topic_are_summed_before_the_shuffle(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(mixing, "stored", lambda df, job: plans.append(df._jdf.queryExecution().toString()) or df.localCheckpoint())
    cells = spark.range(1000).selectExpr("concat('host', id) source", "'en' lang", "'general' topic", "id + 1 tokens")
    assert mixing.rake(cells).count() == 1000
    assert plans and all("partial_sum" in plan and "Window" not in plan for plan in plans)


def test_sample_keeps_the_wanted_tokens_in_expectation(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    found = mixing.sampling_probabilities(documents, keep_tokens=0.5)
    total, expected = found.agg(F.sum("tokens"), F.sum(F.col("tokens") * F.col("probability"))).first()
    assert expected == pytest.approx(0.5 * total, rel=0.01)
    again = mixing.sampling_probabilities(documents, keep_tokens=0.5).where("kept").select("row.doc_id")
    assert sorted(r[0] for r in again.collect()) == sorted(r[0] for r in found.where("kept").select("row.doc_id").collect())


def test_odd_rows(odd_documents, no_documents):
    rows = mixing.sampling_probabilities(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    assert all(0 < r.probability <= 1 for r in rows)
    assert len({r.kept for r in rows if r.row.doc_id == 1}) == 1
    assert mixing.sampling_probabilities(no_documents).count() == 0
