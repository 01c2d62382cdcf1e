"""Comparing two copies by range summaries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mendspark.operators import range_diff
from mendspark.plans.quality import run_environment_range_diff
from mendspark.session import new_run_dir
from mendspark.sources.tables import Tables

SCHEMA = "work_order_id long, a string, b string"


def differences(spark, left, right):
    frames = [spark.createDataFrame(rows, SCHEMA) for rows in (left, right)]
    return sorted(map(tuple, run_environment_range_diff(*frames, new_run_dir(spark, "test_ranges")).collect()))


def test_only_ranges_with_a_difference_are_reported(spark):
    left = [(k, "x", None) for k in (-101, -100, -1, 0, 99, 100, 250, 251, 1_000_300)]
    right = [(k, a, b) for k, a, b in left if k not in (-100, 1_000_300)]
    right[right.index((250, "x", None))] = (250, None, "x")  # a value moved to another column
    right += [(5_000_000, "new", "")]
    assert differences(spark, left, right[::-1]) == [(-100, 2, 1, 1), (200, 2, 2, 1), (1_000_300, 1, 0, 1), (5_000_000, 0, 1, 1)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_a_table_equals_itself_in_any_order(spark, data_root, folder):
    orders = Tables(spark, f"{data_root}/{folder}").work_order
    shuffled = orders.repartition(7, F.rand(1))
    assert run_environment_range_diff(orders, shuffled, new_run_dir(spark, "test_ranges")).count() == 0


def test_parents_add_up_their_children(spark):
    rows = spark.range(-250, 30_000, 7).select(F.col("id").alias("work_order_id"), F.lit("x").alias("a"))
    found = range_diff.range_summaries(rows, "work_order_id")
    per_width = found.groupBy("width").agg(F.sum("row_count").alias("n"), F.sum("checksum").alias("s"), F.count("*").alias("ranges")).collect()
    assert len({(row.n, row.s) for row in per_width}) == 1 and {row.width: row.ranges for row in per_width}[1_000_000] == 2
