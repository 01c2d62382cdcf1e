"""Rollout, intake and go-live jobs, including restarts after a stop."""

from __future__ import annotations

import datetime as dt

import pytest

from mendspark.operators import rollout as ops
from mendspark.plans import rollout as plans
from mendspark.plans.master import CUSTOMER_APPLY_CHANGES_SQL
from mendspark.plans.quality import ENVIRONMENT_DIFF_CUSTOMERS_SQL, TARGET_FIT_CHECK_ITEMS_SQL
from mendspark.session import new_run_dir
from mendspark.sources import intake
from mendspark.sources.storage import is_committed
from mendspark.sources.tables import SCHEMAS
from tests.conftest import assert_matches_sql, duckdb_rows, normalize_rows

NAMES = ["rollout_route", "rollout_summary", "rollout_readiness", "intake_extract", "intake_incremental_load",
         "work_order_intake", "golive_cutover", "master_data_init_run", "trial_run_evaluation"]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    assert_matches_sql(getattr(plans, name)(spark, sf001), sf001, getattr(plans, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", NAMES)
def test_odd_tables(spark, odd, name):
    assert_matches_sql(getattr(plans, name)(spark, odd), odd, getattr(plans, name.upper() + "_SQL"))


def test_route_edges(spark):
    company = spark.createDataFrame([(1, "C1", "a", "r", dt.date(2022, 1, 1), True),
                                     (2, "C2", "b", "r", None, True)], SCHEMAS["company"])
    wo = spark.createDataFrame(
        [(i, "r", 5, c, None, "P1", "open", "x", dt.datetime.combine(d, dt.time(8)), dt.datetime(2022, 1, 1), None)
         for i, c, d in [(1, 1, dt.date(2021, 12, 31)), (2, 1, dt.date(2022, 1, 1)), (3, 1, dt.date(2022, 3, 1)),
                         (4, 2, dt.date(2022, 3, 1)), (5, 9, dt.date(2022, 3, 1))]], SCHEMAS["work_order"])
    got = {r.work_order_id: r.phase for r in ops.rollout_route(wo, company, dt.date(2022, 3, 1)).collect()}
    assert got == {1: "legacy", 2: "pilot", 3: "global", 4: "unplanned", 5: "unplanned"}


def test_incremental_load_resumes_after_stop(spark, sf001):
    target = new_run_dir(spark, "test_incremental")
    partial = plans.run_intake_incremental_load(spark, sf001, target, stop_after=5)
    assert partial.count() > 0
    final = plans.run_intake_incremental_load(spark, sf001, target)
    _, want = duckdb_rows(sf001, plans.INTAKE_INCREMENTAL_LOAD_SQL)
    assert normalize_rows(final.collect()) == normalize_rows(want)
    again = plans.run_intake_incremental_load(spark, sf001, target)
    assert again.count() == final.count()


def test_incremental_load_reads_the_source_once_for_all_waiting_windows(spark):
    months = [dt.datetime(2021, month, 1) for month in range(2, 6)]
    late = dt.timedelta(microseconds=1)
    times = [(1, dt.datetime(2021, 1, 5)), (2, months[0]), (3, months[0] + late), (3, months[0] + late), (4, months[0]),
             (4, months[2]), (5, None), (6, months[3] + late)]  # no order changed in the last window
    seen = spark.sparkContext.accumulator(0)

    def read(row):
        seen.add(1)
        return row

    rows = spark.sparkContext.parallelize([(i, "r", 5, 1, None, None, "open", "x", None, t, None) for i, t in times])
    source = spark.createDataFrame(rows.map(read), SCHEMAS["work_order"])
    windows, target = intake.monthly_windows(months[0], months[3]), new_run_dir(spark, "test_incremental")
    loaded = intake.incremental_load(spark, source, target, windows, stop_after=2)
    assert seen.value == len(times)
    assert sorted((r.work_order_id, r.batch_until) for r in loaded.collect()) == [
        (1, months[0]), (2, months[0]), (3, months[1]), (4, months[0])]
    loaded = intake.incremental_load(spark, source, target, windows)
    assert seen.value == 2 * len(times)
    assert sorted((r.work_order_id, r.batch_until) for r in loaded.collect()) == [
        (1, months[0]), (2, months[0]), (3, months[1]), (4, months[2])]


def test_golive_restart_reruns_only_unfinished_steps(spark, sf001):
    out = new_run_dir(spark, "test_golive")
    plans.run_golive_cutover(spark, sf001, out, steps=("fit_check", "caught_up"))
    assert is_committed(spark, f"{out}/fit_check") and not is_committed(spark, f"{out}/summary")
    summary = plans.run_golive_cutover(spark, sf001, out)
    _, want = duckdb_rows(sf001, plans.ROLLOUT_SUMMARY_SQL)
    assert normalize_rows(summary.collect()) == normalize_rows(want)
    written = {"fit_check": TARGET_FIT_CHECK_ITEMS_SQL, "customer_caught_up": CUSTOMER_APPLY_CHANGES_SQL,
               "environment_diff": ENVIRONMENT_DIFF_CUSTOMERS_SQL, "routed": plans.ROLLOUT_ROUTE_SQL}
    for step, sql in written.items():
        assert_matches_sql(spark.read.parquet(f"{out}/{step}"), sf001, sql)


def test_master_init_restart_duplicates_nothing(spark, sf001):
    out = new_run_dir(spark, "test_master_init")
    plans.run_master_data_init(spark, sf001, out, entities=("customer", "supplier"))
    report = plans.run_master_data_init(spark, sf001, out)
    _, want = duckdb_rows(sf001, plans.MASTER_DATA_INIT_RUN_SQL)
    assert normalize_rows(report.collect()) == normalize_rows(want)
    again = plans.run_master_data_init(spark, sf001, out)
    assert normalize_rows(again.collect()) == normalize_rows(want)
