"""Master-data jobs against reference SQL, plus hand-built edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from mendspark.operators import master as ops
from mendspark.plans import master as plans
from mendspark.session import new_run_dir
from mendspark.sources.storage import publish_partitions
from mendspark.sources.tables import SCHEMAS
from tests.conftest import assert_matches_sql, normalize_rows

CASES = [
    (plans.customer_master_init, plans.CUSTOMER_MASTER_INIT_SQL),
    (plans.customer_validate, plans.CUSTOMER_VALIDATE_SQL),
    (plans.customer_name_standardize, plans.CUSTOMER_NAME_STANDARDIZE_SQL),
    (plans.supplier_master_init, plans.SUPPLIER_MASTER_INIT_SQL),
    (plans.item_master_init, plans.ITEM_MASTER_INIT_SQL),
    (plans.price_sheet_load, plans.PRICE_SHEET_LOAD_SQL),
    (plans.price_master_init, plans.PRICE_MASTER_INIT_SQL),
    (plans.price_conflict_audit, plans.PRICE_CONFLICT_AUDIT_SQL),
    (plans.price_change_report, plans.PRICE_CHANGE_REPORT_SQL),
    (plans.price_snapshot_at, plans.PRICE_SNAPSHOT_AT_SQL),
    (plans.price_lookup_material_lines, plans.PRICE_LOOKUP_MATERIAL_LINES_SQL),
    (plans.work_order_material_cost, plans.WORK_ORDER_MATERIAL_COST_SQL),
    (plans.price_gap_report, plans.PRICE_GAP_REPORT_SQL),
    (plans.supplier_item_coverage, plans.SUPPLIER_ITEM_COVERAGE_SQL),
    (plans.customer_history, plans.CUSTOMER_HISTORY_SQL),
    (plans.customer_apply_changes, plans.CUSTOMER_APPLY_CHANGES_SQL),
    (plans.master_publish_by_company, plans.MASTER_PUBLISH_BY_COMPANY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


def test_standardize_full_width_and_blank(spark):
    rev = spark.createDataFrame(
        [(1, 1, "　重庆　　ＡＢＣ１ ", 1, None, "p", None, dt.datetime(2021, 1, 1)),
         (2, 1, " ", 1, None, "p", None, dt.datetime(2021, 1, 1))], SCHEMAS["customer_rev"])
    got = {r.customer_id: (r.name, r.changed) for r in ops.customer_name_standardize(rev).collect()}
    assert got == {1: ("重庆 ABC1", True), 2: (None, True)}


def test_valid_revision_beats_later_invalid_one(spark):
    t = dt.datetime(2021, 1, 1)
    rev = spark.createDataFrame([(1, 1, "Acme", 1, "a", "p", None, t), (1, 2, "  ", 1, "b", "p", None, t)],
                                SCHEMAS["customer_rev"])
    company = spark.createDataFrame([(1, "C001", "x", "east", None, True), (1, "C001", "x", "east", None, True)],
                                    SCHEMAS["company"])
    rows = ops.customer_master_init(rev, company).collect()
    assert [(r.customer_id, r.seq, r.name) for r in rows] == [(1, 1, "Acme")]
    failing = ops.customer_validate(rev, company).collect()
    assert [(r.seq, r.errors) for r in failing] == [(2, ["name_required"])]


def test_price_periods_and_lookup(spark):
    prices = spark.createDataFrame(
        [(7, "2022-01-01", "10.00", "CNY", 1, "f", dt.datetime(2021, 1, 1)),
         (7, "2022-03-01", " 12.00 ", "CNY", 2, "f", dt.datetime(2021, 1, 1)),
         (7, "2022-02-30", "11.00", "CNY", 3, "f", dt.datetime(2021, 1, 1)),
         (7, "2022/03/01", "n/a", "CNY", 4, "f", dt.datetime(2021, 1, 1))], SCHEMAS["price_rev"])
    loaded = {r.seq: r.errors for r in ops.parse_price_sheet(prices).collect()}
    assert loaded == {1: [], 2: [], 3: ["valid_from"], 4: ["unit_price", "valid_from"]}
    periods = ops.price_master_init(prices)
    lines = spark.createDataFrame(
        [(1, 1, 7, 2, "u", dt.date(2021, 12, 31), False, None), (1, 2, 7, 2, "u", dt.date(2022, 2, 28), False, None),
         (1, 3, 7, 2, "u", dt.date(2022, 3, 1), False, None), (1, 4, 8, 2, "u", dt.date(2022, 3, 1), False, None)],
        SCHEMAS["material_line"])
    got = {r.line_no: (r.unit_price, r.amount) for r in ops.price_lookup(lines, periods).collect()}
    assert got == {1: (None, None), 2: (Decimal("10.00"), Decimal("20.00")),
                   3: (Decimal("12.00"), Decimal("24.00")), 4: (None, None)}


def test_apply_changes_delete_then_upsert(spark):
    base = spark.createDataFrame([(1, "A", 1, "s", "p1", "addr"), (2, "B", 1, "s", "p2", None)],
                                 "customer_id bigint, name string, company_id int, segment string, phone string, address string")
    t = dt.datetime(2021, 1, 1)
    changes = spark.createDataFrame(
        [(1, 1, "delete", None, 1, None, t), (1, 2, "upsert", " A  new ", 2, "x", t),
         (9, 1, "delete", None, 1, None, t)], SCHEMAS["customer_change"])
    got = {r.customer_id: (r.name, r.company_id, r.phone, r.source)
           for r in ops.customer_apply_changes(base, changes).collect()}
    assert got == {1: ("A new", 2, "p1", "upserted"), 2: ("B", 1, "p2", "untouched")}
    again = ops.customer_apply_changes(ops.customer_apply_changes(base, changes).drop("source"), changes)
    assert {r.customer_id: r.name for r in again.collect()} == {1: "A new", 2: "B"}


def test_rerun_on_own_output_is_stable(spark, sf001):
    from mendspark.sources.tables import Tables
    t = Tables(spark, sf001)
    first = ops.customer_master_init(t.customer_rev, t.company)
    second = ops.customer_master_init(first.select(*SCHEMAS["customer_rev"].fieldNames()), t.company)
    assert sorted(first.collect()) == sorted(second.collect())


def test_caught_up_master_is_a_new_snapshot(spark, sf0001):
    out = new_run_dir(spark, "test")
    rows = plans.run_customer_apply_changes(spark, sf0001, out).collect()
    assert normalize_rows(spark.read.parquet(f"{out}/customer").collect()) == normalize_rows(rows)


def test_publishing_one_company_leaves_the_others(spark):
    folder, schema = new_run_dir(spark, "test"), "customer_id long, name string, company_id int"
    publish_partitions(spark.createDataFrame([(1, "a", 1), (2, "b", 2), (3, "c", 3)], schema), folder, ["company_id"])
    publish_partitions(spark.createDataFrame([(4, "d", 2)], schema), folder, ["company_id"])
    assert sorted(tuple(r) for r in spark.read.schema(schema).parquet(folder).collect()) == [(1, "a", 1), (3, "c", 3), (4, "d", 2)]
