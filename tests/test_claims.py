"""Claims: reference SQL at sf0.01 plus small hand-built cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from mendspark.operators import claims as ops
from mendspark.plans import claims as plans
from mendspark.sources.tables import SCHEMAS
from tests.conftest import assert_matches_sql

CASES = [
    (plans.reimbursement_audit, plans.REIMBURSEMENT_AUDIT_SQL),
    (plans.reimbursement_consolidate, plans.REIMBURSEMENT_CONSOLIDATE_SQL),
    (plans.claim_copy_report, plans.CLAIM_COPY_REPORT_SQL),
    (plans.claim_amount_outliers, plans.CLAIM_AMOUNT_OUTLIERS_SQL),
    (plans.reimbursement_rollup, plans.REIMBURSEMENT_ROLLUP_SQL),
    (plans.claim_timeliness_monthly, plans.CLAIM_TIMELINESS_MONTHLY_SQL),
    (plans.claim_currency_normalized_totals, plans.CLAIM_CURRENCY_NORMALIZED_TOTALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


ODD_CASES = CASES[:3] + CASES[5:]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_odd_tables(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


def _claims(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["claim"])


def test_audit_kinds_and_orphans(spark):
    t = dt.datetime(2021, 5, 1, 12, 0)
    orders = spark.createDataFrame([(1,), (2,), (3,)], "work_order_id bigint")
    claim = _claims(spark, [
        ("a", 2, Decimal("0.10"), "CNY", "parts", t, 7),
        ("a", 2, Decimal("0.10"), "CNY", "parts", t, 7),   # re-sent copy
        ("b", 3, Decimal("1.00"), "CNY", "meals", t, None),
        ("c", 3, Decimal("2.00"), "USD", "meals", t, 8),
        ("d", 9, Decimal("5.00"), "CNY", "travel", t, 8),  # unknown order
    ])
    got = {r.work_order_id: (r.claims, r.total, r.kind) for r in ops.reimbursement_audit(orders, claim).collect()}
    assert got == {1: (0, Decimal("0.00"), "none"), 2: (1, Decimal("0.10"), "single"),
                   3: (2, Decimal("3.00"), "multiple"), 9: (1, Decimal("5.00"), "orphan")}


def test_consolidate_counts_copies_once(spark):
    t = dt.datetime(2021, 5, 1)
    claim = _claims(spark, [("A", 1, Decimal("0.10"), "CNY", "x", t, 1),
                            ("A", 1, Decimal("0.10"), "CNY", "x", t, 1),
                            ("B", 1, Decimal("0.20"), "CNY", "x", t + dt.timedelta(days=1), None)])
    (row,) = ops.reimbursement_consolidate(claim).collect()
    assert (row.claims, row.total, row.first_claimed_at, row.last_claimed_at) == (
        2, Decimal("0.30"), t, t + dt.timedelta(days=1))


def test_copy_report_null_equals_null(spark):
    t = dt.datetime(2021, 5, 1)
    claim = _claims(spark, [("A", 1, Decimal("1"), "CNY", "x", t, None), ("A", 1, Decimal("1"), "CNY", "x", t, None),
                            ("B", 1, Decimal("1"), "CNY", "x", t, None), ("B", 1, Decimal("1"), "CNY", "x", t, 3),
                            ("C", 1, Decimal("1"), "CNY", "x", t, None)])
    got = {r.claim_id: (r.rows, r.identical) for r in ops.claim_copy_report(claim).collect()}
    assert got == {"A": (2, True), "B": (2, False)}


def test_rollup_levels_add_up(spark, sf001):
    rows = plans.reimbursement_rollup(spark, sf001).collect()
    grand = [r for r in rows if r.level == 7]
    assert len(grand) == 1
    assert grand[0].total == sum(r.total for r in rows if r.level == 0)
    assert {r.level for r in rows} == {0, 1, 3, 7}


def test_claim_timeliness_counts_first_claim_per_order(spark):
    day = dt.datetime(2022, 3, 1, 12, 0)

    def order(oid, status, closed_at, company=1):
        return (oid, f"R{oid}", 10 + oid, company, None, "normal", status, "fault", day, day, closed_at)

    orders = spark.createDataFrame([
        order(1, "closed", day),                              # claimed a day later, plus a later copy
        order(2, "Closed ", day),                             # claimed 40 days later
        order(3, "closed", day + dt.timedelta(hours=6)),      # claimed before it was closed
        order(4, "closed", day),                              # never claimed
        order(5, "open", None),                               # not closed: left out
        order(6, "closed", None),                             # closed without a time: left out
        order(7, "closed", dt.datetime(2022, 4, 2), company=2),
    ], SCHEMAS["work_order"])
    money = Decimal("10.00")
    claims = _claims(spark, [
        ("c1", 1, money, "CNY", "parts", day + dt.timedelta(days=1), 1),
        ("c1", 1, money, "CNY", "parts", day + dt.timedelta(days=1), 1),
        ("c1b", 1, money, "CNY", "parts", day + dt.timedelta(days=50), 1),
        ("c2", 2, money, "CNY", "parts", day + dt.timedelta(days=40), 1),
        ("c3", 3, money, "CNY", "parts", day, 1),
        ("c5", 5, money, "CNY", "parts", day, 1),
        ("c9", 99, money, "CNY", "parts", day, 1),
        ("c7", 7, money, "CNY", "parts", dt.datetime(2022, 4, 2), 1),
    ])
    rows = {(r.company_id, r.month): r for r in ops.claim_timeliness_monthly(orders, claims).collect()}
    march = rows[(1, dt.date(2022, 3, 1))]
    assert (march.closed_orders, march.claimed_orders, march.claimed_within, march.claimed_before_close) == (4, 3, 2, 1)
    assert march.avg_hours_to_first_claim == pytest.approx((24 + 40 * 24 - 6) / 3)
    april = rows[(2, dt.date(2022, 4, 1))]
    assert (april.closed_orders, april.claimed_orders, april.claimed_within, april.avg_hours_to_first_claim) == (1, 1, 1, 0.0)
    assert len(rows) == 2
