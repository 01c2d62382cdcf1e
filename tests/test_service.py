"""Process-log, material, work-order and complaint jobs against reference SQL, plus edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from mendspark.operators import complaints as comp
from mendspark.operators import service as svc
from mendspark.operators import windows
from mendspark.plans import service as plans
from mendspark.session import new_run_dir
from mendspark.sources.tables import SCHEMAS
from tests.conftest import assert_matches_sql, normalize_rows

NAMES = ["dispatch_acceptance", "work_order_readiness", "late_event_report", "technician_daily_workload",
         "technician_sessions", "top_technicians_monthly", "technician_first_time_fix_rate",
         "warehouse_preparation_load", "dispatch_rejection_rate",
         "material_pick_list", "unprepared_material_by_warehouse", "item_monthly_demand", "item_co_usage",
         "heavy_hitter_items", "open_work_order_aging", "work_order_funnel_monthly", "turnaround_by_priority",
         "repeat_repair_customers", "distinct_customers_monthly", "acceptance_wait_percentiles",
         "work_order_status_snapshot", "customer_service_profile", "company_daily_kpi",
         "complaint_rate_by_company", "claim_vs_material_cost", "complaint_followup", "complaint_backlog",
         "complaint_sla_monthly", "repeat_complaint_customers", "unmatched_complaint_actions", "complaint_staff_monthly",
         "complaint_keyword_counts", "complaint_handling_paths", "repair_backlog_daily", "material_demand_forecast"]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    assert_matches_sql(getattr(plans, name)(spark, sf001), sf001, getattr(plans, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", NAMES)
def test_odd_tables(spark, odd, name):
    assert_matches_sql(getattr(plans, name)(spark, odd), odd, getattr(plans, name.upper() + "_SQL"))


T0 = dt.datetime(2022, 3, 1, 9, 0)


def _events(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["process_event"])


def test_acceptance_before_dispatch_is_pending(spark):
    ev = _events(spark, [(1, 5, "accepted", T0, T0, 1, None), (2, 5, "dispatched", T0 + dt.timedelta(hours=1), T0, 1, None)])
    (row,) = svc.dispatch_acceptance(ev).collect()
    assert (row.status, row.accepted_at, row.wait_seconds) == ("pending", None, None)


def test_readiness_needs_both_steps(spark):
    ev = _events(spark, [(1, 5, "prepared", T0, T0, 1, "W"), (2, 5, "accepted", T0 + dt.timedelta(hours=1), T0, 1, None),
                         (3, 6, "accepted", T0, T0, 1, None), (3, 6, "accepted", T0, T0, 1, None)])
    got = {r.work_order_id: (r.status, r.ready_at) for r in svc.work_order_readiness(ev).collect()}
    assert got == {5: ("ready", T0 + dt.timedelta(hours=1)), 6: ("awaiting_materials", None)}


def test_followup_deadline_edges(spark):
    complaints = spark.createDataFrame(
        [(1, 7, None, "web", None, None, "x", T0), (2, 8, None, "web", None, None, "x", T0),
         (3, 9, None, "web", None, None, "x", T0), (4, 10, None, "web", None, None, "x", T0)], SCHEMAS["complaint"])
    deadline = dt.timedelta(hours=48)
    actions = spark.createDataFrame(
        [(1, None, 7, "call", T0, 1, None),
         (2, None, 8, "call", T0 + deadline, 1, None),
         (3, None, 9, "call", T0 + deadline + dt.timedelta(microseconds=1), 1, None),
         (4, None, 10, "call", T0 + dt.timedelta(days=30), 1, None)], SCHEMAS["complaint_action"])
    as_of = T0 + dt.timedelta(days=10)
    got = {r.complaint_id: r.status for r in comp.complaint_followup(complaints, actions, deadline, as_of).collect()}
    assert got == {1: "on_time", 2: "on_time", 3: "late", 4: "overdue"}


def test_as_of_join_matches_brute_force(spark):
    import random
    rnd = random.Random(7)
    base = dt.datetime(2022, 1, 1)
    left = [(i, rnd.randint(1, 3), base + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 5))) for i in range(300)]
    right = [(rnd.randint(1, 3), base + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 5))) for _ in range(100)]
    right += [(k, t) for _, k, t in left[:20]]  # answers at the very same instant
    ldf = spark.createDataFrame(left, "id long, k long, t timestamp_ntz")
    rdf = spark.createDataFrame(right, "k long, t2 timestamp_ntz")
    got = {r.id: r.first for r in windows.first_at_or_after(ldf, rdf, "k", "t", "t2", "first", 3600).collect()}
    for i, k, t in left:
        later = [t2 for k2, t2 in right if k2 == k and t2 >= t]
        assert got[i] == (min(later) if later else None)


def test_sessions_count_resent_events_once(spark):
    at = lambda minutes: dt.datetime(2022, 1, 1) + dt.timedelta(minutes=minutes)
    logged = [(1, 10, 7, at(0)), (2, 10, 7, at(120)), (3, 11, 7, at(240)), (4, 10, 7, at(361)), (5, None, 8, at(5)), (6, 12, None, at(5))]
    rows = [(event, order, "accepted", t, t + late, operator, None)
            for event, order, operator, t in logged for late in (dt.timedelta(0), dt.timedelta(days=event))]
    sessions = svc.technician_sessions(spark.createDataFrame(rows, SCHEMAS["process_event"]))
    plan = sessions._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(event_id") == 1  # copies are looked for once
    assert sorted(map(tuple, sessions.collect())) == [(7, at(0), at(240), 3, 2), (7, at(361), at(361), 1, 1), (8, at(5), at(5), 1, 0)]


def test_sessions_matches_brute_force(spark):
    import random
    rnd = random.Random(3)
    base = dt.datetime(2022, 1, 1)
    rows = [(i, rnd.randint(1, 3), base + dt.timedelta(minutes=rnd.choice([0, 30, 60, 120, 121, 400]) * rnd.randint(0, 40)))
            for i in range(400)]
    df = spark.createDataFrame(rows + [(400, None, base), (401, 1, None)], "id long, k long, t timestamp_ntz")
    got = {r.id: r.session_start for r in windows.sessionize(df, "k", "t", 7200).collect()}
    assert set(got) == set(range(400))
    for k in {1, 2, 3}:
        times = sorted({t for _, kk, t in rows if kk == k})
        start, starts = None, {}
        prev = None
        for t in times:
            if prev is None or (t - prev) > dt.timedelta(hours=2):
                start = t
            starts[t] = start
            prev = t
        for i, kk, t in rows:
            if kk == k:
                assert got[i] == starts[t]


def _py_shingles(text):
    if text is None:
        return set()
    w = text.lower().split()
    if len(w) < 3:
        return {" ".join(w)}
    return {" ".join(w[i:i + 3]) for i in range(len(w) - 2)}


def _py_jaccard(a, b):
    union = a | b
    return len(a & b) / len(union) if union else 1.0


def test_shingles_match_python(spark):
    from pyspark.sql import functions as F

    from mendspark.operators.textmining import shingles
    texts = [None, "", "   ", "One", "a B", "A b C", "a b c d a b c", "x\ty\nz  w", "same same same same"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    got = {r.id: set(r.s) for r in df.select("id", shingles(F.col("text")).alias("s")).collect()}
    assert got == {i: _py_shingles(t) for i, t in enumerate(texts)}


def _check_near_duplicates(rows, got):
    by_customer = {}
    for cid, cust, text in rows:
        if cust is not None and cid is not None:
            by_customer.setdefault(cust, []).append((cid, _py_shingles(text)))
    sims = {}
    for members in by_customer.values():
        for i, (a, sa) in enumerate(members):
            for b, sb in members[i + 1:]:
                if a != b:
                    sims[(min(a, b), max(a, b))] = _py_jaccard(sa, sb)
    must = {p for p, s in sims.items() if s >= 0.8}
    assert len(must & set(got)) >= 0.95 * len(must)
    assert all(sims[p] >= 0.6 and abs(sims[p] - s) <= 0.1 for p, s in got.items())
    return must


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_near_duplicates_recall_and_precision(spark, data_root, folder):
    from mendspark.sources.tables import Tables
    base = f"{data_root}/{folder}"
    rows = [(r.complaint_id, r.customer_id, r.text)
            for r in Tables(spark, base).complaint.select("complaint_id", "customer_id", "text").collect()]
    result = plans.complaint_near_duplicates(spark, base).collect()
    got = {(r.left_id, r.right_id): r.similarity for r in result}
    assert len(got) == len(result)
    _check_near_duplicates(rows, got)


def test_near_duplicates_copies_and_odd_texts(spark):
    from mendspark.operators.textmining import near_duplicate_texts
    # Made-up complaint texts: three copies of one text, a near copy, a different text, empty and
    # NULL texts, and a row without a customer.
    base = "the technician arrived late and the replacement part was the wrong model for this unit"
    rows = [(1, 10, base), (2, 10, base.upper()), (3, 10, "  " + base), (4, 10, base + " again"),
            (5, 10, "billing was wrong twice"), (6, 10, ""), (7, 10, ""), (8, 10, None), (9, 10, None),
            (10, None, base), (11, 20, base)]
    df = spark.createDataFrame(rows, "complaint_id long, customer_id long, text string")
    result = near_duplicate_texts(df, "complaint_id", "text", "customer_id").collect()
    got = {(r.left_id, r.right_id): r.similarity for r in result}
    assert len(got) == len(result)
    must = _check_near_duplicates(rows, got)
    assert must <= set(got)
    assert {(1, 2), (1, 3), (2, 3), (6, 7), (8, 9)} <= set(got)


def test_complaint_texts_are_not_broadcast(spark):
    from mendspark.operators.textmining import near_duplicate_texts
    # Made-up complaint texts: two copies of one text and a near copy.
    base = "the technician arrived late and the replacement part was the wrong model for this unit"
    folder, rows = new_run_dir(spark, "test"), [(1, 10, base), (2, 10, base), (3, 10, base + " again")]
    spark.createDataFrame(rows, "complaint_id long, customer_id long, text string").write.parquet(folder)
    found = near_duplicate_texts(spark.read.parquet(folder), "complaint_id", "text", "customer_id")
    assert {(r.left_id, r.right_id) for r in found.collect()} == {(1, 2), (1, 3), (2, 3)}
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_category_model_beats_baseline(spark, sf001):
    from mendspark.sources.tables import Tables
    pred = plans.complaint_category_model(spark, sf001)
    truth = Tables(spark, sf001).complaint.select("complaint_id", "category")
    rows = pred.join(truth, "complaint_id").collect()
    assert all(r.predicted_category in {"delay", "quality", "billing", "staff", "parts"} for r in rows)
    hold = [r for r in rows if r.is_holdout]
    acc = sum(r.predicted_category == r.category for r in hold) / len(hold)
    train = [r.category for r in truth.collect() if r.category is not None and r.complaint_id % 5 != 0]
    common = max(set(train), key=train.count)
    baseline = sum(r.category == common for r in hold) / len(hold)
    assert acc >= 0.7 and acc >= baseline + 0.3
    unlabelled = truth.where("category IS NULL").count()
    assert len(rows) == unlabelled + len(hold)


def _orders(spark, rows):
    return spark.createDataFrame(
        [(w, f"R{w}", 1, 1, 9, "P1", status, "x", T0, T0, closed) for w, status, closed in rows], SCHEMAS["work_order"])


def test_first_time_fix_counts_resent_dispatches_once(spark):
    closed = T0 + dt.timedelta(days=3)
    ev = _events(spark, [
        # order 5: one dispatch re-sent twice, then accepted by technician 7 -> a first-time fix
        (1, 5, "dispatched", T0, T0, 1, None), (1, 5, "dispatched", T0, T0, 1, None),
        (2, 5, "accepted", T0 + dt.timedelta(hours=1), T0, 7, None),
        # order 6: two dispatches; the first acceptance without a technician is passed over
        (3, 6, "dispatched", T0, T0, 1, None), (4, 6, "dispatched", T0 + dt.timedelta(hours=2), T0, 1, None),
        (5, 6, "accepted", T0 + dt.timedelta(hours=1), T0, None, None),
        (6, 6, "accepted", T0 + dt.timedelta(hours=3), T0, 7, None),
        # order 8 is still open; order 9 closed but never accepted
        (7, 8, "accepted", T0, T0, 7, None), (8, 9, "dispatched", T0, T0, 1, None)])
    wo = _orders(spark, [(5, "closed", closed), (6, "Closed ", closed), (8, "open", None), (9, "closed", closed)])
    (row,) = svc.first_time_fix_rate(ev, wo).collect()
    assert (row.operator_id, row.month, row.closed_orders, row.first_time_fixes, row.first_time_fix_rate) == \
        (7, dt.date(2022, 3, 1), 2, 1, 0.5)


def test_price_gap_edges(spark):
    from mendspark.operators import materials
    periods = spark.createDataFrame(
        [(100, dt.date(2022, 2, 1), dt.date(2022, 3, 1), None), (100, dt.date(2022, 3, 1), None, None)],
        "item_id long, valid_from date, valid_to date, unit_price decimal(18,2)")
    lines = spark.createDataFrame(
        [(5, 1, 100, 2, "EA", dt.date(2022, 1, 31), False, "W"),   # before the first period: a gap
         (5, 2, 100, 3, "EA", dt.date(2022, 3, 1), True, "W"),     # starts the second period: priced
         (5, 3, 200, 4, "EA", dt.date(2022, 3, 1), None, "W"),     # item without periods: a gap
         (6, 1, 200, 5, "EA", dt.date(2022, 3, 1), False, "W")],   # order 6 is closed: ignored
        SCHEMAS["material_line"])
    wo = _orders(spark, [(5, " Open", None), (6, "closed", T0)])
    got = {(r.item_id, r.lines, r.quantity, r.work_orders, r.earliest_needed_on)
           for r in materials.price_gap_report(lines, wo, periods).collect()}
    assert got == {(100, 1, 2, 1, dt.date(2022, 1, 31)), (200, 1, 4, 1, dt.date(2022, 3, 1))}


def test_complaint_staff_monthly_first_responses(spark):
    t0 = dt.datetime(2022, 3, 31, 23, 0)
    actions = spark.createDataFrame([
        (1, 100, 7, "call", t0, 1, None),                              # first on complaint 100
        (2, 100, 7, "visit", t0, 2, None),                             # same time, larger id: not first
        (3, 100, 7, "call", t0 + dt.timedelta(hours=2), 1, None),      # April, not first
        (4, 200, 8, "call", t0 + dt.timedelta(hours=3), 2, None),      # first on complaint 200, April
        (5, None, 9, "note", t0, 2, None),                             # names no complaint
    ], SCHEMAS["complaint_action"])
    rows = {(r.staff_id, r.month): (r.actions, r.complaints, r.first_responses)
            for r in comp.complaint_staff_monthly(actions).collect()}
    assert rows == {(1, dt.date(2022, 3, 1)): (1, 1, 1), (2, dt.date(2022, 3, 1)): (2, 1, 0),
                    (1, dt.date(2022, 4, 1)): (1, 1, 0), (2, dt.date(2022, 4, 1)): (1, 1, 1)}


def test_status_table_is_replaced_by_each_run(spark, sf0001):
    out = new_run_dir(spark, "test")
    first = normalize_rows(plans.run_work_order_status_snapshot(spark, sf0001, out).collect())
    assert normalize_rows(plans.run_work_order_status_snapshot(spark, sf0001, out).collect()) == first
    assert normalize_rows(spark.read.parquet(f"{out}/work_order_status").collect()) == first
