"""Survival of repairs, conformance to the process, prices as known then, and shifts of the complaint level."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from mendspark.operators import assignment, change_points, process
from mendspark.plans import insight
from mendspark.session import new_run_dir
from mendspark.sources.tables import SCHEMAS, Tables
from tests.conftest import assert_matches_sql

NOON = dt.datetime(2022, 1, 1, 12)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(insight.repair_time_survival, insight.REPAIR_TIME_SURVIVAL_SQL),
                                      (insight.price_known_at, insight.PRICE_KNOWN_AT_SQL)])
def test_matches_sql(spark, data_root, folder, job, sql):
    assert_matches_sql(job(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", sql)


def test_survival_counts_open_orders_until_they_were_last_seen(spark):
    def order(opened: float, closed: float | None, priority: str | None = " p1") -> tuple:
        at = [None if d is None else NOON + dt.timedelta(days=d) for d in (opened, closed)]
        return None, None, None, None, None, priority, None, None, at[0], None, at[1]

    # As of day 10: ended at ages 2, 2 and 5; still open at ages 3 and 10; closed later; opened later; closed before opening.
    rows = [order(0, 2), order(1, 3.9), order(0, 5), order(7, None), order(0, 11), order(11, 12), order(4, 3, None)]
    found = process.still_open_share(spark.createDataFrame(rows, SCHEMAS["work_order"]), NOON + dt.timedelta(days=10))
    got = [tuple(row) for row in found.orderBy("priority_norm", "day").collect()]
    assert [row[:4] for row in got] == [("P1", 2, 2, 5), ("P1", 5, 1, 2), ("UNKNOWN", 0, 1, 1)]
    assert [round(row[4], 9) for row in got] == [0.6, 0.3, 0.0]


def plain_deviations(steps: tuple[str, ...]) -> int:
    """The fewest insertions and removals, by comparing with every allowed order of steps of a sufficient length."""
    def apart(a, b) -> int:
        common = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, j in itertools.product(range(len(a)), range(len(b))):
            common[i + 1][j + 1] = common[i][j] + 1 if a[i] == b[j] else max(common[i][j + 1], common[i + 1][j])
        return len(a) + len(b) - 2 * common[-1][-1]

    allowed = []
    for pairs in range(len(steps) // 2 + 2):
        walk = ("dispatched", "rejected") * pairs + ("dispatched", "accepted")
        allowed += [(*walk[:k], "prepared", *walk[k:]) for k in range(len(walk) + 1)]
    return min(apart(steps, walk) for walk in allowed)


def test_deviations_are_the_fewest_edits(spark):
    kinds = ("dispatched", "accepted", "rejected", "prepared", "other")
    cases = [c for n in range(5) for c in itertools.product(kinds, repeat=n)]
    orders = [(k, None, None, None, None, None, "Closed ", None, None, None, None) for k in range(len(cases))]
    # Each event is sent twice, and the later ones come first.
    events = [(100 * k + i, k, step, NOON + dt.timedelta(hours=i), NOON, None, None)
              for k, case in enumerate(cases) for i, step in reversed(list(enumerate(case)))] * 2
    found = process.process_conformance(spark.createDataFrame(orders, SCHEMAS["work_order"]),
                                        spark.createDataFrame(events, SCHEMAS["process_event"]))
    got = {row.work_order_id: (row.steps, row.deviations) for row in found.collect()}
    assert got == {k: (" > ".join(case) if case else None, plain_deviations(case)) for k, case in enumerate(cases)}


def test_every_closed_order_is_measured(spark, odd):
    closed = Tables(spark, odd).work_order.where(F.lower(F.trim("status")) == "closed")
    assert insight.process_conformance(spark, odd).count() == closed.count()


def total_cost(counts, starts) -> float:
    total = 0.0
    for start, end in zip(starts, [*starts[1:], len(counts)]):
        events = sum(counts[start:end])
        total += change_points.PERIOD_COST + (events * math.log((end - start) / events) if events else 0)
    return total


def test_division_is_the_cheapest_of_all():
    random = np.random.default_rng(3)
    for _ in range(20):
        counts = random.poisson(np.repeat(random.choice([0, 1, 15], 4), 3))
        cheapest = min(total_cost(counts, [0, *cuts]) for n in range(12) for cuts in itertools.combinations(range(1, 12), n))
        assert math.isclose(total_cost(counts, change_points.best_division(counts)), cheapest, abs_tol=1e-9)


def test_periods_cover_each_day_once_and_find_a_shift(spark):
    first, last = dt.date(2022, 1, 1), dt.date(2022, 3, 1)
    rows = [(1, first + dt.timedelta(d)) for d in range(60) for _ in range(2 if d < 30 else 9)]
    rows += [(2, last), (None, first), (3, first - dt.timedelta(1)), (1, None)]
    found = change_points.steady_periods(spark.createDataFrame(rows, "company_id int, day date"), "company_id", "day", first, last, "events")
    got = {(row.company_id, row.first_day): row for row in found.collect()}
    assert [(c, d) for c, d in sorted(got) if c == 1] == [(1, first), (1, dt.date(2022, 1, 31))]
    assert got[1, first].per_day == 2 and got[1, dt.date(2022, 1, 31)].events == 270
    assert sum((row.last_day - row.first_day).days + 1 for row in got.values() if row.company_id == 2) == 60 and {c for c, _ in got} == {1, 2}


def test_complaint_periods_hold_all_counted_complaints(spark, sf001):
    found = insight.complaint_change_points(spark, sf001)
    t = Tables(spark, sf001)
    counted = (t.complaint.join(t.work_order.select("work_order_id"), "work_order_id", "left_semi")
               .where(F.to_date("recorded_at").between(*map(F.lit, insight.HISTORY))).count())
    assert found.agg(F.sum("complaints")).first()[0] == counted > 0
    days = found.groupBy("company_id").agg(F.sum(F.datediff("last_day", "first_day") + 1).alias("days"))
    assert days.where("days <> 546").count() == 0


def largest_assignment(candidates: dict[int, list[int]], capacity: int) -> int:
    """How many orders can be assigned at most, by searching a chain of moves for each."""
    held: dict[int, list[int]] = {}

    def place(order: int, tried: set[int]) -> bool:
        for worker in candidates[order]:
            if worker in tried:
                continue
            tried.add(worker)
            mine = held.setdefault(worker, [])
            if len(mine) < capacity:
                mine.append(order)
                return True
            for k, other in enumerate(mine):
                if place(other, tried):
                    mine[k] = order
                    return True
        return False

    return sum(place(order, set()) for order in candidates)


def check_assignment(found, candidates: dict[int, list[int]], capacity: int) -> None:
    assigned = {row[0]: row[1] for row in found}
    assert len(assigned) == len(found) and all(worker in candidates[order] for order, worker in assigned.items())
    assert max(collections.Counter(assigned.values()).values(), default=0) <= capacity
    assert len(assigned) >= int(0.99 * largest_assignment(candidates, capacity))


@pytest.mark.parametrize("seed", range(3))
def test_auction_assigns_nearly_as_many_as_possible(spark, seed):
    random = np.random.default_rng(seed)
    known = {g: random.choice(40, random.integers(1, 4), replace=False, p=np.arange(1, 41) / 820).tolist() for g in range(150)}
    known[0] = [0]  # a third of all orders belong to one customer, whom one technician knows
    orders = [(k, 0 if k % 3 == 0 else int(random.integers(1, 160))) for k in range(300)]
    found = assignment.assign(spark.createDataFrame(orders, "`order` long, `group` long"),
                              spark.createDataFrame([(g, w) for g, ws in known.items() for w in ws], "`group` long, worker long"), 5)
    check_assignment(found.collect(), {k: known.get(g, []) for k, g in orders}, 5)


def test_auction_moves_orders_along_a_chain(spark):
    # Technician k knows customers k and k + 1: only one assignment serves all, and it forces every choice.
    orders = spark.createDataFrame([(k, k) for k in range(9)], "`order` long, `group` long")
    knows = spark.createDataFrame([(k, k - 1) for k in range(1, 9)] + [(k, k) for k in range(9)], "`group` long, worker long")
    assert assignment.assign(orders, knows, 1).count() == 9
    assert assignment.assign(orders, knows.limit(0), 1).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_waiting_orders_go_to_technicians_who_know_the_customer(spark, data_root, folder):
    t, found = Tables(spark, f"{data_root}/{folder}"), insight.order_technician_matching(spark, f"{data_root}/{folder}").collect()
    accepted = t.process_event.where("step = 'accepted'").select("work_order_id", "operator_id").distinct().toPandas()
    orders = t.work_order.selectExpr("work_order_id", "customer_id", "lower(trim(status)) = 'open' AS open").toPandas()
    knows = accepted.dropna().merge(orders).groupby("customer_id")["operator_id"].agg(lambda ids: sorted(set(ids)))
    waiting = orders[orders["open"] & ~orders["work_order_id"].isin(accepted["work_order_id"])]
    candidates = {row.work_order_id: knows.get(row.customer_id, []) for row in waiting.itertuples()}
    assert {row.work_order_id: row.candidates for row in found} == {order: len(ids) for order, ids in candidates.items()}
    check_assignment([(row.work_order_id, row.operator_id) for row in found if row.operator_id is not None], candidates, 10)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_customers_of_any_period_are_close_to_exact(spark, data_root, folder):
    orders = Tables(spark, f"{data_root}/{folder}").work_order.selectExpr("company_id", "customer_id", "to_date(opened_at) AS day").toPandas()
    found = insight.distinct_customers_any_period(spark, f"{data_root}/{folder}").toPandas()
    days = [insight.HISTORY[0] + dt.timedelta(d) for d in range(546)]
    want = {}
    for company, rows in [(None, orders), *orders.groupby("company_id")]:
        at = np.array([(d - days[0]).days for d in rows["day"]])
        for end, length in itertools.product(range(546), (7, 30, 365)):
            kept = rows["customer_id"].to_numpy()[(at <= end) & (at > end - length)]
            if len(kept):
                want[company, days[end], length] = len(kept), len(set(kept))
    got = {(None if math.isnan(row.company_id) else int(row.company_id), row.day, row.period_days): row for row in found.itertuples()}
    assert got.keys() == want.keys() and len(got) == len(found)
    for key, (count, customers) in want.items():
        assert got[key].orders == count and abs(got[key].est_customers - customers) <= max(2, 0.05 * customers)


def test_a_later_day_leaves_stored_summaries_alone(spark, sf0001):
    path, orders = f"{new_run_dir(spark, 'test_summaries')}/summary", Tables(spark, sf0001).work_order
    first = insight.add_daily_summaries(orders.where("opened_at < '2021-06-01'"), path).collect()
    files = set(spark.read.parquet(path).inputFiles())
    everything = insight.add_daily_summaries(orders, path)
    assert files < set(everything.inputFiles()) and len(everything.where("day < '2021-06-01'").collect()) == len(first)
    assert everything.agg(F.sum("orders")).first()[0] == orders.count()
    assert insight.add_daily_summaries(orders, path).count() == everything.count()
