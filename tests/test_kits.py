"""Material kits: equal to intersecting all orders with each other."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from mendspark.operators import kits
from mendspark.operators.kits import _kits_of_sorted, closed_sets, material_kits
from mendspark.plans.insight import material_kits as kits_job
from mendspark.sources.tables import SCHEMAS, Tables


def plain_kits(orders: list[frozenset[int]], least_items: int = 3) -> dict[tuple[int, ...], int]:
    """Closed sets are the intersections of orders."""
    shared: set[frozenset[int]] = set()
    for order in orders:
        shared |= {order & other for other in shared} | {order}
    counts = {kit: sum(kit <= order for order in orders) for kit in shared if len(kit) >= least_items}
    return {tuple(sorted(kit)): n for kit, n in counts.items() if n >= 3}


def found_kits(df) -> dict[tuple[int, ...], int]:
    rows = df.collect()
    assert all(row.item_count == len(row["items"]) for row in rows)
    found = {tuple(row["items"]): row.work_orders for row in rows}
    assert len(found) == len(rows)
    return found


def lines(spark, orders):
    rows = [(k, n, item, 1, None, None, None, None) for k, order in enumerate(orders) for n, item in enumerate(order)]
    return spark.createDataFrame(rows * 2, SCHEMAS["material_line"])  # repeated lines don't matter


def test_closed_sets_count_equal_transactions():
    assert sorted(closed_sets([[1, 2], [1, 3]], [5, 2], 2)) == [([1], 7), ([1, 2], 5), ([1, 3], 2)]


@pytest.mark.parametrize("seed", range(3))
def test_kits_equal_those_of_all_intersections(spark, seed):
    random.seed(seed)
    orders = [frozenset(random.choices(range(12), weights=range(1, 13), k=random.randrange(1, 9))) for _ in range(80)]
    orders += [frozenset({20, 21, 22, 23})] * 3 + [frozenset({11, *range(30, 45)})] * 4
    assert found_kits(material_kits(lines(spark, orders))) == plain_kits(orders)


def test_many_items_are_mined_together():
    # Items 100 to 1099 are each on the same three orders as 1 and 2; item 1100 has too few orders.
    branches = [(item, [1, 2], 3) for item in range(100, 1100)] + [(1100, [1, 2], 2)]
    columns = {name: list(values) for name, values in zip(("item", "before", "orders"), zip(*branches))}
    mined = list(_kits_of_sorted(iter(pa.table(columns).to_batches(max_chunksize=400))))
    assert len(mined) <= 4
    found = [row for batch in mined for row in batch.to_pylist()]
    assert found == [{"ranked": [1, 2, item], "work_orders": 3} for item in range(100, 1100)]


@pytest.mark.parametrize("size", ["1", "7"])
def test_an_item_may_span_batches(spark, size):
    random.seed(9)
    orders = [frozenset(random.choices(range(12), k=random.randrange(1, 9))) for _ in range(80)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    try:
        assert found_kits(material_kits(lines(spark, orders))) == plain_kits(orders)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_kits_of_the_material_lines(spark, data_root, folder):
    rows = Tables(spark, f"{data_root}/{folder}").material_line.select("work_order_id", "item_id").toPandas()
    orders = [frozenset(int(i) for i in items) for items in rows.groupby("work_order_id")["item_id"].agg(set)]
    assert found_kits(kits_job(spark, f"{data_root}/{folder}")) == plain_kits(orders)


def test_lines_repeated_unevenly_and_missing_ids(spark):
    random.seed(4)
    orders = [frozenset(random.choices(range(12), k=random.randrange(1, 9))) for _ in range(80)]
    used = [(k, item) for k, order in enumerate(orders) for item in order for _ in range(random.choice([1, 1, 2, 30]))]
    used += [(None, 1), (1, None), (None, None)] * 3
    rows = [(order, n, item, 1, None, None, None, None) for n, (order, item) in enumerate(used)]
    assert found_kits(material_kits(spark.createDataFrame(rows, SCHEMAS["material_line"]))) == plain_kits(orders)


def test_lines_are_shuffled_twice_before_they_are_mined(spark, monkeypatch):
    """Once to the counts of their items and once to their orders; the others move counts and branches."""
    mined, store = [], kits.stored
    monkeypatch.setattr(kits, "stored", lambda df, job: mined.append(df) or store(df, job))
    material_kits(lines(spark, [[1, 2, 3]] * 3))
    plan = mined[0]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 5


def test_no_lines(spark):
    assert material_kits(lines(spark, [[1]]).limit(0)).count() == 0
