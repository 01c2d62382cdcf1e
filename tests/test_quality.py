"""Quality reports, duplicate matching and clusters."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from mendspark.operators import clusters, quality
from mendspark.plans import quality as plans
from mendspark.session import new_run_dir
from mendspark.sources.tables import SCHEMAS
from tests.conftest import assert_matches_sql

CASES = [
    (plans.referential_integrity_report, plans.REFERENTIAL_INTEGRITY_REPORT_SQL),
    (plans.target_fit_check_items, plans.TARGET_FIT_CHECK_ITEMS_SQL),
    (plans.environment_diff_customers, plans.ENVIRONMENT_DIFF_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_profile_matches_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_matches_sql(plans.master_profile(spark, base), base, plans.MASTER_PROFILE_SQL)


def test_environment_diff_null_handling(spark):
    left = spark.createDataFrame([(1, None, "a"), (2, None, "b"), (3, "x", "c")], "k int, x string, y string")
    right = spark.createDataFrame([(1, None, "a"), (2, "v", "b"), (4, "x", "c")], "k int, x string, y string")
    got = {r.k: (r.status, r.changed_columns) for r in quality.environment_diff(left, right, "k", ["y", "x"]).collect()}
    assert got == {2: ("changed", ["x"]), 3: ("only_left", []), 4: ("only_right", [])}
    assert quality.environment_diff(left, left, "k", ["x", "y"]).count() == 0


def _brute_pairs(rows, k):
    def lev(a, b):
        prev = list(range(len(b) + 1))
        for i, ca in enumerate(a, 1):
            cur = [i]
            for j, cb in enumerate(b, 1):
                cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
            prev = cur
        return prev[-1]
    out = set()
    for (b1, i1, n1), (b2, i2, n2) in itertools.combinations(rows, 2):
        if b1 == b2 and n1 is not None and n2 is not None:
            d = lev(n1, n2)
            if d <= k:
                out.add((b1, min(i1, i2), max(i1, i2), d))
    return out


@pytest.mark.parametrize("job,block_cols,id_col,k", [
    (plans.customer_duplicate_candidates, ["company_id"], "customer_id", 1),
    (plans.supplier_duplicate_candidates, ["company_id"], "supplier_id", 2),
    (plans.item_duplicate_candidates, ["brand", "category"], "item_id", 1),
])
def test_duplicates_against_brute_force(spark, sf001, job, block_cols, id_col, k):
    from mendspark.functions.text import match_name
    from mendspark.operators import master as m
    from mendspark.sources.tables import Tables
    t = Tables(spark, sf001)
    master = {"customer_id": lambda: m.customer_master_init(t.customer_rev, t.company),
              "supplier_id": lambda: m.supplier_master_init(t.supplier_rev, t.company),
              "item_id": lambda: m.item_master_init(t.item_rev)}[id_col]()
    rows = [(tuple(r[c] for c in block_cols), r[id_col], r["m"])
            for r in master.select(*block_cols, id_col, match_name("name").alias("m")).collect()]
    want = {(blk, a, b, d) for blk, a, b, d in _brute_pairs(rows, k)}
    got = {(tuple(r[c] for c in block_cols), r.left_id, r.right_id, r.distance)
           for r in job(spark, sf001).collect()}
    assert got == want


def _union_find(pairs) -> dict:
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    roots = {x: find(x) for x in list(parent)}
    sizes = {}
    for root in roots.values():
        sizes[root] = sizes.get(root, 0) + 1
    return {x: (root, sizes[root]) for x, root in roots.items()}


@pytest.mark.parametrize("pairs_job,clusters_job,id_col", [
    (plans.item_duplicate_candidates, plans.item_duplicate_clusters, "item_id"),
    (plans.customer_duplicate_candidates, plans.customer_duplicate_clusters, "customer_id"),
])
def test_clusters_match_union_find(spark, sf001, pairs_job, clusters_job, id_col):
    pairs = pairs_job(spark, sf001).select("left_id", "right_id").collect()
    got = {r[id_col]: (r.cluster_id, r.cluster_size) for r in clusters_job(spark, sf001).collect()}
    assert got == _union_find(pairs)


def test_clusters_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 101), (102, 101)], "a long, b long")
    got = {r.id: (r.cluster_id, r.cluster_size) for r in clusters.connected_components(links, "a", "b").collect()}
    assert all(got[i] == (1, 40) for i in range(1, 41))
    assert got[102] == (100, 3) and got[101] == (100, 3)


def test_column_profile_distinct_counts_follow_value_equality(spark):
    from pyspark.sql import functions as F

    from mendspark.operators.quality import column_profile
    rows = [(0.0, b"\x00\xff", [1, 2]), (-0.0, b"\x00\xff", [1, 2]), (float("nan"), None, [2, 1]),
            (float("nan"), b"", None), (1.5, b"\x01", [1]), (None, b"\x01", [1])]
    df = spark.createDataFrame(rows, "x double, b binary, a array<int>")
    got = {r.column_name: (r.row_count, r.null_count, r.distinct_count) for r in column_profile(df, "t").collect()}
    want = df.agg(*[F.count_distinct(c).alias(c) for c in df.columns]).first().asDict()
    nulls = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in df.columns]).first().asDict()
    assert got == {c: (6, nulls[c], want[c]) for c in df.columns}


def test_referential_integrity_counts_each_reference(spark):
    parent = spark.createDataFrame([(1,), (2,), (2,), (None,)], "id bigint")
    other = spark.createDataFrame([(10,)], "code int")
    child = spark.createDataFrame(
        [(1, 10), (1, 10), (3, 11), (3, None), (None, None), (4, 11)] + [(2, 10)] * 50,
        "pid bigint, code int")
    empty = spark.createDataFrame([(None,)], "pid bigint")
    rows = {r.reference: (r.child_rows, r.orphan_rows, r.orphan_keys)
            for r in quality.referential_integrity([
                (child, "c", "pid", parent, "p", "id"),
                (child, "c", "code", other, "o", "code"),
                (empty, "e", "pid", parent, "p", "id"),
            ]).collect()}
    assert rows == {"c.pid -> p.id": (55, 3, 2), "c.code -> o.code": (54, 2, 1), "e.pid -> p.id": (0, 0, 0)}


def test_masters_that_do_not_fit_the_target(spark):
    # Names, numbers and prices made up for the test, one per kind of problem.
    folder, t = new_run_dir(spark, "test"), dt.datetime(2021, 1, 1)
    tables = {
        "company": [(1, "C001", "One", "east", None, True)],
        "customer_rev": [(5_000_000_000, 1, "n" * 26, 1, None, "p" * 21, "a" * 101, t), (7, 1, "fits", 1, "s", None, None, t)],
        "supplier_rev": [(8, 1, "ok", 1, None, t)],
        "price_rev": [(9, "1752-12-31", "5000.00", "CNY", 1, "f", t), (9, "2021-01-01", "4999.99", "CNY", 2, "f", t)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    found = sorted((r.entity, r.record_id, r.column_name, r.problem, r.value) for r in plans.target_fit_check_masters(spark, folder).collect()
                   if r.value)
    big = 5_000_000_000
    assert found == [("customer", big, "address", "too_long", "a" * 101), ("customer", big, "customer_id", "out_of_range", str(big)),
                     ("customer", big, "name", "too_long", "n" * 26), ("customer", big, "phone", "too_long", "p" * 21),
                     ("price", 9, "unit_price", "out_of_range", "5000.00"), ("price", 9, "valid_from", "out_of_range", "1752-12-31")]
    missing = {(r.record_id, r.column_name) for r in plans.target_fit_check_masters(spark, folder).where("value IS NULL").collect()}
    assert missing == {(big, "segment"), (8, "tax_no")}
