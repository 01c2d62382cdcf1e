"""Merging duplicate customers and building masked test copies."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mendspark.operators import merging
from mendspark.operators.masking import masked
from mendspark.plans import customers as plans
from mendspark.plans.quality import customer_duplicate_clusters
from mendspark.session import new_run_dir
from mendspark.sources.tables import Tables


def test_survivor_takes_missing_values_and_orders_of_its_duplicates(spark):
    master = spark.createDataFrame(
        [(1, "Ann", 1, None, "p1", None), (2, "Anne", 1, "b", "p2", None), (3, "Ann", 1, "c", "p3", "street"),
         (7, "Bob", 2, None, "p7", None)],
        "customer_id long, name string, company_id int, segment string, phone string, address string")
    clusters = spark.createDataFrame([(c, 1, 3) for c in (1, 2, 3)], "customer_id long, cluster_id long, cluster_size long")
    rows = spark.createDataFrame([(10, 3), (11, 2), (12, 7), (13, 99)], "work_order_id long, customer_id long")
    mapping = merging.survivors(master, clusters)
    moved = merging.moved_to_survivor(rows, mapping)
    assert sorted(map(tuple, moved.collect())) == [(10, 1), (11, 1), (12, 7), (13, 99)]
    got = sorted(map(tuple, merging.merged_customers(master, mapping, moved, moved.limit(0)).collect()))
    assert got == [(1, "Ann", 1, "b", "p1", "street", 3, 2, 0), (7, "Bob", 2, None, "p7", None, 1, 1, 0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merge_keeps_every_customer_order_and_complaint(spark, data_root, folder):
    base, out = f"{data_root}/{folder}", new_run_dir(spark, "test_merge")
    t, merged = Tables(spark, base), plans.run_customer_merge_duplicates(spark, base, out)
    master = spark.read.parquet(f"{out}/customer")
    clusters = {r.customer_id: r.cluster_id for r in customer_duplicate_clusters(spark, base).collect()}
    ids = [r.customer_id for r in master.select("customer_id").collect()]
    assert {r.customer_id for r in merged.collect()} == {clusters.get(i, i) for i in ids}
    assert merged.agg(F.sum("merged_customers")).first()[0] == len(ids)
    for table, count in (("work_order", "work_orders"), ("complaint", "complaints")):
        given, moved = getattr(t, table), spark.read.parquet(f"{out}/{table}")
        known = given.join(master, "customer_id", "left_semi").count()
        assert merged.agg(F.sum(count)).first()[0] == known
        assert moved.drop("customer_id").exceptAll(given.drop("customer_id")).count() == 0
        assert moved.count() == given.count()


def test_masks_are_keyed_one_to_one_and_hide_the_secret(spark, capsys):
    df = spark.createDataFrame([(1, "Ann", "Ann"), (2, "ann", None), (3, "Ann", "")], "id int, name string, phone string")
    one, other = masked(df, ["name", "phone"], "made-up secret"), masked(df, ["name", "phone"], "another made-up one")
    a, b, c = one.orderBy("id").collect()
    assert a.name == c.name != b.name and b.phone is None and len({a.name, a.phone, c.phone}) == 3
    assert masked(df, ["name", "phone"], "made-up secret").orderBy("id").collect() == [a, b, c]
    assert not {r.name for r in other.collect()} & {a.name, b.name}
    one.explain("extended")
    assert "made-up secret" not in capsys.readouterr().out
    with pytest.raises(ValueError):
        masked(df, ["name"], "")


def test_copy_keeps_keys_and_drops_texts(spark, odd):
    out, t = new_run_dir(spark, "test_copy"), Tables(spark, odd)
    copy = plans.run_test_environment_copy(spark, odd, out, "made-up secret")
    assert copy.columns == ["customer_id", "company_id", "segment", "name", "phone", "address"]
    assert copy.count() == copy.select("customer_id").distinct().count() > 0
    for table, text in (("work_order", "fault_text"), ("complaint", "text")):
        written, given = spark.read.parquet(f"{out}/{table}"), getattr(t, table)
        assert written.where(F.col(text).isNotNull()).count() == 0
        assert written.drop(text).exceptAll(given.drop(text)).count() == 0 and written.count() == given.count()
