"""Laws the jobs must keep whatever the data: idempotence, kept row counts, conservation, and results that
do not depend on how Spark partitions the work."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from mendspark.functions.text import standardize
from mendspark.operators import claims as claim_ops
from mendspark.operators import master as ops
from mendspark.operators import quality
from mendspark.operators import rollout as rollout_ops
from mendspark.plans import claims, master, quality as quality_plans, rollout, service
from mendspark.sources.storage import publish_partitions
from mendspark.sources.tables import Tables
from tests.conftest import normalize_rows


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return Tables(spark, sf001)


def test_standardize_is_idempotent(spark):
    rng = random.Random(7)
    alphabet = "aZ9 \t　Ａａ０！～张三-_.,"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(2000)] + [None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(standardize("t").alias("once"))
    assert df.where(~standardize("once").eqNullSafe(F.col("once"))).count() == 0


def test_apply_changes_twice_changes_nothing(tables):
    base = ops.customer_master_init(tables.customer_rev, tables.company)
    once = ops.customer_apply_changes(base, tables.customer_change)
    twice = ops.customer_apply_changes(once, tables.customer_change)
    assert normalize_rows(once.collect()) == normalize_rows(twice.collect())


def test_publish_twice_leaves_the_same_table(spark, tables, tmp_path):
    path = str(tmp_path / "customers")
    batch = ops.customer_master_init(tables.customer_rev, tables.company)
    publish_partitions(batch, path, ["company_id"])
    first = normalize_rows(spark.read.parquet(path).collect())
    publish_partitions(batch, path, ["company_id"])
    assert normalize_rows(spark.read.parquet(path).collect()) == first


def test_validation_lookup_and_routing_keep_every_row(tables):
    assert ops.customer_validate(tables.customer_rev, tables.company).count() <= tables.customer_rev.count()
    checked = ops.customer_checked(tables.customer_rev, tables.company)
    assert checked.count() == tables.customer_rev.count()
    periods = ops.price_master_init(tables.price_rev)
    assert ops.price_lookup(tables.material_line, periods).count() == tables.material_line.count()
    assert (rollout_ops.rollout_route(tables.work_order, tables.company, rollout.GLOBAL_ON).count()
            == tables.work_order.count())


def test_price_periods_never_overlap(tables):
    periods = ops.price_master_init(tables.price_rev)
    p1, p2 = periods.alias("p1"), periods.alias("p2")
    overlapping = p1.join(p2, (F.col("p1.item_id") == F.col("p2.item_id"))
                          & (F.col("p1.valid_from") < F.col("p2.valid_from"))
                          & (F.col("p1.valid_to").isNull() | (F.col("p2.valid_from") < F.col("p1.valid_to"))))
    assert overlapping.count() == 0
    assert periods.where(F.col("valid_to") <= F.col("valid_from")).count() == 0
    assert periods.groupBy("item_id").agg(F.count(F.when(F.col("valid_to").isNull(), 1)).alias("open")) \
        .where(F.col("open") != 1).count() == 0


def test_consolidation_conserves_the_total_of_distinct_claims(tables):
    settled = claim_ops.reimbursement_consolidate(tables.claim).agg(F.sum("total")).first()[0]
    distinct = tables.claim.distinct().agg(F.sum("amount")).first()[0]
    assert settled == distinct


def test_environment_diff_of_a_table_with_itself_is_empty(tables):
    base = ops.customer_master_init(tables.customer_rev, tables.company)
    assert quality.environment_diff(base, base, "customer_id", quality_plans.ENVIRONMENT_DIFF_COLUMNS).count() == 0


PARTITION_SENSITIVE = [service.technician_sessions, service.repeat_repair_customers, service.complaint_followup,
                       service.complaint_backlog, service.top_technicians_monthly, service.dispatch_acceptance,
                       master.price_master_init, master.price_lookup_material_lines, claims.reimbursement_audit,
                       quality_plans.customer_duplicate_candidates, service.technician_first_time_fix_rate]


@pytest.mark.parametrize("job", [pytest.param(j, id=j.__name__) for j in PARTITION_SENSITIVE])
def test_results_do_not_depend_on_partitioning(spark, sf001, job):
    results = []
    for partitions in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.files.maxPartitionBytes", "64k" if partitions == "17" else "128m")
        try:
            results.append(normalize_rows(job(spark, sf001).collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert results[0] == results[1]
