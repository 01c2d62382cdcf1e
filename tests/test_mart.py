"""Reporting tables and the removal of personal data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mendspark.plans import mart
from mendspark.session import new_run_dir
from mendspark.sources.tables import Tables
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_facts_match_sql_and_have_their_dimensions(spark, data_root, folder):
    base, out = f"{data_root}/{folder}", new_run_dir(spark, "test_mart")
    facts = mart.run_service_reporting_mart(spark, base, out)
    assert_matches_sql(facts, base, mart.SERVICE_REPORTING_MART_SQL)
    for name, keys in (("customer", {"customer_id": "customer_id", "seq": "customer_seq"}), ("item", {"item_id": "item_id"}),
                       ("company", {"company_id": "company_id"})):
        dimension = spark.read.parquet(f"{out}/dim_{name}")
        assert dimension.count() == dimension.select(*keys).distinct().count()
        used = facts.select(*(F.col(theirs).alias(own) for own, theirs in keys.items())).dropna()
        assert used.join(dimension, list(keys), "left_anti").count() == 0
    assert spark.read.parquet(f"{out}/fact_work_order").select("month").distinct().count() > 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_erasure_takes_only_personal_data_of_deleted_customers(spark, data_root, folder):
    base, out, t = f"{data_root}/{folder}", new_run_dir(spark, "test_erasure"), Tables(spark, f"{data_root}/{folder}")
    assert_matches_sql(mart.run_customer_erasure(spark, base, out), base, mart.CUSTOMER_ERASURE_SQL)
    changes = t.customer_change.toPandas().sort_values("seq").drop_duplicates("customer_id", keep="last")
    deleted = changes[changes["op"] == "delete"]["customer_id"].tolist()
    assert deleted
    for name in mart.PERSONAL_TABLES:
        given, copy = getattr(t, name), spark.read.parquet(f"{out}/{name}").select(*getattr(t, name).columns)
        gone = F.col("customer_id").isin(deleted)
        assert copy.where(~gone).exceptAll(given.where(~gone)).count() == 0 and copy.count() == given.count()
        personal = [c for c in given.columns if c in mart.PERSONAL_COLUMNS]
        assert copy.where(gone).dropna("all", subset=personal).count() == 0 if personal else True
        assert copy.drop(*personal).exceptAll(given.drop(*personal)).count() == 0
