"""Rejected rows are kept in quarantine tables: exactly those that a plain SQL statement of the rules rejects."""

from __future__ import annotations

import pytest

from mendspark.plans import master, rollout
from mendspark.session import new_run_dir
from tests.conftest import assert_matches_sql, duckdb_rows

NO_NAME = master._std("name") + " IS NULL"
UNKNOWN_COMPANY = "(company_id IS NULL OR company_id NOT IN (SELECT company_id FROM company))"
CUSTOMERS = f"SELECT customer_id, seq FROM customer_rev WHERE {NO_NAME} OR {UNKNOWN_COMPANY}"
CASES = {
    "customers": (master.run_customer_master_init, "customer_quarantine", CUSTOMERS),
    "customer validation": (master.run_customer_validate, "customer_quarantine", CUSTOMERS),
    "suppliers": (master.run_supplier_master_init, "supplier_quarantine",
                  f"SELECT supplier_id, seq FROM supplier_rev WHERE {NO_NAME} OR {UNKNOWN_COMPANY}"),
    "items": (master.run_item_master_init, "item_quarantine",
              f"SELECT item_id, seq FROM item_rev WHERE {NO_NAME} OR category IS NULL"),
    "prices": (master.run_price_master_init, "price_quarantine",
               f"SELECT item_id, seq FROM ({master.PRICE_SHEET_LOAD_SQL}) p "
               "WHERE valid_from IS NULL OR unit_price IS NULL OR unit_price < 0"),
    "work orders": (rollout.run_work_order_intake, "work_order_quarantine",
                    "SELECT work_order_id, customer_id FROM work_order WHERE customer_id NOT IN "
                    f"(SELECT customer_id FROM customer_rev) OR {UNKNOWN_COMPANY}"),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("case", CASES)
def test_quarantine_holds_the_rejected_rows(spark, data_root, case, folder):
    run, table, sql = CASES[case]
    base, out = f"{data_root}/{folder}", new_run_dir(spark, "test_quarantine")
    run(spark, base, out)
    rejected = spark.read.parquet(f"{out}/{table}")
    assert_matches_sql(rejected.select(*duckdb_rows(base, sql)[0]), base, sql)
    assert rejected.count() > 0
