"""Data-quality and migration-check jobs: profiles, references, target fit, environment diff, duplicates."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mendspark.operators import clusters, matching, quality, range_diff
from mendspark.operators import master as master_ops
from mendspark.sources.storage import read_written, write_table
from mendspark.sources.tables import Tables

ID_RANGE = (1, 2_147_483_647)
# Limits of the target database per master: its key, value ranges, longest texts and columns that must have a value.
MASTER_TARGET_LIMITS = {
    "customer": ("customer_id", {"customer_id": ID_RANGE}, {"name": 25, "phone": 20, "address": 100}, ["segment"]),
    "supplier": ("supplier_id", {"supplier_id": ID_RANGE}, {"name": 25}, ["tax_no"]),
    "price": ("item_id", {"item_id": ID_RANGE, "unit_price": (None, Decimal("4999.99")),
                          "valid_from": (dt.date(1753, 1, 1), None)}, {}, []),
}

# Column limits of the target database's item table.
ITEM_TARGET_RANGES = {"item_id": (1, 2147483647)}
ITEM_TARGET_MAX_LENGTHS = {"item_code": 12, "name": 40, "brand": 20}
ITEM_TARGET_REQUIRED = ["category", "uom"]

ENVIRONMENT_DIFF_COLUMNS = ["name", "company_id", "segment", "phone", "address"]


def master_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile of every column of the four raw master tables."""
    t = Tables(spark, base_dir)
    return quality.master_profile({"customer_rev": t.customer_rev, "supplier_rev": t.supplier_rev,
                                   "item_rev": t.item_rev, "price_rev": t.price_rev})


def referential_integrity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose references point to nothing, for every reference between the raw tables."""
    t = Tables(spark, base_dir)
    # Each table is bound once, so the check reads it once as a child and once as a parent.
    wo, company, customers, suppliers = t.work_order, t.company, t.customer_rev, t.supplier_rev
    items, lines, complaints = t.item_rev, t.material_line, t.complaint
    return quality.referential_integrity([
        (wo, "work_order", "customer_id", customers, "customer_rev", "customer_id"),
        (wo, "work_order", "company_id", company, "company", "company_id"),
        (customers, "customer_rev", "company_id", company, "company", "company_id"),
        (suppliers, "supplier_rev", "company_id", company, "company", "company_id"),
        (items, "item_rev", "supplier_id", suppliers, "supplier_rev", "supplier_id"),
        (lines, "material_line", "item_id", items, "item_rev", "item_id"),
        (lines, "material_line", "work_order_id", wo, "work_order", "work_order_id"),
        (t.process_event, "process_event", "work_order_id", wo, "work_order", "work_order_id"),
        (t.claim, "claim", "work_order_id", wo, "work_order", "work_order_id"),
        (complaints, "complaint", "work_order_id", wo, "work_order", "work_order_id"),
        (t.complaint_action, "complaint_action", "complaint_id", complaints, "complaint", "complaint_id"),
    ])


def target_fit_check_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current item values that would not fit the target database's item columns."""
    items = master_ops.item_master_init(Tables(spark, base_dir).item_rev)
    return quality.target_fit_check(items, "item_id", ITEM_TARGET_RANGES, ITEM_TARGET_MAX_LENGTHS,
                                    ITEM_TARGET_REQUIRED)


def target_fit_check_masters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer, supplier and price values that would not fit the target database's columns."""
    t = Tables(spark, base_dir)
    masters = {
        "customer": master_ops.customer_master_init(t.customer_rev, t.company),
        "supplier": master_ops.supplier_master_init(t.supplier_rev, t.company),
        "price": master_ops.price_master_init(t.price_rev),
    }
    found = None
    for entity, (key, ranges, lengths, required) in MASTER_TARGET_LIMITS.items():
        own = masters[entity].withColumn("_from", F.col("valid_from") if entity == "price" else F.lit(None).cast("date"))
        own = own.withColumn("_id", F.col(key))
        rows = quality.target_fit_check(own, ["_id", "_from"], ranges, lengths, required).select(
            F.lit(entity).alias("entity"), F.col("_id").alias("record_id"), F.col("_from").alias("valid_from"),
            "column_name", "problem", "value")
        found = rows if found is None else found.unionByName(rows)
    return found


def environment_diff_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Production (caught-up) customer snapshot against the test copy (initial master)."""
    t = Tables(spark, base_dir)
    initial = master_ops.customer_master_init(t.customer_rev, t.company)
    production = master_ops.customer_apply_changes(initial, t.customer_change)
    return quality.environment_diff(production, initial, "customer_id", ENVIRONMENT_DIFF_COLUMNS)


def run_environment_range_diff(production: DataFrame, test: DataFrame, out_dir: str) -> DataFrame:
    """Ranges of order ids in which two environments' work orders differ, and how many orders do.

    Stores each environment's range summaries under ``out_dir``; orders are compared only where these differ.
    """
    stored = []
    for name, orders in (("production", production), ("test", test)):
        path, summaries = f"{out_dir}/summary_{name}", range_diff.range_summaries(orders, "work_order_id")
        write_table(summaries, path, ["width"])
        stored.append(read_written(orders.sparkSession, path, summaries.schema))
    return range_diff.range_diff(production, test, range_diff.differing_ranges(*stored), "work_order_id", "differing_orders")


def customer_duplicate_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Possible duplicate customers within a company: names at most one edit apart."""
    t = Tables(spark, base_dir)
    master = master_ops.customer_master_init(t.customer_rev, t.company)
    return (matching.near_duplicate_pairs(master, "customer_id", "name", ["company_id"], 1)
            .select("company_id", "left_id", "right_id", "distance"))


def supplier_duplicate_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Possible duplicate suppliers within a company: names at most two edits apart."""
    t = Tables(spark, base_dir)
    master = master_ops.supplier_master_init(t.supplier_rev, t.company)
    return (matching.near_duplicate_pairs(master, "supplier_id", "name", ["company_id"], 2)
            .select("company_id", "left_id", "right_id", "distance"))


def item_duplicate_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Possible duplicate items with equal brand and category: names at most one edit apart."""
    master = master_ops.item_master_init(Tables(spark, base_dir).item_rev)
    return (matching.near_duplicate_pairs(master, "item_id", "name", ["brand", "category"], 1)
            .select("brand", "category", "left_id", "right_id", "distance"))


def customer_duplicate_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers linked by duplicate-candidate pairs, grouped into clusters named by the smallest id."""
    t = Tables(spark, base_dir)
    return duplicate_customer_clusters(master_ops.customer_master_init(t.customer_rev, t.company))


def duplicate_customer_clusters(customers: DataFrame) -> DataFrame:
    """Clusters of ``customers`` within a company whose names are at most one edit apart."""
    links = matching.near_duplicate_links(customers, "customer_id", "name", ["company_id"], 1)
    return (clusters.connected_components(links, "left_id", "right_id")
            .select(F.col("id").alias("customer_id"), "cluster_id", "cluster_size"))


def item_duplicate_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items linked by duplicate-candidate pairs, grouped into clusters named by the smallest id."""
    master = master_ops.item_master_init(Tables(spark, base_dir).item_rev)
    links = matching.near_duplicate_links(master, "item_id", "name", ["brand", "category"], 1)
    return (clusters.connected_components(links, "left_id", "right_id")
            .select(F.col("id").alias("item_id"), "cluster_id", "cluster_size"))


def _profile_sql(table: str, columns: list[str]) -> str:
    parts = []
    for c in columns:
        parts.append(f"""SELECT '{table}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count({c}) AS BIGINT) AS null_count, CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_count,
       CAST(min({c}) AS VARCHAR) AS min_value, CAST(max({c}) AS VARCHAR) AS max_value FROM {table}""")
    return "\nUNION ALL\n".join(parts)


MASTER_PROFILE_SQL = "\nUNION ALL\n".join([
    _profile_sql("customer_rev", ["customer_id", "seq", "name", "company_id", "segment", "phone", "address",
                                  "updated_at"]),
    _profile_sql("supplier_rev", ["supplier_id", "seq", "name", "company_id", "tax_no", "updated_at"]),
    _profile_sql("item_rev", ["item_id", "seq", "item_code", "name", "brand", "category", "uom", "supplier_id",
                              "updated_at"]),
    _profile_sql("price_rev", ["item_id", "valid_from", "unit_price", "currency", "seq", "source_file",
                               "loaded_at"]),
])


def _ref_sql(ctab: str, ccol: str, ptab: str, pcol: str) -> str:
    return f"""SELECT '{ctab}.{ccol} -> {ptab}.{pcol}' AS reference, CAST(count(*) AS BIGINT) AS child_rows,
       CAST(count(*) FILTER (WHERE p.v IS NULL) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT c.{ccol}) FILTER (WHERE p.v IS NULL) AS BIGINT) AS orphan_keys
FROM {ctab} c LEFT JOIN (SELECT DISTINCT {pcol} AS v FROM {ptab}) p ON c.{ccol} = p.v
WHERE c.{ccol} IS NOT NULL"""


REFERENTIAL_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join([
    _ref_sql("work_order", "customer_id", "customer_rev", "customer_id"),
    _ref_sql("work_order", "company_id", "company", "company_id"),
    _ref_sql("customer_rev", "company_id", "company", "company_id"),
    _ref_sql("supplier_rev", "company_id", "company", "company_id"),
    _ref_sql("item_rev", "supplier_id", "supplier_rev", "supplier_id"),
    _ref_sql("material_line", "item_id", "item_rev", "item_id"),
    _ref_sql("material_line", "work_order_id", "work_order", "work_order_id"),
    _ref_sql("process_event", "work_order_id", "work_order", "work_order_id"),
    _ref_sql("claim", "work_order_id", "work_order", "work_order_id"),
    _ref_sql("complaint", "work_order_id", "work_order", "work_order_id"),
    _ref_sql("complaint_action", "complaint_id", "complaint", "complaint_id"),
])


def _item_master_sql() -> str:
    from mendspark.plans.master import ITEM_MASTER_INIT_SQL
    return ITEM_MASTER_INIT_SQL


TARGET_FIT_CHECK_ITEMS_SQL = f"""
WITH i AS ({_item_master_sql()})
SELECT item_id, 'item_id' AS column_name, 'out_of_range' AS problem, CAST(item_id AS VARCHAR) AS value
FROM i WHERE item_id NOT BETWEEN 1 AND 2147483647
UNION ALL SELECT item_id, 'item_code', 'too_long', item_code FROM i WHERE length(item_code) > 12
UNION ALL SELECT item_id, 'name', 'too_long', name FROM i WHERE length(name) > 40
UNION ALL SELECT item_id, 'brand', 'too_long', brand FROM i WHERE length(brand) > 20
UNION ALL SELECT item_id, 'category', 'null_not_allowed', NULL FROM i WHERE category IS NULL
UNION ALL SELECT item_id, 'uom', 'null_not_allowed', NULL FROM i WHERE uom IS NULL
"""


def _environment_diff_sql() -> str:
    from mendspark.plans.master import CUSTOMER_APPLY_CHANGES_SQL, CUSTOMER_MASTER_INIT_SQL
    diffs = ", ".join(f"CASE WHEN l.{c} IS DISTINCT FROM r.{c} THEN '{c}' END"
                      for c in sorted(ENVIRONMENT_DIFF_COLUMNS))
    return f"""
WITH l AS ({CUSTOMER_APPLY_CHANGES_SQL}), r AS ({CUSTOMER_MASTER_INIT_SQL}),
j AS (SELECT coalesce(l.customer_id, r.customer_id) AS customer_id, l.customer_id IS NOT NULL AS in_l,
             r.customer_id IS NOT NULL AS in_r,
             list_filter([{diffs}], lambda x: x IS NOT NULL) AS d
      FROM l FULL OUTER JOIN r ON l.customer_id = r.customer_id)
SELECT customer_id,
       CASE WHEN NOT in_r THEN 'only_left' WHEN NOT in_l THEN 'only_right' ELSE 'changed' END AS status,
       CASE WHEN in_l AND in_r THEN d ELSE CAST([] AS VARCHAR[]) END AS changed_columns
FROM j WHERE NOT in_l OR NOT in_r OR len(d) > 0
"""


ENVIRONMENT_DIFF_CUSTOMERS_SQL = _environment_diff_sql()

