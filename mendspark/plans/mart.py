"""Reporting tables for the whole business, and the removal of personal data from stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mendspark.functions.joins import broadcast_if_small
from mendspark.functions.time import month_start
from mendspark.operators import master as ops
from mendspark.operators.claims import reimbursement_consolidate
from mendspark.plans.claims import REIMBURSEMENT_CONSOLIDATE_SQL
from mendspark.plans.master import (CUSTOMER_HISTORY_SQL, ITEM_MASTER_INIT_SQL, WORK_ORDER_MATERIAL_COST_SQL)
from mendspark.session import new_run_dir, stored
from mendspark.sources.storage import publish_partitions, read_written, write_table
from mendspark.sources.tables import Tables

PERSONAL_COLUMNS = ("name", "phone", "address", "fault_text", "text", "note")
PERSONAL_TABLES = ("customer_rev", "customer_change", "work_order", "complaint", "complaint_action")


def work_order_facts(work_order: DataFrame, history: DataFrame, company: DataFrame, items: DataFrame, costs: DataFrame,
                     settlements: DataFrame) -> DataFrame:
    """One row per work order with its costs and the customer as it was when the order was opened.

    The customer's revision is the highest known by then, or the first one for an older order; 0 without any.  A customer's
    revisions are few, so they travel with the order as one list instead of multiplying its rows.
    """
    revisions = history.groupBy("customer_id").agg(F.array_sort(F.collect_list(F.struct("seq", "segment", "valid_from"))).alias("_revisions"))
    known = F.filter("_revisions", lambda r: r.valid_from <= F.col("opened_at"))
    then = F.coalesce(F.try_element_at(known, F.lit(-1)), F.try_element_at("_revisions", F.lit(1)))
    return (work_order.join(revisions, "customer_id", "left").withColumn("_then", then)
            .join(broadcast_if_small(company.select("company_id", "region")), "company_id", "left")
            .join(items.select("item_id", F.col("category").alias("item_category")), "item_id", "left")
            .join(costs.select("work_order_id", "material_cost"), "work_order_id", "left")
            .join(settlements.select("work_order_id", F.col("total").alias("claimed_total")), "work_order_id", "left")
            .select("work_order_id", "company_id", "region", "customer_id", F.coalesce("_then.seq", F.lit(0)).cast("int").alias("customer_seq"),
                    F.col("_then.segment").alias("segment"), "item_id", "item_category", F.to_date("opened_at").alias("opened_on"),
                    *(F.coalesce(c, F.lit(0)).cast(ops.MONEY).alias(c) for c in ("material_cost", "claimed_total"))))


def _with_unknown(dimension: DataFrame, facts: DataFrame, keys: dict[str, str]) -> DataFrame:
    """``dimension`` and a row of NULLs for every key of ``facts`` that it lacks; ``keys`` maps its columns to theirs."""
    used = facts.select(*(F.col(theirs).alias(own) for own, theirs in keys.items())).dropna().distinct()
    return dimension.unionByName(used.join(dimension, list(keys), "left_anti"), allowMissingColumns=True)


def run_service_reporting_mart(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write ``fact_work_order`` by month and the dimensions ``dim_customer``, ``dim_item`` and ``dim_company``; return the facts."""
    t = Tables(spark, base_dir)
    history, items = stored(ops.customer_history(t.customer_rev, t.company), "mart_history"), stored(ops.item_master_init(t.item_rev), "mart_items")
    costs = ops.work_order_material_cost(ops.price_lookup(t.material_line, ops.price_master_init(t.price_rev)))
    facts = work_order_facts(t.work_order, history, t.company, items, costs, reimbursement_consolidate(t.claim))
    publish_partitions(facts.withColumn("month", month_start(F.col("opened_on"))), f"{out_dir}/fact_work_order", ["month"])
    written = read_written(spark, f"{out_dir}/fact_work_order", facts.schema)
    for name, dimension, keys in (("customer", history, {"customer_id": "customer_id", "seq": "customer_seq"}),
                                  ("item", items, {"item_id": "item_id"}), ("company", t.company, {"company_id": "company_id"})):
        write_table(_with_unknown(dimension, written, keys), f"{out_dir}/dim_{name}")
    return written


def service_reporting_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """One fact row per work order, tied to the customer as it was when the order was opened."""
    return run_service_reporting_mart(spark, base_dir, new_run_dir(spark, "service_reporting_mart"))


def run_customer_erasure(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write copies of all tables with personal data to ``out_dir``, without that of deleted customers; report on each.

    A customer is deleted if its last change says so.  Its rows stay and can be counted; the given tables aren't changed.
    """
    t = Tables(spark, base_dir)
    last = t.customer_change.groupBy("customer_id").agg(F.max(F.struct("seq", "op")).alias("last"))
    deleted = stored(last.where("last.op = 'delete'").select("customer_id", F.lit(True).alias("_erased")), "erased_customers")
    reports = []
    for name in PERSONAL_TABLES:
        table = getattr(t, name)
        marked = table.join(broadcast_if_small(deleted), "customer_id", "left")
        kept = [F.when(F.col("_erased").isNull(), F.col(c)).alias(c) if c in PERSONAL_COLUMNS else F.col(c) for c in table.columns]
        write_table(marked.select(*kept), f"{out_dir}/{name}")
        written = read_written(spark, f"{out_dir}/{name}", table.schema).join(broadcast_if_small(deleted), "customer_id", "left")
        reports.append(written.agg(F.count(F.lit(1)).alias("row_count"), F.count("_erased").alias("erased_rows"),
                                   F.count_distinct(F.when(F.col("_erased"), F.col("customer_id"))).alias("erased_customers"))
                       .select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, reports)


def customer_erasure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per table, how many rows and customers lost their personal data in a new copy."""
    return run_customer_erasure(spark, base_dir, new_run_dir(spark, "customer_erasure"))


# ------------------------------------------------------------------------------- reference SQL

SERVICE_REPORTING_MART_SQL = f"""
WITH h AS ({CUSTOMER_HISTORY_SQL}), i AS ({ITEM_MASTER_INIT_SQL}), m AS ({WORK_ORDER_MATERIAL_COST_SQL}), s AS ({REIMBURSEMENT_CONSOLIDATE_SQL}),
w AS (SELECT *, coalesce((SELECT max(seq) FROM h WHERE h.customer_id = o.customer_id AND h.valid_from <= o.opened_at),
                         (SELECT min(seq) FROM h WHERE h.customer_id = o.customer_id), 0)::INT AS customer_seq
      FROM work_order o)
SELECT w.work_order_id, w.company_id, c.region, w.customer_id, w.customer_seq, h.segment, w.item_id, i.category AS item_category,
       w.opened_at::DATE AS opened_on, coalesce(m.material_cost, 0)::DECIMAL(18, 2) AS material_cost,
       coalesce(s.total, 0)::DECIMAL(18, 2) AS claimed_total
FROM w LEFT JOIN company c USING (company_id) LEFT JOIN h ON h.customer_id = w.customer_id AND h.seq = w.customer_seq
LEFT JOIN i ON i.item_id = w.item_id LEFT JOIN m ON m.work_order_id = w.work_order_id LEFT JOIN s ON s.work_order_id = w.work_order_id
"""

CUSTOMER_ERASURE_SQL = """
WITH d AS (SELECT customer_id FROM customer_change GROUP BY customer_id HAVING max_by(op, seq) = 'delete')
""" + " UNION ALL ".join(f"""
SELECT '{name}' AS table_name, count(*) AS row_count, count(*) FILTER (customer_id IN (FROM d)) AS erased_rows,
       count(DISTINCT customer_id) FILTER (customer_id IN (FROM d)) AS erased_customers FROM {name}""" for name in PERSONAL_TABLES)
