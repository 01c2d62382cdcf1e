"""Material requests: pick lists, outstanding lines, demand and co-usage.

``material_line`` is the largest table and has no key: identical rows are separate requests and add up.
One standard item is on about a tenth of all lines, so every aggregate by item relies on map-side
partial aggregation, which reduces that item to one row per input partition before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mendspark.functions.time import month_start


def _not_prepared():
    """A line still to prepare: ``is_prepared`` false or NULL."""
    return ~F.coalesce(F.col("is_prepared"), F.lit(False))


def material_pick_list(material_line: DataFrame, work_order: DataFrame) -> DataFrame:
    """Per company and item: unprepared quantity, distinct orders and earliest need, over open orders."""
    open_orders = (work_order.where(F.lower(F.trim(F.col("status"))) == "open")
                   .select("work_order_id", "company_id"))
    return (material_line.where(_not_prepared())
            .join(open_orders, "work_order_id")
            .groupBy("company_id", "item_id")
            .agg(F.sum("quantity").alias("quantity"),
                 F.count_distinct("work_order_id").alias("work_orders"),
                 F.min("needed_on").alias("earliest_needed_on")))


def unprepared_material_by_warehouse(material_line: DataFrame) -> DataFrame:
    """Per warehouse (NULL its own group): lines, quantity and items not yet prepared, oldest need."""
    return (material_line.where(_not_prepared())
            .groupBy("warehouse_code")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"),
                 F.count_distinct("item_id").alias("items"), F.min("needed_on").alias("oldest_needed_on")))


def item_monthly_demand(material_line: DataFrame) -> DataFrame:
    """Per item and month of need: requested quantity, lines and distinct work orders."""
    return (material_line.groupBy("item_id", month_start("needed_on").alias("month"))
            .agg(F.sum("quantity").alias("quantity"), F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("work_order_id").alias("work_orders")))


def item_co_usage(material_line: DataFrame, min_orders: int = 20) -> DataFrame:
    """Pairs of items used together on at least ``min_orders`` work orders.

    An item on fewer than ``min_orders`` orders cannot be in such a pair, so items are filtered by their
    own order count before pairs are formed (the a-priori property), and pairs are formed from one
    row per (order, item).  Every qualifying pair is counted; nothing is sampled.
    """
    uses = material_line.select("work_order_id", "item_id").distinct()
    frequent = (uses.groupBy("item_id").agg(F.count(F.lit(1)).alias("_orders"))
                .where(F.col("_orders") >= min_orders).select("item_id"))
    kept = uses.join(frequent, "item_id")
    a = kept.select("work_order_id", F.col("item_id").alias("item_a"))
    b = kept.select("work_order_id", F.col("item_id").alias("item_b"))
    return (a.join(b, "work_order_id").where(F.col("item_a") < F.col("item_b"))
            .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("work_orders"))
            .where(F.col("work_orders") >= min_orders))


def heavy_hitter_items(material_line: DataFrame, share: float = 0.01) -> DataFrame:
    """Items whose requested quantity is at least ``share`` of all requested quantity.

    Per-item totals come from one partially aggregated group-by, so the estimate is exact; the grand
    total is a scalar subquery evaluated once and compared against each item's total.
    """
    per_item = material_line.groupBy("item_id").agg(F.sum("quantity").alias("est_quantity"))
    total = material_line.agg(F.sum("quantity")).scalar()
    return per_item.where(F.col("est_quantity") >= F.lit(share) * total).select(
        "item_id", F.col("est_quantity").cast("bigint").alias("est_quantity"))


def price_gap_report(material_line: DataFrame, work_order: DataFrame, periods: DataFrame) -> DataFrame:
    """Per company and item: lines of open work orders that no price period covers on their needed date.

    Lines are narrowed to open orders first, so only those meet the period table; the gap test is a left
    anti join on ``item_id`` with the date range as its condition (no nested loop).  An item that is
    unknown, has no periods, or is needed before its first period all count as gaps.
    """
    open_orders = (work_order.where(F.lower(F.trim(F.col("status"))) == "open")
                   .select("work_order_id", "company_id"))
    lines = material_line.select("work_order_id", "item_id", "quantity", "needed_on").join(open_orders, "work_order_id")
    p = periods.select(F.col("item_id").alias("_item"), F.col("valid_from").alias("_from"),
                       F.col("valid_to").alias("_to"))
    covered = ((lines["item_id"] == p["_item"]) & (p["_from"] <= lines["needed_on"])
               & (p["_to"].isNull() | (lines["needed_on"] < p["_to"])))
    return (lines.join(p, covered, "left_anti")
            .groupBy("company_id", "item_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"),
                 F.count_distinct("work_order_id").alias("work_orders"),
                 F.min("needed_on").alias("earliest_needed_on")))


def material_demand_forecast(material_line: DataFrame, month: dt.date, history: int = 12) -> DataFrame:
    """Requested quantity expected of every known item in the month starting on ``month``, next to its last month's.

    The forecast is the median of the item's totals in the ``history`` months before, months without requests
    included: most items are requested irregularly, and a median is not moved by one large request.  All totals come
    from one partially aggregated pass over the lines needed before ``month``.
    """
    ago = F.floor(F.months_between(F.lit(month), F.trunc("needed_on", "month")))
    totals = [F.sum(F.when(ago == k, F.col("quantity")).otherwise(0)) for k in range(1, history + 1)]
    ordered, middle = F.sort_array("_totals"), history // 2
    median = (ordered[middle] + ordered[history - 1 - middle]) / F.lit(2.0)
    return (material_line.where(F.col("needed_on") < F.lit(month))
            .groupBy("item_id").agg(F.array(*totals).alias("_totals"))
            .select("item_id", F.col("_totals")[0].alias("last_month_quantity"), median.alias("forecast_quantity")))
