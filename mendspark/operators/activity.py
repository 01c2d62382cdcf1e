"""Distinct customers of any period from daily summaries, without reading the orders again.

A summary holds a day's number of orders and a HyperLogLog sketch of its customers.  Sketches merge, and merging a day
twice changes nothing, so any period is the merge of two overlapping blocks of 2^k days.  Blocks are built by doubling.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SKETCH_BITS = 14  # 2^14 registers: estimates are mostly within 1 %


def daily_summaries(orders: DataFrame) -> DataFrame:
    """``(company_id, day, orders, customers)`` from orders ``(company_id, customer_id, opened_at)``."""
    return (orders.groupBy("company_id", F.to_date("opened_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("orders"), F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers")))


def _merged(a: Column, b: Column) -> Column:
    return F.coalesce(F.hll_union(a, b), a, b)


def customers_per_period(summaries: DataFrame, first: dt.date, last: dt.date, lengths: tuple[int, ...]) -> DataFrame:
    """Orders and estimated customers in the periods of ``lengths`` days that end on each day from ``first`` to ``last``.

    One row per company, day and length with any order, and the same for all companies together, as company NULL.  Each
    company has one row per day here, however many orders it has.
    """
    begin = first - dt.timedelta(max(lengths) - 1)
    kept = summaries.where(F.col("day").between(F.lit(begin), F.lit(last)))
    everyone = kept.groupBy("day").agg(F.sum("orders").alias("orders"), F.hll_union_agg("customers").alias("customers"))
    kept = kept.where("company_id IS NOT NULL").unionByName(everyone, allowMissingColumns=True)
    calendar = kept.select("company_id").distinct().withColumn("day", F.explode(F.sequence(F.lit(begin), F.lit(last))))
    # A company and day has at most one summary, which the largest value picks out.
    days = (kept.unionByName(calendar, allowMissingColumns=True).groupBy("company_id", "day")
            .agg(F.coalesce(F.max("orders"), F.lit(0)).alias("orders"), F.max("customers").alias("block_0")))
    by_day = Window.partitionBy("company_id").orderBy("day")
    powers = {length: length.bit_length() - 1 for length in lengths}
    for k in range(1, max(powers.values()) + 1):
        half = F.col(f"block_{k - 1}")
        days = days.withColumn(f"block_{k}", _merged(half, F.lag(half, 1 << k - 1).over(by_day)))

    def period(length: int) -> Column:
        block = F.col(f"block_{powers[length]}")
        customers = _merged(block, F.lag(block, length - (1 << powers[length])).over(by_day))
        return F.struct(F.lit(length).alias("period_days"), F.sum("orders").over(by_day.rowsBetween(1 - length, 0)).alias("orders"),
                        F.hll_sketch_estimate(customers).alias("est_customers"))

    found = days.select("company_id", "day", *(period(length).alias(f"period_{length}") for length in lengths)).where(F.col("day") >= F.lit(first))
    return (found.select("company_id", "day", F.inline(F.array(*(f"period_{length}" for length in lengths)))).where("orders > 0")
            .select("company_id", "day", "period_days", "orders", "est_customers"))
