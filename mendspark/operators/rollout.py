"""Staged go-live: route work orders to rollout phases, summarize them and check readiness per company."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mendspark.functions.joins import broadcast_if_small


def rollout_route(work_order: DataFrame, company: DataFrame, global_on: dt.date) -> DataFrame:
    """Label each order with the phase in force for its company on the day it was opened.

    ``unplanned`` (unknown company or no go-live date), ``legacy`` before the company's go-live date,
    ``global`` from ``global_on``, else ``pilot``.  A company going live after ``global_on`` stays
    ``legacy`` until its own date.  The plan is one row per company, broadcast after a size check.
    """
    plan = company.select("company_id", "live_on").dropDuplicates(["company_id"])
    opened_on = F.to_date("opened_at")
    phase = (F.when(F.col("live_on").isNull(), "unplanned")
             .when(F.col("opened_on") < F.col("live_on"), "legacy")
             .when(F.col("opened_on") >= F.lit(global_on), "global")
             .otherwise("pilot"))
    return (work_order.select("work_order_id", "company_id", "customer_id", opened_on.alias("opened_on"))
            .join(broadcast_if_small(plan), "company_id", "left")
            .select("work_order_id", "company_id", "customer_id", "opened_on", phase.alias("phase")))


def rollout_summary(routed: DataFrame) -> DataFrame:
    """Orders and distinct customers per phase and company, with phase subtotals and a grand total.

    ``level`` is Spark's ``grouping_id``: 0 per (phase, company), 1 per phase, 3 the grand total.
    """
    return (routed.rollup("phase", "company_id")
            .agg(F.grouping_id().cast("int").alias("level"), F.count(F.lit(1)).alias("orders"),
                 F.count_distinct("customer_id").alias("customers"))
            .select("phase", "company_id", "level", "orders", "customers"))


def rollout_readiness(company: DataFrame, customers: DataFrame, suppliers: DataFrame,
                      rejected_customers: DataFrame, work_order: DataFrame) -> DataFrame:
    """Per company: published customers and suppliers, rejected customer rows, and orders still open at
    the start of its go-live day (NULL when it has no go-live date)."""
    def per_company(df: DataFrame, name: str) -> DataFrame:
        return (df.where(F.col("company_id").isNotNull()).groupBy("company_id")
                .agg(F.count(F.lit(1)).alias(name)))

    plan = company.select("company_id", "live_on")
    live_at = F.col("live_on").cast("timestamp_ntz")
    open_at_live = (work_order.select("company_id", "opened_at", "closed_at")
                    .join(broadcast_if_small(plan), "company_id")
                    .where(F.col("live_on").isNotNull() & (F.col("opened_at") < live_at)
                           & (F.col("closed_at").isNull() | (F.col("closed_at") >= live_at)))
                    .groupBy("company_id").agg(F.count(F.lit(1)).alias("_open")))
    out = (plan.join(per_company(customers, "_customers"), "company_id", "left")
           .join(per_company(rejected_customers, "_rejected"), "company_id", "left")
           .join(per_company(suppliers, "_suppliers"), "company_id", "left")
           .join(open_at_live, "company_id", "left"))
    zero = F.lit(0).cast("bigint")
    return out.select(
        "company_id", "live_on",
        F.coalesce("_customers", zero).alias("customers"),
        F.coalesce("_rejected", zero).alias("rejected_customer_rows"),
        F.coalesce("_suppliers", zero).alias("suppliers"),
        F.when(F.col("live_on").isNotNull(), F.coalesce("_open", zero)).alias("open_at_live"))


def trial_run_evaluation(work_order: DataFrame, readiness: DataFrame, complaint: DataFrame, pilot: int,
                         before: tuple[dt.datetime, dt.datetime], trial: tuple[dt.datetime, dt.datetime]) -> DataFrame:
    """Service of the pilot company and of all others, for orders opened before and during the trial run.

    Each measure is the share of orders that satisfy it; ``effect`` is the pilot's change less that of the others (a
    difference in differences), which leaves out what changed for everybody.  ``readiness`` is the result of
    ``service.work_order_readiness``; ``before`` and ``trial`` are half-open periods.
    """
    opened = F.col("opened_at")
    periods = {name: (opened >= F.lit(start).cast("timestamp_ntz")) & (opened < F.lit(end).cast("timestamp_ntz"))
               for name, (start, end) in {"before": before, "trial": trial}.items()}
    groups = {"pilot": F.col("company_id") == pilot, "others": F.col("company_id") != pilot}
    complained = complaint.select("work_order_id").distinct().withColumn("_complained", F.lit(True))
    orders = (work_order.where(periods["before"] | periods["trial"])
              .select("work_order_id", "company_id", "opened_at", "closed_at")
              .join(readiness.select("work_order_id", "accepted_at", "prepared_at"), "work_order_id", "left")
              .join(complained, "work_order_id", "left"))
    measures = {"accepted_1d": F.col("accepted_at") <= opened + F.lit(dt.timedelta(days=1)),
                "prepared_3d": F.col("prepared_at") <= opened + F.lit(dt.timedelta(days=3)),
                "closed_7d": F.col("closed_at") <= opened + F.lit(dt.timedelta(days=7)),
                "complained": F.col("_complained")}
    shares = orders.agg(*[
        F.struct(F.lit(measure).alias("measure"),
                 *[F.avg(F.when(in_group & in_period, F.when(satisfied, 1.0).otherwise(0.0))).alias(f"{group}_{period}")
                   for group, in_group in groups.items() for period, in_period in periods.items()]).alias(measure)
        for measure, satisfied in measures.items()])
    change = {group: F.col(f"{group}_trial") - F.col(f"{group}_before") for group in groups}
    return (shares.select(F.inline(F.array(*measures)))
            .withColumn("effect", F.round(change["pilot"] - change["others"], 6)))
