"""Work-order analytics: aging, funnels, turnaround, repeat repairs, status and customer profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mendspark.functions.time import epoch_micros, month_start
from mendspark.operators.claims import claims_per_order
from mendspark.operators.service import dispatch_acceptance, distinct_events, work_order_readiness
from mendspark.operators.windows import max_in_window

MONEY = "decimal(18,2)"
DAY_MICROS = 86_400_000_000


def status_norm(c: str = "status"):
    """Status trimmed and lower-cased (``"Closed "`` becomes ``closed``)."""
    return F.lower(F.trim(F.col(c)))


def priority_norm(c: str = "priority"):
    """Priority trimmed and upper-cased; NULL stays NULL."""
    return F.upper(F.trim(F.col(c)))


def open_work_order_aging(work_order: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Open orders per company and age bucket on ``as_of``, with the oldest opening time."""
    ref = F.lit(as_of).cast("timestamp_ntz")
    age_days = F.floor((epoch_micros(ref) - epoch_micros(F.col("opened_at"))) / F.lit(DAY_MICROS))
    bucket = (F.when(age_days <= 7, "0-7").when(age_days <= 30, "8-30").when(age_days <= 90, "31-90")
              .otherwise("over_90"))
    return (work_order.where((status_norm() == "open") & (F.col("opened_at") < ref))
            .groupBy("company_id", bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("orders"), F.min("opened_at").alias("oldest_opened_at")))


def work_order_funnel_monthly(work_order: DataFrame, process_event: DataFrame) -> DataFrame:
    """Per company and month opened: orders opened, and how many were dispatched, accepted, prepared
    and closed.  Event steps are reduced to one flag row per order before joining the orders."""
    steps = (process_event.groupBy("work_order_id")
             .agg(F.max((F.col("step") == "dispatched").cast("int")).alias("_d"),
                  F.max((F.col("step") == "accepted").cast("int")).alias("_a"),
                  F.max((F.col("step") == "prepared").cast("int")).alias("_p")))
    return (work_order.select("work_order_id", "company_id", month_start("opened_at").alias("month"), "closed_at")
            .join(steps, "work_order_id", "left")
            .groupBy("company_id", "month")
            .agg(F.count(F.lit(1)).alias("opened"),
                 F.count(F.when(F.col("_d") == 1, 1)).alias("dispatched"),
                 F.count(F.when(F.col("_a") == 1, 1)).alias("accepted"),
                 F.count(F.when(F.col("_p") == 1, 1)).alias("prepared"),
                 F.count("closed_at").alias("closed")))


def turnaround_by_priority(work_order: DataFrame) -> DataFrame:
    """Per company and normalized priority: closed orders and their mean and longest turnaround (hours)."""
    hours = (epoch_micros(F.col("closed_at")) - epoch_micros(F.col("opened_at"))) / F.lit(3_600_000_000)
    return (work_order.where(F.col("closed_at").isNotNull())
            .groupBy("company_id", F.coalesce(priority_norm(), F.lit("UNKNOWN")).alias("priority_norm"))
            .agg(F.count(F.lit(1)).alias("orders"), F.avg(hours).alias("avg_hours"), F.max(hours).alias("max_hours")))


def repeat_repair_customers(work_order: DataFrame, days: int = 30, at_least: int = 3) -> DataFrame:
    """Customers opening at least ``at_least`` orders within some ``days``-day span."""
    stats = max_in_window(work_order, "customer_id", "opened_at", days * 86_400)
    return (stats.where(F.col("max_in_window") >= at_least)
            .select("customer_id", F.col("total").alias("total_orders"),
                    F.col("max_in_window").alias("max_in_30_days"), "window_start"))


def distinct_customers_monthly(work_order: DataFrame, rsd: float | None = None) -> DataFrame:
    """Per company and month opened: orders and distinct customers.

    With ``rsd=None`` the distinct count is exact (a two-phase distinct aggregation); pass a relative
    standard deviation to use a HyperLogLog++ sketch instead when the shuffle of customer ids matters.
    """
    distinct = (F.count_distinct("customer_id") if rsd is None
                else F.approx_count_distinct("customer_id", rsd))
    return (work_order.groupBy("company_id", month_start("opened_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"), distinct.cast("bigint").alias("est_customers")))


def acceptance_wait_percentiles(process_event: DataFrame, work_order: DataFrame,
                                accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of acceptance waits per company.

    ``percentile_approx`` keeps a mergeable sketch per company with rank error at most ``n / accuracy``;
    orders unknown to ``work_order`` form one group with company NULL.
    """
    waits = (dispatch_acceptance(process_event).where(F.col("status") == "accepted")
             .join(work_order.select("work_order_id", "company_id"), "work_order_id", "left"))
    pct = F.percentile_approx("wait_seconds", [0.5, 0.9, 0.99], accuracy)
    return (waits.groupBy("company_id")
            .agg(F.count(F.lit(1)).alias("accepted_orders"), pct.alias("_p"))
            .select("company_id", "accepted_orders",
                    F.col("_p")[0].cast("bigint").alias("p50_seconds"),
                    F.col("_p")[1].cast("bigint").alias("p90_seconds"),
                    F.col("_p")[2].cast("bigint").alias("p99_seconds")))


def work_order_status_snapshot(work_order: DataFrame, process_event: DataFrame, claim: DataFrame,
                               complaint: DataFrame) -> DataFrame:
    """One row per work order combining intake, dispatch, acceptance, readiness, claims and complaints.

    Every side is first reduced to one row per work order, so each join is one-to-one on the order id
    and the sides share a single hash partitioning.
    """
    acceptance = dispatch_acceptance(process_event).select("work_order_id", "dispatched_at", "accepted_at")
    ready = work_order_readiness(process_event).select("work_order_id", F.col("status").alias("ready_status"),
                                                       "ready_at")
    claims = claims_per_order(claim).select("work_order_id", "claims", "total")
    complaints = (complaint.where(F.col("work_order_id").isNotNull())
                  .groupBy("work_order_id").agg(F.count(F.lit(1)).alias("complaints")))
    return (work_order.select("work_order_id", "company_id", status_norm().alias("status_norm"))
            .join(acceptance, "work_order_id", "left")
            .join(ready, "work_order_id", "left")
            .join(claims, "work_order_id", "left")
            .join(complaints, "work_order_id", "left")
            .select("work_order_id", "company_id", "status_norm", "dispatched_at", "accepted_at",
                    F.coalesce("ready_status", F.lit("none")).alias("ready_status"), "ready_at",
                    F.coalesce("claims", F.lit(0)).cast("bigint").alias("claims"),
                    F.coalesce("total", F.lit(0)).cast(MONEY).alias("claim_total"),
                    F.coalesce("complaints", F.lit(0)).cast("bigint").alias("complaints")))


def customer_service_profile(customers: DataFrame, work_order: DataFrame, complaint: DataFrame,
                             claim: DataFrame) -> DataFrame:
    """One row per customer of the master: orders, open orders, last opening, complaints and claimed total.

    Claims are summed per order, attached to their order's customer, and summed per customer, so each
    join meets one row per key.
    """
    claimed = (claims_per_order(claim).select("work_order_id", "total")
               .join(work_order.select("work_order_id", "customer_id"), "work_order_id")
               .groupBy("customer_id").agg(F.sum("total").alias("_claimed")))
    orders = (work_order.groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("_orders"),
                   F.count(F.when(status_norm() == "open", 1)).alias("_open"),
                   F.max("opened_at").alias("last_opened_at")))
    complaints = complaint.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_complaints"))
    return (customers.select("customer_id", "company_id")
            .join(orders, "customer_id", "left")
            .join(complaints, "customer_id", "left")
            .join(claimed, "customer_id", "left")
            .select("customer_id", "company_id",
                    F.coalesce("_orders", F.lit(0)).cast("bigint").alias("work_orders"),
                    F.coalesce("_open", F.lit(0)).cast("bigint").alias("open_orders"),
                    "last_opened_at",
                    F.coalesce("_complaints", F.lit(0)).cast("bigint").alias("complaints"),
                    F.coalesce("_claimed", F.lit(0)).cast(MONEY).alias("claimed_total")))


def company_daily_kpi(work_order: DataFrame, process_event: DataFrame, complaint: DataFrame) -> DataFrame:
    """Per company and day: orders opened and closed, distinct orders accepted, complaints on its orders.

    The four measures are unioned as tagged rows and summed in one aggregation, instead of a chain of
    full outer joins on (company, day).
    """
    wo = work_order.select("work_order_id", "company_id", "opened_at", "closed_at")
    opened = wo.select("company_id", F.to_date("opened_at").alias("day"), F.lit(1).alias("o"),
                       F.lit(0).alias("c"), F.lit(0).alias("a"), F.lit(0).alias("k"))
    closed = wo.where(F.col("closed_at").isNotNull()).select(
        "company_id", F.to_date("closed_at").alias("day"), F.lit(0).alias("o"), F.lit(1).alias("c"),
        F.lit(0).alias("a"), F.lit(0).alias("k"))
    accepted = (process_event.where(F.col("step") == "accepted")
                .select("work_order_id", F.to_date("ts").alias("day")).distinct()
                .join(wo.select("work_order_id", "company_id"), "work_order_id")
                .select("company_id", "day", F.lit(0).alias("o"), F.lit(0).alias("c"), F.lit(1).alias("a"),
                        F.lit(0).alias("k")))
    complaints = (complaint.where(F.col("work_order_id").isNotNull())
                  .select("work_order_id", F.to_date("recorded_at").alias("day"))
                  .join(wo.select("work_order_id", "company_id"), "work_order_id")
                  .select("company_id", "day", F.lit(0).alias("o"), F.lit(0).alias("c"), F.lit(0).alias("a"),
                          F.lit(1).alias("k")))
    return (opened.unionByName(closed).unionByName(accepted).unionByName(complaints)
            .groupBy("company_id", "day")
            .agg(F.sum("o").cast("bigint").alias("opened"), F.sum("c").cast("bigint").alias("closed"),
                 F.sum("a").cast("bigint").alias("accepted"), F.sum("k").cast("bigint").alias("complaints")))


def complaint_rate_by_company(complaint: DataFrame, work_order: DataFrame) -> DataFrame:
    """Complaints per thousand work orders, per company and month (months with orders opened)."""
    orders = (work_order.groupBy("company_id", month_start("opened_at").alias("month"))
              .agg(F.count(F.lit(1)).alias("orders")))
    complaints = (complaint.where(F.col("work_order_id").isNotNull())
                  .select("work_order_id", month_start("recorded_at").alias("month"))
                  .join(work_order.select("work_order_id", "company_id"), "work_order_id")
                  .groupBy("company_id", "month").agg(F.count(F.lit(1)).alias("complaints")))
    return (orders.join(complaints, ["company_id", "month"], "left")
            .select("company_id", "month", "orders",
                    F.coalesce("complaints", F.lit(0)).cast("bigint").alias("complaints"))
            .withColumn("rate", F.lit(1000.0) * F.col("complaints") / F.col("orders")))


def repair_backlog_daily(work_order: DataFrame, readiness: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per company and day from ``first`` to ``last``: orders open at the end of the day, by the steps still missing.

    ``readiness`` is the result of ``service.work_order_readiness``.  An order counts from the day it was opened to
    the day before it was closed.  Every order adds one where such a span starts and takes it off where it ends; the
    running sum of these changes over the calendar is the backlog, so no order is repeated for each day it is open.
    """
    opened, accepted, prepared = (F.to_date(c) for c in ("opened_at", "accepted_at", "prepared_at"))
    since = F.greatest(opened, F.lit(first))
    both = accepted.isNotNull() & prepared.isNotNull()
    starts = {"open": since,
              "accepted": F.when(accepted.isNotNull(), F.greatest(since, accepted)),
              "prepared": F.when(prepared.isNotNull(), F.greatest(since, prepared)),
              "ready": F.when(both, F.greatest(since, accepted, prepared))}
    spans = (work_order.select("work_order_id", "company_id", "opened_at", "closed_at")
             .join(readiness.select("work_order_id", "accepted_at", "prepared_at"), "work_order_id", "left")
             .select("company_id",
                     F.coalesce(F.to_date("closed_at"), F.lit(last + dt.timedelta(days=1))).alias("until"),
                     F.inline(F.array(*[F.struct(F.lit(state).alias("state"), start.alias("since"))
                                        for state, start in starts.items()])))
             .where(F.col("since") < F.col("until")))
    changes = spans.select("company_id", "state", F.inline(F.array(
        F.struct(F.col("since").alias("day"), F.lit(1).alias("n")),
        F.struct(F.col("until").alias("day"), F.lit(-1).alias("n")))))
    calendar = (work_order.select("company_id").distinct()
                .select("company_id", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day")))
    by_day = (Window.partitionBy("company_id").orderBy("day")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    daily = (changes.unionByName(calendar, allowMissingColumns=True).where(F.col("day") <= F.lit(last))
             .groupBy("company_id", "day")
             .agg(*[F.sum(F.when(F.col("state") == state, F.col("n")).otherwise(0)).alias(state) for state in starts])
             .select("company_id", "day", *[F.sum(state).over(by_day).alias(state) for state in starts]))
    return daily.where(F.col("open") > 0).select(
        "company_id", "day", F.col("open").alias("open_orders"),
        (F.col("open") - F.col("accepted") - F.col("prepared") + F.col("ready")).alias("awaiting_both"),
        (F.col("prepared") - F.col("ready")).alias("awaiting_acceptance"),
        (F.col("accepted") - F.col("ready")).alias("awaiting_materials"), "ready")
