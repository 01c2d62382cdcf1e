"""Complaint handling: follow-up against a deadline, backlog, response performance and repeat complainers.

The notes leave open how complaints are handled, so follow-up is measured as the time from a complaint
to the first handling action logged for the same customer, against a deadline the caller supplies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mendspark.functions.time import epoch_micros, month_start, whole_seconds
from mendspark.operators.windows import first_at_or_after, last_at_or_before, max_in_window


def followup_status(recorded_at, first_action_at, deadline: dt.timedelta, as_of: dt.datetime):
    """``on_time``/``late`` for answered complaints, ``overdue``/``waiting`` for unanswered ones."""
    due_us = epoch_micros(recorded_at) + F.lit(int(deadline.total_seconds() * 1_000_000))
    as_of_us = epoch_micros(F.lit(as_of).cast("timestamp_ntz"))
    return (F.when(first_action_at.isNotNull(),
                   F.when(epoch_micros(first_action_at) <= due_us, "on_time").otherwise("late"))
            .when(as_of_us > due_us, "overdue").otherwise("waiting"))


def complaint_followup(complaint: DataFrame, action: DataFrame, deadline: dt.timedelta,
                       as_of: dt.datetime, by: str = "customer_id") -> DataFrame:
    """For each complaint up to ``as_of``: the first action of the same ``by`` key at or after it (up to
    ``as_of``), the response time in whole seconds and the status against ``deadline``.

    One action may answer several complaints.  The forward as-of join runs per (customer, day) with a
    carry-over between days, so a customer who complains very often does not serialize the job.
    """
    cutoff = F.lit(as_of).cast("timestamp_ntz")
    c = complaint.where(F.col("recorded_at") <= cutoff).select("complaint_id", by, "recorded_at")
    a = action.where(F.col("acted_at") <= cutoff).select(by, "acted_at")
    answered = first_at_or_after(c, a, by, "recorded_at", "acted_at", "first_action_at")
    return answered.select(
        "complaint_id", by, "recorded_at", "first_action_at",
        whole_seconds(F.col("recorded_at"), F.col("first_action_at")).alias("response_seconds"),
        followup_status(F.col("recorded_at"), F.col("first_action_at"), deadline, as_of).alias("status"))


def complaint_backlog(followup: DataFrame) -> DataFrame:
    """Per day with activity: complaints recorded, complaints first answered, and those still open.

    Rows are first reduced to one per day (a +1/-1 daily sum), so the running total runs over days, not
    over complaints.
    """
    recorded = followup.select(F.to_date("recorded_at").alias("day"), F.lit(1).alias("r"), F.lit(0).alias("a"))
    answered = (followup.where(F.col("first_action_at").isNotNull())
                .select(F.to_date("first_action_at").alias("day"), F.lit(0).alias("r"), F.lit(1).alias("a")))
    daily = (recorded.unionByName(answered).groupBy("day")
             .agg(F.sum("r").cast("bigint").alias("recorded"), F.sum("a").cast("bigint").alias("answered")))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("open_at_end", F.sum(F.col("recorded") - F.col("answered")).over(running).cast("bigint"))


def complaint_sla_monthly(followup: DataFrame, complaint: DataFrame) -> DataFrame:
    """Per month recorded and severity (NULL as ``unknown``): complaints by follow-up status and the
    share answered on time among answered complaints."""
    sev = complaint.select("complaint_id", F.coalesce("severity", F.lit("unknown")).alias("severity"))
    counted = (followup.join(sev, "complaint_id")
               .groupBy(month_start("recorded_at").alias("month"), "severity")
               .agg(F.count(F.lit(1)).alias("complaints"),
                    *[F.count(F.when(F.col("status") == s, 1)).alias(s)
                      for s in ("on_time", "late", "overdue", "waiting")]))
    answered = F.col("on_time") + F.col("late")
    return counted.withColumn("on_time_share", F.when(answered > 0, F.col("on_time") / answered))


def repeat_complaint_customers(complaint: DataFrame, days: int = 30, at_least: int = 3) -> DataFrame:
    """Customers with at least ``at_least`` complaints recorded within some ``days``-day span."""
    stats = max_in_window(complaint, "customer_id", "recorded_at", days * 86_400)
    return (stats.where(F.col("max_in_window") >= at_least)
            .select("customer_id", F.col("total").alias("complaints"),
                    F.col("max_in_window").alias("max_in_30_days"), "window_start"))


def unmatched_complaint_actions(action: DataFrame, complaint: DataFrame) -> DataFrame:
    """Actions naming a complaint that does not exist, or with no earlier complaint of the customer."""
    known = complaint.select("complaint_id").distinct().withColumn("_known", F.lit(True))
    first = complaint.groupBy("customer_id").agg(F.min("recorded_at").alias("_first"))
    j = (action.select("action_id", "complaint_id", "customer_id", "acted_at")
         .join(known, "complaint_id", "left").join(first, "customer_id", "left"))
    reason = (F.when(F.col("complaint_id").isNotNull() & F.col("_known").isNull(), "unknown_complaint")
              .when(F.col("_first").isNull() | (F.col("_first") > F.col("acted_at")), "no_prior_complaint"))
    return (j.select("action_id", "customer_id", "acted_at", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def complaint_staff_monthly(action: DataFrame) -> DataFrame:
    """Complaint-handling workload per staff member and month of acting.

    ``actions`` counts the staff member's actions, ``complaints`` the distinct complaints they acted on
    (actions naming no complaint count as actions only), and ``first_responses`` the actions that were
    the first on their complaint (earliest ``acted_at``, ties by ``action_id``).  The first action per
    complaint is a ``min`` over a struct with a map-side partial step, and both summaries are keyed by
    (staff, month), so a complaint or staff member with very many actions is combined before the shuffle.
    """
    per_month = (action.groupBy("staff_id", month_start("acted_at").alias("month"))
                 .agg(F.count(F.lit(1)).alias("actions"), F.count_distinct("complaint_id").alias("complaints")))
    firsts = (action.where(F.col("complaint_id").isNotNull() & F.col("acted_at").isNotNull())
              .groupBy("complaint_id")
              .agg(F.min(F.struct("acted_at", "action_id", "staff_id")).alias("_first"))
              .groupBy(F.col("_first.staff_id").alias("staff_id"), month_start("_first.acted_at").alias("month"))
              .agg(F.count(F.lit(1)).alias("first_responses"))
              .select(F.col("staff_id").alias("_staff"), F.col("month").alias("_month"), "first_responses"))
    same_key = per_month["staff_id"].eqNullSafe(firsts["_staff"]) & per_month["month"].eqNullSafe(firsts["_month"])
    return (per_month.join(firsts, same_key, "left")
            .select("staff_id", "month", "actions", "complaints",
                    F.coalesce(F.col("first_responses"), F.lit(0)).cast("bigint").alias("first_responses")))


def complaint_handling_paths(complaint: DataFrame, action: DataFrame) -> DataFrame:
    """Each sequence of handling steps that complaints went through: how many took it, their share, and the mean
    hours from recording to the last step.

    An action belongs to the complaint it names, or else to the latest one of its customer recorded by then; actions
    without such a complaint are ignored.  Complaints without actions have the path NULL.  A path is as long as its
    complaint has actions, so one complaint's actions are gathered, never one customer's.
    """
    recorded = complaint.select("complaint_id", "customer_id", "recorded_at")
    steps = action.select("complaint_id", "customer_id", "action_id", "action_type", "acted_at")
    named = steps.where(F.col("complaint_id").isNotNull())
    unnamed = last_at_or_before(steps.where(F.col("complaint_id").isNull()).drop("complaint_id"), recorded,
                                "customer_id", "acted_at", "recorded_at", "complaint_id", "complaint_id")
    handled = (named.unionByName(unnamed).where(F.col("complaint_id").isNotNull())
               .groupBy("complaint_id")
               .agg(F.sort_array(F.collect_list(F.struct("acted_at", "action_id", "action_type"))).alias("_steps"),
                    F.max("acted_at").alias("_last_at")))
    hours = (epoch_micros(F.col("_last_at")) - epoch_micros(F.col("recorded_at"))) / F.lit(3_600_000_000)
    total = complaint.agg(F.count(F.lit(1))).scalar()
    return (recorded.join(handled, "complaint_id", "left")
            .groupBy(F.array_join("_steps.action_type", " > ").alias("path"))
            .agg(F.count(F.lit(1)).alias("complaints"), F.avg(hours).alias("avg_hours"))
            .select("path", "complaints", (F.col("complaints") / total).alias("share"), "avg_hours"))
