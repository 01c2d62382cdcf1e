"""Repair-service operators over the process log: dispatch, acceptance, preparation and technicians.

The log is append-only and may carry re-sent copies of an event (same ``event_id``).  Minimums, maximums
and distinct counts are unaffected by copies, so those operators aggregate the raw log directly;
operators that count events first keep one row per ``event_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mendspark.functions.time import epoch_micros, month_start, whole_seconds
from mendspark.operators.windows import sessionize

HOUR_MICROS = 3_600_000_000


def distinct_events(process_event: DataFrame) -> DataFrame:
    """One row per ``event_id`` (re-sent copies carry equal values)."""
    return process_event.dropDuplicates(["event_id"])


def dispatch_acceptance(process_event: DataFrame) -> DataFrame:
    """Per dispatched work order: first dispatch, first acceptance at or after it, wait and status.

    Both sides are grouped by work order, so the join and the final minimum reuse one partitioning.
    """
    dispatched = (process_event.where(F.col("step") == "dispatched")
                  .groupBy("work_order_id").agg(F.min("ts").alias("dispatched_at")))
    accepted = process_event.where(F.col("step") == "accepted").select("work_order_id", F.col("ts").alias("_acc"))
    first_acc = (dispatched.join(accepted, "work_order_id")
                 .where(F.col("_acc") >= F.col("dispatched_at"))
                 .groupBy("work_order_id").agg(F.min("_acc").alias("accepted_at")))
    return (dispatched.join(first_acc, "work_order_id", "left")
            .select("work_order_id", "dispatched_at", "accepted_at",
                    whole_seconds(F.col("dispatched_at"), F.col("accepted_at")).alias("wait_seconds"),
                    F.when(F.col("accepted_at").isNotNull(), "accepted").otherwise("pending").alias("status")))


def readiness_from_firsts(firsts: DataFrame) -> DataFrame:
    """Status and ``ready_at`` from per-order ``accepted_at`` and ``prepared_at``.

    ``ready_at`` is the later of the two only when both exist (``greatest`` alone would skip a NULL and
    call a half-finished order ready).
    """
    both = F.col("accepted_at").isNotNull() & F.col("prepared_at").isNotNull()
    return firsts.select(
        "work_order_id", "accepted_at", "prepared_at",
        F.when(both, "ready").when(F.col("accepted_at").isNotNull(), "awaiting_materials")
         .otherwise("awaiting_acceptance").alias("status"),
        F.when(both, F.greatest("accepted_at", "prepared_at")).alias("ready_at"))


def work_order_readiness(process_event: DataFrame) -> DataFrame:
    """Per order with acceptance or preparation: the first of each, the status and when it became ready."""
    firsts = (process_event.where(F.col("step").isin("accepted", "prepared"))
              .groupBy("work_order_id")
              .agg(F.min(F.when(F.col("step") == "accepted", F.col("ts"))).alias("accepted_at"),
                   F.min(F.when(F.col("step") == "prepared", F.col("ts"))).alias("prepared_at")))
    return readiness_from_firsts(firsts)


def late_event_report(process_event: DataFrame, late_after_hours: int = 1) -> DataFrame:
    """Per day of ``ts``: events, events reaching the log more than an hour late, and the worst delay."""
    late_us = epoch_micros(F.col("received_at")) - epoch_micros(F.col("ts"))
    is_late = late_us > late_after_hours * HOUR_MICROS
    return (distinct_events(process_event)
            .groupBy(F.to_date("ts").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count(F.when(is_late, 1)).alias("late_events"),
                 F.max(F.when(is_late, whole_seconds(F.col("ts"), F.col("received_at")))).alias("max_late_seconds")))


def technician_daily_workload(process_event: DataFrame) -> DataFrame:
    """Per technician and day: events logged, distinct orders accepted and preparation events."""
    return (distinct_events(process_event.where(F.col("operator_id").isNotNull()))
            .groupBy("operator_id", F.to_date("ts").alias("work_date"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct(F.when(F.col("step") == "accepted", F.col("work_order_id"))).alias("accepted_orders"),
                 F.count(F.when(F.col("step") == "prepared", 1)).alias("prepared_events")))


def technician_sessions(process_event: DataFrame, gap_hours: int = 2) -> DataFrame:
    """Work sessions per technician: activity split where the log is silent for more than two hours."""
    logged = process_event.where(F.col("operator_id").isNotNull())
    with_start = sessionize(distinct_events(logged).select("operator_id", "ts", "event_id", "work_order_id"),
                            "operator_id", "ts", gap_hours * 3600, times=logged)  # copies have the times of their events
    return (with_start.groupBy("operator_id", "session_start")
            .agg(F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("events"),
                 F.count_distinct("work_order_id").alias("work_orders")))


def top_technicians_monthly(process_event: DataFrame, work_order: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` technicians by accepted orders per company and month (ties by operator id).

    ``row_number() <= top`` lets Spark keep only the leading rows per group before the final sort.
    """
    accepted = (process_event.where((F.col("step") == "accepted") & F.col("operator_id").isNotNull())
                .select("work_order_id", "operator_id", month_start("ts").alias("month"))
                .join(work_order.select("work_order_id", "company_id"), "work_order_id"))
    counts = (accepted.groupBy("company_id", "month", "operator_id")
              .agg(F.count_distinct("work_order_id").alias("accepted_orders")))
    rank = F.row_number().over(Window.partitionBy("company_id", "month")
                               .orderBy(F.col("accepted_orders").desc(), F.col("operator_id").asc()))
    return (counts.withColumn("rank", rank).where(F.col("rank") <= top)
            .select("company_id", "month", "rank", "operator_id", "accepted_orders"))


def warehouse_preparation_load(process_event: DataFrame) -> DataFrame:
    """Per warehouse (NULL its own group) and day: preparation events and distinct orders prepared."""
    return (distinct_events(process_event.where(F.col("step") == "prepared"))
            .groupBy("warehouse_code", F.to_date("ts").alias("prep_date"))
            .agg(F.count(F.lit(1)).alias("prepared_events"),
                 F.count_distinct("work_order_id").alias("work_orders")))


def dispatch_rejection_rate(process_event: DataFrame) -> DataFrame:
    """Per technician: distinct orders accepted and rejected, and the share rejected."""
    ev = process_event.where(F.col("operator_id").isNotNull() & F.col("step").isin("accepted", "rejected"))
    return (ev.groupBy("operator_id")
            .agg(F.count_distinct(F.when(F.col("step") == "accepted", F.col("work_order_id"))).alias("accepted_orders"),
                 F.count_distinct(F.when(F.col("step") == "rejected", F.col("work_order_id"))).alias("rejected_orders"))
            .withColumn("rejection_rate",
                        F.col("rejected_orders") / (F.col("accepted_orders") + F.col("rejected_orders"))))


def first_time_fix_rate(process_event: DataFrame, work_order: DataFrame) -> DataFrame:
    """Per technician and month of closing: closed orders they first accepted, how many of those needed
    at most one dispatch (a first-time fix), and the share.

    The technician of an order is the one on its earliest acceptance naming a technician (ties by
    ``event_id``).  Dispatches are counted by distinct ``event_id``, so re-sent copies count once.  Both
    the per-order summary and the closed orders are keyed by work order, so they join on one partitioning;
    a technician holding many orders is combined map-side in the final aggregate.
    """
    per_order = (process_event.where(F.col("step").isin("dispatched", "accepted"))
                 .groupBy("work_order_id")
                 .agg(F.count_distinct(F.when(F.col("step") == "dispatched", F.col("event_id"))).alias("_dispatches"),
                      F.min(F.when((F.col("step") == "accepted") & F.col("operator_id").isNotNull(),
                                   F.struct("ts", "event_id", "operator_id"))).alias("_first"))
                 .where(F.col("_first").isNotNull()))
    closed = (work_order.where((F.lower(F.trim(F.col("status"))) == "closed") & F.col("closed_at").isNotNull())
              .select("work_order_id", month_start("closed_at").alias("month")))
    return (closed.join(per_order, "work_order_id")
            .groupBy(F.col("_first.operator_id").alias("operator_id"), "month")
            .agg(F.count(F.lit(1)).alias("closed_orders"),
                 F.count(F.when(F.col("_dispatches") <= 1, 1)).alias("first_time_fixes"))
            .withColumn("first_time_fix_rate", F.col("first_time_fixes") / F.col("closed_orders")))
