"""Intake of work orders from the existing system: windowed extracts, watermark loads and checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from mendspark.functions.joins import broadcast_if_small
from mendspark.functions.time import month_start
from mendspark.session import stored
from mendspark.sources.keyed_table import KeyedTable
from mendspark.sources.tables import SCHEMAS


def intake_extract(work_order: DataFrame, after: dt.datetime, until: dt.datetime) -> DataFrame:
    """Orders changed in ``(after, until]``: consecutive windows never overlap and leave no gap.

    The bounds are literals compared with the untouched column, so the filter is pushed into the scan.
    """
    return work_order.where((F.col("updated_at") > F.lit(after)) & (F.col("updated_at") <= F.lit(until)))


def monthly_windows(first_until: dt.datetime, last_until: dt.datetime) -> list[tuple[dt.datetime | None, dt.datetime]]:
    """Load windows ``(start, end]``: everything up to ``first_until``, then one per calendar month."""
    windows: list[tuple[dt.datetime | None, dt.datetime]] = [(None, first_until)]
    start = first_until
    while start < last_until:
        end = (start.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
        end = min(end, last_until)
        windows.append((start, end))
        start = end
    return windows


def _seconds(time: dt.datetime) -> int:
    return int((time - dt.datetime(1970, 1, 1)).total_seconds())


def _with_window(work_order: DataFrame, windows: list[tuple[dt.datetime | None, dt.datetime]]) -> DataFrame:
    """Orders changed in one of the consecutive ``windows``, with the end of theirs as ``batch_until``."""
    (first_start, _), (_, last_end) = windows[0], windows[-1]
    changed = work_order.where(F.col("updated_at") <= F.lit(last_end))
    if first_start is not None:
        changed = changed.where(F.col("updated_at") > F.lit(first_start))
    ends = (F.when(F.col("updated_at") <= F.lit(end), F.lit(end).cast("timestamp_ntz")) for _, end in windows)
    return changed.withColumn("batch_until", F.coalesce(*ends))


def incremental_load(spark: SparkSession, work_order: DataFrame, target: str,
                     windows: list[tuple[dt.datetime | None, dt.datetime]], stop_after: int | None = None) -> DataFrame:
    """Upsert ``work_order`` into ``target`` window by window, by ``updated_at`` watermark.

    Each window is one batch of a keyed table, tagged ``batch_until`` and numbered by the window's end.  The committed
    batches are the watermark: a restart resumes after the last one, so no window is skipped or applied twice, and a
    stop at any moment loses at most the window being written.  ``stop_after`` ends the run after that many windows.
    Returns the current rows.

    The source isn't sorted by ``updated_at``, so finding one window's rows reads all of it.  When several windows wait,
    one pass therefore sorts their rows into a folder per window, and each batch reads only its own.
    """
    schema = StructType(SCHEMAS["work_order"].fields + [StructField("batch_until", TimestampNTZType(), True)])
    table = KeyedTable(spark, target, "work_order_id", schema)
    done = table.committed()
    waiting = [(start, end) for start, end in windows if done is None or _seconds(end) > done][:stop_after]
    if waiting:
        changed = _with_window(work_order, waiting)
        if len(waiting) > 1:
            changed = stored(changed, "intake_windows", ("batch_until",))
        for _, end in waiting:
            table.upsert(changed.where(F.col("batch_until") == F.lit(end).cast("timestamp_ntz")), _seconds(end))
    return table.read()


def normalize_intake(work_order: DataFrame, customer_rev: DataFrame, company: DataFrame) -> DataFrame:
    """Normalize codes and decide acceptance: ``reason`` is NULL for accepted rows, else
    ``unknown_customer`` or ``unknown_company`` (the customer is checked first)."""
    customers = customer_rev.select("customer_id").where(F.col("customer_id").isNotNull()).distinct() \
        .withColumn("_cust", F.lit(True))
    companies = company.select("company_id").distinct().withColumn("_comp", F.lit(True))
    j = (work_order.join(customers, "customer_id", "left")
         .join(broadcast_if_small(companies), "company_id", "left"))
    reason = (F.when(F.col("_cust").isNull(), "unknown_customer")
              .when(F.col("_comp").isNull(), "unknown_company"))
    return j.select(
        "work_order_id", "request_no", "customer_id", "company_id",
        F.upper(F.trim(F.col("priority"))).alias("priority_norm"),
        F.lower(F.trim(F.col("status"))).alias("status_norm"),
        "opened_at", "closed_at", month_start("opened_at").alias("month"),
        reason.alias("reason"))
