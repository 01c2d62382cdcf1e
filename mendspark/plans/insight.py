"""Jobs that look behind the daily figures: how long repairs take, how they run, and what changed when."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mendspark.operators import activity, assignment, change_points, kits, price_history, process
from mendspark.operators.workorders import status_norm
from mendspark.plans.master import PRICE_SHEET_LOAD_SQL
from mendspark.session import new_run_dir
from mendspark.sources.storage import is_committed
from mendspark.sources.tables import Tables

REPORT_AS_OF = dt.datetime(2022, 7, 1)
HISTORY = (dt.date(2021, 1, 1), dt.date(2022, 6, 30))
PERIOD_LENGTHS = (7, 30, 365)
ORDERS_PER_TECHNICIAN = 10


def repair_time_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per priority, the share of repairs still open after n days; orders not yet closed count correctly."""
    return process.still_open_share(Tables(spark, base_dir).work_order, REPORT_AS_OF)


def process_conformance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per closed order, how many steps depart from the intended process."""
    t = Tables(spark, base_dir)
    return process.process_conformance(t.work_order, t.process_event)


def price_known_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per item and day needed, the price known on that day against the price known now."""
    t = Tables(spark, base_dir)
    return price_history.price_known_at(t.material_line, t.price_rev)


def complaint_change_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods of steady complaint level per company; each later period begins on a day of a shift."""
    t = Tables(spark, base_dir)
    complaints = (t.complaint.where("work_order_id IS NOT NULL").select("work_order_id", F.to_date("recorded_at").alias("day"))
                  .join(t.work_order.select("work_order_id", "company_id"), "work_order_id"))
    return change_points.steady_periods(complaints, "company_id", "day", *HISTORY, "complaints")


def order_technician_matching(spark: SparkSession, base_dir: str) -> DataFrame:
    """Waiting orders, assigned to technicians who know the customer as far as their capacity allows."""
    t = Tables(spark, base_dir)
    accepted = t.process_event.where("step = 'accepted'").select("work_order_id")
    waiting = t.work_order.where(status_norm() == "open").join(accepted, "work_order_id", "left_anti")
    return assignment.assign_to_known_technicians(waiting, t.work_order, t.process_event, ORDERS_PER_TECHNICIAN)


def material_kits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sets of three or more items that were requested together on three or more orders."""
    return kits.material_kits(Tables(spark, base_dir).material_line)


def add_daily_summaries(work_order: DataFrame, path: str) -> DataFrame:
    """Append the summaries of days after the last stored one to ``path``; return all of them.

    Stored summaries stay as they are.  Call it once a day is over: orders that come later for a stored day don't count.
    """
    spark, days = work_order.sparkSession, work_order.where("opened_at IS NOT NULL")
    if is_committed(spark, path):
        last = spark.read.parquet(path).agg({"day": "max"}).first()[0]
        days = days.where(F.to_date("opened_at") > F.lit(last)) if last else days
    activity.daily_summaries(days).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def distinct_customers_any_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and distinct customers per company in the 7, 30 and 365 days up to each day, from stored daily summaries."""
    summaries = add_daily_summaries(Tables(spark, base_dir).work_order, f"{new_run_dir(spark, 'daily_summaries')}/summary")
    return activity.customers_per_period(summaries, *HISTORY, PERIOD_LENGTHS)


# ------------------------------------------------------------------------------- reference SQL

REPAIR_TIME_SURVIVAL_SQL = """
WITH o AS (
  SELECT coalesce(upper(trim(priority)), 'UNKNOWN') AS priority_norm,
         coalesce(closed_at <= TIMESTAMP '2022-07-01', false) AS has_ended,
         greatest(0, floor((epoch_us(CASE WHEN closed_at <= TIMESTAMP '2022-07-01' THEN closed_at ELSE TIMESTAMP '2022-07-01' END)
                            - epoch_us(opened_at)) / 86400000000.0))::INT AS day
  FROM work_order WHERE opened_at <= TIMESTAMP '2022-07-01'),
e AS (SELECT priority_norm, day, count(*) AS ended FROM o WHERE has_ended GROUP BY ALL),
r AS (SELECT e.priority_norm, e.day, e.ended, count(*) AS at_risk
      FROM e JOIN o ON o.priority_norm = e.priority_norm AND o.day >= e.day GROUP BY ALL)
SELECT priority_norm, day, ended, at_risk,
       product(1 - ended / at_risk) OVER (PARTITION BY priority_norm ORDER BY day) AS still_open_share
FROM r
"""

PRICE_KNOWN_AT_SQL = f"""
WITH p AS (SELECT * FROM ({PRICE_SHEET_LOAD_SQL}) s WHERE item_id IS NOT NULL AND valid_from IS NOT NULL AND seq IS NOT NULL AND unit_price >= 0),
n AS (SELECT item_id, needed_on, sum(quantity)::BIGINT AS quantity FROM material_line GROUP BY ALL),
c AS (SELECT n.*,
        (SELECT max_by(struct_pack(unit_price, currency), struct_pack(valid_from, seq)) FROM p
         WHERE p.item_id = n.item_id AND p.valid_from <= n.needed_on AND p.loaded_at < n.needed_on) AS k,
        (SELECT max_by(struct_pack(unit_price, currency), struct_pack(valid_from, seq)) FROM p
         WHERE p.item_id = n.item_id AND p.valid_from <= n.needed_on) AS c
      FROM n)
SELECT item_id, needed_on, quantity, k.unit_price AS known_price, k.currency AS known_currency, c.unit_price AS current_price,
       c.currency AS current_currency,
       CASE WHEN k.currency = c.currency THEN (quantity * (c.unit_price - k.unit_price))::DECIMAL(18,2) END AS correction
FROM c
"""
