"""Repair-service jobs: process log, materials, work orders, complaints and technicians."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mendspark.operators import complaints as comp
from mendspark.operators import materials as mat
from mendspark.operators import service as svc
from mendspark.operators import textmining as text
from mendspark.operators import workorders as wo
from mendspark.operators.claims import claim_vs_material_cost as claim_vs_cost
from mendspark.operators.master import customer_master_init as customer_master
from mendspark.operators.master import price_lookup, price_master_init, work_order_material_cost
from mendspark.session import new_run_dir
from mendspark.sources.storage import read_written, write_table
from mendspark.sources.tables import Tables

# Reporting parameters: complaint deadline and the reference instant for open-item reports.
COMPLAINT_DEADLINE = dt.timedelta(hours=48)
REPORT_AS_OF = dt.datetime(2022, 7, 1)
BACKLOG_DAYS = (dt.date(2021, 1, 1), dt.date(2022, 6, 30))
PARTS = "parts"
FORECAST_MONTH = dt.date(2022, 5, 1)


def dispatch_acceptance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per dispatched order: first dispatch, first acceptance at or after it, wait and status."""
    return svc.dispatch_acceptance(Tables(spark, base_dir).process_event)


def work_order_readiness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order with acceptance or preparation: first of each and readiness."""
    return svc.work_order_readiness(Tables(spark, base_dir).process_event)


def late_event_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Process events reaching the log late, per day they happened."""
    return svc.late_event_report(Tables(spark, base_dir).process_event)


def technician_daily_workload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily events, accepted orders and preparations per technician."""
    return svc.technician_daily_workload(Tables(spark, base_dir).process_event)


def technician_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Technician work sessions separated by gaps of more than two hours."""
    return svc.technician_sessions(Tables(spark, base_dir).process_event)


def top_technicians_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three technicians with the most accepted orders per company and month."""
    t = Tables(spark, base_dir)
    return svc.top_technicians_monthly(t.process_event, t.work_order)


def technician_first_time_fix_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per technician and month: closed orders first accepted by them and the share fixed on one dispatch."""
    t = Tables(spark, base_dir)
    return svc.first_time_fix_rate(t.process_event, t.work_order)


def warehouse_preparation_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily material preparation per warehouse."""
    return svc.warehouse_preparation_load(Tables(spark, base_dir).process_event)


def dispatch_rejection_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each technician rejects dispatched work."""
    return svc.dispatch_rejection_rate(Tables(spark, base_dir).process_event)


def material_pick_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per company and item: unprepared quantity needed by open orders."""
    t = Tables(spark, base_dir)
    return mat.material_pick_list(t.material_line, t.work_order)


def unprepared_material_by_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outstanding material requests per warehouse."""
    return mat.unprepared_material_by_warehouse(Tables(spark, base_dir).material_line)


def item_monthly_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly requested quantity per item."""
    return mat.item_monthly_demand(Tables(spark, base_dir).material_line)


def item_co_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of items requested together on at least 20 orders."""
    return mat.item_co_usage(Tables(spark, base_dir).material_line)


def heavy_hitter_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items with at least one percent of all requested quantity."""
    return mat.heavy_hitter_items(Tables(spark, base_dir).material_line)


def material_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantity of every item that warehouses should expect to prepare in May 2022, next to April's."""
    return (mat.material_demand_forecast(Tables(spark, base_dir).material_line, FORECAST_MONTH)
            .withColumnRenamed("last_month_quantity", "april_quantity"))


def repair_backlog_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open orders per company and day by whether acceptance, materials or both are still missing."""
    t = Tables(spark, base_dir)
    return wo.repair_backlog_daily(t.work_order, svc.work_order_readiness(t.process_event), *BACKLOG_DAYS)


def complaint_handling_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sequences of handling steps after a complaint, how common each is and how long it takes."""
    t = Tables(spark, base_dir)
    return comp.complaint_handling_paths(t.complaint, t.complaint_action)


def open_work_order_aging(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age profile of open orders per company on the reporting date."""
    return wo.open_work_order_aging(Tables(spark, base_dir).work_order, REPORT_AS_OF)


def work_order_funnel_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly funnel per company: opened, dispatched, accepted, prepared, closed."""
    t = Tables(spark, base_dir)
    return wo.work_order_funnel_monthly(t.work_order, t.process_event)


def turnaround_by_priority(spark: SparkSession, base_dir: str) -> DataFrame:
    """Turnaround hours of closed orders per company and priority."""
    return wo.turnaround_by_priority(Tables(spark, base_dir).work_order)


def repeat_repair_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers opening at least three orders within 30 days."""
    return wo.repeat_repair_customers(Tables(spark, base_dir).work_order)


def distinct_customers_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct customers opening repairs per company and month."""
    return wo.distinct_customers_monthly(Tables(spark, base_dir).work_order)


def acceptance_wait_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate acceptance-wait percentiles per company."""
    t = Tables(spark, base_dir)
    return wo.acceptance_wait_percentiles(t.process_event, t.work_order)


def work_order_status_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per work order combining every stage of the repair."""
    return run_work_order_status_snapshot(spark, base_dir, new_run_dir(spark, "work_order_status_snapshot"))


def run_work_order_status_snapshot(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write the status table, ``out_dir/work_order_status``, in place of the previous run's and read it back."""
    t = Tables(spark, base_dir)
    status = wo.work_order_status_snapshot(t.work_order, t.process_event, t.claim, t.complaint)
    write_table(status, f"{out_dir}/work_order_status")
    return read_written(spark, f"{out_dir}/work_order_status", status.schema)


def customer_service_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repairs, open orders, complaints and claims per current customer."""
    t = Tables(spark, base_dir)
    return wo.customer_service_profile(customer_master(t.customer_rev, t.company), t.work_order,
                                       t.complaint, t.claim)


def company_daily_kpi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily opened, closed, accepted and complaint counts per company."""
    t = Tables(spark, base_dir)
    return wo.company_daily_kpi(t.work_order, t.process_event, t.complaint)


def complaint_rate_by_company(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complaints per thousand orders per company and month."""
    t = Tables(spark, base_dir)
    return wo.complaint_rate_by_company(t.complaint, t.work_order)


def claim_vs_material_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claimed parts reimbursement against priced material cost per order."""
    t = Tables(spark, base_dir)
    claimed = t.claim.where(F.col("category") == PARTS)
    lines = t.material_line.join(claimed, "work_order_id", "left_semi")  # only these orders are priced
    return claim_vs_cost(t.claim, work_order_material_cost(price_lookup(lines, price_master_init(t.price_rev))), PARTS)


def complaint_followup(spark: SparkSession, base_dir: str) -> DataFrame:
    """First handling action per complaint and whether it came within 48 hours."""
    t = Tables(spark, base_dir)
    return comp.complaint_followup(t.complaint, t.complaint_action, COMPLAINT_DEADLINE, REPORT_AS_OF)


def complaint_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily complaints recorded, answered and still open."""
    return comp.complaint_backlog(complaint_followup(spark, base_dir))


def complaint_sla_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly complaint response performance by severity."""
    return comp.complaint_sla_monthly(complaint_followup(spark, base_dir), Tables(spark, base_dir).complaint)


def repeat_complaint_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers with at least three complaints within 30 days."""
    return comp.repeat_complaint_customers(Tables(spark, base_dir).complaint)


def unmatched_complaint_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Handling actions that match no complaint."""
    t = Tables(spark, base_dir)
    return comp.unmatched_complaint_actions(t.complaint_action, t.complaint)


def complaint_staff_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per staff member and month: complaint actions, complaints handled and first responses given."""
    return comp.complaint_staff_monthly(Tables(spark, base_dir).complaint_action)


def complaint_keyword_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most common words per complaint category."""
    return text.keyword_counts(Tables(spark, base_dir).complaint)


def complaint_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of complaints of one customer with nearly the same text."""
    return text.near_duplicate_texts(Tables(spark, base_dir).complaint, "complaint_id", "text", "customer_id")


def complaint_category_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted category of every unlabelled or held-out complaint."""
    return text.complaint_category_model(Tables(spark, base_dir).complaint)


# ------------------------------------------------------------------------------- reference SQL

_EVENTS = "(SELECT DISTINCT ON (event_id) * FROM process_event)"

DISPATCH_ACCEPTANCE_SQL = """
WITH d AS (SELECT work_order_id, min(ts) AS dispatched_at FROM process_event WHERE step = 'dispatched'
           GROUP BY work_order_id),
a AS (SELECT d.work_order_id, min(e.ts) AS accepted_at FROM d JOIN process_event e
        ON e.work_order_id = d.work_order_id AND e.step = 'accepted' AND e.ts >= d.dispatched_at
      GROUP BY d.work_order_id)
SELECT d.work_order_id, d.dispatched_at, a.accepted_at,
       (epoch_us(a.accepted_at) - epoch_us(d.dispatched_at)) // 1000000 AS wait_seconds,
       CASE WHEN a.accepted_at IS NULL THEN 'pending' ELSE 'accepted' END AS status
FROM d LEFT JOIN a ON d.work_order_id = a.work_order_id
"""

WORK_ORDER_READINESS_SQL = """
WITH f AS (SELECT work_order_id, min(ts) FILTER (WHERE step = 'accepted') AS accepted_at,
                  min(ts) FILTER (WHERE step = 'prepared') AS prepared_at
           FROM process_event WHERE step IN ('accepted', 'prepared') GROUP BY work_order_id)
SELECT work_order_id, accepted_at, prepared_at,
       CASE WHEN accepted_at IS NOT NULL AND prepared_at IS NOT NULL THEN 'ready'
            WHEN accepted_at IS NOT NULL THEN 'awaiting_materials' ELSE 'awaiting_acceptance' END AS status,
       CASE WHEN accepted_at IS NOT NULL AND prepared_at IS NOT NULL THEN greatest(accepted_at, prepared_at) END AS ready_at
FROM f
"""

LATE_EVENT_REPORT_SQL = f"""
SELECT CAST(ts AS DATE) AS event_date, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 3600000000) AS BIGINT) AS late_events,
       max((epoch_us(received_at) - epoch_us(ts)) // 1000000)
         FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 3600000000) AS max_late_seconds
FROM {_EVENTS} e GROUP BY CAST(ts AS DATE)
"""

TECHNICIAN_DAILY_WORKLOAD_SQL = f"""
SELECT operator_id, CAST(ts AS DATE) AS work_date, CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT work_order_id) FILTER (WHERE step = 'accepted') AS BIGINT) AS accepted_orders,
       CAST(count(*) FILTER (WHERE step = 'prepared') AS BIGINT) AS prepared_events
FROM {_EVENTS} e WHERE operator_id IS NOT NULL GROUP BY operator_id, CAST(ts AS DATE)
"""

TECHNICIAN_SESSIONS_SQL = f"""
WITH e AS (SELECT * FROM {_EVENTS} x WHERE operator_id IS NOT NULL),
g AS (SELECT *, lag(ts) OVER (PARTITION BY operator_id ORDER BY ts) AS prev FROM e),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(ts) - epoch_us(prev) > 7200000000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY operator_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM g)
SELECT operator_id, min(ts) AS session_start, max(ts) AS session_end, CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT work_order_id) AS BIGINT) AS work_orders
FROM s GROUP BY operator_id, sid
"""

TOP_TECHNICIANS_MONTHLY_SQL = """
WITH a AS (SELECT w.company_id, CAST(date_trunc('month', e.ts) AS DATE) AS month, e.operator_id,
                  count(DISTINCT e.work_order_id) AS accepted_orders
           FROM process_event e JOIN work_order w ON e.work_order_id = w.work_order_id
           WHERE e.step = 'accepted' AND e.operator_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY company_id, month ORDER BY accepted_orders DESC, operator_id) AS rank
      FROM a)
SELECT company_id, month, CAST(rank AS INTEGER) AS rank, operator_id, CAST(accepted_orders AS BIGINT) AS accepted_orders
FROM r WHERE rank <= 3
"""

TECHNICIAN_FIRST_TIME_FIX_RATE_SQL = f"""
WITH e AS (SELECT * FROM {_EVENTS} x),
f AS (SELECT work_order_id, operator_id
      FROM (SELECT work_order_id, operator_id,
                   row_number() OVER (PARTITION BY work_order_id ORDER BY ts, event_id) AS r
            FROM e WHERE step = 'accepted' AND operator_id IS NOT NULL) a
      WHERE r = 1),
d AS (SELECT work_order_id, count(*) AS dispatches FROM e WHERE step = 'dispatched' GROUP BY work_order_id),
c AS (SELECT f.operator_id, CAST(date_trunc('month', w.closed_at) AS DATE) AS month, coalesce(d.dispatches, 0) AS n
      FROM work_order w JOIN f ON w.work_order_id = f.work_order_id
      LEFT JOIN d ON w.work_order_id = d.work_order_id
      WHERE lower(trim(w.status)) = 'closed' AND w.closed_at IS NOT NULL)
SELECT operator_id, month, CAST(count(*) AS BIGINT) AS closed_orders,
       CAST(count(*) FILTER (WHERE n <= 1) AS BIGINT) AS first_time_fixes,
       count(*) FILTER (WHERE n <= 1) / count(*) AS first_time_fix_rate
FROM c GROUP BY operator_id, month
"""

WAREHOUSE_PREPARATION_LOAD_SQL = f"""
SELECT warehouse_code, CAST(ts AS DATE) AS prep_date, CAST(count(*) AS BIGINT) AS prepared_events,
       CAST(count(DISTINCT work_order_id) AS BIGINT) AS work_orders
FROM {_EVENTS} e WHERE step = 'prepared' GROUP BY warehouse_code, CAST(ts AS DATE)
"""

DISPATCH_REJECTION_RATE_SQL = """
WITH c AS (SELECT operator_id,
                  count(DISTINCT work_order_id) FILTER (WHERE step = 'accepted') AS accepted_orders,
                  count(DISTINCT work_order_id) FILTER (WHERE step = 'rejected') AS rejected_orders
           FROM process_event WHERE operator_id IS NOT NULL AND step IN ('accepted', 'rejected')
           GROUP BY operator_id)
SELECT operator_id, CAST(accepted_orders AS BIGINT) AS accepted_orders, CAST(rejected_orders AS BIGINT) AS rejected_orders,
       rejected_orders / (accepted_orders + rejected_orders) AS rejection_rate
FROM c
"""

MATERIAL_PICK_LIST_SQL = """
SELECT w.company_id, l.item_id, CAST(sum(l.quantity) AS BIGINT) AS quantity,
       CAST(count(DISTINCT l.work_order_id) AS BIGINT) AS work_orders, min(l.needed_on) AS earliest_needed_on
FROM material_line l JOIN work_order w ON l.work_order_id = w.work_order_id
WHERE NOT coalesce(l.is_prepared, false) AND lower(trim(w.status)) = 'open'
GROUP BY w.company_id, l.item_id
"""

UNPREPARED_MATERIAL_BY_WAREHOUSE_SQL = """
SELECT warehouse_code, CAST(count(*) AS BIGINT) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(count(DISTINCT item_id) AS BIGINT) AS items, min(needed_on) AS oldest_needed_on
FROM material_line WHERE NOT coalesce(is_prepared, false) GROUP BY warehouse_code
"""

ITEM_MONTHLY_DEMAND_SQL = """
SELECT item_id, CAST(date_trunc('month', needed_on) AS DATE) AS month, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT work_order_id) AS BIGINT) AS work_orders
FROM material_line GROUP BY ALL
"""

ITEM_CO_USAGE_SQL = """
WITH u AS (SELECT DISTINCT work_order_id, item_id FROM material_line)
SELECT a.item_id AS item_a, b.item_id AS item_b, CAST(count(*) AS BIGINT) AS work_orders
FROM u a JOIN u b ON a.work_order_id = b.work_order_id AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id HAVING count(*) >= 20
"""

HEAVY_HITTER_ITEMS_SQL = """
SELECT item_id, CAST(sum(quantity) AS BIGINT) AS est_quantity FROM material_line GROUP BY item_id
HAVING sum(quantity) >= 0.01 * (SELECT sum(quantity) FROM material_line)
"""

OPEN_WORK_ORDER_AGING_SQL = """
WITH o AS (SELECT company_id, opened_at,
                  (epoch_us(TIMESTAMP '2022-07-01 00:00:00') - epoch_us(opened_at)) // 86400000000 AS age_days
           FROM work_order WHERE lower(trim(status)) = 'open' AND opened_at < TIMESTAMP '2022-07-01 00:00:00')
SELECT company_id, CASE WHEN age_days <= 7 THEN '0-7' WHEN age_days <= 30 THEN '8-30'
                        WHEN age_days <= 90 THEN '31-90' ELSE 'over_90' END AS bucket,
       CAST(count(*) AS BIGINT) AS orders, min(opened_at) AS oldest_opened_at
FROM o GROUP BY ALL
"""

WORK_ORDER_FUNNEL_MONTHLY_SQL = """
WITH s AS (SELECT work_order_id, bool_or(step = 'dispatched') AS d, bool_or(step = 'accepted') AS a,
                  bool_or(step = 'prepared') AS p FROM process_event GROUP BY work_order_id)
SELECT w.company_id, CAST(date_trunc('month', w.opened_at) AS DATE) AS month, CAST(count(*) AS BIGINT) AS opened,
       CAST(count(*) FILTER (WHERE s.d) AS BIGINT) AS dispatched, CAST(count(*) FILTER (WHERE s.a) AS BIGINT) AS accepted,
       CAST(count(*) FILTER (WHERE s.p) AS BIGINT) AS prepared, CAST(count(w.closed_at) AS BIGINT) AS closed
FROM work_order w LEFT JOIN s ON w.work_order_id = s.work_order_id GROUP BY ALL
"""

TURNAROUND_BY_PRIORITY_SQL = """
SELECT company_id, coalesce(upper(trim(priority)), 'UNKNOWN') AS priority_norm, CAST(count(*) AS BIGINT) AS orders,
       avg((epoch_us(closed_at) - epoch_us(opened_at)) / 3600000000.0) AS avg_hours,
       max((epoch_us(closed_at) - epoch_us(opened_at)) / 3600000000.0) AS max_hours
FROM work_order WHERE closed_at IS NOT NULL GROUP BY ALL
"""


def _max_in_window_sql(table: str, key: str, ts: str, total_name: str) -> str:
    return f"""
WITH x AS (SELECT {key}, {ts}, row_number() OVER () AS rid FROM {table}),
c AS (SELECT a.{key}, a.{ts} AS t, count(*) AS n
           FROM x a JOIN x b ON a.{key} = b.{key}
             AND b.{ts} >= a.{ts} AND b.{ts} < a.{ts} + INTERVAL 30 DAY
           GROUP BY a.{key}, a.{ts}, a.rid),
m AS (SELECT {key}, max(n) AS mx FROM c GROUP BY {key}),
s AS (SELECT c.{key}, min(c.t) AS window_start FROM c JOIN m ON c.{key} = m.{key} AND c.n = m.mx GROUP BY c.{key}),
tot AS (SELECT {key}, count(*) AS total FROM {table} GROUP BY {key})
SELECT m.{key}, CAST(tot.total AS BIGINT) AS {total_name}, CAST(m.mx AS BIGINT) AS max_in_30_days, s.window_start
FROM m JOIN s ON m.{key} = s.{key} JOIN tot ON m.{key} = tot.{key} WHERE m.mx >= 3
"""


REPEAT_REPAIR_CUSTOMERS_SQL = _max_in_window_sql("work_order", "customer_id", "opened_at", "total_orders")
REPEAT_COMPLAINT_CUSTOMERS_SQL = _max_in_window_sql("complaint", "customer_id", "recorded_at", "complaints")

DISTINCT_CUSTOMERS_MONTHLY_SQL = """
SELECT company_id, CAST(date_trunc('month', opened_at) AS DATE) AS month, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS est_customers
FROM work_order GROUP BY ALL
"""

ACCEPTANCE_WAIT_PERCENTILES_SQL = f"""
WITH a AS (SELECT x.*, w.company_id FROM ({DISPATCH_ACCEPTANCE_SQL}) x
           LEFT JOIN work_order w ON x.work_order_id = w.work_order_id WHERE x.status = 'accepted'),
r AS (SELECT company_id, wait_seconds, row_number() OVER (PARTITION BY company_id ORDER BY wait_seconds) AS rn,
             count(*) OVER (PARTITION BY company_id) AS n FROM a)
SELECT company_id, CAST(max(n) AS BIGINT) AS accepted_orders,
       max(wait_seconds) FILTER (WHERE rn = CAST(ceil(0.5 * n) AS BIGINT)) AS p50_seconds,
       max(wait_seconds) FILTER (WHERE rn = CAST(ceil(0.9 * n) AS BIGINT)) AS p90_seconds,
       max(wait_seconds) FILTER (WHERE rn = CAST(ceil(0.99 * n) AS BIGINT)) AS p99_seconds
FROM r GROUP BY company_id
"""

WORK_ORDER_STATUS_SNAPSHOT_SQL = f"""
WITH da AS ({DISPATCH_ACCEPTANCE_SQL}), rd AS ({WORK_ORDER_READINESS_SQL}),
c AS (SELECT work_order_id, count(*) AS claims, sum(amount) AS total
      FROM (SELECT DISTINCT ON (claim_id) * FROM claim) x GROUP BY work_order_id),
k AS (SELECT work_order_id, count(*) AS complaints FROM complaint WHERE work_order_id IS NOT NULL GROUP BY work_order_id)
SELECT w.work_order_id, w.company_id, lower(trim(w.status)) AS status_norm, da.dispatched_at, da.accepted_at,
       coalesce(rd.status, 'none') AS ready_status, rd.ready_at, CAST(coalesce(c.claims, 0) AS BIGINT) AS claims,
       CAST(coalesce(c.total, 0) AS DECIMAL(18, 2)) AS claim_total, CAST(coalesce(k.complaints, 0) AS BIGINT) AS complaints
FROM work_order w LEFT JOIN da ON w.work_order_id = da.work_order_id LEFT JOIN rd ON w.work_order_id = rd.work_order_id
LEFT JOIN c ON w.work_order_id = c.work_order_id LEFT JOIN k ON w.work_order_id = k.work_order_id
"""


def _customer_master_sql() -> str:
    from mendspark.plans.master import CUSTOMER_MASTER_INIT_SQL
    return CUSTOMER_MASTER_INIT_SQL


CUSTOMER_SERVICE_PROFILE_SQL = f"""
WITH m AS ({_customer_master_sql()}),
o AS (SELECT customer_id, count(*) AS n, count(*) FILTER (WHERE lower(trim(status)) = 'open') AS open_n,
             max(opened_at) AS last_opened_at FROM work_order GROUP BY customer_id),
k AS (SELECT customer_id, count(*) AS n FROM complaint GROUP BY customer_id),
c AS (SELECT w.customer_id, sum(x.amount) AS total FROM (SELECT DISTINCT ON (claim_id) * FROM claim) x
      JOIN work_order w ON x.work_order_id = w.work_order_id GROUP BY w.customer_id)
SELECT m.customer_id, m.company_id, CAST(coalesce(o.n, 0) AS BIGINT) AS work_orders,
       CAST(coalesce(o.open_n, 0) AS BIGINT) AS open_orders, o.last_opened_at,
       CAST(coalesce(k.n, 0) AS BIGINT) AS complaints, CAST(coalesce(c.total, 0) AS DECIMAL(18, 2)) AS claimed_total
FROM m LEFT JOIN o ON m.customer_id = o.customer_id LEFT JOIN k ON m.customer_id = k.customer_id
LEFT JOIN c ON m.customer_id = c.customer_id
"""

COMPANY_DAILY_KPI_SQL = """
WITH x AS (
  SELECT company_id, CAST(opened_at AS DATE) AS day, 1 AS o, 0 AS c, 0 AS a, 0 AS k FROM work_order
  UNION ALL SELECT company_id, CAST(closed_at AS DATE), 0, 1, 0, 0 FROM work_order WHERE closed_at IS NOT NULL
  UNION ALL SELECT w.company_id, e.day, 0, 0, 1, 0
    FROM (SELECT DISTINCT work_order_id, CAST(ts AS DATE) AS day FROM process_event WHERE step = 'accepted') e
    JOIN work_order w ON e.work_order_id = w.work_order_id
  UNION ALL SELECT w.company_id, CAST(k.recorded_at AS DATE), 0, 0, 0, 1
    FROM complaint k JOIN work_order w ON k.work_order_id = w.work_order_id)
SELECT company_id, day, CAST(sum(o) AS BIGINT) AS opened, CAST(sum(c) AS BIGINT) AS closed,
       CAST(sum(a) AS BIGINT) AS accepted, CAST(sum(k) AS BIGINT) AS complaints
FROM x GROUP BY company_id, day
"""

COMPLAINT_RATE_BY_COMPANY_SQL = """
WITH o AS (SELECT company_id, CAST(date_trunc('month', opened_at) AS DATE) AS month, count(*) AS orders
           FROM work_order GROUP BY ALL),
k AS (SELECT w.company_id, CAST(date_trunc('month', c.recorded_at) AS DATE) AS month, count(*) AS complaints
      FROM complaint c JOIN work_order w ON c.work_order_id = w.work_order_id GROUP BY ALL)
SELECT o.company_id, o.month, CAST(o.orders AS BIGINT) AS orders, CAST(coalesce(k.complaints, 0) AS BIGINT) AS complaints,
       1000.0 * coalesce(k.complaints, 0) / o.orders AS rate
FROM o LEFT JOIN k ON o.company_id = k.company_id AND o.month = k.month
"""


def _material_cost_sql() -> str:
    from mendspark.plans.master import WORK_ORDER_MATERIAL_COST_SQL
    return WORK_ORDER_MATERIAL_COST_SQL


CLAIM_VS_MATERIAL_COST_SQL = f"""
WITH p AS (SELECT work_order_id, sum(amount) AS parts_claimed
           FROM (SELECT DISTINCT ON (claim_id) * FROM claim) x WHERE category = 'parts'
           GROUP BY work_order_id HAVING sum(amount) > 0),
m AS ({_material_cost_sql()})
SELECT p.work_order_id, CAST(p.parts_claimed AS DECIMAL(18, 2)) AS parts_claimed,
       CAST(coalesce(m.material_cost, 0) AS DECIMAL(18, 2)) AS material_cost,
       CAST(p.parts_claimed - coalesce(m.material_cost, 0) AS DECIMAL(18, 2)) AS excess,
       CASE WHEN p.parts_claimed - coalesce(m.material_cost, 0) > 0 THEN 'over' ELSE 'within' END AS flag
FROM p LEFT JOIN m ON p.work_order_id = m.work_order_id
"""

COMPLAINT_FOLLOWUP_SQL = """
WITH c AS (SELECT * FROM complaint WHERE recorded_at <= TIMESTAMP '2022-07-01 00:00:00'),
f AS (SELECT c.complaint_id, c.customer_id, c.recorded_at, min(a.acted_at) AS first_action_at
      FROM c LEFT JOIN complaint_action a ON a.customer_id = c.customer_id AND a.acted_at >= c.recorded_at
        AND a.acted_at <= TIMESTAMP '2022-07-01 00:00:00'
      GROUP BY c.complaint_id, c.customer_id, c.recorded_at)
SELECT complaint_id, customer_id, recorded_at, first_action_at,
       (epoch_us(first_action_at) - epoch_us(recorded_at)) // 1000000 AS response_seconds,
       CASE WHEN first_action_at IS NOT NULL THEN
              CASE WHEN first_action_at <= recorded_at + INTERVAL 48 HOUR THEN 'on_time' ELSE 'late' END
            WHEN TIMESTAMP '2022-07-01 00:00:00' > recorded_at + INTERVAL 48 HOUR THEN 'overdue'
            ELSE 'waiting' END AS status
FROM f
"""

COMPLAINT_BACKLOG_SQL = f"""
WITH f AS ({COMPLAINT_FOLLOWUP_SQL}),
x AS (SELECT CAST(recorded_at AS DATE) AS day, 1 AS r, 0 AS a FROM f
      UNION ALL SELECT CAST(first_action_at AS DATE), 0, 1 FROM f WHERE first_action_at IS NOT NULL),
d AS (SELECT day, sum(r) AS recorded, sum(a) AS answered FROM x GROUP BY day)
SELECT day, CAST(recorded AS BIGINT) AS recorded, CAST(answered AS BIGINT) AS answered,
       CAST(sum(recorded - answered) OVER (ORDER BY day) AS BIGINT) AS open_at_end
FROM d
"""

COMPLAINT_SLA_MONTHLY_SQL = f"""
WITH f AS ({COMPLAINT_FOLLOWUP_SQL}),
j AS (SELECT f.*, coalesce(c.severity, 'unknown') AS severity FROM f JOIN complaint c ON f.complaint_id = c.complaint_id),
g AS (SELECT CAST(date_trunc('month', recorded_at) AS DATE) AS month, severity, count(*) AS complaints,
             count(*) FILTER (WHERE status = 'on_time') AS on_time, count(*) FILTER (WHERE status = 'late') AS late,
             count(*) FILTER (WHERE status = 'overdue') AS overdue, count(*) FILTER (WHERE status = 'waiting') AS waiting
      FROM j GROUP BY ALL)
SELECT month, severity, CAST(complaints AS BIGINT) AS complaints, CAST(on_time AS BIGINT) AS on_time,
       CAST(late AS BIGINT) AS late, CAST(overdue AS BIGINT) AS overdue, CAST(waiting AS BIGINT) AS waiting,
       CASE WHEN on_time + late > 0 THEN on_time / (on_time + late) END AS on_time_share
FROM g
"""

UNMATCHED_COMPLAINT_ACTIONS_SQL = """
WITH f AS (SELECT customer_id, min(recorded_at) AS first_at FROM complaint GROUP BY customer_id)
SELECT a.action_id, a.customer_id, a.acted_at,
       CASE WHEN a.complaint_id IS NOT NULL AND a.complaint_id NOT IN (SELECT complaint_id FROM complaint)
              THEN 'unknown_complaint' ELSE 'no_prior_complaint' END AS reason
FROM complaint_action a LEFT JOIN f ON a.customer_id = f.customer_id
WHERE (a.complaint_id IS NOT NULL AND a.complaint_id NOT IN (SELECT complaint_id FROM complaint))
   OR f.first_at IS NULL OR f.first_at > a.acted_at
"""

COMPLAINT_KEYWORD_COUNTS_SQL = """
WITH w AS (SELECT DISTINCT complaint_id, coalesce(category, 'unassigned') AS category, unnest(string_split_regex(lower(text), '\\s+')) AS word
           FROM complaint),
c AS (SELECT category, word, count(*) AS complaints FROM w WHERE length(word) >= 3 GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY complaints DESC, word) AS rank FROM c)
SELECT category, CAST(rank AS INTEGER) AS rank, word, CAST(complaints AS BIGINT) AS complaints FROM r WHERE rank <= 10
"""

COMPLAINT_STAFF_MONTHLY_SQL = """
WITH m AS (SELECT staff_id, CAST(date_trunc('month', acted_at) AS DATE) AS month, count(*) AS actions,
                  count(DISTINCT complaint_id) AS complaints
           FROM complaint_action GROUP BY ALL),
f AS (SELECT staff_id, CAST(date_trunc('month', acted_at) AS DATE) AS month, count(*) AS first_responses
      FROM (SELECT *, row_number() OVER (PARTITION BY complaint_id ORDER BY acted_at, action_id) AS r
            FROM complaint_action WHERE complaint_id IS NOT NULL AND acted_at IS NOT NULL) x
      WHERE r = 1 GROUP BY ALL)
SELECT m.staff_id, m.month, CAST(m.actions AS BIGINT) AS actions, CAST(m.complaints AS BIGINT) AS complaints,
       CAST(coalesce(f.first_responses, 0) AS BIGINT) AS first_responses
FROM m LEFT JOIN f ON m.staff_id IS NOT DISTINCT FROM f.staff_id AND m.month IS NOT DISTINCT FROM f.month
"""

COMPLAINT_HANDLING_PATHS_SQL = """
WITH latest AS (SELECT a.action_id, arg_max(c.complaint_id, (c.recorded_at, c.complaint_id)) AS complaint_id
                FROM complaint_action a JOIN complaint c ON a.customer_id = c.customer_id AND c.recorded_at <= a.acted_at
                WHERE a.complaint_id IS NULL GROUP BY a.action_id),
steps AS (SELECT coalesce(a.complaint_id, l.complaint_id) AS complaint_id, a.action_id, a.action_type, a.acted_at
          FROM complaint_action a LEFT JOIN latest l ON a.action_id = l.action_id),
handled AS (SELECT complaint_id, string_agg(action_type, ' > ' ORDER BY acted_at, action_id) AS path, max(acted_at) AS last_at
            FROM steps GROUP BY complaint_id)
SELECT h.path, CAST(count(*) AS BIGINT) AS complaints, count(*) / (SELECT count(*) FROM complaint) AS share,
       avg(epoch_us(h.last_at) - epoch_us(c.recorded_at)) / 3600000000 AS avg_hours
FROM complaint c LEFT JOIN handled h ON c.complaint_id = h.complaint_id GROUP BY h.path
"""

REPAIR_BACKLOG_DAILY_SQL = f"""
WITH r AS ({WORK_ORDER_READINESS_SQL}),
d AS (SELECT CAST(unnest(generate_series(DATE '2021-01-01', DATE '2022-06-30', INTERVAL 1 DAY)) AS DATE) AS day),
o AS (SELECT w.company_id, d.day, coalesce(r.accepted_at < d.day + INTERVAL 1 DAY, false) AS a,
             coalesce(r.prepared_at < d.day + INTERVAL 1 DAY, false) AS p
      FROM work_order w JOIN d ON w.opened_at < d.day + INTERVAL 1 DAY
           AND (w.closed_at IS NULL OR w.closed_at >= d.day + INTERVAL 1 DAY)
      LEFT JOIN r ON w.work_order_id = r.work_order_id)
SELECT company_id, day, CAST(count(*) AS BIGINT) AS open_orders,
       CAST(count(*) FILTER (WHERE NOT a AND NOT p) AS BIGINT) AS awaiting_both,
       CAST(count(*) FILTER (WHERE NOT a AND p) AS BIGINT) AS awaiting_acceptance,
       CAST(count(*) FILTER (WHERE a AND NOT p) AS BIGINT) AS awaiting_materials,
       CAST(count(*) FILTER (WHERE a AND p) AS BIGINT) AS ready
FROM o GROUP BY company_id, day
"""

MATERIAL_DEMAND_FORECAST_SQL = """
WITH i AS (SELECT DISTINCT item_id FROM material_line WHERE needed_on < '2022-05-01'),
m AS (SELECT unnest(generate_series(DATE '2021-05-01', DATE '2022-04-01', INTERVAL 1 MONTH)) AS month),
q AS (SELECT item_id, date_trunc('month', needed_on) AS month, sum(quantity) AS quantity FROM material_line GROUP BY ALL)
SELECT i.item_id, CAST(coalesce(any_value(q.quantity) FILTER (WHERE m.month = '2022-04-01'), 0) AS BIGINT) AS april_quantity,
       CAST(median(coalesce(q.quantity, 0)) AS DOUBLE) AS forecast_quantity
FROM i CROSS JOIN m LEFT JOIN q ON i.item_id = q.item_id AND m.month = q.month GROUP BY i.item_id
"""
