"""Go-live jobs: intake from the existing system, phase routing, readiness and the cutover sequence.

Multi-step jobs (``run_golive_cutover``, ``run_master_data_init``) write every step's result into an
output folder and treat a step as done when its committed output exists, so a restart after a stop
reruns only the unfinished steps and duplicates nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mendspark.operators import master as master_ops
from mendspark.operators import quality
from mendspark.operators import rollout as ops
from mendspark.operators.service import work_order_readiness
from mendspark.plans.quality import (ENVIRONMENT_DIFF_COLUMNS, ITEM_TARGET_MAX_LENGTHS, ITEM_TARGET_RANGES,
                                     ITEM_TARGET_REQUIRED)
from mendspark.session import new_run_dir
from mendspark.sources import intake
from mendspark.sources.storage import is_committed, publish_partitions, read_written, write_table
from mendspark.sources.tables import Tables

GLOBAL_ON = dt.date(2022, 1, 10)
PILOT_COMPANY = 2
BEFORE_TRIAL, TRIAL_FROM, TRIAL_UNTIL = dt.datetime(2021, 6, 28), dt.datetime(2021, 10, 4), dt.datetime(2022, 1, 10)
EXTRACT_AFTER = dt.datetime(2021, 10, 1)
EXTRACT_UNTIL = dt.datetime(2021, 11, 1)
LOAD_FIRST_UNTIL = dt.datetime(2021, 2, 1)
LOAD_LAST_UNTIL = dt.datetime(2022, 8, 1)


def rollout_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rollout phase of every work order on the day it was opened."""
    t = Tables(spark, base_dir)
    return ops.rollout_route(t.work_order, t.company, GLOBAL_ON)


def rollout_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and customers by phase and company with subtotals and a grand total."""
    return ops.rollout_summary(rollout_route(spark, base_dir))


def rollout_readiness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per company go-live checklist."""
    t = Tables(spark, base_dir)
    customers = master_ops.customer_master_init(t.customer_rev, t.company)
    suppliers = master_ops.supplier_master_init(t.supplier_rev, t.company)
    rejected = master_ops.customer_validate(t.customer_rev, t.company)
    return ops.rollout_readiness(t.company, customers, suppliers, rejected, t.work_order)


def trial_run_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pilot company's service before and during its trial run, against all other companies."""
    t = Tables(spark, base_dir)
    return ops.trial_run_evaluation(t.work_order, work_order_readiness(t.process_event), t.complaint, PILOT_COMPANY,
                                    (BEFORE_TRIAL, TRIAL_FROM), (TRIAL_FROM, TRIAL_UNTIL))


def intake_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Work orders changed in October 2021 (half-open window)."""
    return intake.intake_extract(Tables(spark, base_dir).work_order, EXTRACT_AFTER, EXTRACT_UNTIL)


def run_intake_incremental_load(spark: SparkSession, base_dir: str, target: str,
                                stop_after: int | None = None) -> DataFrame:
    """Load work orders month by month into ``target``, resuming from its committed watermark."""
    windows = intake.monthly_windows(LOAD_FIRST_UNTIL, LOAD_LAST_UNTIL)
    return intake.incremental_load(spark, Tables(spark, base_dir).work_order, target, windows, stop_after)


def intake_incremental_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Work orders loaded month by month by watermark into a fresh target table."""
    return run_intake_incremental_load(spark, base_dir, new_run_dir(spark, "intake_incremental_load"))


INTAKE_COLUMNS = ["work_order_id", "request_no", "customer_id", "company_id", "priority_norm", "status_norm",
                  "opened_at", "closed_at", "month"]


def run_work_order_intake(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Normalize, quarantine rows with unknown references, write accepted rows by company and month."""
    t = Tables(spark, base_dir)
    checked = intake.normalize_intake(t.work_order, t.customer_rev, t.company)
    write_table(checked.where(F.col("reason").isNotNull()), f"{out_dir}/work_order_quarantine")
    accepted = checked.where(F.col("reason").isNull()).select(*INTAKE_COLUMNS)
    publish_partitions(accepted, f"{out_dir}/work_order", ["company_id", "month"])
    return read_written(spark, f"{out_dir}/work_order", accepted.schema)


def work_order_intake(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted work orders, normalized and written by company and month."""
    return run_work_order_intake(spark, base_dir, new_run_dir(spark, "work_order_intake"))


def _step(spark: SparkSession, path: str, build) -> DataFrame:
    """Write ``build()`` to ``path`` unless a committed result is already there; return it read back."""
    if not is_committed(spark, path):
        write_table(build(), path)
    return spark.read.parquet(path)


def run_golive_cutover(spark: SparkSession, base_dir: str, out_dir: str,
                       steps: tuple[str, ...] = ("fit_check", "caught_up", "environment_diff", "routed", "summary")
                       ) -> DataFrame:
    """The go-live sequence; every step's result is written under ``out_dir``.

    Order: target fit check of the item master, catch-up of customer changes (a new snapshot; the
    initial master is not modified), production/test comparison, phase routing and summary.  Returns
    the summary.  ``steps`` limits which steps run (used to exercise a stop part-way).
    """
    t = Tables(spark, base_dir)
    results: dict[str, DataFrame] = {}
    if "fit_check" in steps:
        results["fit_check"] = _step(spark, f"{out_dir}/fit_check", lambda: quality.target_fit_check(
            master_ops.item_master_init(t.item_rev), "item_id", ITEM_TARGET_RANGES, ITEM_TARGET_MAX_LENGTHS,
            ITEM_TARGET_REQUIRED))
    initial = _step(spark, f"{out_dir}/customer_initial",
                    lambda: master_ops.customer_master_init(t.customer_rev, t.company))
    if "caught_up" in steps:
        results["caught_up"] = _step(spark, f"{out_dir}/customer_caught_up",
                                     lambda: master_ops.customer_apply_changes(initial, t.customer_change))
    if "environment_diff" in steps:
        caught_up = results["caught_up"]
        results["environment_diff"] = _step(spark, f"{out_dir}/environment_diff", lambda: quality.environment_diff(
            caught_up, initial, "customer_id", ENVIRONMENT_DIFF_COLUMNS))
    if "routed" in steps:
        results["routed"] = _step(spark, f"{out_dir}/routed",
                                  lambda: ops.rollout_route(t.work_order, t.company, GLOBAL_ON))
    if "summary" in steps:
        routed = results["routed"]
        results["summary"] = _step(spark, f"{out_dir}/summary", lambda: ops.rollout_summary(routed))
        return results["summary"]
    return results[steps[-1]]


def golive_cutover(spark: SparkSession, base_dir: str) -> DataFrame:
    """The go-live sequence in a fresh folder; returns the rollout summary."""
    return run_golive_cutover(spark, base_dir, new_run_dir(spark, "golive_cutover"))


ENTITIES = ("customer", "supplier", "item", "price")


def _entity_frames(t: Tables, entity: str):
    """(raw table, checked rows, rule-errors column, published result, key) of one master entity."""
    if entity == "customer":
        return (t.customer_rev, master_ops.customer_checked(t.customer_rev, t.company), "errors",
                master_ops.customer_master_init(t.customer_rev, t.company), "customer_id")
    if entity == "supplier":
        return (t.supplier_rev, master_ops.supplier_checked(t.supplier_rev, t.company), "errors",
                master_ops.supplier_master_init(t.supplier_rev, t.company), "supplier_id")
    if entity == "item":
        return (t.item_rev, master_ops.item_checked(t.item_rev), "errors",
                master_ops.item_master_init(t.item_rev), "item_id")
    return (t.price_rev, master_ops.price_checked(t.price_rev), "rule_errors",
            master_ops.price_master_init(t.price_rev), "item_id")


def run_master_data_init(spark: SparkSession, base_dir: str, out_dir: str,
                         entities: tuple[str, ...] = ENTITIES) -> DataFrame:
    """Initialize all four masters; report per entity rows read, rejected and published.

    Each entity writes its quarantine partition (entity, key, seq, failed rules) and then its published
    table; an entity whose published table has committed is skipped on a restart, and rewriting an
    unfinished entity replaces its own quarantine partition, so nothing is duplicated.
    """
    t = Tables(spark, base_dir)
    quarantine = f"{out_dir}/quarantine"
    for entity in entities:
        published_path = f"{out_dir}/{entity}"
        if is_committed(spark, published_path):
            continue
        _, checked, errors_col, published, key = _entity_frames(t, entity)
        rejected = (checked.where(F.size(errors_col) > 0)
                    .select(F.lit(entity).alias("entity"), F.col(key).alias("key"), "seq",
                            F.col(errors_col).alias("failed_rules")))
        publish_partitions(rejected, quarantine, ["entity"])
        write_table(published, published_path)

    q_schema = "key bigint, seq int, failed_rules array<string>, entity string"
    rejected_all = spark.read.schema(q_schema).parquet(quarantine)
    parts = []
    zero = F.lit(0).cast("bigint")
    for entity in ENTITIES:
        if not is_committed(spark, f"{out_dir}/{entity}"):
            continue
        raw, _, _, published, key = _entity_frames(t, entity)
        pub = read_written(spark, f"{out_dir}/{entity}", published.schema)
        name = F.lit(entity).alias("entity")
        parts.append(raw.agg(F.count(F.lit(1)).alias("raw_rows"))
                     .select(name, "raw_rows", zero.alias("rejected_rows"), zero.alias("published_rows"),
                             zero.alias("published_keys")))
        parts.append(rejected_all.where(F.col("entity") == entity).agg(F.count(F.lit(1)).alias("rejected_rows"))
                     .select(name, zero.alias("raw_rows"), "rejected_rows", zero.alias("published_rows"),
                             zero.alias("published_keys")))
        parts.append(pub.agg(F.count(F.lit(1)).alias("published_rows"), F.count_distinct(key).alias("published_keys"))
                     .select(name, zero.alias("raw_rows"), zero.alias("rejected_rows"), "published_rows",
                             "published_keys"))
    tagged = parts[0]
    for p in parts[1:]:
        tagged = tagged.unionByName(p)
    return (tagged.groupBy("entity")
            .agg(*[F.sum(c).cast("bigint").alias(c)
                   for c in ("raw_rows", "rejected_rows", "published_rows", "published_keys")]))


def master_data_init_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole master-data initialization in a fresh folder, with its per-entity report."""
    return run_master_data_init(spark, base_dir, new_run_dir(spark, "master_data_init_run"))


# ------------------------------------------------------------------------------- reference SQL

ROLLOUT_ROUTE_SQL = """
SELECT w.work_order_id, w.company_id, w.customer_id, CAST(w.opened_at AS DATE) AS opened_on,
       CASE WHEN c.live_on IS NULL THEN 'unplanned'
            WHEN CAST(w.opened_at AS DATE) < c.live_on THEN 'legacy'
            WHEN CAST(w.opened_at AS DATE) >= DATE '2022-01-10' THEN 'global' ELSE 'pilot' END AS phase
FROM work_order w LEFT JOIN company c ON w.company_id = c.company_id
"""

ROLLOUT_SUMMARY_SQL = f"""
SELECT phase, company_id, CAST(GROUPING(phase, company_id) AS INTEGER) AS level, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM ({ROLLOUT_ROUTE_SQL}) r GROUP BY ROLLUP (phase, company_id)
"""

GOLIVE_CUTOVER_SQL = ROLLOUT_SUMMARY_SQL

INTAKE_EXTRACT_SQL = """
SELECT * FROM work_order
WHERE updated_at > TIMESTAMP '2021-10-01 00:00:00' AND updated_at <= TIMESTAMP '2021-11-01 00:00:00'
"""

INTAKE_INCREMENTAL_LOAD_SQL = """
SELECT *, CASE WHEN updated_at <= TIMESTAMP '2021-02-01 00:00:00' THEN TIMESTAMP '2021-02-01 00:00:00'
               ELSE CAST(date_trunc('month', updated_at - INTERVAL 1 MICROSECOND) + INTERVAL 1 MONTH AS TIMESTAMP)
          END AS batch_until
FROM work_order WHERE updated_at <= TIMESTAMP '2022-08-01 00:00:00'
"""

WORK_ORDER_INTAKE_SQL = """
SELECT work_order_id, request_no, customer_id, company_id, upper(trim(priority)) AS priority_norm,
       lower(trim(status)) AS status_norm, opened_at, closed_at, CAST(date_trunc('month', opened_at) AS DATE) AS month
FROM work_order
WHERE customer_id IN (SELECT customer_id FROM customer_rev WHERE customer_id IS NOT NULL)
  AND company_id IN (SELECT company_id FROM company)
"""


def _master_sqls():
    from mendspark.plans import master
    return master


def _readiness_sql() -> str:
    m = _master_sqls()
    return f"""
WITH cm AS ({m.CUSTOMER_MASTER_INIT_SQL}), sm AS ({m.SUPPLIER_MASTER_INIT_SQL}), rj AS ({m.CUSTOMER_VALIDATE_SQL}),
oc AS (SELECT w.company_id, count(*) AS n FROM work_order w JOIN company c ON w.company_id = c.company_id
       WHERE c.live_on IS NOT NULL AND w.opened_at < CAST(c.live_on AS TIMESTAMP)
         AND (w.closed_at IS NULL OR w.closed_at >= CAST(c.live_on AS TIMESTAMP)) GROUP BY w.company_id)
SELECT c.company_id, c.live_on,
       CAST((SELECT count(*) FROM cm WHERE cm.company_id = c.company_id) AS BIGINT) AS customers,
       CAST((SELECT count(*) FROM rj WHERE rj.company_id = c.company_id) AS BIGINT) AS rejected_customer_rows,
       CAST((SELECT count(*) FROM sm WHERE sm.company_id = c.company_id) AS BIGINT) AS suppliers,
       CASE WHEN c.live_on IS NOT NULL THEN CAST(coalesce(oc.n, 0) AS BIGINT) END AS open_at_live
FROM company c LEFT JOIN oc ON c.company_id = oc.company_id
"""


ROLLOUT_READINESS_SQL = _readiness_sql()


def _init_run_sql() -> str:
    m = _master_sqls()
    return f"""
SELECT 'customer' AS entity, (SELECT count(*) FROM customer_rev) AS raw_rows,
       (SELECT count(*) FROM ({m.CUSTOMER_VALIDATE_SQL}) x) AS rejected_rows,
       (SELECT count(*) FROM ({m.CUSTOMER_MASTER_INIT_SQL}) x) AS published_rows,
       (SELECT count(DISTINCT customer_id) FROM ({m.CUSTOMER_MASTER_INIT_SQL}) x) AS published_keys
UNION ALL
SELECT 'supplier', (SELECT count(*) FROM supplier_rev),
       (SELECT count(*) FROM supplier_rev r WHERE {m._std('r.name')} IS NULL
          OR r.company_id IS NULL OR r.company_id NOT IN (SELECT company_id FROM company)),
       (SELECT count(*) FROM ({m.SUPPLIER_MASTER_INIT_SQL}) x),
       (SELECT count(DISTINCT supplier_id) FROM ({m.SUPPLIER_MASTER_INIT_SQL}) x)
UNION ALL
SELECT 'item', (SELECT count(*) FROM item_rev),
       (SELECT count(*) FROM item_rev r WHERE {m._std('r.name')} IS NULL OR r.category IS NULL),
       (SELECT count(*) FROM ({m.ITEM_MASTER_INIT_SQL}) x),
       (SELECT count(DISTINCT item_id) FROM ({m.ITEM_MASTER_INIT_SQL}) x)
UNION ALL
SELECT 'price', (SELECT count(*) FROM price_rev),
       (SELECT count(*) FROM ({m.PRICE_SHEET_LOAD_SQL}) p
          WHERE item_id IS NULL OR valid_from IS NULL OR unit_price IS NULL OR seq IS NULL OR unit_price < 0),
       (SELECT count(*) FROM ({m.PRICE_MASTER_INIT_SQL}) x),
       (SELECT count(DISTINCT item_id) FROM ({m.PRICE_MASTER_INIT_SQL}) x)
"""


MASTER_DATA_INIT_RUN_SQL = _init_run_sql()

TRIAL_RUN_EVALUATION_SQL = """
WITH e AS (SELECT work_order_id, min(ts) FILTER (WHERE step = 'accepted') AS accepted_at,
                  min(ts) FILTER (WHERE step = 'prepared') AS prepared_at
           FROM process_event GROUP BY work_order_id),
o AS (SELECT w.company_id = 2 AS pilot, w.opened_at >= '2021-10-04' AS trial,
             unnest([{'measure': 'accepted_1d', 'ok': e.accepted_at <= w.opened_at + INTERVAL 24 HOURS},
                     {'measure': 'prepared_3d', 'ok': e.prepared_at <= w.opened_at + INTERVAL 72 HOURS},
                     {'measure': 'closed_7d', 'ok': w.closed_at <= w.opened_at + INTERVAL 168 HOURS},
                     {'measure': 'complained', 'ok': w.work_order_id IN (
                         SELECT work_order_id FROM complaint WHERE work_order_id IS NOT NULL)}], recursive := true)
      FROM work_order w LEFT JOIN e ON w.work_order_id = e.work_order_id
      WHERE w.opened_at >= '2021-06-28' AND w.opened_at < '2022-01-10'),
s AS (SELECT measure, avg(CAST(coalesce(ok, false) AS INTEGER)) FILTER (WHERE pilot AND NOT trial) AS pilot_before,
             avg(CAST(coalesce(ok, false) AS INTEGER)) FILTER (WHERE pilot AND trial) AS pilot_trial,
             avg(CAST(coalesce(ok, false) AS INTEGER)) FILTER (WHERE NOT pilot AND NOT trial) AS others_before,
             avg(CAST(coalesce(ok, false) AS INTEGER)) FILTER (WHERE NOT pilot AND trial) AS others_trial
      FROM o GROUP BY measure)
SELECT *, round((pilot_trial - pilot_before) - (others_trial - others_before), 6) AS effect FROM s
"""
