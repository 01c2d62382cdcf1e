"""Jobs over reimbursement claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mendspark.operators import claims as ops
from mendspark.sources.tables import Tables


def reimbursement_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per work order its distinct claims and total, plus orphan claims on unknown orders."""
    t = Tables(spark, base_dir)
    return ops.reimbursement_audit(t.work_order, t.claim)


def reimbursement_consolidate(spark: SparkSession, base_dir: str) -> DataFrame:
    """One settlement per work order named in the claims, copies counted once."""
    return ops.reimbursement_consolidate(Tables(spark, base_dir).claim)


def claim_copy_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claims submitted more than once and whether their copies are identical."""
    return ops.claim_copy_report(Tables(spark, base_dir).claim)


def claim_amount_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claims above the approximate 99.9th percentile of amount in their category."""
    return ops.claim_amount_outliers(Tables(spark, base_dir).claim)


def reimbursement_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claim totals by currency, company and month with subtotals and a grand total."""
    t = Tables(spark, base_dir)
    return ops.reimbursement_rollup(t.claim, t.work_order)


def claim_timeliness_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per company and month of closing: closed orders and how soon their first claim followed."""
    t = Tables(spark, base_dir)
    return ops.claim_timeliness_monthly(t.work_order, t.claim)


def claim_currency_normalized_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claims per company and month with their total in CNY, converted at each claim's day."""
    t = Tables(spark, base_dir)
    return ops.claim_totals_in_one_currency(t.claim, t.work_order, t.exchange_rate)


REIMBURSEMENT_AUDIT_SQL = """
WITH c AS (SELECT DISTINCT ON (claim_id) * FROM claim),
per_order AS (SELECT work_order_id, count(*) AS claims, sum(amount) AS total FROM c GROUP BY work_order_id)
SELECT coalesce(w.work_order_id, p.work_order_id) AS work_order_id,
       CAST(coalesce(p.claims, 0) AS BIGINT) AS claims,
       CAST(coalesce(p.total, 0) AS DECIMAL(18, 2)) AS total,
       CASE WHEN w.work_order_id IS NULL THEN 'orphan'
            WHEN coalesce(p.claims, 0) = 0 THEN 'none'
            WHEN p.claims = 1 THEN 'single' ELSE 'multiple' END AS kind
FROM (SELECT work_order_id FROM work_order) w
FULL OUTER JOIN per_order p ON w.work_order_id = p.work_order_id
"""

REIMBURSEMENT_CONSOLIDATE_SQL = """
WITH c AS (SELECT DISTINCT ON (claim_id) * FROM claim)
SELECT work_order_id, CAST(count(*) AS BIGINT) AS claims, CAST(sum(amount) AS DECIMAL(18, 2)) AS total,
       min(claimed_at) AS first_claimed_at, max(claimed_at) AS last_claimed_at
FROM c GROUP BY work_order_id
"""

CLAIM_COPY_REPORT_SQL = """
SELECT claim_id, CAST(count(*) AS BIGINT) AS rows,
       count(DISTINCT (work_order_id, amount, currency, category, claimed_at, submitted_by)) = 1 AS identical
FROM claim GROUP BY claim_id HAVING count(*) > 1
"""

CLAIM_AMOUNT_OUTLIERS_SQL = """
WITH c AS (SELECT DISTINCT ON (claim_id) * FROM claim),
ranked AS (SELECT category, amount,
                  row_number() OVER (PARTITION BY category ORDER BY amount) AS rn,
                  count(*) OVER (PARTITION BY category) AS n FROM c),
threshold AS (SELECT category, max(amount) FILTER (WHERE rn = CAST(ceil(0.999 * n) AS BIGINT)) AS t
              FROM ranked GROUP BY category)
SELECT c.claim_id, c.category, c.amount, c.work_order_id
FROM c JOIN threshold USING (category) WHERE c.amount > threshold.t
"""

REIMBURSEMENT_ROLLUP_SQL = """
WITH c AS (SELECT DISTINCT ON (claim_id) * FROM claim),
j AS (SELECT c.currency, w.company_id, CAST(date_trunc('month', c.claimed_at) AS DATE) AS month, c.amount
      FROM c LEFT JOIN work_order w ON c.work_order_id = w.work_order_id)
SELECT currency, company_id, month, CAST(GROUPING(currency, company_id, month) AS INTEGER) AS level,
       CAST(count(*) AS BIGINT) AS claims, CAST(sum(amount) AS DECIMAL(18, 2)) AS total
FROM j GROUP BY ROLLUP (currency, company_id, month)
"""

CLAIM_TIMELINESS_MONTHLY_SQL = """
WITH f AS (SELECT work_order_id, min(claimed_at) AS first_at FROM claim GROUP BY work_order_id),
c AS (SELECT w.company_id, CAST(date_trunc('month', w.closed_at) AS DATE) AS month, f.first_at,
             floor((epoch_us(f.first_at) - epoch_us(w.closed_at)) / 1000000) AS lag
      FROM work_order w LEFT JOIN f ON w.work_order_id = f.work_order_id
      WHERE lower(trim(w.status)) = 'closed' AND w.closed_at IS NOT NULL)
SELECT company_id, month, CAST(count(*) AS BIGINT) AS closed_orders,
       CAST(count(first_at) AS BIGINT) AS claimed_orders,
       CAST(count(*) FILTER (WHERE lag <= 30 * 86400) AS BIGINT) AS claimed_within,
       CAST(count(*) FILTER (WHERE lag < 0) AS BIGINT) AS claimed_before_close,
       avg(lag) / 3600 AS avg_hours_to_first_claim
FROM c GROUP BY company_id, month
"""

CLAIM_CURRENCY_NORMALIZED_TOTALS_SQL = """
WITH c AS (SELECT DISTINCT ON (claim_id) * FROM claim),
r AS (SELECT DISTINCT currency, valid_from, rate_to_cny FROM exchange_rate),
j AS (SELECT w.company_id, CAST(date_trunc('month', c.claimed_at) AS DATE) AS month,
             round(c.amount * CASE WHEN c.currency = 'CNY' THEN 1 ELSE r.rate_to_cny END, 2) AS cny
      FROM c ASOF LEFT JOIN r ON c.currency = r.currency AND CAST(c.claimed_at AS DATE) >= r.valid_from
      LEFT JOIN work_order w ON c.work_order_id = w.work_order_id)
SELECT company_id, month, CAST(count(*) AS BIGINT) AS claims,
       CAST(count(*) - count(cny) AS BIGINT) AS unconverted_claims,
       CAST(coalesce(sum(cny), 0) AS DECIMAL(18, 2)) AS total_cny
FROM j GROUP BY company_id, month
"""
