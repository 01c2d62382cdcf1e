"""Reimbursement claims: audit, consolidation, copies, outliers and roll-ups.

Claims may be re-submitted; rows with the same ``claim_id`` are copies and count once.  Every
aggregate here is a hash aggregate with a map-side partial step, so a work order or category holding
a large share of all claims is combined before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mendspark.functions.time import month_start, whole_seconds

MONEY = "decimal(18,2)"


def distinct_claims(claim: DataFrame) -> DataFrame:
    """One row per ``claim_id`` (copies of a claim carry equal values)."""
    return claim.dropDuplicates(["claim_id"])


def claims_per_order(claim: DataFrame) -> DataFrame:
    """Per ``work_order_id``: distinct claims, their total and first/last claim time."""
    return (distinct_claims(claim)
            .groupBy("work_order_id")
            .agg(F.count(F.lit(1)).alias("claims"),
                 F.sum("amount").cast(MONEY).alias("total"),
                 F.min("claimed_at").alias("first_claimed_at"),
                 F.max("claimed_at").alias("last_claimed_at")))


def reimbursement_audit(work_order: DataFrame, claim: DataFrame) -> DataFrame:
    """Answer "one reimbursement per work order?".

    One row per work order with its distinct claims, their total (0.00 when none) and ``kind``
    ``none``/``single``/``multiple``; claims naming an unknown order give one ``orphan`` row per order id.
    The claims are aggregated before the full outer join, so the join sees one row per order on each side.
    """
    per_order = claims_per_order(claim).select("work_order_id", "claims", "total")
    orders = work_order.select("work_order_id", F.lit(True).alias("known"))
    joined = orders.join(per_order, "work_order_id", "full_outer")
    claims = F.coalesce(F.col("claims"), F.lit(0)).cast("bigint")
    return joined.select(
        "work_order_id",
        claims.alias("claims"),
        F.coalesce(F.col("total"), F.lit(0).cast(MONEY)).cast(MONEY).alias("total"),
        F.when(F.col("known").isNull(), "orphan")
         .when(claims == 0, "none")
         .when(claims == 1, "single")
         .otherwise("multiple").alias("kind"))


def reimbursement_consolidate(claim: DataFrame) -> DataFrame:
    """One settlement per work order named in the claims: count, total, first and last claim time."""
    return claims_per_order(claim)


def claim_copy_report(claim: DataFrame) -> DataFrame:
    """Claims submitted more than once, with their row count and whether all rows are identical.

    Rows are identical when the smallest and largest whole-row struct agree (NULL equal to NULL); both
    are partial aggregates, so no claim's rows are gathered into a list.
    """
    row = F.struct(*[F.col(c) for c in claim.columns])
    return (claim.groupBy("claim_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.min(row).alias("lo"), F.max(row).alias("hi"))
            .where(F.col("rows") > 1)
            .select("claim_id", "rows", F.col("lo").eqNullSafe(F.col("hi")).alias("identical")))


def claim_vs_material_cost(claim: DataFrame, material_cost: DataFrame,
                           parts_category: str = "parts") -> DataFrame:
    """Per work order with parts claimed: claimed parts amount against priced material cost.

    ``material_cost`` is the result of ``materials.work_order_material_cost``.  ``flag`` is ``over`` when
    the claims exceed the cost.
    """
    parts = (distinct_claims(claim.where(F.col("category") == parts_category))
             .groupBy("work_order_id").agg(F.sum("amount").alias("parts_claimed"))
             .where(F.col("parts_claimed") > 0))
    cost = material_cost.select("work_order_id", "material_cost")
    joined = parts.join(cost, "work_order_id", "left")
    material = F.coalesce(F.col("material_cost"), F.lit(0)).cast(MONEY)
    excess = (F.col("parts_claimed") - material).cast(MONEY)
    return joined.select(
        "work_order_id",
        F.col("parts_claimed").cast(MONEY).alias("parts_claimed"),
        material.alias("material_cost"),
        excess.alias("excess"),
        F.when(excess > 0, "over").otherwise("within").alias("flag"))


def claim_amount_outliers(claim: DataFrame, quantile: float = 0.999, accuracy: int = 20_000) -> DataFrame:
    """Distinct claims whose amount exceeds the approximate ``quantile`` of amounts in their category.

    ``percentile_approx`` keeps a mergeable quantile sketch per category (partial aggregation), with a
    rank error of at most ``n / accuracy``.  The thresholds are one row per category, a short list of codes,
    and are broadcast, so the claims are not gathered by category.
    """
    claims = distinct_claims(claim)
    thresholds = (claims.groupBy("category")
                  .agg(F.percentile_approx("amount", quantile, accuracy).alias("threshold")))
    return (claims.join(F.broadcast(thresholds), "category")
            .where(F.col("amount") > F.col("threshold"))
            .select("claim_id", "category", "amount", "work_order_id"))


def reimbursement_rollup(claim: DataFrame, work_order: DataFrame) -> DataFrame:
    """Claims and totals by currency, company and month, with subtotals and a grand total.

    ``level`` is Spark's ``grouping_id``: 0 detail, 1 per currency and company, 3 per currency, 7 grand
    total.  Claims on unknown orders keep company_id NULL as a real group (told apart by ``level``).
    Claims are pre-aggregated per (order, currency, month) before the join to the work orders.
    """
    per_order_month = (distinct_claims(claim)
                       .groupBy("work_order_id", "currency", month_start("claimed_at").alias("month"))
                       .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")))
    with_company = per_order_month.join(work_order.select("work_order_id", "company_id"),
                                        "work_order_id", "left")
    return (with_company.rollup("currency", "company_id", "month")
            .agg(F.grouping_id().cast("int").alias("level"),
                 F.sum("n").cast("bigint").alias("claims"),
                 F.sum("amount").cast(MONEY).alias("total"))
            .select("currency", "company_id", "month", "level", "claims", "total"))


def claim_timeliness_monthly(work_order: DataFrame, claim: DataFrame, within_days: int = 30) -> DataFrame:
    """How soon reimbursement follows the repair, per company and month of closing.

    Over closed orders (status ``closed`` after trimming and lower-casing, with a closing time): how many
    were closed, how many have a claim, how many had their first claim at most ``within_days`` days after
    closing, how many were claimed before they were closed, and the mean hours from closing to the first
    claim (negative when claimed early).  Claims are reduced to one first-claim time per order with a
    partial aggregate before they meet the orders, so an order with many claims or copies is one row.
    """
    first = claim.groupBy("work_order_id").agg(F.min("claimed_at").alias("_first"))
    closed = (work_order.where((F.lower(F.trim(F.col("status"))) == "closed") & F.col("closed_at").isNotNull())
              .select("work_order_id", "company_id", "closed_at"))
    joined = closed.join(first, "work_order_id", "left")
    lag = whole_seconds(F.col("closed_at"), F.col("_first"))
    return (joined.groupBy("company_id", month_start("closed_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("closed_orders"),
                 F.count("_first").alias("claimed_orders"),
                 F.count(F.when(lag <= within_days * 86_400, 1)).alias("claimed_within"),
                 F.count(F.when(lag < 0, 1)).alias("claimed_before_close"),
                 (F.avg(lag) / 3600).alias("avg_hours_to_first_claim")))


def claim_totals_in_one_currency(claim: DataFrame, work_order: DataFrame, exchange_rate: DataFrame,
                                 currency: str = "CNY") -> DataFrame:
    """Claims and their total in ``currency`` per company and month, each converted at the rate in force on its day.

    ``exchange_rate`` holds rates to ``currency``.  Amounts are rounded to cents before summing; claims from before
    their currency's first rate are counted as unconverted.  The rate is looked up once per currency and day, not per
    claim, and claims are summed per order and month before they meet the orders.
    """
    day = F.to_date("claimed_at").alias("day")
    known = exchange_rate.select("currency", F.col("valid_from").alias("day"), F.col("rate_to_cny").alias("rate"))
    so_far = Window.partitionBy("currency").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rates = (claim.select("currency", day).distinct().unionByName(known, allowMissingColumns=True)
             .groupBy("currency", "day").agg(F.max("rate").alias("rate"))
             .withColumn("rate", F.last("rate", ignorenulls=True).over(so_far)))
    rate = F.when(F.col("currency") == currency, F.lit(1).cast("decimal(18,6)")).otherwise(F.col("rate"))
    per_order = (distinct_claims(claim).select("work_order_id", "amount", "currency", day)
                 .join(rates, ["currency", "day"], "left")
                 .withColumn("converted", F.round(F.col("amount") * rate, 2))
                 .groupBy("work_order_id", month_start("day").alias("month"))
                 .agg(F.count(F.lit(1)).alias("n"), F.count("converted").alias("n_converted"),
                      F.sum("converted").alias("total")))
    return (per_order.join(work_order.select("work_order_id", "company_id"), "work_order_id", "left")
            .groupBy("company_id", "month")
            .agg(F.sum("n").alias("claims"), F.sum(F.col("n") - F.col("n_converted")).alias("unconverted_claims"),
                 F.coalesce(F.sum("total"), F.lit(0)).cast(MONEY).alias("total_cny")))
