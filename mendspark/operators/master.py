"""Master-data initialization: validate raw revisions, keep the latest valid one, build price periods.

Validation always comes before choosing the latest revision, so a bad later edit never hides a good
earlier record.  "Latest revision per key" is a ``max`` over a struct that leads with ``seq``: a hash
aggregate with a map-side partial step, so even a key with millions of revisions or copies is reduced
before the shuffle and no key's rows are gathered in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mendspark.functions.joins import broadcast_if_small
from mendspark.functions.text import standardize
from mendspark.sources.price_sheet import parse_price_sheet

MONEY = "decimal(18,2)"


# --------------------------------------------------------------------------------------- validation

def with_rule_failures(df: DataFrame, rules: dict[str, Column], errors_col: str = "errors") -> DataFrame:
    """Append ``errors``: the names (ascending) of ``rules`` whose predicate is not true.

    A rule maps its name to a predicate that holds for a passing row; a predicate that evaluates to
    NULL cannot be decided and therefore fails.  Every input row is kept.
    """
    checks = [F.when(~F.coalesce(pred, F.lit(False)), F.lit(name)) for name, pred in rules.items()]
    return df.withColumn(errors_col, F.array_sort(F.array_compact(F.array(*checks))))


def with_known_flag(df: DataFrame, parent: DataFrame, key: str, flag: str) -> DataFrame:
    """Left-join a boolean ``flag`` telling whether ``df[key]`` appears in ``parent[key]``.

    The parent's keys are made distinct first, so a parent value listed twice never duplicates a row;
    the parent side is broadcast only after its size is checked.
    """
    keys = parent.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))
    return (df.join(broadcast_if_small(keys), key, "left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def latest_per_key(df: DataFrame, key: str, order: str, columns: list[str]) -> DataFrame:
    """One row per ``key``: the row with the highest ``order`` value (ties are exact copies)."""
    packed = F.struct(*[F.col(c) for c in [order] + [c for c in columns if c not in (key, order)]])
    best = df.groupBy(key).agg(F.max(packed).alias("_best"))
    return best.select(*[F.col(key) if c == key else F.col(f"_best.{c}").alias(c) for c in columns])


# ----------------------------------------------------------------------------------- customer master

CUSTOMER_COLUMNS = ["customer_id", "seq", "name", "company_id", "segment", "phone", "address", "updated_at"]


def customer_checked(customer_rev: DataFrame, company: DataFrame) -> DataFrame:
    """Raw customer revisions with standardized name/address and the ``errors`` of the master rules.

    Rules: ``company_exists`` (company_id is a company of ``company``), ``customer_id_required`` and
    ``name_required`` (the standardized name is not NULL).
    """
    std = (customer_rev.withColumn("raw_name", F.col("name"))
           .withColumn("name", standardize("name"))
           .withColumn("address", standardize("address")))
    flagged = with_known_flag(std, company, "company_id", "_company_known")
    return with_rule_failures(flagged, {
        "company_exists": F.col("_company_known"),
        "customer_id_required": F.col("customer_id").isNotNull(),
        "name_required": F.col("name").isNotNull(),
    }).drop("_company_known")


def customer_master_init(customer_rev: DataFrame, company: DataFrame) -> DataFrame:
    """The latest valid revision of each customer, with standardized name and address."""
    valid = customer_checked(customer_rev, company).where(F.size("errors") == 0)
    return latest_per_key(valid, "customer_id", "seq", CUSTOMER_COLUMNS)


def customer_validate(customer_rev: DataFrame, company: DataFrame) -> DataFrame:
    """Raw customer rows (copies included) without a known company or a name, with the rules they fail."""
    return (customer_checked(customer_rev, company)
            .withColumn("errors", F.array_remove("errors", "customer_id_required"))  # a rule of the master alone
            .where(F.size("errors") > 0)
            .select("customer_id", "seq", "company_id", "errors"))


def customer_name_standardize(customer_rev: DataFrame) -> DataFrame:
    """Every raw customer row with its raw and standardized name and whether standardizing changed it."""
    return customer_rev.select(
        "customer_id", "seq", F.col("name").alias("raw_name"), standardize("name").alias("name"),
        (~standardize("name").eqNullSafe(F.col("name"))).alias("changed"))


def customer_history(customer_rev: DataFrame, company: DataFrame) -> DataFrame:
    """Dated history of each customer's valid revisions in ``seq`` order.

    ``valid_from`` is the revision's ``updated_at``; ``valid_to`` that of the next valid revision (NULL for
    the last); ``is_current`` marks the highest ``seq``.  Per-customer windows are small: a customer's
    valid revisions after copies are removed.
    """
    valid = (customer_checked(customer_rev, company).where(F.size("errors") == 0)
             .dropDuplicates(["customer_id", "seq"]))
    by_seq = Window.partitionBy("customer_id").orderBy("seq")
    return valid.select(
        "customer_id", "seq", "name", "company_id", "segment", "address",
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(by_seq).alias("valid_to"),
        F.lead("seq").over(by_seq).isNull().alias("is_current"))


def customer_apply_changes(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Bring a customer master up to date; the change with the highest ``seq`` per customer wins.

    ``delete`` removes the customer (unknown customers: no effect); ``upsert`` takes name (standardized),
    company and segment from the change and phone and address from the base row.  Untouched customers
    keep their row.  The result is a new snapshot; ``base`` is not modified.
    """
    winners = latest_per_key(changes, "customer_id", "seq",
                             ["customer_id", "seq", "op", "name", "company_id", "segment"])
    w = winners.select("customer_id", F.col("op").alias("_op"), F.col("name").alias("_name"),
                       F.col("company_id").alias("_company_id"), F.col("segment").alias("_segment"))
    b = base.select("customer_id", "name", "company_id", "segment", "phone", "address")
    joined = b.join(w, "customer_id", "full_outer")
    upsert = F.col("_op") == "upsert"
    untouched = F.col("_op").isNull()
    return (joined.where(untouched | upsert)
            .select("customer_id",
                    F.when(upsert, standardize("_name")).otherwise(F.col("name")).alias("name"),
                    F.when(upsert, F.col("_company_id")).otherwise(F.col("company_id")).alias("company_id"),
                    F.when(upsert, F.col("_segment")).otherwise(F.col("segment")).alias("segment"),
                    "phone", "address",
                    F.when(upsert, "upserted").otherwise("untouched").alias("source")))


# ----------------------------------------------------------------------------------- supplier master

SUPPLIER_COLUMNS = ["supplier_id", "seq", "name", "company_id", "tax_no", "updated_at"]


def supplier_checked(supplier_rev: DataFrame, company: DataFrame) -> DataFrame:
    """Raw supplier revisions with standardized name and the ``errors`` of the master rules."""
    std = supplier_rev.withColumn("raw_name", F.col("name")).withColumn("name", standardize("name"))
    flagged = with_known_flag(std, company, "company_id", "_company_known")
    return with_rule_failures(flagged, {
        "company_exists": F.col("_company_known"),
        "name_required": F.col("name").isNotNull(),
        "supplier_id_required": F.col("supplier_id").isNotNull(),
    }).drop("_company_known")


def supplier_master_init(supplier_rev: DataFrame, company: DataFrame) -> DataFrame:
    """The latest valid revision of each supplier, name standardized."""
    valid = supplier_checked(supplier_rev, company).where(F.size("errors") == 0)
    return latest_per_key(valid, "supplier_id", "seq", SUPPLIER_COLUMNS)


# --------------------------------------------------------------------------------------- item master

ITEM_COLUMNS = ["item_id", "seq", "item_code", "name", "brand", "category", "uom", "supplier_id",
                "updated_at"]


def item_checked(item_rev: DataFrame) -> DataFrame:
    """Raw item revisions with standardized name and the ``errors`` of the master rules.

    An unknown default supplier does not make an item invalid.
    """
    std = item_rev.withColumn("raw_name", F.col("name")).withColumn("name", standardize("name"))
    return with_rule_failures(std, {
        "category_required": F.col("category").isNotNull(),
        "item_id_required": F.col("item_id").isNotNull(),
        "name_required": F.col("name").isNotNull(),
    })


def item_master_init(item_rev: DataFrame) -> DataFrame:
    """The latest valid revision of each item, name standardized."""
    valid = item_checked(item_rev).where(F.size("errors") == 0)
    return latest_per_key(valid, "item_id", "seq", ITEM_COLUMNS)


# ------------------------------------------------------------------------------------------- prices

def price_checked(price_rev: DataFrame) -> DataFrame:
    """Parsed price rows with the ``errors`` of the period rules (every raw row kept)."""
    parsed = parse_price_sheet(price_rev)
    return with_rule_failures(parsed, {
        "item_id_required": F.col("item_id").isNotNull(),
        "seq_required": F.col("seq").isNotNull(),
        "unit_price_not_negative": F.col("unit_price").isNull() | (F.col("unit_price") >= 0),
        "unit_price_required": F.col("unit_price").isNotNull(),
        "valid_from_required": F.col("valid_from").isNotNull(),
    }, errors_col="rule_errors")


def valid_prices(price_rev: DataFrame) -> DataFrame:
    """Parsed price rows passing every period rule."""
    return price_checked(price_rev).where(F.size("rule_errors") == 0)


def price_master_init(price_rev: DataFrame) -> DataFrame:
    """Non-overlapping price periods ``[valid_from, valid_to)`` per item.

    The highest ``seq`` wins per (item, start date); ``valid_to`` is the item's next start date, NULL for
    the open period.  The window runs per item over one row per start date.
    """
    kept = (valid_prices(price_rev)
            .groupBy("item_id", "valid_from")
            .agg(F.max(F.struct("seq", "unit_price", "currency")).alias("_best"))
            .select("item_id", "valid_from", "_best.unit_price", "_best.currency", "_best.seq"))
    by_start = Window.partitionBy("item_id").orderBy("valid_from")
    return kept.select("item_id", "valid_from", F.lead("valid_from").over(by_start).alias("valid_to"),
                       "unit_price", "currency", "seq")


def price_conflict_audit(price_rev: DataFrame) -> DataFrame:
    """Item start dates carrying more than one price revision, with the winning revision and price."""
    return (valid_prices(price_rev)
            .groupBy("item_id", "valid_from")
            .agg(F.count_distinct("seq").alias("revisions"),
                 F.count_distinct("unit_price").alias("distinct_prices"),
                 F.max(F.struct("seq", "unit_price")).alias("_best"))
            .where(F.col("revisions") >= 2)
            .select("item_id", "valid_from", "revisions", "distinct_prices",
                    F.col("_best.seq").alias("winning_seq"), F.col("_best.unit_price").alias("winning_price")))


def price_change_report(periods: DataFrame) -> DataFrame:
    """For each period after an item's first: previous price, new price and change in percent."""
    by_start = Window.partitionBy("item_id").orderBy("valid_from")
    prev = F.lag("unit_price").over(by_start)
    return (periods.select("item_id", "valid_from", prev.alias("previous_price"),
                           F.col("unit_price").alias("new_price"))
            .where(F.col("previous_price").isNotNull())
            .withColumn("change_pct",
                        F.when(F.col("previous_price") != 0,
                               (F.col("new_price").cast("double") - F.col("previous_price").cast("double"))
                               / F.col("previous_price").cast("double") * 100)))


def in_force(periods: DataFrame, on: Column) -> Column:
    """Predicate: the period covers the date ``on``."""
    return (periods["valid_from"] <= on) & (periods["valid_to"].isNull() | (on < periods["valid_to"]))


def price_snapshot_at(periods: DataFrame, at: dt.date) -> DataFrame:
    """The price list in force on ``at``: one row per item priced on that day."""
    day = F.lit(at)
    return (periods.where(in_force(periods, day))
            .select("item_id", "unit_price", "currency", "valid_from"))


def price_lookup(lines: DataFrame, periods: DataFrame, at: str = "needed_on") -> DataFrame:
    """Price every material line with the period of its item covering the line's ``at`` date.

    A left equi-join on ``item_id`` with the range as a join condition: each line meets only its own
    item's few periods, so there is no nested-loop join.  A very common item (one on a tenth of all lines)
    makes one join partition large; adaptive execution splits such skewed partitions, and broadcasts the
    period table at run time when its measured size is small.  Unpriced lines keep NULL price and amount.
    """
    p = periods.select(F.col("item_id").alias("_item"), F.col("valid_from").alias("_from"),
                       F.col("valid_to").alias("_to"), "unit_price")
    cond = ((lines["item_id"] == p["_item"]) & (p["_from"] <= lines[at])
            & (p["_to"].isNull() | (lines[at] < p["_to"])))
    return (lines.join(p, cond, "left")
            .select("work_order_id", "line_no", "item_id", "quantity", "needed_on", "unit_price",
                    (F.col("quantity").cast("decimal(20,0)") * F.col("unit_price")).cast(MONEY).alias("amount")))


def work_order_material_cost(priced_lines: DataFrame) -> DataFrame:
    """Per work order with lines: line counts, priced and unpriced lines and the material cost."""
    return (priced_lines.groupBy("work_order_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count("unit_price").alias("priced_lines"),
                 F.sum("amount").alias("_cost"))
            .select("work_order_id", "lines", "priced_lines",
                    (F.col("lines") - F.col("priced_lines")).alias("unpriced_lines"),
                    F.coalesce(F.col("_cost"), F.lit(0)).cast(MONEY).alias("material_cost")))


def supplier_item_coverage(suppliers: DataFrame, items: DataFrame, periods: DataFrame,
                           at: dt.date) -> DataFrame:
    """Per supplier: current items naming it as default supplier, and how many are priced on ``at``."""
    priced = price_snapshot_at(periods, at).select("item_id", F.lit(1).alias("_priced"))
    per_supplier = (items.where(F.col("supplier_id").isNotNull())
                    .select("item_id", "supplier_id")
                    .join(priced, "item_id", "left")
                    .groupBy("supplier_id")
                    .agg(F.count(F.lit(1)).alias("items"), F.count("_priced").alias("priced_items")))
    return (suppliers.select("supplier_id", "company_id")
            .join(per_supplier, "supplier_id", "left")
            .select("supplier_id", "company_id",
                    F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
                    F.coalesce("priced_items", F.lit(0)).cast("bigint").alias("priced_items")))
