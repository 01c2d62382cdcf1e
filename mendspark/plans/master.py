"""Master-data initialization jobs: customers, suppliers, items and prices.

The ``run_*`` functions take an output folder and write what a migration keeps: the published master,
and the rejected revisions with the rules they failed (quarantine).  The shorter job functions of
``(spark, base_dir)`` run them in a fresh folder under the session's shared checkpoint folder and return
the published table read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mendspark.functions.text import ASCII_FORMS, FULL_WIDTH_FORMS
from mendspark.operators import master as ops
from mendspark.operators import materials
from mendspark.session import new_run_dir
from mendspark.sources.master_load import master_load
from mendspark.sources.price_sheet import parse_price_sheet
from mendspark.sources.storage import publish_partitions, read_written, write_table
from mendspark.sources.tables import Tables

PRICE_FILE_SCHEMA = ("item_id long, valid_from date, unit_price decimal(18,2), currency string, seq int, source_file string, "
                     "loaded_at timestamp_ntz")

GO_LIVE_DAY = dt.date(2022, 1, 10)


# -------------------------------------------------------------------------------------------- runs

def run_customer_master_init(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Quarantine rejected customer revisions, publish the master by company, return it read back."""
    t = Tables(spark, base_dir)
    checked = ops.customer_checked(t.customer_rev, t.company)
    write_table(checked.where(F.size("errors") > 0), f"{out_dir}/customer_quarantine")
    master = ops.customer_master_init(t.customer_rev, t.company)
    publish_partitions(master, f"{out_dir}/customer", ["company_id"])
    return read_written(spark, f"{out_dir}/customer", master.schema)


def run_supplier_master_init(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Quarantine rejected supplier revisions, publish the master by company, return it read back."""
    t = Tables(spark, base_dir)
    checked = ops.supplier_checked(t.supplier_rev, t.company)
    write_table(checked.where(F.size("errors") > 0), f"{out_dir}/supplier_quarantine")
    master = ops.supplier_master_init(t.supplier_rev, t.company)
    publish_partitions(master, f"{out_dir}/supplier", ["company_id"])
    return read_written(spark, f"{out_dir}/supplier", master.schema)


def run_item_master_init(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Quarantine rejected item revisions, write the item master, return it read back."""
    t = Tables(spark, base_dir)
    checked = ops.item_checked(t.item_rev)
    write_table(checked.where(F.size("errors") > 0), f"{out_dir}/item_quarantine")
    master = ops.item_master_init(t.item_rev)
    write_table(master, f"{out_dir}/item")
    return read_written(spark, f"{out_dir}/item", master.schema)


def run_price_master_init(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Quarantine price rows that fail parsing or rules, write the price periods, return them read back."""
    t = Tables(spark, base_dir)
    checked = ops.price_checked(t.price_rev)
    write_table(checked.where(F.size("rule_errors") > 0), f"{out_dir}/price_quarantine")
    periods = ops.price_master_init(t.price_rev)
    write_table(periods, f"{out_dir}/price")
    return read_written(spark, f"{out_dir}/price", periods.schema)


def run_customer_validate(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write failing customer rows to a quarantine table apart from the master; return them."""
    t = Tables(spark, base_dir)
    failing = ops.customer_validate(t.customer_rev, t.company)
    write_table(failing, f"{out_dir}/customer_quarantine")
    return read_written(spark, f"{out_dir}/customer_quarantine", failing.schema)


def run_master_publish_by_company(spark: SparkSession, base_dir: str, out_dir: str,
                                  first_company: int = 2) -> DataFrame:
    """Publish the customer master in two batches: the pilot company first, then every company.

    Each batch replaces only the company partitions it contains.  The master is written once to its
    own folder and both batches read from there, so no batch writes onto a path its plan reads.
    """
    t = Tables(spark, base_dir)
    master = ops.customer_master_init(t.customer_rev, t.company)
    write_table(master, f"{out_dir}/customer_master_batch")
    staged = read_written(spark, f"{out_dir}/customer_master_batch", master.schema)
    target = f"{out_dir}/customer_by_company"
    publish_partitions(staged.where(F.col("company_id") == first_company), target, ["company_id"])
    publish_partitions(staged, target, ["company_id"])
    return read_written(spark, target, master.schema)


# ------------------------------------------------------------------------------------ job functions

def customer_master_init(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest valid revision of each customer, standardized, published by company."""
    return run_customer_master_init(spark, base_dir, new_run_dir(spark, "customer_master_init"))


def supplier_master_init(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest valid revision of each supplier, standardized, published by company."""
    return run_supplier_master_init(spark, base_dir, new_run_dir(spark, "supplier_master_init"))


def item_master_init(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest valid revision of each item, name standardized."""
    return run_item_master_init(spark, base_dir, new_run_dir(spark, "item_master_init"))


def price_master_init(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-overlapping price periods per item, latest revision winning per start date."""
    return run_price_master_init(spark, base_dir, new_run_dir(spark, "price_master_init"))


def customer_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer revisions failing the master rules, with the rules they fail."""
    return run_customer_validate(spark, base_dir, new_run_dir(spark, "customer_validate"))


def master_publish_by_company(spark: SparkSession, base_dir: str) -> DataFrame:
    """The customer master published by company in two batches, read back from the folder."""
    return run_master_publish_by_company(spark, base_dir, new_run_dir(spark, "master_publish_by_company"))


def customer_name_standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw customer names next to their standardized form."""
    return ops.customer_name_standardize(Tables(spark, base_dir).customer_rev)


def customer_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dated history of each customer's valid revisions."""
    t = Tables(spark, base_dir)
    return ops.customer_history(t.customer_rev, t.company)


def customer_apply_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The initial customer master caught up with the changes keyed in before go-live."""
    return run_customer_apply_changes(spark, base_dir, new_run_dir(spark, "customer_apply_changes"))


def run_customer_apply_changes(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write the caught-up master as a new snapshot, ``out_dir/customer``, and read it back."""
    t = Tables(spark, base_dir)
    caught_up = ops.customer_apply_changes(ops.customer_master_init(t.customer_rev, t.company), t.customer_change)
    write_table(caught_up, f"{out_dir}/customer")
    return read_written(spark, f"{out_dir}/customer", caught_up.schema)


def run_price_file_load(spark: SparkSession, csv_dir: str, json_dir: str, out_dir: str,
                        csv_options: dict[str, str] | None = None) -> DataFrame:
    """Load delivered price files, CSV and JSON, into ``out_dir/price``; unreadable lines go to ``out_dir/unreadable``."""
    schema = T.StructType.fromDDL(PRICE_FILE_SCHEMA)
    loaded = master_load(spark, csv_dir, "csv", schema, csv_options, "line").unionByName(
        master_load(spark, json_dir, "json", schema, line_column="line"))
    write_table(loaded, f"{out_dir}/price")
    stored = read_written(spark, f"{out_dir}/price", loaded.schema)
    write_table(stored.where("line IS NOT NULL").select("line"), f"{out_dir}/unreadable")
    return stored.drop("line")


def price_sheet_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every price-sheet row with typed date and price and the columns that failed to convert."""
    return parse_price_sheet(Tables(spark, base_dir).price_rev)


def price_conflict_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item start dates with several price revisions and the winning one."""
    return ops.price_conflict_audit(Tables(spark, base_dir).price_rev)


def price_change_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price changes between consecutive periods of each item."""
    return ops.price_change_report(ops.price_master_init(Tables(spark, base_dir).price_rev))


def price_snapshot_at(spark: SparkSession, base_dir: str, at: dt.date = GO_LIVE_DAY) -> DataFrame:
    """The price list in force on the go-live day."""
    return ops.price_snapshot_at(ops.price_master_init(Tables(spark, base_dir).price_rev), at)


def supplier_item_coverage(spark: SparkSession, base_dir: str, at: dt.date = GO_LIVE_DAY) -> DataFrame:
    """Per supplier: current items naming it and how many are priced on the go-live day."""
    t = Tables(spark, base_dir)
    return ops.supplier_item_coverage(ops.supplier_master_init(t.supplier_rev, t.company),
                                      ops.item_master_init(t.item_rev),
                                      ops.price_master_init(t.price_rev), at)


def price_lookup_material_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every material line priced at its needed date, unpriced lines kept."""
    t = Tables(spark, base_dir)
    return ops.price_lookup(t.material_line, ops.price_master_init(t.price_rev))


def price_gap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per company and item: material lines of open work orders with no price in force on the needed date."""
    t = Tables(spark, base_dir)
    return materials.price_gap_report(t.material_line, t.work_order, ops.price_master_init(t.price_rev))


def work_order_material_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Material cost per work order from priced lines, with unpriced line counts."""
    return ops.work_order_material_cost(price_lookup_material_lines(spark, base_dir))


# ------------------------------------------------------------------------------- reference SQL

def _std(col: str) -> str:
    """Standardization of a text column in portable SQL."""
    ascii_literal = ASCII_FORMS.replace("'", "''")
    return (f"nullif(trim(regexp_replace(translate({col}, '{FULL_WIDTH_FORMS}', '{ascii_literal}'), "
            f"'[ \\t\\n\\r　]+', ' ', 'g'), ' '), '')")


_CUSTOMER_CHECKED = f"""
  SELECT r.*, {_std('r.name')} AS std_name, {_std('r.address')} AS std_address,
         r.company_id IN (SELECT company_id FROM company WHERE company_id IS NOT NULL) AS company_known
  FROM customer_rev r
"""

CUSTOMER_MASTER_INIT_SQL = f"""
WITH checked AS ({_CUSTOMER_CHECKED}),
valid AS (SELECT * FROM checked WHERE customer_id IS NOT NULL AND std_name IS NOT NULL AND company_known)
SELECT DISTINCT ON (customer_id) customer_id, seq, std_name AS name, company_id, segment, phone,
       std_address AS address, updated_at
FROM valid ORDER BY customer_id, seq DESC
"""

CUSTOMER_VALIDATE_SQL = f"""
WITH checked AS ({_CUSTOMER_CHECKED})
SELECT customer_id, seq, company_id,
       list_filter([CASE WHEN NOT coalesce(company_known, false) THEN 'company_exists' END,
                    CASE WHEN std_name IS NULL THEN 'name_required' END], lambda x: x IS NOT NULL) AS errors
FROM checked WHERE std_name IS NULL OR NOT coalesce(company_known, false)
"""

CUSTOMER_NAME_STANDARDIZE_SQL = f"""
SELECT customer_id, seq, name AS raw_name, {_std('name')} AS name,
       {_std('name')} IS DISTINCT FROM name AS changed
FROM customer_rev
"""

SUPPLIER_MASTER_INIT_SQL = f"""
WITH checked AS (
  SELECT r.*, {_std('r.name')} AS std_name,
         r.company_id IN (SELECT company_id FROM company WHERE company_id IS NOT NULL) AS company_known
  FROM supplier_rev r)
SELECT DISTINCT ON (supplier_id) supplier_id, seq, std_name AS name, company_id, tax_no, updated_at
FROM checked WHERE supplier_id IS NOT NULL AND std_name IS NOT NULL AND company_known
ORDER BY supplier_id, seq DESC
"""

ITEM_MASTER_INIT_SQL = f"""
SELECT DISTINCT ON (item_id) item_id, seq, item_code, {_std('name')} AS name, brand, category, uom,
       supplier_id, updated_at
FROM item_rev WHERE item_id IS NOT NULL AND {_std('name')} IS NOT NULL AND category IS NOT NULL
ORDER BY item_id, seq DESC
"""

_PRICE_PARSED = """
  SELECT item_id,
         CASE WHEN regexp_full_match(valid_from, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(valid_from, '%Y-%m-%d')::DATE END AS vf,
         CASE WHEN regexp_full_match(trim(unit_price, ' \t\n\r'), '-?[0-9]+(\\.[0-9]{1,2})?')
              THEN TRY_CAST(trim(unit_price, ' \t\n\r') AS DECIMAL(18, 2)) END AS up,
         valid_from AS raw_valid_from, unit_price AS raw_unit_price,
         currency, seq, source_file, loaded_at
  FROM price_rev
"""

PRICE_SHEET_LOAD_SQL = f"""
WITH p AS ({_PRICE_PARSED})
SELECT item_id, vf AS valid_from, up AS unit_price, currency, seq, source_file, loaded_at,
       list_filter([CASE WHEN raw_unit_price IS NOT NULL AND up IS NULL THEN 'unit_price' END,
                    CASE WHEN raw_valid_from IS NOT NULL AND vf IS NULL THEN 'valid_from' END],
                   lambda x: x IS NOT NULL) AS errors
FROM p
"""

_PRICE_VALID = f"""
  SELECT * FROM ({_PRICE_PARSED}) p
  WHERE item_id IS NOT NULL AND vf IS NOT NULL AND up IS NOT NULL AND seq IS NOT NULL AND up >= 0
"""

_PRICE_PERIODS = f"""
  SELECT item_id, vf AS valid_from, lead(vf) OVER (PARTITION BY item_id ORDER BY vf) AS valid_to,
         up AS unit_price, currency, seq
  FROM (SELECT DISTINCT ON (item_id, vf) * FROM ({_PRICE_VALID}) v ORDER BY item_id, vf, seq DESC) k
"""

PRICE_MASTER_INIT_SQL = _PRICE_PERIODS

PRICE_CONFLICT_AUDIT_SQL = f"""
SELECT item_id, vf AS valid_from, CAST(count(DISTINCT seq) AS BIGINT) AS revisions,
       CAST(count(DISTINCT up) AS BIGINT) AS distinct_prices, max(seq) AS winning_seq,
       arg_max(up, seq) AS winning_price
FROM ({_PRICE_VALID}) v GROUP BY item_id, vf HAVING count(DISTINCT seq) >= 2
"""

PRICE_CHANGE_REPORT_SQL = f"""
WITH p AS ({_PRICE_PERIODS}),
l AS (SELECT item_id, valid_from, lag(unit_price) OVER (PARTITION BY item_id ORDER BY valid_from) AS previous_price,
             unit_price AS new_price FROM p)
SELECT item_id, valid_from, previous_price, new_price,
       CASE WHEN previous_price <> 0
            THEN (CAST(new_price AS DOUBLE) - CAST(previous_price AS DOUBLE)) / CAST(previous_price AS DOUBLE) * 100
       END AS change_pct
FROM l WHERE previous_price IS NOT NULL
"""

PRICE_SNAPSHOT_AT_SQL = f"""
SELECT item_id, unit_price, currency, valid_from FROM ({_PRICE_PERIODS}) p
WHERE valid_from <= DATE '2022-01-10' AND (valid_to IS NULL OR DATE '2022-01-10' < valid_to)
"""

PRICE_LOOKUP_MATERIAL_LINES_SQL = f"""
SELECT l.work_order_id, l.line_no, l.item_id, l.quantity, l.needed_on, p.unit_price,
       CAST(l.quantity * p.unit_price AS DECIMAL(18, 2)) AS amount
FROM material_line l LEFT JOIN ({_PRICE_PERIODS}) p
  ON l.item_id = p.item_id AND p.valid_from <= l.needed_on AND (p.valid_to IS NULL OR l.needed_on < p.valid_to)
"""

PRICE_GAP_REPORT_SQL = f"""
WITH p AS ({_PRICE_PERIODS}),
l AS (SELECT m.work_order_id, m.item_id, m.quantity, m.needed_on, w.company_id
      FROM material_line m JOIN work_order w ON m.work_order_id = w.work_order_id
      WHERE lower(trim(w.status)) = 'open')
SELECT company_id, item_id, CAST(count(*) AS BIGINT) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(count(DISTINCT work_order_id) AS BIGINT) AS work_orders, min(needed_on) AS earliest_needed_on
FROM l
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.item_id = l.item_id AND p.valid_from <= l.needed_on
                                    AND (p.valid_to IS NULL OR l.needed_on < p.valid_to))
GROUP BY company_id, item_id
"""

WORK_ORDER_MATERIAL_COST_SQL = f"""
SELECT work_order_id, CAST(count(*) AS BIGINT) AS lines, CAST(count(unit_price) AS BIGINT) AS priced_lines,
       CAST(count(*) - count(unit_price) AS BIGINT) AS unpriced_lines,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(18, 2)) AS material_cost
FROM ({PRICE_LOOKUP_MATERIAL_LINES_SQL}) x GROUP BY work_order_id
"""

SUPPLIER_ITEM_COVERAGE_SQL = f"""
WITH s AS ({SUPPLIER_MASTER_INIT_SQL}),
i AS ({ITEM_MASTER_INIT_SQL}),
p AS ({PRICE_SNAPSHOT_AT_SQL}),
per AS (SELECT i.supplier_id, count(*) AS items, count(p.item_id) AS priced_items
        FROM i LEFT JOIN p ON i.item_id = p.item_id WHERE i.supplier_id IS NOT NULL GROUP BY i.supplier_id)
SELECT s.supplier_id, s.company_id, CAST(coalesce(per.items, 0) AS BIGINT) AS items,
       CAST(coalesce(per.priced_items, 0) AS BIGINT) AS priced_items
FROM s LEFT JOIN per ON s.supplier_id = per.supplier_id
"""

CUSTOMER_HISTORY_SQL = f"""
WITH checked AS ({_CUSTOMER_CHECKED}),
valid AS (SELECT DISTINCT ON (customer_id, seq) * FROM checked
          WHERE customer_id IS NOT NULL AND std_name IS NOT NULL AND company_known)
SELECT customer_id, seq, std_name AS name, company_id, segment, std_address AS address,
       updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY customer_id ORDER BY seq) AS valid_to,
       lead(seq) OVER (PARTITION BY customer_id ORDER BY seq) IS NULL AS is_current
FROM valid
"""

CUSTOMER_APPLY_CHANGES_SQL = f"""
WITH base AS ({CUSTOMER_MASTER_INIT_SQL}),
win AS (SELECT DISTINCT ON (customer_id) * FROM customer_change ORDER BY customer_id, seq DESC)
SELECT coalesce(b.customer_id, w.customer_id) AS customer_id,
       CASE WHEN w.op = 'upsert' THEN {_std('w.name')} ELSE b.name END AS name,
       CASE WHEN w.op = 'upsert' THEN w.company_id ELSE b.company_id END AS company_id,
       CASE WHEN w.op = 'upsert' THEN w.segment ELSE b.segment END AS segment,
       b.phone, b.address,
       CASE WHEN w.op = 'upsert' THEN 'upserted' ELSE 'untouched' END AS source
FROM base b FULL OUTER JOIN win w ON b.customer_id = w.customer_id
WHERE w.op IS NULL OR w.op = 'upsert'
"""

MASTER_PUBLISH_BY_COMPANY_SQL = CUSTOMER_MASTER_INIT_SQL
