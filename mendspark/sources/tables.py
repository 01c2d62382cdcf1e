"""Declared schemas of the raw tables and a typed reader.

Every table is read with its declared ``StructType``: no schema inference, text fields stay text (price
sheets carry dates and prices as text until ``price_sheet_load`` converts them), and a file whose
columns do not match fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (BooleanType, DateType, DecimalType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, B, D, T = StringType(), IntegerType(), LongType(), BooleanType(), DateType(), TimestampNTZType()
MONEY = DecimalType(18, 2)

SCHEMAS: dict[str, StructType] = {
    "company": _schema(("company_id", I), ("company_code", S), ("name", S), ("region", S),
                       ("live_on", D), ("is_active", B)),
    "customer_rev": _schema(("customer_id", L), ("seq", I), ("name", S), ("company_id", I),
                            ("segment", S), ("phone", S), ("address", S), ("updated_at", T)),
    "customer_change": _schema(("customer_id", L), ("seq", I), ("op", S), ("name", S),
                               ("company_id", I), ("segment", S), ("changed_at", T)),
    "supplier_rev": _schema(("supplier_id", L), ("seq", I), ("name", S), ("company_id", I),
                            ("tax_no", S), ("updated_at", T)),
    "item_rev": _schema(("item_id", L), ("seq", I), ("item_code", S), ("name", S), ("brand", S),
                        ("category", S), ("uom", S), ("supplier_id", L), ("updated_at", T)),
    "price_rev": _schema(("item_id", L), ("valid_from", S), ("unit_price", S), ("currency", S),
                         ("seq", I), ("source_file", S), ("loaded_at", T)),
    "work_order": _schema(("work_order_id", L), ("request_no", S), ("customer_id", L),
                          ("company_id", I), ("item_id", L), ("priority", S), ("status", S),
                          ("fault_text", S), ("opened_at", T), ("updated_at", T), ("closed_at", T)),
    "process_event": _schema(("event_id", L), ("work_order_id", L), ("step", S), ("ts", T),
                             ("received_at", T), ("operator_id", L), ("warehouse_code", S)),
    "material_line": _schema(("work_order_id", L), ("line_no", I), ("item_id", L), ("quantity", L),
                             ("uom", S), ("needed_on", D), ("is_prepared", B), ("warehouse_code", S)),
    "complaint": _schema(("complaint_id", L), ("customer_id", L), ("work_order_id", L), ("channel", S),
                         ("severity", S), ("category", S), ("text", S), ("recorded_at", T)),
    "complaint_action": _schema(("action_id", L), ("complaint_id", L), ("customer_id", L),
                                ("action_type", S), ("acted_at", T), ("staff_id", L), ("note", S)),
    "claim": _schema(("claim_id", S), ("work_order_id", L), ("amount", MONEY), ("currency", S),
                     ("category", S), ("claimed_at", T), ("submitted_by", L)),
    "exchange_rate": _schema(("currency", S), ("valid_from", D), ("rate_to_cny", DecimalType(18, 6))),
}


def table_path(base_dir: str, name: str) -> str:
    """Location of raw table ``name`` inside ``base_dir`` (one Parquet dataset per table)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy access to the raw tables of one folder: ``Tables(spark, path).claim``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
