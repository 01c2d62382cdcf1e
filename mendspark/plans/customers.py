"""Jobs that rewrite the customer master together with its orders and complaints: merging duplicates, test copies."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mendspark.operators.masking import masked
from mendspark.operators.merging import merged_customers, moved_to_survivor, survivors
from mendspark.plans.master import run_customer_master_init
from mendspark.plans.quality import duplicate_customer_clusters
from mendspark.session import new_run_dir
from mendspark.sources.storage import read_written, write_table
from mendspark.sources.tables import Tables

# Session setting that holds the secret for masks; Spark hides settings with this word in their names from its logs.
MASK_SECRET = "spark.mendspark.mask.secret"


def _written(df: DataFrame, path: str) -> DataFrame:
    write_table(df, path)
    return read_written(df.sparkSession, path, df.schema)


def run_customer_merge_duplicates(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Merge duplicate customers; return the remaining ones.

    Writes to ``out_dir``: ``survivor`` maps every customer to the one that stays, ``work_order`` and ``complaint``
    are the given tables with the surviving ids, and ``customer_merged`` is the result.
    """
    t = Tables(spark, base_dir)
    customers = run_customer_master_init(spark, base_dir, out_dir)
    mapping = _written(survivors(customers, duplicate_customer_clusters(customers)), f"{out_dir}/survivor")
    orders = _written(moved_to_survivor(t.work_order, mapping), f"{out_dir}/work_order")
    complaints = _written(moved_to_survivor(t.complaint, mapping), f"{out_dir}/complaint")
    return _written(merged_customers(customers, mapping, orders, complaints), f"{out_dir}/customer_merged")


def customer_merge_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per customer left after merging duplicates, with the orders and complaints of all merged ones."""
    return run_customer_merge_duplicates(spark, base_dir, new_run_dir(spark, "customer_merge_duplicates"))


def run_test_environment_copy(spark: SparkSession, base_dir: str, out_dir: str, secret: str) -> DataFrame:
    """Write customers with masked names, phones and addresses, and orders and complaints without their free texts, to
    ``out_dir``; return the customers.  Keys and links stay as they are."""
    t = Tables(spark, base_dir)
    customers = (run_customer_master_init(spark, base_dir, new_run_dir(spark, "customer_master_init"))
                 .select("customer_id", "company_id", "segment", "name", "phone", "address"))
    no_text = F.lit(None).cast("string")
    write_table(t.work_order.withColumn("fault_text", no_text), f"{out_dir}/work_order")
    write_table(t.complaint.withColumn("text", no_text), f"{out_dir}/complaint")
    return _written(masked(customers, ["name", "phone", "address"], secret), f"{out_dir}/customer")


def test_environment_copy(spark: SparkSession, base_dir: str) -> DataFrame:
    """The masked customers of a new test copy.  The secret is the session's ``spark.mendspark.mask.secret``; without
    it every run masks with a new random one, so its masks match no other run's."""
    secret = spark.conf.get(MASK_SECRET, None) or secrets.token_hex(32)
    return run_test_environment_copy(spark, base_dir, new_run_dir(spark, "test_environment_copy"), secret)
