"""Merge duplicate customers into one surviving record and move their orders and complaints to it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def survivors(customers: DataFrame, clusters: DataFrame) -> DataFrame:
    """``(customer_id, survivor_id)`` of every customer: its cluster's smallest id, or its own without a cluster."""
    return (customers.select("customer_id").join(clusters.select("customer_id", "cluster_id"), "customer_id", "left")
            .select("customer_id", F.coalesce("cluster_id", "customer_id").alias("survivor_id")))


def moved_to_survivor(df: DataFrame, mapping: DataFrame) -> DataFrame:
    """``df`` with each ``customer_id`` replaced by its survivor's; ids unknown to ``mapping`` stay as they are."""
    return (df.join(mapping, "customer_id", "left")
            .withColumn("customer_id", F.coalesce("survivor_id", "customer_id")).select(*df.columns))


def merged_customers(customers: DataFrame, mapping: DataFrame, work_order: DataFrame, complaint: DataFrame) -> DataFrame:
    """One row per surviving customer with its own name, company and phone, and the orders and complaints moved to it.

    The survivor has the smallest id of its cluster.  A missing segment or address is taken from the member with the
    smallest id that has one.  ``work_order`` and ``complaint`` already carry surviving ids.
    """
    def first_known(column: str):
        return F.min(F.when(F.col(column).isNotNull(), F.struct("customer_id", column)))[column].alias(column)

    own = F.min(F.struct("customer_id", "name", "company_id", "phone")).alias("_own")
    merged = (customers.join(mapping, "customer_id").groupBy("survivor_id")
              .agg(own, first_known("segment"), first_known("address"), F.count(F.lit(1)).alias("merged_customers")))
    counts = [df.groupBy(F.col("customer_id").alias("survivor_id")).agg(F.count(F.lit(1)).alias(name))
              for df, name in ((work_order, "work_orders"), (complaint, "complaints"))]
    return (merged.join(counts[0], "survivor_id", "left").join(counts[1], "survivor_id", "left")
            .select(F.col("survivor_id").alias("customer_id"), "_own.name", "_own.company_id", "segment", "_own.phone",
                    "address", "merged_customers",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("work_orders", "complaints")]))
