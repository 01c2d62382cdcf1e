"""Writing results: whole-table writes, partition-replacing publishes and completion checks.

Parquet writes commit through Spark's output committer, which leaves a ``_SUCCESS`` marker only once a
job has fully committed; jobs that resume after a stop treat a step as done exactly when its marker
exists.  No writer here ever targets a path that the same plan reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Parquet write to ``path`` has committed (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def numbered_folders(spark: SparkSession, path: str, above: int | None = None) -> list[int]:
    """Names of the folders directly below ``path`` that are numbers, of at least ``above`` if given, ascending."""
    fs, p = _fs_path(spark, path)
    names = [int(status.getPath().getName()) for status in fs.listStatus(p)] if fs.exists(p) else []
    return sorted(n for n in names if above is None or n >= above)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as the whole content of ``path`` (replacing what was there)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def publish_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df``; other partitions of ``path`` stay untouched.

    Writing the same batch twice leaves the same folder (dynamic partition overwrite).  Rows are first
    rebalanced by the partition columns, so each output partition is written by a few tasks instead of
    every task writing a small file into every partition; adaptive execution splits a partition that
    holds a large share of the rows over several tasks and merges small ones.
    """
    (df.hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def read_written(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table this package wrote, with its declared schema and in the schema's column order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
