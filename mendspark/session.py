"""Session construction and shared-storage locations.

Jobs that write (published masters, quarantine tables, streaming checkpoints) keep their files in the
shared folder the cluster names in ``spark.checkpoint.dir``.  On a cluster that setting must be present;
a private temporary folder is created only for a local-mode session that has none.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "mendspark", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with adaptive execution on and timestamps handled in UTC."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, without a trailing slash.

    Reads ``spark.checkpoint.dir`` (or the directory already set on the SparkContext).  When neither is
    set and the master is local, a fresh temporary folder is made and registered; on a cluster a missing
    setting is an error, because a machine-local folder would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running mendspark jobs")
        base = tempfile.mkdtemp(prefix="mendspark-")
        sc.setCheckpointDir(base)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, under the shared folder: ``<shared>/mendspark/<job>/<uuid>``."""
    return f"{shared_dir(spark)}/mendspark/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """``df`` written to the shared folder and read back, for loops that build on their last round.

    Unlike a checkpoint, the table has the size of its files.  Spark's estimate for a checkpointed join of a table with
    itself is the square of that table's, which a few dozen rounds turn into numbers too long to multiply.  A filter on
    columns of ``partition_by`` reads only the files of its values.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
