"""Time-ordered computations per key that stay parallel when one key is very large.

A plain window partitioned by a key sorts all of that key's rows in one task.  When one customer,
technician or item may hold a third of all rows, that task becomes the whole job.  The helpers here
partition the row-level work by ``(key, time bucket)`` instead, and carry information between buckets
through small per-bucket aggregates (one row per key and bucket), so the sorted groups stay bounded by
the activity of one key within one bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mendspark.functions.time import epoch_micros

MICROS_PER_SECOND = 1_000_000


def _bucket(micros_col: str, width_micros: int):
    return F.floor(F.col(micros_col) / F.lit(width_micros)).cast("bigint")


def max_in_window(df: DataFrame, key: str, ts: str, width_seconds: int) -> DataFrame:
    """Per ``key``: ``total`` rows, ``max_in_window`` (the most rows with time in ``[t, t + width)`` over
    the key's row times ``t``) and ``window_start`` (the earliest ``t`` reaching that maximum).

    Buckets are ``width`` wide, so the window of a row in bucket ``b`` lies within buckets ``b`` and ``b + 1``: every
    row is placed in its own bucket as an anchor and, one width earlier, in the previous bucket as a follower.  An
    anchor's window then holds the anchors from it on and the followers before it, which running counts give in one
    pass.  Of anchors with equal times the first one counts all of them.
    """
    width = width_seconds * MICROS_PER_SECOND
    base = df.select(F.col(key).alias("_k"), F.col(ts).alias("_ts")).withColumn("_us", epoch_micros(F.col("_ts")))
    base = base.withColumn("_b", _bucket("_us", width))
    anchors = base.withColumn("_follows", F.lit(0))
    followers = base.withColumns({"_b": F.col("_b") - 1, "_us": F.col("_us") - width, "_follows": F.lit(1)})
    bucket = Window.partitionBy("_k", "_b")
    before = bucket.orderBy("_us", "_follows").rowsBetween(Window.unboundedPreceding, -1)
    anchors_in = F.sum(1 - F.col("_follows")).over(bucket)
    counted = (anchors.unionByName(followers)
               .withColumn("_n", anchors_in + F.coalesce(F.sum(2 * F.col("_follows") - 1).over(before), F.lit(0)))
               .where(F.col("_follows") == 0))
    best = F.max(F.struct(F.col("_n"), (-F.col("_us")).alias("_neg"), F.col("_ts")))
    return (counted.groupBy("_k")
            .agg(F.count(F.lit(1)).alias("total"), best.alias("_best"))
            .select(F.col("_k").alias(key), "total", F.col("_best._n").alias("max_in_window"),
                    F.col("_best._ts").alias("window_start")))


def first_at_or_after(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
                      out: str, bucket_seconds: int = 86_400) -> DataFrame:
    """Forward as-of join: every ``left`` row with ``out``, the earliest ``right_ts`` of the same ``key``
    at or after its ``left_ts`` (NULL when none).

    Inside a ``(key, bucket)`` partition a descending running minimum finds an answer in the same
    bucket (right rows sort before left rows at equal times, so an answer at the very same instant
    counts).  Rows answered only in a later bucket take the minimum over the key's later buckets, from a
    per-bucket aggregate of the right side: one row per key and bucket, however many rows the key has.
    """
    width = bucket_seconds * MICROS_PER_SECOND
    lcols = left.columns
    l = (left.withColumn("_k", F.col(key)).withColumn("_t", F.col(left_ts))
         .withColumn("_is_left", F.lit(1)))
    r = (right.select(F.col(key).alias("_k"), F.col(right_ts).alias("_t"))
         .withColumn("_is_left", F.lit(0)))
    for c in lcols:
        if c not in r.columns:
            r = r.withColumn(c, F.lit(None).cast(left.schema[c].dataType))
    both = l.unionByName(r).withColumn("_b", F.floor(epoch_micros(F.col("_t")) / F.lit(width)).cast("bigint"))
    running = (Window.partitionBy("_k", "_b").orderBy(F.col("_t").desc(), F.col("_is_left").asc())
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    in_bucket = (both.withColumn("_same", F.min(F.when(F.col("_is_left") == 0, F.col("_t"))).over(running))
                 .where(F.col("_is_left") == 1))

    per_bucket_right = (r.withColumn("_b", F.floor(epoch_micros(F.col("_t")) / F.lit(width)).cast("bigint"))
                        .groupBy("_k", "_b").agg(F.min("_t").alias("_min_t")).withColumn("_marker", F.lit(0)))
    left_buckets = in_bucket.select("_k", "_b").distinct().withColumn("_min_t", F.lit(None).cast("timestamp_ntz"))
    left_buckets = left_buckets.withColumn("_marker", F.lit(1))
    later = (Window.partitionBy("_k").orderBy(F.col("_b").desc(), F.col("_marker").desc())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = (left_buckets.unionByName(per_bucket_right)
               .withColumn("_later", F.min("_min_t").over(later))
               .where(F.col("_marker") == 1)
               .select("_k", "_b", "_later"))
    return (in_bucket.join(carried, ["_k", "_b"], "left")
            .select(*lcols, F.coalesce(F.col("_same"), F.col("_later")).alias(out)))


def last_at_or_before(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str, value: str,
                      out: str, bucket_seconds: int = 86_400) -> DataFrame:
    """Backward as-of join: every ``left`` row with ``out``, the ``value`` of the latest ``right`` row of the same
    ``key`` at or before its ``left_ts`` (of equal times the highest value; NULL when there is none).

    A running maximum finds the answer inside a ``(key, bucket)`` partition.  Where the bucket holds none, the latest
    row of the key's earlier buckets answers, from an aggregate of one row per key and bucket.
    """
    rows = left.select(F.col(key).alias("_k"), F.col(left_ts).alias("_t"), F.struct(*left.columns).alias("_row"))
    values = right.select(F.col(key).alias("_k"), F.col(right_ts).alias("_t"),
                          F.struct(F.col(right_ts).alias("t"), F.col(value).alias("value")).alias("_r"))
    both = (rows.unionByName(values, allowMissingColumns=True)
            .withColumn("_us", epoch_micros(F.col("_t")))
            .withColumn("_b", _bucket("_us", bucket_seconds * MICROS_PER_SECOND)))
    in_bucket = (Window.partitionBy("_k", "_b").orderBy(F.col("_t"), F.col("_row").isNotNull())
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = (both.groupBy("_k", "_b").agg(F.max("_r").alias("_last"))
               .select("_k", "_b", F.max("_last").over(earlier).alias("_before")))
    return (both.withColumn("_same", F.max("_r").over(in_bucket)).where(F.col("_row").isNotNull())
            .join(carried, ["_k", "_b"], "left")
            .select("_row.*", F.coalesce("_same", "_before")["value"].alias(out)))


def sessionize(df: DataFrame, key: str, ts: str, gap_seconds: int, times: DataFrame | None = None) -> DataFrame:
    """Add ``session_start`` to every row with a ``key`` and a ``ts``: a session of a key starts at its
    first row and at every row more than ``gap_seconds`` after the key's previous row time (an exact gap
    stays in the session; equal times share a session).

    Buckets are ``gap`` wide, so a session can only start at the first row of a bucket.  A summary of one row per key
    and bucket (first and last time) decides which buckets start one and carries the latest start to those that don't;
    the rows themselves are joined to these without being sorted by time.  The summary is made from ``times``, which has
    the same keys and times as ``df``, however often: where ``df`` took work to make, pass the rows it was made from.
    """
    gap = gap_seconds * MICROS_PER_SECOND
    rows, timed = (d.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
                   .withColumn("_us", epoch_micros(F.col(ts))).withColumn("_b", _bucket("_us", gap))
                   for d in (df, df if times is None else times))
    buckets = timed.groupBy(key, "_b").agg(F.min("_us").alias("_first_us"), F.min(ts).alias("_first_t"),
                                           F.max("_us").alias("_last_us"))
    by_bucket = Window.partitionBy(key).orderBy("_b")
    prev_last = F.lag("_last_us").over(by_bucket)
    continued = (buckets.withColumn("_starts", prev_last.isNull() | (F.col("_first_us") - prev_last > gap))
                 .withColumn("_start", F.max(F.when(F.col("_starts"), F.col("_first_t"))).over(by_bucket))
                 .where(~F.col("_starts")).select(key, "_b", "_start"))
    first_in_bucket = F.min(ts).over(Window.partitionBy(key, "_b"))
    return (rows.join(continued, [key, "_b"], "left")
            .select(*df.columns, F.coalesce("_start", first_in_bucket).alias("session_start")))
