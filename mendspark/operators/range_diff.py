"""Find where two copies of a large table differ from small summaries, and compare only those parts row by row.

Keys fall into ranges; a range's summary is its number of rows and the sum of its rows' hashes, so the order of rows
doesn't matter.  Ranges form a tree: a parent's summary is the sum of its children's.  Equal parents are not followed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mendspark.functions.joins import broadcast_if_small
from mendspark.operators.quality import environment_diff

RANGE_WIDTHS = (100, 10_000, 1_000_000)


def range_start(key: Column, width: int) -> Column:
    """The largest multiple of ``width`` that is not above ``key``."""
    return key - F.pmod(key, F.lit(width))


def range_summaries(df: DataFrame, key: str, widths: tuple[int, ...] = RANGE_WIDTHS) -> DataFrame:
    """``(width, range_start, row_count, checksum)`` for the ranges of every width; rows without a key are left out.

    Each width but the first is a multiple of the one before.  Hashes cover all columns and which of them are NULL.
    """
    columns = sorted(df.columns)
    row_hash = F.xxhash64(*columns, *(F.col(c).isNull() for c in columns)).cast("decimal(20,0)")
    level = (df.where(F.col(key).isNotNull()).groupBy(range_start(F.col(key), widths[0]).alias("range_start"))
             .agg(F.count(F.lit(1)).alias("row_count"), F.sum(row_hash).cast("decimal(38,0)").alias("checksum")))
    levels = [level.withColumn("width", F.lit(widths[0]))]
    for width in widths[1:]:
        level = (level.groupBy(range_start(F.col("range_start"), width).alias("range_start"))
                 .agg(F.sum("row_count").alias("row_count"), F.sum("checksum").cast("decimal(38,0)").alias("checksum")))
        levels.append(level.withColumn("width", F.lit(width)))
    return reduce(DataFrame.unionByName, levels).select("width", "range_start", "row_count", "checksum")


def differing_ranges(left: DataFrame, right: DataFrame, widths: tuple[int, ...] = RANGE_WIDTHS) -> DataFrame:
    """``(range_start, left_rows, right_rows)`` of the narrowest ranges whose stored summaries differ, from the top down."""
    found = None
    for width in reversed(widths):
        sides = []
        for side, summaries in (("left", left), ("right", right)):
            ranges = summaries.where(F.col("width") == width)
            if found is not None:
                parents = found.select(F.col("range_start").alias("_parent"))
                ranges = (ranges.withColumn("_parent", range_start(F.col("range_start"), parent_width))
                          .join(broadcast_if_small(parents), "_parent", "left_semi"))
            sides.append(ranges.select("range_start", F.col("row_count").alias(f"{side}_rows"), F.col("checksum").alias(f"{side}_sum")))
        differ = ~(F.col("left_rows").eqNullSafe(F.col("right_rows")) & F.col("left_sum").eqNullSafe(F.col("right_sum")))
        found, parent_width = sides[0].join(sides[1], "range_start", "full_outer").where(differ), width
    return found.select("range_start", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("left_rows", "right_rows")))


def range_diff(left: DataFrame, right: DataFrame, ranges: DataFrame, key: str, count: str,
               width: int = RANGE_WIDTHS[0]) -> DataFrame:
    """``ranges`` with the number of keys in them that differ; only rows of these ranges are compared."""
    starts = broadcast_if_small(ranges.select("range_start"))
    sides = [df.withColumn("range_start", range_start(F.col(key), width)).join(starts, "range_start", "left_semi").drop("range_start")
             for df in (left, right)]
    changed = environment_diff(*sides, key, [c for c in left.columns if c != key])
    per_range = changed.groupBy(range_start(F.col(key), width).alias("range_start")).agg(F.count_distinct(key).alias(count))
    return ranges.join(per_range, "range_start").select("range_start", "left_rows", "right_rows", count)
