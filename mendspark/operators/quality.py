"""Data-quality reports: column profiles, dangling references, target fit and environment diffs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _as_distinct_text(c: str, dtype: T.DataType) -> Column:
    """Text that is equal for two values exactly when ``count(DISTINCT)`` counts them as one value."""
    col = F.col(c)
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.when(col == 0, F.lit(0.0)).otherwise(col.cast("double")).cast("string")
    if isinstance(dtype, T.BinaryType):
        return F.hex(col)
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(col)
    return col.cast("string")


def _totals(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, NULLs, minimum and maximum as text, from one aggregation without grouping keys."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in cols:
        aggs += [F.count(F.col(c)).alias(f"{c}__n"), F.min(F.col(c)).cast("string").alias(f"{c}__lo"),
                 F.max(F.col(c)).cast("string").alias(f"{c}__hi")]
    per_column = F.array(*[
        F.struct(F.lit(i).alias("_c"), F.lit(c).alias("column_name"),
                 (F.col("_rows") - F.col(f"{c}__n")).alias("null_count"),
                 F.col(f"{c}__lo").alias("min_value"), F.col(f"{c}__hi").alias("max_value"))
        for i, c in enumerate(cols)])
    return (df.agg(*aggs)
            .select(F.lit(table_name).alias("table_name"), F.col("_rows").alias("row_count"), F.inline(per_column)))


def _value_cells(df: DataFrame, table_name: str) -> DataFrame:
    """``(table_name, _c, _v)``: every non-NULL value of every column, as text equal exactly when
    ``count(DISTINCT)`` would count the two values as one."""
    types = {f.name: f.dataType for f in df.schema.fields}
    values = F.array(*[F.struct(F.lit(i).alias("_c"), _as_distinct_text(c, types[c]).alias("_v"))
                       for i, c in enumerate(df.columns)])
    return (df.select(F.inline(values)).where(F.col("_v").isNotNull())
            .select(F.lit(table_name).alias("table_name"), "_c", "_v"))


def master_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Column profiles of several tables, one row per table and column: rows, NULLs, distinct non-NULL
    values, minimum and maximum as text.

    Counts, minimum and maximum come from one aggregation without grouping keys per table (a single pass
    that ships only one partial row per partition); minimum and maximum compare values in the column's
    own type (text by code point) and are only then written as text.  Distinct counts unpivot every table
    to ``(table, column, value)`` and count the groups of one hash aggregation over all tables, whose
    partial step runs before the shuffle, so a value repeated in a third of the rows is combined map-side.
    """
    totals = None
    cells = None
    for name, df in tables.items():
        t, v = _totals(df, name), _value_cells(df, name)
        totals = t if totals is None else totals.unionByName(t)
        cells = v if cells is None else cells.unionByName(v)
    distinct = (cells.distinct()
                .groupBy("table_name", "_c").agg(F.count(F.lit(1)).alias("distinct_count")))
    return (totals.join(distinct, ["table_name", "_c"], "left")
            .select("table_name", "column_name", "row_count", "null_count",
                    F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
                    "min_value", "max_value"))


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """The profile of one table's columns (see :func:`master_profile`)."""
    return master_profile({table_name: df})


def referential_integrity(references: list[tuple[DataFrame, str, str, DataFrame, str, str]]) -> DataFrame:
    """Dangling-reference counts for each ``(child, child_table, child_col, parent, parent_table, parent_col)``.

    One row per reference: non-NULL child values, the rows among them pointing to nothing, and the
    distinct such values.  NULL child values are never orphans.  Key columns are compared as ``bigint``.

    All references are checked in one plan.  Each child DataFrame is read once and unpivoted to
    ``(reference, parent key, value)``, and child rows are counted per distinct value with a partial
    aggregate, so a value held by a third of the child rows is one row per input partition before the
    shuffle.  Each parent key is read once however many references point to it.  The distinct child
    values then meet the distinct parent values in a single join on ``(parent key, value)``, where both
    sides hold each value at most once per reference.
    """
    children: dict[int, tuple[DataFrame, list[tuple[str, str, str]]]] = {}
    parents: dict[str, tuple[DataFrame, str]] = {}
    names = []
    for child, ctab, ccol, parent, ptab, pcol in references:
        name, pkey = f"{ctab}.{ccol} -> {ptab}.{pcol}", f"{ptab}.{pcol}"
        names.append(name)
        children.setdefault(id(child), (child, []))[1].append((name, pkey, ccol))
        parents.setdefault(pkey, (parent, pcol))

    values = None
    for child, refs in children.values():
        cells = F.array(*[F.struct(F.lit(name).alias("_ref"), F.lit(pkey).alias("_p"),
                                   F.col(ccol).cast("bigint").alias("_v")) for name, pkey, ccol in refs])
        part = child.select(F.inline(cells))
        values = part if values is None else values.unionByName(part)
    counted = (values.where(F.col("_v").isNotNull())
               .groupBy("_ref", "_p", "_v").agg(F.count(F.lit(1)).alias("_n")))

    keys = None
    for pkey, (parent, pcol) in parents.items():
        part = parent.select(F.lit(pkey).alias("_p"), F.col(pcol).cast("bigint").alias("_v"))
        keys = part if keys is None else keys.unionByName(part)
    keys = keys.where(F.col("_v").isNotNull()).distinct().withColumn("_hit", F.lit(True))

    orphan = F.col("_hit").isNull()
    per_ref = (counted.join(keys, ["_p", "_v"], "left")
               .groupBy("_ref")
               .agg(F.sum("_n").alias("_rows"), F.sum(F.when(orphan, F.col("_n"))).alias("_orphan_rows"),
                    F.count(F.when(orphan, 1)).alias("_orphan_keys")))
    # One row per reference named in the call (a list fixed by the caller), so references whose child
    # has no values still report zeros.
    spark = references[0][0].sparkSession
    listed = F.broadcast(spark.createDataFrame([(n,) for n in dict.fromkeys(names)], "_ref string"))
    return (listed.join(per_ref, "_ref", "left")
            .select(F.col("_ref").alias("reference"),
                    F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias("child_rows"),
                    F.coalesce(F.col("_orphan_rows"), F.lit(0)).cast("bigint").alias("orphan_rows"),
                    F.coalesce(F.col("_orphan_keys"), F.lit(0)).cast("bigint").alias("orphan_keys")))


def target_fit_check(df: DataFrame, key: str | list[str], ranges: dict[str, tuple],
                     max_lengths: dict[str, int], required: list[str]) -> DataFrame:
    """One row per value that would not fit the target database: ``out_of_range``, ``too_long`` or
    ``null_not_allowed``.  Lengths count Unicode code points.  Rows that fit every limit are absent.
    Either bound of a range may be None."""
    problems = []
    for col, (lo, hi) in ranges.items():
        fits = F.lit(True) if lo is None else F.col(col) >= lo
        fits = fits if hi is None else fits & (F.col(col) <= hi)
        problems.append(F.when(~fits,
                               F.struct(F.lit(col).alias("column_name"), F.lit("out_of_range").alias("problem"),
                                        F.col(col).cast("string").alias("value"))))
    for col, limit in max_lengths.items():
        problems.append(F.when(F.char_length(F.col(col)) > limit,
                               F.struct(F.lit(col).alias("column_name"), F.lit("too_long").alias("problem"),
                                        F.col(col).cast("string").alias("value"))))
    for col in required:
        problems.append(F.when(F.col(col).isNull(),
                               F.struct(F.lit(col).alias("column_name"), F.lit("null_not_allowed").alias("problem"),
                                        F.lit(None).cast("string").alias("value"))))
    key = [key] if isinstance(key, str) else key
    return (df.select(*key, F.array_compact(F.array(*problems)).alias("_p"))
            .where(F.size("_p") > 0)
            .select(*key, F.inline("_p")))


def environment_diff(left: DataFrame, right: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Keys that differ between two copies of a table: ``only_left``, ``only_right`` or ``changed``.

    Columns compare NULL-safely (two NULLs are equal, NULL against a value differs); ``changed_columns``
    lists the differing columns in ascending order.  A table compared with itself gives no rows.
    """
    lcols = [F.col(c).alias(f"l_{c}") for c in columns]
    rcols = [F.col(c).alias(f"r_{c}") for c in columns]
    l = left.select(key, F.lit(True).alias("_in_left"), *lcols)
    r = right.select(key, F.lit(True).alias("_in_right"), *rcols)
    j = l.join(r, key, "full_outer")
    diffs = F.array_compact(F.array(*[F.when(~F.col(f"l_{c}").eqNullSafe(F.col(f"r_{c}")), F.lit(c))
                                      for c in sorted(columns)]))
    status = (F.when(F.col("_in_right").isNull(), "only_left")
               .when(F.col("_in_left").isNull(), "only_right")
               .when(F.size(diffs) > 0, "changed"))
    empty = F.array().cast("array<string>")
    return (j.select(key, status.alias("status"),
                     F.when(status == "changed", diffs).otherwise(empty).alias("changed_columns"))
            .where(F.col("status").isNotNull()))
