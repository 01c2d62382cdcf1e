"""Typed loading of master files delivered as CSV, JSON or Parquet, without failing on bad values.

Exports from the existing system arrive in whatever format it can write.  Text formats are read with
every field as a string, so Spark never infers types and one malformed value never aborts the read or
the job (ANSI mode would fail a plain ``cast``).  Each column is then converted to its target type;
a value that was present but did not convert becomes NULL and its column is named in ``errors``.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, StringType, StructField, StructType

from mendspark.functions.joins import broadcast_if_small
from mendspark.functions.parse import strict_date, strict_decimal

LINE = "_line"


def _convert(text: Column, target: DataType) -> Column:
    """Text to ``target``: dates strictly ``yyyy-MM-dd``, decimals as plain numbers within the target
    scale, everything else by ``try_cast``."""
    if isinstance(target, StringType):
        return text
    if isinstance(target, DateType):
        return strict_date(text)
    if isinstance(target, DecimalType):
        return strict_decimal(text, target.precision, target.scale)
    return text.try_cast(target)


def _files_with_broken_lines(lines: DataFrame, options: dict[str, str]) -> list[str]:
    """Files in which a quoted text may go on in the next line: some line has an odd number of quotes.

    Only the names of such files come to the driver.
    """
    value, quote, escape = F.col("value"), options.get("quote", '"'), options.get("escape", "\\")
    if escape != quote:
        value = F.regexp_replace(value, f"{re.escape(escape)}.", "")
    quotes = F.length(value) - F.length(F.replace(value, F.lit(quote), F.lit("")))
    return [row["file"] for row in lines.where(quotes % 2 == 1).select(F.col("_metadata.file_path").alias("file")).distinct().collect()]


def _read_csv(spark: SparkSession, path: str, names: list[str], options: dict[str, str]) -> DataFrame:
    """The columns ``names`` as text, taken by each file's own header line, which may order them in any way.

    Unquoted nothing is NULL and a quoted empty text is one.  Fails if a file lacks one of the columns.  Files are split
    over tasks, except those in which quoted texts may break lines.  The headers, one row per file, are broadcast if there
    are not too many, so rows stay where they were read.
    """
    options = {"nullValue": "\x00", **options}
    lines = spark.read.text(path)
    headers = lines.where(reduce(Column.__and__, (F.contains("value", F.lit(name)) for name in names)))
    separator = options.get("sep", ",")
    width = headers.agg(F.max(F.length("value") - F.length(F.replace("value", F.lit(separator), F.lit(""))))).first()[0]
    width = max(len(names), (width or 0) // len(separator) + 1)  # of the widest header line
    cells = StructType([StructField(f"_c{k}", StringType()) for k in range(width)])

    def read(multi_line: str) -> DataFrame:
        return spark.read.options(**{"multiLine": multi_line, **options}).schema(cells).csv(path).select(
            F.array(*cells.fieldNames()).alias("values"), F.col("_metadata.file_path").alias("file"))

    broken = [] if "multiLine" in options else _files_with_broken_lines(lines, options)
    rows = read("false")
    if broken:
        rows = rows.where(~F.col("file").isin(broken)).unionByName(read("true").where(F.col("file").isin(broken)))
    wanted = F.array(*map(F.lit, names))
    headers = rows.where(F.size(F.array_except(wanted, "values")) == 0).groupBy("file").agg(F.first("values").alias("header"))
    at = [F.array_position("header", name).cast("int") - 1 for name in names]
    found = rows.join(broadcast_if_small(headers), "file", "left").where(~F.col("values").eqNullSafe(F.col("header")))
    lacking = F.raise_error(F.concat(F.lit("a declared column is missing in "), F.col("file"))).cast("string")
    return found.select(*(F.when(F.col("header").isNull(), lacking).otherwise(F.get("values", place)).alias(name)
                          for name, place in zip(names, at)), F.lit(None).cast("string").alias(LINE))


def master_load(spark: SparkSession, path: str, fmt: str, schema: StructType,
                options: dict[str, str] | None = None, line_column: str | None = None) -> DataFrame:
    """Rows of ``path`` with ``schema``'s columns and types, plus ``errors`` (ascending column names).

    ``fmt`` is ``csv`` (every file with a header line, whose names decide where a column is), ``json`` (one object per
    line) or ``parquet``.  Parquet columns already stored in their target type are kept as they are; others, and every
    field of a text format, are converted from their text.  A column missing from a Parquet file is NULL without error;
    one missing from a CSV file fails the job.  Every row is kept: a JSON line that cannot be read has NULL in every
    column and the error ``unreadable_line``, and its text in ``line_column`` if that is given.
    """
    fmt, names = fmt.lower(), schema.fieldNames()
    stored = dict.fromkeys(names, StringType())
    if fmt == "csv":
        raw = _read_csv(spark, path, names, options or {})
    elif fmt == "json":
        as_text = StructType([StructField(name, StringType()) for name in [*names, LINE]])
        raw = (spark.read.schema(as_text).options(**(options or {})).option("mode", "PERMISSIVE")
               .option("columnNameOfCorruptRecord", LINE).json(path))
        raw = raw.select(*(F.when(F.col(LINE).isNull(), F.col(name)).alias(name) for name in names), LINE)
    elif fmt == "parquet":
        raw = spark.read.options(**(options or {})).parquet(path)
        stored = {f.name: f.dataType for f in raw.schema.fields}
        raw = raw.withColumn(LINE, F.lit(None).cast("string"))
    else:
        raise ValueError(f"unsupported master file format: {fmt}")

    typed, failures = [], [F.when(F.col(LINE).isNotNull(), F.lit("unreadable_line"))]
    for field in schema.fields:
        if field.name not in stored:
            typed.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        source = F.col(field.name)
        if stored[field.name] == field.dataType:
            typed.append(source.alias(field.name))
            continue
        text = source if isinstance(stored[field.name], StringType) else source.cast("string")
        value = _convert(text, field.dataType)
        typed.append(value.alias(field.name))
        failures.append(F.when(text.isNotNull() & value.isNull(), F.lit(field.name)))
    errors = F.array_sort(F.array_compact(F.array(*failures)))
    line = [F.col(LINE).alias(line_column)] if line_column else []
    return raw.select(*typed, errors.alias("errors"), *line)
