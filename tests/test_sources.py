"""Typed master loading from CSV, JSON and Parquet: exact round trips, and bad values kept as errors."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DecimalType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from mendspark.sources.master_load import master_load
from mendspark.sources.price_sheet import parse_price_sheet
from mendspark.sources.tables import SCHEMAS, read_table

PRICE_TARGET = StructType([
    StructField("item_id", LongType()), StructField("valid_from", DateType()),
    StructField("unit_price", DecimalType(18, 2)), StructField("currency", StringType()),
    StructField("seq", IntegerType()), StructField("source_file", StringType()),
    StructField("loaded_at", TimestampNTZType())])

LOADED = dt.datetime(2021, 11, 25, 8, 30, 15)
# Made-up sheet rows for the test: malformed dates and prices, blanks, quotes and commas in text.
ODD_ROWS = [
    (9001, "2022-02-30", "12.50", "CNY", 1, "sheet, \"north\".xlsx", LOADED),
    (9002, "2022-03-01", "12,50", "CNY", 1, "sheet.xlsx", LOADED),
    (9003, None, "-4.00", None, 2, "sheet.xlsx", LOADED),
    (9004, "2022/03/01", "1.234", "USD", 3, "", LOADED),
    (None, "2022-03-01", " 7 ", "CNY", None, "sheet.xlsx", None),
]


@pytest.fixture(scope="module")
def sheet(spark, sf001):
    odd = spark.createDataFrame(ODD_ROWS, SCHEMAS["price_rev"])
    return read_table(spark, sf001, "price_rev").unionByName(odd)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_text_round_trip_matches_the_price_sheet_parser(spark, sheet, tmp_path, fmt):
    path = str(tmp_path / f"sheet.{fmt}")
    (sheet.write.format(fmt).option("header", "true").option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
     .mode("overwrite").save(path))
    loaded = master_load(spark, path, fmt, PRICE_TARGET)
    want = parse_price_sheet(sheet)
    assert loaded.columns == want.columns
    assert _rows(loaded) == _rows(want)


def test_bad_values_are_listed_per_row(spark, sheet, tmp_path):
    path = str(tmp_path / "sheet.json")
    sheet.write.json(path)
    got = {r.item_id: (r.valid_from, r.unit_price, r.errors)
           for r in master_load(spark, path, "json", PRICE_TARGET).where(F.col("item_id") > 9000).collect()}
    assert got[9001] == (None, 12.5, ["valid_from"])
    assert got[9002] == (dt.date(2022, 3, 1), None, ["unit_price"])
    assert got[9003][2] == [] and str(got[9003][1]) == "-4.00"
    assert got[9004] == (None, None, ["unit_price", "valid_from"])


def test_parquet_keeps_stored_types_and_converts_the_rest(spark, sf001):
    target = StructType([StructField("item_id", LongType()), StructField("seq", LongType()),
                         StructField("unit_price", DecimalType(18, 2)), StructField("absent", StringType())])
    path = f"{sf001}/price_rev.parquet"
    loaded = master_load(spark, path, "parquet", target)
    want = parse_price_sheet(read_table(spark, sf001, "price_rev")).select(
        "item_id", F.col("seq").cast("bigint").alias("seq"), "unit_price", F.lit(None).cast("string").alias("absent"),
        F.array_sort(F.filter("errors", lambda e: e == "unit_price")).alias("errors"))
    assert loaded.count() == read_table(spark, sf001, "price_rev").count()
    assert _rows(loaded) == _rows(want)


def test_unknown_format_is_refused(spark):
    with pytest.raises(ValueError):
        master_load(spark, "/nowhere", "xml", PRICE_TARGET)


SMALL = StructType([StructField("id", LongType()), StructField("price", DecimalType(9, 0)), StructField("name", StringType())])


def test_csv_columns_are_taken_by_name_in_every_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text('name,id,price\n"x\ny",1,5\n"",2,\n')
    (tmp_path / "b.csv").write_text("price,extra,name,id\n7,-,z,3\n7.5,-,,4\n")
    rows = sorted(tuple(r) for r in master_load(spark, str(tmp_path), "csv", SMALL).collect())
    assert rows == [(1, 5, "x\ny", []), (2, None, "", []), (3, 7, "z", []), (4, None, None, ["price"])]


def test_large_csv_files_are_split_unless_texts_break_lines(spark, tmp_path):
    lines = "".join(f'"name {k}",{k},{k % 7}\n' for k in range(20_000))
    (tmp_path / "plain.csv").write_text("name,id,price\n" + lines)
    (tmp_path / "broken.csv").write_text('id,name,price\n-1,"a \\" b\nc",3\n')
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        loaded = master_load(spark, str(tmp_path), "csv", SMALL)
        assert loaded.where("id >= 0").select(F.spark_partition_id()).distinct().count() > 3
        assert loaded.count() == 20_001 and loaded.where("size(errors) > 0").count() == 0
        assert loaded.where("id = -1").first().name == 'a " b\nc'
        assert "BroadcastHashJoin" in loaded._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_a_missing_csv_column_fails_the_load(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,name\n1,x\n")
    with pytest.raises(Exception, match="declared column is missing"):
        master_load(spark, str(tmp_path), "csv", SMALL).collect()


def test_a_broken_json_line_is_reported_and_kept(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"id": 1, "price": "5", "name": "x"}\n{"id": 2, "price": "6"\n')
    rows = master_load(spark, str(tmp_path), "json", SMALL, line_column="line").collect()
    assert sorted(map(tuple, rows), key=repr) == [(1, 5, "x", [], None), (None, None, None, ["unreadable_line"], '{"id": 2, "price": "6"')]
