"""Keyed tables: the latest batch wins, deletes last, and a stop between write and commit changes nothing."""

import os

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from mendspark.session import new_run_dir
from mendspark.sources import keyed_table
from mendspark.sources.keyed_table import KeyedTable

SCHEMA = StructType([StructField("id", LongType()), StructField("name", StringType())])


def rows(table):
    return sorted(tuple(r) for r in table.read().collect())


@pytest.mark.parametrize("merge_every", [2, 100])
def test_latest_row_per_key(spark, merge_every):
    table = KeyedTable(spark, new_run_dir(spark, "test"), "id", SCHEMA, merge_every)
    frame = lambda *r: spark.createDataFrame(list(r), SCHEMA)
    assert rows(table) == []
    table.initialize(frame((1, "a"), (2, "b"), (3, "c")))
    assert table.upsert(frame((2, "B"), (4, "d")), 0)
    assert table.upsert(frame((3, "C")), 1, removed=frame((1, None), (3, None)))
    assert not table.upsert(frame((9, "late")), 1)
    assert rows(table) == [(2, "B"), (3, "C"), (4, "d")]
    assert table.upsert(frame((1, "back")), 5)
    assert rows(table) == [(1, "back"), (2, "B"), (3, "C"), (4, "d")]


def test_stop_before_the_commit(spark, monkeypatch):
    table = KeyedTable(spark, new_run_dir(spark, "test"), "id", SCHEMA)
    table.upsert(spark.createDataFrame([(1, "a")], SCHEMA), 0)

    def stopped(df, path):
        df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
        raise KeyboardInterrupt

    write = keyed_table.write_table
    monkeypatch.setattr(keyed_table, "write_table", stopped)
    with pytest.raises(KeyboardInterrupt):
        table.upsert(spark.createDataFrame([(1, "half"), (2, "half")], SCHEMA), 1)
    monkeypatch.setattr(keyed_table, "write_table", write)
    assert rows(table) == [(1, "a")] and table.committed() == 0
    assert table.upsert(spark.createDataFrame([(1, "b")], SCHEMA), 1)
    assert rows(table) == [(1, "b")]


def test_work_per_batch_is_bounded(spark, monkeypatch):
    """A batch after 1,000 others looks at few folders, and each row is copied once per level."""
    written, looked = [], []

    def fake_write(df, path):
        written.append(path)
        os.makedirs(path)
        open(f"{path}/_SUCCESS", "w").close()

    monkeypatch.setattr(keyed_table, "write_table", fake_write)
    for name in ("numbered_folders", "is_committed"):
        plain = getattr(keyed_table, name)
        monkeypatch.setattr(keyed_table, name, lambda *a, plain=plain: looked.append(a) or plain(*a))
    monkeypatch.setattr(KeyedTable, "_latest", lambda self, folders: spark.range(0).selectExpr("true AS _kept"))
    table, empty, calls = KeyedTable(spark, new_run_dir(spark, "test"), "id", SCHEMA), spark.createDataFrame([], SCHEMA), []
    for batch in range(1000):
        looked.clear()
        assert table.upsert(empty, batch)
        calls.append(len(looked))
    assert max(calls[-100:]) <= 3 * max(calls[:20]) < 100
    assert len(written) == 1000 + 1000 // 16 + 1000 // 256


def test_many_small_batches_end_as_one_table(spark):
    table, want = KeyedTable(spark, new_run_dir(spark, "test"), "id", SCHEMA, merge_every=2), {}
    for batch in range(9):
        removed = spark.createDataFrame([(batch - 2, None)], SCHEMA) if batch % 3 == 2 else None
        table.upsert(spark.createDataFrame([(batch, "new"), (batch // 2, f"b{batch}")][batch < 1:], SCHEMA), batch, removed)
        want |= {batch: "new", batch // 2: f"b{batch}"} if batch else {0: "b0"}
        if removed is not None and batch - 2 != batch // 2:
            want.pop(batch - 2, None)
    assert rows(table) == sorted(want.items())
