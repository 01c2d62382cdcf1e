"""Sliding counts and sessions against plain loops, with equal times and exact gaps."""

import datetime as dt
import random

import pytest

from mendspark.operators.windows import max_in_window, sessionize

START = dt.datetime(2022, 1, 1)


def made_up_times(seed):
    draw = random.Random(seed)
    return [(key, START + dt.timedelta(seconds=10 * draw.randrange(60))) for key in (1, 2, 3) for _ in range(draw.choice([1, 5, 60]))]


def test_most_rows_in_a_window(spark):
    for seed in range(4):
        rows = made_up_times(seed)
        got = {r.k: (r.total, r.max_in_window, r.window_start) for r in max_in_window(
            spark.createDataFrame(rows, "k long, t timestamp_ntz"), "k", "t", 50).collect()}
        for key in {k for k, _ in rows}:
            times = sorted(t for k, t in rows if k == key)
            inside = {t: sum(t <= u < t + dt.timedelta(seconds=50) for u in times) for t in times}
            most = max(inside.values())
            assert got[key] == (len(times), most, min(t for t in times if inside[t] == most))


@pytest.mark.parametrize("repeats", [0, 3])
def test_sessions(spark, repeats):
    rows = made_up_times(5)
    frame = lambda rows: spark.createDataFrame(rows, "k long, t timestamp_ntz")
    nulls = [(None, START), (1, None)]
    got = sessionize(frame(rows + nulls), "k", "t", 20, frame(rows * repeats + nulls) if repeats else None).collect()
    want = []
    for key in {k for k, _ in rows}:
        before = start = None
        for time in sorted(t for k, t in rows if k == key):
            start = time if before is None or (time - before).total_seconds() > 20 else start
            want.append((key, time, start))
            before = time
    assert sorted(map(tuple, got)) == sorted(want)
