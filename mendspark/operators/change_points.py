"""Days on which a daily count shifted to another level."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERIOD_COST = 5.0  # what another period must gain; higher values give fewer shifts


def best_division(counts: np.ndarray, period_cost: float = PERIOD_COST) -> list[int]:
    """First positions of the periods that divide ``counts`` at the smallest total cost.

    A period of L days with S events costs ``period_cost + S ln(L / S)``: the misfit of one steady (Poisson) level.  The
    best division up to a day extends the best division up to an earlier one.
    """
    days = len(counts)
    total = np.r_[0, np.cumsum(counts)].astype(float)
    cost, came_from = np.zeros(days + 1), np.zeros(days + 1, int)
    for end in range(1, days + 1):
        events, length = total[end] - total[:end], end - np.arange(end)
        misfit = events * np.log(length / np.maximum(events, 1))
        all_costs = cost[:end] + period_cost + misfit
        came_from[end] = all_costs.argmin()
        cost[end] = all_costs[came_from[end]]
    starts = [came_from[days]]
    while starts[-1]:
        starts.append(came_from[starts[-1]])
    return [int(s) for s in reversed(starts)]


def steady_periods(events: DataFrame, key: str, day: str, first: dt.date, last: dt.date, count: str) -> DataFrame:
    """Periods of steady level per ``key``: first and last day, number of events and mean per day.

    ``events`` are counted per key and day before any key's days are gathered, so a task holds one number per day.
    Events outside ``first`` to ``last`` and without a key don't count; a key without events has no rows.
    """
    per_day = (events.where(F.col(key).isNotNull() & F.col(day).between(F.lit(first), F.lit(last)))
               .groupBy(key, F.datediff(F.col(day), F.lit(first)).alias("_day")).agg(F.count(F.lit(1)).alias("_n")))
    days = (last - first).days + 1

    def divide(rows: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(days, np.int64)
        counts[rows["_day"]] = rows["_n"]
        starts = best_division(counts)
        ends = np.r_[starts[1:], days]
        sums = np.add.reduceat(counts, starts)
        return pd.DataFrame({key: rows[key].iloc[0], "first_day": [first + dt.timedelta(s) for s in starts],
                             "last_day": [first + dt.timedelta(int(e) - 1) for e in ends], count: sums, "per_day": sums / (ends - starts)})

    kind = events.schema[key].dataType.simpleString()
    return per_day.groupBy(key).applyInPandas(divide, f"{key} {kind}, first_day date, last_day date, {count} long, per_day double")
