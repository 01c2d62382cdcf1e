"""Helpers for work on groups: hot keys in joins, whole groups in a task, and connected members of a group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEYS = 1000


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str, size: str) -> DataFrame:
    """``rows`` with the columns that ``per_key`` has for their ``key``, NULL where it has none.

    ``per_key`` has one row per key and, in ``size``, about how many of ``rows`` have it.  Keys of more than one row in
    ``HOT_KEYS`` are at most ``HOT_KEYS`` many, so they are broadcast, and their rows are dealt out by their own
    contents; no task gets all rows of a frequent key.  ``per_key`` is read twice and should be stored.
    """
    values = [name for name in per_key.columns if name != key]
    total = per_key.agg(F.sum(size)).first()[0] or 0
    packed = per_key.select(F.col(key).alias("_key"), F.struct(*values).alias("_found"), (F.col(size) * HOT_KEYS > total).alias("_hot"))
    hot = packed.where("_hot").select(F.col("_key").alias("_hot_key"), F.col("_found").alias("_hot_found"))
    rest = packed.where("NOT _hot").select("_key", F.col("_found").alias("_rest_found"), F.lit(0).cast("long").alias("_key_part"))
    dealt = (rows.join(F.broadcast(hot), F.col(key) == F.col("_hot_key"), "left")
             .withColumn("_part", F.when(F.col("_hot_key").isNotNull() | F.col(key).isNull(), F.xxhash64(*rows.columns))
                         .otherwise(F.lit(0).cast("long"))))
    found = F.coalesce("_hot_found", "_rest_found")
    return (dealt.join(rest, (F.col(key) == F.col("_key")) & (F.col("_part") == F.col("_key_part")), "left")
            .select(*rows.columns, *(found[name].alias(name) for name in values)))


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """The rows of a partition sorted by ``keys``, cut only between groups, with each group's first position."""
    waiting: list[pd.DataFrame] = []

    def joined() -> tuple[pd.DataFrame, np.ndarray]:
        rows = pd.concat(waiting, ignore_index=True) if len(waiting) > 1 else waiting[0].reset_index(drop=True)
        return rows, np.flatnonzero((rows[keys] != rows[keys].shift()).any(axis=1).to_numpy())

    for batch in batches:
        if not len(batch):
            continue
        last = (batch[keys] == batch[keys].iloc[-1]).all(axis=1).to_numpy()
        if waiting and last.all() and (waiting[-1][keys].iloc[-1] == batch[keys].iloc[-1]).all():
            waiting.append(batch)
            continue
        if not last.all():
            waiting.append(batch[~last])
        if waiting:
            yield joined()
        waiting = [batch[last]]
    if waiting:
        yield joined()


def connect(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give both ends of every pair the smallest label that connects them, in place."""
    while True:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        if (low == high).all():
            return
        np.minimum.at(label, high, low)
        while (label[label] != label).any():
            label[:] = label[label]
