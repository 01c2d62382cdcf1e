"""Sets of items that are requested together again and again: closed frequent itemsets.

Items are ranked by frequency, as in a frequent-pattern tree.  A set belongs to its rarest item, and each item's sets are
mined from the orders that use it, cut down to the more frequent items before it (Li et al., "PFP: Parallel FP-Growth for
Query Recommendation", 2008).  Equal cut orders are counted, not repeated: a very common item is in many orders, but only
few items come before it, so its branch stays small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mendspark.session import stored

LEAST_ITEMS, LEAST_ORDERS = 3, 3


def closed_sets(transactions: list[list[int]], counts: list[int], least: int) -> Iterator[tuple[list[int], int]]:
    """Every set of items that ``least`` transactions or more share, to which no item can be added without losing one.

    Each set is reached once, by prefix-preserving extension (Uno et al., "LCM: Linear time Closed itemset Miner", 2003).
    Its items come in the order in which the transactions have them.
    Sets of transactions are the bits of integers; ``counts`` are kept as one such set per binary digit.
    """
    digits = [sum(1 << k for k, n in enumerate(counts) if n >> digit & 1) for digit in range(max(counts).bit_length())]

    def size(of: int) -> int:
        return sum((of & digit).bit_count() << k for k, digit in enumerate(digits))

    using: dict[int, int] = {}
    for k, items in enumerate(transactions):
        for item in items:
            using[item] = using.get(item, 0) | 1 << k
    items = [item for item, of in using.items() if size(of) >= least]
    everything = (1 << len(transactions)) - 1
    waiting = [(everything, -1, range(len(items)))] if size(everything) >= least else []
    while waiting:
        shared, last, able = waiting.pop()
        common = {k for k in able if not shared & ~using[items[k]]}
        in_common, one_of_them = {items[k] for k in common}, transactions[(shared & -shared).bit_length() - 1]
        yield [item for item in one_of_them if item in in_common], size(shared)
        able = [k for k in able if k in common or size(shared & using[items[k]]) >= least]
        for k in able:
            if k > last and k not in common:
                fewer = shared & using[items[k]]
                if not any(j < k and j not in common and not fewer & ~using[items[j]] for j in able):
                    waiting.append((fewer, k, able))


def _kits_of_items(table: pa.Table) -> pa.RecordBatch:
    """Kits whose rarest item is one of ``table``, which has all branches of its items, sorted by item.

    Only items that are often used together with the rarest one can be in its kits, and only orders with two of these add to
    one.  Most items have none, so this is counted for all of them at once.
    """
    table = table.combine_chunks()
    item, orders = (table[name].to_numpy() for name in ("item", "orders"))
    lists = table["before"].combine_chunks()
    row = np.repeat(np.arange(len(item)), lists.value_lengths().to_numpy())
    before = lists.flatten().to_numpy()
    names, name = np.unique(before, return_inverse=True)
    _, pair = np.unique(np.searchsorted(item, item[row]) * len(names) + name, return_inverse=True)
    often = np.bincount(pair, orders[row])[pair] >= LEAST_ORDERS
    often &= np.bincount(row[often], minlength=len(item))[row] >= LEAST_ITEMS - 1
    ranked, work_orders = [], []
    row, before = row[often], before[often]
    of_item = np.flatnonzero(np.diff(item[row], prepend=item[row[:1]] - 1))
    for start, end in zip(of_item, [*of_item[1:], len(row)]):
        own = slice(start, end)
        firsts = np.flatnonzero(np.diff(row[own], prepend=-1))
        transactions = [part.tolist() for part in np.split(before[own], firsts[1:])]
        for items, n in closed_sets(transactions, orders[row[own][firsts]].tolist(), LEAST_ORDERS):
            if len(items) + 1 >= LEAST_ITEMS:
                ranked.append([*items, int(item[row[start]])])
                work_orders.append(n)
    return pa.record_batch([pa.array(ranked, pa.list_(pa.int64())), pa.array(work_orders, pa.int64())], ["ranked", "work_orders"])


def _kits_of_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Kits of all items of a partition sorted by item.  The last item of a batch may go on in the next one and waits for it."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            item = batch["item"].to_numpy()
            start = int(np.searchsorted(item, item[-1]))
            if start or waiting and waiting[0]["item"][0].as_py() != item[-1]:
                yield _kits_of_items(pa.Table.from_batches([*waiting, batch.slice(0, start)]))
                waiting = []
            waiting.append(batch.slice(start))
    if waiting:
        yield _kits_of_items(pa.Table.from_batches(waiting))


def material_kits(material_line: DataFrame) -> DataFrame:
    """``(items, item_count, work_orders)`` for every kit: three items or more, all used on three orders or more, to which no
    further item can be added without losing an order.  Quantities and repeated lines don't matter."""
    used = material_line.where("work_order_id IS NOT NULL AND item_id IS NOT NULL").select("work_order_id", "item_id")
    # Any ranking of the items gives the same kits, so repeated lines may count here and needn't be found first.
    often = used.groupBy("item_id").agg((-F.count("*")).alias("rank")).where(F.col("rank") <= -LEAST_ORDERS)
    orders = (used.join(often, "item_id").groupBy("work_order_id")
              .agg(F.sort_array(F.collect_set(F.struct("rank", "item_id")))["item_id"].alias("items")).where(F.size("items") >= LEAST_ITEMS))
    before = F.col("place") - 1
    branches = (orders.withColumn("place", F.explode(F.sequence(F.lit(LEAST_ITEMS), F.size("items"))))
                .groupBy(F.get("items", before).alias("item"), F.slice("items", F.lit(1), before).alias("before"))
                .agg(F.count("*").alias("orders")))
    by_item = branches.repartition("item").sortWithinPartitions("item")
    found = stored(by_item.mapInArrow(_kits_of_sorted, "ranked array<long>, work_orders long"), "material_kits")
    # A branch doesn't see rarer items.  If one is on all orders of a set, a larger kit with as many orders starts with it.
    starts = (found.where(F.size("ranked") > LEAST_ITEMS)
              .select("work_orders", F.explode(F.transform(F.sequence(F.lit(LEAST_ITEMS), F.size("ranked") - 1),
                                                           lambda n: F.slice("ranked", F.lit(1), n))).alias("ranked")))
    return (found.join(starts, ["ranked", "work_orders"], "left_anti")
            .select(F.array_sort("ranked").alias("items"), F.size("ranked").alias("item_count"), "work_orders"))
