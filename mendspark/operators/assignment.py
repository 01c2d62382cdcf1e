"""Assign orders to technicians with limited capacity by an auction.

Following Bertsekas's auction algorithm: every order without a technician bids for the cheapest of its candidates.  A
technician keeps the highest bids, as many as there is room for; once full, the price is the lowest of them, and the next
bid must be one higher.  Orders that are outbid turn to others, so room is found along chains of any length, and all
orders bid at once.

Prices also prove how good the result is.  Orders that have only candidates of price p or more compete for the room these
technicians have; all others could at best be assigned each.  The auction ends when the assignment is within ``gap`` of
the lowest such bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mendspark.functions.joins import broadcast_if_small
from mendspark.session import stored


def _bound(waiting: DataFrame, priced: DataFrame, capacity: int) -> int:
    """The most orders that can be assigned, as far as current prices tell."""
    cheapest = priced.groupBy("group").agg(F.min("price").alias("price"))
    demand = {row["price"]: row["n"] for row in waiting.join(cheapest, "group").groupBy("price").agg(F.sum("n").alias("n")).collect()}
    room = {row["price"]: row["n"] for row in priced.select("worker", "price").distinct().groupBy("price").agg(F.count("*").alias("n")).collect()}
    return min(sum(n for p, n in demand.items() if p < level) + capacity * sum(n for p, n in room.items() if p >= level)
               for level in range(1, max([*room, *demand, 0]) + 2))


def assign(orders: DataFrame, candidates: DataFrame, capacity: int, gap: float = 0.01, max_rounds: int = 200) -> DataFrame:
    """``(order, worker)`` for the orders that are assigned; no worker has more than ``capacity``.

    ``orders (order, group)`` may go to the workers that ``candidates (group, worker)``, without repeats, names for their
    group.  The number assigned is at least ``1 - gap`` of the largest possible; without reaching that in ``max_rounds``
    the job fails.  The driver only sees counts per price, of which there are at most as many as rounds.
    """
    orders = stored(orders.join(candidates.select("group").distinct(), "group", "left_semi"), "assignment_orders")
    candidates = stored(candidates.join(orders.select("group").distinct(), "group", "left_semi"), "assignment_candidates")
    waiting = stored(orders.groupBy("group").agg(F.count("*").alias("n")), "assignment_waiting")
    held = orders.select("order", "group", F.lit(0).cast("long").alias("worker"), F.lit(0).alias("bid")).limit(0)
    for number in range(max_rounds):
        prices = held.groupBy("worker").agg(F.count("*").alias("n"), F.min("bid").alias("price")).where(F.col("n") >= capacity)
        priced = (candidates.join(broadcast_if_small(prices.select("worker", "price")), "worker", "left")
                  .select("group", "worker", F.coalesce("price", F.lit(0)).alias("price")))
        assigned = held.count()
        if assigned >= (1 - gap) * _bound(waiting, priced, capacity):
            return held.select("order", "worker")
        choice = F.min(F.struct("price", F.xxhash64("order", "worker", F.lit(number)), "worker"))
        bids = (orders.join(held.select("order"), "order", "left_anti").join(priced, "group")
                .groupBy("order", "group").agg(choice.alias("c"))
                .select("order", "group", "c.worker", (F.col("c.price") + 1).alias("bid"), F.lit(1).alias("new")))
        best = Window.partitionBy("worker").orderBy(F.desc("bid"), "new", F.xxhash64("order", F.lit(number)), "order")
        held = stored(held.withColumn("new", F.lit(0)).unionByName(bids).withColumn("place", F.row_number().over(best))
                      .where(F.col("place") <= capacity).select("order", "group", "worker", "bid"), "assignment_round")
    raise RuntimeError(f"the auction did not come within {gap} of the largest assignment in {max_rounds} rounds")


def assign_to_known_technicians(waiting: DataFrame, work_order: DataFrame, process_event: DataFrame, capacity: int) -> DataFrame:
    """Every waiting order with the number of technicians who know its customer and the one it is assigned to, or NULL.

    A technician knows a customer by having accepted any order of that customer.
    """
    accepted = process_event.where((F.col("step") == "accepted") & F.col("operator_id").isNotNull()).select("work_order_id", "operator_id").distinct()
    knows = stored(accepted.join(work_order.select("work_order_id", "customer_id"), "work_order_id")
                   .select(F.col("customer_id").alias("group"), F.col("operator_id").alias("worker")).distinct(), "assignment_knows")
    orders = waiting.select(F.col("work_order_id").alias("order"), F.col("customer_id").alias("group"))
    counts = knows.groupBy(F.col("group").alias("customer_id")).agg(F.count("*").alias("candidates"))
    chosen = assign(orders, knows, capacity).select(F.col("order").alias("work_order_id"), F.col("worker").alias("operator_id"))
    return (waiting.select("work_order_id", "customer_id").join(counts, "customer_id", "left").join(chosen, "work_order_id", "left")
            .select("work_order_id", "customer_id", F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"), "operator_id"))
