"""How repairs really run: time to completion with open orders counted, and departures from the intended process."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mendspark.functions.time import epoch_micros
from mendspark.operators.workorders import DAY_MICROS, priority_norm, status_norm


def still_open_share(work_order: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Product-limit estimate (Kaplan and Meier, 1958) of the share of repairs still open after n days, per priority.

    An order that had not closed by ``as_of`` counts among those at risk up to its age and then leaves without having
    ended.  One row per priority and age at which an order ended.  Orders are first counted per priority and age, so the
    running numbers work on one row per day, however many orders there are.
    """
    seen = F.lit(as_of).cast("timestamp_ntz")
    closed = F.coalesce(F.col("closed_at") <= seen, F.lit(False))
    until = F.when(closed, F.col("closed_at")).otherwise(seen)
    age = F.floor((epoch_micros(until) - epoch_micros(F.col("opened_at"))) / F.lit(DAY_MICROS))
    per_age = (work_order.where(F.col("opened_at") <= seen)
               .groupBy(F.coalesce(priority_norm(), F.lit("UNKNOWN")).alias("priority_norm"),
                        F.greatest(age, F.lit(0)).cast("int").alias("day"))
               .agg(F.count(F.when(closed, 1)).alias("ended"), F.count(F.lit(1)).alias("_orders")))
    by_day = Window.partitionBy("priority_norm").orderBy("day")
    older = Window.partitionBy("priority_norm").orderBy(F.desc("day"))
    return (per_age.withColumn("at_risk", F.sum("_orders").over(older))
            .withColumn("still_open_share", F.product(1 - F.col("ended") / F.col("at_risk")).over(by_day))
            .where(F.col("ended") > 0)
            .select("priority_norm", "day", "ended", "at_risk", "still_open_share"))


def _edits_to_dispatch_process(steps: Column) -> Column:
    """The fewest steps to insert or remove so that ``steps`` read (dispatched, rejected)*, dispatched, accepted.

    Folds the steps through the process's three states: waiting for a dispatch, dispatched, and accepted.  Each holds the
    fewest edits that reach it; a removal costs one from any state, an insertion moves to the next state.
    """
    def state(waiting: Column, dispatched: Column, accepted: Column) -> Column:
        return F.struct(waiting.cast("long").alias("waiting"), dispatched.cast("long").alias("dispatched"), accepted.cast("long").alias("accepted"))

    def follow(cost: Column, step: Column) -> Column:
        def reach(name: str, by: str, origin: str) -> Column:
            return F.least(cost[name] + 1, F.when(step == by, cost[origin]))

        dispatched = F.least(reach("dispatched", "dispatched", "waiting"), reach("waiting", "rejected", "dispatched") + 1)
        return state(F.least(reach("waiting", "rejected", "dispatched"), dispatched + 1), dispatched,
                     F.least(reach("accepted", "accepted", "dispatched"), dispatched + 1))

    return F.aggregate(steps, state(F.lit(0), F.lit(1), F.lit(2)), follow, lambda cost: cost["accepted"])


def process_conformance(work_order: DataFrame, process_event: DataFrame) -> DataFrame:
    """Per closed order: its steps in time order, and how many to insert or remove to follow the intended process.

    The process prepares materials exactly once, at any point, next to the steps from dispatch to acceptance.  So the
    two parts are measured separately, and steps that belong to neither are removed.  Re-sent events count once.
    """
    closed = work_order.where(status_norm() == "closed").select("work_order_id")
    events = (process_event.join(closed, "work_order_id", "left_semi").groupBy("work_order_id")
              .agg(F.array_sort(F.collect_set(F.struct("ts", "event_id", "step"))).alias("_events")))
    steps = F.coalesce(F.col("_events")["step"], F.array().cast("array<string>"))
    prepared = F.size(F.filter(steps, lambda s: s == "prepared"))
    rest = F.filter(steps, lambda s: F.coalesce(s != "prepared", F.lit(True)))
    return (closed.join(events, "work_order_id", "left")
            .select("work_order_id", F.when(F.col("_events").isNotNull(), F.array_join(steps, " > ")).alias("steps"),
                    (F.abs(prepared - 1) + _edits_to_dispatch_process(rest)).cast("long").alias("deviations")))
