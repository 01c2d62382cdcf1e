"""Prices in two dimensions of time: the day they apply to, and the day they became known."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mendspark.operators.master import MONEY, valid_prices


def price_known_at(material_line: DataFrame, price_rev: DataFrame) -> DataFrame:
    """Per item and day needed: the price as known then and as known now, and what the correction amounts to.

    A price can serve a day once it applies and was loaded before that day.  Both hold from one day on, so the price
    known on a day is the best of those usable by then: a running maximum over the latest start, then the highest
    revision.  Lines and price rows are first reduced to one row per item and day, which bounds what is sorted per item
    however common it is.
    """
    best = F.max(F.struct("valid_from", "seq", "unit_price", "currency"))

    def from_day(day: Column, name: str) -> DataFrame:
        return prices.groupBy("item_id", day.alias("needed_on")).agg(best.alias(name))

    prices = valid_prices(price_rev)
    needs = material_line.groupBy("item_id", "needed_on").agg(F.sum("quantity").alias("quantity"), F.lit(True).alias("_needed"))
    usable = F.when(F.col("loaded_at").isNotNull(), F.greatest("valid_from", F.date_add(F.to_date("loaded_at"), 1)))
    known = from_day(usable, "_known").where("needed_on IS NOT NULL")
    rows = (needs.unionByName(known, allowMissingColumns=True)
            .unionByName(from_day(F.col("valid_from"), "_current"), allowMissingColumns=True))
    so_far = Window.partitionBy("item_id").orderBy("needed_on").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = rows.withColumns({name: F.max(name).over(so_far) for name in ("_known", "_current")}).where("_needed")
    change = F.col("_current.unit_price") - F.col("_known.unit_price")
    return found.select(
        "item_id", "needed_on", "quantity", F.col("_known.unit_price").alias("known_price"), F.col("_known.currency").alias("known_currency"),
        F.col("_current.unit_price").alias("current_price"), F.col("_current.currency").alias("current_currency"),
        F.when(F.col("_known.currency") == F.col("_current.currency"), (F.col("quantity").cast("decimal(19,0)") * change).cast(MONEY))
        .alias("correction"))
