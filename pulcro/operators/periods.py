"""Periods that overlap or follow each other, without pairing rows.

Two periods share a day when neither ends before the other starts. So the
number of periods that overlap ``[start, end]`` is the number that start by
``end`` less the number that end before ``start``. Both are running totals over
days, and one key has few different days however many rows it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _running(rows: DataFrame, keys: Sequence[str], values: dict[str, Column]) -> DataFrame:
    """Per key and day: ``s_<name>``, the total of each value over periods that
    start by that day, and ``e_<name>``, over those that end before it."""
    sides = [rows.select(*keys, F.col(day).alias("day"), *[
        (value if side == own else F.lit(None)).alias(f"{side}_{name}") for name, value in values.items()
        for side in ("s", "e")]) for own, day in (("s", "start_date"), ("e", "end_date"))]
    names = [f"{side}_{name}" for name in values for side in ("s", "e")]
    days = sides[0].unionByName(sides[1]).groupBy(*keys, "day").agg(*[F.sum(n).alias(n) for n in names])
    order = Window.partitionBy(*keys).orderBy("day")
    upto, before = (order.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1))
    return days.select(*keys, "day", *[
        F.coalesce(F.sum(n).over(upto if n.startswith("s_") else before), F.lit(0)).alias(n) for n in names])


def overlap_totals(rows: DataFrame, keys: Sequence[str], values: dict[str, Column]) -> DataFrame:
    """``rows`` (with ``start_date`` and ``end_date``) plus, for each of
    ``values``, its total over all periods of the same ``keys`` that share a
    day with the row's, the row itself included. NULL keys equal each other."""
    table = _running(rows, keys, values)
    for side, day in (("s", "end_date"), ("e", "start_date")):
        own = table.select(*[F.col(k).alias(f"__{k}") for k in keys], F.col("day").alias("__day"),
                           *[f"{side}_{name}" for name in values])
        on = F.col(day) == F.col("__day")
        for k in keys:
            on = on & F.col(k).eqNullSafe(F.col(f"__{k}"))
        rows = rows.join(own, on, "left").drop("__day", *[f"__{k}" for k in keys])
    for name in values:
        rows = rows.withColumn(name, F.col(f"s_{name}") - F.col(f"e_{name}")).drop(f"s_{name}", f"e_{name}")
    return rows


def series(days: DataFrame, keys: Sequence[str], day: str, gap: int) -> DataFrame:
    """``days`` (one row per key and day) plus ``first``, the day on which the
    row's series began. A series goes on while days are at most ``gap`` apart."""
    order = Window.partitionBy(*keys).orderBy(day)
    begins = F.coalesce(F.datediff(F.col(day), F.lag(day).over(order)) > gap, F.lit(True))
    return (days.withColumn("first", F.when(begins, F.col(day)))
            .withColumn("first", F.last("first", ignorenulls=True).over(order)))
