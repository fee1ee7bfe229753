"""Exact quantiles of very many groups at once.

Equal values of a group are counted first. The counted values are laid out in
ranges of group and value, so one large group spans many tasks. Each range sums
its counts per group; running totals of those small sums give every value its
place among its group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulcro.session import stored


def group_quantiles(rows: DataFrame, groups: Sequence[str], value: str, shares: dict[str, float]) -> DataFrame:
    """``groups``, ``n`` (values that aren't NULL) and one column for each of
    ``shares``: the quantile by linear interpolation between order statistics
    at position ``(n - 1) * share``. NULL groups equal each other."""
    keys = [*groups, F.col(value).alias("x")]
    counted = rows.where(F.col(value).isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("k"))
    laid = stored(counted.repartitionByRange(*groups, "x").withColumn("part", F.spark_partition_id()), "counted-values")
    sums = laid.groupBy(*groups, "part").agg(F.sum("k").alias("held"))
    ahead = Window.partitionBy(*groups).orderBy("part")
    sums = sums.select(*[F.col(g).alias(f"__{g}") for g in groups], F.col("part").alias("__part"),
                       (F.sum("held").over(ahead) - F.col("held")).alias("ahead"),
                       F.sum("held").over(Window.partitionBy(*groups)).alias("n"))
    on = F.col("part") == F.col("__part")
    for g in groups:
        on = on & F.col(g).eqNullSafe(F.col(f"__{g}"))
    within = Window.partitionBy("part", *groups).orderBy("x")
    placed = laid.join(sums, on).withColumn("upto", F.col("ahead") + F.sum("k").over(within))
    found = []
    for name, share in shares.items():
        low = F.floor((F.col("n") - 1) * share)
        for side, place in (("low", low), ("high", F.least(low + 1, F.col("n") - 1))):
            here = (F.col("upto") > place) & (F.col("upto") - F.col("k") <= place)
            found.append(F.max(F.when(here, F.col("x"))).alias(f"{name}_{side}"))
    picked = placed.groupBy(*groups).agg(F.max("n").alias("n"), *found)
    between = {name: (F.col("n") - 1) * share - F.floor((F.col("n") - 1) * share) for name, share in shares.items()}
    return picked.select(*groups, "n", *[
        (F.col(f"{name}_low") + (F.col(f"{name}_high") - F.col(f"{name}_low")) * part).alias(name)
        for name, part in between.items()])
