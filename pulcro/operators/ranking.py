"""Dense 1-based ranking of rows within a group, without a one-task window.

A window ``partitionBy(group).orderBy(...)`` sends every row of a group to a
single task, so one huge group (a column with a billion distinct values)
becomes one huge sort. Here the rows are range-partitioned on
``(group, order...)`` so a large group spans many tasks; each task numbers
its rows per group, a tiny ``(partition, group, count)`` table gives every
partition its starting offset per group, and a broadcast join adds it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def rank_within(df: DataFrame, group: str, order: Sequence[Column], rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """``df`` plus ``rank_col``: the 1-based position of each row within its
    ``group`` under ``order`` (which must be a total order within a group).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(group), *order]
    parted = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumn("__pid", F.spark_partition_id()))
    schema = T.StructType(parted.schema.fields + [T.StructField("__local", T.LongType(), False)])

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict = {}
        for pdf in batches:
            if pdf.empty:
                continue
            g = pdf[group]
            local = g.groupby(g, sort=False, dropna=False).cumcount().astype("int64")
            start = g.map(lambda k: seen.get(k, 0)).astype("int64")
            pdf = pdf.assign(__local=local + start)
            for k, c in g.value_counts(sort=False, dropna=False).items():
                seen[k] = seen.get(k, 0) + int(c)
            yield pdf

    numbered = parted.mapInPandas(number, schema)
    counts = numbered.groupBy("__pid", group).agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy(group).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__off", F.coalesce(F.sum("__n").over(w), F.lit(0))).drop("__n")
    out = numbered.join(F.broadcast(offsets), ["__pid", group], "left")
    return (out.withColumn(rank_col, (F.col("__off") + F.col("__local") + 1).cast("int"))
            .drop("__pid", "__local", "__off"))
