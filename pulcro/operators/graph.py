"""Connected components of an edge list by contraction.

Each task first reduces its own edges to stars around the smallest node it can
reach. Then, in turns, every node steps to its lowest-ranked neighbour (or
stays), and the edges are redrawn between the places stepped to. Small graphs
are done after the first turn, which ranks nodes by themselves. Later turns
rank them at random, so a constant share of the nodes disappears per turn on
any graph, long chains and hubs included. The steps are then followed back to
name every node's component.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulcro.session import materialize


def _stars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A task's edges ``a, b`` as edges from every node to the smallest one
    they connect it with."""
    up: dict = {}

    def top(node):
        while up.setdefault(node, node) != node:
            up[node] = node = up[up[node]]
        return node

    for batch in batches:
        for a, b in zip(batch["a"], batch["b"]):
            a, b = top(a), top(b)
            if a != b:
                up[max(a, b)] = min(a, b)
    rows = [(top(node), node) for node in list(up)]
    for i in range(0, len(rows), 100_000):
        yield pd.DataFrame(rows[i:i + 100_000], columns=["a", "b"])


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         seeds: DataFrame | None = None) -> DataFrame:
    """``(node, label)``: ``label`` is the smallest node of the component, or
    the smallest ``label`` that ``seeds(node, label)`` gives to its nodes, so
    a component can be named by nodes of one kind only. Edges with a null end
    are ignored."""
    given = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a is not null and b is not null")
    # sized by Spark, so that few edges meet in one task and many spread
    given = materialize(given.distinct().hint("rebalance").mapInPandas(_stars, given.schema))
    rest, steps = given.where("a <> b"), []
    while not rest.isEmpty():
        turn = len(steps)
        rank = {c: F.xxhash64(c, F.lit(turn)) if turn else F.col(c) for c in "ab"}
        ends = rest.unionByName(rest.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = F.min(F.struct(rank["b"].alias("rank"), F.col("b").alias("node")))
        step = materialize(ends.groupBy("a").agg(near.alias("near"))
                           .select("a", F.when(F.col("near.rank") < rank["a"], F.col("near.node"))
                                   .otherwise(F.col("a")).alias("to")))
        steps.append(step)
        moved = (rest.join(step.withColumnRenamed("to", "x"), "a")
                 .join(step.select(F.col("a").alias("b"), F.col("to").alias("y")), "b").where("x <> y"))
        rest = materialize(moved.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
    nodes = given.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    if not steps:
        roots = nodes.withColumn("root", F.col("node"))
    else:
        found = steps[-1].select("a", F.col("to").alias("root"))
        for step in reversed(steps[:-1]):
            found = (step.join(found.withColumnRenamed("a", "to"), "to", "left")
                     .select("a", F.coalesce("root", "to").alias("root")))
        roots = nodes.join(found.withColumnRenamed("a", "node"), "node", "left").select(
            "node", F.coalesce("root", "node").alias("root"))
    roots = materialize(roots)
    named = roots.withColumn("label", F.col("node")) if seeds is None else roots.join(seeds, "node", "left")
    labels = materialize(named.groupBy("root").agg(F.min("label").alias("label")))
    return roots.join(labels, "root").select("node", "label")
