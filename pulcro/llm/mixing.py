"""Mixing sources to target weights by hierarchical budgeting.

Sources form a tree (by default domain, language, source). A token budget
flows from the root to the leaves by weight. A node never gets more than its
documents can fill, and what it can't take goes to its siblings first; only
what all of them can't take reaches the siblings of their parent. Each leaf
then repeats its documents for as many whole epochs as its budget covers and
takes the rest from the start of one more epoch in seeded order.

The tree is a table, so there may be any number of sources, and a source
holding most of the documents is still spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulcro.session import materialize


def word_count(text: Column) -> Column:
    """Number of words between white space; null counts as none."""
    words = F.split(F.coalesce(text, F.lit("")), r"[\x09-\x0D ]+")
    return F.size(F.array_remove(words, "")).cast("long")


def _share(children: DataFrame, parent: list[str], weight: Column) -> DataFrame:
    """Split each parent's ``budget`` among its children by weight, none
    above its ``room``: in order of room per weight, a child is full while it
    needs less than its share of what is left, and the largest such share is
    everyone else's rate."""
    w = children.withColumn("w", weight).withColumn("need", F.col("room") / F.col("w"))
    order = Window.partitionBy(*parent).orderBy("need", *[c for c in children.columns if c not in ("budget", "room")])
    before = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("w").over(order.rowsBetween(0, Window.unboundedFollowing))
    return (w.withColumn("rate", (F.col("budget") - before) / left)
            .withColumn("rate", F.max("rate").over(Window.partitionBy(*parent)))
            .withColumn("budget", F.greatest(F.lit(0.0), F.least("room", F.col("w") * F.col("rate"))))
            .drop("w", "need", "rate"))


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]],
                 share: float, max_epochs: float) -> DataFrame:
    """``leaves`` (the levels and ``tokens``) with the ``budget`` of each, for
    ``share`` times all tokens. Values without a weight weigh 1."""
    rooms = leaves.withColumn("room", F.col("tokens") * F.lit(float(max_epochs)))
    top = rooms.agg(F.least(F.sum("tokens") * F.lit(float(share)), F.sum("room")).alias("budget"))
    given = top.withColumn("root", F.lit(0))
    for depth, level in enumerate(levels):
        parent = ["root", *levels[:depth]]
        nodes = rooms.withColumn("root", F.lit(0)).groupBy(*parent, level).agg(F.sum("room").alias("room"))
        listed = weights.get(level) or {}
        weight = F.lit(1.0)
        if listed:
            pairs = F.create_map(*[F.lit(v) for k, x in listed.items() for v in (k, float(x))])
            weight = F.coalesce(pairs[F.col(level)], weight)
        given = _share(nodes.join(given, parent), parent, weight).drop("room")
    return leaves.join(given.drop("root"), list(levels))


def mix_sources(docs: DataFrame, levels: Mapping[str, Column], tokens: Column,
                weights: Mapping[str, Mapping[str, float]], share: float = 0.5, max_epochs: float = 4,
                seed: int = 0, id_col: str = "doc_id") -> DataFrame:
    """One row per document: ``doc_id``, the levels, ``n_tokens`` and
    ``epochs``, how often the mix takes it (0: never). A null level value is
    a source of its own, ``(none)``. Documents without tokens are never
    taken. An empty table gives no rows."""
    names = list(levels)
    sized = materialize(docs.select(
        F.col(id_col).alias("doc_id"), tokens.cast("long").alias("n_tokens"),
        *[F.coalesce(c.cast("string"), F.lit("(none)")).alias(n) for n, c in levels.items()]))
    leaves = sized.groupBy(*names).agg(F.sum("n_tokens").alias("tokens")).where("tokens > 0")
    budgets = materialize(leaf_budgets(leaves, names, weights, share, max_epochs)
                          .withColumn("whole", F.floor(F.col("budget") / F.col("tokens")))
                          .withColumn("rest", F.col("budget") - F.col("whole") * F.col("tokens"))
                          .select(*names, "whole", "rest"))
    key = F.xxhash64("doc_id", F.lit(seed), "whole")
    ordered = (sized.where("n_tokens > 0").join(budgets, names)
               .withColumn("key", key).withColumn("part", F.shiftrightunsigned("key", 52)))
    sums = ordered.groupBy(*names, "part").agg(F.sum("n_tokens").alias("size"))
    before = Window.partitionBy(*names).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
    placed = ordered.join(starts, [*names, "part"])
    clear = (F.col("before") + F.col("size") <= F.col("rest")) | (F.col("before") >= F.col("rest"))
    inside = Window.partitionBy(*names).orderBy("key", "doc_id")
    # only the part in which a leaf's budget ends needs its documents in order;
    # the one on the border is taken if more than half of it fits
    edge = (placed.where(~clear).withColumn("upto", F.col("before") - F.col("n_tokens") / 2
                        + F.sum("n_tokens").over(inside.rowsBetween(Window.unboundedPreceding, 0))))
    taken = (placed.where(clear).withColumn("upto", F.col("before") + F.col("size")).unionByName(edge)
             .select("doc_id", "n_tokens", *names,
                     (F.col("whole") + (F.col("upto") <= F.col("rest")).cast("int")).cast("int").alias("epochs")))
    empty = sized.where(F.coalesce("n_tokens", F.lit(0)) <= 0).withColumn("epochs", F.lit(0))
    return taken.unionByName(empty.select(taken.columns))


def take_mix(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents of a mix with their own columns, once per epoch."""
    chosen = (mix.where("epochs > 0").groupBy(F.col("doc_id").alias(id_col))
              .agg(F.max("epochs").alias("__epochs")))
    return (docs.join(chosen, id_col)
            .withColumn("__epoch", F.explode(F.sequence(F.lit(1), F.col("__epochs")))).select(*docs.columns))
