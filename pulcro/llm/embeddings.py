"""Near-duplicate embeddings by an inverted multi-index.

Two codebooks, one for each half of the vectors, span a grid of cells. Every
vector lies in one cell and visits the cells nearest to it in the order of the
summed distances of both halves, as many as reach the target recall for pairs
right at the threshold. Cosines are then computed exactly between visitors
and residents, in blocks of bounded size. Counts and links leave a block, never
its pairs, and equal vectors count as one with their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulcro.operators.graph import connected_components
from pulcro.session import materialize


def _unit(column) -> np.ndarray:
    """Rows of a list column as unit vectors in double precision."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _codebook(x: np.ndarray, k: int, rng: np.random.Generator, turns: int = 10) -> np.ndarray:
    centres = x[rng.choice(len(x), k, replace=len(x) < k)]
    for _ in range(turns):
        near = np.argmin((centres ** 2).sum(axis=1) - 2 * x @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, x)
        counts = np.bincount(near, minlength=k)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


class MultiIndex:
    """The grid of two codebooks and the number of cells to visit."""

    def __init__(self, sample: np.ndarray, k: int, threshold: float, recall: float, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.half, self.k = sample.shape[1] // 2, k
        self.books = [_codebook(sample[:, :self.half], k, rng), _codebook(sample[:, self.half:], k, rng)]
        # a partner right at the threshold: turn each sample vector by that angle in a random direction
        noise = rng.standard_normal(sample.shape)
        noise -= (noise * sample).sum(axis=1, keepdims=True) * sample
        noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-12)
        partner = threshold * sample + np.sqrt(1 - threshold ** 2) * noise
        self.visited = k * k
        there, back = (self.visits(a) == self.visits(b)[:, :1] for a, b in ((sample, partner), (partner, sample)))
        found = np.minimum(there.argmax(axis=1), back.argmax(axis=1))
        self.visited = int(np.quantile(found, recall)) + 1

    def visits(self, x: np.ndarray) -> np.ndarray:
        """Cells in the order of their distance, the vector's own first."""
        out = np.empty((len(x), self.visited), dtype=np.int32)
        m = min(self.k, self.visited)
        for at in range(0, len(x), 256):
            part, order, far = x[at:at + 256], [], []
            for book, half in zip(self.books, (part[:, :self.half], part[:, self.half:])):
                d = (book ** 2).sum(axis=1) - 2 * half @ book.T
                o = np.argsort(d, axis=1, kind="stable")[:, :m]
                order.append(o)
                far.append(np.take_along_axis(d, o, axis=1))
            sums = (far[0][:, :, None] + far[1][:, None, :]).reshape(len(part), -1)
            best = np.argsort(sums, axis=1, kind="stable")[:, :self.visited]
            out[at:at + 256] = (np.take_along_axis(order[0], best // m, axis=1) * self.k
                                + np.take_along_axis(order[1], best % m, axis=1))
        return out


def _compare_block(table: pa.Table, threshold: float) -> pa.Table:
    """Links between the visitors and the residents of one block: for each
    vector how many it adds, and one vector it is linked with."""
    ids, sizes = table["id"].to_numpy(), table["n"].to_numpy()
    visits, own = table["visitor"].to_numpy(zero_copy_only=False), table["own_cell"].to_numpy()
    x = _unit(table["embedding"])
    q, r = np.flatnonzero(visits), np.flatnonzero(~visits)
    linked = (x[q] @ x[r].T >= threshold) & (ids[q][:, None] != ids[r])
    # a resident that visits the visitor's own cell counts this link there itself
    cells = table["cells"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)[r]
    once = linked & ~np.stack([(cells == c).any(axis=1) for c in own[q]]) if len(q) and len(r) else linked
    counts = np.zeros(len(ids), dtype=np.int64)
    counts[q] = linked @ sizes[r]
    counts[r] = sizes[q] @ once
    label = np.arange(len(ids))
    where = {int(ids[i]): i for i in r}
    for i, row in zip(q, linked):
        same = where.get(int(ids[i]))
        near = [*r[row], i, *([same] if same is not None else [])]
        joined = np.unique(label[near])
        if len(joined) > 1:
            label[np.isin(label, joined)] = joined[0]
    return pa.table({"id": ids, "links": counts, "linked": ids[label]})


def _similar_of_length(rows: DataFrame, threshold: float, recall: float, sample_rows: int,
                       block_rows: int) -> DataFrame:
    """Links of usable vectors that all have one length, by an index of their own."""
    same = materialize(rows.groupBy("label", "embedding")
                       .agg(F.min("vec_id").alias("id"), F.count("*").alias("n")))
    total = same.count()
    chosen = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) <= int(min(1.0, sample_rows / total) * (1 << 30))
    sample = _unit(pa.array(same.where(chosen).select("embedding").toPandas()["embedding"]))
    index = MultiIndex(sample, int(np.clip(np.sqrt(total / 512), 2, 512)), threshold, recall)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = index.visits(_unit(batch["embedding"]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(list(cells), pa.list_(pa.int32()))], [*batch.schema.names, "cells"])

    kind = same.schema["label"].dataType.simpleString()
    vector = same.schema["embedding"].dataType.simpleString()
    placed = materialize(same.mapInArrow(place, f"label {kind}, embedding {vector}, id long, n long, cells array<int>")
                         .withColumn("own_cell", F.col("cells")[0]))
    visits = placed.select("label", "id", F.explode("cells").alias("cell"))
    blocks = F.ceil(F.count("*") / block_rows).cast("int")
    homes = placed.groupBy("label", F.col("own_cell").alias("cell")).agg(blocks.alias("homes"))
    guests = visits.groupBy("label", "cell").agg(blocks.alias("guests"))
    grid = materialize(homes.join(guests, ["label", "cell"]))

    def part(n: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(n)).cast("int")

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    columns = ["id", "n", "embedding", "cells", "own_cell", "label", "cell"]
    residents = (placed.withColumn("cell", F.col("own_cell")).join(grid, ["label", "cell"])
                 .select(*columns, F.lit(False).alias("visitor"), part("homes").alias("home"),
                         every("guests").alias("guest")))
    visitors = (placed.withColumn("cell", F.explode("cells")).join(grid, ["label", "cell"])
                .select(*columns, F.lit(True).alias("visitor"), every("homes").alias("home"),
                        part("guests").alias("guest")))
    found = materialize(residents.unionByName(visitors).groupBy("label", "cell", "home", "guest").applyInArrow(
        lambda block: _compare_block(block, threshold), "id long, links long, linked long")
        .groupBy("id", "linked").agg(F.sum("links").alias("links")))
    groups = (connected_components(found.where("id <> linked"), "id", "linked")
              .select(F.col("node").alias("id"), F.col("label").alias("component")))
    named = materialize(same.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
                        .join(groups, "id", "left")
                        .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                                F.coalesce("component", "id").alias("component_id")))
    return (rows.join(named, ["label", "embedding"])
            .select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept")))


def similar_vectors(table: DataFrame, threshold: float = 0.93, recall: float = 0.995, sample_rows: int = 10_000,
                    block_rows: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label") -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id, kept``.

    Vectors with the same label are linked when their cosine is at least
    ``threshold``; only vectors of one length are compared. Vectors that are
    null, zero, or hold null or non-finite numbers, and those without a label,
    are linked with nothing. Each length has its own index, with codebooks
    fitted on about ``sample_rows`` vectors; all vectors are indexed. ``component_id`` is the smallest id reachable
    by links, and the vector with that id is ``kept``."""
    rows = table.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"),
                        F.col(vector_col).alias("embedding"))
    number = F.lit(float("inf"))
    usable = (F.col("label").isNotNull() & F.col("embedding").isNotNull()
              & F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < number))
              & F.exists("embedding", lambda v: v != 0))
    lengths = rows.where(usable).groupBy(F.size("embedding").alias("size")).count().orderBy("size").collect()
    unlinked = ["vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                F.lit(True).alias("kept")]
    usable = F.coalesce(usable, F.lit(False))
    found = rows.where(~usable).select(*unlinked)
    for r in lengths:
        same_length = rows.where(usable & (F.size("embedding") == r["size"]))
        found = found.unionByName(_similar_of_length(same_length, threshold, recall, sample_rows, block_rows))
    return found
