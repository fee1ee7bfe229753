"""Clustering of vectors around centroids in exact integers.

Distances come from dot products of every vector with every centroid, which
are kept beside the vectors. When a centroid moves, only the components that
changed are multiplied and added to the stored products. The nearest centroid
then follows from the products and the centroids' lengths. Everything is an
integer, so results don't depend on the order or number of tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulcro.session import materialize

#: Whole components stay below this, so that squared distances fit 64 bits.
LARGEST = 1 << 27
#: Rounds after which the stored products are written out, to keep a lost
#: executor's repeat short.
_ROUNDS_KEPT = 8
_STATE = "vec_id long, vector array<int>, products array<long>, cluster int, distance long"


def whole_vectors(vectors: DataFrame, components: int = 64, scale: int = 64) -> DataFrame:
    """``vec_id, vector``: components as ``floor(scale * x)``. Vectors of
    another length, and those with a component that is null, not finite or too
    large for exact distances, are left out."""
    values = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < LARGEST / scale))
    return (vectors.where((F.size("embedding") == components) & F.coalesce(usable, F.lit(False)))
            .select("vec_id", values.cast("array<int>").alias("vector")))


def first_centroids(vectors: DataFrame, clusters: int, seed: int = 1) -> np.ndarray:
    """The vectors whose ids have the smallest hashes under ``seed``."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(order, "vector").limit(clusters).select("vector").collect()
    return np.array([r[0] for r in rows], dtype=np.int64)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _arrays(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    ends = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel(), kind))


def _move(state: DataFrame, old: np.ndarray, new: np.ndarray) -> DataFrame:
    """The state after the centroids moved from ``old`` to ``new``."""
    changes = new - old
    touched = np.flatnonzero(changes.any(axis=0))  # components that changed in any centroid
    steps = [(c, np.flatnonzero(row)) for c, row in enumerate(changes) if row.any()]
    lengths = (new * new).sum(axis=1)
    dense = len(touched) and sum(len(at) for _, at in steps) > len(touched) * len(new) // 2

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _matrix(batch["vector"], new.shape[1]).astype(np.int64)
            products = _matrix(batch["products"], len(new)).copy()
            if dense:
                products += vectors[:, touched] @ changes[:, touched].T
            else:
                for c, at in steps:
                    products[:, c] += vectors[:, at] @ changes[c, at]
            far = lengths - 2 * products
            cluster = far.argmin(axis=1)  # the first, so the smaller number, on ties
            distance = far[np.arange(len(far)), cluster] + (vectors * vectors).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["vector"], _arrays(products, pa.int64()),
                 pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())],
                names=["vec_id", "vector", "products", "cluster", "distance"])

    return state.mapInArrow(update, _STATE)


def _means(state: DataFrame, old: np.ndarray) -> np.ndarray:
    """Floored means of the clusters; an empty cluster keeps its centroid.
    Every task sends one row per cluster it met."""
    clusters, width = old.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros((clusters, width), np.int64), np.zeros(clusters, np.int64)
        for batch in batches:
            if batch.num_rows:
                member = batch["cluster"].to_numpy()
                vectors = _matrix(batch["vector"], width)
                for c in np.unique(member):
                    sums[c] += vectors[member == c].sum(axis=0, dtype=np.int64)
                sizes += np.bincount(member, minlength=clusters)
        met = np.flatnonzero(sizes)
        if len(met):
            yield pa.RecordBatch.from_arrays(
                [pa.array(met, pa.int32()), pa.array(sizes[met]), _arrays(sums[met], pa.int64())],
                names=["cluster", "n", "sums"])

    parts = state.select("vector", "cluster").mapInArrow(add, "cluster int, n long, sums array<long>")
    totals = parts.groupBy("cluster").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums"))
    new = old.copy()
    for row in totals.collect():  # one row per cluster
        new[row["cluster"]] = [total // row["n"] for total in row["sums"]]
    return new


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, components: int = 64,
                    scale: int = 64, seed: int = 1) -> DataFrame:
    """Lloyd's clustering of the usable vectors (see ``whole_vectors``) of a
    table with ``vec_id`` and ``embedding``.

    Each of ``rounds`` rounds assigns every vector to its nearest centroid,
    the smaller number on ties, and moves each centroid to the floored mean of
    its vectors. Then all are assigned once more. Returns ``vec_id, cluster,
    distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances summed
    over the cluster and over all) and ``centroid_sha256`` (of the centroid's
    components, joined by commas). With fewer vectors than ``clusters`` each
    starts a cluster of its own; without any the result is empty."""
    whole = whole_vectors(vectors, components, scale)
    new = first_centroids(whole, clusters, seed)
    if not len(new):
        return whole.selectExpr("vec_id", "0 as cluster", "0L as distance", "0L as cluster_inertia",
                                "0L as inertia", "'' as centroid_sha256")
    old = np.zeros_like(new)
    state = whole.select("vec_id", "vector", F.array_repeat(F.lit(0).cast("long"), len(new)).alias("products"))
    kept = None
    for turn in range(rounds + 1):
        state = _move(state, old, new)
        if turn == rounds:
            break
        state = materialize(state) if turn % _ROUNDS_KEPT == _ROUNDS_KEPT - 1 else state
        state = state.persist(StorageLevel.MEMORY_AND_DISK)
        old, new = new, _means(state, new)
        if kept is not None:
            kept.unpersist()
        kept = state
    found = materialize(state.select("vec_id", "cluster", "distance"))
    if kept is not None:
        kept.unpersist()
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in new.tolist()]
    sums = {r[0]: r[1] for r in found.groupBy("cluster").agg(F.sum("distance")).collect()}  # one row per cluster
    inertia = F.array(*[F.lit(sums.get(c, 0)).cast("long") for c in range(len(new))])
    return found.select("vec_id", "cluster", "distance", inertia[F.col("cluster")].alias("cluster_inertia"),
                        F.lit(sum(sums.values())).cast("long").alias("inertia"),
                        F.array(*map(F.lit, digests))[F.col("cluster")].alias("centroid_sha256"))
