"""Near-duplicate documents by the Jaccard similarity of their word n-grams,
found with adaptive multi-match prefixes.

Two sets that are similar enough share at least ``m`` of the first
``size - needed + m`` n-grams in any common order, for every ``m``. The order
puts n-grams that are frequent in the corpus last. The more others a
document's prefix would meet, by its length and by how frequent its n-grams
are, the longer it is made, and pairs of such documents must share as many
more prefix n-grams before they are compared. A document that shares fewer
than its most similar partner would need drops out before its text moves.
Of the others only the rarest shared n-grams are followed, as many as are
sure to hold one in common with every similar document.

Documents that share such an n-gram meet in the group of the smallest of
them. Equal sets count once. Inside a group, what is similar to its first
member is linked at once, and only the others are compared with everyone.
Groups that are too large for a task are split; then only the members that
found no link to the first one visit the other parts. So pairs never become
rows, and no link between different components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulcro.llm.filters import hold_back
from pulcro.llm.words import mix, run_hashes, shingle_set, text_buffer, text_groups, word_hashes
from pulcro.operators.graph import connected_components
from pulcro.session import materialize

_BUCKET_BITS = 18
#: Prefix n-grams are told apart by this many bits: few meet by chance.
_GRAM_BITS = 48
#: Prefix n-grams a pair must share: one, one more for every so many n-grams
#: of a set, and up to so many more if its prefix is frequent in the corpus.
_GRAMS_PER_MATCH = 20
_FREQUENT_EXTRA = 3


class PrefixOrder:
    """The common order of n-grams, and each set's prefix in it. ``counts``
    estimates how often the n-grams of a bucket occur above the usual."""

    def __init__(self, percent: int, counts: dict[int, int]):
        self.percent = percent
        self.counts = np.zeros(1 << _BUCKET_BITS, dtype=np.float64)
        self.counts[list(counts)] = list(counts.values())

    def prefix(self, grams: np.ndarray) -> tuple[np.ndarray, int]:
        """The prefix of a set and how many n-grams of it must be shared."""
        cost = self.counts[grams >> np.uint64(64 - _BUCKET_BITS)]
        rank = np.log2(1 + cost).astype(np.uint64) << np.uint64(58) | grams >> np.uint64(6)
        order = np.argsort(rank, kind="stable")
        needed = -(-self.percent * len(grams) // 100)
        base = len(grams) - needed
        frequent = int(np.log10(1 + cost[order[:base + 1]].sum()))
        matches = min(1 + len(grams) // _GRAMS_PER_MATCH + min(_FREQUENT_EXTRA, frequent), needed)
        return grams[order[:base + matches]], matches


def _sets(batch: pa.RecordBatch | pa.Table, column: int, length: int) -> Iterator[np.ndarray]:
    data, offsets = text_buffer(batch.column(column))
    for i, j in text_groups(offsets):
        hashes, bounds = word_hashes(data, offsets[i:j + 1], fold_case=True)
        for k in range(j - i):
            yield shingle_set(hashes[bounds[k]:bounds[k + 1]], length)


def _frequent_buckets(docs: DataFrame, length: int) -> dict[int, int]:
    """Hash buckets of n-grams that occur far more often than most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << _BUCKET_BITS, dtype=np.int64)
        for batch in batches:
            data, offsets = text_buffer(batch.column(0))
            for i, j in text_groups(offsets):
                hashes, _ = word_hashes(data, offsets[i:j + 1], fold_case=True)
                grams = run_hashes(hashes, length) >> np.uint64(64 - _BUCKET_BITS)
                total += np.bincount(grams.astype(np.int64), minlength=len(total))
        usual = total.mean()
        found = np.flatnonzero(total > 4 * usual + 4)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array((total[found] - usual).astype(np.int64))],
                                         ["bucket", "n"])

    rows = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").sum("n").collect()
    return {r[0]: r[1] for r in rows}  # at most one row per bucket


def _similar(common: np.ndarray, a: int | np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    return 100 * common >= percent * (a + b - common)


def link_group(sets: list[np.ndarray], order: PrefixOrder, seek: np.ndarray, first: int | None) -> np.ndarray:
    """For each set the smallest index of the sets it is linked with, through
    any chain. Sets marked in ``seek`` look for links; with ``first``, that
    one looks first and sets linked to it needn't look any more."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, code = np.unique(np.concatenate(sets), return_inverse=True)
    by_code = np.argsort(code, kind="stable")
    starts = np.searchsorted(code[by_code], np.arange(len(values) + 1))
    owners = owner[by_code]

    def meet(codes: np.ndarray, holders: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        lengths = bounds[codes + 1] - bounds[codes]
        at = np.repeat(bounds[codes] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        return np.bincount(holders[at], minlength=len(sets))

    heads = [order.prefix(s) for s in sets]
    matches = np.array([m for _, m in heads])
    head_code = np.searchsorted(values, np.concatenate([h for h, _ in heads]))
    head_owner = np.repeat(np.arange(len(sets)), [len(h) for h, _ in heads])
    head_sort = np.argsort(head_code, kind="stable")
    head_starts = np.searchsorted(head_code[head_sort], np.arange(len(values) + 1))
    head_owners = head_owner[head_sort]

    label = np.arange(len(sets))
    ends = np.cumsum(sizes)
    turn = [] if first is None else [first]
    for i in [*turn, *np.flatnonzero(seek)]:
        if first is not None and i != first and label[i] == label[first]:
            continue
        shared = meet(np.searchsorted(values, heads[i][0]), head_owners, head_starts)
        near = (shared >= np.minimum(matches[i], matches)) & (label != label[i])
        if near.any():
            common = meet(code[ends[i] - sizes[i]:ends[i]], owners, starts)
            near &= _similar(common, sizes[i], sizes, order.percent)
            joined = np.unique(np.append(label[near], label[i]))
            if len(joined) > 1:
                label[np.isin(label, joined)] = joined[0]
    return label


def _plausible(heads: DataFrame, percent: int, rarest: bool = False) -> DataFrame:
    """The rows ``(doc_id, n_shingles, gram)`` whose n-gram occurs in another
    document too, without documents that have fewer of those than the
    smallest set similar to theirs would have to share.

    A document that has ``k`` of them and must share ``m`` shares one of any
    ``k - m + 1``. With ``rarest`` only so many of its rarest ones are left:
    the rarest n-gram that two similar documents share is among them in both."""
    met = heads.groupBy("gram").agg(F.count("*").alias("held")).where("held > 1")
    found = (heads.join(met, "gram").groupBy("doc_id", "n_shingles")
             .agg(F.array_sort(F.collect_list(F.struct("held", "gram"))).alias("grams")))
    smallest = F.ceil(F.col("n_shingles") * percent / 100)
    least = F.least(1 + F.floor(smallest / _GRAMS_PER_MATCH), F.ceil(smallest * percent / 100)).cast("int")
    kept = F.slice("grams", 1, F.size("grams") - least + 1) if rarest else F.col("grams")
    return (found.where(F.size("grams") >= least)
            .select("doc_id", "n_shingles", F.explode(kept["gram"]).alias("gram")))


def similar_documents(docs: DataFrame, length: int = 5, percent: int = 80, id_col: str = "doc_id",
                      text_col: str = "text", group_words: int = 500_000) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    Documents are linked when their sets of ``length``-word shingles (ASCII
    case folded) have a Jaccard similarity of at least ``percent`` per cent.
    A shorter text is one shingle; null, empty and blank texts have none and
    are linked with nothing. ``component_id`` is the smallest id reachable by
    links. A task compares at most about ``group_words`` words at once."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    order = PrefixOrder(percent, _frequent_buckets(texts, length))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, signs, heads = [], [], []
            for s in _sets(batch, 1, length):
                sizes.append(len(s))
                signs.append(int(np.bitwise_xor.reduce(mix(s)).astype(np.int64)) if len(s) else 0)
                head = order.prefix(s)[0] if len(s) else s
                heads.append((head >> np.uint64(64 - _GRAM_BITS)).astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(signs, pa.int64()),
                 pa.array(heads, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "sign", "head"])

    sets = materialize(texts.mapInArrow(describe, "doc_id long, n_shingles long, sign long, head array<long>"))
    same = materialize(sets.where("n_shingles > 0").groupBy("sign", "n_shingles")
                       .agg(F.min("doc_id").alias("first_id")))
    heads = _plausible(sets.select("doc_id", "n_shingles", F.explode("head").alias("gram")), percent)
    heads = materialize(heads.join(same.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi"))
    heads = materialize(_plausible(heads, percent, rarest=True))
    met = (heads.groupBy("gram").agg(F.min("doc_id").alias("hub"), F.count("*").alias("n"))
           .where("n > 1").drop("n"))
    members = materialize(heads.join(met, "gram").groupBy("hub", "doc_id").agg(F.max("n_shingles").alias("n")))
    parts = materialize(members.groupBy("hub").agg(F.ceil(F.sum("n") / group_words).alias("parts")))
    placed = members.join(parts, "hub")
    needed = hold_back(texts, members)

    def compare(rows: DataFrame, keys: list[str]) -> DataFrame:
        """Link the documents of each group; ``seek`` marks those that look."""

        def link(table: pa.Table) -> pa.Table:
            ids = table["doc_id"].to_numpy()
            hub = np.flatnonzero(ids == table["hub"][0].as_py())
            label = link_group(list(_sets(table, table.schema.get_field_index("text"), length)), order,
                               table["seek"].to_numpy(zero_copy_only=False), int(hub[0]) if len(hub) else None)
            settled = label == label[hub[0]] if len(hub) else np.zeros(len(ids), dtype=bool)
            return pa.table({"hub": table["hub"], "doc_id": ids, "linked": ids[label], "settled": settled})

        return (needed.join(rows, "doc_id").groupBy(*keys)
                .applyInArrow(link, "hub long, doc_id long, linked long, settled boolean"))

    part = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    every = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    where = F.when(F.col("doc_id") == F.col("hub"), every).otherwise(F.array(part))
    links = materialize(compare(placed.select("hub", "doc_id", F.explode(where).alias("part"),
                                              F.lit(True).alias("seek")), ["hub", "part"]))
    edges = links.select("doc_id", "linked")
    alone = links.where("not settled").join(placed.where("parts > 1"), ["hub", "doc_id"]).select(
        "hub", "doc_id", "n", "parts")
    if not alone.isEmpty():  # members of split groups without a link to the first one visit every part
        rooms = materialize(alone.groupBy("hub").agg(F.ceil(F.sum("n") / group_words).alias("rooms")))
        room = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("rooms"))
        seekers = alone.join(rooms, "hub").select("hub", "doc_id", F.explode(every).alias("part"),
                                                  room.alias("room"), F.lit(True).alias("seek"))
        rest = (placed.join(rooms, "hub").where(F.col("doc_id") != F.col("hub"))
                .select("hub", "doc_id", part.alias("part"),
                        F.explode(F.sequence(F.lit(0).cast("long"), F.col("rooms") - 1)).alias("room"),
                        F.lit(False).alias("seek")))
        visits = (seekers.unionByName(rest).groupBy("hub", "doc_id", "part", "room")
                  .agg(F.max("seek").alias("seek")))
        edges = edges.unionByName(compare(visits, ["hub", "part", "room"]).select("doc_id", "linked"))

    groups = connected_components(edges.where("doc_id <> linked"), "doc_id", "linked")
    named = materialize(same.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
                        .select("sign", "n_shingles", F.coalesce("label", "first_id").alias("component_id")))
    return (sets.select("doc_id", "n_shingles", "sign").join(named, ["sign", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def drop_similar(docs: DataFrame, length: int = 5, percent: int = 80, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``docs`` with one document, the smallest id, of each linked group."""
    kept = (similar_documents(docs, length, percent, id_col, text_col).where("doc_id = component_id")
            .select(F.col("doc_id").alias(id_col)))
    return docs.join(kept, id_col, "left_semi").select(*docs.columns)
