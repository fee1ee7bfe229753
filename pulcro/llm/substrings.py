"""Removing passages that occur more than once, found by fixed-block anchors.

A passage of ``window`` words that occurs twice holds, at one of its places,
a whole block of the fixed grid laid over that text, whatever the offset. So
non-overlapping blocks of half a window serve as the index, and every rolling
run of that length in every text probes it. Documents with a hit are then
extended: their whole windows are compared with each other, and overlapping
repeats join into maximal ones.

Both comparisons send hashes by value to where equal ones meet. To keep that
small, the hashes of many documents travel as one packed row per partition,
and the answer for such a row comes back as one string of bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulcro.llm.filters import hold_back
from pulcro.llm.words import run_hashes, text_buffer, text_groups, word_hashes
from pulcro.session import materialize

_PACKED = "chunk long, part int, docs array<long>, counts array<int>, hashes binary, anchors binary"
#: Bytes of text whose hashes are packed together.
_CHUNK = 1 << 24
#: Bytes of a probe's hash; a chance hit only costs a comparison.
_PROBE_BYTES = 5


def _runs(words: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, document and first word of every run inside one document."""
    hashes = run_hashes(words, length)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    inside = np.flatnonzero(owner[:len(hashes)] == owner[length - 1:]) if len(hashes) else np.zeros(0, np.int64)
    return hashes[inside], owner[inside], inside - bounds[owner[inside]]


def _part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    return (hashes % np.uint64(parts)).astype(np.uint16 if parts < 1 << 16 else np.int64)


def _pack(chunk: int, ids: np.ndarray, data: np.ndarray, offsets: np.ndarray, length: int, step: int,
          width: int, parts: int) -> pa.Table:
    """The runs of ``length`` words of some texts, dealt by hash in one row
    per part. Runs that start on every ``step``-th word are anchors."""
    words, bounds = word_hashes(data, offsets)
    hashes, owner, place = _runs(words, bounds, length)
    part = _part_of(hashes, parts)
    order = np.argsort(part, kind="stable")
    edges = np.searchsorted(part[order], np.arange(parts + 1))
    raw = (hashes // np.uint64(parts)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    rows: list[tuple] = []
    for p in np.flatnonzero(np.diff(edges)):
        own = order[edges[p]:edges[p + 1]]
        counts = np.bincount(owner[own], minlength=len(ids))
        held = np.flatnonzero(counts)
        rows.append((chunk, p, ids[held], counts[held], raw[own].tobytes(),
                     np.packbits(place[own] % step == 0).tobytes()))
    kinds = [pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.binary()]
    return pa.table([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 6, kinds)],
                    names=["chunk", "part", "docs", "counts", "hashes", "anchors"])


def _repeated(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For every hash of some packed rows whether it occurs again, and
    whether one of its places is an anchor."""
    raw = [np.frombuffer(h.as_py(), np.uint8).reshape(-1, width) for h in table["hashes"]]
    wide = np.zeros((sum(map(len, raw)), 8), dtype=np.uint8)
    wide[:, :width] = np.concatenate(raw)
    keys = wide.view("<u8").ravel()
    anchors = np.concatenate([np.unpackbits(np.frombuffer(a.as_py(), np.uint8))[:len(r)]
                              for a, r in zip(table["anchors"], raw)]).astype(bool)
    order = np.argsort(keys)
    same = np.concatenate(([0], np.cumsum(keys[order][1:] != keys[order][:-1])))
    again = np.empty(len(keys), dtype=bool)
    again[order] = np.bincount(same)[same] > 1
    anchored = np.empty(len(keys), dtype=bool)
    anchored[order] = np.bincount(same, weights=anchors[order])[same] > 0
    return again, anchored


def repeated_passages(docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_words, n_removed, kept_sha256``.

    Words are runs other than white space. Every word covered by ``window``
    consecutive words that also occur elsewhere, in the same or another
    document, is removed; all places are judged on the texts as given. The
    hash is that of the words that stay, joined by blanks. Null, empty and
    blank texts have no words. Ids must differ."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block = (window + 1) // 2

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch["text"])
            for i, j in text_groups(offsets, _CHUNK // 2):
                yield from _pack(0, batch["doc_id"].to_numpy()[i:j], data, offsets[i:j + 1], block, block,
                                 _PROBE_BYTES, parts).to_batches()

    def hits(table: pa.Table) -> pa.Table:
        again, anchored = _repeated(table, _PROBE_BYTES)
        owner = np.concatenate([np.repeat(d.values.to_numpy(), c.values.to_numpy())
                                for d, c in zip(table["docs"], table["counts"])])
        return pa.table({"doc_id": np.unique(owner[again & anchored])})

    hit = materialize(texts.mapInArrow(probe, _PACKED).groupBy("part").applyInArrow(hits, "doc_id long").distinct())
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    chunks = hold_back(texts, hit).withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(size // _CHUNK + 1)))

    def ordered(table: pa.Table) -> tuple[np.ndarray, list, np.ndarray, np.ndarray]:
        """A chunk's texts in an order that is the same each time."""
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        return table["doc_id"].to_numpy(), table["text"].to_pylist(), *text_buffer(table["text"])

    def windows(table: pa.Table) -> pa.Table:
        ids, _, data, offsets = ordered(table)
        return _pack(table["chunk"][0].as_py(), ids, data, offsets, window, window, 8, parts)

    def extend(table: pa.Table) -> pa.Table:
        again, _ = _repeated(table, 8)
        ends = np.cumsum([len(h.as_py()) // 8 for h in table["hashes"]])
        marks = [np.packbits(m).tobytes() for m in np.split(again, ends[:-1])]
        return pa.table({"chunk": table["chunk"], "part": table["part"], "marks": pa.array(marks, pa.binary())})

    repeats = (chunks.groupBy("chunk").applyInArrow(windows, _PACKED).groupBy("part")
               .applyInArrow(extend, "chunk long, part int, marks binary"))

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):
            return pa.table({"doc_id": pa.array([], pa.int64()), "n_removed": pa.array([], pa.int64()),
                             "kept": pa.array([], pa.string())})
        ids, texts_, data, offsets = ordered(table)
        words, bounds = word_hashes(data, offsets)
        hashes, owner, place = _runs(words, bounds, window)
        part = _part_of(hashes, parts)
        order = np.argsort(part, kind="stable")
        edges = np.searchsorted(part[order], np.arange(parts + 1))
        cover = np.zeros(len(words) + 1, dtype=np.int64)
        for p, marks in zip(answers["part"].to_pylist(), answers["marks"].to_pylist()):
            own = order[edges[p]:edges[p + 1]]
            starts = own[np.unpackbits(np.frombuffer(marks, np.uint8))[:len(own)] == 1]
            starts = bounds[owner[starts]] + place[starts]
            cover[starts] += 1
            cover[starts + window] -= 1
        stay = np.cumsum(cover[:-1]) == 0
        kept = []
        for i, text in enumerate(texts_):
            left = stay[bounds[i]:bounds[i + 1]].tolist()
            kept.append(hashlib.sha256(b" ".join(compress((text or "").encode().split(), left))).hexdigest())
        gone = np.concatenate(([0], np.cumsum(~stay)))
        return pa.table({"doc_id": ids, "n_removed": gone[bounds[1:]] - gone[bounds[:-1]], "kept": kept})

    removed = (chunks.groupBy("chunk").cogroup(repeats.groupBy("chunk"))
               .applyInArrow(remove, "doc_id long, n_removed long, kept string"))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [(t.as_py() or "").encode().split() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(map(len, words), pa.int64()),
                 pa.array([hashlib.sha256(b" ".join(w)).hexdigest() for w in words], pa.string())],
                ["doc_id", "n_words", "whole"])

    return (texts.mapInArrow(whole, "doc_id long, n_words long, whole string").join(removed, "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
                    F.coalesce("kept", "whole").alias("kept_sha256")))
