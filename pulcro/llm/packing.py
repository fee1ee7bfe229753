"""Packing tokenised documents into fixed-length training sequences by
minimum bin slack.

How full a sequence can get depends only on piece lengths, and there are at
most ``capacity`` different ones. So the plan is made on the histogram of
lengths: the longest remaining length opens a sequence, a subset-sum over
bit sets finds the fullest combination of the other lengths that fits, and
that combination is taken as often as the counts allow. Spark then ranks the
pieces of each length and every piece reads its place off the plan. The plan's
size is bounded by the capacity, never by the number of documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulcro.llm.tokens import encoder, id_bytes
from pulcro.session import materialize

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, token_ids array<int>"


def tokenized_pieces(docs: DataFrame, definition: str, capacity: int = 2048, end_id: int = 0,
                     id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Each document's token ids plus ``end_id``, cut every ``capacity``
    tokens: ``doc_id, piece, start, length, ids_crc32`` and, if asked for,
    ``token_ids``. A null text counts as empty and gives the end token."""
    width = 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(definition, False, id_bytes)
        for batch in batches:
            rows: list[tuple] = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = b"".join(known.encode(text.as_py() or "")) + id_bytes([end_id])
                for k, at in enumerate(range(0, len(ids), width)):
                    part = ids[at:at + width]
                    rows.append((doc, k, at // 4, len(part) // 4, zlib.crc32(part),
                                 np.frombuffer(part, "<u4").astype(np.int32) if with_ids else None))
                if len(rows) >= 4096:
                    yield _batch(rows)
                    rows = []
            if rows:
                yield _batch(rows)

    out = docs.select(F.col(id_col), F.col(text_col)).mapInArrow(cut, PIECES)
    return out if with_ids else out.drop("token_ids")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "token_ids"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def fullest(counts: dict[int, int], lengths: list[int], room: int) -> dict[int, int]:
    """How many of each length fill ``room`` best. ``lengths`` descend; bit
    ``s`` of ``reach`` says that some combination sums to ``s``."""
    reach, full = 1, (1 << (room + 1)) - 1
    layers: list[tuple[int, int, int]] = []
    for length in lengths:
        if length > room:
            continue
        left, take = min(counts[length], room // length), 1
        while left and not reach >> room & 1:
            take = min(take, left)
            layers.append((reach, length, take))
            reach |= reach << length * take & full
            left -= take
            take *= 2
        if reach >> room & 1:
            break
    total, used = reach.bit_length() - 1, {}
    for before, length, take in reversed(layers):
        if not before >> total & 1:
            used[length] = used.get(length, 0) + take
            total -= length * take
    return used


def plan_sequences(counts: dict[int, int], capacity: int) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Rows ``(length, first rank, first sequence, pieces a sequence,
    offset)`` and the number of sequences, for ``counts`` of piece lengths."""
    counts = {k: v for k, v in counts.items() if v}
    lengths = sorted(counts, reverse=True)
    placed, rows, sequences = dict.fromkeys(lengths, 0), [], 0
    while lengths:
        longest = lengths[0]
        counts[longest] -= 1
        used = fullest(counts, lengths, capacity - longest)
        counts[longest] += 1
        used[longest] = used.get(longest, 0) + 1
        times = min(counts[k] // n for k, n in used.items())
        offset = 0
        for length, n in used.items():
            rows.append((length, placed[length], sequences, n, offset))
            offset += n * length
            placed[length] += n * times
            counts[length] -= n * times
        sequences += times
        lengths = [k for k in lengths if counts[k]]
    return rows, sequences


def _rank_in_length(pieces: DataFrame, spread: int) -> DataFrame:
    """Number the pieces of each length from 0. A length may hold a third of
    all pieces, so each is ranked in ``spread`` parts and shifted by the sizes
    of the parts before."""
    parts = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(spread)))
    sizes = parts.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"))
    inside = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    return (parts.withColumn("place", F.row_number().over(inside) - 1)
            .join(shifts, ["length", "part"])
            .withColumn("rank", F.col("shift") + F.col("place")).drop("part", "place", "shift"))


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity``
    tokens, in as few sequences as minimum bin slack finds. Offsets leave no
    gap; equal pieces and repeated rows each get a place of their own; no
    pieces give no rows."""
    pieces = materialize(pieces)
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # capacity rows at most
    rows, _ = plan_sequences(counts, capacity)
    rows.sort()
    length, first, sequence, each, offset = (np.array(c, dtype=np.int64) for c in (zip(*rows) if rows else [[]] * 5))
    keys = (length << 48) + first

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        n, r = lengths.to_numpy(np.int64), ranks.to_numpy(np.int64)
        at = np.searchsorted(keys, (n << 48) + r, side="right") - 1
        r = r - first[at]
        return pd.DataFrame({"sequence_id": sequence[at] + r // each[at], "offset": offset[at] + r % each[at] * n})

    spread = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranked = _rank_in_length(pieces, spread).withColumn("at", place("length", "rank"))
    return ranked.select(*pieces.columns, "at.sequence_id", "at.offset")


def pack_documents(docs: DataFrame, definition: str, capacity: int = 2048, id_col: str = "doc_id",
                   text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Tokenise whole documents and pack them; one row per piece with its
    sequence and offset, and its ``token_ids`` if asked for."""
    return pack_pieces(tokenized_pieces(docs, definition, capacity, id_col=id_col, text_col=text_col,
                                        with_ids=with_ids), capacity)
