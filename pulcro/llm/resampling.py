"""Drawing documents that look like a target collection.

Words and pairs of words fall into a fixed number of buckets. A bucket's gain
is the logarithm of how much more common it is in the target than in the
documents, and a document's weight is its mean gain. Gumbel noise on the
weights turns the highest scores into a draw without replacement.

The draw needs exact ranks of all scores. They come from a parallel sort by
regular sampling: each task sorts its run of scores and offers evenly spaced
ones, splitters are taken evenly from those, every segment between two
splitters is merged by one task, and the sizes of the segments before it give
its first rank.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulcro.session import stored

BUCKETS = 10_000
#: Every letter, digit and character beyond ASCII belongs to a word.
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Scores a segment of the sort should hold, and the most segments there are.
SEGMENT_ROWS, MOST_SEGMENTS = 20_000, 1_000


def feature_hashes(text: bytes | None, run: int = 2) -> tuple[int, np.ndarray]:
    """Number of words of a text in UTF-8, and the CRC-32 of every run of one
    to ``run`` consecutive words, joined by spaces. A-Z count as a-z."""
    words = _WORD.findall((text or b"").lower())
    found = level = list(map(crc32, words))
    followed = [b" " + w for w in words]
    for length in range(1, run):
        level = list(map(crc32, followed[length:], level))  # goes on where the shorter run ended
        found = found + level
    return len(words), np.fromiter(found, np.uint32, len(found))


def bucket_counts(texts: DataFrame, text_col: str = "text", run: int = 2, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"].to_pylist():
                np.add.at(total, feature_hashes(text, run)[1] % buckets, 1)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["bucket", "n"])

    parts = texts.select(F.col(text_col).cast("binary").alias("text")).mapInArrow(count, "bucket long, n long")
    found = parts.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()  # at most one row per bucket
    total = np.zeros(buckets, np.int64)
    total[found["bucket"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of a bucket's share in the target over
    its share in the source, with one added to every count."""
    s_all, t_all, n = int(source.sum()), int(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + n) / ((s + 1) * (t_all + n))))
                     for s, t in zip(source.tolist(), target.tolist())], dtype=np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, run: int = 2, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_features, weight``; the weight is the floored mean
    gain of the document's features, 0 without any."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"].to_pylist():
                words, hashes = feature_hashes(text, run)
                total = int(gains[hashes % len(gains)].sum())
                rows.append((words, len(hashes), total // max(1, len(hashes))))
            columns = np.array(rows, dtype=np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, columns)],
                                             names=["doc_id", "n_words", "n_features", "weight"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
            .mapInArrow(score, "doc_id long, n_words long, n_features long, weight long"))


def ranked(scores: DataFrame, rows: int) -> DataFrame:
    """``scores`` (``doc_id, score`` and more) with ``rank`` from 1, highest
    score first, ties to the smaller id. ``rows`` is their number."""
    parts = min(MOST_SEGMENTS, max(1, math.ceil(rows / SEGMENT_ROWS)))

    def offer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = list(batches)
        if held:
            run = pd.concat(held).sort_values(["high", "doc_id"])
            at = np.unique(np.arange(parts) * len(run) // parts)
            yield run.iloc[at]

    high, low_id = -F.col("score"), F.coalesce("doc_id", F.lit(-2**63))
    keys = scores.select(high.alias("high"), low_id.alias("doc_id"))
    offered = keys.mapInPandas(offer, "high long, doc_id long").groupBy("high", "doc_id").agg(F.count("*").alias("n"))
    # At most one offered score for each task and segment, so these windows stay small.
    place = F.sum("n").over(Window.orderBy("high", "doc_id"))
    total = F.sum("n").over(Window.partitionBy())
    cut = F.floor((place - 1) * parts / total)
    ends = (offered.select("high", "doc_id", cut.alias("cut")).groupBy("cut")
            .agg(F.min(F.struct("high", "doc_id")).alias("key")).orderBy("cut").collect())  # one per segment
    splitters = np.array([tuple(r["key"]) for r in ends[1:]], dtype=[("high", np.int64), ("doc_id", np.int64)])

    @F.pandas_udf("int")
    def segment(high: pd.Series, doc_id: pd.Series) -> pd.Series:
        key = np.empty(len(high), dtype=splitters.dtype)
        key["high"], key["doc_id"] = high, doc_id
        return pd.Series(np.searchsorted(splitters, key, side="right"))

    cut_up = scores.withColumn("segment", segment(high, low_id))
    sizes = dict(cut_up.groupBy("segment").count().collect())
    before = F.array(*[F.lit(sum(sizes.get(i, 0) for i in range(s))).cast("long") for s in range(len(splitters) + 1)])
    order = Window.partitionBy("segment").orderBy(F.desc("score"), "doc_id")
    return cut_up.withColumn("rank", F.get(before, F.col("segment")) + F.row_number().over(order)).drop("segment")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, run: int = 2,
             seed: int = 7, buckets: int = BUCKETS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents of ``least_words`` words or more so
    that they resemble the texts of ``target``.

    Returns every document's ``doc_id, n_features, weight, score, rank``; the
    rank, from 1, is null for documents that weren't drawn. A null text has no
    words. An empty target prefers what is rare among the documents."""
    gains = bucket_gains(bucket_counts(docs, text_col, run, buckets), bucket_counts(target, "text", run, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(share)))
    weighed = weigh(docs, gains, run, id_col, text_col).withColumn(
        "score", F.col("weight") + F.coalesce(noise, F.lit(0)))
    scores = stored(weighed, "resampling-scores")
    able = scores.where(F.col("n_words") >= least_words)
    rows = able.count()
    drawn = rows * percent // 100
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    rest = scores.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return (ranked(able, rows).withColumn("rank", rank).unionByName(rest)
            .select("doc_id", "n_features", "weight", "score", "rank"))


def take_drawn(docs: DataFrame, drawn: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The drawn documents with their columns unchanged."""
    ids = drawn.where("rank is not null").select(F.col("doc_id").alias(id_col))
    return docs.join(ids, id_col, "left_semi").select(*docs.columns)
