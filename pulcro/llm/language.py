"""Language identification by the nearest of several centroids per language.

A text is cut into sections of at most ``SECTION`` bytes, since a long text
fills nearly all slots and then looks like any other. A section is the TF-IDF
vector of its byte trigrams, hashed into a fixed number of slots and scaled to
length one. Each language is described by a few clustered centroids, since one
language holds several kinds of text. A text gets the language with the largest
mean cosine over its sections, and is rejected when most of them are hardly
nearer to a language than unrelated trigrams would be. Slot frequencies come
from all learning texts; the clustering sees a bounded sample per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulcro.llm.words import text_buffer

SLOTS = 4096
SECTION = 4096
_HAS_LETTER = r"\p{L}"
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32


@dataclass
class LanguageModel:
    """Slot weights, and centroids as rows with their language, sorted by it."""

    weights: np.ndarray
    centroids: np.ndarray
    languages: list[str]


def slot_counts(data: np.ndarray) -> np.ndarray:
    """How often each slot's trigrams occur in one text, ASCII case folded."""
    b = _LOWER[data]
    grams = (b[:-2] * np.uint32(0x01000193) ^ b[1:-1]) * np.uint32(0x01000193) ^ b[2:]
    return np.bincount((grams * np.uint32(0x9E3779B1)) >> np.uint32(20), minlength=SLOTS)


def _sections(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first byte and end of every section. Those of one text are about
    equally long and share two bytes, so that no trigram is lost."""
    sizes = np.diff(offsets)
    parts = np.maximum(-(-sizes // SECTION), 1)
    text = np.repeat(np.arange(len(sizes)), parts)
    k = np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = offsets[text] + sizes[text] * k // parts[text]
    ends = offsets[text] + sizes[text] * (k + 1) // parts[text] + 2
    return text, starts, np.minimum(ends, offsets[text + 1])


def _vectors(data: np.ndarray, offsets: np.ndarray, weights: np.ndarray,
             size: int = 512) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Texts and vectors of all sections in order, ``size`` at a time."""
    text, starts, ends = _sections(offsets)
    for at in range(0, len(text), size):
        out = np.stack([slot_counts(data[i:j]) for i, j in zip(starts[at:at + size], ends[at:at + size])])
        out = np.log1p(out.astype(np.float32)) * weights
        yield text[at:at + size], out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def _add_by_text(total: np.ndarray, text: np.ndarray, rows: np.ndarray) -> None:
    """Add the rows of each text, which stand together, to its row of ``total``."""
    heads = np.flatnonzero(np.diff(text, prepend=-1))
    total[text[heads]] += np.add.reduceat(rows, heads, axis=0)


def _slot_frequencies(texts: DataFrame) -> tuple[np.ndarray, dict[str, int]]:
    """In how many sections of the learning texts each slot occurs, after them
    the number of sections; and texts per language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS + 1, dtype=np.int64)
        for batch in batches:
            data, offsets = text_buffer(batch.column(0))
            _, starts, ends = _sections(offsets)
            for i, j in zip(starts, ends):
                total[:SLOTS] += slot_counts(data[i:j]) > 0
            total[SLOTS] += len(starts)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(SLOTS + 1, dtype=np.int32)), pa.array(total)],
                                         ["slot", "n"])

    found = np.zeros(SLOTS + 1)
    for r in texts.select("text").mapInArrow(count, "slot int, n long").groupBy("slot").sum("n").collect():
        found[r[0]] = r[1]
    return found, {r["lang"]: r["count"] for r in texts.groupBy("lang").count().collect()}


def _clusters(x: np.ndarray, k: int, turns: int = 12) -> np.ndarray:
    """Spherical k-means, started from texts far from each other."""
    chosen = [x.mean(axis=0)]
    for _ in range(k - 1):
        chosen.append(x[np.argmin((x @ np.stack(chosen).T).max(axis=1))])
    centres = np.stack(chosen)
    for _ in range(turns):
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
        near = np.argmax(x @ centres.T, axis=1)
        centres = np.stack([x[near == j].mean(axis=0) if (near == j).any() else centres[j] for j in range(k)])
    return centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", clusters: int = 4,
                    per_language: int = 1000) -> LanguageModel:
    """Learn from the rows that have a text with a letter and a language.
    Centroids come from at most ``per_language`` different texts of each
    language, those with the smallest hashes; everything else is counted over
    all rows. Without such rows the model knows no language."""
    texts = (docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
             .where(F.col("lang").isNotNull() & F.col("text").rlike(_HAS_LETTER)))
    found, sizes = _slot_frequencies(texts)
    if not sizes:
        return LanguageModel(np.ones(SLOTS), np.zeros((0, SLOTS), np.float32), [])
    weights = (np.log((1 + found[SLOTS]) / (1 + found[:SLOTS])) + 1).astype(np.float32)
    hashed = texts.select("lang", "text", F.xxhash64("text").alias("hash"))
    chosen = hashed.select("lang", "hash").distinct()
    for parts in (4096, 64, 1):  # the smallest of each part first, since one language may hold most texts
        place = F.row_number().over(Window.partitionBy("lang", F.pmod("hash", F.lit(parts))).orderBy("hash"))
        chosen = chosen.withColumn("place", place).where(F.col("place") <= per_language).select("lang", "hash")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()  # copies of a text add nothing
        for batch in batches:
            keys = list(zip(batch["lang"].to_pylist(), batch["hash"].to_pylist()))
            new = [i for i, key in enumerate(keys) if not (key in seen or seen.add(key))]
            for i in new:
                data, offsets = text_buffer(batch["text"].slice(i, 1))
                x = sum(vectors.sum(axis=0) for _, vectors in _vectors(data, offsets, weights))
                x = (x / max(np.linalg.norm(x), 1e-9)).astype(np.float32)
                yield pa.RecordBatch.from_arrays([batch["lang"].slice(i, 1), batch["hash"].slice(i, 1),
                                                  pa.array([x], pa.list_(pa.float32()))], ["lang", "hash", "x"])

    # Few pairs of language and hash, so the texts are picked without a shuffle.
    sample = (hashed.join(F.broadcast(chosen), ["lang", "hash"], "left_semi")
              .mapInArrow(describe, "lang string, hash long, x array<float>").dropDuplicates(["lang", "hash"]))

    def cluster(rows: pd.DataFrame) -> pd.DataFrame:
        x = np.stack(rows.sort_values("hash")["x"].to_list())
        centres = _clusters(x, min(clusters, len(x)))
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centre": list(centres.astype(np.float32))})

    rows = sample.groupBy("lang").applyInPandas(cluster, "lang string, centre array<float>").collect()
    rows.sort(key=lambda r: r["lang"])
    return LanguageModel(weights, np.array([r["centre"] for r in rows], dtype=np.float32),
                         [r["lang"] for r in rows])


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                       text_col: str = "text", least: float = 1.3) -> DataFrame:
    """``doc_id, lang_pred, score, rejected`` of every whole text. ``score``
    is the best cosine, the mean over the text's sections. Null texts and texts
    without a letter are ``und`` with score 0 and rejected. A section is far
    from every language when its cosine is below ``least`` times what its
    trigrams would reach in random slots. A text with more than half of its
    sections far keeps its nearest language but is marked ``rejected``,
    whatever its length."""
    languages = sorted(set(model.languages))
    firsts = [model.languages.index(lang) for lang in languages]
    names = np.array([*languages, "und"], dtype=object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 512):
                batch = whole.slice(at, 512)
                data, offsets = text_buffer(batch.column(1))
                best, score = np.full(len(batch), len(names) - 1), np.zeros(len(batch))
                far = np.ones(len(batch), dtype=bool)
                if model.languages:
                    cosines = np.zeros((len(batch), len(languages)))
                    votes = np.zeros((len(batch), 2))  # sections that are far, and all
                    for text, x in _vectors(data, offsets, model.weights):
                        found = x @ model.centroids.T
                        usual = x.sum(axis=1) * model.centroids.mean(axis=1)[found.argmax(axis=1)]
                        _add_by_text(cosines, text, np.maximum.reduceat(found, firsts, axis=1))
                        _add_by_text(votes, text, np.stack([found.max(axis=1) < least * usual, np.ones(len(x))], axis=1))
                    cosines /= votes[:, 1:]
                    near = cosines.argmax(axis=1)
                    letters = batch.column(2).to_numpy(zero_copy_only=False)
                    best = np.where(letters, near, best)
                    score = np.where(letters, np.clip(cosines.max(axis=1), 0, 1), 0).astype(np.float64)
                    far = ~letters | (2 * votes[:, 0] > votes[:, 1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).cast(pa.int64()), pa.array(names[best], pa.string()), pa.array(score),
                     pa.array(far)], ["doc_id", "lang_pred", "score", "rejected"])

    letters = F.coalesce(F.col(text_col).rlike(_HAS_LETTER), F.lit(False))
    return (docs.select(F.col(id_col), F.col(text_col), letters)
            .mapInArrow(predict, "doc_id long, lang_pred string, score double, rejected boolean"))
