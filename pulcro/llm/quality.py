"""Document quality by co-training two views.

One classifier reads the text (its byte trigrams), the other the page's
metadata (language, source, size and line layout). Both start from labelled
documents. In each round both judge all unlabelled ones, and what one is surest
of becomes training material for the other. Each view is then calibrated on labelled documents kept aside, and their evidence is added up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulcro.llm.words import text_buffer

_SLOTS = 1024
_PAGE_SLOTS = 256


def _text_view(data: np.ndarray) -> np.ndarray:
    """Weights of one text's hashed trigrams, length one."""
    b = data.astype(np.uint32)
    grams = (b[:-2] * np.uint32(0x01000193) ^ b[1:-1]) * np.uint32(0x01000193) ^ b[2:]
    x = np.log1p(np.bincount((grams * np.uint32(0x9E3779B1)) >> np.uint32(22), minlength=_SLOTS))
    return x / max(np.linalg.norm(x), 1e-9)


def _page_view(data: np.ndarray, lang: str | None, source: str | None) -> np.ndarray:
    """Language and source in hashed slots, then size and line layout."""
    x = np.zeros(_PAGE_SLOTS + 4)
    for name in (f"lang={lang}", f"source={source}"):
        h = 0
        for c in name.encode():
            h = (h * 31 + c) % 1_000_003
        x[h % _PAGE_SLOTS] += 1
    lines = np.diff(np.flatnonzero(np.concatenate(([True], data == 10, [True]))))
    x[-4:] = [np.log1p(len(data)) / 10, np.log1p(len(lines)) / 5, np.log1p(lines.mean()) / 5,
              np.log1p(lines.std()) / 5]
    return x


def _views(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_buffer(batch["text"])
    texts = [data[offsets[i]:offsets[i + 1]] for i in range(len(batch))]
    pages = [_page_view(t, lang, source) for t, lang, source in
             zip(texts, batch["lang"].to_pylist(), batch["source"].to_pylist())]
    return np.stack([_text_view(t) for t in texts]).astype(np.float32), np.stack(pages).astype(np.float32)


class _Logistic:
    """Logistic regression by accelerated gradient steps, classes balanced."""

    def __init__(self, x: np.ndarray, y: np.ndarray, turns: int = 100, penalty: float = 1e-5):
        weight = np.where(y == 1, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9)) / len(y)
        weight, y = weight.astype(np.float32), y.astype(np.float32)
        w = past = np.zeros(x.shape[1] + 1, dtype=np.float32)
        rate = np.float32(4 / (1 + float(np.einsum("ij,ij->i", x, x).max())))
        for turn in range(turns):
            ahead = w + np.float32(turn / (turn + 3)) * (w - past)
            error = weight * (1 / (1 + np.exp(-(x @ ahead[:-1] + ahead[-1]))) - y)
            past, w = w, ahead - rate * (np.append(x.T @ error, error.sum()) + np.float32(penalty) * ahead)
        self.w, self.scale, self.shift = w, 1.0, 0.0

    def margin(self, x: np.ndarray) -> np.ndarray:
        return self.scale * (x @ self.w[:-1] + self.w[-1]) + self.shift

    def calibrate(self, x: np.ndarray, y: np.ndarray) -> None:
        """Make the margin the log-odds seen on labelled documents."""
        m = self.margin(x)
        a, b = 1.0, 0.0
        for _ in range(30):  # Newton steps on scale and shift, held back a little
            p = 1 / (1 + np.exp(-np.clip(a * m + b, -30, 30)))
            v, g = np.maximum(p * (1 - p), 1e-6), y - p
            h = np.array([[(v * m * m).sum() + 1, (v * m).sum()], [(v * m).sum(), v.sum() + 1e-3]])
            da, db = np.linalg.solve(h, [(g * m).sum() - (a - 1), g.sum()])
            a, b = a + np.clip(da, -2, 2), b + np.clip(db, -2, 2)
        self.scale, self.shift = max(a, 0.0), b


_SAMPLE = "doc_id long, text_view array<float>, page_view array<float>"


def _described(rows: DataFrame) -> tuple[list[int], tuple[np.ndarray, np.ndarray]]:
    """Ids and both views of a few documents, by ascending id."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *(
                    pa.array(list(x), pa.list_(pa.float32())) for x in _views(batch))], ["doc_id", "text_view", "page_view"])

    seen = rows.mapInArrow(describe, _SAMPLE).toArrow().sort_by("doc_id")
    sizes = (_SLOTS, _PAGE_SLOTS + 4)
    return seen["doc_id"].to_pylist(), tuple(
        seen[c].combine_chunks().flatten().to_numpy().reshape(-1, size)
        for c, size in zip(("text_view", "page_view"), sizes))


def _surest(rows: DataFrame, known: DataFrame, models: list[_Logistic], taken: list[list[int]], turn: int,
            parts: int, bad: int) -> list[dict[int, int]]:
    """What each view is surest of: a label for one document in each of
    ``parts`` random parts of ``rows`` without those in ``known``, 0 in the first
    ``bad`` of them, 1 in the others. ``taken`` are the ids that the other view
    was given before. The texts stay where they are; only margins are joined."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1024):
                batch = whole.slice(at, 1024)
                ids = batch["doc_id"].to_numpy()
                found = [pa.array(m.margin(x).astype(np.float64), mask=np.isin(ids, old))
                         for m, x, old in zip(models, _views(batch), taken)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *found], ["doc_id", "m0", "m1"])

    part = F.pmod(F.xxhash64(F.lit(turn), "doc_id"), F.lit(parts)).alias("part")
    ends = [f(F.struct(m, "doc_id")).alias(f"{name}{i}") for i in (0, 1) for name, f in (("low", F.min), ("high", F.max))
            for m in [F.when(F.col(f"m{i}").isNotNull(), F.col(f"m{i}"))]]
    margins = rows.mapInArrow(judge, "doc_id long, m0 double, m1 double").join(known, "doc_id", "left_anti")
    rows = margins.where("m0 is not null and m1 is not null").groupBy(part).agg(*ends).collect()  # one row per part
    return [{r[f"{'low' if r['part'] < bad else 'high'}{i}"]["doc_id"]: int(r["part"] >= bad) for r in rows}
            for i in (0, 1)]


def co_train(rows: DataFrame, marks: DataFrame, sample_rows: int, rounds: int = 4, share: float = 0.05,
             most: int = 400) -> tuple[list[_Logistic], float]:
    """The two calibrated classifiers and the log-odds of a good document, or
    no classifiers if the labels don't hold both classes.

    About ``sample_rows`` labelled documents, chosen by hash, are learned from.
    In each round every unlabelled document with a text is judged, and each view
    passes on ``share`` of them, ``most`` at most, good and bad in the
    proportion of the labels."""
    total = marks.count()
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    chosen = marks.where(place <= int(min(1.0, sample_rows / max(total, 1)) * (1 << 30)))
    label = {r["doc_id"]: r["y"] for r in chosen.collect()}
    ids, views = _described(rows.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi"))
    y = np.array([label[i] for i in ids], dtype=np.int64)
    if len(set(y.tolist())) < 2:
        return [], 0.0
    texts, known = rows.where("text <> ''"), marks.select("doc_id")
    parts = min(most, int(texts.select("doc_id").join(known, "doc_id", "left_anti").count() * share))
    good = float(np.clip(y.mean(), 1e-3, 1 - 1e-3))
    learn = np.ones(len(y), dtype=bool)
    learn[np.argsort(y, kind="stable")[::4]] = False  # a quarter of each class is kept aside
    given = [(x[learn], y[learn]) for x in views]
    taken: list[list[int]] = [[], []]
    for turn in range(rounds + 1):
        models = [_Logistic(*g) for g in given]
        if turn == rounds or not parts:
            break
        sure = _surest(texts, known, models, taken, turn, parts, round(parts * (1 - good)))
        wanted = rows.sparkSession.createDataFrame([(i,) for i in {*sure[0], *sure[1]}], "doc_id long")
        found, fresh = _described(texts.join(F.broadcast(wanted), "doc_id", "left_semi"))
        for i, labels in enumerate(sure):
            at = [n for n, doc in enumerate(found) if doc in labels]
            x, old = given[1 - i]
            given[1 - i] = (np.concatenate([x, fresh[1 - i][at]]), np.concatenate([old, [labels[found[n]] for n in at]]))
            taken[i] += labels
    for model, x in zip(models, views):
        model.calibrate(x[~learn], y[~learn])
    return models, float(np.log(good / (1 - good)))


def score_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 8000, id_col: str = "doc_id",
                  text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                  label_col: str = "quality", keep_from: float = 0.5) -> DataFrame:
    """``doc_id, text_score, page_score, score, kept`` for every document:
    the probability of being good by text, by page and by both.

    Learned from about ``sample_rows`` labelled documents and all unlabelled
    ones (see ``co_train``); every document is scored whole. Null and empty
    texts score 0. If the labels don't hold both classes, nothing can be learned
    and every other document scores 0.5 and is kept."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       F.col(lang_col).cast("string").alias("lang"), F.col(source_col).cast("string").alias("source"))
    marks = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
             .groupBy(F.col(id_col).cast("long").alias("doc_id")).agg(F.max(label_col).cast("int").alias("y")))
    models, prior = co_train(rows.where("doc_id is not null"), marks, sample_rows)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1024):
                batch = whole.slice(at, 1024)
                odds = np.zeros((3, len(batch)))
                if models:
                    odds[:2] = [m.margin(x) for m, x in zip(models, _views(batch))]
                    odds[2] = odds[0] + odds[1] - prior
                p = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
                p[:, [not t for t in batch["text"].to_pylist()]] = 0
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, p)],
                                                 ["doc_id", "text_score", "page_score", "score"])

    return (rows.mapInArrow(score, "doc_id long, text_score double, page_score double, score double")
            .withColumn("kept", F.col("score") >= keep_from))
