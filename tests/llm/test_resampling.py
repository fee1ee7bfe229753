"""The draw against a plain version over lists of words."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from pulcro.llm.resampling import ranked, resample, take_drawn


def _features(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(f.encode()) % 10000 for f in runs]


def _plain(docs, target):
    counts = [Counter(b for _, text in texts for b in _features(text)[1]) for texts in (docs, target)]
    s_all, t_all = (sum(c.values()) for c in counts)
    out, able = {}, []
    for i, text in docs:
        words, found = _features(text)
        gains = [math.floor(1000 * math.log((counts[1][b] + 1) * (s_all + 10000) / ((counts[0][b] + 1) * (t_all + 10000))))
                 for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[i] = [len(found), weight, score, None]
        if words >= 20:
            able.append((-score, i))
    for rank, (_, i) in enumerate(sorted(able)[:25 * len(able) // 100], 1):
        out[i][3] = rank
    return {i: tuple(row) for i, row in out.items()}


def _tables(spark, docs, target):
    return (spark.createDataFrame([(t, i, 5) for i, t in docs], "text string, doc_id long, rank int").repartition(5),
            spark.createDataFrame(target, "item_id long, text string"))


def test_same_as_plain_draw(spark):
    rng = random.Random(2)
    words = ["Haus", "MAÑANA", "x1", "and", "été", "o'clock", "Straße", "the", "7", "ÀB", "end.", "日本語"]
    docs = [(i * 3 - 40, " ".join(rng.choices(words[i % 6:], k=rng.randrange(60)))) for i in range(400)]
    docs += [(5001, None), (5002, ""), (5003, "?!"), (5004, docs[0][1] * 200), (5005, docs[0][1] * 200)]
    target = [(i, " ".join(rng.choices(words[:4], k=30))) for i in range(20)] + [(99, None)]
    table, wanted = _tables(spark, docs, target)
    drawn = resample(table, wanted)
    assert {r[0]: tuple(r[1:]) for r in drawn.collect()} == _plain(docs, target)
    taken = take_drawn(table, drawn)
    assert taken.columns == table.columns and taken.count() == drawn.where("rank is not null").count() > 50


def test_without_documents_or_target(spark):
    docs = [(i, "word " * (i + 15)) for i in range(20)]
    table, target = _tables(spark, docs, [])
    assert {r[0]: tuple(r[1:]) for r in resample(table, target).collect()} == _plain(docs, [])
    assert resample(table.limit(0), target).collect() == []


def test_ranks_over_many_segments(spark):
    """Half of the scores are equal, so ids decide across segments."""
    scores = spark.range(90_000).selectExpr("id * 31 % 90001 as doc_id", "if(id % 2 = 0, 5, id % 1000) as score")
    found = [tuple(r) for r in ranked(scores.repartition(7), 90_000).select("rank", "score", "doc_id").collect()]
    rows = sorted(((r["score"], r["doc_id"]) for r in scores.collect()), key=lambda r: (-r[0], r[1]))
    assert sorted(found) == [(n, *row) for n, row in enumerate(rows, 1)]
