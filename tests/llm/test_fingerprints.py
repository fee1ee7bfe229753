"""Fingerprints against shingle sets and the edited texts written out."""

import hashlib
import random

from pyspark.sql import functions as F

from pulcro.llm import fingerprints as fp


def _shingles(text, n=5):
    words = (text or "").split()
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def _texts(n, seed=3):
    """Made-up texts, some of them sharing their first half with the one before."""
    rng, out = random.Random(seed), []
    for i in range(n):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.randrange(1, 600))]
        out.append(" ".join((out[-1].split()[:300] if i % 3 == 2 else []) + words))
    return out


def test_edited_texts_and_likeness(spark):
    texts = _texts(60) + [None, "", "ñandú 😀 x", "a b", "\n\t", "same text twice here now", "same text twice here now"]
    ids = random.Random(1).sample(range(-50, 10**12), len(texts))
    docs = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, texts)], "doc_id long, text string, next string")
    found = {r["doc_id"]: r for r in fp.fingerprint_documents(docs.repartition(5)).collect()}
    order = sorted(zip(ids, texts), key=lambda row: row[0], reverse=True)
    assert len(found) == len(ids)
    for (i, text), (_, after) in zip(order, order[1:] + order[:1]):
        text, after, row = text or "", after or "", found[i]
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert row["n_chars"] == len(text)
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        for other, likeness in ((edited, row["near_edited"]), (after, row["near_next"])):
            a, b = _shingles(text), _shingles(other)
            assert abs(likeness - (len(a & b) / len(a | b) if a | b else 1)) < 0.2
        assert abs(row["n_shingles"] - len(_shingles(text))) <= 0.5 * len(_shingles(text))
    assert len({found[i]["fingerprint"] for i, t in zip(ids, texts) if t == texts[-1]}) == 1


def test_one_document_and_none(spark):
    one = spark.createDataFrame([(7, "one two three")], "doc_id long, text string")
    row = fp.fingerprint_documents(one).first()
    assert row["near_next"] == 1.0 and row["edited_sha256"] == hashlib.sha256(b"one twoone tw"[:13]).hexdigest()
    assert fp.fingerprint_documents(one.limit(0)).collect() == []


def test_sketches_merge(spark):
    """The sketch of parts together is the sketch of all their shingles, and
    tells how much of a part lies in the whole."""
    texts = _texts(30, seed=8)
    rows = (spark.createDataFrame([(i % 2, t) for i, t in enumerate(texts)], "part int, text string")
            .withColumn("s", fp.sketch(F.col("text"))))
    merged = {r["part"]: r["s"] for r in fp.merge_groups(rows, "part", "s").collect()}
    for part in (0, 1):
        hashes = {h for r in rows.where(f"part = {part}")
                  .select(fp.sketch(F.col("text"), size=10**6).alias("h")).collect() for h in r["h"]}
        assert merged[part] == sorted(hashes)[:fp.SKETCH_SIZE]
    whole = spark.createDataFrame([(merged[0], merged[1])], "a array<long>, b array<long>")
    both = fp.merged(F.col("a"), F.col("b"))
    inside, count = whole.select(fp.containment(F.col("a"), both), fp.distinct_shingles(both)).first()
    truth = len(set().union(*map(_shingles, texts)))
    assert inside > 0.75 and abs(count - truth) < 0.35 * truth
