"""Similar documents against a comparison of all pairs."""

import random

import pytest

from pulcro.llm.jaccard import similar_documents

SCHEMA = "doc_id long, text string"


def _shingles(text, length):
    table = {c: c + 32 for c in range(65, 91)}
    words = [w for w in "".join(chr(table.get(ord(c), ord(c))) for c in text or "")
             .replace("\t", " ").replace("\n", " ").split(" ") if w]
    return {tuple(words[i:i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()


def _by_pairs(rows, length, percent):
    sets = {i: _shingles(t, length) for i, t in rows}
    label = {i: i for i in sets}

    def top(i):
        while label[i] != i:
            i = label[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                label[y] = x
    return {i: (len(sets[i]), top(i)) for i in sets}


def _made_up_rows(seed):
    r = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage = r.choices(words, k=30)
    rows = []
    for i in range(30):  # unrelated texts, half of them around one common passage
        rows.append(r.choices(words, k=r.randint(1, 60)) + passage * (i % 2))
    base = r.choices(words, k=80)
    for _ in range(60):  # one large group of near copies, near and beyond the threshold
        copy = list(base)
        for _ in range(r.randint(0, 6)):
            copy[r.randrange(len(copy))] = r.choice(words)
        rows.append(copy)
    texts = [" ".join(x) for x in rows]
    texts += [texts[0], texts[40].upper(), texts[40].replace(" ", "\n"), "", "  ", None, "one", "One", "a b", "A  b"]
    ids = r.sample(range(10_000), len(texts))
    return list(zip(ids, texts))


@pytest.mark.parametrize("seed, length, percent, group_words",
                         [(1, 4, 85, 500_000), (2, 4, 85, 600), (3, 5, 80, 900), (4, 2, 50, 500_000)])
def test_equals_all_pairs(spark, seed, length, percent, group_words):
    rows = _made_up_rows(seed)
    found = similar_documents(spark.createDataFrame(rows, SCHEMA), length, percent, group_words=group_words)
    assert {r[0]: (r[1], r[2]) for r in found.collect()} == _by_pairs(rows, length, percent)


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], SCHEMA)).collect() == []
