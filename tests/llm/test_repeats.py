"""Repeated passages and lines against plain searches of all places."""

import hashlib
import random
import re

import pytest

from pulcro.llm import queries
from pulcro.llm.line_dedup import drop_repeated_lines, repeated_lines
from pulcro.llm.substrings import repeated_passages

SCHEMA = "doc_id long, text string"


def _without_passages(rows, window):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    places = {}
    for i, w in words.items():
        for k in range(len(w) - window + 1):
            places.setdefault(tuple(w[k:k + window]), []).append((i, k))
    gone = {i: set() for i in words}
    for found in places.values():
        for i, k in found if len(found) > 1 else ():
            gone[i].update(range(k, k + window))
    return {i: (len(w), len(gone[i]), hashlib.sha256(
        " ".join(x for k, x in enumerate(w) if k not in gone[i]).encode()).hexdigest()) for i, w in words.items()}


@pytest.mark.parametrize("window", [35, 6, 1])
def test_passages_equal_plain_search(spark, window):
    r = random.Random(window)
    words = [f"w{i}" for i in range(3000)]
    passages = [r.choices(words, k=n) for n in (window - 1, window, window + 1, 3 * window)]
    texts = []
    for _ in range(60):
        text = r.choices(words, k=r.randint(0, 120))
        for _ in range(r.randint(0, 2)):
            at = r.randint(0, len(text))
            text[at:at] = r.choice(passages)
        texts.append(" ".join(text))
    texts += [texts[3], "a " * 100, "", None, " \n", "é b " * 50, texts[5].replace(" ", "\n\t")]
    rows = list(zip(r.sample(range(1000), len(texts)), texts))
    found = repeated_passages(spark.createDataFrame(rows, SCHEMA), window).collect()
    assert {x[0]: tuple(x[1:]) for x in found} == _without_passages(rows, window)


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("edits", [0, 1, 2, 3])
def test_lines_equal_all_pairs(spark, edits):
    r = random.Random(edits)
    lines = ["".join(r.choices("abc ", k=r.randint(4, 14))) for _ in range(40)]
    for _ in range(60):
        line = list(r.choice(lines))
        for _ in range(r.randint(0, 4)):
            at = r.randrange(len(line))
            line[at:at + r.randint(0, 1)] = r.choices("abc", k=r.randint(0, 1))
        lines.append("".join(line) or "a")
    r.shuffle(lines)
    rows = [(i, "\n".join(lines[4 * i:4 * i + 4])) for i in range(25)] + [(90, None), (91, "")]
    flat = [(i, k, line) for i, t in rows for k, line in enumerate((t or "").split("\n")) if line]
    want = {i: [] for i, _ in rows}
    for n, (i, k, line) in enumerate(flat):
        if any(line == x or min(len(line), len(x)) >= 5 and _edits(line, x) <= edits for _, _, x in flat[:n]):
            want[i].append(k)
    docs = spark.createDataFrame(rows, SCHEMA)
    found = repeated_lines(docs, edits, least_chars=5)
    assert {x["doc_id"]: x["removed"] for x in found.collect()} == want
    if edits == 1:
        left = {x["doc_id"]: x["text"] for x in drop_repeated_lines(docs, found).collect()}
        assert left == {i: t if t is None else "\n".join(x for k, x in enumerate(t.split("\n")) if k not in want[i])
                        for i, t in rows}


def test_many_lines_that_resemble_each_other(spark):
    """More variants of one line than one task compares, and copies of them."""
    r = random.Random(5)
    lines = [f"Order number {r.randrange(10 ** 7):07} has left our house" for _ in range(1200)]
    rows = [(i, "\n".join(lines[3 * i:3 * i + 3])) for i in range(400)] + [(i, lines[7]) for i in range(400, 700)]
    want = {i: [] for i, _ in rows}
    flat = [(i, k, line[13:20]) for i, t in rows for k, line in enumerate(t.split("\n"))]
    for n, (i, k, line) in enumerate(flat):
        if any(sum(a != b for a, b in zip(line, x)) <= 2 or _edits(line, x) <= 2 for _, _, x in flat[:n][:1200]):
            want[i].append(k)
    found = repeated_lines(spark.createDataFrame(rows, SCHEMA).repartition(8), 2)
    assert {x["doc_id"]: x["removed"] for x in found.collect()} == want


@pytest.mark.parametrize("edits", [2, 3])
def test_edits_in_lines_of_all_lengths(spark, edits):
    """A line of every length, and one that differs by exactly the edits
    allowed, or by one more. Letters in order make moves visible."""
    r = random.Random(edits)
    rows, want = [], {}
    for size in [*range(20, 75), *range(125, 132), *range(254, 262), *range(382, 388)]:
        line = "".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=size))
        for much in (edits, edits + 1):
            near = list(line)
            for at in r.sample(range(size), much):
                near[at] = r.choice(["", near[at] + "1", "2"])
            near = "".join(near)
            rows.append((len(rows), f"{line}{much}\n{near}{much}"))
            want[rows[-1][0]] = _edits(line, near) <= edits
    found = {x["doc_id"]: x["removed"] for x in repeated_lines(spark.createDataFrame(rows, SCHEMA), edits).collect()}
    assert {i for i, gone in found.items() if 1 in gone} >= {i for i, near in want.items() if near}
    assert all(want[i] for i, gone in found.items() if 1 in gone and i % 2 == 0)


def test_short_lines_repeat_exactly(spark):
    docs = spark.createDataFrame([(1, "Home\n\nAbout us"), (2, "Hone\n\nHome\n}\n}"), (3, "About us")], SCHEMA)
    assert {r["doc_id"]: r["removed"] for r in repeated_lines(docs).collect()} == {1: [], 2: [2, 4], 3: [0]}


def test_replaced_word_is_a_repeat(spark, tmp_path):
    docs = [(1, "Read more about the river here"), (2, "Read more about our river here\nRead less of that river here")]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert {r["doc_id"]: r["removed"] for r in queries.repeated_lines(spark, str(tmp_path)).collect()} == {1: [], 2: [0]}


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repeated_passages(none).collect() == [] and repeated_lines(none).collect() == []
