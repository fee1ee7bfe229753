"""Exact duplicates, packing, token counts, mixing, languages and quality."""

import ast
import hashlib
import os
import pydoc_data.topics
import random
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pulcro.llm import language, mixing, packing, quality, token_counts
from pulcro.llm.exact_dedup import duplicate_groups
from pulcro.llm.tokens import read_definition

SCHEMA = "doc_id long, text string"


def test_exact_duplicates(spark):
    texts = ["a", "A", "a ", "", None, "b\n", "long " * 5000]
    rows = [(i, random.Random(i).choice(texts)) for i in range(60)]
    groups = defaultdict(list)
    for i, t in rows:
        groups[t or ""].append(i)
    want = {(i, max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]),
             hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows}
    # a clashing name in another column plays no part
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("keep_id", F.lit("x")).repartition(5)
    assert {tuple(r) for r in duplicate_groups(docs).collect()} == want
    assert duplicate_groups(docs.limit(0)).isEmpty()


def test_packing_leaves_no_gaps(spark):
    rng = random.Random(1)
    lengths = [rng.choice([100, 7, 99, 55, rng.randint(1, 100)]) for _ in range(800)]
    pieces = spark.createDataFrame([(i, 0, n) for i, n in enumerate(lengths)],
                                   "doc_id long, piece int, length long")
    places = defaultdict(list)
    for r in packing.pack_pieces(pieces, 100).collect():
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    assert sorted(n for p in places.values() for _, n in p) == sorted(lengths)
    for found in places.values():
        at = 0
        for offset, n in sorted(found):
            assert offset == at
            at += n
        assert at <= 100
    # 55, 99 and 100 never share a sequence: a lower bound next to the sum
    assert len(places) <= 1.02 * max(-(-sum(lengths) // 100), sum(n > 50 for n in lengths))
    assert packing.pack_pieces(pieces.limit(0), 100).isEmpty()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer files")
def test_token_counts_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer

    definition = read_definition(None, "byte_bpe_50k.json")
    plain = Tokenizer.from_str(definition)
    rng = random.Random(2)
    parts = ["word", " ", "  ", "\n", "é", "日本", "1234", "don't", "x" * 300, "<|endoftext|>", "!?"]
    texts = [None, "", *("".join(rng.choices(parts, k=k)) for k in (1, 5, 50, 500, 3000)), "a" * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"])
           for r in token_counts.count_tokens(docs, definition, chunk=1000, overlap=16).collect()}
    assert got == {i: (len((t or "").encode()), len(plain.encode(t or "", add_special_tokens=False).ids))
                   for i, t in enumerate(texts)}


def test_mix_meets_its_weights(spark):
    # half of the rows come from one source; "small" runs out after four epochs
    docs = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.expr("CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 100 = 1 THEN 'small' END")
        .alias("source"))
    mix = mixing.mix_sources(docs, {"source": docs["source"]}, F.lit(10), {"source": {"hot": 1, "small": 2}})
    got = {r["source"]: r["n"] for r in mix.groupBy("source").agg(F.sum(F.expr("epochs * n_tokens")).alias("n")).collect()}
    assert mix.count() == 4000 and got["small"] == 4 * 40 * 10
    assert abs(got["hot"] - 9200) <= 20 and abs(got["(none)"] - 9200) <= 20


def test_languages_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.learn_languages(docs.where(~held_out))
    found = language.identify_languages(docs.where(held_out), model).join(docs.select("doc_id", "lang"), "doc_id")
    judged = found.where("lang IS NOT NULL AND lang_pred <> 'und'").select(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert judged > 0.9
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, "½ ²"), (5, "Ⅷ")], SCHEMA)
    assert {(r["lang_pred"], r["score"]) for r in language.identify_languages(odd, model).collect()} == {("und", 0.0)}


def test_long_texts_keep_their_language(spark):
    # real English: the language manual to learn from, and the library's docstrings as one long text
    prose = []
    for path in sorted(Path(os.__file__).parent.glob("*.py")) + sorted(Path(os.__file__).parent.glob("[a-r]*/*.py")):
        if "site-packages" not in path.parts and "test" not in str(path):
            prose += [ast.get_docstring(x) or "" for x in ast.walk(ast.parse(path.read_bytes()))
                      if isinstance(x, (ast.Module, ast.ClassDef, ast.FunctionDef))]
    book = "\n".join(prose)[:1_000_000]
    assert len(book) == 1_000_000
    noise = "".join(random.Random(4).choices("abcdefghijklmnopqrstuvwxyz  ", k=1_000_000))  # made up for the test
    learned = [(i, text, "en") for i, text in enumerate(pydoc_data.topics.topics.values())]
    docs = spark.createDataFrame([(1, book), (2, noise), (3, book[:3000]), (4, noise[:3000])], SCHEMA)
    for rows in learned, [(0, "\n".join(text for _, text, _ in learned), "en")]:
        model = language.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
        found = language.identify_languages(docs, model).collect()
        assert {r["doc_id"]: (r["lang_pred"], r["rejected"]) for r in found} == {
            1: ("en", False), 2: ("en", True), 3: ("en", False), 4: ("en", True)}


def test_quality_of_unlabelled_documents(spark):
    # made-up texts: good ones are words, bad ones symbols
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(["river", "stone", "light", "house"] if i % 2 else ["$$", "##1", "@@!", "x0x"], k=30)),
             None, "web") for i in range(400)]
    docs = spark.createDataFrame([*rows, (400, None, None, None)], "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    kept = {r["doc_id"]: r["kept"] for r in quality.score_quality(docs, labels).collect()}
    assert not kept.pop(400) and all(kept[i] == bool(i % 2) for i in range(200, 400))
    unknown = quality.score_quality(docs, labels.where("quality = 1")).where("NOT kept").collect()
    assert [r["doc_id"] for r in unknown] == [400]


def test_language_of_few_texts(spark):
    """Three made-up texts, repeated ten thousand times, are enough to know a
    language beside a common one."""
    rng = random.Random(5)
    rare = [" ".join(rng.choices(["der", "und", "straße", "nicht", "ein", "fluss", "über"], k=40)) for _ in range(3)]
    common = [" ".join(rng.choices(["the", "and", "river", "not", "with", "stone", "over"], k=40)) for _ in range(500)]
    rows = spark.createDataFrame([(t, "de") for t in rare] + [(t, "en") for t in common], "text string, lang string")
    copies = rows.where("lang = 'de'").crossJoin(spark.range(10_000)).select("text", "lang")
    model = language.learn_languages(rows.unionByName(copies))
    assert set(model.languages) == {"de", "en"}
    docs = spark.createDataFrame([(1, "ein fluss und nicht der"), (2, "the river and the stone")], SCHEMA)
    assert {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(docs, model).collect()} == {1: "de", 2: "en"}


def test_quality_learns_from_all_unlabelled_documents(spark):
    """A made-up source without labels. Half of its documents hold labelled
    words beside words of its own; the others, at the end of the table, only
    its own, which can be told apart only after learning from the first half."""
    rng = random.Random(8)
    labelled = {1: ["river", "stone", "light"], 0: ["$$", "##1", "@@!"]}
    own = {1: ["maison", "jardin", "soleil"], 0: ["%%q", "=9=", "~~~"]}
    rows = [(i, " ".join(rng.choices(labelled[i % 2], k=30)), "en", "web") for i in range(300)]
    rows += [(i, " ".join(rng.choices(labelled[i % 2] + own[i % 2], k=30)), "fr", "book") for i in range(300, 3000)]
    rows += [(i, " ".join(rng.choices(own[i % 2], k=30)), "fr", "book") for i in range(3000, 3400)]
    docs = spark.createDataFrame(rows + rows[:5], "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, quality int")
    found = quality.score_quality(docs, labels)
    wrong = found.where("doc_id >= 300 and kept <> (doc_id % 2 = 1)").count()
    assert found.count() == len(rows) + 5 and wrong < 0.01 * len(rows)
    assert quality.score_quality(docs.limit(0), labels).collect() == []
