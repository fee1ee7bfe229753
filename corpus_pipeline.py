"""From raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents its predecessor kept and the
folder of the other tables, and returns the documents it keeps with their
columns unchanged; the last returns the packed pieces with their tokens. Stages are written
and read again in between, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulcro.llm import exact_dedup, jaccard, language, mixing, packing, queries
from pulcro.llm.tokens import read_definition
from pulcro.session import scratch_path


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a letter and texts far from every language."""
    found = language.identify_languages(docs, language.learn_languages(docs))
    return docs.join(found.where("not rejected").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by similar five-word shingles."""
    return jaccard.drop_similar(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take half the words, by target weight. Copies were just removed, so
    no document is taken twice."""
    mix = mixing.mix_sources(docs, queries.mix_levels(docs), mixing.word_count(docs["text"]),
                             queries.MIX_WEIGHTS, max_epochs=1)
    return mixing.take_mix(docs, mix)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokens of what is left, in pieces with their places in sequences of
    2048 tokens."""
    return packing.pack_documents(docs, read_definition(None, "word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("mix", mixed),
    ("pack", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = queries.documents(spark, sf_dir)
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
