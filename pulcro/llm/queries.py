"""The training-data jobs over a folder of tables, with production settings.

Each takes the session and the folder that holds ``documents.parquet`` and
its companions, and returns one row per document, piece or vector.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulcro.llm import (
    clustering, embeddings, exact_dedup, fingerprints, jaccard, language, line_dedup, mixing, packing, quality,
    resampling, substrings, token_counts)
from pulcro.llm.tokens import read_definition

#: Target weights of the default mix; sources weigh the same.
MIX_WEIGHTS = {"domain": {"snippet": 0.1, "article": 0.6, "book": 0.3},
               "lang": {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}}


def documents(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/documents.parquet")


def pack_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return packing.pack_documents(documents(spark, base), read_definition(None, "word_bpe_49k.json"))


def exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Which document stays of every set of identical texts."""
    return exact_dedup.duplicate_groups(documents(spark, base))


def count_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and byte-level tokens of every document."""
    return token_counts.count_tokens(documents(spark, base), read_definition(None, "byte_bpe_50k.json"))


def mix_levels(docs: DataFrame) -> dict[str, Column]:
    """The source tree: the kind of document by its length, its language and
    its source."""
    size = F.coalesce(F.length("text"), F.lit(0))
    domain = F.when(size < 600, "snippet").when(size < 6000, "article").otherwise("book")
    return {"domain": domain, "lang": docs["lang"], "source": docs["source"]}


def mix_sources(spark: SparkSession, base: str) -> DataFrame:
    """How often a mix of half the corpus takes each document."""
    docs = documents(spark, base)
    return mixing.mix_sources(docs, mix_levels(docs), mixing.word_count(docs["text"]), MIX_WEIGHTS)


def identify_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = documents(spark, base)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.learn_languages(docs.where(~held_out))
    return (language.identify_languages(docs, model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"))


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents linked by 85 % common four-word shingles."""
    return jaccard.similar_documents(documents(spark, base), length=4, percent=85)


def similar_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Embeddings of one label linked by a cosine of at least 0.93."""
    return embeddings.similar_vectors(spark.read.parquet(f"{base}/embeddings.parquet"))


def score_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones."""
    return quality.score_quality(documents(spark, base), spark.read.parquet(f"{base}/labels.parquet"))


def repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines of every document that an earlier line repeats up to three edits,
    which covers a short word that was replaced."""
    return line_dedup.repeated_lines(documents(spark, base), edits=3)


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without passages of 35 words that
    occur more than once."""
    return substrings.repeated_passages(documents(spark, base))


def fingerprint_texts(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint of every document, its likeness to the next document and to
    a form of itself whose last half comes from there."""
    return fingerprints.fingerprint_documents(documents(spark, base))


def cluster_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The embeddings of 64 components in 16 clusters after three rounds."""
    return clustering.cluster_vectors(spark.read.parquet(f"{base}/embeddings.parquet"))


def draw_like_benchmark(spark: SparkSession, base: str) -> DataFrame:
    """A quarter of the documents of 20 words or more, drawn to resemble the
    benchmark texts."""
    return resampling.resample(documents(spark, base), spark.read.parquet(f"{base}/benchmark.parquet"))
