"""Exact deduplication of whole texts, in DataFrame operations only.

Copies are combined in three steps, and each compares the texts themselves:
within the task that reads them, among tasks that share a salt, and among the
salts' winners. However many copies a text has, no task meets more than one
per salt of it in the last step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     salts: int = 16) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept,
    text_sha256``. Texts are equal when identical, null counts as empty, and
    the row with the largest id of equal texts stays. Other columns of
    ``docs`` play no part; an empty table gives no rows."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    digest = [F.unhex(F.sha2("text", 256)).alias("sha"), F.xxhash64("text").alias("check")]
    # Rows of one task share a salt, so Spark's partial aggregation drops its copies before the shuffle.
    salted = (rows.select(*digest, "text", "doc_id", (F.spark_partition_id() % salts).alias("salt"))
              .groupBy("sha", "check", "salt", "text")
              .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n")))
    groups = (salted.groupBy("sha", "check", "text")
              .agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
              .drop("text"))
    return (rows.select("doc_id", *digest).join(groups, ["sha", "check"])
            .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("sha")).alias("text_sha256")))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without all but one row of each text, columns unchanged."""
    kept = duplicate_groups(docs, id_col, text_col).where("kept").select(F.col("doc_id").alias(id_col))
    return docs.join(kept, id_col, "left_semi").select(*docs.columns)
