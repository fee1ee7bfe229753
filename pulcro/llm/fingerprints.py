"""Fingerprints of texts: the smallest hashes of their word shingles, in
DataFrame operations only.

The ``size`` smallest of all shingle hashes are a uniform sample of the
shingles, whatever the length of the text, and the sketch of two texts
together is found from their sketches alone. So one sketch per text, or one
per part of a text or corpus, tells how alike two of them are, how much of
one lies in the other, and how many different shingles each has.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Hashes kept per text: a likeness is off by 0.04 at most times.
SKETCH_SIZE = 128
SHINGLE_WORDS = 5
_GAPS = r"[\x20\x09-\x0D]+"


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` evaluated once, also within lambdas."""
    return F.transform(F.array(value), use)[0]


def sketch(text: Column, length: int = SHINGLE_WORDS, size: int = SKETCH_SIZE) -> Column:
    """The ``size`` smallest distinct 64-bit hashes of the text's runs of
    ``length`` words, in ascending order. A shorter text is one run; a null
    text, or one without words, has an empty sketch."""
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), _GAPS), "")

    def runs(w: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(w) - length + 1, F.lit(1)))
        return F.when(F.size(w) == 0, F.array().cast("array<bigint>")).otherwise(
            F.transform(starts, lambda i: F.xxhash64(F.slice(w, i, length))))

    return merged(_once(words, runs), size=size)


def merged(*sketches: Column, size: int = SKETCH_SIZE) -> Column:
    """The sketch of several texts or parts together."""
    hashes = sketches[0] if len(sketches) == 1 else F.concat(*sketches)
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def merge_groups(rows: DataFrame, group: str, column: str, size: int = SKETCH_SIZE) -> DataFrame:
    """``group`` and the sketch of all its rows together. Every task sends at
    most ``size`` hashes of a group, however many rows the group has."""
    hashes = rows.select(group, F.explode(column).alias("hash")).distinct()
    place = F.row_number().over(Window.partitionBy(group).orderBy("hash"))
    return (hashes.withColumn("place", place).where(F.col("place") <= size)
            .groupBy(group).agg(F.sort_array(F.collect_list("hash")).alias(column)))


def distinct_shingles(a: Column, size: int = SKETCH_SIZE) -> Column:
    """How many different shingles a sketch stands for: exact below ``size``,
    else from how dense its hashes lie."""
    share = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / share)


def resemblance(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of common shingles among those of both texts, 0 to 1.
    Two texts without words are alike, one without words is unlike others."""
    both = F.size(F.array_intersect(merged(a, b, size=size), F.array_intersect(a, b)))
    all_ = F.least(F.size(F.array_union(a, b)), F.lit(size))
    return F.when(all_ == 0, 1.0).otherwise(both / all_)


def containment(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too, 0 to 1; a
    text without words lies in every other."""
    together = distinct_shingles(merged(a, b, size=size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(
        F.least(F.lit(1.0), resemblance(a, b, size) * together / distinct_shingles(a, size)))


def as_text(a: Column) -> Column:
    """A sketch as text, 16 hexadecimal digits per hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def with_next(docs: DataFrame, columns: list[str], prepare=lambda df: df) -> DataFrame:
    """``docs`` (with ``doc_id``) plus ``next``, a struct of ``columns`` of the
    document with the next smaller id; the last one is followed by the first.

    The ids are cut into about as many ranges as each then has documents.
    Every range is one group of a window. A range's greatest id is also sent
    to the range above, whose last document it follows. ``prepare`` may add
    columns after the documents have moved."""
    rows = docs.count()
    spacing = max(1, math.isqrt(rows))
    ids = docs.select("doc_id")
    tops = (ids.where(F.pmod(F.xxhash64("doc_id"), F.lit(spacing)) == 0)
            .union(ids.agg(F.max("doc_id"))).distinct().where("doc_id is not null").orderBy("doc_id"))
    bounds = [str(r[0]) for r in tops.collect()]  # about the square root of the number of documents
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))])
    limits = F.split(F.lit(",".join(bounds)), ",").cast("array<bigint>")
    if not bounds:
        below = F.lit(0)
    else:
        below = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
            (at + step <= len(bounds)) & (F.get(limits, at + step - 1) < F.col("doc_id")), at + step).otherwise(at))
    placed = docs.withColumn("__range", below)
    is_top = F.get(limits, F.col("__range")) == F.col("doc_id") if bounds else F.lit(True)
    above = (F.col("__range") + 1) % max(1, len(bounds))
    copies = F.array(F.struct(F.col("__range").alias("range"), F.lit(False).alias("extra")),
                     F.struct(above.alias("range"), F.lit(True).alias("extra")))
    spread = (placed.withColumn("__copy", F.explode(F.when(is_top, copies).otherwise(F.slice(copies, 1, 1))))
              .select(*docs.columns, "__copy.range", "__copy.extra").repartition("range"))
    order = Window.partitionBy("range").orderBy("extra", F.desc_nulls_last("doc_id"))
    return (prepare(spread).withColumn("next", F.lead(F.struct(*columns)).over(order))
            .where("not extra").drop("range", "extra"))


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The fingerprint of every text and how it takes an edit.

    The edited text has its last half, rounded down, replaced by as many
    first characters of the next document's text, or by all of a shorter one.
    Next is the document with the next smaller id; after the last comes the
    first. Returns ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next, n_shingles``: ``near_edited``
    and ``near_next`` tell how alike the text is to its edited form and to the
    next document, ``n_shingles`` estimates its different shingles. A null
    text counts as empty."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = with_next(texts, ["text", "sketch"], lambda df: df.withColumn("sketch", sketch(F.col("text"))))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), F.col("n_chars").cast("int") - half),
                      F.substr("next.text", F.lit(1), half))
    rows = (rows.withColumn("n_chars", F.length("text").cast("long"))
            .select("doc_id", "n_chars", "sketch", edited.alias("edited"), F.col("next.sketch").alias("after")))
    rows = rows.withColumn("edited_sketch", sketch(F.col("edited")))
    own, changed, after = F.col("sketch"), F.col("edited_sketch"), F.col("after")
    return rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                       as_text(own).alias("fingerprint"), as_text(changed).alias("edited_fingerprint"),
                       resemblance(own, changed).alias("near_edited"), resemblance(own, after).alias("near_next"),
                       distinct_shingles(own).alias("n_shingles"))
