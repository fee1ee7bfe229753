"""Fuzzy reject-list matching.

A value is rejected by a list when ``ratio(norm v, entry) >= threshold`` for
some normalized entry of three or more characters. Only distinct normalized
values are scored, and only against entries whose length allows the
threshold at all: ``ratio`` can reach ``t`` only if
``200 * min(la, lb) >= t * (la + lb)``. Each entry is expanded to the value
lengths it can match, so candidate generation is an equi-join on length
(lossless, hash-joinable, no cross product). Spark broadcasts
the list side when it is small; otherwise the join shuffles on length.
The LCS of the surviving pairs is the only Python step, batched through
Arrow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulcro.functions.similarity import lcs_length

THRESHOLD = 90


def length_band(entries: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """``entries(lista, entry)`` plus ``ln``, one row per value length that
    can reach ``threshold`` against the entry."""
    le = F.length("entry")
    t = threshold
    lo = F.floor((F.lit(t) * le + F.lit(200 - t - 1)) / F.lit(200 - t)).cast("int")
    hi = F.floor((F.lit(200 - t) * le) / F.lit(t)).cast("int")
    return (entries.withColumn("le", le)
            .withColumn("ln", F.explode(F.sequence(F.greatest(lo, F.lit(1)), hi))))


def reject_hits(values: DataFrame, entries: DataFrame, lists: Sequence[str] | None = None,
                threshold: int = THRESHOLD, value_col: str = "n") -> DataFrame:
    """Best list entry per normalized value and list, among entries with
    ``ratio >= threshold``.

    ``values`` holds normalized strings in ``value_col`` (repeats allowed);
    ``entries`` is ``(lista, entry)`` as loaded by ``load_reject_lists``.
    Returns ``(n, lista, entry, score)``: the entry of highest ratio, the
    smallest entry on ties. Values without a hit have no row.
    """
    if lists is not None:
        entries = entries.where(F.col("lista").isin(list(lists)))
    band = length_band(entries, threshold)
    vals = (values.select(F.col(value_col).alias("n")).where(F.col("n").isNotNull())
            .distinct().withColumn("ln", F.length("n")))
    pairs = vals.join(band, "ln").withColumn("l", lcs_length(F.col("n"), F.col("entry")))
    hits = (pairs.where(F.lit(200) * F.col("l") >= F.lit(threshold) * (F.col("ln") + F.col("le")))
            .withColumn("score", F.lit(200.0) * F.col("l") / (F.col("ln") + F.col("le"))))
    best = hits.groupBy("n", "lista").agg(
        F.min_by(F.struct("entry", "score"),
                 F.struct((-F.col("score")).alias("s"), F.col("entry"))).alias("b"))
    return best.select("n", "lista", "b.entry", "b.score")


def hits_by_list(hits: DataFrame, lists: Sequence[str]) -> DataFrame:
    """One row per value with a ``hit_<lista>`` struct ``(entry, score)``
    column for each list (NULL when that list has no hit)."""
    aggs = [F.max(F.when(F.col("lista") == l, F.struct("entry", "score"))).alias(f"hit_{l}")
            for l in lists]
    return hits.groupBy("n").agg(*aggs)
