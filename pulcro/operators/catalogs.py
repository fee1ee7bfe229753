"""Catalog lookups: fuzzy catalog match, name-to-code and currency aliases.

Every different value is scored once, against the catalog in blocks of bounded
size, so neither a long catalog nor a common value is a burden. Catalogs in
use have some dozens of entries: one block.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulcro.functions.similarity import catalog_udf

PARTIAL_THRESHOLD = 80
#: Entries that travel to the tasks at once.
BLOCK_ENTRIES = 20_000


def catalog_matches(values: DataFrame, catalog: DataFrame, threshold: int = PARTIAL_THRESHOLD,
                    block_entries: int = BLOCK_ENTRIES) -> DataFrame:
    """``(n, match)`` for the distinct normalized values ``n`` that have one:
    the smallest catalog ``entry`` (code point order) containing the value, else
    the smallest with ``partial(n, entry) >= threshold``."""
    entries = catalog.select("entry").where("entry <> ''").distinct()
    blocks = max(1, math.ceil(entries.count() / block_entries))
    place = F.pmod(F.xxhash64("entry"), F.lit(blocks))
    found = [values.select("n", catalog_udf([r[0] for r in entries.where(place == block).collect()], threshold)("n")
                           .alias("ranked")) for block in range(blocks)]
    best = reduce(DataFrame.unionByName, found).where("ranked is not null").groupBy("n").agg(F.min("ranked").alias("r"))
    return best.select("n", F.expr("substring(r, 2)").alias("match"))


def code_map(catalog: DataFrame) -> DataFrame:
    """Normalized catalog name to its code as decimal text, the smallest
    code when two rows share a name. Columns ``n``, ``code``."""
    return (catalog.groupBy(F.col("entry").alias("n"))
            .agg(F.min("clave").cast("string").alias("code")))
