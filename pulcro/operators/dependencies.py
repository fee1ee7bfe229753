"""How far one column of a table determines another.

A determinant fixes a dependent column when each of its values goes with one
value only. The strength of a dependency is the share of rows that keep to the
commonest value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulcro.session import stored


def paired_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``determinant, dependent, a, b, n``: how many rows hold both values, for
    every ordered pair of different columns. Equal rows are counted first, and
    each unordered pair once."""
    text = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    pairs = [F.when(F.col(x).isNotNull() & F.col(y).isNotNull(),
                    F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), F.col(x).cast("string").alias("a"),
                             F.col(y).cast("string").alias("b")))
             for i, x in enumerate(columns) for y in columns[i + 1:]]
    counts = (text.select("n", F.explode(F.array_compact(F.array(*pairs))).alias("p"))
              .groupBy("p.x", "p.y", "p.a", "p.b").agg(F.sum("n").alias("n")))
    ways = F.array(*[F.struct(F.col(x).alias("determinant"), F.col(y).alias("dependent"), F.col(a).alias("a"),
                              F.col(b).alias("b")) for x, y, a, b in (("x", "y", "a", "b"), ("y", "x", "b", "a"))])
    return counts.select(F.explode(ways).alias("w"), "n").select("w.*", "n")


def expected_values(paired: DataFrame) -> DataFrame:
    """``determinant, dependent, a, expected, rows, kept``: the commonest value
    that goes with each value of a determinant, and how many rows have it. Ties
    go to the greater value."""
    best = F.max(F.struct("n", "b"))
    return (paired.groupBy("determinant", "dependent", "a").agg(F.sum("n").alias("rows"), best.alias("best"))
            .select("determinant", "dependent", "a", F.col("best.b").alias("expected"), "rows",
                    F.col("best.n").alias("kept")))


def dependency_strength(expected: DataFrame) -> DataFrame:
    """``determinant, dependent, rows, determinant_values, exceptions,
    strength`` for every pair with a row that fills both columns."""
    return (expected.groupBy("determinant", "dependent")
            .agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("determinant_values"),
                 F.sum(F.col("rows") - F.col("kept")).alias("exceptions"))
            .withColumn("strength", 1 - F.col("exceptions") / F.col("rows")))


def exceptions(rows: DataFrame, key: str, expected: DataFrame, strength: DataFrame, least: float) -> DataFrame:
    """``key, determinant, dependent, determinant_value, found, expected``: the
    rows that break a dependency of at least ``least`` strength."""
    strong = [(r["determinant"], r["dependent"]) for r in strength.where(F.col("strength") >= least)
              .where("exceptions > 0").collect()]  # at most one row per pair of columns
    cells = [F.struct(F.lit(x).alias("determinant"), F.lit(y).alias("dependent"), F.col(x).cast("string").alias("a"),
                      F.col(y).cast("string").alias("found")) for x, y in strong]
    kind = "array<struct<determinant:string,dependent:string,a:string,found:string>>"
    broken = expected.where("rows > kept").select("determinant", "dependent", "a", "expected")
    return (rows.select(key, F.explode(F.array(*cells).cast(kind)).alias("c")).select(key, "c.*")
            .where("found is not null").join(broken, ["determinant", "dependent", "a"])
            .where("found <> expected")
            .select(key, "determinant", "dependent", F.col("a").alias("determinant_value"), "found", "expected"))


def measure(rows: DataFrame, columns: Sequence[str], key: str, out: str, least: float = 0.95) -> DataFrame:
    """Write ``out/strength`` and ``out/exceptions``; returns the former."""
    expected = stored(expected_values(paired_values(rows, columns)), "expected-values")
    dependency_strength(expected).write.mode("errorifexists").parquet(f"{out}/strength")
    strength = rows.sparkSession.read.parquet(f"{out}/strength")
    exceptions(rows, key, expected, strength, least).write.mode("errorifexists").parquet(f"{out}/exceptions")
    return strength
