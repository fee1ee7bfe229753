"""Column profiling: value frequencies, distinct counts, filled cells,
top-two concentration, type classes and suggested treatments.

Everything derives from one long frequency table ``(column_name, value,
frequency)`` built by unpivoting the profiled columns and counting with a
partial (map-side) hash aggregate, so a value held by a third of the rows is
pre-aggregated before the shuffle. Summaries are further hash aggregates of
that table; nothing sorts a whole column in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulcro.operators.ranking import rank_within

TREATMENTS = {
    "Integer": "Detección de outliers (Z-score/IQR) y estandarización",
    "Float": "Detección de outliers (Z-score/IQR) y estandarización",
    "String": "Normalización de texto (strip, lower, regex)",
    "Datetime": "Parsing de fechas (to_datetime, coerce)",
}
CONSTANT = "Columna constante"


def type_class(dtype: T.DataType) -> str:
    """Integer, Float, Datetime or String from a declared Spark type."""
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return "Integer"
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return "Float"
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return "Datetime"
    return "String"


def _schema_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def select_listed(df: DataFrame, listed: Sequence[str]) -> DataFrame:
    """``(column_name, position, found)`` for a fixed list of columns."""
    have = set(df.columns)
    rows = [(c, i + 1, c in have) for i, c in enumerate(listed)]
    return _schema_table(df.sparkSession, rows, "column_name string, position int, found boolean")


def exclude_listed(df: DataFrame, excluded: Sequence[str]) -> DataFrame:
    """``(column_name, in_table, profiled)`` for every table column and
    every excluded name."""
    have = list(df.columns)
    names = have + [c for c in excluded if c not in have]
    rows = [(c, c in have, c in have and c not in excluded) for c in names]
    return _schema_table(df.sparkSession, rows, "column_name string, in_table boolean, profiled boolean")


def type_classes(df: DataFrame) -> DataFrame:
    rows = [(f.name, type_class(f.dataType)) for f in df.schema.fields]
    return _schema_table(df.sparkSession, rows, "column_name string, type_class string")


def treatments(df: DataFrame) -> DataFrame:
    rows = [(f.name, TREATMENTS[type_class(f.dataType)]) for f in df.schema.fields]
    return _schema_table(df.sparkSession, rows, "column_name string, suggested_treatment string")


def _plain_decimal(text: Column) -> Column:
    """A number such as ``1.25E9`` or ``1.0E-5`` written without exponent."""
    sign = F.regexp_extract(text, "^-?", 0)
    digits = F.rtrim(F.regexp_replace(F.regexp_extract(text, r"^-?([0-9.]+)E", 1), r"\.", ""), F.lit("0"))
    power = F.regexp_extract(text, r"E(-?[0-9]+)\z", 1).cast("int")
    whole = F.rpad(F.substr(digits, F.lit(1), power + 1), power + 1, "0")
    rest = F.substr(digits, power + 2, F.length(digits))
    return F.concat(sign, F.when(power < 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits))
                    .otherwise(F.concat(whole, F.lit("."), F.when(rest == "", "0").otherwise(rest))))


def as_text(c: Column, dtype: T.DataType) -> Column:
    """A cell as profile text: strings as stored, integers in decimal, dates
    as yyyy-mm-dd, floating point as its shortest exact decimal."""
    text = c.cast("string")
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.when(text.contains("E"), _plain_decimal(text)).otherwise(text)
    return text


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value, frequency)`` over the non-null cells of
    ``columns``; repeated rows count each time."""
    types = {f.name: f.dataType for f in df.schema.fields}
    text = df.select(*[as_text(F.col(c), types[c]).alias(c) for c in columns])
    long = text.unpivot([], list(columns), "column_name", "value")
    return (long.where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("frequency")))


def ranked(counts: DataFrame) -> DataFrame:
    """Value counts with ``rank``: frequency descending, then value."""
    return rank_within(counts, "column_name", [F.col("frequency").desc(), F.col("value").asc()])


def column_totals(counts: DataFrame) -> DataFrame:
    """``(column_name, distinct_values, total_frequency)`` per column with a
    non-null value."""
    return counts.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct_values"),
        F.sum("frequency").alias("total_frequency"))


def approx_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, approx_distinct)`` from one sketch per column, for
    columns with a non-null value. Values get a first character because the
    sketch leaves out empty text."""
    types = {f.name: f.dataType for f in df.schema.fields}
    marked = {c: F.concat(F.lit("="), as_text(F.col(c), types[c])) for c in columns}
    sketches = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(v, 14)).alias(c) for c, v in marked.items()])
    return sketches.unpivot([], list(columns), "column_name", "approx_distinct").where("approx_distinct > 0")


def frequent_values(df: DataFrame, columns: Sequence[str], share: float = 0.005) -> DataFrame:
    """``(column_name, value, approx_frequency)`` of the values that fill at
    least ``share`` of a column's non-null cells. A sketch of fixed size per
    column names at most ``1 / share`` candidates; only those are counted."""
    types = {f.name: f.dataType for f in df.schema.fields}
    text = df.select(*[as_text(F.col(c), types[c]).alias(c) for c in columns])
    long = text.unpivot([], list(columns), "column_name", "value").where(F.col("value").isNotNull())
    top = [F.expr(f"approx_top_k(`{c}`, {round(1 / share)}, 10000)").alias(c) for c in columns]
    candidates = (text.agg(*top).unpivot([], list(columns), "column_name", "top")
                  .select("column_name", F.explode("top.item").alias("value")))
    filled = text.agg(*[F.count(c).alias(c) for c in columns]).unpivot([], list(columns), "column_name", "n")
    return (long.join(F.broadcast(candidates), ["column_name", "value"], "left_semi")
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("approx_frequency"))
            .join(F.broadcast(filled), "column_name").where(F.col("approx_frequency") >= share * F.col("n"))
            .select("column_name", "value", "approx_frequency"))


def top_two(counts: DataFrame) -> DataFrame:
    """The two commonest values of each column (ties to the smaller value)
    with their frequencies, by two hash aggregates."""
    order = F.struct((-F.col("frequency")).alias("f"), F.col("value").alias("v"))
    first = counts.groupBy("column_name").agg(F.min(order).alias("t1"))
    rest = (counts.join(F.broadcast(first), "column_name")
            .where(F.col("value") != F.col("t1.v")))
    second = rest.groupBy("column_name").agg(F.min(order).alias("t2"))
    return (first.join(second, "column_name", "left")
            .select("column_name",
                    F.col("t1.v").alias("top_value_1"), (-F.col("t1.f")).alias("freq_1"),
                    F.col("t2.v").alias("top_value_2"), (-F.col("t2.f")).alias("freq_2")))


@F.pandas_udf(T.StringType())
def _one_decimal(x: pd.Series) -> pd.Series:
    # Correctly rounded from the binary value, as printf-style formatting does.
    return x.map(lambda v: None if pd.isna(v) else f"{v:.1f}")


def concentration(counts: DataFrame, integer_columns: Sequence[str] = ()) -> DataFrame:
    """``(column_name, top_value_1, top_value_2, share_pct, observation)``."""
    tot = column_totals(counts)
    t = top_two(counts).join(tot, "column_name")
    share = F.lit(100.0) * (F.col("freq_1") + F.coalesce(F.col("freq_2"), F.lit(0))) / F.col(
        "total_frequency")
    is_int = F.col("column_name").isin(list(integer_columns)) if integer_columns else F.lit(False)

    def shown(v):
        return F.when(is_int, v).otherwise(F.concat(F.lit("'"), v, F.lit("'")))

    obs = F.when(F.col("distinct_values") == 1, F.lit(CONSTANT)).otherwise(
        F.concat(F.lit("Valores concentrados en ["), shown(F.col("top_value_1")), F.lit(", "),
                 shown(F.col("top_value_2")), F.lit("] con "), _one_decimal(share), F.lit("%")))
    return t.select("column_name", "top_value_1", "top_value_2", share.alias("share_pct"),
                    obs.alias("observation"))


def summary(df: DataFrame, counts: DataFrame) -> DataFrame:
    """Per profiled column: distinct values, type class, filled cells,
    observation and suggested treatment."""
    types = {f.name: type_class(f.dataType) for f in df.schema.fields}
    ints = [c for c, t in types.items() if t == "Integer"]
    meta = _schema_table(df.sparkSession, [(c, t, TREATMENTS[t]) for c, t in types.items()],
                         "column_name string, type_class string, suggested_treatment string")
    conc = concentration(counts, ints).select("column_name", "observation")
    return (column_totals(counts).join(conc, "column_name")
            .join(F.broadcast(meta), "column_name")
            .select("column_name", "distinct_values", "type_class", "total_frequency",
                    "observation", "suggested_treatment"))


def write_profile(df: DataFrame, columns: Sequence[str], out: str) -> DataFrame:
    """Profile ``columns`` of ``df`` and write ``out/summary`` and
    ``out/frequencies`` (one folder per column, most frequent first).
    Returns the written summary."""
    from pulcro.session import materialize

    counts = materialize(value_counts(df, columns))
    summ = summary(df.select(*columns), counts)
    summ.write.mode("errorifexists").parquet(f"{out}/summary")
    order = [F.col("column_name"), F.col("frequency").desc(), F.col("value")]
    (counts.repartitionByRange(*order).sortWithinPartitions(*order)
     .write.mode("errorifexists").partitionBy("column_name").parquet(f"{out}/frequencies"))
    return df.sparkSession.read.parquet(f"{out}/summary")
