"""Which offices write the month before the day, learned from their own dates.

``25/03/2022`` can only be day first and ``03/25/2022`` only month first. An
office with more dates of the second kind is taken to write all its dates so,
also those that could be either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulcro.functions.text import day_first_numbers, parse_report_date, swap_first_numbers


def month_first_offices(rows: DataFrame, office: str, columns: list[str]) -> DataFrame:
    """Offices with more dates that only make sense month first than dates that
    only make sense day first, over all ``columns``."""
    cells = rows.where(F.col(office).isNotNull()).select(office, F.explode(F.array(*columns)).alias("cell"))
    first, second = day_first_numbers("cell")
    speaks = (F.when(first.between(13, 31) & second.between(1, 12), -1)
              .when(second.between(13, 31) & first.between(1, 12), 1))
    return cells.groupBy(office).agg(F.sum(speaks).alias("lead")).where("lead > 0").select(office)


def month_first_repairs(rows: DataFrame, key: str, office: str, columns: list[str] | None = None) -> DataFrame:
    """``key, column_name, office, raw_value, default_date, repaired_date``: the
    dates of month-first offices that are misread day first. ``columns`` are
    those called ``fecha_...`` unless given. Rows without an office stay as
    they are."""
    columns = columns or [c for c in rows.columns if c.startswith("fecha_")]
    offices = month_first_offices(rows, office, columns)
    named = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in columns])
    cells = rows.join(offices, office).select(key, office, F.inline(named)).where("raw_value is not null")
    read = cells.select(key, "column_name", office, "raw_value", parse_report_date("raw_value").alias("default_date"),
                        parse_report_date(swap_first_numbers("raw_value")).alias("repaired_date"))
    return read.where(~F.col("default_date").eqNullSafe(F.col("repaired_date")))
