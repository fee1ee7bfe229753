"""A profile that grows with the data: each load leaves a small summary, and
the profile after any load comes from the summaries alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulcro.functions.text import parse_report_date
from pulcro.operators.profile import as_text
from pulcro.plans.profiling import AWARD_PROFILE_COLUMNS
from pulcro.session import scratch_path
from pulcro.sources.tables import AWARDS, read_procurement


def add_loads(rows: DataFrame, load: str, columns: list[str], out: str) -> None:
    """Summarize the loads in ``rows``, told apart by the column ``load``, and
    store them under ``out``: filled cells and a sketch of the different values
    per column. A load that is there already is replaced, so adding it again
    after a failure counts nothing twice; other loads aren't touched."""
    types = {f.name: f.dataType for f in rows.schema.fields}
    # The sketch leaves out empty text, so every value gets a first character.
    cells = rows.select(F.col(load).alias("load_date"), *[
        F.concat(F.lit("="), as_text(F.col(c), types[c])).alias(c) for c in columns])
    totals = [F.struct(F.lit(c).alias("column_name"), F.count(c).alias("filled_cells"),
                       F.hll_sketch_agg(c, F.lit(14)).alias("sketch")) for c in columns]
    (cells.groupBy("load_date").agg(F.array(*totals).alias("s")).select("load_date", F.inline("s"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load_date").parquet(out))


def profile_by_load(spark: SparkSession, out: str) -> DataFrame:
    """``load_date, column_name, filled_cells, approx_distinct`` after every
    load, the load without a date first. The estimate is within 2 % nearly
    always, and exact for few values."""
    summaries = spark.read.schema("column_name string, filled_cells long, sketch binary, load_date date").parquet(out)
    so_far = Window.partitionBy("column_name").orderBy(F.asc_nulls_first("load_date"))
    return (summaries.select("load_date", "column_name", F.sum("filled_cells").over(so_far).alias("filled_cells"),
                             F.hll_union_agg("sketch").over(so_far).alias("sketch"))
            .where("filled_cells > 0")
            .select("load_date", "column_name", "filled_cells", F.hll_sketch_estimate("sketch").alias("approx_distinct")))


def award_profile_by_load(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The raw award columns after each reporting period, by its first day."""
    raw = read_procurement(spark, base, AWARDS)
    out = out or scratch_path(spark, "award-loads")
    columns = [c for c in AWARD_PROFILE_COLUMNS if c in raw.columns]
    add_loads(raw.withColumn("load", parse_report_date("fecha_inicio_periodo")), "load", columns, out)
    return profile_by_load(spark, out)
