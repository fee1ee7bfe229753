"""Maintenance jobs, checked against plain Python over the cleaned rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from pulcro.operators import profile as pf
from pulcro.plans import cleaning, reports
from pulcro.plans.routing import AWARD, TENDER
from pulcro.sources.tables import read_procurement


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def union(spark, odd):
    return reports.union_cleaned_formats(spark, odd).collect()


def test_history_and_curated_rows_are_all_versions(spark, odd, tmp_path):
    history = cleaning.curated_award_history(spark, odd, str(tmp_path / "awards"))
    curated = cleaning.apply_award_corrections(spark, odd, str(tmp_path / "awards"))
    assert history.where("replaced_at IS NULL").isEmpty()
    together = history.drop("replaced_at").unionByName(curated)
    versions = cleaning.clean_table(spark, odd, AWARD).distinct()
    assert together.exceptAll(versions).isEmpty() and versions.exceptAll(together).isEmpty()


def test_written_run(spark, odd, tmp_path):
    clean = cleaning.clean_tender_table(spark, odd, str(tmp_path / "run"))
    n = clean.count()
    assert n == read_procurement(spark, odd, TENDER.table).count()
    assert spark.read.text(str(tmp_path / "run/statements")).count() == n
    key = ["id_procedimiento", "column_name", "raw_value", "reason", "lista", "entry"]
    written = Counter(map(tuple, spark.read.parquet(str(tmp_path / "run/audit")).select(key).collect()))
    assert written == Counter(map(tuple, cleaning.tender_reject_audit(spark, odd).select(key).collect()))


def test_estimates_of_sparse_beside_full_columns(spark):
    rows = (spark.range(30000).select(
        F.concat(F.lit("v"), F.col("id")).alias("every"), F.when(F.col("id") % 3 == 0, "hot").alias("third"),
        F.when(F.col("id") % 3000 == 0, F.concat(F.lit("s"), F.col("id") % 9000)).alias("sparse"),
        F.lit(None).cast("string").alias("none")))
    top = {tuple(r) for r in pf.frequent_values(rows, rows.columns).collect()}
    assert top == {("third", "hot", 10000), ("sparse", "s0", 4), ("sparse", "s3000", 3), ("sparse", "s6000", 3)}
    distinct = {r[0]: r[1] for r in pf.approx_distinct(rows, rows.columns).collect()}
    assert abs(distinct.pop("every") - 30000) < 1500 and distinct == {"third": 1, "sparse": 3}


def test_numbers_as_text(spark):
    values = {0.1: "0.1", 85289.0: "85289.0", 12345678.25: "12345678.25", 1e12: "1000000000000.0",
              0.0001234567891: "0.0001234567891", -2.5e7: "-25000000.0"}
    rows = spark.createDataFrame([(v,) for v in values], "x double")
    assert {r[0]: r[1] for r in rows.select("x", pf.as_text(F.col("x"), rows.schema["x"].dataType)).collect()} == values
