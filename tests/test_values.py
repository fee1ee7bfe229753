"""Per-value cleaning queries against the plain-Python rules, on the small
copy with odd rows and on the smallest scale."""

import random

import pytest
from pyspark.sql import functions as F
from pulcro.plans import values as V
from pulcro.sources.tables import load_reject_lists


def _lists(spark, base):
    rows = load_reject_lists(spark, base).collect()
    out = {}
    for r in rows:
        out.setdefault(r["lista"], []).append(r["entry"])
    return out


def _map(df, out):
    return {r["raw_value"]: r[out] for r in df.collect()}


def test_keys_are_distinct(spark, base):
    df = V.clean_dates(spark, base)
    assert df.count() == df.select("raw_value").distinct().count()


def test_fiscal_year_counts_every_row(spark, base):
    total = spark.read.parquet(f"{base}/procedimientos_adj.parquet").count()
    df = V.clean_fiscal_year(spark, base)
    assert df.agg(F.sum("rows")).first()[0] == total
    for r in df.collect():
        y = r["ejercicio"]
        assert r["clean_year"] == (y if y is not None and 2021 <= y <= 2023 else None)
