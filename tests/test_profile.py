import pandas as pd
from pyspark.sql import functions as F

from pulcro.plans import profiling as P


def test_value_counts_match_pandas(spark, base):
    pdf = pd.read_parquet(f"{base}/procedimientos_adj.parquet")
    got = {(r["column_name"], r["value"]): r["frequency"]
           for r in P.column_value_counts(spark, base).collect()}
    df, cols = P.awards(spark, base)
    want = {}
    for c in cols:
        s = pdf[c].dropna()
        s = s.astype("int64").astype(str) if c == "ejercicio" else s
        for v, k in s.value_counts().items():
            want[(c, v)] = int(k)
    assert got == want


def test_ranks_are_dense_and_ordered(spark, base):
    rows = P.ranked_value_counts(spark, base).collect()
    by = {}
    for r in rows:
        by.setdefault(r["column_name"], []).append(r)
    for col, rs in by.items():
        rs.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rs] == list(range(1, len(rs) + 1))
        keys = [(-r["frequency"], r["value"]) for r in rs]
        assert keys == sorted(keys)


def test_summary_totals(spark, base):
    counts = P.column_value_counts(spark, base)
    summ = {r["column_name"]: r for r in P.profile_award_table(spark, base).collect()}
    tot = counts.groupBy("column_name").agg(F.sum("frequency").alias("t"), F.count("*").alias("d"))
    for r in tot.collect():
        assert summ[r["column_name"]]["total_frequency"] == r["t"]
        assert summ[r["column_name"]]["distinct_values"] == r["d"]


def test_approx_top_values_bounds(spark, base):
    counts = P.column_value_counts(spark, base).collect()
    n = {}
    for r in counts:
        n[r["column_name"]] = n.get(r["column_name"], 0) + r["frequency"]
    got = {(r["column_name"], r["value"]): r["approx_frequency"]
           for r in P.approx_top_values(spark, base).collect()}
    for r in counts:
        key = (r["column_name"], r["value"])
        N = n[r["column_name"]]
        if r["frequency"] >= 0.01 * N:
            assert key in got
        if r["frequency"] < 0.005 * N:
            assert key not in got
        if key in got:
            assert abs(got[key] - r["frequency"]) <= 0.001 * N
