from pyspark.sql import functions as F

from pulcro.plans import cleaning as C
from pulcro.plans import reports as R
from pulcro.sources.tables import read_procurement


def test_clean_keeps_rows_and_ids(spark, base):
    raw = read_procurement(spark, base, "procedimientos_adj")
    clean = C.clean_award_table(spark, base)
    assert clean.count() == raw.count()
    a = sorted(r[0] for r in raw.select("id_procedimiento").collect())
    b = sorted(r[0] for r in clean.select("id_procedimiento").collect())
    assert a == b
    assert "materia" not in clean.columns


def test_combined_keeps_row_ids(spark, base):
    raw = read_procurement(spark, base, "procedimientos_lic_adj_inv")
    clean = C.clean_combined_table(spark, base)
    assert clean.count() == raw.count() == clean.select("id").distinct().count()


def test_curated_one_row_per_id(spark, base):
    cur = C.apply_award_corrections(spark, base)
    raw = read_procurement(spark, base, "procedimientos_adj")
    assert cur.count() == raw.select("id_procedimiento").distinct().count()


def test_statements_one_per_row(spark, base):
    st = C.award_correction_statements(spark, base)
    assert st.count() == read_procurement(spark, base, "procedimientos_adj").count()
    s = st.first()["statement"]
    assert s.startswith("UPDATE procedimientos_adj SET ejercicio = ") and s.endswith(";")


def test_audit_reasons(spark, base):
    audit = C.award_reject_audit(spark, base)
    reasons = {r[0] for r in audit.select("reason").distinct().collect()}
    assert reasons <= {"year_out_of_range", "reject_list"}
    bad = audit.where((F.col("reason") == "reject_list") & (F.col("score") < 90)).count()
    assert bad == 0


def test_yield_matches_counts(spark, base):
    y = {r["column_name"]: r for r in R.cleaning_yield_by_column(spark, base).collect()}
    clean = C.clean_award_table(spark, base)
    for c in ["ejercicio", "razon_social_adjudicado", "tipo_moneda"]:
        assert y[c]["clean_filled"] == clean.where(F.col(c).isNotNull()).count()


def test_exact_quantiles_match_numpy(spark):
    import numpy as np
    vals = [float(x) for x in np.random.default_rng(3).normal(size=501)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    q = R.exact_quantiles(df, "x", [0.25, 0.5, 0.75])
    for p, v in q.items():
        assert abs(v - float(np.quantile(vals, p))) < 1e-12
