"""Reports built on cleaned tables: cleaning yield, supplier totals and
identities, spend and trends, duplicates, orphans and amount outliers.

Every report is a hash aggregate or join over cleaned rows. Hot keys (the
supplier with a tenth of all awards, the office filing a quarter of the
combined report) are pre-aggregated map-side before any shuffle.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulcro.operators import profile as pf
from pulcro.plans.cleaning import clean_table, curated_awards, prepared
from pulcro.plans.routing import AWARD, COMBINED, TENDER
from pulcro.sources.tables import AWARDS, COMBINED as COMBINED_TABLE, TENDERS, read_procurement
from pulcro.session import materialize, scratch_path


def cleaning_yield_by_column(spark: SparkSession, base: str) -> DataFrame:
    """Per cleaned column: filled raw cells, filled clean cells, how many the
    cleaning turned to NULL. One aggregate over the prepared rows, which
    carry both the raw and the clean value of every cell."""
    p = prepared(spark, base, AWARD)
    results = p.results()
    aggs = []
    for (out, src, _), res in zip(p.routing, results):
        aggs += [F.count(F.col(src)).alias(f"r__{out}"), F.count(res).alias(f"c__{out}")]
    row = p.df.agg(*aggs)
    outs = [o for o, _, _ in p.routing]
    stacked = row.select(F.explode(F.array(*[
        F.struct(F.lit(o).alias("column_name"), F.col(f"r__{o}").alias("raw_filled"),
                 F.col(f"c__{o}").alias("clean_filled")) for o in outs])).alias("s")).select("s.*")
    nulled = F.col("raw_filled") - F.col("clean_filled")
    return stacked.select(
        "column_name", "raw_filled", "clean_filled", nulled.alias("nulled"),
        F.when(F.col("raw_filled") > 0, F.lit(100.0) * nulled / F.col("raw_filled")).alias("nulled_pct"))


def profile_cleaned_awards(spark, base, out=None):
    """Profile of the cleaned award table (all columns but the id), written
    under ``out`` with its frequency tables."""
    clean = clean_table(spark, base, AWARD)
    cols = [c for c in clean.columns if c != "id_procedimiento"]
    return pf.write_profile(clean, cols, out or scratch_path(spark, "profile-cleaned-awards"))


UNION_COLUMNS = {
    # common name: (award, tender, combined) cleaned column
    "first_name": ("nombre_adjudicado", "nombre_contratista_proveedor", "nombre_persona_fisica_ganadora"),
    "last_name_1": ("primer_apellido_adjudicado", "primer_apellido_contratista",
                    "primer_apellido_persona_fisica_ganadora"),
    "last_name_2": ("segundo_apellido_adjudicado", "segundo_apellido_contratista",
                    "segundo_apellido_persona_fisica_ganadora"),
    "company": ("razon_social_adjudicado", "razon_social_contratista", "denominacion_razon_social"),
    "rfc": ("rfc_adjudicado", "rfc_contratista", "rfc_contratista_proveedor"),
    "amount_with_tax": ("monto_contrato_con_impuestos", "monto_total_contrato_con_impuestos",
                        "monto_total_contrato_con_impuestos"),
    "currency": ("tipo_moneda",) * 3,
    "postal_code": ("domicilio_fiscal_codigo_postal",) * 3,
}


def union_cleaned_formats(spark, base):
    """Cleaned tenders (F1), awards (F2) and combined rows (FG) in one
    schema for cross-format analysis."""
    out = None
    for code, fmt in [("F2", AWARD), ("F1", TENDER), ("FG", COMBINED)]:
        idx = {"F2": 0, "F1": 1, "FG": 2}[code]
        used = ["ejercicio", "tipo_procedimiento", "fecha_contrato",
                *[UNION_COLUMNS[n][idx] for n in UNION_COLUMNS]]
        clean = clean_table(spark, base, fmt, columns=used)
        cols = [F.lit(code).alias("source"), "id_procedimiento", "ejercicio", "tipo_procedimiento"]
        for name in ["first_name", "last_name_1", "last_name_2", "company", "rfc"]:
            cols.append(F.col(UNION_COLUMNS[name][idx]).alias(name))
        cols.append("fecha_contrato")
        for name in ["amount_with_tax", "currency", "postal_code"]:
            cols.append(F.col(UNION_COLUMNS[name][idx]).alias(name))
        part = clean.select(*cols)
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_award_rows(spark, base):
    """Procedure ids held by more than one raw award row, with the number of
    distinct row versions. Rows are compared by the digest of all cells, so
    only ids and digests are shuffled."""
    raw = read_procurement(spark, base, AWARDS)
    version = F.unhex(F.sha2(F.to_json(F.struct(*raw.columns)), 256)).alias("version")
    return (raw.select("id_procedimiento", version).groupBy("id_procedimiento", "version").count()
            .groupBy("id_procedimiento").agg(F.sum("count").alias("rows"), F.count(F.lit(1)).alias("versions"))
            .where("rows > 1").withColumn("exact_repeats", F.col("rows") - F.col("versions")))


# Procedure ids held by several raw award rows, with their distinct versions.
REPEATED_AWARD_IDS_SQL = """
SELECT id_procedimiento, sum(k) AS rows, count(*) AS versions, sum(k) - count(*) AS exact_repeats
FROM (SELECT *, count(*) AS k FROM procedimientos_adj GROUP BY ALL)
GROUP BY id_procedimiento
HAVING sum(k) > 1
"""

# Combined-report rows whose procedure id is in neither other table.
ORPHAN_COMBINED_ROWS_SQL = """
SELECT id, id_procedimiento, id_entidad FROM procedimientos_lic_adj_inv c
WHERE NOT EXISTS (SELECT 1 FROM procedimientos_lic_inv t WHERE t.id_procedimiento = c.id_procedimiento)
  AND NOT EXISTS (SELECT 1 FROM procedimientos_adj a WHERE a.id_procedimiento = c.id_procedimiento)
"""


def _single_rfc(clean: DataFrame, rfc: str = "rfc_adjudicado") -> DataFrame:
    return clean.where(F.col(rfc).isNotNull() & ~F.col(rfc).contains(", "))


def supplier_totals_by_rfc(spark, base):
    """Contracts and amount per supplier tax id and currency over the
    curated awards; a row listing several ids counts for each."""
    cur = curated_awards(spark, base, ["rfc_adjudicado", "tipo_moneda", "monto_contrato_con_impuestos"])
    rfc = F.explode_outer(F.split(F.col("rfc_adjudicado"), ", "))
    return (cur.select(rfc.alias("rfc"), F.col("tipo_moneda").alias("currency"),
                       F.col("monto_contrato_con_impuestos").alias("amount"))
            .groupBy("rfc", "currency")
            .agg(F.count(F.lit(1)).alias("contracts"), F.sum("amount").alias("total_amount")))


def rfc_name_conflicts(spark, base):
    """Tax ids used with two or more cleaned company names."""
    clean = _single_rfc(clean_table(spark, base, AWARD,
                                    columns=["rfc_adjudicado", "razon_social_adjudicado"]))
    named = clean.where(F.col("razon_social_adjudicado").isNotNull()
                        & (F.col("razon_social_adjudicado") != ""))
    pairs = (named.groupBy(F.col("rfc_adjudicado").alias("rfc"),
                           F.col("razon_social_adjudicado").alias("name"))
             .agg(F.count(F.lit(1)).alias("n")))
    return (pairs.groupBy("rfc")
            .agg(F.array_sort(F.collect_list("name")).alias("names"), F.sum("n").alias("rows"),
                 F.count(F.lit(1)).alias("k"))
            .where(F.col("k") >= 2).select("rfc", "names", "rows"))


def supplier_master(spark, base):
    """One record per single tax id: most used cleaned name, first and last
    contract date and row count."""
    clean = _single_rfc(clean_table(
        spark, base, AWARD,
        columns=["rfc_adjudicado", "razon_social_adjudicado", "fecha_contrato"])).select(
        F.col("rfc_adjudicado").alias("rfc"), F.col("razon_social_adjudicado").alias("name"),
        "fecha_contrato")
    base_agg = clean.groupBy("rfc").agg(
        F.count(F.lit(1)).alias("rows"), F.min("fecha_contrato").alias("first_contract"),
        F.max("fecha_contrato").alias("last_contract"))
    names = (clean.where(F.col("name").isNotNull() & (F.col("name") != ""))
             .groupBy("rfc", "name").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("rfc").agg(F.min_by("name", F.struct((-F.col("n")).alias("n"), F.col("name")))
                                 .alias("company")))
    return (base_agg.join(names, "rfc", "left")
            .select("rfc", "company", "rows", "first_contract", "last_contract"))


def combined_orphan_procedures(spark, base):
    """Combined-report rows whose procedure id is in neither the tender nor
    the award table."""
    comb = read_procurement(spark, base, COMBINED_TABLE)
    known = (read_procurement(spark, base, TENDERS).select("id_procedimiento")
             .unionByName(read_procurement(spark, base, AWARDS).select("id_procedimiento")))
    return (comb.join(known, "id_procedimiento", "left_anti")
            .select("id", "id_procedimiento", "id_entidad"))


def spend_by_entity_year(spark, base):
    """Rows and amount per reporting office, cleaned fiscal year and
    currency in the combined report."""
    p = prepared(spark, base, COMBINED,
                 columns=["ejercicio", "tipo_moneda", "monto_total_contrato_con_impuestos"])
    rows = p.df.select(F.col("id_entidad"), *p.results())
    return (rows.groupBy("id_entidad", "ejercicio", F.col("tipo_moneda").alias("currency"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum("monto_total_contrato_con_impuestos").alias("total_amount")))


def awards_by_month(spark, base):
    """Curated awards and amounts per contract month and currency."""
    cur = curated_awards(spark, base, ["fecha_contrato", "tipo_moneda", "monto_contrato_con_impuestos"])
    month = F.trunc(F.col("fecha_contrato"), "month")
    return (cur.groupBy(month.alias("month"), F.col("tipo_moneda").alias("currency"))
            .agg(F.count(F.lit(1)).alias("awards"),
                 F.sum("monto_contrato_con_impuestos").alias("total_amount")))


def exact_quantiles(values: DataFrame, column: str, probs: list[float]) -> dict[float, float]:
    """Exact quantiles by linear interpolation between order statistics at
    position (n-1)p. Equal values are counted first, so that a common one is
    a single row; only the needed order statistics come back to the driver."""
    counts = (values.select(F.col(column).alias("x")).where(F.col("x").isNotNull())
              .groupBy("x").agg(F.count(F.lit(1)).alias("n")))
    parts = materialize(counts.repartitionByRange("x").withColumn("part", F.spark_partition_id()))
    sizes = {r["part"]: r["n"] for r in parts.groupBy("part").agg(F.sum("n").alias("n")).collect()}
    starts, n = [], 0
    for part in sorted(sizes):  # one row per partition
        starts.append((part, n))
        n += sizes[part]
    if n == 0:
        return {}
    starts = values.sparkSession.createDataFrame(starts, "part int, start long")
    upto = F.col("start") + F.sum("n").over(Window.partitionBy("part").orderBy("x"))
    ranked = parts.join(F.broadcast(starts), "part").select("x", "n", upto.alias("last"))
    need = {min(int((n - 1) * p) + k, n) for p in probs for k in (1, 2)}
    held = [(F.col("last") >= r) & (F.col("last") - F.col("n") < r) for r in need]
    rows = ranked.where(reduce(or_, held)).collect()
    got = {r: row["x"] for r in need for row in rows if row["last"] - row["n"] < r <= row["last"]}
    out = {}
    for p in probs:
        lo = int((n - 1) * p)
        a, b = got[lo + 1], got[min(lo + 2, n)]
        out[p] = a + (b - a) * ((n - 1) * p - lo)
    return out


def amount_outlier_flags(spark, base):
    """Award rows whose cleaned amount lies outside the 1.5 IQR fences."""
    clean = clean_table(spark, base, AWARD, columns=["monto_contrato_con_impuestos"]).select(
        "id_procedimiento", F.col("monto_contrato_con_impuestos").alias("amount"))
    clean = clean.where(F.col("amount").isNotNull())
    q = exact_quantiles(clean, "amount", [0.25, 0.75])
    if not q:
        return clean.select("id_procedimiento", "amount", F.lit(None).cast("double").alias("low"),
                            F.lit(None).cast("double").alias("high")).limit(0)
    iqr = q[0.75] - q[0.25]
    low, high = q[0.25] - 1.5 * iqr, q[0.75] + 1.5 * iqr
    return (clean.where((F.col("amount") < low) | (F.col("amount") > high))
            .select("id_procedimiento", "amount", F.lit(low).alias("low"), F.lit(high).alias("high")))


AMOUNT_COLUMNS = ["monto_contrato_sin_impuestos", "monto_contrato_con_impuestos", "monto_minimo",
                  "monto_maximo", "monto_garantias_contragarantias"]
PROBS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_amount_quantiles(spark, base, accuracy: int = 10_000):
    """Percentiles of cleaned award amounts from mergeable quantile
    summaries (rank error about 1/accuracy), one pass for all columns."""
    clean = clean_table(spark, base, AWARD, columns=AMOUNT_COLUMNS)
    long = clean.unpivot([], AMOUNT_COLUMNS, "column_name", "x").where(F.col("x").isNotNull())
    qs = long.groupBy("column_name").agg(
        F.percentile_approx("x", F.array(*[F.lit(p) for p in PROBS]), accuracy).alias("q"))
    probs = F.array(*[F.lit(p) for p in PROBS])
    return (qs.select("column_name", F.explode(F.arrays_zip(probs.alias("p"), F.col("q").alias("value")))
                      .alias("z"))
            .select("column_name", F.col("z.p").alias("p"), F.col("z.value").alias("value")))
