"""Reports for those who watch over spending: contracts that run at the same
time, purchases split into series, unusual amounts, totals at every level, and
columns that should agree."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulcro.operators import dependencies
from pulcro.operators.periods import overlap_totals, series
from pulcro.operators.quantiles import group_quantiles
from pulcro.plans.cleaning import clean_table, curated_awards, prepared
from pulcro.plans.routing import AWARD, COMBINED, FORMATS
from pulcro.session import scratch_path, stored


def concurrent_supplier_contracts(spark: SparkSession, base: str) -> DataFrame:
    """For every curated award and tax id, how many other contracts the same
    supplier had running on a common day, and their value in its currency."""
    awards = curated_awards(spark, base, ["rfc_adjudicado", "fecha_inicio_vigencia_contrato", "tipo_moneda",
                                          "fecha_termino_vigencia_contrato", "monto_contrato_con_impuestos"])
    rows = awards.select(
        "id_procedimiento", F.explode(F.split("rfc_adjudicado", ", ")).alias("rfc"),
        F.col("fecha_inicio_vigencia_contrato").alias("start_date"),
        F.col("fecha_termino_vigencia_contrato").alias("end_date"), F.col("tipo_moneda").alias("currency"),
        F.col("monto_contrato_con_impuestos").alias("amount"))
    return concurrent_contracts(stored(rows, "contract-periods"))


#: Amounts are added up in hundred-thousandths, so that what was added can be
#: taken away again without a trace. Larger ones than this are added as they are.
_EXACT_BELOW = 1e24


def concurrent_contracts(rows: DataFrame) -> DataFrame:
    """``id_procedimiento, rfc, start_date, end_date, concurrent,
    concurrent_amount`` from rows with these dates, ``currency`` and
    ``amount``. A row without both dates, or with the end before the start,
    takes no part. The amount is NULL when there is nothing to add up."""
    periods = rows.where("start_date <= end_date")
    small = F.when(F.abs("amount") < _EXACT_BELOW, F.col("amount").cast("decimal(30,5)"))
    large = F.when(F.abs("amount") >= _EXACT_BELOW, F.col("amount"))
    counted = overlap_totals(periods, ["rfc"], {"others": F.lit(1)})
    summed = overlap_totals(counted, ["rfc", "currency"], {
        "filled": F.when(F.col("amount").isNotNull(), 1), "outsized": F.when(large.isNotNull(), 1),
        "total": small, "rest": large})
    own = F.col("amount").isNotNull().cast("long")
    others_large = F.col("outsized") - large.isNotNull().cast("long")
    total = ((F.col("total") - F.coalesce(small, F.lit(0))).cast("double")
             + F.when(others_large > 0, F.col("rest") - F.coalesce(large, F.lit(0.0))).otherwise(0.0))
    return summed.select("id_procedimiento", "rfc", "start_date", "end_date",
                         (F.col("others") - 1).cast("long").alias("concurrent"),
                         F.when(F.col("filled") - own > 0, total).alias("concurrent_amount"))


def split_purchase_series(spark: SparkSession, base: str, gap: int = 30) -> DataFrame:
    """Series of two or more awards that one office gave one supplier in one
    currency, each at most ``gap`` days after the one before: purchases may
    have been split to stay below the limit for a tender."""
    awards = curated_awards(spark, base, ["area_solicitante", "rfc_adjudicado", "fecha_contrato", "tipo_moneda",
                                          "monto_contrato_con_impuestos"])
    rows = awards.where("area_solicitante <> '' and fecha_contrato is not null").select(
        F.col("area_solicitante").alias("area"), F.explode(F.split("rfc_adjudicado", ", ")).alias("rfc"),
        F.col("tipo_moneda").alias("currency"), F.col("fecha_contrato").alias("day"),
        F.col("monto_contrato_con_impuestos").alias("amount"))
    return purchase_series(rows, gap)


def purchase_series(rows: DataFrame, gap: int) -> DataFrame:
    """The series among ``area, rfc, currency, day, amount``. Awards of one day
    are added up first, so a series is found over days."""
    keys = ["area", "rfc", "currency"]
    days = rows.groupBy(*keys, "day").agg(F.count(F.lit(1)).alias("awards"), F.sum("amount").alias("amount"))
    return (series(days, keys, "day", gap).groupBy(*keys, F.col("first").alias("first_contract"))
            .agg(F.max("day").alias("last_contract"), F.sum("awards").alias("awards"),
                 F.sum("amount").alias("total_amount"))
            .where("awards >= 2"))


def _combined(spark: SparkSession, base: str, columns: list[str]) -> DataFrame:
    """Some cleaned columns of the combined report with row id and office."""
    p = prepared(spark, base, COMBINED, columns=columns)
    return p.df.select("id", "id_entidad", *p.results())


def office_amount_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Contracts whose amount lies outside the fences of the same office,
    procedure type and currency."""
    rows = _combined(spark, base, ["tipo_procedimiento", "tipo_moneda", "monto_total_contrato_con_impuestos"])
    rows = rows.select("id", "id_entidad", "tipo_procedimiento", F.col("tipo_moneda").alias("currency"),
                       F.col("monto_total_contrato_con_impuestos").alias("amount"))
    return outliers_within(stored(rows.where("amount is not null"), "office-amounts"),
                           ["id_entidad", "tipo_procedimiento", "currency"], "amount")


def outliers_within(rows: DataFrame, groups: list[str], value: str, reach: float = 1.5) -> DataFrame:
    """The rows whose ``value`` lies more than ``reach`` interquartile ranges
    outside the quartiles of its group, with ``low, high, peers``."""
    q = group_quantiles(rows, groups, value, {"q1": 0.25, "q3": 0.75})
    step = reach * (F.col("q3") - F.col("q1"))
    fences = q.select(*[F.col(g).alias(f"__{g}") for g in groups], (F.col("q1") - step).alias("low"),
                      (F.col("q3") + step).alias("high"), F.col("n").alias("peers"))
    on = [F.col(g).eqNullSafe(F.col(f"__{g}")) for g in groups]
    return (rows.join(fences, on).where((F.col(value) < F.col("low")) | (F.col(value) > F.col("high")))
            .select(*rows.columns, "low", "high", "peers"))


def spend_subtotals(spark: SparkSession, base: str) -> DataFrame:
    """Rows, suppliers and amount per office, year and procedure type with all
    subtotals, for each currency."""
    rows = _combined(spark, base, ["ejercicio", "tipo_procedimiento", "tipo_moneda", "rfc_contratista_proveedor",
                                   "monto_total_contrato_con_impuestos"])
    rows = rows.select("id_entidad", "ejercicio", "tipo_procedimiento", F.col("tipo_moneda").alias("currency"),
                       F.split("rfc_contratista_proveedor", ", ").alias("suppliers"),
                       F.col("monto_total_contrato_con_impuestos").alias("amount"))
    return subtotals(stored(rows, "spend"), ["id_entidad", "ejercicio", "tipo_procedimiento"], "currency")


def subtotals(rows: DataFrame, dimensions: list[str], always: str) -> DataFrame:
    """``grouped_by``, the dimensions, ``always``, ``rows, suppliers,
    total_amount`` for every subset of ``dimensions``, named in ``grouped_by``.

    Rows are added up at the finest level first and suppliers made distinct
    there, so the levels above work on what is left."""
    keys = [*dimensions, always]
    sets = [[*some, always] for n in range(len(dimensions) + 1) for some in combinations(dimensions, n)]
    level = F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in dimensions]).alias("grouped_by")

    def at_all_levels(table: DataFrame, *totals: Column) -> DataFrame:
        return table.groupingSets(sets, *keys).agg(level, *totals)

    finest = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("amount"))
    spend = at_all_levels(finest, F.sum("rows").alias("rows"), F.lit(None).cast("long").alias("suppliers"),
                          F.sum("amount").alias("total_amount"))
    known = rows.select(*keys, F.explode("suppliers").alias("supplier")).distinct()
    suppliers = at_all_levels(known, F.lit(None).cast("long").alias("rows"),
                              F.count_distinct("supplier").alias("suppliers"),
                              F.lit(None).cast("double").alias("total_amount"))
    return (spend.unionByName(suppliers).groupBy("grouped_by", *keys)
            .agg(F.sum("rows").alias("rows"), F.coalesce(F.sum("suppliers"), F.lit(0)).alias("suppliers"),
                 F.sum("total_amount").alias("total_amount")))


def column_dependencies(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """How far supplier and address columns of the cleaned awards determine
    each other. Also writes the rows that break a strong dependency, with the
    value expected instead, to ``out/exceptions``."""
    columns = ["razon_social_adjudicado", "rfc_adjudicado",
               *[c for c in AWARD.columns if c.startswith("domicilio_fiscal_")]]
    rows = stored(clean_table(spark, base, AWARD, columns=columns), "award-addresses")
    return dependencies.measure(rows, columns, "id_procedimiento", out or scratch_path(spark, "dependencies"))


#: What must not exceed what within a row: problem, first and second column,
#: each for tenders, awards and the combined report.
_DELIVERY = "fecha_{}_plazo_entrega"
CONTRADICTIONS = {
    "period": [("fecha_inicio_periodo", "fecha_termino_periodo")] * 3,
    "validity": [("fecha_inicio_vigencia_contrato", "fecha_termino_vigencia_contrato")] * 3,
    "delivery": [tuple((_DELIVERY + end).format(side) for side in ("inicio", "termino"))
                 for end in ("_ejecucion", "_ejecucion", "")],
    "tax": [("monto_contrato_sin_impuestos", with_tax) for with_tax in (
        "monto_total_contrato_con_impuestos", "monto_contrato_con_impuestos", "monto_total_contrato_con_impuestos")],
    "range": [("monto_minimo_con_impuestos", "monto_maximo_con_impuestos"), ("monto_minimo", "monto_maximo"),
              ("monto_minimo_con_impuestos", "monto_maximo_con_impuestos")],
}


def contradictions(code: str) -> Column:
    """The problems of a cleaned row of one format, as an array of structs."""
    at = ("F1", "F2", "FG").index(code)
    found = [F.when(F.col(pair[at][0]) > F.col(pair[at][1]),
                    F.struct(F.lit(problem).alias("problem"), F.lit(pair[at][0]).alias("first_column"),
                             F.lit(pair[at][1]).alias("second_column"))) for problem, pair in CONTRADICTIONS.items()]
    return F.array_compact(F.array(*found))


def contradictory_contract_rows(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Each contradiction between the dates or amounts of a cleaned row, in all
    three formats. Under ``out``, ``<format>/contradictory`` and
    ``<format>/consistent`` together hold every cleaned row once."""
    out, found = out or scratch_path(spark, "contradictions"), []
    for code, fmt in FORMATS.items():
        rows = stored(clean_table(spark, base, fmt).withColumn("problems", contradictions(code)), f"checked-{code}")
        rows.where("size(problems) > 0").write.mode("errorifexists").parquet(f"{out}/{code}/contradictory")
        rows.where("size(problems) = 0").drop("problems").write.mode("errorifexists").parquet(f"{out}/{code}/consistent")
        found.append(spark.read.parquet(f"{out}/{code}/contradictory").select(
            F.lit(code).alias("source"), F.col(fmt.keys[0]).alias("row_id"), F.inline("problems")))
    return found[0].unionByName(found[1]).unionByName(found[2])
