"""Contracts across reports: one register of all three formats, and award
amounts in one currency."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulcro.functions.text import parse_amount
from pulcro.operators.quantiles import group_quantiles
from pulcro.plans.cleaning import clean_table, prepared
from pulcro.plans.reports import UNION_COLUMNS
from pulcro.plans.routing import AWARD, COMBINED, TENDER
from pulcro.session import scratch_path, stored


def contract_register(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """One record per procedure and winner over tenders, awards and the
    combined report, written to ``out``."""
    shared = ["ejercicio", "tipo_procedimiento", "fecha_contrato", "fecha_actualizacion"]
    parts = []
    for index, fmt in enumerate((AWARD, TENDER, COMBINED)):
        named = {name: UNION_COLUMNS[name][index] for name in ("rfc", "company", "amount_with_tax", "currency")}
        clean = clean_table(spark, base, fmt, columns=[*named.values(), *shared])
        parts.append(clean.select(F.lit(fmt.code).alias("source"), "id_procedimiento",
                                  *[F.col(column).alias(name) for name, column in named.items()], *shared))
    out = out or scratch_path(spark, "contract-register")
    register(reduce(DataFrame.unionByName, parts)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def register(rows: DataFrame) -> DataFrame:
    """One row per ``id_procedimiento`` and ``rfc`` (NULL is a value): how many
    rows report it, their formats, and each field from the latest row that
    fills it. Of rows updated on one day, the combined report comes last, then
    the greatest value wins. The currency is that of the amount chosen."""

    def latest(field: str, *beside: str) -> Column:
        rank = F.struct("fecha_actualizacion", (F.col("source") != "FG").alias("direct"), field, *beside)
        return F.max(F.when(F.col(field).isNotNull(), rank))

    fields = ["company", "ejercicio", "tipo_procedimiento", "fecha_contrato"]
    return (rows.withColumn("company", F.nullif("company", F.lit("")))
            .groupBy("id_procedimiento", "rfc")
            .agg(F.count(F.lit(1)).alias("reports"), F.array_sort(F.collect_set("source")).alias("sources"),
                 *[latest(field).getField(field).alias(field) for field in fields],
                 latest("amount_with_tax", "currency").alias("amount"))
            .select("id_procedimiento", "rfc", "reports", "sources", *fields, "amount.amount_with_tax", "amount.currency"))


def award_amounts_in_pesos(spark: SparkSession, base: str) -> DataFrame:
    """Every award amount in pesos, by its own exchange rate or the latest one
    that other dollar contracts reported."""
    p = prepared(spark, base, AWARD, columns=["tipo_moneda", "monto_contrato_con_impuestos", "fecha_contrato"])
    rows = p.df.select("id_procedimiento", parse_amount("tipo_cambio_referencia").alias("reported"), *p.results())
    return in_pesos(stored(rows.select(
        "id_procedimiento", F.col("tipo_moneda").alias("currency"), F.col("monto_contrato_con_impuestos").alias("amount"),
        F.col("fecha_contrato").alias("signed"), "reported"), "award-amounts"))


def in_pesos(rows: DataFrame) -> DataFrame:
    """``id_procedimiento, currency, amount, rate, rate_date, amount_mxn`` from
    rows with ``signed`` (date) and ``reported`` (exchange rate; up to 1 it is
    a filler). A dollar row without a rate borrows the median rate of the
    latest day that has one, no later than its own; ``rate_date`` is that day."""
    dollars = F.col("currency") == "USD"
    rows = rows.withColumn("own", F.when(dollars & (F.col("reported") > 1), F.col("reported")))
    rates = group_quantiles(rows.where("signed is not null"), ["signed"], "own", {"median": 0.5})
    # One row per calendar day, so a single task holds them all.
    upto = Window.orderBy("signed")
    days = (rows.where("signed is not null").select("signed").distinct().join(rates, "signed", "left")
            .select("signed", F.last("median", ignorenulls=True).over(upto).alias("lent"),
                    F.last(F.when(F.col("median").isNotNull(), F.col("signed")), ignorenulls=True).over(upto).alias("day")))
    borrows = dollars & F.col("own").isNull()
    rate = F.when(F.col("currency") == "MXN", 1.0).when(dollars, F.coalesce("own", "lent"))
    return (rows.join(days, "signed", "left")
            .select("id_procedimiento", "currency", "amount", rate.alias("rate"), F.when(borrows, F.col("day")).alias("rate_date"))
            .withColumn("amount_mxn", F.col("amount") * F.col("rate")))
