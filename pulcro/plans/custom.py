"""Cleaning any table under its own column names, and comparing rules before
they are switched."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulcro.operators.rules import REPAIRS, RULES, apply_rules, prepare, repaired_rule
from pulcro.plans.routing import rule_for
from pulcro.sources.tables import AWARDS, Lookups, read_procurement

log = logging.getLogger(__name__)


class CustomRun(NamedTuple):
    """A cleaned table and the mapped columns that its source lacks."""

    cleaned: DataFrame
    missing: list[str]


def clean_custom_table(table: DataFrame, key: str, mapping: dict[str, str], lookups: Lookups) -> CustomRun:
    """Clean the columns of ``table`` named in ``mapping`` by the rules given
    there (names in ``pulcro.operators.rules.RULES``).

    Every row stays, with ``key`` unchanged, then the mapped columns in the
    order of the mapping. Mapped columns that the table lacks are reported and
    left out; a rule that doesn't exist is an error."""
    if unknown := sorted(set(mapping.values()) - set(RULES)):
        raise ValueError(f"unknown rules: {unknown}; there are {sorted(RULES)}")
    if key not in table.columns:
        raise ValueError(f"the table has no key column {key}")
    missing = [column for column in mapping if column not in table.columns]
    if missing:
        log.warning("the table lacks mapped columns: %s", ", ".join(missing))
    routing = [(column, column, rule) for column, rule in mapping.items() if column not in missing]
    return CustomRun(apply_rules(table, routing, lookups, keep=[key]), missing)


REPAIRED_COLUMNS = ["nombre_adjudicado", "primer_apellido_adjudicado", "segundo_apellido_adjudicado",
                    "domicilio_fiscal_codigo_postal"]


def rule_repair_changes(spark: SparkSession, base: str, repairs=tuple(REPAIRS)) -> DataFrame:
    """``column_name, raw_value, default_value, repaired_value, rows``: the raw
    award names and postal codes whose cleaned value changes under ``repairs``
    (all of them unless given), to look at before a cleaning run uses them."""
    raw = read_procurement(spark, base, AWARDS).select(*REPAIRED_COLUMNS)
    return repair_changes(raw, REPAIRED_COLUMNS, repairs, Lookups(spark, base))


def repair_changes(raw: DataFrame, columns: list[str], repairs, lookups: Lookups) -> DataFrame:
    """Every different value is cleaned once by both rules of its column."""
    values = (raw.unpivot([], columns, "column_name", "raw_value").where("raw_value is not null")
              .groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows")))
    cells = values.select("*", *[F.when(F.col("column_name") == c, F.col("raw_value")).alias(c) for c in columns])
    routing = [(f"{kind}_{c}", c, repaired_rule(c, rule_for(c), chosen))
               for c in columns for kind, chosen in (("default", ()), ("repaired", repairs))]
    p = prepare(cells, routing, lookups)
    both = p.df.select("column_name", "raw_value", "rows", *p.results())
    found = both.select("column_name", "raw_value", *[
        F.coalesce(*[F.col(f"{kind}_{c}") for c in columns]).alias(f"{kind}_value") for kind in ("default", "repaired")],
        "rows")
    return found.where(~F.col("default_value").eqNullSafe(F.col("repaired_value")))
