"""Profiling jobs for the three report formats.

The award and tender profiles use fixed column lists (those present in the
table; missing ones are reported), the combined profile uses every column
but ids and long free text. Each job writes a summary table and one
frequency table per column.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from pulcro.operators import profile as pf
from pulcro.session import scratch_path
from pulcro.sources.tables import AWARDS, COMBINED, TENDERS, read_procurement

log = logging.getLogger(__name__)

AWARD_PROFILE_COLUMNS = [
    "ejercicio", "fecha_inicio_periodo", "fecha_termino_periodo", "tipo_procedimiento", "materia",
    "caracter_procedimiento", "nombre_adjudicado", "primer_apellido_adjudicado",
    "segundo_apellido_adjudicado", "razon_social_adjudicado", "rfc_adjudicado",
    "domicilio_fiscal_tipo_vialidad", "domicilio_fiscal_nombre_vialidad",
    "domicilio_fiscal_numero_exterior", "domicilio_fiscal_numero_interior",
    "domicilio_fiscal_tipo_asentamiento", "domicilio_fiscal_nombre_asentamiento",
    "domicilio_fiscal_clave_localidad", "domicilio_fiscal_nombre_localidad",
    "domicilio_fiscal_clave_municipio", "domicilio_fiscal_nombre_municipio_delegacion",
    "domicilio_fiscal_clave_entidad_federativa", "domicilio_fiscal_nombre_entidad_federativa",
    "domicilio_fiscal_codigo_postal", "domicilio_extranjero_pais", "domicilio_extranjero_ciudad",
    "domicilio_extranjero_calle", "domicilio_extranjero_numero", "area_solicitante",
    "area_responsable_ejecucion", "fecha_contrato", "fecha_inicio_vigencia_contrato",
    "fecha_termino_vigencia_contrato", "monto_contrato_sin_impuestos",
    "monto_contrato_con_impuestos", "monto_minimo", "monto_maximo", "tipo_moneda",
    "tipo_cambio_referencia", "forma_pago", "monto_garantias_contragarantias",
    "fecha_inicio_plazo_entrega_ejecucion", "fecha_termino_plazo_entrega_ejecucion",
    "origen_recursos_publicos", "fuente_financiamiento", "se_realizaron_convenios_modificatorios",
    "mecanismos_vigilancia_supervision", "area_responsable_informacion", "fecha_validacion",
    "fecha_actualizacion",
]

TENDER_PROFILE_COLUMNS = [
    "ejercicio", "fecha_inicio_periodo", "fecha_termino_periodo", "tipo_procedimiento",
    "materia_tipo_contratacion", "caracter_procedimiento", "fecha_convocatoria_invitacion",
    "fecha_junta_aclaraciones", "nombre_contratista_proveedor", "primer_apellido_contratista",
    "segundo_apellido_contratista", "razon_social_contratista", "sexo", "rfc_contratista",
    "domicilio_fiscal_tipo_vialidad", "domicilio_fiscal_nombre_vialidad",
    "domicilio_fiscal_numero_exterior", "domicilio_fiscal_numero_interior",
    "domicilio_fiscal_tipo_asentamiento", "domicilio_fiscal_nombre_asentamiento",
    "domicilio_fiscal_clave_localidad", "domicilio_fiscal_nombre_localidad",
    "domicilio_fiscal_clave_municipio", "domicilio_fiscal_nombre_municipio_delegacion",
    "domicilio_fiscal_clave_entidad_federativa", "domicilio_fiscal_nombre_entidad_federativa",
    "domicilio_fiscal_codigo_postal", "domicilio_extranjero_pais", "domicilio_extranjero_ciudad",
    "domicilio_extranjero_calle", "domicilio_extranjero_numero", "area_solicitante",
    "area_contratante", "area_responsable_ejecucion", "fecha_contrato",
    "fecha_inicio_vigencia_contrato", "fecha_termino_vigencia_contrato", "tipo_moneda",
    "tipo_cambio_referencia", "forma_pago", "fecha_inicio_plazo_entrega_ejecucion",
    "fecha_termino_plazo_entrega_ejecucion", "fuente_financiamiento",
    "tipo_fondo_participacion_aportacion", "etapa_obra_publica_servicio",
    "se_realizaron_convenios_modificatorios", "mecanismos_vigilancia_supervision",
    "area_responsable_informacion", "fecha_validacion", "fecha_actualizacion",
]

COMBINED_EXCLUDED = [
    "id_procedimiento", "id", "id_entidad", "descripcion_obras_bienes_servicios",
    "descripcion_razones_eleccion_proveedor", "breve_descripcion_obra_publica", "nota",
]


def _award_unpivot_sql(columns: list[str]) -> str:
    casts = ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in columns)
    return (f"UNPIVOT (SELECT {casts} FROM procedimientos_adj) ON COLUMNS(*) "
            "INTO NAME column_name VALUE value")


# The award profile columns of the direct-award table as exported.
_AWARD_TABLE_PROFILED = [c for c in AWARD_PROFILE_COLUMNS if c not in (
    "caracter_procedimiento", "domicilio_fiscal_clave_localidad",
    "domicilio_fiscal_nombre_municipio_delegacion", "domicilio_extranjero_pais",
    "se_realizaron_convenios_modificatorios", "mecanismos_vigilancia_supervision")]

# Frequency of every non-null value of every profiled award column.
AWARD_VALUE_COUNTS_SQL = (
    "SELECT column_name, value, count(*) AS frequency FROM ("
    + _award_unpivot_sql(_AWARD_TABLE_PROFILED) + ") GROUP BY column_name, value")

# Values ranked by frequency (descending), then value, within each column.
AWARD_RANKED_VALUES_SQL = (
    "SELECT column_name, value, frequency, CAST(row_number() OVER (PARTITION BY column_name "
    "ORDER BY frequency DESC, value) AS INTEGER) AS rank FROM (" + AWARD_VALUE_COUNTS_SQL + ")")

# Exact distinct non-null values per profiled award column.
AWARD_DISTINCT_COUNTS_SQL = (
    "SELECT column_name, count(*) AS distinct_values FROM (" + AWARD_VALUE_COUNTS_SQL
    + ") GROUP BY column_name")

# Filled cells per profiled award column.
AWARD_FILLED_CELLS_SQL = (
    "SELECT column_name, sum(frequency) AS total_frequency FROM (" + AWARD_VALUE_COUNTS_SQL
    + ") GROUP BY column_name")


def listed_present(df: DataFrame, listed: list[str]) -> list[str]:
    have = set(df.columns)
    return [c for c in listed if c in have]


def missing_listed(df: DataFrame, listed: list[str]) -> list[str]:
    have = set(df.columns)
    return [c for c in listed if c not in have]


def awards(spark: SparkSession, base: str) -> tuple[DataFrame, list[str]]:
    df = read_procurement(spark, base, AWARDS)
    return df, listed_present(df, AWARD_PROFILE_COLUMNS)


def tenders(spark: SparkSession, base: str) -> tuple[DataFrame, list[str]]:
    df = read_procurement(spark, base, TENDERS)
    return df, listed_present(df, TENDER_PROFILE_COLUMNS)


def combined(spark: SparkSession, base: str) -> tuple[DataFrame, list[str]]:
    df = read_procurement(spark, base, COMBINED)
    return df, [c for c in df.columns if c not in COMBINED_EXCLUDED]


def award_counts(spark, base) -> DataFrame:
    df, cols = awards(spark, base)
    return pf.value_counts(df, cols)


def select_listed_columns(spark, base):
    return pf.select_listed(read_procurement(spark, base, AWARDS), AWARD_PROFILE_COLUMNS)


def exclude_listed_columns(spark, base):
    return pf.exclude_listed(read_procurement(spark, base, COMBINED), COMBINED_EXCLUDED)


def column_value_counts(spark, base):
    return award_counts(spark, base)


def ranked_value_counts(spark, base):
    return pf.ranked(award_counts(spark, base))


def distinct_value_counts(spark, base):
    return pf.column_totals(award_counts(spark, base)).select("column_name", "distinct_values")


def non_null_totals(spark, base):
    return pf.column_totals(award_counts(spark, base)).select("column_name", "total_frequency")


def top_two_concentration(spark, base):
    df, cols = awards(spark, base)
    ints = [f.name for f in df.schema.fields if pf.type_class(f.dataType) == "Integer"]
    return pf.concentration(pf.value_counts(df, cols), ints)


def column_type_classes(spark, base):
    return pf.type_classes(read_procurement(spark, base, AWARDS))


def suggested_treatments(spark, base):
    return pf.treatments(read_procurement(spark, base, AWARDS))


def profile_award_table(spark, base, out=None):
    """Profile the awards; see ``run_profile`` for what is written."""
    return run_profile(spark, base, "F2", out or scratch_path(spark, "profile-awards"))[0]


def profile_tender_table(spark, base, out=None):
    return run_profile(spark, base, "F1", out or scratch_path(spark, "profile-tenders"))[0]


def profile_combined_table(spark, base, out=None):
    return run_profile(spark, base, "FG", out or scratch_path(spark, "profile-combined"))[0]


def run_profile(spark: SparkSession, base: str, fmt: str, out: str) -> tuple[DataFrame, list[str]]:
    """Profile one format and write ``out/summary`` and
    ``out/frequencies``. Returns the summary and the listed (or excluded)
    names missing from the table."""
    if fmt == "F2":
        df, cols = awards(spark, base)
        missing = missing_listed(df, AWARD_PROFILE_COLUMNS)
    elif fmt == "F1":
        df, cols = tenders(spark, base)
        missing = missing_listed(df, TENDER_PROFILE_COLUMNS)
    else:
        df, cols = combined(spark, base)
        missing = missing_listed(df, COMBINED_EXCLUDED)
    if missing:
        log.warning("%s lacks the listed columns %s", fmt, ", ".join(missing))
    return pf.write_profile(df, cols, out), missing


# ------------------------------------------------------------ estimates

def approx_distinct_profile(spark, base):
    """Estimated distinct values of every profiled award column."""
    return pf.approx_distinct(*awards(spark, base))


def approx_top_values(spark, base):
    """Values that fill at least 0.5 % of a profiled award column."""
    return pf.frequent_values(*awards(spark, base))
