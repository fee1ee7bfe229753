"""Per-value cleaning reports: one row per distinct raw value of a column
with the value its rule gives.

These are the dictionaries a data team reviews before trusting a rule: each
reads the distinct non-null values of one column (a map-side partial
aggregate, so a value held by a third of the rows costs one row per task)
and applies the same rule the table cleaner uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulcro.functions import text as tx
from pulcro.operators.names import is_company, strip_titles
from pulcro.operators.rules import apply_rules, prepare
from pulcro.sources.tables import AWARDS, TENDERS, Lookups, read_procurement


def distinct_values(spark: SparkSession, base: str, table: str, column: str) -> DataFrame:
    """Distinct non-null values of one column, as ``raw_value``."""
    df = read_procurement(spark, base, table)
    return (df.select(F.col(column).cast("string").alias("raw_value"))
            .where(F.col("raw_value").isNotNull()).distinct())


def rule_values(spark: SparkSession, base: str, column: str, rule: str, out: str,
                table: str = AWARDS) -> DataFrame:
    """``(raw_value, out)`` for the distinct values of ``table.column``."""
    vals = distinct_values(spark, base, table, column)
    return apply_rules(vals, [(out, "raw_value", rule)], Lookups(spark, base), keep=["raw_value"])


def native_values(spark: SparkSession, base: str, column: str, fn, out: str, dtype: str = "string",
                  table: str = AWARDS) -> DataFrame:
    vals = distinct_values(spark, base, table, column)
    return vals.select("raw_value", fn(F.col("raw_value")).cast(dtype).alias(out))


def normalize_text_values(spark, base):
    return native_values(spark, base, "razon_social_adjudicado", tx.norm, "normalized")


def extract_integer_values(spark, base):
    return native_values(spark, base, "domicilio_fiscal_clave_municipio", tx.extract_integer,
                         "integer_text")


def clean_amounts(spark, base):
    return native_values(spark, base, "monto_contrato_con_impuestos", tx.parse_amount, "amount",
                         "double")


def clean_dates(spark, base):
    return native_values(spark, base, "fecha_contrato", tx.parse_report_date, "clean_date", "date")


def clean_tax_ids(spark, base):
    return native_values(spark, base, "rfc_adjudicado", tx.tax_ids, "rfc")


def clean_road_type(spark, base):
    return native_values(spark, base, "domicilio_fiscal_tipo_vialidad", tx.road_type, "road_type")


def clean_street_name(spark, base):
    return native_values(spark, base, "domicilio_fiscal_nombre_vialidad", tx.street_name, "street")


def clean_exterior_number(spark, base):
    return native_values(spark, base, "domicilio_fiscal_numero_exterior", tx.exterior_number,
                         "exterior_number")


def clean_interior_number(spark, base):
    return native_values(spark, base, "domicilio_fiscal_numero_interior", tx.interior_number,
                         "interior_number")


def clean_settlement_type(spark, base):
    return native_values(spark, base, "domicilio_fiscal_tipo_asentamiento", tx.settlement_type,
                         "settlement_type")


def clean_postal_code(spark, base):
    return native_values(spark, base, "domicilio_fiscal_codigo_postal", tx.postal_code,
                         "postal_code")


def clean_fiscal_year(spark, base):
    """Rows per raw fiscal year (NULL included) with the kept year."""
    df = read_procurement(spark, base, AWARDS)
    return (df.groupBy("ejercicio").agg(F.count(F.lit(1)).alias("rows"))
            .select("ejercicio", tx.fiscal_year(F.col("ejercicio")).alias("clean_year"), "rows"))


def clean_procedure_type(spark, base):
    return rule_values(spark, base, "tipo_procedimiento", "procedure_type", "procedure_type")


def clean_state_name(spark, base):
    return rule_values(spark, base, "domicilio_fiscal_nombre_entidad_federativa", "state_name",
                       "state_name")


def municipality_code(spark, base):
    return rule_values(spark, base, "domicilio_fiscal_clave_municipio", "municipality_code",
                       "municipality_code")


def state_code(spark, base):
    return rule_values(spark, base, "domicilio_fiscal_clave_entidad_federativa", "state_code",
                       "state_code")


def clean_country(spark, base):
    return rule_values(spark, base, "domicilio_extranjero_pais", "country", "country",
                       table=TENDERS)


def clean_currency(spark, base):
    return rule_values(spark, base, "tipo_moneda", "currency", "currency")


def clean_exchange_rate_currency(spark, base):
    return rule_values(spark, base, "tipo_cambio_referencia", "currency", "currency")


def clean_payment_method(spark, base):
    return rule_values(spark, base, "forma_pago", "payment", "payment_method")


def clean_company_names(spark, base):
    return rule_values(spark, base, "razon_social_adjudicado", "company", "company")


def clean_free_text(spark, base):
    return rule_values(spark, base, "area_solicitante", "free_text", "clean_text")


def clean_hyphen_text(spark, base):
    return rule_values(spark, base, "fuente_financiamiento", "hyphen_text", "clean_text")


def clean_person_names(spark, base):
    return rule_values(spark, base, "nombre_adjudicado", "person_name", "clean_name")


def reject_list_match(spark, base):
    """Settlement names screened against the address reject list."""
    vals = distinct_values(spark, base, AWARDS, "domicilio_fiscal_nombre_asentamiento")
    p = prepare(vals, [("result", "raw_value", "address_name")], Lookups(spark, base))
    hit = p.ctx("result").hit("n", "domicilios")
    return p.df.select("raw_value", hit.isNotNull().alias("rejected"), *p.results())


ADDRESS_NAME_COLUMNS = [
    "domicilio_fiscal_nombre_asentamiento", "domicilio_fiscal_nombre_localidad",
    "domicilio_fiscal_nombre_municipio",
]


def clean_address_names(spark, base):
    """All address-name columns in one pass: unpivot to (column, value),
    count rows per value, screen the distinct values once."""
    df = read_procurement(spark, base, AWARDS)
    long = df.unpivot([], ADDRESS_NAME_COLUMNS, "column_name", "raw_value")
    counted = (long.where(F.col("raw_value").isNotNull())
               .groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows")))
    cleaned = apply_rules(counted, [("clean_value", "raw_value", "address_name")],
                          Lookups(spark, base), keep=["column_name", "raw_value", "rows"])
    return cleaned.select("column_name", "raw_value", "clean_value", "rows")


def company_suffix_flag(spark, base):
    vals = distinct_values(spark, base, AWARDS, "nombre_adjudicado")
    return vals.select("raw_value", is_company(F.col("raw_value")).alias("is_company"))


def strip_name_titles(spark, base):
    vals = distinct_values(spark, base, AWARDS, "nombre_adjudicado")
    return vals.select("raw_value", strip_titles(tx.name_norm(F.col("raw_value"))).alias("stripped"))


def flag_long_names(spark, base):
    vals = distinct_values(spark, base, AWARDS, "nombre_adjudicado")
    return vals.select("raw_value", tx.flag_long(tx.name_norm(F.col("raw_value"))).alias("flagged"))


def clean_person_names_draft(spark, base):
    """The earlier name cleaner: only the address reject list and the
    company-suffix test apply, and surviving names keep their raw text."""
    return rule_values(spark, base, "nombre_adjudicado", "person_name_draft", "clean_name")


# Rows per raw fiscal year with the kept year, in DuckDB SQL.
FISCAL_YEAR_ROWS_SQL = """
SELECT ejercicio,
       CASE WHEN ejercicio BETWEEN 2021 AND 2023 THEN ejercicio END AS clean_year,
       count(*) AS rows
FROM procedimientos_adj
GROUP BY ejercicio
"""

# Integer-looking municipality codes without decimals or leading zeros.
MUNICIPALITY_CODE_INTEGERS_SQL = r"""
SELECT raw_value,
       CASE WHEN regexp_full_match(raw_value, '[0-9]+(\.[0-9]+)?')
            THEN CAST(CAST(regexp_extract(raw_value, '^([0-9]+)', 1) AS HUGEINT) AS VARCHAR)
            ELSE raw_value END AS integer_text
FROM (SELECT DISTINCT domicilio_fiscal_clave_municipio AS raw_value
      FROM procedimientos_adj WHERE domicilio_fiscal_clave_municipio IS NOT NULL)
"""

# Five-digit postal codes recovered from typed text.
POSTAL_CODES_SQL = r"""
SELECT raw_value,
       CASE WHEN regexp_full_match(raw_value, '[0-9]+\.[0-9]+')
                 AND length(replace(raw_value, '.', '')) = 5 THEN replace(raw_value, '.', '')
            WHEN length(raw_value) = 5
                 AND regexp_full_match(raw_value, '\s*[+-]?[0-9]+\s*') THEN raw_value
       END AS postal_code
FROM (SELECT DISTINCT domicilio_fiscal_codigo_postal AS raw_value
      FROM procedimientos_adj WHERE domicilio_fiscal_codigo_postal IS NOT NULL)
"""
