"""Every report on three small tables with results written out by hand."""

import datetime

import pytest
from pyspark.sql import functions as F

from pulcro.plans import cleaning, profiling, reports, values
from pulcro.plans.routing import FORMATS
from pulcro.sources import tables
from pulcro.streaming import jobs

ONE, TWO = "AAA120101AB1", "BBB130202CD2"
DAY = datetime.date

# Made-up awards, tenders and combined rows; columns not named are NULL.
AWARDS = [
    {"id_procedimiento": 1, "ejercicio": 2022, "nombre_adjudicado": "Ana", "razon_social_adjudicado": "Obras Uno",
     "rfc_adjudicado": ONE, "fecha_contrato": "05/01/2022", "monto_contrato_con_impuestos": "100", "tipo_moneda": "Pesos",
     "fecha_actualizacion": "01/02/2022", "materia": "Obra"},
    {"id_procedimiento": 2, "ejercicio": 2022, "nombre_adjudicado": "no aplica", "razon_social_adjudicado": "Obras Unno",
     "rfc_adjudicado": f"{ONE} / {TWO}", "fecha_contrato": "20/01/2022", "monto_contrato_con_impuestos": "50.5",
     "tipo_moneda": "Pesos", "fecha_actualizacion": "01/02/2022", "materia": "Obra"},
    {"id_procedimiento": 2, "ejercicio": 2022, "nombre_adjudicado": "no aplica", "razon_social_adjudicado": "Obras Unno",
     "rfc_adjudicado": f"{ONE} / {TWO}", "fecha_contrato": "20/01/2022", "monto_contrato_con_impuestos": "60",
     "tipo_moneda": "Pesos", "fecha_actualizacion": "01/03/2022", "materia": "Bien"},
    {"id_procedimiento": 3, "ejercicio": 2019, "nombre_adjudicado": "Gas S.A.", "razon_social_adjudicado": "Limpieza Total",
     "rfc_adjudicado": TWO, "fecha_contrato": "31/02/2022", "monto_contrato_con_impuestos": "$7", "tipo_moneda": "Dolar"},
]
AWARDS.insert(1, AWARDS[0])  # an exact repeat
TENDERS = [{"id_procedimiento": 10, "ejercicio": 2021, "sexo": "F"}]
COMBINED = [
    {"id": 1, "id_procedimiento": 10, "id_entidad": 101, "ejercicio": 2021, "monto_total_contrato_con_impuestos": "10",
     "tipo_moneda": "Pesos", "nota": "long text"},
    {"id": 2, "id_procedimiento": 2, "id_entidad": 101, "ejercicio": 2021, "monto_total_contrato_con_impuestos": "2.5",
     "tipo_moneda": "Pesos"},
    {"id": 3, "id_procedimiento": 77, "id_entidad": None, "ejercicio": 2030, "area_solicitante": "No aplica"},
]
LOOKUPS = {
    "listas_rechazo": ("lista string, entrada string", [("domicilios", "No aplica"), ("domicilios", "NO APLICA"), ("nombre", "X")]),
    "entidad_federativa": ("clave int, nombre string", [(22, "Querétaro")]),
    "municipio_qro": ("clave int, nombre string", [(14, "Querétaro")]),
    "tipo_procedimiento": ("tipo string", [("Licitación pública",), (None,), ("LICITACION PUBLICA",)]),
    "paises": ("nombre string", [("México",)]),
    "alias_moneda": ("alias string, codigo string", [("Pesos", "MXN"), ("Dólar", "USD")]),
}


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("small"))
    for fmt, rows in zip(("F2", "F1", "FG"), (AWARDS, TENDERS, COMBINED)):
        fmt = FORMATS[fmt]
        names = list(dict.fromkeys([*fmt.keys, *fmt.columns, *(c for r in rows for c in r)]))
        kinds = {"id": "long", "id_procedimiento": "long", "ejercicio": "int", "id_entidad": "int"}
        spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows],
                              ", ".join(f"{c} {kinds.get(c, 'string')}" for c in names)
                              ).coalesce(1).write.parquet(f"{folder}/{fmt.table}.parquet")
    for name, (schema, rows) in LOOKUPS.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


HIT = ("reject_list", "domicilios", "NO APLICA", 100.0)


def test_snapshot_is_unchanged(spark, small):
    source = spark.read.parquet(f"{small}/procedimientos_adj.parquet")
    copy = tables.snapshot_award_table(spark, small)
    assert copy.schema == source.schema and sorted(map(str, copy.collect())) == sorted(map(str, source.collect()))


def test_statements_read_back(spark, small):
    found = {r["statement"] for r in cleaning.award_correction_statements(spark, small).collect()}
    assert len(found) == 4 and all("monto_contrato_con_impuestos = " in s for s in found)
    assert sum("fecha_contrato = '2022-01-20'" in s and "monto_contrato_con_impuestos = 50.5," in s for s in found) == 1


def test_profiled_columns_and_frequencies(spark, small, tmp_path):
    found = {r["column_name"]: (r["in_table"], r["profiled"]) for r in profiling.exclude_listed_columns(spark, small).collect()}
    assert found["nota"] == found["id"] == (True, False) and found["ejercicio"] == (True, True)
    assert found["breve_descripcion_obra_publica"] == (False, False)
    tender = {r["column_name"]: tuple(r)[1:] for r in profiling.profile_tender_table(spark, small).collect()}
    assert tender.keys() == {"ejercicio", "sexo"} and tender["sexo"][:4] == (1, "String", 1, "Columna constante")
    combined = {r["column_name"]: (r["distinct_values"], r["total_frequency"])
                for r in profiling.profile_combined_table(spark, small).collect()}
    assert combined == {"ejercicio": (2, 3), "monto_total_contrato_con_impuestos": (2, 2), "tipo_moneda": (1, 2),
                        "area_solicitante": (1, 1)}
    out = str(tmp_path / "profile")
    cleaned = {r["column_name"]: r["observation"] for r in reports.profile_cleaned_awards(spark, small, out).collect()}
    assert cleaned["monto_contrato_con_impuestos"] == "Valores concentrados en ['100.0', '50.5'] con 75.0%"
    table = spark.read.parquet(f"{out}/frequencies").where("column_name = 'tipo_moneda'").select("value", "frequency")
    assert [tuple(r) for r in table.collect()] == [("MXN", 4), ("USD", 1)]


def test_streamed_counts_and_quantiles(spark, small):
    counts = {(r["column_name"], r["value"]): r["frequency"] for r in jobs.stream_value_counts(spark, small).collect()}
    assert counts["materia", "Obra"] == 3 and counts["tipo_moneda", "Dolar"] == 1 and counts["ejercicio", "2022"] == 4
    quantiles = reports.approx_amount_quantiles(spark, small).where(F.col("p") == 0.5).collect()
    assert [(r["column_name"], r["value"]) for r in quantiles] == [("monto_contrato_con_impuestos", 60.0)]
