"""Cleaning rules and profiles on small tables with written-out results."""

import pytest

from pulcro.plans import profiling, values
from pulcro.plans.reports import exact_quantiles

# Made-up lookups and cell values for these tests.
LOOKUPS = {
    "listas_rechazo": ("lista string, entrada string", [("domicilios", "No aplica"), ("domicilios", "NA")]),
    "entidad_federativa": ("clave int, nombre string", [(22, "Querétaro"), (2, "Valle Alto"), (1, "Valle Alto")]),
    "paises": ("nombre string", [("México",), ("Estados Unidos de América",), ("Francia",)]),
    "alias_moneda": ("alias string, codigo string", [("Pesos mexicanos", "MXN"), ("Dólar", "USD")]),
}

CELLS = {
    "clean_road_type": ("procedimientos_adj", "domicilio_fiscal_tipo_vialidad", {
        "Calle": "Calle", "CALLE ": "CALLE ", "boulevard": "boulevard", "Circunvalacion": "Circunvalacion",
        "Av.": None, "": None}),
    "clean_settlement_type": ("procedimientos_adj", "domicilio_fiscal_tipo_asentamiento", {
        "Colonia": "Colonia", "ZONA  industrial": "ZONA  industrial", "Col.": None}),
    "clean_street_name": ("procedimientos_adj", "domicilio_fiscal_nombre_vialidad", {
        "a": None, "#": None, "A": "A", "5": "5", "Av. Ñuñoz #5, norte": "AV ÑUÑOZ 5 NORTE",
        "Calle  José-María ": "CALLE JOSEMARIA", "$ 5+": "$ 5+"}),
    "clean_exterior_number": ("procedimientos_adj", "domicilio_fiscal_numero_exterior", {
        "S/N": None, "332-a": "332-A", "No. 15": "NO 15", "Km 4.5": "KM 45", "": None}),
    "clean_interior_number": ("procedimientos_adj", "domicilio_fiscal_numero_interior", {
        "b": "B", "-": "-", ".": "", "S/N": None, "no": None, "NA": None, "Piso dos": None, "Piso 2": "PISO 2"}),
    "state_code": ("procedimientos_adj", "domicilio_fiscal_clave_entidad_federativa", {
        "22.0": "22", "Valle Alto": "1", "queretaro": "22", "Otro lugar": "OTRO LUGAR", "no aplica.": None,
        "...": None}),
    "clean_country": ("procedimientos_lic_inv", "domicilio_extranjero_pais", {
        "MX": "MEXICO", "mexico": "MEXICO", "Estados Unidos": "ESTADOS UNIDOS DE AMERICA", "Franciia": "FRANCIA",
        "No aplica": None, "...": None, "Zzzz": None}),
    "clean_exchange_rate_currency": ("procedimientos_adj", "tipo_cambio_referencia", {
        "20.15": None, "pesos mexicanos": "MXN", "DOLAR": "USD", "": None}),
    "clean_free_text": ("procedimientos_adj", "area_solicitante", {
        "15": None, " +7 ": None, "0": "0", "1.5": "15", "Oficina de Compras": "OFICINA DE COMPRAS",
        "No aplica": None}),
    "clean_hyphen_text": ("procedimientos_adj", "fuente_financiamiento", {
        "Estatal - Propios": "ESTATAL - PROPIOS", "12": None, "No  aplica": None}),
}


def _write(spark, folder, tables):
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


@pytest.mark.parametrize("rule", CELLS)
def test_rule(spark, tmp_path, rule):
    table, column, want = CELLS[rule]
    rows = [(v,) for v in [*want, *want, None]]  # repeats and nulls add nothing
    _write(spark, tmp_path, {**LOOKUPS, table: (f"{column} string", rows)})
    found = getattr(values, rule)(spark, str(tmp_path)).collect()
    assert len(found) == len(want) and {r[0]: r[1] for r in found} == want


def test_address_names(spark, tmp_path):
    columns = ["domicilio_fiscal_nombre_asentamiento", "domicilio_fiscal_nombre_localidad",
               "domicilio_fiscal_nombre_municipio"]
    rows = [("Centro", "No aplica", None), ("Centro", "Centro", "El Marqués")]
    _write(spark, tmp_path, {**LOOKUPS, "procedimientos_adj": (", ".join(f"{c} string" for c in columns), rows)})
    found = {tuple(r) for r in values.clean_address_names(spark, str(tmp_path)).select(
        "column_name", "raw_value", "clean_value", "rows").collect()}
    assert found == {(columns[0], "Centro", "CENTRO", 2), (columns[1], "No aplica", None, 1),
                     (columns[1], "Centro", "CENTRO", 1), (columns[2], "El Marqués", "EL MARQUES", 1)}


@pytest.fixture(scope="module")
def profiled(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("profiled")
    rows = [(1, 2021, "x", "b", None), (2, 2021, "x", "a", None), (3, 2022, "x", "a", None), (4, 2023, None, "c", None)]
    _write(spark, folder, {"procedimientos_adj": (
        "id_procedimiento long, ejercicio int, materia string, area_solicitante string, rfc_adjudicado string", rows)})
    return str(folder)


def test_top_two(spark, profiled):
    found = {r[0]: tuple(r)[1:] for r in profiling.top_two_concentration(spark, profiled).select(
        "column_name", "top_value_1", "top_value_2", "share_pct", "observation").collect()}
    assert found == {
        "ejercicio": ("2021", "2022", 75.0, "Valores concentrados en [2021, 2022] con 75.0%"),
        "materia": ("x", None, 100.0, "Columna constante"),
        "area_solicitante": ("a", "b", 75.0, "Valores concentrados en ['a', 'b'] con 75.0%")}


def test_types_and_treatments(spark, profiled):
    number = "Detección de outliers (Z-score/IQR) y estandarización"
    text = "Normalización de texto (strip, lower, regex)"
    classes = {r["column_name"]: r["type_class"] for r in profiling.column_type_classes(spark, profiled).collect()}
    labels = {r["column_name"]: r["suggested_treatment"]
              for r in profiling.suggested_treatments(spark, profiled).collect()}
    assert classes == {"id_procedimiento": "Integer", "ejercicio": "Integer", "materia": "String",
                       "area_solicitante": "String", "rfc_adjudicado": "String"}
    assert labels == {c: number if k == "Integer" else text for c, k in classes.items()}


def test_listed_columns(spark, profiled):
    rows = profiling.select_listed_columns(spark, profiled).orderBy("position").collect()
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    assert [r["column_name"] for r in rows if r["found"]] == [
        "ejercicio", "materia", "rfc_adjudicado", "area_solicitante"]


def test_quantiles_with_a_common_value(spark):
    rows = [(5.0,)] * 300 + [(float(i),) for i in range(100)] + [(None,)]
    found = exact_quantiles(spark.createDataFrame(rows, "x double").repartition(8), "x", [0, 0.01, 0.5, 0.9, 1])
    # 400 values: 0 to 4, then 301 times 5, then 6 to 99
    assert found == pytest.approx({0: 0.0, 0.01: 3.99, 0.5: 5.0, 0.9: 59.1, 1: 99.0})
    assert exact_quantiles(spark.createDataFrame([(None,)], "x double"), "x", [0.5]) == {}
