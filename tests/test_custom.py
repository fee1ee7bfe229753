"""Cleaning a table with column names and lists of its own, and rules with
repairs switched on."""

import datetime

import pytest

from pulcro.operators import rules
from pulcro.operators.rules import REPAIRS, apply_rules, repaired_rule
from pulcro.plans.cleaning import run_cleaning
from pulcro.plans.custom import clean_custom_table, repair_changes
from pulcro.plans.routing import AWARD, rule_for
from pulcro.session import stored
from pulcro.sources.tables import Lookups, load_alias_files, load_list_file

# Made-up reject lists, aliases and cells for these tests.
LISTS = [("nombre", "JUANITO"), ("domicilios", "NO APLICA"), ("primer_apellido", "APELLIDO UNO"),
         ("segundo_apellido", "SIN SEGUNDO")]


@pytest.fixture(scope="module")
def lookups(spark):
    return Lookups(spark, reject_lists=spark.createDataFrame(LISTS, "lista string, entry string"),
                   aliases=spark.createDataFrame([("PESOS", "MXN")], "n string, code string"),
                   catalogs={name: spark.createDataFrame([(22, "QUERETARO")], "clave int, entry string")
                             for name in ("paises", "tipo_procedimiento", "entidad_federativa", "municipio_qro")})


def _clean(spark, lookups, column, values, repairs):
    rule = repaired_rule(column, rule_for(column), repairs)
    rows = spark.createDataFrame([(v,) for v in values], "v string")
    return {r["v"]: r["out"] for r in apply_rules(rows, [("out", "v", rule)], lookups, keep=["v"]).collect()}


@pytest.mark.parametrize("repairs, column, expected", [
    ((), "nombre_adjudicado", {"MARIA CRUZ": None, "Acme S.A. de C.V.": None, "Juanito": None, "Ana": "ANA"}),
    (("whole_word_suffixes",), "nombre_adjudicado",
     {"MARIA CRUZ": "MARIA CRUZ", "Acme S.A. de C.V.": None, "Acme SA DE CV": None, "Juanito": None, "": ""}),
    ((), "primer_apellido_adjudicado", {"Apellido uno": "APELLIDO UNO", "juanito": None, "no aplica": None}),
    (("surname_lists",), "primer_apellido_adjudicado",
     {"Apellido uno": None, "juanito": "JUANITO", "no aplica": None, "sin segundo": "SIN SEGUNDO", "MARIA CRUZ": None}),
    (("surname_lists",), "segundo_apellido_adjudicado", {"sin segundo": None, "Apellido uno": "APELLIDO UNO"}),
    (("surname_lists",), "nombre_adjudicado", {"Juanito": None}),
    ((), "domicilio_fiscal_codigo_postal", {"76000.0": None, "7600.0": "76000", "76.000": "76000"}),
    (("postal_decimals",), "domicilio_fiscal_codigo_postal",
     {"76000.0": "76000", "7600.0": None, "76.000": "76000", "C.P. 76000": None, "76000": "76000"}),
])
def test_each_repair_works_alone(spark, lookups, repairs, column, expected):
    assert _clean(spark, lookups, column, expected, repairs) == expected


def test_changes_before_a_switch(spark, lookups):
    columns = ["nombre_adjudicado", "domicilio_fiscal_codigo_postal"]
    raw = spark.createDataFrame([("MARIA CRUZ", "76000.0"), ("MARIA CRUZ", "76000"), ("Ana", None), (None, "7600.0")],
                                f"{columns[0]} string, {columns[1]} string")
    found = {tuple(r) for r in repair_changes(raw, columns, tuple(REPAIRS), lookups).collect()}
    assert found == {(columns[0], "MARIA CRUZ", None, "MARIA CRUZ", 2), (columns[1], "76000.0", None, "76000", 1),
                     (columns[1], "7600.0", "76000", None, 1)}
    with pytest.raises(ValueError, match="unknown repairs"):
        repaired_rule("nombre_adjudicado", "person_name", ["typo"])


def test_own_names_and_lists_from_files(spark, tmp_path):
    (tmp_path / "empresas.txt").write_text("Compañía Falsa\nNo aplica\n\n", encoding="utf-8")
    (tmp_path / "pesos.txt").write_text("Pesos M.N.\n", encoding="utf-8")
    (tmp_path / "dolares.txt").write_text("Dólares\nPesos M.N.\n", encoding="utf-8")
    own = Lookups(spark, reject_lists=load_list_file(spark, str(tmp_path / "empresas.txt"), "razon_social"),
                  aliases=load_alias_files(spark, {"MXN": str(tmp_path / "pesos.txt"), "USD": str(tmp_path / "dolares.txt")}))
    table = spark.createDataFrame(
        [(7, "Compania falsa", "3/2/22", "pesos mn"), (7, "Obras Ñandú", "2022-02-30", "DOLARES"), (8, None, None, None)],
        "folio long, empresa string, firmado string, moneda string")
    run = clean_custom_table(table, "folio", {"moneda": "currency", "empresa": "company", "firmado": "date", "rfc": "tax_id"}, own)
    assert run.missing == ["rfc"] and run.cleaned.columns == ["folio", "moneda", "empresa", "firmado"]
    assert sorted(map(tuple, run.cleaned.collect()), key=str) == [
        (7, "MXN", None, datetime.date(2022, 2, 3)), (7, "USD", "OBRAS NANDU", None), (8, None, None, None)]
    with pytest.raises(ValueError, match="unknown rules"):
        clean_custom_table(table, "folio", {"moneda": "money"}, own)
    with pytest.raises(ValueError, match="aliases|paises"):
        clean_custom_table(table, "folio", {"empresa": "country"}, own).cleaned.collect()


def test_run_on_a_given_table(spark, lookups, tmp_path):
    """Cells of every kind come out under their own column, and the audit and
    the statements say the same."""
    given = {"ejercicio": 2022, "fecha_contrato": "1/2/2022", "nombre_adjudicado": "Lic. Ana O'Neil",
             "primer_apellido_adjudicado": "no aplica", "razon_social_adjudicado": "Línea\nuno",
             "rfc_adjudicado": "abc 120101 xy1", "domicilio_fiscal_tipo_vialidad": "Calle",
             "domicilio_fiscal_nombre_vialidad": "5 de\nMayo", "domicilio_fiscal_codigo_postal": "76000.0",
             "domicilio_fiscal_clave_municipio": "Querétaro", "domicilio_fiscal_nombre_entidad_federativa": "Queretaro",
             "monto_contrato_con_impuestos": "12500000", "monto_minimo": "$5", "tipo_moneda": "Pesos",
             "forma_pago": "Transferencia", "fuente_financiamiento": "Fondo - Propio", "area_solicitante": "15"}
    raw = spark.createDataFrame(
        [(1, given["ejercicio"], *[given.get(c) for c in AWARD.columns[1:]])],
        ", ".join(["id_procedimiento long", "ejercicio int", *[f"{c} string" for c in AWARD.columns[1:]]]))
    paths = run_cleaning(spark, None, "F2", str(tmp_path / "out"), raw=raw, lookups=lookups, repairs=["postal_decimals"])
    row = spark.read.parquet(paths["cleaned"]).first().asDict()
    assert {c: v for c, v in row.items() if v is not None} == {
        "id_procedimiento": 1, "ejercicio": 2022, "fecha_contrato": datetime.date(2022, 2, 1),
        "nombre_adjudicado": "ANA ONEIL", "razon_social_adjudicado": "LINEA UNO", "rfc_adjudicado": "ABC120101XY1",
        "domicilio_fiscal_tipo_vialidad": "Calle", "domicilio_fiscal_nombre_vialidad": "5 DE MAYO",
        "domicilio_fiscal_codigo_postal": "76000", "domicilio_fiscal_clave_municipio": "22",
        "domicilio_fiscal_nombre_entidad_federativa": "QUERETARO", "monto_contrato_con_impuestos": 12500000.0,
        "tipo_moneda": "MXN", "forma_pago": "TRANSFERENCIA BANCARIA", "fuente_financiamiento": "FONDO - PROPIO"}
    audit = spark.read.parquet(paths["audit"]).collect()
    assert [tuple(r) for r in audit] == [
        (1, "primer_apellido_adjudicado", "no aplica", "reject_list", "domicilios", "NO APLICA", 100.0)]
    statement = spark.read.text(paths["statements"]).first()[0]
    assert "monto_contrato_con_impuestos = 12500000.0, monto_minimo = NULL" in statement
    assert statement.startswith("UPDATE procedimientos_adj SET ejercicio = 2022, ") and "fecha_contrato = '2022-02-01'" in statement


def test_only_different_texts_are_normalized_for_the_lists(spark, monkeypatch):
    # Made-up cells: one listed text in several spellings, repeats, empty and missing ones.
    kept = {}
    monkeypatch.setattr(rules, "stored", lambda df, name: stored(kept.setdefault(name, df), name))
    cells = ["Ninguno", " ninguno ", "NINGÚNO", "Obras Uno", "Obras Uno", "...", "", None]
    lists = spark.createDataFrame([("razon_social", "NINGUNO")], "lista string, entry string")
    rows = spark.createDataFrame(list(enumerate(cells)), "id long, name string")
    clean = rules.apply_rules(rows, [("name", "name", "company")], Lookups(spark, reject_lists=lists), ["id"])
    assert [r.name for r in clean.orderBy("id").collect()] == [None, None, None, "OBRAS UNO", "OBRAS UNO", "", "", None]
    distinct = kept["keys"]._jdf.queryExecution().optimizedPlan()
    assert distinct.nodeName() == "Aggregate" and "regexp_replace" in distinct.toString()
    assert "regexp_replace" not in distinct.children().apply(0).toString()
