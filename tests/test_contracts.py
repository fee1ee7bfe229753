"""The contract register and amounts in pesos, against written-out results."""

import datetime

from pulcro.plans.contracts import award_amounts_in_pesos, in_pesos, register


def _day(n):
    return datetime.date(2022, 1, n)


def test_register_takes_each_field_from_the_latest_report(spark):
    rows = [
        ("F2", 1, "R", "OLD NAME", 5.0, "MXN", 2021, "A", _day(1), _day(1)),
        ("F2", 1, "R", "", None, "USD", None, "B", None, _day(3)),
        ("FG", 1, "R", "Z", 9.0, "MXN", 2022, "C", _day(2), _day(3)),
        ("F1", 1, "R", "NAME", 7.0, None, 2022, "B", None, _day(3)),
        ("F1", 1, "R", "NAME", 7.0, "USD", 2022, "B", None, _day(3)),
        ("F1", 1, None, None, None, "MXN", None, None, None, None),
        ("FG", 2, "R", None, 1.0, "MXN", 2023, None, None, None),
        ("FG", 2, "R", "N", 2.0, None, 2021, None, None, None),
    ]
    table = spark.createDataFrame(rows, "source string, id_procedimiento long, rfc string, company string, "
                                        "amount_with_tax double, currency string, ejercicio int, "
                                        "tipo_procedimiento string, fecha_contrato date, fecha_actualizacion date")
    assert {tuple(r)[:2]: tuple(r)[2:] for r in register(table).collect()} == {
        (1, "R"): (5, ["F1", "F2", "FG"], "NAME", 2022, "B", _day(2), 7.0, "USD"),
        (1, None): (1, ["F1"], None, None, None, None, None, None),
        (2, "R"): (2, ["FG"], "N", 2023, None, None, 2.0, None)}
    assert register(table.limit(0)).collect() == []


def test_amounts_in_pesos(spark):
    rows = [(1, "MXN", 10.0, _day(5), 20.0), (2, "USD", 10.0, _day(5), 20.0), (3, "USD", 1.0, _day(5), 22.0),
            (4, "USD", 2.0, _day(5), 1.0), (5, "USD", 2.0, _day(9), None), (6, "USD", 2.0, _day(4), 0.0),
            (7, "USD", 2.0, None, None), (8, "USD", None, None, 18.0), (9, None, 3.0, _day(9), 19.0),
            (5, "USD", 2.0, _day(9), None)]
    table = spark.createDataFrame(rows, "id_procedimiento long, currency string, amount double, signed date, reported double")
    assert sorted(tuple(r)[:1] + tuple(r)[3:] for r in in_pesos(table).collect()) == [
        (1, 1.0, None, 10.0), (2, 20.0, None, 200.0), (3, 22.0, None, 22.0), (4, 21.0, _day(5), 42.0),
        (5, 21.0, _day(5), 42.0), (5, 21.0, _day(5), 42.0), (6, None, None, None), (7, None, None, None),
        (8, 18.0, None, None), (9, None, None, None)]


def test_every_award_has_an_amount_row(spark, data_dir):
    found = award_amounts_in_pesos(spark, f"{data_dir}/odd")
    assert found.count() == spark.read.parquet(f"{data_dir}/odd/procedimientos_adj.parquet").count()
    assert found.where("currency = 'MXN' and not amount_mxn <=> amount").isEmpty()
