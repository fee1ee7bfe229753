"""Oversight reports against plain versions over all pairs or all rows."""

import datetime
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from pulcro.operators.dependencies import measure
from pulcro.plans.date_order import month_first_offices, month_first_repairs
from pulcro.plans.load_profiles import add_loads, profile_by_load
from pulcro.plans.oversight import (
    concurrent_contracts, contradictions, outliers_within, purchase_series, subtotals)

D0 = datetime.date(2022, 1, 1)


def _day(n):
    return D0 + datetime.timedelta(n)


def test_contracts_at_the_same_time(spark):
    """One supplier holds a third of the rows; some amounts are huge."""
    rng = random.Random(6)
    rows = []
    for i in range(500):
        start = rng.randrange(200)
        rows.append((i, "HOT" if i % 3 == 0 else f"R{rng.randrange(60)}", _day(start), _day(start + rng.randrange(-1, 20)),
                     rng.choice(["MXN", "USD", None]), rng.choice([None, 0.1, 0.2, 1234.56, 1e13, 5e30 if i < 9 else 7.0])))
    rows += [(900, "R1", None, _day(1), "MXN", 1.0), (901, "R1", _day(1), None, "MXN", 1.0)]
    table = spark.createDataFrame(rows, "id_procedimiento long, rfc string, start_date date, end_date date, "
                                        "currency string, amount double")
    found = {r[0]: r for r in concurrent_contracts(table).collect()}
    valid = [r for r in rows if r[2] and r[3] and r[2] <= r[3]]
    assert found.keys() == {r[0] for r in valid}
    for r in valid:
        others = [o for o in valid if o[0] != r[0] and o[1] == r[1] and o[2] <= r[3] and r[2] <= o[3]]
        amounts = [o[5] for o in others if o[4] == r[4] and o[5] is not None]
        assert found[r[0]]["concurrent"] == len(others)
        got = found[r[0]]["concurrent_amount"]
        assert (got is None) == (not amounts) and (not amounts or np.isclose(got, sum(amounts), rtol=1e-12, atol=1e-9))


def test_purchase_series(spark):
    days = [("a", "r", "MXN", 0, 5.0), ("a", "r", "MXN", 30, None), ("a", "r", "MXN", 60, 1.0), ("a", "r", "MXN", 91, 2.0),
            ("a", "r", None, 3, None), ("a", "r", None, 3, None), ("b", "r", "MXN", 1, 1.0), ("b", "r", "MXN", 40, 1.0)]
    table = spark.createDataFrame([(*d[:3], _day(d[3]), d[4]) for d in days],
                                  "area string, rfc string, currency string, day date, amount double")
    found = {tuple(r) for r in purchase_series(table, 30).collect()}
    assert found == {("a", "r", "MXN", _day(0), _day(60), 3, 6.0), ("a", "r", None, _day(3), _day(3), 2, None)}


def test_outliers_within_groups(spark):
    """One group holds half of the rows; small groups and NULL are groups too."""
    rng = np.random.default_rng(3)
    rows = [(i, int(rng.integers(30)) if i % 2 else 99, None if i % 5 == 0 else "x", float(round(rng.lognormal(3, 1.2), 1)))
            for i in range(6000)] + [(9001, 500, "x", 3.0), (9002, None, None, 1.0), (9003, None, None, 2.0)]
    table = spark.createDataFrame(rows, "id long, office int, kind string, amount double")
    found = {r["id"]: (r["low"], r["high"], r["peers"]) for r in outliers_within(table, ["office", "kind"], "amount").collect()}
    groups = defaultdict(list)
    for i, office, kind, amount in rows:
        groups[office, kind].append((i, amount))
    want = {}
    for members in groups.values():
        q1, q3 = np.quantile([a for _, a in members], [0.25, 0.75])
        low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        want.update({i: (low, high, len(members)) for i, a in members if a < low or a > high})
    assert found.keys() == want.keys() and len(want) > 100
    assert all(np.allclose(found[i], want[i]) for i in want)


def test_subtotals(spark):
    rng = random.Random(9)
    rows = [(rng.choice([1, 2, None]), rng.choice(["p", None]), rng.choice(["MXN", None]),
             rng.choice([None, ["A"], ["A", "B"], ["C"]]), rng.choice([None, 1.5, 2.0])) for _ in range(80)]
    table = spark.createDataFrame(rows, "office int, kind string, currency string, suppliers array<string>, amount double")
    found = {tuple(r)[:4]: tuple(r)[4:] for r in subtotals(table, ["office", "kind"], "currency").collect()}
    want = defaultdict(list)
    for row in rows:
        for n in range(3):
            for some in combinations((0, 1), n):
                name = ",".join(("office", "kind")[i] for i in some)
                want[name, row[0] if 0 in some else None, row[1] if 1 in some else None, row[2]].append(row)
    assert found == {k: (len(g), len({s for r in g for s in r[3] or []}),
                         sum(r[4] for r in g if r[4] is not None) if any(r[4] is not None for r in g) else None)
                     for k, g in want.items()}


def test_columns_that_determine_each_other(spark, tmp_path):
    """Every sixtieth row has the wrong town for its postal code."""
    rows = [(i, str(i % 20), f"T{i % 20 // 2 if i % 60 else 99}", None if i % 3 else "s") for i in range(2000)]
    table = spark.createDataFrame(rows, "id long, code string, town string, street string")
    columns = ["code", "town", "street"]
    found = {(r[0], r[1]): tuple(r)[2:] for r in measure(table, columns, "id", str(tmp_path / "out"), 0.9).collect()}
    for x, y in ((a, b) for a in columns for b in columns if a != b):
        pairs = [(r[1 + columns.index(x)], r[1 + columns.index(y)]) for r in rows]
        pairs = [p for p in pairs if None not in p]
        best = defaultdict(Counter)
        for a, b in pairs:
            best[a][b] += 1
        wrong = len(pairs) - sum(max(c.values()) for c in best.values())
        assert found[x, y] == (len(pairs), len(best), wrong, 1 - wrong / len(pairs))
    broken = spark.read.parquet(str(tmp_path / "out/exceptions")).where("determinant = 'code' and dependent = 'town'")
    assert {tuple(r) for r in broken.select("id", "determinant_value", "found", "expected").collect()} == {
        (i, "0", "T99", "T0") for i in range(0, 2000, 60)}


def test_offices_that_write_the_month_first(spark):
    rows = [(1, 7, "03/25/2022", " 2-1-22 "), (2, 7, "04/05/2022 10:30", "2022-03-04"), (3, 7, None, "x"),
            (4, 8, "25/03/2022", "01/02/2022"), (5, None, "03/25/2022", None), (6, 9, "01/02/2022", "05/05/2022"),
            (7, 7, "13/01/2022", "45/99/2022")]
    table = spark.createDataFrame(rows, "id long, office int, fecha_a string, fecha_b string")
    assert [r[0] for r in month_first_offices(table, "office", ["fecha_a", "fecha_b"]).collect()] == []
    table = table.unionByName(spark.createDataFrame([(8, 7, "12/31/2022", None)], table.schema))
    found = {(r[0], r[1]): (r[3], r[4], r[5]) for r in month_first_repairs(table, "id", "office").collect()}
    day = datetime.date
    assert found == {
        (1, "fecha_a"): ("03/25/2022", None, day(2022, 3, 25)), (1, "fecha_b"): (" 2-1-22 ", day(2022, 1, 2), day(2022, 2, 1)),
        (2, "fecha_a"): ("04/05/2022 10:30", day(2022, 5, 4), day(2022, 4, 5)),
        (7, "fecha_a"): ("13/01/2022", day(2022, 1, 13), None), (8, "fecha_a"): ("12/31/2022", None, day(2022, 12, 31))}


def test_profile_grows_by_load(spark, tmp_path):
    """The profile after each load equals one over all rows so far, also when a
    load is added twice."""
    out = str(tmp_path / "loads")
    rows = [(None if i < 50 else _day(i // 1000), f"v{i * i % 4001}" if i % 7 else "", None if i < 2000 else i % 90)
            for i in range(4000)]
    table = spark.createDataFrame(rows, "load date, a string, b int")
    for chosen in ("load is null or load < '2022-01-03'", "load >= '2022-01-03'", "load = '2022-01-04'"):
        add_loads(table.where(chosen), "load", ["a", "b"], out)
    found = {(r[0], r[1]): (r[2], r[3]) for r in profile_by_load(spark, out).collect()}
    loads = [None, *sorted({r[0] for r in rows if r[0]})]
    for n, load in enumerate(loads):
        for i, column in ((1, "a"), (2, "b")):
            cells = [r[i] for r in rows if r[0] in loads[:n + 1] and r[i] is not None]
            filled, different = found.pop((load, column), (0, 0))
            assert filled == len(cells) and abs(different - len(set(cells))) <= (0.05 * len(set(cells)) if len(set(cells)) > 100 else 0)
    assert not found


def test_contradictions(spark):
    row = spark.createDataFrame([("2022-02-01", "2022-01-01", None, "2022-01-01", "2022-01-01", "2022-01-01", 5.0, 4.0, 1.0, 1.0)],
                                "fecha_inicio_periodo string, fecha_termino_periodo string, fecha_inicio_vigencia_contrato string, "
                                "fecha_termino_vigencia_contrato string, fecha_inicio_plazo_entrega string, "
                                "fecha_termino_plazo_entrega string, monto_contrato_sin_impuestos double, "
                                "monto_total_contrato_con_impuestos double, monto_minimo_con_impuestos double, "
                                "monto_maximo_con_impuestos double")
    found = row.select(F.inline(contradictions("FG"))).collect()
    assert [tuple(r) for r in found] == [
        ("period", "fecha_inicio_periodo", "fecha_termino_periodo"),
        ("tax", "monto_contrato_sin_impuestos", "monto_total_contrato_con_impuestos")]
