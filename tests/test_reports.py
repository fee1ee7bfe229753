"""Supplier and amount reports against plain Python over the cleaned rows."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from pulcro.plans import reports
from pulcro.plans.cleaning import clean_table
from pulcro.plans.routing import AWARD


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def awards(spark, odd):
    columns = ["rfc_adjudicado", "razon_social_adjudicado", "fecha_contrato", "monto_contrato_con_impuestos"]
    return clean_table(spark, odd, AWARD, columns=columns).collect()


@pytest.fixture(scope="module")
def suppliers(awards):
    rows = defaultdict(list)
    for r in awards:
        if r["rfc_adjudicado"] is not None and ", " not in r["rfc_adjudicado"]:
            rows[r["rfc_adjudicado"]].append((r["razon_social_adjudicado"], r["fecha_contrato"]))
    return rows


def test_supplier_master(spark, odd, suppliers):
    want = {}
    for rfc, rows in suppliers.items():
        names = Counter(name for name, _ in rows if name)
        days = [day for _, day in rows if day]
        want[rfc] = (min(names, key=lambda n: (-names[n], n), default=None), len(rows),
                     min(days, default=None), max(days, default=None))
    assert {r[0]: tuple(r)[1:] for r in reports.supplier_master(spark, odd).collect()} == want


def test_name_conflicts(spark, odd, suppliers):
    want = {}
    for rfc, rows in suppliers.items():
        names = [name for name, _ in rows if name]
        if len(set(names)) > 1:
            want[rfc] = (sorted(set(names)), len(names))
    assert {r["rfc"]: (r["names"], r["rows"]) for r in reports.rfc_name_conflicts(spark, odd).collect()} == want


def test_amount_outliers(spark, odd, awards):
    amounts = [r["monto_contrato_con_impuestos"] for r in awards if r["monto_contrato_con_impuestos"] is not None]
    q1, q3 = np.quantile(amounts, [0.25, 0.75])
    low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    found = reports.amount_outlier_flags(spark, odd).collect()
    assert sorted(r["amount"] for r in found) == sorted(x for x in amounts if x < low or x > high)
    assert all((r["low"], r["high"]) == pytest.approx((low, high)) for r in found)
