import random

from pyspark.sql import functions as F
from pulcro.operators.graph import connected_components


def _names(rng, n):
    # Made-up supplier names with small spelling variations.
    stems = ["COMERCIALIZADORA ALTA", "DISTRIBUIDORA SUR", "GRUPO NORTE", "MEDICA RIBERA", "A B"]
    out = set()
    while len(out) < n:
        s = rng.choice(stems) + " " + "".join(rng.choice("ABCDE") for _ in range(rng.randint(1, 6)))
        if rng.random() < 0.5:
            s += rng.choice([" SA DE CV", " SC", " SAPI DE CV", ""])
        out.add(s)
    return sorted(out)


def test_connected_components_match_union_find(spark):
    rng = random.Random(5)
    edges = [(f"n{rng.randint(0, 60):02d}", f"n{rng.randint(0, 60):02d}") for _ in range(50)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["node"]: r["label"] for r in connected_components(df).collect()}
    nodes = {x for e in edges for x in e}
    comp = {}
    for x in nodes:
        comp.setdefault(find(x), []).append(x)
    for members in comp.values():
        for x in members:
            assert got[x] == min(members)


def test_list_file_reader(spark, tmp_path):
    from pulcro.sources.tables import load_list_file
    # Made-up list entries for the test, with repeats, case and short lines.
    path = tmp_path / "lista.txt"
    path.write_text("No aplica\nNO APLICA\nNA\nSin número\n\n", encoding="utf-8")
    got = sorted(r["entry"] for r in load_list_file(spark, str(path), "domicilios").collect())
    assert got == ["NO APLICA", "SIN NUMERO"]


def test_long_chain_is_one_component(spark):
    """Every second edge turned round, so that no order of the nodes helps."""
    chain = [(i, i + 1) if i % 2 else (i + 1, i) for i in range(500)]
    df = spark.createDataFrame(chain + [(900, 900), (901, None)], "src long, dst long").repartition(8)
    got = {r["node"]: r["label"] for r in connected_components(df).collect()}
    assert got == {**dict.fromkeys(range(501), 0), 900: 900}
