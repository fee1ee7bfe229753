"""Similar vectors against cosines of all pairs."""

import math

import numpy as np

from pulcro.llm.embeddings import similar_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def _by_pairs(rows, threshold):
    """Links per vector and components, from every pair."""
    ok = {i: (np.array(v, dtype=np.float32).astype(float), c) for i, v, c in rows
          if c is not None and v and None not in v and all(map(math.isfinite, v)) and any(v)}
    ids = [r[0] for r in rows]
    links, label = dict.fromkeys(ids, 0), {i: i for i in ids}
    for a in ok:
        for b in ok:
            x, y = ok[a][0], ok[b][0]
            if a < b and ok[a][1] == ok[b][1] and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= threshold:
                links[a] += 1
                links[b] += 1
                low, high = sorted((label[a], label[b]))
                label = {i: low if c == high else c for i, c in label.items()}
    return links, label


def test_close_to_all_pairs(spark):
    rng = np.random.default_rng(5)
    rows = []
    for group in range(40):  # groups of one to forty near copies around made-up vectors
        base = rng.standard_normal(16)
        for _ in range(group + 1):
            rows.append((base + rng.standard_normal(16) * 0.16).tolist())
    rows += [rows[700]] * 30
    labels = rng.integers(0, 2, len(rows)).tolist()
    ids = rng.permutation(5000)[:len(rows)].tolist()
    table = list(zip(ids, rows, labels))
    table += [(6000, None, 1), (6001, [0.0] * 16, 1), (6002, [float("nan")] * 16, 1), (6003, rows[0], None),
              (6004, [None] + rows[0][1:], 0)]
    found = {r["vec_id"]: r for r in similar_vectors(spark.createDataFrame(table, SCHEMA), block_rows=50).collect()}
    links, label = _by_pairs(table, 0.93)
    assert found.keys() == links.keys()
    assert all(found[i]["n_links"] <= n for i, n in links.items())  # nothing below the threshold
    assert sum(r["n_links"] for r in found.values()) >= 0.97 * sum(links.values())
    assert sum(found[i]["component_id"] == c for i, c in label.items()) >= 0.97 * len(label)
    assert all(r["kept"] == (i == r["component_id"]) for i, r in found.items())
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(6000, 6005))


def test_without_usable_vectors(spark):
    assert similar_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    assert [tuple(r) for r in similar_vectors(spark.createDataFrame([(3, None, 1)], SCHEMA)).collect()] == [
        (3, 0, 3, True)]


def test_each_length_is_linked(spark):
    vectors = [[1.0, 2.0, 3.0, 4.0], [1.0, 2.0, 3.0, 4.1], [4.0, -1.0, 0.0, 0.0], [1.0, 2.0], [1.0, 2.0], [3.0], [1.0] * 6]
    table = spark.createDataFrame([(i, 0, v) for i, v in enumerate(vectors)],
                                  "vec_id long, label int, embedding array<float>")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in similar_vectors(table).collect()}
    assert found == {0: (1, 0), 1: (1, 0), 2: (0, 2), 3: (1, 3), 4: (1, 3), 5: (0, 5), 6: (0, 6)}
