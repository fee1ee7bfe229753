import random

import pytest

from pulcro.functions import similarity
from pulcro.functions.similarity import lcs_lengths, partial, partial_at_least, remembered, title_strip_udf
from pulcro.operators.names import TITLES


def _words(rng, n, alphabet="ABCN Ñ-", lo=0, hi=90):
    return ["".join(rng.choice(alphabet) for _ in range(rng.randint(lo, hi))) for _ in range(n)]


def test_partial_examples():
    assert partial("TRANSF", "TRANSF") == 100.0
    assert partial("EFEC", "PAGO EN EFECTIVO") == 100.0
    assert partial("", "ABC") == 0.0


def test_values_are_judged_once():
    asked = []

    def judge(values):
        asked.extend(values)
        return {v: len(v) for v in values}

    results = remembered(judge, most=3)
    assert results(["a", "bb"])["bb"] == 2
    assert results(["bb", "ccc"]).keys() >= {"bb", "ccc"}
    assert asked == ["a", "bb", "ccc"]
    assert results(["dddd", "bb"]) == {"dddd": 4, "bb": 2}  # full: forgets and starts anew


@pytest.fixture
def scored(monkeypatch):
    """The pairs whose common subsequence is computed."""
    pairs = []
    monkeypatch.setattr(similarity, "lcs_lengths", lambda a, b: (pairs.extend(zip(a, b)), lcs_lengths(a, b))[1])
    return pairs


def test_hopeless_pairs_are_not_scored(scored):
    # Too short to be near without being contained; too few letters in common.
    assert not partial_at_least([("S C", "MARTINEZ LOPEZ"), ("S DE R L DE C V", "JUANITO HUMO")], 90).any()
    assert title_strip_udf(TITLES).func(similarity.pd.Series(["GUADALUPE", "LIC GUADALUPE", None])).tolist() == [
        "GUADALUPE", "GUADALUPE", None]
    assert all(b == "LIC" or len(a) < 9 for a, b in scored)
