"""String similarity scorers used by the fuzzy list and catalog matchers.

``ratio(a, b) = 200 * L / (len a + len b)`` where ``L`` is the length of the
longest common subsequence (LCS) of the two strings: the normalized indel
similarity. ``partial(a, b)`` is the best ``ratio`` between the shorter
string and a window of the longer one (every substring as long as the
shorter string, plus every prefix and suffix shorter than that).

The LCS is computed with the bit-parallel recurrence of Allison and Dix as
refined by Hyyrö (2004): the shorter string becomes a bit mask per
character, and each character of the longer string updates one machine word
with an add, an and and an or. Pairs are processed column-wise with numpy, so
a batch of thousands of pairs costs a few dozen vector operations per
character position. Strings longer than 64 characters fall back to Python's
arbitrary-precision integers, the same recurrence on wider words.

Thresholds are compared in integers (``200 * L >= t * (la + lb)``), never
through a rounded float.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WORD = 64
_BITS = np.left_shift(np.uint64(1), np.arange(_WORD, dtype=np.uint64))


def _lcs_big(a: str, b: str) -> int:
    """Bit-parallel LCS on Python integers; any lengths."""
    if len(a) > len(b):
        a, b = b, a
    m = len(a)
    if m == 0:
        return 0
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << m) - 1
    v = full
    for ch in b:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return m - bin(v).count("1")


def lcs_lengths(a: Sequence[str], b: Sequence[str]) -> np.ndarray:
    """LCS length of each pair ``(a[i], b[i])``, vectorized over pairs."""
    n = len(a)
    out = np.zeros(n, dtype=np.int64)
    if n == 0:
        return out
    short, long_ = [], []
    for x, y in zip(a, b):
        if len(x) > len(y):
            x, y = y, x
        short.append(x)
        long_.append(y)
    ls = np.fromiter((len(x) for x in short), dtype=np.int64, count=n)
    ll = np.fromiter((len(y) for y in long_), dtype=np.int64, count=n)
    wide = np.nonzero(ls > _WORD)[0]
    for i in wide:
        out[i] = _lcs_big(short[i], long_[i])
    narrow = np.nonzero((ls <= _WORD) & (ls > 0))[0]
    if len(narrow) == 0:
        return out
    # Process narrow pairs in groups of similar length to limit padding.
    order = narrow[np.argsort(ll[narrow], kind="stable")]
    for start in range(0, len(order), 4096):
        idx = order[start:start + 4096]
        out[idx] = _lcs_word([short[i] for i in idx], [long_[i] for i in idx],
                             ls[idx], ll[idx])
    return out


def _codes(strings: list[str], width: int, pad: int) -> np.ndarray:
    arr = np.full((len(strings), max(width, 1)), pad, dtype=np.int32)
    for i, s in enumerate(strings):
        if s:
            arr[i, :len(s)] = np.frombuffer(s.encode("utf-32-le"), dtype=np.int32)
    return arr


def _lcs_word(short: list[str], long_: list[str], ls: np.ndarray, ll: np.ndarray) -> np.ndarray:
    ms = int(ls.max())
    ml = int(ll.max())
    sa = _codes(short, ms, -1)
    lb = _codes(long_, ml, -2)
    bits = _BITS[:ms]
    full = np.where(ls >= _WORD, np.uint64(0xFFFFFFFFFFFFFFFF),
                    (np.left_shift(np.uint64(1), ls.astype(np.uint64)) - np.uint64(1)))
    v = full.copy()
    with np.errstate(over="ignore"):
        for j in range(ml):
            col = lb[:, j]
            match = np.bitwise_or.reduce(np.where(sa == col[:, None], bits, np.uint64(0)), axis=1)
            u = v & match
            nv = ((v + u) | (v - u)) & full
            v = np.where(j < ll, nv, v)
    return ls - np.bitwise_count(v).astype(np.int64)


def ratio_ok(lcs: np.ndarray | int, la, lb, threshold: int) -> np.ndarray | bool:
    """``ratio >= threshold`` decided in integers."""
    return 200 * lcs >= threshold * (la + lb)


def ratio(a: str, b: str) -> float:
    """Normalized indel similarity of two strings, 0-100."""
    if not a and not b:
        return 100.0
    return 200.0 * _lcs_big(a, b) / (len(a) + len(b))


def _windows(s: str, t: str) -> list[str]:
    ls, lt = len(s), len(t)
    out = [t[i:i + ls] for i in range(lt - ls + 1)]
    out += [t[:k] for k in range(1, ls)]
    out += [t[lt - k:] for k in range(1, ls)]
    return out


def partial_best(pairs: Iterable[tuple[str, str]]) -> list[tuple[int, int]]:
    """For each pair, the best ``(L, len s + len w)`` over the windows of
    ``partial``; ``(0, 1)`` when either string is empty. When the strings
    have equal length both orientations are tried."""
    flat_s: list[str] = []
    flat_w: list[str] = []
    owner: list[int] = []
    pairs = list(pairs)
    for k, (a, b) in enumerate(pairs):
        if not a or not b:
            continue
        orient = [(a, b)] if len(a) < len(b) else [(b, a)] if len(b) < len(a) else [(a, b), (b, a)]
        for s, t in orient:
            for w in _windows(s, t):
                flat_s.append(s)
                flat_w.append(w)
                owner.append(k)
    best = [(0, 1)] * len(pairs)
    if not owner:
        return best
    lcs = lcs_lengths(flat_s, flat_w)
    for k, s, w, l in zip(owner, flat_s, flat_w, lcs):
        den = len(s) + len(w)
        bl, bd = best[k]
        if l * bd > bl * den:
            best[k] = (int(l), den)
    return best


def partial(a: str, b: str) -> float:
    """Best ratio between the shorter string and a window of the longer."""
    (l, den), = partial_best([(a, b)])
    return 200.0 * l / den


def within_reach(most: int, short: int, threshold: int) -> bool:
    """Whether a string of ``short`` characters that doesn't occur in another
    can have ``partial >= threshold`` to it when ``most`` bounds their LCS.

    A window as long as the string differs from it, so one character at least
    is missing in their LCS; so it is in every shorter window. The best window
    is no longer than the LCS."""
    common = min(most, short - 1)
    return 200 * common >= threshold * (short + common)


def partial_at_least(pairs: Sequence[tuple[str, str]], threshold: int) -> np.ndarray:
    """``partial(a, b) >= threshold`` for each pair, deciding as many pairs
    as possible without scoring windows.

    A window is a substring of the longer string, so its LCS with the
    shorter string ``s`` is at most ``L = LCS(s, t)``; a window of length
    ``w`` scores at most ``200 * min(L, w) / (len s + w)``. Pairs where
    ``s`` occurs in ``t`` score 100; pairs whose bound stays under the
    threshold fail; only the rest have their windows scored.
    """
    n = len(pairs)
    out = np.zeros(n, dtype=bool)
    todo = []
    for k, (a, b) in enumerate(pairs):
        if not a or not b:
            continue
        s, t = (a, b) if len(a) <= len(b) else (b, a)
        if s in t:
            out[k] = True
        elif within_reach(sum(ch in t for ch in s), len(s), threshold):
            todo.append(k)
    if not todo:
        return out
    full = lcs_lengths([pairs[k][0] for k in todo], [pairs[k][1] for k in todo])
    survivors = []
    for k, l in zip(todo, full):
        if within_reach(int(l), min(map(len, pairs[k])), threshold):
            survivors.append(k)
    if survivors:
        best = partial_best([pairs[k] for k in survivors])
        for k, (l, den) in zip(survivors, best):
            out[k] = 200 * l >= threshold * den
    return out


# ---------------------------------------------------------- Spark wrappers

@F.pandas_udf(T.LongType())
def lcs_length(a: pd.Series, b: pd.Series) -> pd.Series:
    """Arrow-batched LCS length of two string columns (NULL if either is)."""
    valid = a.notna() & b.notna()
    out = pd.Series(pd.array([None] * len(a), dtype="Int64"), index=a.index)
    if valid.any():
        out[valid] = lcs_lengths(a[valid].tolist(), b[valid].tolist())
    return out


#: Values whose results a task remembers at most.
REMEMBERED = 200_000


def remembered(judge: Callable[[list[str]], dict], most: int = REMEMBERED) -> Callable[[Iterable[str]], dict]:
    """``judge`` gives the result of each of some different strings; the function
    returned does the same, but judges only those it hasn't met lately. Names
    and words come back in batch after batch."""
    known: dict = {}

    def results(values: Iterable[str]) -> dict:
        values = list(values)
        if new := [v for v in values if v not in known]:
            if len(known) + len(new) > most:
                known.clear()
                new = values
            known.update(judge(new))
        return known

    return results


def keyword_partial_udf(keywords: Sequence[str], threshold: int):
    """A pandas UDF giving, per string, the index of the first keyword with
    ``partial(keyword, value) >= threshold`` (-1 when none, NULL for NULL).

    Keyword lists are small constants (legal suffixes, payment words), so
    they travel with the function; distinct values are scored, not rows.
    """
    keys = list(keywords)

    def judge(values: list[str]) -> dict[str, int]:
        # A keyword that occurs in a value as it is leaves only those before it to score.
        first = {u: next((i for i, k in enumerate(keys) if k in u), len(keys)) for u in values}
        tried = [(i, u) for u in values for i in range(first[u])]
        near = partial_at_least([(keys[i], u) for i, u in tried], threshold)
        for at in np.flatnonzero(near):
            i, u = tried[at]
            first[u] = min(first[u], i)
        return {u: i if i < len(keys) else -1 for u, i in first.items()}

    results = remembered(judge)

    @F.pandas_udf(T.IntegerType())
    def first_keyword(v: pd.Series) -> pd.Series:
        found = results(pd.unique(v.dropna()))
        return pd.Series([found.get(x) if isinstance(x, str) else None for x in v], index=v.index, dtype="Int32")

    return first_keyword


def word_runs_like(value: str, keyword: str, threshold: int) -> list[str]:
    """Runs of whole words of ``value`` whose length allows
    ``ratio >= threshold`` to ``keyword``."""
    words = value.split(" ")
    lengths = np.cumsum([0] + [len(w) + 1 for w in words])
    return [" ".join(words[i:j]) for i in range(len(words)) for j in range(i + 1, len(words) + 1)
            if 200 * min(n := int(lengths[j] - lengths[i]) - 1, len(keyword)) >= threshold * (n + len(keyword))]


def word_run_udf(keywords: Sequence[str], threshold: int):
    """A pandas UDF telling whether some run of whole words of a string has
    ``ratio >= threshold`` to a keyword (NULL for NULL)."""
    keys = list(keywords)

    @F.pandas_udf(T.BooleanType())
    def any_run(v: pd.Series) -> pd.Series:
        uniq = list(pd.unique(v.dropna()))
        pairs = {(run, k) for u in uniq for k in keys for run in word_runs_like(u, k, threshold)}
        runs, against = zip(*pairs) if pairs else ((), ())
        sizes = np.array([len(r) + len(k) for r, k in pairs], dtype=np.int64)
        like = {pair for pair, ok in zip(pairs, ratio_ok(lcs_lengths(runs, against), sizes, 0, threshold)) if ok}
        res = {u: any((run, k) in like for k in keys for run in word_runs_like(u, k, threshold)) for u in uniq}
        return v.map(res).astype("boolean")

    return any_run


def catalog_udf(entries: Sequence[str], threshold: int):
    """A pandas UDF giving, per string, the smallest entry (code point order)
    that contains it, after a ``0``, else the smallest with
    ``partial(value, entry) >= threshold``, after a ``1``, else NULL."""
    cat = sorted(set(entries))

    def match(value: str) -> str | None:
        held = next((e for e in cat if value in e), None)
        if held is not None:
            return "0" + held
        near = np.flatnonzero(partial_at_least([(value, e) for e in cat], threshold))
        return "1" + cat[near[0]] if len(near) else None

    @F.pandas_udf(T.StringType())
    def best_entry(v: pd.Series) -> pd.Series:
        return v.map({u: match(u) for u in v.dropna().unique() if u})

    return best_entry


def title_strip_udf(titles: Sequence[str], threshold: int = 90):
    """A pandas UDF dropping leading tokens while the first token has
    ``ratio >= threshold`` to one of ``titles``; returns the rest joined by
    single spaces."""
    tl = list(dict.fromkeys(titles))

    def judge(toks: list[str]) -> dict[str, bool]:
        # Only titles of a length that can reach the threshold are scored.
        fits = {n: [x for x in tl if ratio_ok(min(n, len(x)), n, len(x), threshold)] for n in set(map(len, toks))}
        pairs = [(t, x) for t in toks for x in fits[len(t)]]
        lcs = lcs_lengths([t for t, _ in pairs], [x for _, x in pairs])
        like = {t for (t, x), l in zip(pairs, lcs) if ratio_ok(l, len(t), len(x), threshold)}
        return {t: t in like for t in toks}

    titles_among = remembered(judge)

    @F.pandas_udf(T.StringType())
    def strip(v: pd.Series) -> pd.Series:
        uniq = pd.unique(v.dropna())
        is_title = titles_among({t for u in uniq for t in u.split(" ") if t}) if tl else {}
        res = {}
        for u in uniq:
            parts = [p for p in u.split(" ") if p]
            i = 0
            while i < len(parts) and is_title.get(parts[i], False):
                i += 1
            res[u] = " ".join(parts[i:])
        return v.map(lambda x: res.get(x) if isinstance(x, str) else None)

    return strip
