"""Exact token ids and counts of whole texts, from a tokenizer definition
that travels with the job.

Byte-pair encoders first cut a text into pre-tokens, and merges never cross
those cuts. White space always ends a pre-token, so a text's ids are the ids
of its white-space-free pieces in a row. Words repeat far more often than
texts, so each Python worker keeps the ids of pieces it has met, up to a
bound.
"""

from __future__ import annotations

import os
import re
import sys
from array import array
from collections.abc import Callable

#: Unicode white space, as tokenizers' split patterns read ``\\s``.
_WS = "\t-\r \x85\xa0  -     　"
#: A run with the blank before it, or white space as the split pattern groups it.
_SPACED = re.compile(f" ?[^{_WS}]+|[{_WS}]+(?![^{_WS}])|[{_WS}]")
_RUNS = re.compile(f"[^{_WS}]+")
#: Characters that str.split() takes for white space and tokenizers don't.
_ODD = re.compile("[\x1c-\x1f]")

#: A Latin word with or without a stop or comma: all split patterns cut it
#: before the mark and nowhere else, and normalisation only lowers its case.
_PLAIN = re.compile("( ?[A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([.,]?)")

_loaded: dict[tuple, object] = {}


def read_definition(path: str | None, name: str) -> str:
    """The tokenizer file as text; ``path`` may be the file or its folder,
    and defaults to the folder in ``TOKENIZER_DIR``."""
    path = path or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(path, name) if os.path.isdir(path) else path, encoding="utf-8") as f:
        return f.read()


class PieceEncoder:
    """Encodes texts piece by piece, remembering up to ``limit`` pieces.

    ``spaced`` is for byte-level encoders, whose words include the blank
    before them; without it white space is dropped and case is lowered, as
    word-end encoders do. ``keep`` turns a piece's ids into what is
    remembered; adding two of its results must be the result for both.
    """

    def __init__(self, definition: str, spaced: bool, keep: Callable, limit: int = 1_200_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        self.plain = Tokenizer.from_str(definition)  # the merges alone, for words that need no cuts
        if self.plain.normalizer is not None:
            self.plain.normalizer = None
        self.plain.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.spaced, self.keep, self.limit = spaced, keep, limit
        self.known: dict[str, object] = {}
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

    def pieces(self, text: str) -> list[str]:
        if not self.spaced:
            return _RUNS.findall(text) if _ODD.search(text) else text.split()
        if self.special and self.special.search(text):
            return [p for part in self.special.split(text) if part
                    for p in ([part] if self.special.fullmatch(part) else _SPACED.findall(part))]
        return _SPACED.findall(text)

    def encode(self, text: str) -> list:
        """What is kept of each piece, in order."""
        pieces, known = self.pieces(text), self.known
        try:
            return [known[p] for p in pieces]
        except KeyError:
            pass
        if len(known) + len(pieces) > self.limit:
            known.clear()
        whole, words, marked = [], [], []
        for p in dict.fromkeys(pieces):
            if p in known:
                continue
            plain = _PLAIN.fullmatch(p)
            if not plain:
                whole.append(p)
                continue
            word = plain[1] if self.spaced else plain[1].lower()
            if word not in known:
                words.append(word)
            if word != p:
                marked.append((p, word, plain[2]))
        self._learn(self.tokenizer, [*whole, *(m for m in ".," if m not in known)])
        self._learn(self.plain, words)
        for p, word, mark in marked:
            known[p] = known[word] + known[mark] if mark else known[word]
        return [known[p] for p in pieces]

    def _learn(self, tokenizer, pieces: list[str]) -> None:
        for i in range(0, len(pieces), 10_000):
            part = pieces[i:i + 10_000]
            for p, e in zip(part, tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self.known[p] = self.keep(e.ids)


def id_bytes(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit numbers."""
    a = array("I", ids)
    if sys.byteorder == "big":
        a.byteswap()
    return a.tobytes()


def encoder(definition: str, spaced: bool, keep: Callable) -> PieceEncoder:
    """This worker's encoder for a definition, made once per process."""
    key = (hash(definition), len(definition), spaced, keep.__name__)
    if key not in _loaded:
        _loaded[key] = PieceEncoder(definition, spaced, keep)
    return _loaded[key]
