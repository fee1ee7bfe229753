"""Exact token counts of whole texts, huge ones by overlapping chunks.

A long text is encoded chunk by chunk, each chunk starting before the last
one ended. Two neighbours are joined at a place where both encodings have a
token border and where the text goes from a visible character to white space:
there a pre-token ends whatever stands around it, so from that place on the
later chunk's tokens are those of the whole text. If the overlap has no such
place, it is widened until it has one or the text ends.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulcro.llm.tokens import _WS, PieceEncoder, encoder

COUNTS = "doc_id long, n_bytes long, n_tokens long"
_BORDER = re.compile(f"(?<=[^{_WS}])(?=[{_WS}])")


def spliced_count(known: PieceEncoder, text: str, chunk: int, overlap: int) -> int:
    """Tokens of ``text``, encoding about ``chunk`` characters at a time."""

    def token_ends(start: int, stop: int) -> list[int]:
        spans = known.tokenizer.encode(text[start:stop], add_special_tokens=False).offsets
        return [start + b for _, b in spans]

    total, cut, begin, end = 0, 0, 0, min(chunk, len(text))
    now, back = token_ends(begin, end), overlap
    while end < len(text):
        start = max(cut, end - back)
        stop = min(len(text), end + chunk)
        after = token_ends(start, stop)
        common = set(now).intersection(after)
        border = max((m.start() for m in _BORDER.finditer(text, start, end)
                      if m.start() > start and m.start() in common), default=None)
        if border is not None:
            total += bisect_right(now, border) - bisect_right(now, cut)
            cut, begin, end, now, back = border, start, stop, after, overlap
        elif start > cut:
            back *= 2
        else:  # no border in the whole chunk: read on from the same start
            end = min(len(text), end + (end - begin))
            now = token_ends(begin, end)
    return total + len(now) - bisect_right(now, cut)


def count_tokens(docs: DataFrame, definition: str, limit: int = 1024, chunk: int = 1 << 16, overlap: int = 512,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every whole text, as a
    byte-level encoder counts them without added special tokens. Null and
    empty texts have 0 tokens; repeated rows are counted each. Texts of more
    than ``chunk`` characters are encoded in overlapping chunks."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(definition, True, len)
        for batch in batches:
            sizes, tokens = [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                sizes.append(len(text.encode()))
                tokens.append(sum(known.encode(text)) if len(text) <= chunk
                              else spliced_count(known, text, chunk, overlap))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    counted = docs.select(F.col(id_col), F.col(text_col)).mapInArrow(count, COUNTS)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
