"""Removing lines that repeat an earlier line up to a few edits, in DataFrame
operations only.

Each different line has one segment more than the edits allowed, so a near
copy keeps at least one of them whole. Segments are indexed by their number
and by the line's length, in classes of a few lengths. The first ones are
counted from the start of the line and the last ones from its end, so a line
looks up few substrings: those where an untouched segment can have moved to,
for the classes of its own and every shorter length in reach.

Where segments meet, the counts of common letters tell most unrelated lines
apart, since an edit changes two of them at most. Only the text of what remains
moves, and a banded edit distance decides. Both comparisons stop at the first partner found, so one row per line leaves them
however many lines resemble each other. Segments that very many lines share are
dealt over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulcro.session import stored

_PLACE = ["doc_id", "line_no"]
#: Letters whose counts tell lines apart before their texts are compared. Lines
#: without any of them are compared as well, at more cost.
_LETTERS = "aeionrstldu "
#: Lines with the same segment that one task compares others with, about.
_SLICE = 5000
#: Bits of the filter in front of the lines' text: 8 MB as rows of 16 bytes.
_FILTER_BITS = 1 << 25


def _class(length: Column) -> Column:
    """Smallest length that is cut like this one; classes widen with length."""
    return (F.when(length < 16, length).when(length < 64, length - length % 8)
            .when(length < 256, length - length % 32).otherwise(length - length % 128))


def _segment(edits: int, i: int, move: int) -> Column:
    """What stands in a line where segment ``i`` of a line of class ``size``
    would be after it moved by ``move`` characters."""
    width = F.floor(F.col("size") / (edits + 1)).cast("int")
    start = width * i if 2 * i <= edits else F.length("line") - width * (edits + 1 - i)
    return F.xxhash64("size", F.lit(i), F.substr("line", start + 1 + move, width))


def _segments(edits: int) -> list[Column]:
    """The segments of a line of class ``size``."""
    return [_segment(edits, i, 0) for i in range(edits + 1)]


def _moved(edits: int) -> list[Column]:
    """Other places of segments. Some segment stays whole that has at most
    ``i`` edits before it and ``edits - i`` behind it, which is as far as it
    can move from either end."""
    return [_segment(edits, i, move) for i in range(edits + 1)
            for reach in [min(i, edits - i)] for move in range(-reach, reach + 1) if move]


def _letter_counts() -> Column:
    """How often each common letter stands in ``line``, in two bits of which
    one more or less of the letter changes one at most."""
    bits = F.lit(0)
    for i, letter in enumerate(_LETTERS):
        n = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(letter), F.lit("")))
        bits = bits + F.shiftleft(n.bitwiseXOR(F.shiftright(n, 1)).bitwiseAND(3), 2 * i)
    return bits


def _hold_back(lines: DataFrame, places: DataFrame) -> DataFrame:
    """``lines`` without most of those that aren't at ``places``, so that they
    needn't be shuffled to be left out. The bit set that tells them apart has
    at most ``_FILTER_BITS / 64`` rows; with very many places more lines pass."""
    place = F.pmod(F.xxhash64(*_PLACE), F.lit(_FILTER_BITS))
    word, bit = F.shiftright(place, 6).alias("word"), (place % 64).cast("int").alias("bit")
    bits = (places.select(word, bit).groupBy("word")
            .agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")))
    return (lines.select("*", word, bit).join(F.broadcast(bits), "word")
            .where(F.expr("shiftright(bits, bit) & 1 = 1")).select(*lines.columns))


def _near_copies(lines: DataFrame, edits: int) -> DataFrame:
    """Places of those different ``lines`` (``doc_id, line_no, line, letters``)
    that an earlier one resembles."""
    size = F.length("line")
    place = F.struct(*_PLACE).alias("place")
    own = (lines.withColumn("size", _class(size))
           .select(place, "letters", F.explode(F.array(*_segments(edits))).alias("piece")))
    classes = F.array_distinct(F.array(*[_class(size - less) for less in range(edits + 1)]))
    probes = (lines.select("*", F.explode(classes).alias("size"))
              .select(place, "letters", F.explode(F.array(*_segments(edits), *_moved(edits))).alias("piece")))
    common = stored(own.groupBy("piece").agg(F.count("*").alias("lines")).where(F.col("lines") > _SLICE)
                    .select("piece", F.ceil(F.col("lines") / _SLICE).cast("int").alias("slices")), "line-common")
    slices = F.coalesce("slices", F.lit(1))
    own = own.join(common, "piece", "left").select(
        "piece", F.pmod(F.xxhash64("place"), slices).cast("int").alias("slice"), "place", "letters")
    probes = probes.join(common, "piece", "left").select(
        "piece", F.explode(F.sequence(F.lit(0), slices - 1)).alias("slice"), "place", "letters")

    def meeting(some: DataFrame, others: DataFrame, *tests: Column) -> DataFrame:
        """Those of ``some`` that pass the tests with any one of ``others``."""
        test = F.bit_count(F.col("a.letters").bitwiseXOR(F.col("b.letters"))) <= 2 * edits
        for more in tests:
            test = test & more
        on = (F.col("a.piece") == F.col("b.piece")) & (F.col("a.slice") == F.col("b.slice"))
        return some.alias("a").join(others.alias("b"), on & test, "left_semi")

    other = F.col("a.place") != F.col("b.place")
    asking = stored(meeting(probes, own, other), "line-probes")
    asked = stored(meeting(own, asking, other), "line-segments")
    places = stored(asking.select("place.*").union(asked.select("place.*")).distinct(), "line-places")
    texts = stored(_hold_back(lines, places).join(places, _PLACE, "left_semi").select(place, "line"), "line-texts")
    asking, asked = asking.join(texts, "place"), asked.join(texts, "place")
    earlier = F.col("b.place") < F.col("a.place")
    near = F.levenshtein("a.line", "b.line", edits) >= 0
    return (meeting(asking, asked, earlier, near).union(meeting(asked, asking, earlier, near))
            .select("place").distinct().select("place.*"))


def repeated_lines(docs: DataFrame, edits: int = 1, least_chars: int = 20, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_lines, n_removed, removed``, the
    numbers (from 0) of lines that equal an earlier line or differ from one
    by at most ``edits`` single-character edits. Earlier means a smaller
    document id, or a smaller line number in the same document. Lines under
    ``least_chars`` characters, and those of no more than ``edits``, are
    removed only when they equal an earlier line; empty lines always stay. A
    null text has no lines.

    Equal lines are told by half of their SHA-256, and only the first of them
    is compared with others."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.split(F.col(text_col), "\n").alias("lines"))
    lines = texts.select("doc_id", F.posexplode("lines").alias("line_no", "line")).where("line <> ''")
    keys = lines.select(*_PLACE, F.substring(F.unhex(F.sha2("line", 256)), 1, 16).alias("key"))
    firsts = stored(keys.groupBy("key").agg(F.min(F.struct(*_PLACE)).alias("first"), F.count("*").alias("times"))
                    .where("times > 1").select("key", "first"), "line-firsts")
    copies = stored(keys.join(firsts, "key").where(F.struct(*_PLACE) != F.col("first")).select(*_PLACE), "line-copies")
    long = lines.where(F.length("line") >= max(least_chars, edits + 1))
    different = stored(long.join(copies, _PLACE, "left_anti").withColumn("letters", _letter_counts()), "lines")
    removed = (copies.union(_near_copies(different, edits)).groupBy("doc_id")
               .agg(F.array_sort(F.collect_list("line_no")).alias("removed")))
    return (texts.select("doc_id", F.greatest(F.coalesce(F.size("lines"), F.lit(0)), F.lit(0)).alias("n_lines"))
            .join(removed, "doc_id", "left")
            .select("doc_id", F.col("n_lines").cast("long").alias("n_lines"),
                    F.greatest(F.coalesce(F.size("removed"), F.lit(0)), F.lit(0)).cast("long").alias("n_removed"),
                    F.coalesce("removed", F.array().cast("array<int>")).alias("removed")))


def drop_repeated_lines(docs: DataFrame, repeated: DataFrame, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """``docs`` with the lines found by ``repeated_lines`` taken out of their
    texts, other columns unchanged."""
    found = repeated.where("n_removed > 0").select(F.col("doc_id").alias(id_col), F.col("removed").alias("__removed"))
    lines = F.split(text_col, "\n")
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "__removed")
    text = (F.when(F.col("__removed").isNull(), F.col(text_col))
            .otherwise(F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "\n")))
    return docs.join(found, id_col, "left").withColumn(text_col, text).select(*docs.columns)
