"""A filter of fixed size in front of joins that few documents pass."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the filter, whatever the number of documents.
_FILTER_BITS = 1 << 26


def hold_back(texts: DataFrame, members: DataFrame) -> DataFrame:
    """``texts`` without most of those that aren't in ``members``, by a bit
    set of fixed size, so that they needn't be shuffled to be left out."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(_FILTER_BITS))
    rows = (members.select(F.floor(place / 64).alias("word"), (place % 64).cast("int").alias("bit"))
            .groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toPandas())
    words = np.zeros(_FILTER_BITS // 64, dtype=np.int64)
    words[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)

    @F.pandas_udf("boolean")
    def may_hold(places: pd.Series) -> pd.Series:
        at = places.to_numpy(np.int64)
        return pd.Series(words[at // 64] >> (at % 64) & 1 == 1)

    return texts.where(may_hold(place))
