"""Drop most rows that a join would drop, before they are shuffled for it."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits for each key, up to a bitmap of 16 MB.  With more keys fewer rows are dropped early.
BITS_PER_KEY, MAX_BITS = 16, 1 << 27
PAGE_BITS = 1 << 15


def matching(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """Rows of ``rows`` whose ``name`` is among that column of ``keys``.

    A bitmap of hashed keys, bounded in size, goes to all executors; only rows it lets
    through are shuffled to meet the keys themselves.
    """
    n_bits = min(MAX_BITS, max(PAGE_BITS, 1 << (keys.count() * BITS_PER_KEY).bit_length()))

    def place(of: DataFrame):
        return F.pmod(F.xxhash64(of[name]), F.lit(n_bits))

    bits = keys.select((place(keys) + 1).alias("bit"))  # Spark counts the bits of a page from 1
    pages = bits.groupBy(F.bitmap_bucket_number("bit").alias("page")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect()
    held = np.zeros((n_bits // PAGE_BITS, PAGE_BITS // 8), np.uint8)
    for page, data in pages:
        held[page - 1] = np.frombuffer(data, np.uint8)
    shared = rows.sparkSession.sparkContext.broadcast(held.ravel())

    @F.pandas_udf("boolean")
    def maybe(at: pd.Series) -> pd.Series:
        at = at.to_numpy("int64")
        return pd.Series((shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    return rows.where(maybe(place(rows))).join(keys, name, "left_semi")
