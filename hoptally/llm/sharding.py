"""Assignment of rows to shards that stays put when shards are appended.

Jump consistent hashing (Lamping and Veach, "A Fast, Minimal Memory, Consistent
Hash Algorithm") computes a key's shard from the key and the shard count
alone. There is no ring table to store or send. When a shard is appended, the
only rows that move are the even share that the new shard takes over.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoptally.llm.numbering import number_in_groups

# Multiplier of the 64-bit linear congruential generator in the published algorithm.
GENERATOR = np.uint64(2862933555777941757)


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0 to ``shards`` - 1, of each 64-bit key."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    landing = np.zeros(len(state), np.float64)
    moving = np.arange(len(state))
    while moving.size:
        shard[moving] = landing[moving]
        state[moving] = state[moving] * GENERATOR + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        landing[moving] = np.floor((shard[moving] + 1) * (2.0**31 / draw))
        moving = moving[landing[moving] < shards]
    return shard


def shard_of(key: str, shards: int) -> Column:
    """Shard number of the column ``key``, which may have any type; all null keys share one shard."""

    @F.pandas_udf("int")
    def shard(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump(hashes.to_numpy(np.int64), shards))

    return shard(F.xxhash64(key))


def assign_shards(df: DataFrame, key: str, shards: int, appended: int = 1) -> DataFrame:
    """``df`` with ``shard``, ``grown_shard`` and ``slot``.

    ``grown_shard`` is the row's shard after ``appended`` more shards join:
    its present one, or one of the new. ``slot`` numbers the rows of each
    shard from 0 without gaps. Rows that repeat a key share its shard and get
    slots of their own. Input columns with the three names are replaced.
    """
    placed = df.withColumns(
        {"shard": shard_of(key, shards), "grown_shard": shard_of(key, shards + appended)}
    )
    return number_in_groups(placed, "shard", "slot")
