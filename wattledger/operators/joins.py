"""Join helpers that account for table size and key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, pmod, xxhash64

from wattledger.session import get_shuffle_partitions

# Maximum size of a broadcast lookup table, such as a price list or rate table.
MAX_LOOKUP_BYTES = 8 * 2**20

# Salts are hashed to partitions, so an even distribution needs several per partition.
_SALTS_PER_PARTITION = 4


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a lookup table if its estimated size is within ``MAX_LOOKUP_BYTES``.

    Price and rate tables have too few distinct keys to shuffle a large table on, so they are
    broadcast even when auto-broadcast is disabled. Above the limit, Spark picks the join strategy.
    """
    return broadcast(df) if estimate_size_bytes(df) <= MAX_LOOKUP_BYTES else df


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, based on file sizes, without running a job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast threshold in bytes, used for tables that can grow."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def anti_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose join key does not occur in ``right``.

    Adaptive query execution cannot split a hot key on the right side of an anti join, so that side
    is first reduced to distinct keys. The join reuses the shuffle from this deduplication.
    """
    return left.join(right.select(*key).distinct(), list(key), "left_anti")


def salt(df: DataFrame, salt_cols: Sequence[str]) -> Column:
    """Return a deterministic, retry-safe salt that spreads a key's rows across all partitions."""
    num_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    return pmod(xxhash64(*salt_cols), num_salts)


def skew_safe_join(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner or left join ``df``, which may have hot keys, to a ``lookup`` with one row per key.

    ``lookup`` is broadcast if it fits within the broadcast threshold. Otherwise ``df`` is salted by
    ``salt_cols``, and each lookup row is replicated only to the salts that its key uses.
    """
    if estimate_size_bytes(lookup) <= get_broadcast_threshold(df.sparkSession):
        return df.join(broadcast(lookup), list(key), how)
    salted = df.withColumn("_salt", salt(df, salt_cols))
    replicated = salted.select(*key, "_salt").distinct().join(lookup, list(key))
    return salted.join(replicated, [*key, "_salt"], how).drop("_salt")
