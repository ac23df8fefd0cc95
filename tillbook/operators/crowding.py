"""Skew detection, so that only skewed keys incur the cost of being split across tasks.

Detection only selects the execution path for a key. Every row is processed, and both paths give the same result.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.operators.lookups import broadcast_if_small

# Minimum row count for a key to be treated as skewed, regardless of table size. Configurable per session.
SKEW_THRESHOLD_CONF = "tillbook.crowdRows"
DEFAULT_SKEW_THRESHOLD = 100_000
NUM_BUCKETS = 16_384

Transform = Callable[[DataFrame], DataFrame]


class SkewedKeys(NamedTuple):
    """Hashes of the skewed keys. Their number is unbounded, so rows are routed with a join."""

    hashes: DataFrame
    key_hash: Column

    def members(self, df: DataFrame) -> DataFrame:
        return df.join(self.hashes, self.key_hash == F.col("_crowd"), "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        return df.join(self.hashes, self.key_hash == F.col("_crowd"), "left_anti")


def find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> SkewedKeys | None:
    """Return the skewed keys, or ``None`` if there are none.

    Only the key columns are read. Rows are first counted per hash bucket, which needs a minimal shuffle,
    then per key only in the buckets that reach the skew threshold.
    """
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    bucket = f"pmod({key_hash}, {NUM_BUCKETS})"
    meets_threshold = F.col("count") >= int(
        df.sparkSession.conf.get(SKEW_THRESHOLD_CONF, str(DEFAULT_SKEW_THRESHOLD))
    )
    hot_buckets = [
        f"{row[0]}L"
        for row in df.groupBy(F.expr(bucket)).count().filter(meets_threshold).collect()
    ]
    if not hot_buckets:
        return None
    candidates = df.filter(f"{bucket} IN ({', '.join(hot_buckets)})").groupBy(
        F.expr(key_hash).alias("_crowd")
    )
    hashes = broadcast_if_small(
        candidates.count().filter(meets_threshold).drop("count")
    )
    return None if hashes.isEmpty() else SkewedKeys(hashes, F.expr(key_hash))


def transform_by_skew(
    df: DataFrame,
    skewed_keys: SkewedKeys | None,
    default_fn: Transform,
    skew_fn: Transform,
) -> DataFrame:
    """Apply ``skew_fn`` to rows with skewed keys and ``default_fn`` to the rest, then union the results."""
    if skewed_keys is None:
        return default_fn(df)
    return default_fn(skewed_keys.others(df)).unionByName(
        skew_fn(skewed_keys.members(df))
    )


def window_by_keys(*keys: str) -> WindowSpec:
    """Partition a window by ``keys``. IDs and phone numbers share prefixes, so a leading hash speeds up the sort."""
    return Window.partitionBy(F.hash(*keys), *keys)
