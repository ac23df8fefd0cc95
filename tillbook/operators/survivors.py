"""Deduplication by key that never sends all rows of a skewed key to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.checkpoints import checkpoint_df
from tillbook.operators.crowding import (
    find_skewed_keys,
    transform_by_skew,
    window_by_keys,
)
from tillbook.operators.lookups import broadcast_if_small
from tillbook.operators.sieves import split_repeated


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the ``order_by`` columns of each key's first row (ascending, nulls last), plus any ``aggregates``.

    Each input partition shuffles at most one row per key. The aggregation is sort-based, and a leading
    hash of the keys speeds up the sort.
    """
    sort_key = []
    for name in order_by:
        sort_key += [F.col(name).isNull().alias(f"{name}_is_null"), F.col(name)]
    return (
        df.groupBy(F.hash(*keys), *keys)
        .agg(
            F.min(F.struct(*sort_key)).alias("_first"),
            *[value.alias(name) for name, value in aggregates.items()],
        )
        .select(*keys, *[f"_first.{name}" for name in order_by], *aggregates)
    )


def flag_first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    flag_col: str,
    among: Column,
    materialized: bool = False,
) -> DataFrame:
    """Keep all rows and set ``flag_col`` on each key's first row matching ``among``, by ``order_by`` with nulls last.

    Non-skewed keys are ranked in a window. For skewed keys, the first rows are found by aggregation and joined back,
    with a broadcast if they are few. Rows with a null key are never flagged and stay spread by input partition.
    Set ``materialized`` if the input is cheap to reread, so rows with a unique key are split off and skip the shuffle.
    """
    has_key = F.expr(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))

    def flag_with_window(subset: DataFrame) -> DataFrame:
        window = window_by_keys(*keys, "_apart").orderBy(
            F.desc(flag_col), *map(F.asc_nulls_last, order_by)
        )
        salted = subset.withColumn("_apart", F.when(~has_key, F.spark_partition_id()))
        return salted.withColumn(
            flag_col, F.col(flag_col) & (F.row_number().over(window) == 1)
        ).drop("_apart")

    def flag_with_aggregate(subset: DataFrame) -> DataFrame:
        indexed = checkpoint_df(
            subset.withColumn("_row", F.monotonically_increasing_id())
        )
        first_rows = first_per_key(
            indexed.filter(F.col(flag_col)), keys, [*order_by, "_row"]
        ).selectExpr("_row", "true AS _won")
        joined = indexed.join(broadcast_if_small(first_rows), "_row", "left")
        return joined.withColumn(flag_col, F.col("_won").isNotNull()).drop(
            "_row", "_won"
        )

    with_eligibility = df.withColumn(flag_col, among.eqNullSafe(True) & has_key)
    skewed_keys = find_skewed_keys(df.filter(has_key), keys)
    if not materialized:
        return transform_by_skew(
            with_eligibility, skewed_keys, flag_with_window, flag_with_aggregate
        )
    possible_duplicates, unique_rows = split_repeated(with_eligibility, keys)
    return unique_rows.unionByName(
        transform_by_skew(
            possible_duplicates, skewed_keys, flag_with_window, flag_with_aggregate
        )
    )
