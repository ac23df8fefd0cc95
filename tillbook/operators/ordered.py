"""Running totals, lags, ranks and medians that scale to groups too large for a single task.

Non-skewed groups use a regular window. Skewed groups are range-partitioned into slices by group key and sort
order. Each slice is processed independently and combined with the carryover from earlier slices of its group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.operators.checkpoints import checkpoint_df
from tillbook.operators.crowding import (
    find_skewed_keys,
    transform_by_skew,
    window_by_keys,
)
from tillbook.operators.lookups import broadcast_if_small, skew_safe_join


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    totals: dict[str, Column],
    made_from: DataFrame | None = None,
) -> DataFrame:
    """Add running totals per group. Values must be non-null. Ties in ``order_by`` accumulate row by row.

    If ``df`` is expensive to compute, pass its source table as ``made_from`` to detect skew there instead.
    """

    def sum_with_window(subset: DataFrame) -> DataFrame:
        """Partition by the keys alone so the result can be aggregated per key without another shuffle."""
        sums = {
            name: F.sum(value).over(_cumulative_window(keys, order_by))
            for name, value in totals.items()
        }
        return subset.repartition(*keys).withColumns(sums)

    skewed_keys = find_skewed_keys(df if made_from is None else made_from, keys)
    return transform_by_skew(
        df,
        skewed_keys,
        sum_with_window,
        lambda subset: _with_sliced_running_totals(subset, keys, order_by, totals),
    )


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a struct of the previous row's ``order_by`` columns, or null for the first row in each group."""
    order_struct = F.struct(*order_by)

    def lag_with_window(subset: DataFrame) -> DataFrame:
        return subset.withColumn(
            output_col,
            F.lag(order_struct).over(window_by_keys(*keys).orderBy(*order_by)),
        )

    def lag_with_slices(subset: DataFrame) -> DataFrame:
        sliced = _assign_range_slices(subset, keys, order_by)
        last_rows = sliced.groupBy(*keys, "_slice").agg(
            F.max(order_struct).alias("_last")
        )
        carryover = F.lag("_last").over(Window.partitionBy(*keys).orderBy("_slice"))
        lag_in_slice = F.lag(order_struct).over(
            window_by_keys(*keys, "_slice").orderBy(*order_by)
        )
        joined = _join_slice_carryover(
            sliced, keys, last_rows.withColumn("_before", carryover)
        )
        return joined.select(
            *subset.columns, F.coalesce(lag_in_slice, "_before").alias(output_col)
        )

    return transform_by_skew(
        df, find_skewed_keys(df, keys), lag_with_window, lag_with_slices
    )


def with_ranks(
    df: DataFrame, keys: Sequence[str], ranks: dict[str, str], descending: bool = True
) -> DataFrame:
    """Add ``rank()`` per group for each ``{new column: ranked column}``. The ranked columns must share a type.

    For skewed groups only the distinct values are sorted, so a heavily tied value costs a single row.
    With no keys, all rows form one group, which is always treated as skewed.
    """
    direction = F.desc if descending else F.asc

    def rank_with_window(subset: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys)
        return subset.withColumns(
            {
                name: F.rank().over(window.orderBy(direction(column))).cast("bigint")
                for name, column in ranks.items()
            }
        )

    def rank_distinct_values(subset: DataFrame) -> DataFrame:
        values = subset.unpivot(list(keys), list(ranks.values()), "_ranked", "_value")
        value_counts = values.groupBy(*keys, "_ranked", "_value").agg(
            F.count("*").alias("_ties")
        )
        running_counts = _with_sliced_running_totals(
            value_counts,
            [*keys, "_ranked"],
            [direction("_value")],
            {"_through": F.col("_ties")},
        )
        for name, column in ranks.items():
            column_counts = running_counts.filter(F.col("_ranked") == column)
            rank_lookup = column_counts.selectExpr(
                *keys, f"_value AS {column}", f"_through - _ties + 1 AS {name}"
            )
            subset = skew_safe_join(subset, rank_lookup, [*keys, column])
        return subset

    df = checkpoint_df(df)
    if not keys:
        return rank_distinct_values(df)
    return transform_by_skew(
        df, find_skewed_keys(df, keys), rank_with_window, rank_distinct_values
    )


def compute_exact_medians(
    frequencies: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    output_col: str,
) -> DataFrame:
    """Compute the exact median per group from a frequency table. Null values are ignored."""
    frequencies = frequencies.select(*keys, value_col, weight_col).dropna(
        subset=[value_col]
    )
    group_sizes = frequencies.groupBy(*keys).agg(F.sum(weight_col).alias("_size"))
    running_counts = with_running_totals(
        frequencies, keys, [F.col(value_col)], {"_through": F.col(weight_col)}
    )
    spans_midpoint = F.col("_size").between(
        2 * (F.col("_through") - F.col(weight_col)), 2 * F.col("_through")
    )
    return (
        skew_safe_join(running_counts, group_sizes, keys)
        .filter(spans_midpoint)
        .groupBy(*keys)
        .agg(F.avg(value_col).alias(output_col))
    )


def _with_sliced_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    totals: dict[str, Column],
) -> DataFrame:
    sliced = _assign_range_slices(df, keys, order_by)
    subtotals = sliced.groupBy(*keys, "_slice").agg(
        *[F.sum(value).alias(name) for name, value in totals.items()]
    )
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = F.struct(
        *[
            F.zeroifnull(F.sum(name).over(preceding_slices)).alias(name)
            for name in totals
        ]
    )
    slice_window = _cumulative_window([*keys, "_slice"], order_by)
    sums = [
        (F.col("_before")[name] + F.sum(value).over(slice_window)).alias(name)
        for name, value in totals.items()
    ]
    return _join_slice_carryover(
        sliced, keys, subtotals.withColumn("_before", carryover)
    ).select(*df.columns, *sums)


def _assign_range_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Assign each row a slice ID. Range boundaries are nondeterministic, so the result must be checkpointed.

    The input partition ID is the last range key, so even identical rows can be split across slices.
    """
    return checkpoint_df(
        df.withColumn("_slice", F.spark_partition_id())
        .repartitionByRange(*keys, *order_by, "_slice")
        .withColumn("_slice", F.spark_partition_id())
    )


def _join_slice_carryover(
    sliced: DataFrame, keys: Sequence[str], carryovers: DataFrame
) -> DataFrame:
    return skew_safe_join(
        sliced,
        broadcast_if_small(carryovers.select(*keys, "_slice", "_before")),
        [*keys, "_slice"],
    )


def _cumulative_window(keys: Sequence[str], order_by: Sequence[Column]) -> WindowSpec:
    return (
        window_by_keys(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
