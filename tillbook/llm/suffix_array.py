"""Build a distributed suffix array and longest common prefix (LCP) array using only built-in Spark functions.

The text is a table with one row per ``position``: its ``symbol``, and the ``start`` and ``end`` (exclusive) of its
sequence. Suffixes never cross sequence boundaries. Windows are partitioned by sequence or by array block; anything
keyed by content uses aggregations or joins, so identical suffixes do not cause partition skew.
"""

import math
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.documents import Materializer

MIN_BLOCK_ROWS, MAX_BLOCKS = 64, 1 << 16
# monotonically_increasing_id() stores the row number in this many low bits, and the partition id above them.
ROW_BITS = 33


def with_global_index(
    df: DataFrame, sort_cols: list[str], index_col: str, materialize: Materializer
) -> DataFrame:
    """Add a zero-based global row index using a range-partitioned sort. Only partition sizes are collected."""
    sorted_df = materialize(
        df.orderBy(*sort_cols).withColumn(index_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(index_col, ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    partition_offset = F.expr(f"array({', '.join(f'{i}L' for i in offsets)})")[
        partition_id
    ]
    return sorted_df.withColumn(
        index_col, partition_offset + F.col(index_col).bitwiseAND((1 << ROW_BITS) - 1)
    )


def build_suffix_array(text: DataFrame, materialize: Materializer) -> DataFrame:
    """For each ``position``, return its suffix's ``index`` in sorted order and its ``lcp`` with the previous suffix.

    Equal suffixes are ordered by position.
    """
    suffixes = with_global_index(
        _rank_by_prefix_doubling(text, materialize),
        ["names", "position"],
        "index",
        materialize,
    )
    return materialize(_with_lcp(suffixes, text, materialize))


def compute_lcp_intervals(suffixes: DataFrame, max_depth: int) -> DataFrame:
    """Assign each suffix its LCP ``interval`` at every ``depth`` from 1 to ``max_depth``.

    An interval is identified by the index of the first suffix that shares the same ``depth`` leading symbols.
    """
    block_rows = max(MIN_BLOCK_ROWS, math.ceil(suffixes.count() / MAX_BLOCKS))
    interval_start = F.when(F.col("lcp") < F.col("depth"), F.col("index"))
    block_keys = ["depth", "block"]
    blocks = suffixes.selectExpr(
        "*",
        f"index div {block_rows} AS block",
        f"explode(sequence(1, {max_depth})) AS depth",
    )
    preceding_blocks = (
        Window.partitionBy("depth")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_starts = blocks.groupBy(*block_keys).agg(F.max(interval_start).alias("latest"))
    carry_in = last_starts.select(
        *block_keys, F.max("latest").over(preceding_blocks).alias("carried")
    )
    interval = F.coalesce(
        F.max(interval_start).over(Window.partitionBy(*block_keys).orderBy("index")),
        "carried",
    )
    return blocks.join(F.broadcast(carry_in), block_keys).select(
        *suffixes.columns, "depth", interval.alias("interval")
    )


def _rank_by_prefix_doubling(text: DataFrame, materialize: Materializer) -> DataFrame:
    """Compute ``names``, the lexicographic ranks of each suffix's first 1, 2, 4, ... symbols.

    Each round doubles the prefix length by sorting the rank pairs of its two halves. A sequence leaves the loop
    once its suffixes are fully ranked, so the work is O(n log n) in the length of each sequence.
    """
    seq_window = Window.partitionBy("start").orderBy("position")
    seq_len = F.col("end") - F.col("start")
    max_len = text.agg(F.max(seq_len)).first()[0] or 0
    prev_symbol = F.lag("symbol").over(seq_window).alias("before")
    active = text.select(
        "position", "start", "end", F.col("symbol").alias("name"), prev_symbol
    )
    active = active.withColumn("names", F.array("name"))
    finished = []
    prefix_len = 1
    while prefix_len < max_len:
        finished.append(active.filter(seq_len <= prefix_len))
        pairs = active.filter(seq_len > prefix_len).withColumn(
            "half", F.lead("name", prefix_len, -1).over(seq_window)
        )
        sorted_pairs = pairs.select("name", "half").distinct().orderBy("name", "half")
        reranked = pairs.join(
            sorted_pairs.withColumn("whole", F.monotonically_increasing_id()),
            ["name", "half"],
        )
        ranks = F.when(F.col("half") < 0, F.col("names")).otherwise(
            F.array_append("names", F.col("whole"))
        )
        active = materialize(
            reranked.withColumns({"names": ranks, "name": F.col("whole")}).drop(
                "half", "whole"
            )
        )
        prefix_len *= 2
    return reduce(DataFrame.unionByName, finished, active).drop("name")


def _with_lcp(
    suffixes: DataFrame, text: DataFrame, materialize: Materializer
) -> DataFrame:
    """Compute each LCP by bounding it within a factor of two using prefix ranks, then comparing the remaining symbols.

    If two adjacent suffixes are preceded by the same symbol, their LCP is one less than that of the suffixes starting
    one position earlier, so no comparison is needed. The remaining (irreducible) LCP values sum to O(n log n)
    (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    with_size = suffixes.withColumn("size", F.col("end") - F.col("position"))
    prev_suffix = F.struct("position", "size", "before", "names").alias("other")
    adjacent_pairs = with_size.join(
        with_size.select((F.col("index") + 1).alias("index"), prev_suffix),
        "index",
        "left",
    )
    n_equal_ranks = F.size(
        F.filter(
            F.zip_with("names", "other.names", lambda a, b: a == b),
            lambda is_equal: is_equal,
        )
    )
    bound = F.pow(
        2, F.when(F.col("other").isNotNull(), n_equal_ranks).otherwise(0)
    ).cast("long")
    low = F.least(F.shiftright(bound, 1), "size", "other.size")
    high = F.when(F.col("before") == F.col("other.before"), low).otherwise(
        F.least(bound - 1, "size", "other.size")
    )
    columns = (
        "index",
        "position",
        "start",
        F.col("other.position").alias("other"),
        low.alias("low"),
    )
    lcp_bounds = materialize(adjacent_pairs.select(*columns, high.alias("high")))

    offsets = F.explode(F.sequence("low", F.col("high") - 1)).alias("offset")
    probes = lcp_bounds.filter("low < high").select(
        F.col("position").alias("own"), "other", offsets
    )
    positions = F.explode(
        F.array(F.col("own") + F.col("offset"), F.col("other") + F.col("offset"))
    ).alias("position")
    symbols = (
        probes.select("own", "offset", positions)
        .join(text, "position")
        .groupBy("own", "offset")
    )
    mismatches = symbols.agg(
        (F.min("symbol") != F.max("symbol")).alias("differs")
    ).filter("differs")
    first_mismatches = mismatches.groupBy(F.col("own").alias("position")).agg(
        F.min("offset").alias("mismatch")
    )
    match_end = F.col("position") + F.coalesce("mismatch", "high")
    lcp = F.max(match_end).over(
        Window.partitionBy("start").orderBy("position")
    ) - F.col("position")
    return lcp_bounds.join(first_mismatches, "position", "left").select(
        "position", "index", lcp.alias("lcp")
    )
