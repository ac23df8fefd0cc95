"""Dimension lookups that avoid join fan-out and handle skewed join keys.

The agent and customer dimensions grow with the network, so they never get a broadcast hint. Spark broadcasts
them automatically below the session threshold. Above it, both sides are shuffled and adaptive query execution
splits the partitions of hot terminals and phone numbers. Reports aggregate first and need no skew handling.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.checkpoints import checkpoint_df
from tillbook.operators.layout import estimate_size_bytes

CODE_LIST_BYTES = 4 * 1024 * 1024
SMALL_RESULT_BYTES = 32 * 1024 * 1024


def skew_safe_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed rows to a table with one row per key, using null-safe equality.

    Spark can only split a skewed partition if both sides come directly from a shuffle, which is not true of a
    table just grouped by the join key. Null-safe keys hash differently, which forces that shuffle.
    """
    right_keys = {key: f"_their_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return rows.join(table.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def code_list(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a reference table (geography or transaction types) if its files are small."""
    return (
        F.broadcast(table) if estimate_size_bytes(table) <= CODE_LIST_BYTES else table
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint a result whose size Spark cannot estimate, and add a broadcast hint if its size as text is small."""
    rows = checkpoint_df(rows)
    size_bytes = rows.selectExpr(
        "zeroifnull(sum(octet_length(string(struct(*)))))"
    ).first()[0]
    return F.broadcast(rows) if size_bytes <= SMALL_RESULT_BYTES else rows


def deduplicate_by_lowest_id(
    rows: DataFrame, keys: Sequence[str], id_column: str, *columns: str
) -> DataFrame:
    """Keep the row with the lowest ID for each key. Null keys are dropped so they never match in a join."""
    grouped = rows.dropna(subset=list(keys)).groupBy(*keys)
    if not columns:
        return grouped.agg(F.min(id_column).alias(id_column))
    return grouped.agg(F.min(F.struct(id_column, *columns)).alias("_lowest")).select(
        *keys, "_lowest.*"
    )


def build_agent_lookup(agents: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``terminal_id`` with its ``agent_id`` and the given agent columns."""
    return deduplicate_by_lowest_id(agents, ["terminal_id"], "agent_id", *columns)


def build_customer_lookup(customers: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``customer_phone`` with its ``customer_id`` and the given customer columns."""
    return deduplicate_by_lowest_id(
        customers, ["customer_phone"], "customer_id", *columns
    )


def with_agent(rows: DataFrame, agents: DataFrame, *columns: str) -> DataFrame:
    """Add ``agent_id`` and the given agent columns by ``terminal_id``. Unmatched rows get nulls."""
    return skew_safe_join(rows, build_agent_lookup(agents, *columns), ["terminal_id"])


def with_customer(rows: DataFrame, customers: DataFrame, *columns: str) -> DataFrame:
    """Add ``customer_id`` and the given customer columns by ``customer_phone``. Unmatched rows get nulls."""
    return skew_safe_join(
        rows, build_customer_lookup(customers, *columns), ["customer_phone"]
    )


def with_area(rows: DataFrame, geography: DataFrame, *columns: str) -> DataFrame:
    """Add the given geography columns by ``geo_id``."""
    return rows.join(code_list(geography).select("geo_id", *columns), "geo_id", "left")
