"""Test job scalability: skew handling, predicate pushdown and column pruning."""

import re
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.building import JULY_1, JULY_2, make_fact_row, create_df
from tillbook.operators import layout, lookups, ordered
from tillbook.operators.crowding import (
    NUM_BUCKETS,
    SKEW_THRESHOLD_CONF,
    find_skewed_keys,
)
from tillbook.plans.audits import fee_mismatch
from tillbook.plans.liquidity import daily_liquidity
from tillbook.plans.terminals import build_statement_lines, top_terminals
from tillbook.plans.validation import validate_rows
from tillbook.schemas import FACT
from tillbook.sources.warehouse import Warehouse


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


def create_skewed_df(session, num_rows: int) -> DataFrame:
    """Create a DataFrame in which a third of the rows are identical and belong to terminal 0."""
    return session.range(num_rows, numPartitions=12).selectExpr(
        "string(if(id % 3 = 0, 0, id % 5000)) AS terminal_id"
    )


def test_only_hot_key_is_detected_as_skewed(session):
    df = create_skewed_df(session, 600_000)
    assert find_skewed_keys(df, ["terminal_id"]).members(df).distinct().collect() == [
        ("0",)
    ]
    assert find_skewed_keys(df.filter("terminal_id != '0'"), ["terminal_id"]) is None


@pytest.mark.parametrize("broadcast_bytes", [0, lookups.SMALL_RESULT_BYTES])
def test_skew_threshold_is_independent_of_table_size_and_skewed_key_count(
    session, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookups, "SMALL_RESULT_BYTES", broadcast_bytes)
    session.conf.set(SKEW_THRESHOLD_CONF, "3")
    df = session.range(6 * NUM_BUCKETS + 2).selectExpr("id div 3 AS key")
    assert (
        find_skewed_keys(df, ["key"]).others(df).collect() == [(2 * NUM_BUCKETS,)] * 2
    )


def test_file_key_ranges_in_large_partition_overlap_only_at_boundaries(session, root):
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "8")
    literals = {
        name: F.lit(value).cast(FACT.columns[name])
        for name, value in make_fact_row().items()
        if name != "terminal_id"
    }
    df = create_skewed_df(session, 24_000).withColumns(
        literals | {"transaction_id": F.rand(0).cast("string")}
    )
    Warehouse(session, str(root), "clustered").append(FACT, df)
    terminals_per_file = [
        pq.ParquetFile(file).read()["terminal_id"].to_pylist()
        for file in root.glob("*/*/*.parquet")
    ]
    key_ranges = sorted(
        (min(terminals), max(terminals)) for terminals in terminals_per_file
    )
    assert all(previous[1] <= current[0] for previous, current in pairwise(key_ranges))
    assert max(map(len, terminals_per_file)) < 5_000


def test_identical_rows_are_split_across_range_slices(session):
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    slice_counts_df = (
        ordered._assign_range_slices(
            create_skewed_df(session, 60_000), ["terminal_id"], []
        )
        .groupBy("_slice")
        .count()
    )
    assert slice_counts_df.agg(F.max("count")).first()[0] < 6_000


def test_lookup_too_large_to_broadcast_uses_skew_join(session):
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    agents_df = session.range(5000).selectExpr(
        "id AS agent_id", "string(id) AS terminal_id"
    )
    payments_df = create_skewed_df(session, 120_000).withColumn(
        "payload", F.md5(F.rand(0).cast("string"))
    )
    summary_df = (
        lookups.with_agent(payments_df, agents_df)
        .groupBy("terminal_id")
        .agg(F.max("agent_id"), F.max("payload"))
    )
    summary_df.collect()
    assert "skew=true" in get_executed_plan(summary_df)


def test_join_side_is_broadcast_only_within_size_limit(session, monkeypatch):
    monkeypatch.setattr(lookups, "SMALL_RESULT_BYTES", 30)
    monkeypatch.setattr(lookups, "CODE_LIST_BYTES", 80)
    for apply_hint in (lookups.broadcast_if_small, lookups.code_list):
        plans = [
            get_executed_plan(
                session.range(100).join(apply_hint(session.range(size)), "id")
            )
            for size in (10, 11)
        ]
        assert ["BroadcastHashJoin" in plan for plan in plans] == [True, False]


def test_large_table_is_repartitioned_only_if_not_clustered_by_date(
    session, monkeypatch
):
    monkeypatch.setattr(layout, "SMALL_TABLE_BYTES", 0)
    num_partitions = 10 * session.sparkContext.defaultParallelism
    df = session.range(100 * num_partitions, numPartitions=num_partitions).selectExpr(
        "id div 70 AS in_order", "id % 15 AS mixed"
    )
    assert [layout.needs_repartition(df, name) for name in df.columns] == [False, True]


def test_liquidity_report_reads_five_columns_in_one_scan(session, odd_data):
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_executed_plan(daily_liquidity(session, odd_data)),
    )
    assert read_schema.count(":") == 5


def test_status_filter_is_pushed_down_to_scan(session, odd_data):
    assert "EqualTo(status,SUCCESS)" in get_executed_plan(
        fee_mismatch(session, odd_data)
    )


def test_validation_shuffles_once(session, odd_data):
    assert (
        get_executed_plan(validate_rows(session, odd_data)).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


def test_top_terminals_applies_window_group_limit_before_shuffle(session, odd_data):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(top_terminals(session, odd_data)),
    )


def test_statement_prunes_date_partitions(spark, warehouse):
    warehouse.append(
        FACT,
        create_df(spark, FACT, [make_fact_row(day=JULY_1), make_fact_row(day=JULY_2)]),
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*2026-07-02",
        get_executed_plan(build_statement_lines(warehouse.read(FACT, [JULY_2]))),
    )
