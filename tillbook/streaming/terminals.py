"""Streaming jobs for terminal monitoring: failure-rate alerts and sessionization."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillbook.functions.clock import (
    as_event_time,
    epoch_seconds,
    from_event_time,
    whole_seconds_between,
)
from tillbook.operators.calendars import get_date_bounds, get_distinct_dates
from tillbook.operators.checkpoints import checkpoint_df
from tillbook.operators.lookups import broadcast_if_small
from tillbook.plans.failures import (
    attempt_count_aggs,
    filter_completed_attempts,
    has_high_failure_rate,
)
from tillbook.plans.landing import attempts, filter_within_lateness
from tillbook.schemas import LANDING, Table
from tillbook.sources.sandbox import Sandbox
from tillbook.sources.tables import read_table
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.replay import replay_landing
from tillbook.streaming.sinks import build_foreach_batch_writer

SECONDS_PER_DAY = 86_400
MONITORED_COLUMNS = ["createdat", "terminalid", "status"]
COUNT_COLUMNS = ["attempts", "failures"]

FAILURE_ALERTS = Table(
    "failure_alerts",
    "Half hours in which most of a terminal's attempts failed.",
    {
        "terminal_id": "string",
        "period_start": "timestamp_ntz",
        "attempts": "bigint",
        "failures": "bigint",
        "event_date": "date",
    },
    partition_by=("event_date",),
)

SESSIONS = Table(
    "terminal_sessions",
    "Each terminal's spells of activity, open ones included, by the date of their latest attempt.",
    {
        "terminal_id": "string",
        "session_start": "timestamp_ntz",
        "session_end": "timestamp_ntz",
        "attempts": "bigint",
        "failures": "bigint",
        "batch_id": "bigint",
        "event_date": "date",
    },
    partition_by=("event_date",),
)


def keep_failure_alerts(
    warehouse: Warehouse, landing: DataFrame, min_attempts: int = 5, percent: int = 80
) -> DataStreamWriter:
    """Build a stream writer that maintains failure alerts over 30-minute sliding windows.

    An alert is raised as soon as a window meets the failure threshold, and retracted if later successes
    bring the rate below it. Batches must arrive in date order; rows within a date may be out of order.
    """
    join_keys = ["terminal_id", "period_start"]
    may_have_alerted = (F.col("attempts") >= min_attempts) & (
        F.col("failures") * 100 >= min_attempts * percent
    )

    def upsert_alerts(batch_df: DataFrame, _batch_id: int) -> None:
        updated_windows = checkpoint_df(batch_df.filter(may_have_alerted))
        if affected_dates := get_distinct_dates(updated_windows, "event_date"):
            unchanged_alerts = warehouse.read(FAILURE_ALERTS, affected_dates).join(
                updated_windows, join_keys, "left_anti"
            )
            raised_alerts = updated_windows.filter(
                has_high_failure_rate(min_attempts, percent)
            )
            warehouse.rewrite(
                FAILURE_ALERTS,
                unchanged_alerts.unionByName(raised_alerts),
                affected_dates,
            )

    windowed_counts = (
        filter_within_lateness(filter_completed_attempts(landing))
        .withColumn("event_time", as_event_time(F.col("transaction_timestamp")))
        .withWatermark("event_time", "1 day")
        .groupBy("terminal_id", F.window("event_time", "30 minutes", "10 minutes"))
        .agg(*attempt_count_aggs())
        .select(
            "terminal_id",
            from_event_time(F.col("window.start")).alias("period_start"),
            *COUNT_COLUMNS,
        )
        .withColumn("event_date", F.col("period_start").cast("date"))
    )
    return build_foreach_batch_writer(
        warehouse, FAILURE_ALERTS, windowed_counts, upsert_alerts
    ).outputMode("update")


def keep_sessions(
    warehouse: Warehouse, landing: DataFrame, gap_seconds: int = 900
) -> DataStreamWriter:
    """Build a stream writer that upserts each terminal's sessions, handling out-of-order rows.

    ``session_window`` would emit a session only after it closed. Instead, each batch is pre-aggregated into
    time buckets too short to contain a session gap, which are merged with stored sessions within the gap.
    """
    timestamp = F.col("transaction_timestamp")

    def upsert_sessions(batch_df: DataFrame, batch_id: int) -> None:
        buckets = checkpoint_df(
            batch_df.groupBy(
                "terminal_id",
                F.floor(epoch_seconds(timestamp) / gap_seconds).alias("slot"),
            )
            .agg(
                F.min(timestamp).alias("session_start"),
                F.max(timestamp).alias("session_end"),
                *attempt_count_aggs(),
            )
            .drop("slot")
        )
        min_date, _ = get_date_bounds(buckets, F.col("session_start").cast("date"))
        if min_date is None:
            return
        lookback_date = min_date - timedelta(
            days=math.ceil(gap_seconds / SECONDS_PER_DAY)
        )
        stored_sessions = warehouse.read(
            SESSIONS, [day for day in warehouse.dates(SESSIONS) if day >= lookback_date]
        )
        affected_sessions = checkpoint_df(
            _filter_sessions_within_gap(stored_sessions, buckets, gap_seconds)
        )
        max_batch_id_by_date = dict(
            affected_sessions.groupBy("event_date").agg(F.max("batch_id")).collect()
        )
        if batch_id not in max_batch_id_by_date.values():
            merged = merge_session_intervals(
                affected_sessions.select(*buckets.columns).unionByName(buckets),
                gap_seconds,
            )
            metadata = {
                "batch_id": F.lit(batch_id).cast("bigint"),
                "event_date": F.col("session_end").cast("date"),
            }
            affected_dates = sorted(
                {
                    *max_batch_id_by_date,
                    *get_distinct_dates(buckets, metadata["event_date"]),
                }
            )
            replaced_keys = broadcast_if_small(
                affected_sessions.select("terminal_id", "session_start")
            )
            warehouse.upsert(
                SESSIONS, merged.withColumns(metadata), replaced_keys, affected_dates
            )

    terminal_attempts = filter_within_lateness(
        attempts(landing.filter("terminalid != ''"))
    )
    return build_foreach_batch_writer(
        warehouse,
        SESSIONS,
        terminal_attempts.select("terminal_id", timestamp, "status"),
        upsert_sessions,
    )


def _filter_sessions_within_gap(
    sessions: DataFrame, buckets: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return sessions within ``gap_seconds`` of the time range spanned by their terminal's new buckets."""
    start = epoch_seconds(F.col("session_start"))
    end = epoch_seconds(F.col("session_end"))
    bounds = broadcast_if_small(
        buckets.groupBy("terminal_id").agg(
            F.min(start).alias("first"), F.max(end).alias("last")
        )
    )
    is_within_gap = (end >= F.col("first") - gap_seconds) & (
        start <= F.col("last") + gap_seconds
    )
    return (
        sessions.join(bounds, "terminal_id")
        .filter(is_within_gap)
        .select(*sessions.columns)
    )


def merge_session_intervals(intervals: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each terminal's intervals that overlap or are at most ``gap_seconds`` apart.

    A terminal has at most a few hundred intervals per day, so window partitions stay small.
    """
    terminal_window = Window.partitionBy("terminal_id").orderBy("session_start")
    prev_max_end = F.max("session_end").over(
        terminal_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "after_gap",
            whole_seconds_between(prev_max_end, F.col("session_start")) > gap_seconds,
        )
        .withColumn("session", F.count_if("after_gap").over(terminal_window))
        .groupBy("terminal_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *[F.sum(name).alias(name) for name in COUNT_COLUMNS],
        )
        .drop("session")
    )


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay landing data and return each terminal's 30-minute windows with 5+ attempts and at least 80% failures."""
    warehouse = Sandbox(spark, data_dir)
    replay_landing(
        warehouse,
        keep_failure_alerts,
        read_table(spark, data_dir, LANDING),
        MONITORED_COLUMNS,
    )
    return warehouse.read(FAILURE_ALERTS).drop("event_date")


def stream_terminal_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay landing data and return each terminal's sessions, split on gaps of more than 15 minutes."""
    warehouse = Sandbox(spark, data_dir)
    replay_landing(
        warehouse,
        keep_sessions,
        read_table(spark, data_dir, LANDING),
        MONITORED_COLUMNS,
    )
    return warehouse.read(SESSIONS).drop("batch_id", "event_date")
