"""Terminal failure and hourly load reports. These read landing data, as failed attempts never reach the fact table.

Attempts are pre-aggregated per second and windows are partitioned by day, so no window partition holds much
more than 86,400 rows, however skewed the traffic is across terminals.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.clock import hour_start, whole_seconds_between
from tillbook.functions.money import safe_divide
from tillbook.functions.statuses import has_final_status, failed, succeeded
from tillbook.operators.crowding import window_by_keys
from tillbook.operators.lookups import build_agent_lookup, with_agent, with_area
from tillbook.plans.landing import (
    attempts,
    filter_positive_amounts,
    filter_within_lateness,
)
from tillbook.schemas import AGENTS, GEOGRAPHY, LANDING
from tillbook.sources.tables import read_table, read_tables

# A retry may have a new transaction id, so retries are matched on these columns.
PAYMENT_KEY = ["terminal_id", "customer_phone", "txn_type_id", "transaction_amount"]


def compute_failure_rates(
    landing: DataFrame,
    agents: DataFrame,
    min_attempts: int = 20,
    threshold_pct: int = 50,
) -> DataFrame:
    """Compute each terminal's failure rate, flagging it as ``failing`` when it reaches both thresholds."""
    attempt_count = F.col("attempts")
    failure_count = F.col("failures")
    return (
        filter_completed_attempts(landing)
        .groupBy("terminal_id")
        .agg(
            *attempt_count_aggs(),
            F.count_distinct(F.when(failed(), F.col("batch_date"))).alias(
                "failure_days"
            ),
        )
        .join(build_agent_lookup(agents), "terminal_id", "left")
        .select(
            "terminal_id",
            "agent_id",
            attempt_count,
            failure_count,
            safe_divide(failure_count, attempt_count).alias("failure_rate"),
            "failure_days",
            has_high_failure_rate(min_attempts, threshold_pct).alias("failing"),
        )
    )


def compute_hourly_load(
    landing: DataFrame, agents: DataFrame, geography: DataFrame
) -> DataFrame:
    """Count attempts, failures and active terminals per hour and region, and flag each day's peak hour."""
    hourly_counts = (
        filter_within_lateness(attempts(landing))
        .groupBy(
            hour_start(F.col("transaction_timestamp")).alias("hour_start"),
            "terminal_id",
        )
        .agg(*attempt_count_aggs())
    )
    peak_window = Window.partitionBy(
        "region", F.col("hour_start").cast("date")
    ).orderBy(F.desc("attempts"), "hour_start")
    return (
        with_area(with_agent(hourly_counts, agents, "geo_id"), geography, "region")
        .groupBy("hour_start", "region")
        .agg(
            *[F.sum(name).alias(name) for name in ("attempts", "failures")],
            F.count("terminal_id").alias("terminals"),
        )
        .withColumn("is_peak", F.row_number().over(peak_window) == 1)
    )


def detect_outages(landing: DataFrame, min_failures: int = 5) -> DataFrame:
    """Find runs of consecutive failures per terminal, with the time of the success that ended each run.

    Runs are first detected within each day (gaps and islands). Only a day's first run and its trailing open
    run can belong to a longer run, so only those two per day share a partition to be merged across midnight.
    """
    event_time = F.col("transaction_timestamp")
    per_second = (
        filter_within_lateness(filter_completed_attempts(landing))
        .groupBy("terminal_id", event_time.alias("position"))
        .agg(
            F.min(F.when(failed(), event_time)).alias("started_at"),
            F.max(F.when(failed(), event_time)).alias("ended_at"),
            F.count_if(failed()).alias("failures"),
            F.max(F.when(succeeded(), event_time)).alias("recovered_at"),
        )
    )
    is_outage = F.col("failures") >= min_failures
    closed_at = F.when(F.col("run") > 0, F.col("recovered_at"))
    daily_runs = _merge_failure_runs(per_second, F.col("position").cast("date")).filter(
        is_outage | closed_at.isNull()
    )
    outages = _merge_failure_runs(daily_runs, closed_at).filter(is_outage)
    return outages.select(
        "terminal_id", "started_at", "ended_at", "failures", "recovered_at"
    )


def match_retries(landing: DataFrame, within_seconds: int = 600) -> DataFrame:
    """Match each failure timestamp to the first success of the same payment within ``within_seconds``, if any.

    A success just after midnight is replicated to the previous day's partition, whose last failures it may match.
    """
    event_time = F.col("transaction_timestamp")
    lookback_start = F.when(
        F.col("succeeded"), event_time - F.make_dt_interval(secs=F.lit(within_seconds))
    ).otherwise(event_time)
    lookahead_window = (
        window_by_keys(*PAYMENT_KEY, "day")
        .orderBy(event_time.desc())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    wait_seconds = whole_seconds_between(event_time, F.col("next_success"))
    return (
        filter_within_lateness(
            filter_positive_amounts(
                filter_completed_attempts(
                    landing.filter("custphone != '' AND txntypecode IS NOT NULL")
                )
            )
        )
        .groupBy(*PAYMENT_KEY, event_time)
        .agg(
            F.count_if(failed()).alias("failures"),
            F.some(succeeded()).alias("succeeded"),
        )
        .withColumn(
            "days_back",
            F.explode(
                F.sequence(
                    F.lit(0),
                    F.datediff(event_time.cast("date"), lookback_start.cast("date")),
                )
            ),
        )
        .withColumn("day", F.date_sub(event_time.cast("date"), F.col("days_back")))
        .withColumn(
            "next_success",
            F.min(F.when(F.col("succeeded"), event_time)).over(lookahead_window),
        )
        .filter("failures > 0 AND days_back = 0")
        .select(
            *PAYMENT_KEY,
            event_time.alias("failed_at"),
            "failures",
            F.when(wait_seconds <= within_seconds, F.col("next_success")).alias(
                "recovered_at"
            ),
            F.when(wait_seconds <= within_seconds, wait_seconds).alias("wait_seconds"),
        )
    )


def filter_completed_attempts(landing: DataFrame) -> DataFrame:
    """Return the attempts that have a terminal id and either succeeded or failed."""
    return attempts(landing.filter(has_final_status() & (F.col("terminalid") != "")))


def attempt_count_aggs() -> list[Column]:
    """Return aggregate expressions for the total and failed attempt counts."""
    return [F.count("*").alias("attempts"), F.count_if(failed()).alias("failures")]


def has_high_failure_rate(min_attempts: int, threshold_pct: int) -> Column:
    """Check that the ``attempt_count_aggs`` counts reach ``min_attempts`` and a failure rate of ``threshold_pct``."""
    return (F.col("attempts") >= min_attempts) & (
        F.col("failures") * 100 >= F.col("attempts") * threshold_pct
    )


def _merge_failure_runs(segments: DataFrame, partition_key: Column) -> DataFrame:
    """Merge consecutive segments per terminal and partition key into runs, up to and including each recovery."""
    window = Window.partitionBy("terminal_id", "stretch").orderBy("position")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        segments.withColumn("stretch", partition_key)
        .withColumn("run", F.count("recovered_at").over(preceding_window))
        .groupBy("terminal_id", "stretch", "run")
        .agg(
            F.min("position").alias("position"),
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("failures").alias("failures"),
            F.max("recovered_at").alias("recovered_at"),
        )
    )


def terminal_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the failure rate of every terminal and flag the failing ones."""
    return compute_failure_rates(*read_tables(spark, data_dir, LANDING, AGENTS))


def hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly traffic and failures per region to help find processing bottlenecks."""
    return compute_hourly_load(
        *read_tables(spark, data_dir, LANDING, AGENTS, GEOGRAPHY)
    )


def terminal_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report terminal outages (five or more consecutive failures) and their recovery times."""
    return detect_outages(read_table(spark, data_dir, LANDING))


def failed_retry_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each failed payment was successfully retried within ten minutes."""
    return match_retries(read_table(spark, data_dir, LANDING))
