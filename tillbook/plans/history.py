"""Agent and customer history, derived from dated full snapshots of their dimensions.

Ids are unique within a snapshot, so a window partitioned by id has at most one row per snapshot.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.clock import transaction_month
from tillbook.functions.money import total
from tillbook.functions.statuses import kyc_or_unregistered
from tillbook.operators.calendars import create_date_df, get_distinct_dates
from tillbook.operators.lookups import (
    build_agent_lookup,
    skew_safe_join,
    deduplicate_by_lowest_id,
)
from tillbook.schemas import AGENT_SNAPSHOTS, AGENTS, CUSTOMER_SNAPSHOTS, FACT
from tillbook.sources.tables import read_table, read_tables

# The join key used by payments, and the id that breaks ties between records sharing that key.
AGENT_KEYS = ("terminal_id", "agent_id")
CUSTOMER_KEYS = ("customer_phone", "customer_id")

# Sign-up and registration dates drift between snapshots without a real change, so they are not tracked.
AGENT_TRACKED_COLUMNS = [
    "agent_name",
    "business_name",
    "terminal_id",
    "tier_level",
    "geo_id",
]
CUSTOMER_TRACKED_COLUMNS = ["customer_phone", "kyc_status", "account_type"]


def with_copy_in_force(fact: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add the latest ``snapshot_date`` on or before each row's date, turning an as-of join into an equi-join."""
    snapshot_dates = get_distinct_dates(snapshots, "snapshot_date")
    date_lookup = _build_adjacent_snapshot_dates(
        snapshots.sparkSession, snapshot_dates
    ).selectExpr(
        "snapshot_date",
        "explode(sequence(snapshot_date, coalesce(next_date - 1, snapshot_date))) AS _day",
    )
    latest_snapshot_date = F.lit(max(snapshot_dates, default=None)).cast("date")
    keyed_fact = fact.withColumn(
        "_day", F.least("transaction_date", latest_snapshot_date)
    )
    return keyed_fact.join(F.broadcast(date_lookup), "_day", "left").drop("_day")


def with_record_in_copy(
    rows: DataFrame, snapshots: DataFrame, key: str, id_column: str, *columns: str
) -> DataFrame:
    """Look up ``key`` in the snapshot for each row's ``snapshot_date``, with no fallback to other snapshots."""
    join_keys = ["snapshot_date", key]
    return skew_safe_join(
        rows,
        deduplicate_by_lowest_id(snapshots, join_keys, id_column, *columns),
        join_keys,
    )


def join_snapshots_as_of(
    fact: DataFrame, agent_snapshots: DataFrame, customer_snapshots: DataFrame
) -> DataFrame:
    """Join each fact row to its agent and customer attributes as of the transaction date."""
    return (
        fact.select(
            "transaction_date", "transaction_id", "terminal_id", "customer_phone"
        )
        .transform(with_copy_in_force, agent_snapshots)
        .transform(
            with_record_in_copy, agent_snapshots, *AGENT_KEYS, "tier_level", "geo_id"
        )
        .withColumnRenamed("snapshot_date", "agent_snapshot_date")
        .transform(with_copy_in_force, customer_snapshots)
        .transform(
            with_record_in_copy,
            customer_snapshots,
            *CUSTOMER_KEYS,
            "kyc_status",
            "account_type"
        )
        .withColumnRenamed("snapshot_date", "customer_snapshot_date")
        .withColumn("kyc_status", kyc_or_unregistered())
    )


def compute_commission_by_historical_tier(
    fact: DataFrame, agent_snapshots: DataFrame, agents: DataFrame
) -> DataFrame:
    """Aggregate monthly commission by the terminal's agent tier at transaction time and its current tier."""
    return (
        with_copy_in_force(fact, agent_snapshots)
        .groupBy(transaction_month(), "snapshot_date", "terminal_id")
        .agg(
            F.count("*").alias("txn_count"),
            F.sum("agent_commission").alias("commission"),
        )
        .transform(with_record_in_copy, agent_snapshots, *AGENT_KEYS, "tier_level")
        .withColumnRenamed("tier_level", "tier_then")
        .join(build_agent_lookup(agents, "tier_level"), "terminal_id", "left")
        .groupBy(
            "transaction_month", "tier_then", F.col("tier_level").alias("tier_now")
        )
        .agg(
            F.sum("txn_count").alias("txn_count"),
            F.count_distinct("terminal_id").alias("terminals"),
            total("commission", 4).alias("total_commission"),
        )
    )


def find_kyc_mismatches(fact: DataFrame, customer_snapshots: DataFrame) -> DataFrame:
    """Compute monthly totals for transactions whose recorded KYC status differs from the effective snapshot.

    Rows without a phone or dated before the first snapshot cannot be checked and are excluded.
    """
    return (
        with_copy_in_force(fact, customer_snapshots)
        .dropna(subset=["customer_phone", "snapshot_date"])
        .groupBy(
            transaction_month(),
            "snapshot_date",
            "customer_phone",
            kyc_or_unregistered().alias("booked_status"),
        )
        .agg(
            F.count("*").alias("txn_count"), F.sum("transaction_amount").alias("amount")
        )
        .transform(
            with_record_in_copy, customer_snapshots, *CUSTOMER_KEYS, "kyc_status"
        )
        .withColumn("status_in_force", kyc_or_unregistered())
        .filter("booked_status != status_in_force")
        .groupBy("transaction_month", "booked_status", "status_in_force")
        .agg(
            F.sum("txn_count").alias("txn_count"),
            F.count_distinct("customer_phone").alias("customers"),
            total("amount").alias("total_amount"),
        )
    )


def build_scd2_history(
    snapshots: DataFrame, id_column: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 history: one row per run of consecutive snapshots where a record is present and unchanged.

    ``valid_to`` is the first snapshot date after the run, or null if the run includes the latest snapshot.
    """
    window = Window.partitionBy(id_column).orderBy("snapshot_date")
    expected_if_unchanged = F.lag(
        F.struct(F.col("next_date").alias("snapshot_date"), *tracked_columns)
    ).over(window)
    return (
        _with_adjacent_snapshot_dates(snapshots)
        .withColumn(
            "starts",
            ~expected_if_unchanged.eqNullSafe(
                F.struct("snapshot_date", *tracked_columns)
            ),
        )
        .withColumn("version", F.count_if("starts").over(window).cast("int"))
        .groupBy(id_column, "version", *tracked_columns)
        .agg(
            F.min("snapshot_date").alias("valid_from"),
            F.max_by("next_date", "snapshot_date").alias("valid_to"),
        )
    )


def apply_snapshot(
    current: DataFrame,
    snapshot: DataFrame,
    snapshot_date: date,
    id_column: str,
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Merge a full snapshot into the current SCD Type 2 versions: close changed or deleted ones and open new ones."""
    existing = current.select(
        id_column, "valid_from", F.struct(*tracked_columns).alias("old")
    )
    incoming = snapshot.select(id_column, F.struct(*tracked_columns).alias("new"))
    old = F.col("old")
    new = F.col("new")
    null_date = F.lit(None).cast("date")
    changed_on = F.when(~old.eqNullSafe(new), F.lit(snapshot_date))
    existing_version = F.struct(
        old.alias("values"), "valid_from", changed_on.alias("valid_to")
    )
    new_version = F.struct(
        new.alias("values"), changed_on.alias("valid_from"), null_date.alias("valid_to")
    )
    return (
        existing.join(incoming, id_column, "full")
        .select(id_column, F.inline(F.array(existing_version, new_version)))
        .filter("values IS NOT NULL AND valid_from IS NOT NULL")
        .select(id_column, "values.*", "valid_from", "valid_to")
    )


def diff_snapshots(
    snapshots: DataFrame, id_column: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Return records added, removed or changed between consecutive snapshots, with ``old`` and ``new`` structs."""
    window = Window.partitionBy(id_column).orderBy("snapshot_date")
    tracked_values = F.struct(*tracked_columns)
    in_previous = F.lag("snapshot_date").over(window) == F.col("previous_date")
    in_next = F.lead("snapshot_date").over(window).eqNullSafe(F.col("next_date"))
    old, new = F.col("old"), F.col("new")
    changed_columns = [
        F.when(~old[name].eqNullSafe(new[name]), name)
        for name in sorted(tracked_columns)
    ]
    return (
        _with_adjacent_snapshot_dates(snapshots)
        .withColumns(
            {
                "now": tracked_values,
                "before": F.when(in_previous, F.lag(tracked_values).over(window)),
                "removed_on": F.when(~in_next, F.col("next_date")),
            }
        )
        .selectExpr(
            id_column,
            """stack(2, snapshot_date, previous_date, before, now,
                        removed_on, snapshot_date, now, NULL) AS (snapshot_date, previous_date, old, new)""",
        )
        .dropna(subset=["snapshot_date", "previous_date"])
        .filter(~old.eqNullSafe(new))
        .withColumn(
            "change_type",
            F.when(old.isNull(), "ADDED")
            .when(new.isNull(), "REMOVED")
            .otherwise("CHANGED"),
        )
        .withColumn(
            "changed_columns",
            F.when(
                F.col("change_type") == "CHANGED", F.concat_ws(",", *changed_columns)
            ),
        )
    )


def _build_adjacent_snapshot_dates(spark: SparkSession, dates: list[date]) -> DataFrame:
    return create_date_df(
        spark,
        snapshot_date=dates,
        previous_date=[None, *dates][:-1],
        next_date=[*dates, None][1:],
    )


def _with_adjacent_snapshot_dates(snapshots: DataFrame) -> DataFrame:
    adjacent_dates = _build_adjacent_snapshot_dates(
        snapshots.sparkSession, get_distinct_dates(snapshots, "snapshot_date")
    )
    return snapshots.join(F.broadcast(adjacent_dates), "snapshot_date")


def dim_snapshot_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every transaction with its point-in-time agent and customer attributes."""
    return join_snapshots_as_of(
        *read_tables(spark, data_dir, FACT, AGENT_SNAPSHOTS, CUSTOMER_SNAPSHOTS)
    )


def commission_by_tier_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly commissions by the tier held when they were earned and the current tier."""
    return compute_commission_by_historical_tier(
        *read_tables(spark, data_dir, FACT, AGENT_SNAPSHOTS, AGENTS)
    )


def kyc_status_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the transaction volume that limit checks evaluated under the wrong KYC status, for compliance review."""
    return find_kyc_mismatches(*read_tables(spark, data_dir, FACT, CUSTOMER_SNAPSHOTS))


def agent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of every agent, with each version's validity period."""
    history = build_scd2_history(
        read_table(spark, data_dir, AGENT_SNAPSHOTS), "agent_id", AGENT_TRACKED_COLUMNS
    )
    return history.withColumn("is_current", F.col("valid_to").isNull())


def customer_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a customer change feed that includes the old and new KYC status."""
    change_feed = diff_snapshots(
        read_table(spark, data_dir, CUSTOMER_SNAPSHOTS),
        "customer_id",
        CUSTOMER_TRACKED_COLUMNS,
    )
    return change_feed.select(
        "snapshot_date",
        "customer_id",
        "previous_date",
        "change_type",
        "changed_columns",
        F.col("old.kyc_status").alias("old_kyc_status"),
        F.col("new.kyc_status").alias("new_kyc_status"),
    )
