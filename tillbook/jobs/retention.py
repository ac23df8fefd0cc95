"""Data retention: archive old fact rows by month, and expire landing and staging partitions."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.clock import month_start
from tillbook.functions.naming import daily_name
from tillbook.jobs.audit import AuditedRun
from tillbook.operators.calendars import (
    add_months,
    create_date_df,
    get_distinct_dates,
    date_partition_filter,
)
from tillbook.operators.checkpoints import checkpoint_df
from tillbook.operators.together import run_concurrently
from tillbook.plans.fact_changes import overlaid
from tillbook.plans.landing import build_staging_rows
from tillbook.plans.runs import ARCHIVING_TASK
from tillbook.schemas import (
    ARCHIVE,
    ENRICHED_STAGING,
    FACT,
    LANDING,
    LANDING_CELLS,
    STAGING,
    Table,
)
from tillbook.sources.sandbox import Sandbox
from tillbook.sources.tables import read_table
from tillbook.sources.warehouse import Warehouse

OFFLOADED_DATES = Table(
    "offloaded_dates",
    "The dates that were dropped from the fact table, so that the archive holds their only copy.",
    {"transaction_date": "date"},
)

TTL_TABLES = (LANDING, LANDING_CELLS, STAGING, ENRICHED_STAGING)
RETENTION_MONTHS, DAYS_TO_LIVE = 3, 7


def with_archive_month(df: DataFrame) -> DataFrame:
    return df.withColumn("archive_month", month_start("transaction_date"))


def archive_expired_rows(
    warehouse: Warehouse,
    as_of: date,
    retention_months: int = RETENTION_MONTHS,
    label: str | None = None,
) -> None:
    """Write fact rows past retention to the monthly archive, then drop them from the fact table.

    Archived rows for the same date are overwritten, unless that date was already offloaded, in which case
    the new rows are merged in.
    """
    cutoff = add_months(as_of, -retention_months)
    run = AuditedRun(warehouse, [as_of], label)
    run.step(
        ARCHIVING_TASK,
        ARCHIVE.name,
        lambda: {as_of: _offload_expired_partitions(warehouse, cutoff)},
    )


def record_offloaded(warehouse: Warehouse) -> None:
    """Mark dates that exist only in the archive as offloaded, as needed for imported tables."""
    archived_dates = get_distinct_dates(warehouse.read(ARCHIVE), "transaction_date")
    _append_offloaded_dates(
        warehouse, sorted(set(archived_dates).difference(warehouse.dates(FACT)))
    )


def expire_dates(
    warehouse: Warehouse,
    as_of: date,
    days_to_live: int = DAYS_TO_LIVE,
    tables: Sequence[Table] = TTL_TABLES,
    label: str | None = None,
) -> dict[str, list[date]]:
    """Drop partitions dated more than ``days_to_live`` days before ``as_of``, and return their dates per table."""
    cutoff = as_of - timedelta(days_to_live)
    expired = {
        table: [day for day in warehouse.dates(table) if day and day < cutoff]
        for table in tables
    }

    def drop_expired(table: Table) -> int:
        row_count = (
            warehouse.read(table, expired[table]).count() if expired[table] else 0
        )
        warehouse.drop_dates(table, expired[table])
        return row_count

    AuditedRun(warehouse, [as_of], label).step(
        "expire_dates", None, lambda: {as_of: sum(map(drop_expired, tables))}
    )
    return {table.name: dates for table, dates in expired.items()}


def _offload_expired_partitions(warehouse: Warehouse, cutoff: date) -> int:
    expired_dates = [day for day in warehouse.dates(FACT) if day < cutoff]
    if not expired_dates:
        return 0
    row_count = warehouse.read(FACT, expired_dates).count()
    archived_months = warehouse.dates(ARCHIVE)
    if new_month_dates := [
        day for day in expired_dates if day.replace(day=1) not in archived_months
    ]:
        warehouse.replace(
            ARCHIVE,
            with_archive_month(warehouse.read(FACT, new_month_dates)),
            regroup=False,
        )
    if existing_month_dates := [
        day for day in expired_dates if day not in new_month_dates
    ]:
        _overwrite_months(warehouse, existing_month_dates)
    _append_offloaded_dates(warehouse, expired_dates)
    warehouse.drop_dates(FACT, expired_dates)
    return row_count


def _overwrite_months(warehouse: Warehouse, expired_dates: Sequence[date]) -> None:
    """Rewrite existing archive months to include the fact rows for ``expired_dates``.

    A date may already be marked as offloaded if a previous run was interrupted while dropping partitions,
    or if late-arriving data reopened it.
    """
    offloaded_dates = get_distinct_dates(
        warehouse.read(OFFLOADED_DATES), "transaction_date"
    )
    archive_df = warehouse.read(
        ARCHIVE, sorted({day.replace(day=1) for day in expired_dates})
    )
    updates_df = with_archive_month(warehouse.read(FACT, expired_dates))
    if reopened_dates := [day for day in expired_dates if day in offloaded_dates]:
        updates_df = overlaid(
            archive_df.filter(
                date_partition_filter("transaction_date", reopened_dates)
            ),
            updates_df,
        )
    unchanged_df = archive_df.filter(
        ~date_partition_filter("transaction_date", expired_dates)
    )
    _append_offloaded_dates(
        warehouse,
        [
            day
            for day in get_distinct_dates(unchanged_df, "transaction_date")
            if day not in offloaded_dates
        ],
    )
    warehouse.rewrite(ARCHIVE, updates_df.unionByName(unchanged_df), regroup=False)


def _append_offloaded_dates(warehouse: Warehouse, dates: Sequence[date]) -> None:
    if dates:
        warehouse.append(
            OFFLOADED_DATES,
            create_date_df(warehouse.spark, transaction_date=dates).coalesce(1),
            False,
        )


def archive_monthly(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2026, 7, 1),
    retention_months: int = RETENTION_MONTHS,
) -> DataFrame:
    """Offload fact rows past retention to the monthly archive, and return the archive."""
    warehouse = Sandbox(spark, data_dir)
    archive_df = with_archive_month(read_table(spark, data_dir, ARCHIVE))
    run_concurrently(
        spark,
        lambda: warehouse.copy_in(FACT),
        lambda: warehouse.copy(ARCHIVE, archive_df),
    )
    record_offloaded(warehouse)
    archive_expired_rows(warehouse, as_of, retention_months)
    return warehouse.read(ARCHIVE)


def ttl_expiry(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2026, 8, 1),
    days_to_live: int = DAYS_TO_LIVE,
) -> DataFrame:
    """Return the row counts of each daily landing and staging table before and after TTL expiry."""
    warehouse = Sandbox(spark, data_dir)
    landing_df = read_table(spark, data_dir, LANDING)
    run_concurrently(
        spark,
        lambda: warehouse.copy(LANDING, landing_df),
        lambda: warehouse.copy(STAGING, build_staging_rows(landing_df)),
    )
    dates_df = create_date_df(spark, batch_date=warehouse.dates(LANDING))

    def count_partition_rows(count_col: str) -> DataFrame:
        landing_keys_df = warehouse.read(LANDING).selectExpr(
            "batch_date", "'lnd_' AS layer"
        )
        staging_keys_df = warehouse.read(STAGING).selectExpr(
            "batch_date", "'stg_' AS layer"
        )
        return (
            landing_keys_df.union(staging_keys_df)
            .groupBy("batch_date", "layer")
            .agg(F.count("*").alias(count_col))
        )

    counts_before_df = checkpoint_df(count_partition_rows("rows_before"))
    dropped_dates = expire_dates(warehouse, as_of, days_to_live, [LANDING, STAGING])[
        LANDING.name
    ]
    return (
        dates_df.withColumn("layer", F.explode(F.lit(["lnd_", "stg_"])))
        .join(counts_before_df, ["batch_date", "layer"], "left")
        .join(count_partition_rows("rows_after"), ["batch_date", "layer"], "left")
        .select(
            daily_name(F.col("layer"), F.col("batch_date")).alias("table_name"),
            "batch_date",
            F.zeroifnull("rows_before").alias("rows_before"),
            date_partition_filter("batch_date", dropped_dates).alias("expired"),
            F.zeroifnull("rows_after").alias("rows_after"),
        )
    )
