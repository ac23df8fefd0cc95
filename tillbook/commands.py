"""Warehouse commands for operators and schedulers. Each function is a command, and its docstring is the help text.

Every command writes audit events. Events that are not tied to a specific date are logged under the current date.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from tillbook.functions.clock import utc_now
from tillbook.jobs import (
    booking,
    daily_load,
    deliveries,
    dimensions,
    fact_writes,
    governance,
    landing_files,
    nightly_close,
    retention,
    serving,
    takeover,
)
from tillbook.jobs.audit import AuditedRun, RowCounts, refresh_run_log
from tillbook.operators.calendars import date_range, count_rows_by_date
from tillbook.schemas import (
    CORE_TABLES,
    CUSTOMER_SNAPSHOTS,
    CUSTOMERS,
    DIMENSIONS,
    FACT,
    LANDING,
    Table,
)
from tillbook.sources.storage import Storage
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.ingest import ingest_arrivals
from tillbook.streaming.payments import LEDGERS


def import_tables(warehouse: Warehouse, data_dir: str) -> None:
    """Import the tables from a data directory into a new warehouse."""
    _run_audited_for_tables(
        warehouse,
        "import_tables",
        CORE_TABLES,
        lambda: takeover.import_tables(warehouse, data_dir),
    )


def load_dimensions(warehouse: Warehouse, folder: str) -> None:
    """Overwrite the four dimension tables from the CSV files in a folder and show the key check results."""
    _run_audited_for_tables(
        warehouse,
        "load_dimensions",
        DIMENSIONS,
        lambda: dimensions.load_dimensions(warehouse, folder).show(),
    )


def snapshot_dimensions(warehouse: Warehouse, day: date) -> None:
    """Snapshot the current agents and customers under the given date and update the customer history."""

    def snapshot() -> None:
        dimensions.take_snapshots(warehouse, day)
        dimensions.merge_customer_snapshot(warehouse, warehouse.read(CUSTOMERS), day)

    _run_audited_for_dates(
        warehouse, "snapshot_dimensions", CUSTOMER_SNAPSHOTS, [day], snapshot
    )


def publish_dimensions(
    warehouse: Warehouse, day: date, location: str, prefix: str = ""
) -> None:
    """Write a current and a dated CSV copy of each dimension to a storage location."""
    publish = partial(dimensions.publish_dimensions, warehouse, day, location, prefix)
    _run_audited_for_tables(warehouse, "publish_dimensions", DIMENSIONS, publish, day)


def publish_landing(
    warehouse: Warehouse,
    day: date,
    location: str,
    prefix: str = "",
    to: date | None = None,
) -> None:
    """Export each day's landing rows to a storage location as three CSV files."""
    target = Storage(warehouse.spark, location, prefix)
    dates = date_range(day, to or day)
    publish = partial(
        landing_files.publish_landing, target, warehouse.read(LANDING), dates
    )
    _run_audited_for_dates(warehouse, "publish_landing", LANDING, dates, publish)


def load(
    warehouse: Warehouse,
    day: date,
    to: date | None = None,
    retries: int = 1,
    multi_line: bool = False,
    incomplete: bool = False,
) -> None:
    """Load the complete deliveries for a date or date range; with --incomplete, load all readable files."""
    dimensions.require_dimensions(warehouse)
    dates = date_range(day, to or day)
    try:
        daily_load.load_dates(
            warehouse, dates, retries=retries, multi_line=multi_line, partial=incomplete
        )
    finally:
        refresh_run_log(warehouse, dates)


def ingest(warehouse: Warehouse, multi_line: bool = False) -> None:
    """Ingest the landing files that arrived since the last run, regardless of their batch dates."""
    dimensions.require_dimensions(warehouse)
    ingest_arrivals(warehouse, multi_line=multi_line)


def restate(
    warehouse: Warehouse, day: date, to: date | None = None, multi_line: bool = False
) -> None:
    """Reprocess the given dates with re-uploaded files and show the payments that changed."""
    dimensions.require_dimensions(warehouse)
    deliveries.restate(warehouse, date_range(day, to or day), multi_line).show(
        truncate=False
    )


def reload(warehouse: Warehouse, day: date, to: date | None = None) -> None:
    """Rebuild fact table partitions from their landing rows and recovered payments, dropping all other rows."""
    dimensions.require_dimensions(warehouse)
    dates = date_range(day, to or day)
    if missing_dates := sorted(set(dates).difference(warehouse.dates(LANDING))):
        raise ValueError(
            f"The landing table does not hold {', '.join(map(str, missing_dates))}; load these days first."
        )
    _run_audited_for_dates(
        warehouse,
        "reload_fact",
        FACT,
        dates,
        lambda: serving.reload_dates(warehouse, dates),
    )
    _check_fact(warehouse, dates)


def backfill(warehouse: Warehouse) -> None:
    """Backfill the dates in the landing table that have not been loaded yet."""
    dimensions.require_dimensions(warehouse)
    dates = daily_load.backfill(warehouse)
    refresh_run_log(warehouse, dates)
    print(f"Loaded {len(dates)} dates.")


def verify(warehouse: Warehouse, day: date, to: date | None = None) -> None:
    """Reconcile the given dates' landing rows and amounts with the reject and fact tables; fail on any mismatch."""
    run = AuditedRun(warehouse, date_range(day, to or day), retries=0)
    run.step(
        "balance_layers",
        booking.LAYER_BREAKS.name,
        lambda: booking.verify_layers(warehouse, run.dates),
        {},
    )


def recover_late(warehouse: Warehouse, max_days_late: int = 7) -> None:
    """Load the payments in the landing table that were rejected only for arriving late."""
    run = AuditedRun(warehouse, fact_writes.recover_late_rows(warehouse, max_days_late))

    def insert_late_payments() -> RowCounts:
        return count_rows_by_date(
            fact_writes.insert_recovered_payments(warehouse, run.dates),
            "transaction_date",
        )

    print(
        f"Booked {sum(run.step('book_late_rows', FACT.name, insert_late_payments).values())} late payments."
    )
    _check_fact(warehouse, run.dates)


def repair(warehouse: Warehouse, day: date, to: date | None = None) -> None:
    """Deduplicate the fact table for the given dates and backfill late-arriving agents."""
    dates = date_range(day, to or day)

    def repair_fact() -> None:
        fact_writes.deduplicate_fact(warehouse, warehouse.read(FACT, dates))
        fact_writes.repair_missing_agents(warehouse, dates)

    _run_audited_for_dates(warehouse, "repair_fact", FACT, dates, repair_fact)
    _check_fact(warehouse, dates)


def refresh_marts(warehouse: Warehouse, day: date, to: date | None = None) -> None:
    """Recompute the liquidity mart and the customer sketches for the given dates."""
    dates = date_range(day, to or day)
    for table, refresh in (
        (serving.LIQUIDITY_MART, serving.refresh_liquidity_mart),
        (serving.CUSTOMER_SKETCHES, serving.refresh_customer_sketches),
    ):
        _run_audited_for_dates(
            warehouse,
            f"refresh_{table.name}",
            table,
            dates,
            partial(refresh, warehouse, dates),
        )


def refresh_catalog(warehouse: Warehouse) -> None:
    """Rebuild the data dictionary, the column profiles and the lineage graph."""
    for table, refresh in (
        (governance.DATA_DICTIONARY, governance.describe_columns),
        (governance.COLUMN_PROFILES, governance.profile_columns),
        (governance.LINEAGE, governance.export_lineage),
    ):
        _run_audited_for_tables(
            warehouse, f"refresh_{table.name}", [table], partial(refresh, warehouse)
        )


def archive(
    warehouse: Warehouse, as_of: date, months: int = retention.RETENTION_MONTHS
) -> None:
    """Move fact rows older than the given number of months to the archive."""
    retention.archive_expired_rows(warehouse, as_of, months)


def expire(
    warehouse: Warehouse, as_of: date, days: int = retention.DAYS_TO_LIVE
) -> None:
    """Drop landing, staging and streaming ledger partitions older than the given number of days."""
    retention.expire_dates(
        warehouse, as_of, days, [*retention.TTL_TABLES, booking.SUPERSEDED, *LEDGERS]
    )


def close(
    warehouse: Warehouse,
    as_of: date,
    months: int = retention.RETENTION_MONTHS,
    days: int = retention.DAYS_TO_LIVE,
) -> None:
    """Run the nightly close: load landing rows and late payments, then repair, reconcile, archive and expire."""
    dimensions.require_dimensions(warehouse)
    nightly_close.run_nightly_close(warehouse, as_of, months, days)


def _run_audited_for_dates(
    warehouse: Warehouse,
    task_id: str,
    table: Table,
    dates: Sequence[date],
    action: Callable,
) -> None:
    """Run an audited step and log the table's resulting row count for each date."""

    def run_and_count() -> RowCounts:
        action()
        return warehouse.row_counts(table, dates)

    AuditedRun(warehouse, dates).step(task_id, table.name, run_and_count)


def _run_audited_for_tables(
    warehouse: Warehouse,
    task_id: str,
    tables: Sequence[Table],
    action: Callable,
    day: date | None = None,
) -> None:
    """Run an audited step and log the resulting total row count across the tables."""
    day = day or utc_now().date()

    def run_and_count() -> RowCounts:
        action()
        return {day: sum(warehouse.read(table).count() for table in tables)}

    AuditedRun(warehouse, [day]).step(
        task_id, tables[0].name if len(tables) == 1 else None, run_and_count
    )


def _check_fact(warehouse: Warehouse, dates: Sequence[date]) -> None:
    _run_audited_for_dates(
        warehouse,
        "check_fact",
        FACT,
        dates,
        lambda: governance.check_fact(warehouse, dates),
    )


COMMANDS = (
    import_tables,
    load_dimensions,
    snapshot_dimensions,
    publish_dimensions,
    publish_landing,
    load,
    ingest,
    restate,
    reload,
    backfill,
    verify,
    recover_late,
    repair,
    refresh_marts,
    refresh_catalog,
    archive,
    expire,
    close,
)
