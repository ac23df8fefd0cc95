"""Nightly close for a warehouse: load, recover, repair, validate, archive, expire and publish."""

from collections import Counter
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.jobs import retention
from tillbook.jobs.audit import AuditedRun, RowCounts
from tillbook.jobs.booking import LAYER_BREAKS, balance_layers
from tillbook.jobs.daily_load import stage_and_book
from tillbook.jobs.fact_writes import (
    insert_recovered_payments,
    recover_late_rows,
    repair_missing_agents,
)
from tillbook.jobs.governance import (
    LINEAGE,
    check_fact,
    describe_columns,
    export_lineage,
)
from tillbook.jobs.serving import refresh_views
from tillbook.jobs.takeover import import_tables
from tillbook.operators.calendars import count_rows_by_date
from tillbook.operators.together import run_concurrently
from tillbook.plans.views import VIEWS
from tillbook.schemas import ARCHIVE, DIMENSIONS, FACT, LANDING
from tillbook.sources.sandbox import Sandbox
from tillbook.sources.warehouse import Warehouse


def run_nightly_close(
    warehouse: Warehouse,
    as_of: date,
    retention_months: int = retention.RETENTION_MONTHS,
    days_to_live: int = retention.DAYS_TO_LIVE,
) -> None:
    """Update the fact table from the landing table and apply the retention policies.

    Each step is audited and retried once after the warehouse's retry delay. Reconciliation breaks between layers are
    recorded and do not fail the job. Every step is idempotent, so an interrupted close can simply be rerun.
    """
    nightly_run = AuditedRun(warehouse, [as_of])
    landing_run = nightly_run.only(warehouse.dates(LANDING))
    changed_counts = Counter(stage_and_book(landing_run, checked=True))

    def run_fact_update(task_id: str, update_fn: Callable[[], DataFrame]) -> None:
        def run_and_count() -> RowCounts:
            changed_counts.update(
                counts := count_rows_by_date(update_fn(), "transaction_date")
            )
            return {as_of: sum(counts.values())}

        nightly_run.step(task_id, FACT.name, run_and_count)

    def reconcile_layers() -> RowCounts:
        balance_layers(warehouse, landing_run.dates)
        return warehouse.row_counts(LAYER_BREAKS, landing_run.dates)

    def check_changed_partitions() -> RowCounts:
        check_fact(warehouse, sorted(changed_counts))
        return {as_of: changed_counts.total()}

    def publish_catalog() -> RowCounts:
        run_concurrently(
            warehouse.spark,
            lambda: describe_columns(warehouse),
            lambda: export_lineage(warehouse),
        )
        return {as_of: warehouse.read(LINEAGE).count()}

    run_fact_update(
        "book_late_rows",
        lambda: insert_recovered_payments(warehouse, recover_late_rows(warehouse)),
    )
    run_fact_update("repair_fact", lambda: repair_missing_agents(warehouse))
    run_concurrently(
        warehouse.spark,
        lambda: nightly_run.step("check_fact", FACT.name, check_changed_partitions),
        lambda: landing_run.step("balance_layers", LAYER_BREAKS.name, reconcile_layers),
    )
    retention.archive_expired_rows(
        warehouse, as_of, retention_months, nightly_run.label
    )
    retention.expire_dates(warehouse, as_of, days_to_live, label=nightly_run.label)
    nightly_run.step(
        "refresh_views",
        "serving_views",
        lambda: refresh_views(warehouse),
        {as_of: len(VIEWS)},
    )
    nightly_run.step("publish_catalog", LINEAGE.name, publish_catalog)


def nightly_warehouse_close(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2026, 8, 1),
    retention_months: int = retention.RETENTION_MONTHS,
    days_to_live: int = retention.DAYS_TO_LIVE,
) -> DataFrame:
    """Run the nightly close and return the fact and archive rows, with ``store`` identifying each row's table."""
    warehouse = Sandbox(spark, data_dir, borrowed=DIMENSIONS)
    import_tables(warehouse, data_dir, [LANDING, FACT, ARCHIVE])
    run_nightly_close(warehouse, as_of, retention_months, days_to_live)
    archived_df = warehouse.read(ARCHIVE).select(*FACT.columns, F.lit("archive"))
    return warehouse.read(FACT).withColumn("store", F.lit("fact")).union(archived_df)
