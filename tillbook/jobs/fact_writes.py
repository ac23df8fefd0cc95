"""Fact table writes: append, upsert, insert-if-absent, deduplication and late-arriving dimension repair.

Each reads and writes only the affected date partitions, so its cost scales with the change rather than the
table size. The input to an upsert or insert is read more than once and should be checkpointed.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.calendars import get_distinct_dates, date_partition_filter
from tillbook.operators.checkpoints import checkpoint_df
from tillbook.operators.sieves import possible_matches
from tillbook.operators.together import run_concurrently
from tillbook.plans.enrichment import Dimensions, enrich, enrich_unvalidated, fact_rows
from tillbook.plans.fact_changes import (
    INSERTED,
    KEPT,
    merged,
    with_late_agents,
    without_repeats,
)
from tillbook.plans.validation import find_late_transactions
from tillbook.schemas import (
    AGENTS,
    ARCHIVE,
    DIMENSIONS,
    ENRICHED_STAGING,
    FACT,
    GEOGRAPHY,
    LANDING,
    PAYMENT_COLUMNS,
    TRANSACTION_KEY,
    TRANSACTION_TYPES,
    Table,
)
from tillbook.sources.sandbox import Sandbox
from tillbook.sources.tables import move_keys_first, read_table
from tillbook.sources.warehouse import Warehouse

RECOVERED_TRANSACTIONS = Table(
    "recovered_transactions",
    "Sound payments that arrived after their own date's batch, stored under their own date.",
    {"txid": "string"}
    | PAYMENT_COLUMNS
    | {"days_late": "int", "transaction_date": "date"},
    partition_by=("transaction_date",),
)


def read_dimensions(warehouse: Warehouse) -> Dimensions:
    return Dimensions(*map(warehouse.read, DIMENSIONS))


def stage_unvalidated(warehouse: Warehouse, dates: Sequence[date]) -> None:
    """Overwrite the enriched staging rows for ``dates`` without validating them."""
    enriched_df = enrich_unvalidated(
        warehouse.read(LANDING, dates), read_dimensions(warehouse)
    )
    warehouse.replace(ENRICHED_STAGING, enriched_df, dates)


def append_staged(warehouse: Warehouse, dates: Sequence[date]) -> None:
    """Append the enriched staging rows for ``dates`` to the fact table. Not idempotent: a rerun duplicates them."""
    staged_df = warehouse.read(ENRICHED_STAGING, dates)
    warehouse.append(
        FACT, staged_df.withColumnRenamed("batch_date", "transaction_date")
    )


def merge_into_fact(
    warehouse: Warehouse, incoming_df: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Upsert the fact rows for ``dates`` and return all rows in those partitions with their ``merge_action``.

    New partitions, the common case, are written directly without a join or a journal.
    """
    fact_dates = warehouse.dates(FACT)
    existing_dates = [day for day in dates if day in fact_dates]
    new_dates = [day for day in dates if day not in fact_dates]
    if new_dates:
        warehouse.replace(
            FACT,
            incoming_df.filter(date_partition_filter("transaction_date", new_dates)),
        )
    inserted_df = warehouse.read(FACT, new_dates).withColumn(
        "merge_action", F.lit(INSERTED)
    )
    if not existing_dates:
        return inserted_df
    updates_df = checkpoint_df(
        incoming_df.filter(date_partition_filter("transaction_date", existing_dates))
    )
    return inserted_df.unionByName(
        warehouse.rewrite(
            FACT, merged(warehouse.read(FACT, existing_dates), updates_df)
        )
    )


def insert_if_absent(
    warehouse: Warehouse, table: Table, incoming_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Append and return the rows whose key is not in the table. ``incoming_df`` must be unique on ``keys``."""
    dates = get_distinct_dates(incoming_df, table.date_column)
    existing_dates = sorted(set(dates).intersection(warehouse.dates(table)))
    in_existing_partition = date_partition_filter(table.date_column, existing_dates)
    new_df = incoming_df.filter(~in_existing_partition)
    if existing_dates:
        candidates_df = incoming_df.filter(in_existing_partition)
        existing_keys_df = possible_matches(
            warehouse.read(table, existing_dates).select(*keys), candidates_df, keys
        ).distinct()
        new_df = new_df.unionByName(
            checkpoint_df(candidates_df.join(existing_keys_df, keys, "left_anti"))
        )
    warehouse.add_dates(table, dates)
    warehouse.append(table, new_df)
    return new_df


def recover_late_rows(warehouse: Warehouse, max_days_late: int = 7) -> list[date]:
    """Store the landing payments that were rejected only for arriving late, and return their transaction dates."""
    late_df = checkpoint_df(
        find_late_transactions(
            warehouse.read(LANDING), warehouse.read(TRANSACTION_TYPES), max_days_late
        )
    )
    insert_if_absent(
        warehouse, RECOVERED_TRANSACTIONS, late_df, ["transaction_date", "txid"]
    )
    return get_distinct_dates(late_df, "transaction_date")


def insert_recovered_payments(warehouse: Warehouse, dates: Sequence[date]) -> DataFrame:
    """Insert and return the recovered payments for ``dates`` that are in neither the fact table nor its archive."""
    recovered_df = warehouse.read(RECOVERED_TRANSACTIONS, dates).withColumnRenamed(
        "transaction_date", "batch_date"
    )
    enriched_df = enrich(recovered_df, read_dimensions(warehouse))
    if archived_months := sorted(
        {day.replace(day=1) for day in dates}.intersection(warehouse.dates(ARCHIVE))
    ):
        archived_df = warehouse.read(ARCHIVE, archived_months).filter(
            date_partition_filter("transaction_date", dates)
        )
        enriched_df = enriched_df.join(
            archived_df.select(*TRANSACTION_KEY).distinct(),
            TRANSACTION_KEY,
            "left_anti",
        )
    return insert_if_absent(
        warehouse,
        FACT,
        checkpoint_df(enriched_df.select(*FACT.columns)),
        TRANSACTION_KEY,
    )


def deduplicate_fact(warehouse: Warehouse, fact_df: DataFrame) -> DataFrame:
    """Rewrite whole date partitions with one row per transaction, and return the rows with their ``removed_rows``.

    ``fact_df`` may come from the warehouse's own fact table or from a legacy table being migrated.
    """
    return warehouse.rewrite(FACT, without_repeats(fact_df))


def repair_missing_agents(
    warehouse: Warehouse, dates: Sequence[date] | None = None
) -> DataFrame:
    """Backfill agents added to the dimension after their fact rows were loaded, and return the repaired rows."""
    fact_df = with_late_agents(
        warehouse.read(FACT, dates), warehouse.read(AGENTS), warehouse.read(GEOGRAPHY)
    )
    has_repairs = date_partition_filter(
        "transaction_date",
        get_distinct_dates(fact_df.filter("repaired"), "transaction_date"),
    )
    return (
        warehouse.rewrite(FACT, fact_df.filter(has_repairs))
        .filter("repaired")
        .drop("repaired")
    )


def _prepare_sandbox_and_incoming(
    spark: SparkSession, data_dir: str
) -> tuple[Sandbox, DataFrame]:
    warehouse = Sandbox(spark, data_dir, borrowed=[LANDING, *DIMENSIONS])
    valid_df = fact_rows(warehouse.read(LANDING), read_dimensions(warehouse))
    incoming_df, _ = run_concurrently(
        spark, lambda: checkpoint_df(valid_df), lambda: warehouse.copy_in(FACT)
    )
    return warehouse, incoming_df


def staging_as_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all staging rows with dimension attributes and commission, without validation or deduplication."""
    warehouse = Sandbox(spark, data_dir, borrowed=[LANDING, *DIMENSIONS])
    stage_unvalidated(warehouse, warehouse.dates(LANDING))
    return warehouse.read(ENRICHED_STAGING)


def fact_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the unvalidated staging rows for all dates and return the resulting fact table."""
    warehouse = Sandbox(spark, data_dir, borrowed=[LANDING, *DIMENSIONS])
    dates = warehouse.dates(LANDING)
    run_concurrently(
        spark,
        lambda: warehouse.copy_in(FACT),
        lambda: stage_unvalidated(warehouse, dates),
    )
    append_staged(warehouse, dates)
    return warehouse.read(FACT)


def fact_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the valid landing rows and return the fact table with each row's ``merge_action``."""
    warehouse, incoming_df = _prepare_sandbox_and_incoming(spark, data_dir)
    dates = get_distinct_dates(incoming_df, "transaction_date")
    merged_df = merge_into_fact(warehouse, incoming_df, dates)
    unaffected_df = warehouse.read(FACT).filter(
        ~date_partition_filter("transaction_date", dates)
    )
    return unaffected_df.withColumn("merge_action", F.lit(KEPT)).unionByName(merged_df)


def fact_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert and return the valid landing rows missing from the fact table, leaving existing rows unchanged."""
    warehouse, incoming_df = _prepare_sandbox_and_incoming(spark, data_dir)
    return insert_if_absent(warehouse, FACT, incoming_df, TRANSACTION_KEY)


def late_row_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover payments that arrived up to a week late and return them under their original transaction dates."""
    warehouse = Sandbox(spark, data_dir, borrowed=[LANDING, TRANSACTION_TYPES])
    recover_late_rows(warehouse)
    return move_keys_first(warehouse.read(RECOVERED_TRANSACTIONS), "transaction_date")


def late_row_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert recovered payments into the fact table so their agents earn commission, and return the new rows."""
    warehouse = Sandbox(spark, data_dir, borrowed=[LANDING, *DIMENSIONS])
    dates, _ = run_concurrently(
        spark, lambda: recover_late_rows(warehouse), lambda: warehouse.copy_in(FACT)
    )
    return insert_recovered_payments(warehouse, dates)


def fact_dedup_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the fact table to remove duplicates caused by repeated appends, and return the result."""
    return deduplicate_fact(Sandbox(spark, data_dir), read_table(spark, data_dir, FACT))


def fact_late_dimension_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing agent or geography attributes and return the repaired fact rows."""
    return repair_missing_agents(
        Sandbox(spark, data_dir, borrowed=[AGENTS, GEOGRAPHY], copied=[FACT])
    )
