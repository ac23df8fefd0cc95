"""Test that archiving and expiry are idempotent and lose no retained rows when interrupted."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.building import (
    JULY_1,
    JULY_2,
    as_tuples,
    make_fact_row,
    list_partition_files,
    create_df,
    make_landing_row,
    stopping_at,
)
from tests.comparing import in_order, collect_sorted_rows
from tillbook.jobs.retention import (
    archive_expired_rows,
    expire_dates,
    with_archive_month,
)
from tillbook.jobs.takeover import import_tables
from tillbook.schemas import ARCHIVE, EXECUTION_LOGS, FACT, LANDING
from tillbook.streaming.payments import LEDGERS, SPEND_LEDGER
from tillbook.streaming.sinks import enter

JANUARY_ROWS = [make_fact_row("old", date(2026, 1, 31))]
EXPIRED_ROWS = [
    make_fact_row("A", date(2026, 3, 1)),
    make_fact_row("A", date(2026, 3, 1)),
    make_fact_row(None, date(2026, 3, 31)),
]
RECENT_ROWS = [make_fact_row("B", date(2026, 4, 1))]


@pytest.fixture
def filled(spark, warehouse):
    warehouse.append(FACT, create_df(spark, FACT, EXPIRED_ROWS + RECENT_ROWS))
    stale_row = make_fact_row("outdated", date(2026, 3, 1))
    warehouse.append(
        ARCHIVE, with_archive_month(create_df(spark, FACT, [*JANUARY_ROWS, stale_row]))
    )
    return warehouse


def assert_fact_and_archive_rows(
    warehouse, expected_fact: list[dict], expected_archive: list[dict]
) -> None:
    assert collect_sorted_rows(warehouse.read(FACT)) == in_order(
        as_tuples(expected_fact)
    )
    assert collect_sorted_rows(warehouse.read(ARCHIVE), *FACT.columns) == in_order(
        as_tuples(expected_archive)
    )


def test_archiving_expired_months_is_idempotent(filled, root):
    original_files = list_partition_files(root, ARCHIVE, date(2026, 1, 1))
    for _ in range(2):
        archive_expired_rows(filled, JULY_1, 3)
        assert_fact_and_archive_rows(filled, RECENT_ROWS, JANUARY_ROWS + EXPIRED_ROWS)
    assert list_partition_files(root, ARCHIVE, date(2026, 1, 1)) == original_files
    events = collect_sorted_rows(
        filled.read(EXECUTION_LOGS), "task_id", "rows_processed"
    )
    assert events == [("archive_fact", 0), ("archive_fact", 3)]


def test_fact_rows_are_not_deleted_until_archived(filled):
    with stopping_at(filled, "rewrite"):
        archive_expired_rows(filled, JULY_1, 3)
    assert filled.read(FACT).count() == len(EXPIRED_ROWS + RECENT_ROWS)


def test_interrupted_partition_drop_loses_no_rows(filled, reopen):
    with stopping_at(filled, "drop_dates"):
        archive_expired_rows(filled, JULY_1, 3)
    filled.drop_dates(FACT, [date(2026, 3, 1)])
    reopened_warehouse = reopen()
    archive_expired_rows(reopened_warehouse, JULY_1, 3)
    assert_fact_and_archive_rows(
        reopened_warehouse, RECENT_ROWS, JANUARY_ROWS + EXPIRED_ROWS
    )


def test_late_row_is_merged_into_archived_month(spark, filled):
    archive_expired_rows(filled, JULY_1, 3)
    late_rows = [make_fact_row("late", date(2026, 3, 1))]
    filled.append(FACT, create_df(spark, FACT, late_rows))
    archive_expired_rows(filled, JULY_1, 3)
    assert_fact_and_archive_rows(
        filled, RECENT_ROWS, JANUARY_ROWS + EXPIRED_ROWS + late_rows
    )


def test_corrected_transaction_replaces_its_archived_rows(spark, filled):
    archive_expired_rows(filled, JULY_1, 3)
    corrected_rows = [
        make_fact_row("A", date(2026, 3, 1), state="Hills"),
        make_fact_row(None, date(2026, 3, 31), state="Hills"),
    ]
    filled.append(FACT, create_df(spark, FACT, corrected_rows))
    archive_expired_rows(filled, JULY_1, 3)
    assert_fact_and_archive_rows(
        filled, RECENT_ROWS, JANUARY_ROWS + EXPIRED_ROWS[2:] + corrected_rows
    )


def test_payment_loaded_after_import_is_merged_into_archived_date(
    spark, warehouse, sample_data
):
    january = date(2026, 1, 1)
    import_tables(warehouse, str(sample_data / "sf0.01"), [ARCHIVE])
    imported_count = warehouse.read(ARCHIVE, [january]).count()
    warehouse.append(
        FACT, create_df(spark, FACT, [make_fact_row("new", date(2026, 1, 15))])
    )
    for _ in range(2):
        archive_expired_rows(warehouse, JULY_1, 3)
        assert warehouse.read(ARCHIVE, [january]).count() == imported_count + 1 > 1000


def test_expiry_removes_all_ledger_batches_for_date(spark, warehouse):
    df = spark.sql(
        "SELECT '0555' AS customer_phone, localtimestamp() AS transaction_timestamp, 1 AS amount"
    )
    for batch_id, day in enumerate([JULY_1, JULY_1, JULY_2]):
        enter(
            warehouse, SPEND_LEDGER, df.withColumn("batch_date", F.lit(day)), batch_id
        )
    expire_dates(warehouse, date(2026, 7, 9), tables=LEDGERS)
    assert (warehouse.dates(SPEND_LEDGER), warehouse.read(SPEND_LEDGER).count()) == (
        [JULY_2],
        1,
    )
    assert collect_sorted_rows(
        warehouse.read(EXECUTION_LOGS), "task_id", "rows_processed"
    ) == [("expire_dates", 2)]


def test_partitions_older_than_seven_days_expire(spark, warehouse, root):
    warehouse.append(
        LANDING,
        create_df(
            spark,
            LANDING,
            [make_landing_row("T1", JULY_1), make_landing_row("T2", JULY_2)],
        ),
    )
    original_files = list_partition_files(root, LANDING, JULY_2)
    assert expire_dates(warehouse, date(2026, 7, 9))[LANDING.name] == [JULY_1]
    assert expire_dates(warehouse, date(2026, 7, 9))[LANDING.name] == []
    assert collect_sorted_rows(warehouse.read(LANDING), "txid") == [("T2",)]
    assert list_partition_files(root, LANDING, JULY_2) == original_files
