"""Test that streaming output is unaffected by micro-batch boundaries, restarts and reprocessed batches."""

import os
import shutil
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.building import (
    as_tuples,
    make_fact_row,
    create_df,
    make_landing_row,
    list_visible_paths,
    write_landing_file,
)
from tests.comparing import collect_sorted_rows
from tillbook.schemas import FACT, LANDING, QUARANTINE, REJECTS
from tillbook.streaming import ingest, payments, replay, runs, terminals

STREAMING_QUERIES = [
    payments.stream_dedup,
    payments.stream_hourly_liquidity,
    payments.stream_limit_alerts,
    terminals.stream_failure_alerts,
    terminals.stream_terminal_sessions,
    runs.stream_run_status,
    ingest.stream_file_ingest,
]


def run_micro_batches(warehouse, job, *batches: list[dict]) -> None:
    """Run a job on each batch of landing rows in order, restarting it between batches."""
    rows = [
        row | {"source_file": str(batch_id)}
        for batch_id, batch in enumerate(batches)
        for row in batch
    ]
    replay.replay(
        warehouse,
        job,
        create_df(warehouse.spark, LANDING, rows),
        F.col("source_file").cast("int"),
    )


def test_higher_priority_duplicate_in_later_file_replaces_loaded_row(
    warehouse, reopen, root
):
    write_landing_file(
        root,
        "lnd_20260701_2.csv",
        make_landing_row("T1", at="11:00:00"),
        make_landing_row("T2", amount="-1"),
    )
    ingest.ingest_arrivals(warehouse)
    write_landing_file(root, "lnd_20260701_1.csv", make_landing_row("T1"))
    os.utime(root / "landing/lnd_20260701_1.csv", (1e9, 1e9))
    write_landing_file(root, "stray.csv", make_landing_row("T3"))
    reopened_warehouse = reopen()
    ingest.ingest_arrivals(reopened_warehouse)

    assert collect_sorted_rows(reopened_warehouse.read(FACT)) == as_tuples(
        [make_fact_row("T1")]
    )
    rejects = collect_sorted_rows(
        reopened_warehouse.read(REJECTS), "txid", "reject_reasons"
    )
    assert rejects == [("T1", "DUPLICATE_TXID"), ("T2", "NON_POSITIVE_AMOUNT")]
    assert (
        collect_sorted_rows(reopened_warehouse.read(QUARANTINE), "file_name", "reason")
        == [("stray.csv", "BAD_FILE_NAME")] * 2
    )
    assert list_visible_paths(root / "archival") == [
        "lnd_20260701_1.csv",
        "lnd_20260701_2.csv",
    ]
    assert list_visible_paths(root / "landing") == ["stray.csv"]


def test_running_stream_updates_table_after_each_batch(spark, warehouse, tmp_path):
    source_dir = tmp_path / "feed"
    source_dir.mkdir()
    query = payments.keep_hourly_cash(
        warehouse, spark.readStream.schema(LANDING.ddl).parquet(str(source_dir))
    ).start()
    try:
        for expected_total, batch_date in (
            (1000, date(2026, 7, 1)),
            (2000, date(2026, 7, 3)),
        ):
            create_df(
                spark, LANDING, [make_landing_row(batch_date=batch_date)]
            ).write.mode("append").parquet(str(source_dir))
            query.processAllAvailable()
            assert collect_sorted_rows(
                warehouse.read(payments.HOURLY_CASH), "state", "cash_out"
            ) == [("Coast", expected_total)]
    finally:
        query.stop()


def test_deduplication_state_is_retained_only_for_redelivery_window(warehouse, root):
    july_1, july_3, july_10 = (date(2026, 7, day) for day in (1, 3, 10))
    original_row = make_landing_row("T1", july_1, "00:00:00")
    future_dated_row = make_landing_row("T2", july_3, createdat="2035-01-01 00:00:00")
    run_micro_batches(
        warehouse,
        payments.keep_unique_payments,
        [original_row, make_landing_row("T3", july_3, "23:59:59"), future_dated_row],
        [
            original_row | {"batch_date": july_3},
            original_row | {"txid": "T4", "batch_date": july_3},
            make_landing_row("T5", july_10),
        ],
    )
    assert collect_sorted_rows(warehouse.read(payments.UNIQUE_PAYMENTS), "txid") == [
        ("T1",),
        ("T3",),
        ("T4",),
        ("T5",),
    ]
    # Spark's state store reader cannot open a path containing a space, so read a copy of the checkpoint.
    checkpoint_dir = shutil.copytree(
        root / "streams" / payments.UNIQUE_PAYMENTS.name, root.parent / "checkpoint"
    )
    state_df = warehouse.spark.read.format("statestore").load(str(checkpoint_dir))
    assert collect_sorted_rows(state_df, "key.txid") == [("T5",)]


def test_failure_alert_is_retracted_by_late_successes_in_its_window(warehouse):
    failures = [make_landing_row(at="10:05:00", status="FAILED")] * 5
    run_micro_batches(
        warehouse,
        terminals.keep_failure_alerts,
        failures,
        [make_landing_row(at="09:55:00")] * 2,
    )
    alerts_df = warehouse.read(terminals.FAILURE_ALERTS).selectExpr(
        "string(period_start)", "attempts"
    )
    assert collect_sorted_rows(alerts_df) == [("2026-07-01 10:00:00", 5)]


def test_late_row_merges_two_sessions_across_midnight(warehouse):
    on_time_rows = [
        make_landing_row(at="23:40:00"),
        make_landing_row(day=date(2026, 7, 2), at="00:10:00"),
    ]
    run_micro_batches(
        warehouse,
        terminals.keep_sessions,
        on_time_rows,
        [make_landing_row(at="23:55:00", status="FAILED")],
    )
    sessions_df = warehouse.read(terminals.SESSIONS)
    result_df = sessions_df.selectExpr(
        "string(session_start)", "string(session_end)", "attempts", "failures"
    )
    assert collect_sorted_rows(result_df) == [
        ("2026-07-01 23:40:00", "2026-07-02 00:10:00", 3, 1)
    ]


def test_out_of_order_payment_updates_limit_breach_time(warehouse):
    def make_payment(at: str, amount: str) -> dict:
        return make_landing_row(at=at, amount=amount, custphone="0666")

    on_time_rows = [make_payment("10:00:00", "50000"), make_payment("12:00:00", "5")]
    run_micro_batches(
        warehouse,
        payments.keep_limit_alerts,
        on_time_rows,
        [make_payment("08:00:00", "1")],
    )
    alerts_df = warehouse.read(payments.LIMIT_ALERTS).selectExpr(
        "hour(crossed_at)", "crossed_amount", "day_amount"
    )
    assert collect_sorted_rows(alerts_df) == [(10, 50_001, 50_006)]
