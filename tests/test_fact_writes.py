"""Tests for fact table merges, inserts and repairs: affected rows, untouched partitions and idempotency."""

from datetime import datetime

from tests.building import (
    JULY_1,
    JULY_2,
    JULY_3,
    as_tuples,
    make_fact_row,
    list_partition_files,
    create_df,
    make_landing_row,
)
from tests.comparing import in_order, collect_sorted_rows
from tillbook.jobs import fact_writes
from tillbook.schemas import ENRICHED_STAGING, FACT, LANDING, TRANSACTION_KEY

EXISTING_ROWS = [
    make_fact_row("A"),
    make_fact_row("A", state="Old"),
    *[make_fact_row("B")] * 2,
    make_fact_row(None),
    make_fact_row("A", JULY_2),
]
INCOMING_ROWS = [
    make_fact_row("A", state="New"),
    make_fact_row("C"),
    make_fact_row("B", JULY_3),
]


def test_merge_replaces_all_matching_rows_and_is_idempotent(spark, warehouse, root):
    warehouse.append(FACT, create_df(spark, FACT, EXISTING_ROWS))
    files_before = list_partition_files(root, FACT, JULY_2)
    expected = in_order(as_tuples(EXISTING_ROWS[2:] + INCOMING_ROWS))

    actions_df = fact_writes.merge_into_fact(
        warehouse, create_df(spark, FACT, INCOMING_ROWS), [JULY_1, JULY_3]
    )
    assert collect_sorted_rows(actions_df.groupBy("merge_action").count()) == [
        ("INSERTED", 2),
        ("KEPT", 3),
        ("UPDATED", 1),
    ]
    assert collect_sorted_rows(warehouse.read(FACT)) == expected

    fact_writes.merge_into_fact(
        warehouse, create_df(spark, FACT, INCOMING_ROWS), [JULY_1, JULY_3]
    )
    assert collect_sorted_rows(warehouse.read(FACT)) == expected
    assert list_partition_files(root, FACT, JULY_2) == files_before


def test_insert_if_absent_skips_existing_keys(spark, warehouse):
    def insert_rows(rows: list[dict]) -> list[tuple]:
        return collect_sorted_rows(
            fact_writes.insert_if_absent(
                warehouse, FACT, create_df(spark, FACT, rows), TRANSACTION_KEY
            )
        )

    warehouse.append(FACT, create_df(spark, FACT, EXISTING_ROWS))
    assert insert_rows(INCOMING_ROWS[:2]) == as_tuples([make_fact_row("C")])
    assert insert_rows(INCOMING_ROWS) == as_tuples([make_fact_row("B", JULY_3)])
    assert insert_rows(INCOMING_ROWS) == []
    assert collect_sorted_rows(warehouse.read(FACT)) == in_order(
        as_tuples(EXISTING_ROWS + INCOMING_ROWS[1:])
    )


def test_restaging_overwrites_partition_and_append_preserves_other_partitions(
    spark, warehouse, root
):
    warehouse.append(
        FACT, create_df(spark, FACT, [make_fact_row("T1"), make_fact_row("T1", JULY_2)])
    )
    files_before = list_partition_files(root, FACT, JULY_2)
    for rows in ([make_landing_row("withdrawn")], [make_landing_row("T1")]):
        warehouse.replace(LANDING, create_df(spark, LANDING, rows))
        fact_writes.stage_unvalidated(warehouse, [JULY_1])
    fact_writes.append_staged(warehouse, [JULY_1])

    assert collect_sorted_rows(warehouse.read(ENRICHED_STAGING)) == as_tuples(
        [make_fact_row("T1")]
    )
    assert collect_sorted_rows(warehouse.read(FACT, [JULY_1])) == as_tuples(
        [make_fact_row("T1")] * 2
    )
    assert list_partition_files(root, FACT, JULY_2) == files_before


def test_late_arriving_rows_are_inserted_once_under_event_date(spark, warehouse):
    late_rows = [
        make_landing_row(txid, batch_date=JULY_3)
        for txid in ("late", "late", "sent again")
    ]
    warehouse.append(
        LANDING, create_df(spark, LANDING, [*late_rows, make_landing_row("sent again")])
    )
    for _ in range(2):
        fact_writes.insert_recovered_payments(
            warehouse, fact_writes.recover_late_rows(warehouse)
        )
        assert collect_sorted_rows(
            warehouse.read(fact_writes.RECOVERED_TRANSACTIONS), "txid", "days_late"
        ) == [("late", 2)]
        assert collect_sorted_rows(warehouse.read(FACT)) == as_tuples(
            [make_fact_row("late", JULY_1)]
        )


def test_deduplicate_fact_removes_duplicates_in_place_and_is_idempotent(
    spark, warehouse
):
    unique_rows = [
        make_fact_row("A"),
        make_fact_row("A", JULY_2),
        make_fact_row(None),
        make_fact_row(None, state="Hills"),
    ]
    duplicate_rows = [
        make_fact_row("A", transaction_timestamp=timestamp)
        for timestamp in (None, datetime(2026, 7, 1, 11))
    ]
    warehouse.append(
        FACT,
        create_df(spark, FACT, [*duplicate_rows, make_fact_row(None), *unique_rows]),
    )
    for expected_removed in (3, 0):
        report_df = fact_writes.deduplicate_fact(warehouse, warehouse.read(FACT))
        assert collect_sorted_rows(report_df.groupBy().sum("removed_rows")) == [
            (expected_removed,)
        ]
        assert collect_sorted_rows(warehouse.read(FACT)) == in_order(
            as_tuples(unique_rows)
        )


def test_agent_repair_fills_only_nulls_and_rewrites_only_affected_partitions(
    spark, warehouse, root
):
    missing_agent_row = make_fact_row(
        "A", agent_name=None, state=None, location_cluster=""
    )
    unmatched_row = make_fact_row("B", JULY_2, agent_name=None, terminal_id="TERM-0")
    warehouse.append(
        FACT,
        create_df(
            spark,
            FACT,
            [missing_agent_row, make_fact_row("C", state=None), unmatched_row],
        ),
    )
    files_before = list_partition_files(root, FACT, JULY_2)
    repaired_row = make_fact_row("A", location_cluster="")

    assert collect_sorted_rows(
        fact_writes.repair_missing_agents(warehouse)
    ) == as_tuples([repaired_row])
    assert collect_sorted_rows(fact_writes.repair_missing_agents(warehouse)) == []
    assert collect_sorted_rows(warehouse.read(FACT)) == as_tuples(
        [repaired_row, unmatched_row, make_fact_row("C", state=None)]
    )
    assert list_partition_files(root, FACT, JULY_2) == files_before
