"""Tests for loading, publishing and versioning dimensions. The invalid files are synthetic."""

from pathlib import Path

import pytest

from tests.building import (
    JULY_1,
    JULY_2,
    JULY_3,
    create_df,
    list_visible_paths,
    stopping_at,
)
from tests.comparing import in_order, collect_sorted_rows
from tests.odd_tables import odd_tables
from tillbook.jobs.dimensions import (
    CUSTOMER_HISTORY,
    load_dimensions,
    merge_customer_snapshot,
    publish_dimensions,
    take_snapshots,
)
from tillbook.schemas import AGENT_SNAPSHOTS, AGENTS, CUSTOMERS, DIMENSIONS
from tillbook.sources.sandbox import Sandbox

CUSTOMER_HEADER = ",".join(CUSTOMERS.columns)


def write_dimension_files(output_dir: Path, customers_csv: str) -> str:
    """Write the given customers CSV and a header-only CSV for every other dimension."""
    for table in DIMENSIONS:
        (output_dir / f"{table.name}.csv").write_text(
            customers_csv if table is CUSTOMERS else ",".join(table.columns)
        )
    return str(output_dir)


def test_edge_case_strings_round_trip_through_publish_and_repeated_load(
    spark, odd_data, warehouse, tmp_path
):
    publish_dimensions(
        Sandbox(spark, odd_data, borrowed=DIMENSIONS), JULY_1, str(tmp_path)
    )
    for _ in range(2):
        load_dimensions(warehouse, str(tmp_path / "dimensions"))
    for table in DIMENSIONS:
        expected = [
            [None if value == "" else value for value in row.values()]
            for row in odd_tables()[table]
        ]
        assert collect_sorted_rows(warehouse.read(table)) == in_order(expected)


@pytest.mark.parametrize(
    ("customers", "complaint"),
    [
        (f"{CUSTOMER_HEADER}\n1,0555,,,\n1,0666,,,", "1 repeated"),
        (f"{CUSTOMER_HEADER}\n,0555,,,", "1 null"),
        (
            "customer_id,kyc_status,customer_phone,account_type,registration_date\n1,,0555,,",
            "does not conform",
        ),
        (f"{CUSTOMER_HEADER},extra\n1,0555,,,,", "Number of column"),
        (f"{CUSTOMER_HEADER}\n1,0555,,,yesterday", "Malformed"),
    ],
)
def test_invalid_file_fails_load_before_any_table_changes(
    warehouse, tmp_path, customers, complaint
):
    with pytest.raises(Exception, match=complaint):
        load_dimensions(warehouse, write_dimension_files(tmp_path, customers))
    assert [warehouse.read(table).count() for table in (AGENTS, CUSTOMERS)] == [2, 2]


def test_duplicate_phone_is_reported_without_failing_load(warehouse, tmp_path):
    checks_df = load_dimensions(
        warehouse,
        write_dimension_files(
            tmp_path, f"{CUSTOMER_HEADER}\n1,0555,,,\n2,0555,,,\n3,555,,,"
        ),
    )
    assert collect_sorted_rows(checks_df.filter("NOT passed")) == [
        ("dim_customers", "customer_phone", 3, 0, 2, 1, False)
    ]


def test_publish_preserves_archives_from_other_dates(spark, warehouse, tmp_path):
    publish_dimensions(warehouse, JULY_1, str(tmp_path), "lake/prod")
    warehouse.replace(AGENTS, create_df(spark, AGENTS, [{"agent_id": 9}]))
    for _ in range(2):
        publish_dimensions(warehouse, JULY_2, str(tmp_path), "lake/prod")
    output_dir = tmp_path / "lake/prod/dimensions"
    published_paths = list_visible_paths(output_dir, "**/dim_agents*")
    row_counts = {
        path: spark.read.csv(str(output_dir / path), header=True).count()
        for path in published_paths
    }
    assert row_counts == {
        "dim_agents.csv": 1,
        "archive/dim_agents_20260701.csv": 2,
        "archive/dim_agents_20260702.csv": 1,
    }


def test_take_snapshots_is_idempotent(warehouse):
    for day in (JULY_1, JULY_2, JULY_2):
        take_snapshots(warehouse, day)
    assert warehouse.row_counts(AGENT_SNAPSHOTS, [JULY_1, JULY_2]) == {
        JULY_1: 2,
        JULY_2: 2,
    }


def test_scd2_history_handles_reruns_corrections_and_crashes(spark, warehouse):
    def merge_snapshot(snapshot_date, statuses: dict[int, str]) -> None:
        snapshot_rows = [
            {"customer_id": customer_id, "kyc_status": status}
            for customer_id, status in statuses.items()
        ]
        merge_customer_snapshot(
            warehouse, create_df(spark, CUSTOMERS, snapshot_rows), snapshot_date
        )

    merge_snapshot(JULY_1, {1: "PENDING", 2: "PENDING", 3: "PENDING"})
    merge_snapshot(JULY_2, {1: "WRONG"})
    with stopping_at(warehouse, "_replace_with_nothing"):
        merge_snapshot(JULY_2, {1: "APPROVED", 2: "PENDING"})
    for _ in range(2):
        merge_snapshot(JULY_3, {1: "APPROVED", 2: "PENDING", 3: "PENDING"})

    assert collect_sorted_rows(
        warehouse.read(CUSTOMER_HISTORY),
        "customer_id",
        "valid_from",
        "valid_to",
        "kyc_status",
    ) == [
        (1, JULY_1, JULY_2, "PENDING"),
        (1, JULY_2, None, "APPROVED"),
        (2, JULY_1, None, "PENDING"),
        (3, JULY_1, JULY_2, "PENDING"),
        (3, JULY_3, None, "PENDING"),
    ]
    with pytest.raises(ValueError, match="later than"):
        merge_snapshot(JULY_2, {})
