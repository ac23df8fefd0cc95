"""Tests for data consistency across consecutive jobs on the same warehouse. The uploads are synthetic."""

from datetime import date
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import SimulatedCrash, make_landing_row, write_landing_file
from tests.comparing import collect_sorted_rows
from tillbook.jobs.fact_writes import insert_recovered_payments, recover_late_rows
from tillbook.jobs.retention import expire_dates
from tillbook.schemas import FACT, LANDING, REJECTS, STAGING
from tillbook.streaming import ingest
from tillbook.streaming.ingest import ingest_arrivals

NORTH, SOUTH, WEST = (
    f"{gateway}/lnd_20260701.csv" for gateway in ("north", "south", "far west+")
)


def amounts(warehouse) -> dict[str, int]:
    fact_rows = collect_sorted_rows(
        warehouse.read(FACT), "transaction_id", "transaction_amount"
    )
    assert len(fact_rows) == len(dict(fact_rows))
    return dict(fact_rows)


def test_restart_after_partially_written_batch_creates_no_duplicates(
    warehouse, reopen, root
):
    write_landing_file(root, NORTH, make_landing_row("T1"))
    ingest_arrivals(warehouse)
    write_landing_file(root, SOUTH, make_landing_row("T2"))
    with patch.object(
        ingest, "book_additions", side_effect=SimulatedCrash
    ), pytest.raises(StreamingQueryException):
        ingest_arrivals(warehouse)
    reopened_warehouse = reopen()
    ingest_arrivals(reopened_warehouse)
    assert amounts(reopened_warehouse) == {"T1": 1000, "T2": 1000}
    assert [
        reopened_warehouse.read(table).count() for table in (LANDING, STAGING, REJECTS)
    ] == [2, 2, 0]
