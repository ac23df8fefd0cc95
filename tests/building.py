"""Helpers for building small test tables and files. All names, phone numbers and payments are synthetic."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime, time
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tillbook.schemas import (
    AGENTS,
    CELLS,
    CUSTOMERS,
    GEOGRAPHY,
    HEADERS,
    LANDING_LINES,
    TRANSACTION_TYPES,
    Table,
)

JULY_1, JULY_2, JULY_3 = (date(2026, 7, day) for day in (1, 2, 3))

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(5,4)": pa.decimal128(5, 4),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(18,4)": pa.decimal128(18, 4),
}


def records(table: Table, *rows: tuple) -> list[dict]:
    return [dict(zip(table.columns, row, strict=True)) for row in rows]


SMALL_DIMENSIONS = {
    AGENTS: records(
        AGENTS,
        (1, "Ana", "Corner Shop", "TERM-6001", "Gold", date(2025, 1, 1), 10),
        (2, "Ben", "Kiosk", "TERM-6002", "Bronze", date(2025, 6, 1), 20),
    ),
    GEOGRAPHY: records(
        GEOGRAPHY,
        (10, "Cluster_HARBOU", "Harbour", "Coast", "South"),
        (20, "Cluster_RIDGE", "Ridge", "Hills", "North"),
    ),
    CUSTOMERS: records(
        CUSTOMERS,
        (1, "0555", "APPROVED", "SAVINGS", date(2025, 1, 1)),
        (2, "0666", "PENDING", "CURRENT", None),
    ),
    TRANSACTION_TYPES: records(
        TRANSACTION_TYPES,
        (101, "Deposit", "IN", True),
        (102, "Withdrawal", "OUT", True),
        (106, "Balance", None, False),
    ),
}


def make_landing_row(
    txid: str | None = "T1", day: date = JULY_1, at: str = "10:00:00", **overrides
) -> dict:
    """Build a landing row for a valid withdrawal, then apply ``overrides``, which may make it invalid."""
    values = [
        txid,
        f"{day} {at}",
        "TERM-6001",
        "0555.0",
        102,
        "1000.0",
        "10.0",
        "SUCCESS",
    ]
    return (
        dict(
            zip(CELLS, values, strict=True),
            source_file=f"lnd_{day:%Y%m%d}_1.csv",
            batch_date=day,
        )
        | overrides
    )


def make_fact_row(
    transaction_id: str | None = "T1", day: date = JULY_1, **overrides
) -> dict:
    """Build the fact row expected from enriching ``make_landing_row`` with ``SMALL_DIMENSIONS``."""
    return {
        "transaction_id": transaction_id,
        "transaction_timestamp": datetime.combine(day, time(10)),
        "agent_name": "Ana",
        "terminal_id": "TERM-6001",
        "location_cluster": "Cluster_HARBOU",
        "state": "Coast",
        "customer_phone": "0555",
        "kyc_status": "APPROVED",
        "transaction_name": "Withdrawal",
        "direction": "OUT",
        "transaction_amount": Decimal(1000),
        "fee_charged": Decimal(10),
        "agent_commission": Decimal(7),
        "transaction_date": day,
    } | overrides


def make_audit_event(
    task_id: str,
    status: str,
    at: datetime,
    day: date = JULY_1,
    run_id: str = "run",
    **overrides,
) -> dict:
    return (
        dict(
            run_id=run_id,
            logical_date=day,
            task_id=task_id,
            execution_status=status,
            created_at=at,
        )
        | overrides
    )


def as_tuples(rows: Iterable[dict]) -> list[tuple]:
    return [tuple(row.values()) for row in rows]


def create_df(spark: SparkSession, table: Table, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(_arrow_table(table, rows), table.ddl)


def write_tables(data_dir: Path, tables: dict[Table, list[dict]]) -> str:
    """Write each table to ``data_dir`` as three Parquet files, so that Spark reads it in multiple tasks."""
    for table, rows in tables.items():
        (data_dir / table.folder).mkdir(parents=True)
        for part in range(3):
            pq.write_table(
                _arrow_table(table, rows[part::3]),
                data_dir / table.folder / f"part-{part}.parquet",
            )
    return str(data_dir)


def write_landing_file(
    root: Path, name: str, *lines: dict | str, header: str = HEADERS[0]
) -> None:
    """Write a gateway file to the landing directory. Each line is either a landing row or raw text."""
    path = root / "landing" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(f"{text}\n" for text in [header, *map(line_of, lines)]),
        encoding="utf-8",
    )


def make_landing_lines(
    name: str, *lines: dict | str | None, hour: int = 1, gateway: str = "north"
) -> list[dict]:
    """Build the ``LANDING_LINES`` rows for one uploaded file."""
    numbered_lines = enumerate(map(line_of, lines), 1)
    return records(
        LANDING_LINES,
        *[
            (gateway, name, datetime(2026, 7, 2, hour), *line)
            for line in numbered_lines
        ],
    )


def line_of(line: dict | str | None) -> str | None:
    return (
        ",".join(str(line[column] or "") for column in CELLS)
        if isinstance(line, dict)
        else line
    )


def list_visible_paths(directory: Path, pattern: str = "*") -> list[str]:
    """List the non-hidden paths matching ``pattern``, relative to ``directory``."""
    return sorted(
        str(path.relative_to(directory))
        for path in directory.glob(pattern)
        if path.name[0] not in "._"
    )


def list_partition_files(root: Path, table: Table, day: date) -> list[str]:
    """List a partition's data files. File names change on every write."""
    files = list_visible_paths(root / table.folder / f"{table.date_column}={day}")
    assert files, f"{table.name} has no files for {day}"
    return files


class SimulatedCrash(Exception):
    """Raised to simulate a crash."""


@contextmanager
def stopping_at(owner: object, name: str) -> Iterator[None]:
    """Patch ``owner.name`` to raise ``SimulatedCrash`` and assert that the block raises it."""
    with patch.object(owner, name, side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        yield


def _arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        pa.schema({name: ARROW_TYPES[dtype] for name, dtype in table.columns.items()}),
    )
