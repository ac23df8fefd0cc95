"""Temporary warehouses for running jobs against a data directory without modifying its tables."""

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.calendars import get_distinct_dates
from tillbook.operators.checkpoints import get_checkpoint_dir
from tillbook.schemas import Table
from tillbook.sources.storage import Storage
from tillbook.sources.tables import read_table
from tillbook.sources.warehouse import Warehouse, build_table_ddl, quote_sql_string

_open_sandboxes: list["Sandbox"] = []


class Sandbox(Warehouse):
    """A temporary warehouse in the shared checkpoint directory.

    ``borrowed`` tables are read-only external tables, ``copied`` tables are initialized from the data directory,
    and all others start empty. The sandbox's own tables are managed tables, since this run creates all their files.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        borrowed: Sequence[Table] = (),
        copied: Sequence[Table] = (),
    ):
        name = f"tillbook_sandbox_{uuid.uuid4().hex}"
        super().__init__(
            spark, f"{get_checkpoint_dir(spark)}/{name}", name, retry_seconds=0
        )
        _open_sandboxes.append(self)
        self._data_dir = data_dir
        self._borrowed = set(borrowed)
        for table in copied:
            self.copy_in(table)

    def copy_in(self, table: Table) -> None:
        """Copy a table from the data directory into the sandbox."""
        self.copy(table, read_table(self.spark, self._data_dir, table))

    def dates(self, table: Table, batch_id: int | None = None) -> list[date | None]:
        if table in self._borrowed:
            return get_distinct_dates(self.read(table), table.date_column)
        return super().dates(table, batch_id)

    def _scan(self, table: Table) -> DataFrame:
        return (
            read_table(self.spark, self._data_dir, table)
            if table in self._borrowed
            else super()._scan(table)
        )

    def _writable(self, table: Table) -> str:
        if table in self._borrowed:
            raise PermissionError(
                f"{table.name} is borrowed from {self._data_dir} and cannot be written."
            )
        return super()._writable(table)

    def _register(self, table: Table) -> None:
        if table in self._borrowed:
            location = quote_sql_string(
                Storage(self.spark, self._data_dir).uri(table.folder)
            )
            self.spark.sql(
                f"CREATE TABLE {self._qualified(table)} ({table.ddl}) USING parquet LOCATION {location}"
            )
        else:
            self.spark.sql(build_table_ddl(table, self.database))


def discard_sandboxes() -> None:
    """Drop all sandboxes opened by this process. Consume any DataFrames that read from them first."""
    while _open_sandboxes:
        sandbox = _open_sandboxes.pop()
        sandbox.spark.sql(f"DROP DATABASE IF EXISTS {sandbox.database} CASCADE")
