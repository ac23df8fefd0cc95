"""Bootstrap a warehouse from tables exported by another system."""

from collections.abc import Sequence

from tillbook.jobs.retention import record_offloaded, with_archive_month
from tillbook.operators.together import map_concurrently
from tillbook.schemas import ARCHIVE, CORE_TABLES, Table
from tillbook.sources.storage import Storage
from tillbook.sources.tables import read_table
from tillbook.sources.warehouse import Warehouse


def import_tables(
    warehouse: Warehouse, data_dir: str, tables: Sequence[Table] = CORE_TABLES
) -> list[Table]:
    """Copy the core tables that a data folder has, in the warehouse's layout, and return them.

    The dates that the folder holds are replaced, and so is the whole of a table without date partitions.
    """
    source = Storage(warehouse.spark, data_dir)

    def copy_table(table: Table) -> None:
        df = read_table(warehouse.spark, data_dir, table)
        warehouse.copy(table, with_archive_month(df) if table is ARCHIVE else df)

    available_tables = [table for table in tables if source.exists(table.folder)]
    map_concurrently(warehouse.spark, copy_table, available_tables)
    if ARCHIVE in available_tables:
        record_offloaded(warehouse)
    return available_tables
