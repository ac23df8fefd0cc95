"""The warehouse: a catalog database of Parquet tables, and the folder that holds them and the gateways' files.

``Warehouse`` is the interface for jobs that write, and assumes a single writer per table. Readers query the
tables and views by name, or use the warehouse root as their data folder.
"""

from collections.abc import Sequence
from datetime import date
from threading import Lock
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.dictionary import COLUMN_DEFINITIONS
from tillbook.functions.clock import time_token
from tillbook.operators.calendars import (
    date_literal,
    get_distinct_dates,
    date_partition_filter,
    count_rows_by_date,
)
from tillbook.operators.layout import needs_repartition
from tillbook.operators.lookups import skew_safe_join
from tillbook.schemas import Table
from tillbook.sources.storage import Storage
from tillbook.sources.tables import parquet_options

# Spark's partition value for rows with a null date.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
RETIRED_FOLDER = "retired"
RETRY_SECONDS = 300

Dates = Sequence[date | None]


class Warehouse:
    """Reads and writes catalog tables. Missing tables are created on first use as external tables under ``root``.

    Jobs wait ``retry_seconds`` before retrying a failed step, so that transient storage errors can clear.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str = "tillbook",
        retry_seconds: int = RETRY_SECONDS,
    ):
        if not database.isidentifier():
            raise ValueError(f"{database!r} is not a plain database name.")
        self.spark = spark
        self.database = database
        self.retry_seconds = retry_seconds
        self.files = Storage(spark, root)
        self._registered: set[str] = set()
        self._registering, self.logging = Lock(), Lock()
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {quote_sql_string(self.files.root)}"
        )
        database_location = Storage(
            spark, unquote(spark.catalog.getDatabase(database).locationUri)
        ).root
        if database_location != self.files.root:
            raise ValueError(
                f"The database {database} belongs to the warehouse at {database_location}."
            )

    def name(self, table: Table) -> str:
        """Return the qualified name, after creating the table if needed and completing any interrupted rewrite."""
        with self._registering:
            if table.name not in self._registered:
                self._register(table)
                self._registered.add(table.name)
        if self.files.exists(f"{_journal_path(table)}/_PENDING"):
            self._apply_journal(table)
        return self._qualified(table)

    def read(self, table: Table, dates: Dates | None = None) -> DataFrame:
        """Refresh and read the table, optionally pruned to the given date partitions."""
        df = self._scan(table)
        return (
            df
            if dates is None
            else df.filter(date_partition_filter(table.date_column, dates))
        )

    def dates(self, table: Table, batch_id: int | None = None) -> list[date | None]:
        """List the table's partition dates from the catalog, optionally for one micro-batch of a ledger table."""
        partitions = self._partitions(
            table, "" if batch_id is None else f"PARTITION (batch_id = {batch_id})"
        )
        return [
            _parse_partition_date(folder)
            for folder in sorted({folders[0] for folders in partitions})
        ]

    def row_counts(self, table: Table, dates: Sequence[date]) -> dict[date, int]:
        """Return the row count for each date, with 0 for dates that have no rows."""
        return dict.fromkeys(dates, 0) | count_rows_by_date(
            self.read(table, dates), table.date_column
        )

    def append(self, table: Table, df: DataFrame, regroup: bool = True) -> None:
        """Append rows. Use ``regroup=False`` to skip the shuffle if they come directly from single-date files."""
        self._writable(table)
        self._insert(table, df, overwrite=False, regroup=regroup)

    def replace(
        self, table: Table, df: DataFrame, dates: Dates = (), regroup: bool = True
    ) -> None:
        """Overwrite the partitions present in ``df``, or the whole table if it is unpartitioned.

        Partitions in ``dates`` that receive no rows are truncated. ``df`` must not depend on the target table,
        so that a retry can recover from a partial write; use ``rewrite`` if it does.
        """
        self._writable(table)
        dates_to_truncate = self._left_without_rows(table, df, dates)
        self._insert(table, df, overwrite=True, regroup=regroup)
        self._replace_with_nothing(table, dates_to_truncate)

    def copy(self, table: Table, source_df: DataFrame) -> None:
        """Like ``replace``, for rows read directly from another table with an unknown file layout."""
        self.replace(
            table, source_df, regroup=_needs_shuffle_before_write(table, source_df)
        )

    def rewrite(
        self, table: Table, df: DataFrame, dates: Dates = (), regroup: bool = True
    ) -> DataFrame:
        """Like ``replace``, for rows derived from the target table itself.

        An overwrite that fails during commit can leave a partition with neither its old nor its new files.
        The change therefore goes to a write-ahead journal, which the next table access replays after a failure.
        Returns the journalled rows, including any extra columns; they are valid until the table's next rewrite.
        """
        self._writable(table)
        journal = _journal_path(table)
        df.write.mode("overwrite").options(**parquet_options(df.columns)).parquet(
            self.files.uri(journal)
        )
        journal_df = self.spark.read.schema(df.schema).parquet(self.files.uri(journal))
        for day in self._left_without_rows(table, journal_df, dates):
            self.files.make_folder(
                f"{journal}/_EMPTIED/{_partition_folder(table, day)}"
            )
        self.files.make_folder(f"{journal}/_PENDING")
        self._apply_journal(table, regroup)
        return journal_df

    def upsert(
        self, table: Table, updates_df: DataFrame, keys_df: DataFrame, dates: Dates
    ) -> None:
        """Within ``dates``, delete the rows matching ``keys_df`` on all its columns and insert ``updates_df``.

        If ``keys_df`` has a broadcast hint, the other rows in those partitions are copied without a shuffle.
        """
        if set(dates).intersection(self.dates(table)):
            unchanged_df = skew_safe_join(
                self.read(table, dates), keys_df, keys_df.columns, "left_anti"
            )
            new_df = updates_df.select(*unchanged_df.columns).hint(
                "rebalance", table.date_column
            )
            self.rewrite(table, unchanged_df.union(new_df), dates, regroup=False)
        elif dates:
            self.rewrite(table, updates_df)

    def add_dates(self, table: Table, dates: Sequence[date]) -> None:
        """Register partitions before an append, so that committed files are visible even if the job then fails."""
        if dates:
            partitions = " ".join(_partition_spec(table, day) for day in dates)
            self.spark.sql(
                f"ALTER TABLE {self._writable(table)} ADD IF NOT EXISTS {partitions}"
            )

    def drop_dates(self, table: Table, dates: Dates) -> None:
        """Drop date partitions and their data.

        The catalog deletes the files of a managed table. An external table's files belong to the
        warehouse's owner, so they are moved to ``retired/``, where readers of the table will not pick them up.
        """
        name = self._writable(table)
        retired_dir = f"{RETIRED_FOLDER}/{time_token()}"
        for folder in (
            f"{table.folder}/{_partition_folder(table, day)}" for day in dates
        ):
            if self.files.exists(folder):
                self.files.move(folder, f"{retired_dir}/{folder}")
        to_drop = [
            (_parse_partition_date(day), *subpartitions)
            for day, *subpartitions in self._partitions(table)
            if _parse_partition_date(day) in dates
        ]
        if to_drop:
            self.spark.sql(
                f"ALTER TABLE {name} DROP {', '.join(_partition_spec(table, *values) for values in to_drop)}"
            )

    def create_view(self, view: str, query: str, **tables: Table) -> DataFrame:
        """Create or replace a view, filling the query's ``{placeholders}`` with the qualified names of ``tables``."""
        names = {placeholder: self.name(table) for placeholder, table in tables.items()}
        for name in names.values():
            self.spark.catalog.refreshTable(name)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.database}.{view} AS {query.format(**names)}"
        )
        return self.spark.table(f"{self.database}.{view}")

    def _qualified(self, table: Table) -> str:
        return f"{self.database}.{table.name}"

    def _partitions(self, table: Table, partition_clause: str = "") -> list[list[str]]:
        rows = self.spark.sql(
            f"SHOW PARTITIONS {self.name(table)} {partition_clause}"
        ).collect()
        return [row.partition.split("/") for row in rows]

    def _scan(self, table: Table) -> DataFrame:
        name = self.name(table)
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name)

    def _writable(self, table: Table) -> str:
        return self.name(table)

    def _register(self, table: Table) -> None:
        name = self._qualified(table)
        if not self.spark.catalog.tableExists(name):
            if table.partition_by and self.files.glob(f"{table.folder}/*.parquet"):
                raise ValueError(
                    f"{table.folder} is not partitioned by date; import it into a new warehouse."
                )
            self.files.make_folder(table.folder)
            location = quote_sql_string(self.files.uri(table.folder))
            self.spark.sql(
                f"{build_table_ddl(table, self.database)} LOCATION {location}"
            )
            if table.partition_by:
                self.spark.catalog.recoverPartitions(name)
        elif table.partition_by:
            definition = self.spark.sql(f"SHOW CREATE TABLE {name}").first()[0]
            if "'partitionoverwritemode' = 'dynamic'" not in definition.lower():
                raise ValueError(
                    f"{name} lacks partitionOverwriteMode=dynamic; loading a date would erase the rest."
                )

    def _insert(
        self, table: Table, df: DataFrame, overwrite: bool, regroup: bool
    ) -> None:
        """Insert rows. ``regroup`` shuffles them to compact small dates and split large ones across tasks.

        Clustered tables are range-partitioned, so files overlap only at their boundaries; a row hash salts hot keys.
        """
        df = df.select(*table.stored_order)
        if table.is_summary:
            df = df.repartition(
                self.spark.sparkContext.defaultParallelism,
                F.unix_date(table.date_column),
            )
        elif regroup and table.cluster_by:
            df = df.repartitionByRange(
                *table.partition_by, *table.cluster_by, F.hash(*table.columns)
            )
        elif regroup:
            df = df.hint("rebalance", *table.partition_by)
        if table.cluster_by:
            df = df.sortWithinPartitions(*table.partition_by, *table.cluster_by)
        df.write.insertInto(self._qualified(table), overwrite)

    def _apply_journal(self, table: Table, regroup: bool = True) -> None:
        journal = _journal_path(table)
        df = self.spark.read.schema(table.ddl).parquet(self.files.uri(journal))
        self._insert(
            table,
            df,
            overwrite=True,
            regroup=regroup and _needs_shuffle_before_write(table, df),
        )
        self._replace_with_nothing(
            table,
            [
                _parse_partition_date(folder)
                for folder in self.files.glob(f"{journal}/_EMPTIED/*")
            ],
        )
        self.files.move(f"{journal}/_PENDING", f"{journal}/_APPLIED")

    def _left_without_rows(self, table: Table, df: DataFrame, dates: Dates) -> Dates:
        existing_dates = set(dates).intersection(self.dates(table)) if dates else set()
        return (
            list(existing_dates.difference(get_distinct_dates(df, table.date_column)))
            if existing_dates
            else []
        )

    def _replace_with_nothing(self, table: Table, dates: Dates) -> None:
        nulls = ", ".join(["NULL"] * (len(table.columns) - 1))
        for day in dates:
            target = f"{self._qualified(table)} {_partition_spec(table, day)}"
            self.spark.sql(f"INSERT OVERWRITE {target} SELECT {nulls} WHERE false")


def build_table_ddl(table: Table, database: str) -> str:
    """Build the CREATE TABLE statement, with comments. It creates a managed table unless a LOCATION is appended."""
    columns = ",\n".join(
        f"  `{name}` {data_type}"
        + (
            f" COMMENT {quote_sql_string(COLUMN_DEFINITIONS[name].description)}"
            if name in COLUMN_DEFINITIONS
            else ""
        )
        for name, data_type in table.columns.items()
    )
    options = parquet_options(table.columns) | {"partitionOverwriteMode": "dynamic"}
    clauses = [
        f"CREATE TABLE {database}.{table.name} (\n{columns}\n) USING parquet",
        f"OPTIONS ({', '.join(f'{quote_sql_string(key)} = {quote_sql_string(value)}' for key, value in options.items())})",
        f"COMMENT {quote_sql_string(table.description)}",
    ]
    if table.partition_by:
        clauses.append(f"PARTITIONED BY ({', '.join(table.partition_by)})")
    return "\n".join(clauses)


def quote_sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _needs_shuffle_before_write(table: Table, source_df: DataFrame) -> bool:
    return bool(
        table.cluster_by
        or (table.partition_by and needs_repartition(source_df, table.date_column))
    )


def _journal_path(table: Table) -> str:
    return f"journal/{table.name}"


def _partition_spec(table: Table, day: date | None, *subpartitions: str) -> str:
    return f"PARTITION ({', '.join([f'{table.date_column} = {date_literal(day)}', *subpartitions])})"


def _partition_folder(table: Table, day: date | None) -> str:
    return f"{table.date_column}={day or NULL_PARTITION}"


def _parse_partition_date(folder: str) -> date | None:
    value = folder.rpartition("=")[2]
    return None if value == NULL_PARTITION else date.fromisoformat(value)
