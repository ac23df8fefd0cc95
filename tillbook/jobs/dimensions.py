"""Loading, publishing and versioning the four dimensions."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.calendars import get_date_bounds
from tillbook.operators.checkpoints import checkpoint_df
from tillbook.operators.together import map_concurrently
from tillbook.plans.history import (
    CUSTOMER_TRACKED_COLUMNS,
    apply_snapshot,
    build_scd2_history,
)
from tillbook.plans.quality import key_statistics
from tillbook.schemas import (
    AGENT_SNAPSHOTS,
    AGENTS,
    CUSTOMER_SNAPSHOTS,
    CUSTOMERS,
    DIMENSIONS,
    Table,
)
from tillbook.sources.csv_files import read_csv, write_csv
from tillbook.sources.sandbox import Sandbox
from tillbook.sources.storage import Storage
from tillbook.sources.tables import move_keys_first, read_table
from tillbook.sources.warehouse import Warehouse

# Join keys for enriching payments. They should be unique, but uniqueness is only enforced for primary keys.
LOOKUP_KEYS = {AGENTS: "terminal_id", CUSTOMERS: "customer_phone"}
PRIMARY_KEYS = {table: next(iter(table.columns)) for table in DIMENSIONS}

CUSTOMER_HISTORY = Table(
    "customer_history",
    "Every version of every customer. The open versions form the partition without a valid_to.",
    {
        "customer_id": "bigint",
        "customer_phone": "string",
        "kyc_status": "string",
        "account_type": "string",
        "valid_from": "date",
        "valid_to": "date",
    },
    partition_by=("valid_to",),
)


def load_dimensions(warehouse: Warehouse, folder: str) -> DataFrame:
    """Overwrite the dimension tables from ``<folder>/<table>.csv`` and return the key check results.

    All four files are parsed and their primary keys validated before any table is written.
    """
    spark = warehouse.spark
    source = Storage(warehouse.spark, folder)

    def read_and_validate(table: Table) -> DataFrame:
        df = checkpoint_df(
            read_csv(spark, source.uri(f"{table.name}.csv"), table.columns)
        )
        stats = key_statistics(df, table.name, PRIMARY_KEYS[table]).first()
        if not stats.passed:
            raise ValueError(
                f"{table.name}.{stats.key_column} has {stats.null_keys} null and {stats.repeated_keys} repeated keys."
            )
        return df

    validated_dfs = dict(
        zip(
            DIMENSIONS,
            map_concurrently(spark, read_and_validate, DIMENSIONS),
            strict=True,
        )
    )
    map_concurrently(
        spark, lambda table: warehouse.replace(table, validated_dfs[table]), DIMENSIONS
    )
    table_keys = [*PRIMARY_KEYS.items(), *LOOKUP_KEYS.items()]
    stats_dfs = [
        key_statistics(warehouse.read(table), table.name, key)
        for table, key in table_keys
    ]
    return reduce(DataFrame.unionByName, stats_dfs)


def require_dimensions(warehouse: Warehouse) -> None:
    """Fail if a dimension is empty, since a load would then reject every row or write it without its agent."""
    if empty_tables := [
        table.name for table in DIMENSIONS if warehouse.read(table).isEmpty()
    ]:
        raise ValueError(f"Load the dimensions first: {', '.join(empty_tables)}.")


def publish_dimensions(
    warehouse: Warehouse, day: date, root: str, prefix: str = ""
) -> dict[str, Table]:
    """Export each dimension as a current CSV and one dated ``day``; return tables by path relative to ``prefix``."""
    target = Storage(warehouse.spark, root, prefix)
    exports = {f"dimensions/{table.name}.csv": table for table in DIMENSIONS}
    exports |= {
        f"dimensions/archive/{table.name}_{day:%Y%m%d}.csv": table
        for table in DIMENSIONS
    }
    map_concurrently(
        warehouse.spark,
        lambda path: write_csv(warehouse.read(exports[path]), target.uri(path)),
        exports,
    )
    return exports


def take_snapshots(warehouse: Warehouse, day: date) -> None:
    """Store the current agents and customers as full snapshots dated ``day``, for as-of lookups and history."""
    for dimension, snapshot_table in (
        (AGENTS, AGENT_SNAPSHOTS),
        (CUSTOMERS, CUSTOMER_SNAPSHOTS),
    ):
        warehouse.replace(
            snapshot_table,
            warehouse.read(dimension).withColumn("snapshot_date", F.lit(day)),
            [day],
        )


def merge_customer_snapshot(
    warehouse: Warehouse, snapshot_df: DataFrame, day: date
) -> None:
    """Merge the full customer snapshot for ``day`` into the SCD2 history, reading only the versions open before it.

    Any previous merge for the same date is reverted first, so a corrected snapshot can be applied.
    """
    affected_partitions = [day, None]
    recent_df = warehouse.read(CUSTOMER_HISTORY, affected_partitions)
    merged_dates = [
        *warehouse.dates(CUSTOMER_HISTORY),
        get_date_bounds(recent_df, "valid_from")[1],
    ]
    if any(merged_date and merged_date > day for merged_date in merged_dates):
        raise ValueError(f"The history already holds a copy later than {day}.")
    current_df = recent_df.filter(F.col("valid_from") < day)
    warehouse.rewrite(
        CUSTOMER_HISTORY,
        apply_snapshot(
            current_df, snapshot_df, day, "customer_id", CUSTOMER_TRACKED_COLUMNS
        ),
        affected_partitions,
    )


def dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dimension tables from CSV files and return the key check results."""
    warehouse = Sandbox(spark, data_dir)
    folder = warehouse.files.uri("delivered")

    def write_source_csv(table: Table) -> None:
        write_csv(read_table(spark, data_dir, table), f"{folder}/{table.name}.csv")

    map_concurrently(spark, write_source_csv, DIMENSIONS)
    return load_dimensions(warehouse, folder)


def dimension_publish(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2026, 8, 1),
    prefix: str = "lake/prod",
) -> DataFrame:
    """Publish the current and dated dimension CSV files, then read back and return all their records."""
    warehouse = Sandbox(spark, data_dir, borrowed=DIMENSIONS)
    root = warehouse.files.uri("export")
    exports = publish_dimensions(warehouse, day, root, prefix)
    published_dfs = [
        read_csv(
            spark, f"{root}/{prefix}/{path}", dict.fromkeys(table.columns, "string")
        ).select(
            F.lit(f"{prefix}/{path}").alias("object_path"),
            F.col(PRIMARY_KEYS[table]).cast("bigint").alias("record_id"),
            F.array_join(F.array(*table.columns), "|", "").alias("cells"),
        )
        for path, table in exports.items()
    ]
    return reduce(DataFrame.unionByName, published_dfs)


def customer_history_merge(
    spark: SparkSession, data_dir: str, day: date = date(2026, 8, 1)
) -> DataFrame:
    """Build the SCD2 history from earlier snapshots, merge in the current customers as of ``day``, and return it."""
    warehouse = Sandbox(spark, data_dir)
    prior_snapshots_df = read_table(spark, data_dir, CUSTOMER_SNAPSHOTS).filter(
        F.col("snapshot_date") < day
    )
    warehouse.replace(
        CUSTOMER_HISTORY,
        build_scd2_history(prior_snapshots_df, "customer_id", CUSTOMER_TRACKED_COLUMNS),
    )
    merge_customer_snapshot(warehouse, read_table(spark, data_dir, CUSTOMERS), day)
    action = (
        F.when(F.col("valid_from") == day, "OPENED")
        .when(F.col("valid_to") == day, "CLOSED")
        .otherwise("KEPT")
    )
    history_df = move_keys_first(
        warehouse.read(CUSTOMER_HISTORY), "customer_id", "valid_from", "valid_to"
    )
    return history_df.withColumn("merge_action", action)
