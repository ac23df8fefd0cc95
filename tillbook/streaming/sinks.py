"""Writing micro-batches to the warehouse so that a batch that runs twice counts once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillbook.schemas import Table
from tillbook.sources.warehouse import Dates, Warehouse


def build_foreach_batch_writer(
    warehouse: Warehouse,
    table: Table,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a ``foreachBatch`` writer that updates a table. ``write_batch`` must be idempotent.

    The checkpoint is stored in the warehouse so that it stays with its table.
    """
    checkpoint_path = warehouse.files.uri(f"streams/{table.name}")
    return stream_df.writeStream.option(
        "checkpointLocation", checkpoint_path
    ).foreachBatch(write_batch)


def define_ledger_table(
    name: str, description: str, columns: dict[str, str], date_column: str
) -> Table:
    """Define a ledger table, which stores each micro-batch's output partitioned by date and batch id."""
    return Table(
        name,
        description,
        columns | {date_column: "date", "batch_id": "bigint"},
        (date_column, "batch_id"),
    )


def enter(
    warehouse: Warehouse,
    table: Table,
    rows: DataFrame,
    batch_id: int,
    regroup: bool = True,
) -> Dates:
    """Write a micro-batch to a ledger table, overwriting any earlier attempt, and return its partition dates."""
    warehouse.replace(
        table, rows.withColumn("batch_id", F.lit(batch_id)), regroup=regroup
    )
    return warehouse.dates(table, batch_id=batch_id)


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume from the checkpoint, process all available input, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
