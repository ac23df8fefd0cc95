"""Replay a stored table through a streaming job to simulate the job's output."""

import math
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillbook.operators.calendars import date_literal, count_rows_by_date
from tillbook.schemas import CELLS
from tillbook.sources.tables import parquet_options
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.sinks import run_available_now

# A stream holds the state for a whole micro-batch at once, so large tables are split into many deliveries.
ROWS_PER_CORE = 1_000_000
ROWS_PER_FILE = 250_000

StreamingJob = Callable[[Warehouse, DataFrame], DataStreamWriter]


def replay(
    warehouse: Warehouse,
    job: StreamingJob,
    df: DataFrame,
    delivery_col: Column,
    unused: Sequence[str] = (),
) -> None:
    """Stream ``df`` in ``delivery_col`` order, restarting the job for each delivery.

    The ``unused`` columns are not written to the delivery files, so the job reads them as null.
    """
    storage = warehouse.files
    with storage.work_folder() as temp_dir:
        options = parquet_options(df.columns) | {"maxRecordsPerFile": ROWS_PER_FILE}
        staged_df = df.withColumn("delivery", delivery_col).drop(*unused)
        staged_df.write.options(**options).partitionBy("delivery").parquet(
            storage.uri(f"{temp_dir}/held")
        )
        storage.make_folder(f"{temp_dir}/inbox")
        reader = warehouse.spark.readStream.schema(df.schema).option(
            "recursiveFileLookup", True
        )
        writer = job(warehouse, reader.parquet(storage.uri(f"{temp_dir}/inbox")))
        for delivery_id in sorted(
            int(path.rpartition("=")[2])
            for path in storage.glob(f"{temp_dir}/held/delivery=*")
        ):
            storage.move(
                f"{temp_dir}/held/delivery={delivery_id}",
                f"{temp_dir}/inbox/{delivery_id}",
            )
            run_available_now(writer)


def replay_landing(
    warehouse: Warehouse,
    job: StreamingJob,
    landing_df: DataFrame,
    columns: Sequence[str] = CELLS,
) -> None:
    """Replay the landing ``columns`` that a job reads, in batch date order.

    Deliveries are roughly equal in size, so a date may span several. Rows within a date are not ordered by time.
    """
    counts_by_date = count_rows_by_date(landing_df, "batch_date")
    if row_count := sum(counts_by_date.values()):
        delivery_col = F.floor(
            _estimate_row_position(counts_by_date, F.xxhash64(*columns))
            / row_count
            * _choose_delivery_count(warehouse.spark, row_count)
        )
        replay(
            warehouse,
            job,
            landing_df,
            delivery_col,
            unused=[name for name in CELLS if name not in columns],
        )


def replay_unordered(warehouse: Warehouse, job: StreamingJob, df: DataFrame) -> None:
    """Replay rows out of event-time order by assigning them to deliveries by hash."""
    replay(
        warehouse,
        job,
        df,
        F.pmod(
            F.xxhash64(*df.columns), _choose_delivery_count(warehouse.spark, df.count())
        ),
    )


def _estimate_row_position(counts_by_date: dict[date, int], row_hash: Column) -> Column:
    """Estimate each row's position in batch date order, using its hash as the offset within the date."""
    map_entries, offset = [], 0
    for day, row_count in sorted(counts_by_date.items()):
        map_entries.append(
            f"{date_literal(day)}, named_struct('start', {offset}L, 'size', {row_count}L)"
        )
        offset += row_count
    row_range = F.expr(f"map({', '.join(map_entries)})[batch_date]")
    return row_range["start"] + F.pmod(row_hash, row_range["size"])


def _choose_delivery_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of deliveries: at least two, so that even a small replay exercises a restart."""
    return max(
        2,
        math.ceil(row_count / (ROWS_PER_CORE * spark.sparkContext.defaultParallelism)),
    )
