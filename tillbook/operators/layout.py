"""Inexpensive checks of a stored table's size and whether its rows are clustered by date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Below this size, shuffling a table is faster than inspecting its layout.
SMALL_TABLE_BYTES = 32 * 1024 * 1024


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the Spark optimizer's size estimate, which for a stored table is its total file size."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def needs_repartition(df: DataFrame, date_column: str) -> bool:
    """Check whether a stored table should be repartitioned before a date-partitioned write.

    This is the case if each task reads many dates and would write many small files, or if so few tasks
    receive rows that most cores would be idle. Only the date column is read.
    """
    if estimate_size_bytes(df) < SMALL_TABLE_BYTES:
        return True
    task_dates = df.select(F.spark_partition_id().alias("task"), date_column).distinct()
    num_files, num_tasks, num_dates = task_dates.agg(
        F.count("*"), F.count_distinct("task"), F.count_distinct(date_column)
    ).first()
    return (
        num_files > 2 * (num_tasks + num_dates)
        or 2 * num_tasks <= df.sparkSession.sparkContext.defaultParallelism
    )
