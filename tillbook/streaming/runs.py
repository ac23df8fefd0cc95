"""Streaming job that maintains the current status of each load run from audit events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillbook.operators.calendars import get_distinct_dates
from tillbook.operators.checkpoints import checkpoint_df
from tillbook.operators.lookups import broadcast_if_small
from tillbook.plans.runs import run_statuses, task_progress
from tillbook.schemas import EXECUTION_LOGS, Table, ddl
from tillbook.sources.sandbox import Sandbox
from tillbook.sources.tables import move_keys_first, read_table
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.replay import replay_unordered
from tillbook.streaming.sinks import build_foreach_batch_writer

TASK_STATE = {
    "task_id": "string",
    "execution_status": "string",
    "first_event_at": "timestamp_ntz",
    "created_at": "timestamp_ntz",
    "logical_date": "date",
}

RUN_STATUS = Table(
    "run_status",
    "The progress and status of every run, with the latest event of each of its tasks.",
    {
        "run_id": "string",
        "tasks_seen": "bigint",
        "tasks_succeeded": "bigint",
        "first_event_at": "timestamp_ntz",
        "last_event_at": "timestamp_ntz",
        "run_status": "string",
        "tasks": f"array<struct<{ddl(TASK_STATE)}>>",
        "logical_date": "date",
    },
    partition_by=("logical_date",),
)


def keep_run_status(warehouse: Warehouse, events: DataFrame) -> DataStreamWriter:
    """Upsert the status of the runs in each micro-batch. Events may arrive in any order, so there is no watermark.

    Each run's row holds its full state. Task state uses only min/max aggregates, so reprocessing is idempotent.
    """

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        tasks_agg = F.collect_list(F.struct(*TASK_STATE)).alias("tasks")
        updates_df = checkpoint_df(
            task_progress(batch_df).groupBy("run_id").agg(tasks_agg)
        )
        changed_ids_df = broadcast_if_small(updates_df.select("run_id"))
        dates = get_distinct_dates(
            warehouse.read(RUN_STATUS).join(changed_ids_df, "run_id", "left_semi"),
            "logical_date",
        )
        existing_df = (
            warehouse.read(RUN_STATUS, dates)
            .join(changed_ids_df, "run_id", "left_semi")
            .select(*updates_df.columns)
        )
        progress_df = task_progress(
            existing_df.union(updates_df)
            .repartition("run_id")
            .select("run_id", F.inline("tasks"))
        )
        status_df = checkpoint_df(run_statuses(progress_df, tasks_agg))
        warehouse.upsert(
            RUN_STATUS,
            status_df,
            changed_ids_df,
            sorted({*dates, *get_distinct_dates(status_df, "logical_date")}),
        )

    return build_foreach_batch_writer(warehouse, RUN_STATUS, events, write_batch)


def stream_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all audit events out of order and return the resulting run statuses."""
    warehouse = Sandbox(spark, data_dir)
    replay_unordered(
        warehouse, keep_run_status, read_table(spark, data_dir, EXECUTION_LOGS)
    )
    return move_keys_first(
        warehouse.read(RUN_STATUS).drop("tasks"), "run_id", "logical_date"
    )
