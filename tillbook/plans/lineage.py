"""Data lineage graph: source-to-target edges between files and tables, with their tasks and row counts."""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.clock import transaction_month
from tillbook.functions.naming import daily_name
from tillbook.operators.checkpoints import checkpoint_df
from tillbook.operators.lookups import skew_safe_join
from tillbook.plans.enrichment import Dimensions
from tillbook.plans.landing import build_staging_rows
from tillbook.plans.runs import ARCHIVING_TASK, LOADING_TASK
from tillbook.plans.validation import INVALID, apply_validation_rules
from tillbook.plans.views import VIEWS, sources_of
from tillbook.schemas import ARCHIVE, DIMENSIONS, FACT, REJECTS, Table


class Node(NamedTuple):
    kind: str
    name: Column | str


FACT_NODE = Node("fact", FACT.name)
ARCHIVE_NODE = Node("archive", ARCHIVE.name)


def build_lineage_edges(
    landing: DataFrame,
    fact: DataFrame,
    archive: DataFrame,
    events: DataFrame,
    dimensions: Dimensions,
) -> DataFrame:
    """Return one row per lineage edge, with the latest audit event for the edge's task.

    ``row_count`` is the number of source rows destined for the target, computed from the data. ``last_status``
    shows whether they were actually loaded, and is null if the task never ran for the edge's date.
    """
    edges = [
        *_build_load_edges(landing, dimensions.types),
        *_build_storage_edges(fact, archive),
        *_build_dimension_edges(dimensions),
    ]
    return _with_latest_events(reduce(DataFrame.unionByName, edges), events)


def _build_load_edges(landing: DataFrame, txn_types: DataFrame) -> Iterator[DataFrame]:
    """Yield edges per batch date: files to landing, landing to staging, and staging to the fact and reject tables."""
    batch_date = F.col("batch_date")
    landing_node = Node("landing", daily_name("lnd_", batch_date))
    staging_node = Node("staging", daily_name("stg_", batch_date))
    is_valid = F.col("outcome").isNull()
    batch_counts = checkpoint_df(
        apply_validation_rules(build_staging_rows(landing), txn_types)
        .groupBy(batch_date)
        .agg(
            F.count("*").alias("staged"),
            F.count_if(is_valid | (F.col("outcome") == INVALID)).alias("judged"),
            F.count_distinct(F.when(is_valid, F.col("txid"))).alias("clean"),
        )
    )
    file_counts = landing.groupBy(batch_date, "source_file").count()
    yield _build_edge(
        file_counts,
        Node("file", F.col("source_file")),
        landing_node,
        "load_landing",
        day=batch_date,
    )
    yield _build_edge(
        batch_counts, landing_node, staging_node, "build_staging", "staged", batch_date
    )
    yield _build_edge(
        batch_counts, staging_node, FACT_NODE, LOADING_TASK, "clean", batch_date
    )
    yield _build_edge(
        batch_counts,
        staging_node,
        Node("reject", REJECTS.name),
        LOADING_TASK,
        "judged - clean",
        batch_date,
    )


def _build_storage_edges(fact: DataFrame, archive: DataFrame) -> Iterator[DataFrame]:
    """Yield edges from the fact table to each archive month, and from both tables to the views."""
    monthly_counts = archive.groupBy(transaction_month()).count()
    yield _build_edge(
        monthly_counts,
        FACT_NODE,
        ARCHIVE_NODE,
        ARCHIVING_TASK,
        day=F.col("transaction_month"),
    )
    yield _build_view_edges(fact, FACT, FACT_NODE)
    yield _build_view_edges(archive, ARCHIVE, ARCHIVE_NODE)


def _build_dimension_edges(dimensions: Dimensions) -> Iterator[DataFrame]:
    for table, dimension in zip(DIMENSIONS, dimensions, strict=True):
        node = Node("dimension", table.name)
        yield _build_edge(dimension.groupBy().count(), node, FACT_NODE, LOADING_TASK)
        yield _build_view_edges(dimension, table, node)


def _build_view_edges(df: DataFrame, table: Table, node: Node) -> DataFrame:
    """Build an edge to each view whose definition reads the table."""
    dependent_views = F.lit(
        [view for view in VIEWS if table in sources_of(view).values()]
    ).cast("array<string>")
    row_counts = df.groupBy().count().withColumn("view", F.explode(dependent_views))
    return _build_edge(row_counts, node, Node("view", F.col("view")), "refresh_views")


def _build_edge(
    counts: DataFrame,
    source: Node,
    target: Node,
    task_id: str,
    count_expr: str = "count",
    day: Column | None = None,
) -> DataFrame:
    return counts.select(
        F.lit(source.kind).alias("source_kind"),
        F.lit(source.name).alias("source"),
        F.lit(target.kind).alias("target_kind"),
        F.lit(target.name).alias("target"),
        F.lit(task_id).alias("task_id"),
        F.lit(day).cast("date").alias("logical_date"),
        F.expr(count_expr).alias("row_count"),
    )


def _with_latest_events(edges: DataFrame, events: DataFrame) -> DataFrame:
    """Add the latest audit event by task and date. Undated and archive edges use the task's latest event overall."""
    keys = ["task_id", "logical_date"]
    last_event = F.max(F.struct("created_at", "execution_status", "run_id"))
    latest_events = events.groupingSets([keys, keys[:1]], *keys).agg(
        last_event["run_id"].alias("last_run_id"),
        last_event["execution_status"].alias("last_status"),
        last_event["created_at"].alias("last_event_at"),
    )
    run_date = F.when(F.col("task_id") != ARCHIVING_TASK, F.col("logical_date"))
    by_run_date = latest_events.withColumnRenamed("logical_date", "run_date")
    return skew_safe_join(
        edges.withColumn("run_date", run_date), by_run_date, ["task_id", "run_date"]
    ).drop("run_date")
