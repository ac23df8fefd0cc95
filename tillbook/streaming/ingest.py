"""Streaming ingestion of landing files as they arrive, instead of once a day.

The stream writes the same tables as the daily load, so the two may be mixed. It loads the available files
without waiting for a delivery to be complete.
"""

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillbook.jobs.audit import AuditedRun, RowCounts, Step
from tillbook.jobs.booking import book_additions
from tillbook.jobs.daily_load import (
    DAILY_LANDING,
    DAILY_STAGING,
    load_admitted,
    pass_gate,
)
from tillbook.jobs.gate import Gate
from tillbook.jobs.governance import check_added_facts, check_added_staging
from tillbook.jobs.landing_files import has_line_breaks, restore_files
from tillbook.jobs.serving import refresh_views
from tillbook.operators.calendars import get_distinct_dates, count_rows_by_date
from tillbook.operators.checkpoints import cached, checkpoint_df
from tillbook.operators.lookups import broadcast_if_small
from tillbook.plans.landing import build_staging_rows
from tillbook.plans.runs import LAST_TASK, LOADING_TASK
from tillbook.plans.uploads import FILE, landing_rows, refused_lines
from tillbook.schemas import DIMENSIONS, FACT, LANDING, QUARANTINE, STAGING, Table
from tillbook.sources.landing_files import (
    ARCHIVAL_FOLDER,
    LANDING_FOLDER,
    LandingFile,
    inspect_files,
    list_files,
    stream_lines,
)
from tillbook.sources.sandbox import Sandbox
from tillbook.sources.tables import read_table
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.sinks import run_available_now, build_foreach_batch_writer


def build_fact_stream(
    warehouse: Warehouse, multi_line: bool = False, bytes_per_batch: int | None = None
) -> DataStreamWriter:
    """Build a stream writer that loads each micro-batch of new files into the fact table.

    New rows are compared only with existing rows that share their ids, so the work scales with the batch size.
    A date is fully reloaded if its staging rows have expired, or if a file was already seen in an interrupted
    batch or an earlier upload. Either way, the result does not depend on file order.
    """

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        pending_files = list_files(warehouse.files, LANDING_FOLDER)
        with cached(batch_df) as lines:
            modified_times = dict(
                lines.groupBy("source_file").agg(F.max("written")).collect()
            )
            files = [
                file
                for name, file in pending_files.items()
                if modified_times.get(name) == file.entry.modified_at
            ]
            if undated_files := [file for file in files if not file.day]:
                _quarantine_lines(warehouse, inspect_files(lines, undated_files))
            files = [file for file in files if file.day]
            full_load_dates = _get_full_load_dates(
                warehouse, files, bytes_per_batch is not None
            )
            if full_load_dates:
                load_admitted(
                    warehouse, full_load_dates, partial=True, multi_line=multi_line
                )
            if incremental_files := [
                file for file in files if file.day not in full_load_dates
            ]:
                _append_files(warehouse, incremental_files, lines, multi_line)

    return build_foreach_batch_writer(
        warehouse,
        FACT,
        stream_lines(warehouse.files, multi_line, bytes_per_batch),
        write_batch,
    )


def ingest_arrivals(
    warehouse: Warehouse, multi_line: bool = False, bytes_per_batch: int | None = None
) -> None:
    """Load the files currently in the landing folder and move them to the archival folder.

    The file source reads each name only once and ignores files a week older than the newest, so the dates of
    such files are fully reloaded afterwards. A rejected file stays in place unless it replaces an archived one.
    """
    run_available_now(build_fact_stream(warehouse, multi_line, bytes_per_batch))
    remaining = [
        file
        for file in list_files(warehouse.files, LANDING_FOLDER).values()
        if file.day
    ]
    archived = list_files(warehouse.files, ARCHIVAL_FOLDER, _get_file_dates(remaining))
    if dates := _get_file_dates(
        [
            file
            for file in remaining
            if file.name in archived or file.is_readable or not file.header
        ]
    ):
        load_admitted(warehouse, dates, partial=True, multi_line=multi_line)


def _get_full_load_dates(
    warehouse: Warehouse, files: Sequence[LandingFile], is_size_limited: bool
) -> list[date]:
    """Return the dates that need a full reload. A size-limited batch may hold only some parts of a multi-part file."""
    dates = _get_file_dates(files)
    landing_dates = set(warehouse.dates(LANDING))
    archived = list_files(warehouse.files, ARCHIVAL_FOLDER, dates)
    unstaged_dates = landing_dates.union(_get_file_dates(archived.values())).difference(
        warehouse.dates(STAGING)
    )
    seen_names = set(archived)
    if landing_dates.intersection(dates):
        seen_names.update(
            row[0]
            for row in warehouse.read(LANDING, dates)
            .select("source_file")
            .distinct()
            .collect()
        )
    return _get_file_dates(
        file
        for file in files
        if file.day in unstaged_dates
        or file.name in seen_names
        or (is_size_limited and file.entry.is_folder)
    )


def _append_files(
    warehouse: Warehouse,
    files: Sequence[LandingFile],
    lines: DataFrame,
    multi_line: bool,
) -> None:
    """Run the daily load steps incrementally for new files. Appends are not idempotent, so retries are disabled."""
    gate = Gate(warehouse.files, _get_file_dates(files), partial=True)
    run = pass_gate(AuditedRun(warehouse, _get_file_dates(files), retries=0), gate)
    inspected_df = checkpoint_df(inspect_files(lines, files, multi_line))
    new_df = checkpoint_df(build_staging_rows(landing_rows(inspected_df)))
    join_keys = ["batch_date", "txid"]
    new_keys_df = broadcast_if_small(new_df.select(*join_keys).distinct())
    existing_df = checkpoint_df(
        warehouse.read(STAGING, run.dates).join(new_keys_df, join_keys, "left_semi")
    )
    fact_changes = []

    def append_rows(table: Table, df: DataFrame) -> RowCounts:
        warehouse.add_dates(table, run.dates)
        warehouse.append(table, df, regroup=False)
        return count_rows_by_date(df, "batch_date")

    def load_landing() -> RowCounts:
        _quarantine_lines(warehouse, inspected_df)
        return append_rows(LANDING, landing_rows(inspected_df))

    def load_facts() -> RowCounts:
        fact_changes.extend(book_additions(warehouse, new_df, existing_df))
        return count_rows_by_date(fact_changes[0], "transaction_date")

    run.step("load_landing", DAILY_LANDING, load_landing)
    staging_counts = run.step(
        "build_staging", DAILY_STAGING, lambda: append_rows(STAGING, new_df)
    )
    check_staging = partial(
        check_added_staging, warehouse, new_df, existing_df, run.dates
    )
    steps = Step("check_staging", DAILY_STAGING, check_staging, staging_counts), Step(
        LOADING_TASK, FACT.name, load_facts
    )
    fact_counts = run.side_by_side(*steps)[-1]
    run.step(
        "check_fact",
        FACT.name,
        lambda: check_added_facts(warehouse, *fact_changes, run.dates),
        fact_counts,
    )
    run.step(
        "refresh_views", "serving_views", lambda: refresh_views(warehouse), fact_counts
    )
    run.step(
        LAST_TASK,
        None,
        lambda: gate.archive(files),
        Counter(file.day for file in files),
    )


def _quarantine_lines(warehouse: Warehouse, inspected_df: DataFrame) -> None:
    """Upsert rejected lines into the quarantine table by file, replacing those from any earlier attempt."""
    rejected_df = checkpoint_df(refused_lines(inspected_df))
    if dates := get_distinct_dates(rejected_df, "batch_date"):
        warehouse.upsert(
            QUARANTINE,
            rejected_df,
            broadcast_if_small(rejected_df.select(*FILE).distinct()),
            dates,
        )


def _get_file_dates(files: Iterable[LandingFile]) -> list[date]:
    return sorted({file.day for file in files})


def stream_file_ingest(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Replay the landing files newest first, restarting between deliveries, and return the fact table."""
    warehouse = Sandbox(spark, data_dir, borrowed=DIMENSIONS)
    storage = warehouse.files
    landing = read_table(spark, data_dir, LANDING)
    restore_files(storage, landing, "outbox")
    names = sorted(list_files(storage, "outbox"), reverse=True)
    multi_line = has_line_breaks(landing)
    for delivery in batched(names, math.ceil(len(names) / deliveries) or 1):
        storage.for_each(
            lambda name: storage.move(f"outbox/{name}", f"{LANDING_FOLDER}/{name}"),
            delivery,
        )
        ingest_arrivals(warehouse, multi_line)
    return warehouse.read(FACT)
