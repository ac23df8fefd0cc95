"""Deduplicate runs of lines using a suffix array over line ids. No Python code runs on the executors.

A unique line cannot be part of a repeated run, so only the segments between unique lines are indexed. Suffixes that
share their first 1, 2, ... ``min_lines`` lines form nested LCP intervals. The earliest suffix in an interval is the
first occurrence. The others start duplicates, and overlapping duplicates are merged into maximal runs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.documents import (
    DOC_KEY_COLUMNS,
    Materializer,
    sparse_left_join,
    key_columns,
    scratch_tables,
    wrap_rows,
)
from tillbook.llm.suffix_array import (
    compute_lcp_intervals,
    with_global_index,
    build_suffix_array,
)
from tillbook.operators.checkpoints import checkpoint_df

# Headers and footers repeat as single lines, so one line of any length counts as a run.
MIN_LINES = 1
# Runs with fewer than ``min_lines`` lines still qualify at this many characters, e.g. a duplicated paragraph.
MIN_CHARS = 200
WHITESPACE_CHARS = " \t\r\v\f"


def delete_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``n_lines``, ``n_deleted`` and deleted ``runs`` for each input row.

    A run of at least ``min_lines`` lines or ``min_chars`` characters is deleted if the same lines start in a document
    with a smaller id, or earlier in the same document. Runs are detected on the original input and never span
    documents. Lines are split on line feeds and trimmed, then measured and compared by a 96-bit hash. Blank lines
    neither count toward nor break a run, and are deleted only inside one. Each run is reported as its zero-based
    ``first`` and ``last`` line. By default, only the first occurrence of each line is kept.

    Null text stays null and has zero lines. Rows with the same id and text are treated as one document and get the
    same result. Different texts with the same id are ordered by hash. Rows with a null id are excluded from
    matching and keep their full text.
    """
    return _apply_line_deletions(docs, min_lines, min_chars).select(
        "doc_id",
        F.array_join("kept", "\n").alias("text"),
        F.zeroifnull(F.array_size("lines")).cast("long").alias("n_lines"),
        F.zeroifnull(F.array_size("lines") - F.array_size("kept"))
        .cast("long")
        .alias("n_deleted"),
        "runs",
    )


def drop_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Remove repeated lines from ``text``, preserving other columns, and drop rows that had only duplicate lines."""
    is_fully_duplicated = (F.size("runs") > 0) & F.forall(
        "kept", lambda line: _trim_line(line) == ""
    )
    remaining = _apply_line_deletions(docs, min_lines, min_chars).filter(
        ~is_fully_duplicated
    )
    return remaining.select(
        F.col("row").withField("text", F.array_join("kept", "\n")).alias("row")
    ).select("row.*")


def find_repeated_runs(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Return the key and sorted ``runs`` for each document that has runs to delete."""
    if min_lines < 1:
        raise ValueError("A run must have at least one line.")
    # A depth of at least 2 is needed to cover blank lines between two repeated lines.
    max_depth = max(min_lines, 2)
    with scratch_tables(docs.sparkSession) as materialize:
        indexed_lines = _find_repeated_segments(
            docs, min_lines, min_chars, max_depth, materialize
        )
        intervals = compute_lcp_intervals(
            build_suffix_array(
                indexed_lines.select("position", "start", "end", "symbol"), materialize
            ),
            max_depth,
        )
        first_occurrences = intervals.groupBy("depth", "interval").agg(
            F.min("position").alias("position")
        )
        candidate_runs = indexed_lines.select(
            *DOC_KEY_COLUMNS, "position", "first", F.inline("runs")
        ).dropna(subset="last")
        duplicate_runs = candidate_runs.join(
            first_occurrences, ["position", "depth"], "anti"
        )
        doc_window = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("first", "depth")
        prev_max_last = F.max("last").over(
            doc_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged_runs = duplicate_runs.withColumn(
            "opens", F.col("first") > prev_max_last + 1
        )
        grouped_runs = flagged_runs.withColumn(
            "run", F.count_if("opens").over(doc_window)
        ).groupBy(*DOC_KEY_COLUMNS, "run")
        merged_runs = grouped_runs.agg(
            F.struct(F.min("first").alias("first"), F.max("last").alias("last")).alias(
                "lines"
            )
        )
        return checkpoint_df(
            merged_runs.groupBy(*DOC_KEY_COLUMNS).agg(
                F.sort_array(F.collect_list("lines")).alias("runs")
            )
        )


def _find_repeated_segments(
    docs: DataFrame,
    min_lines: int,
    min_chars: int,
    max_depth: int,
    materialize: Materializer,
) -> DataFrame:
    """Return the lines to index in corpus order, each with its line number (``first``) and the ``runs`` it starts.

    A run has ``depth`` lines, up to ``max_depth``. Its ``last`` line is null if the run is too short to delete.
    """
    split_docs = docs.select(
        *key_columns(), F.split("text", "\n").alias("lines")
    ).dropna(subset="doc_id")
    trimmed_lines = F.transform(
        "lines",
        lambda line, index: F.struct(
            index.alias("number"), _trim_line(line).alias("text")
        ),
    )
    exploded = split_docs.select(
        *DOC_KEY_COLUMNS,
        F.posexplode(F.filter(trimmed_lines, lambda line: line["text"] != "")).alias(
            "place", "line"
        )
    )
    hashes = F.xxhash64("line.text").alias("hash"), F.hash("line.text").alias("check")
    capped_length = F.least(F.length("line.text"), F.lit(min_chars)).alias("chars")
    lines = materialize(
        exploded.select(
            *DOC_KEY_COLUMNS,
            "place",
            F.col("line.number").alias("first"),
            capped_length,
            *hashes
        )
    )

    repeated_hashes = (
        lines.groupBy("hash", "check")
        .count()
        .filter("count > 1")
        .orderBy("hash", "check")
    )
    symbols = repeated_hashes.select(
        "hash", "check", F.monotonically_increasing_id().alias("symbol")
    )
    occurrences = (
        lines.join(symbols, ["hash", "check"])
        .drop("hash", "check")
        .repartition(*DOC_KEY_COLUMNS)
        .distinct()
    )
    doc_window = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("place")

    def build_run_struct(depth: int) -> Column:
        meets_min_chars = (
            F.sum("chars").over(doc_window.rowsBetween(0, depth - 1)) >= min_chars
        )
        last_line = F.when(
            meets_min_chars | F.lit(depth >= min_lines),
            F.lead("first", depth - 1).over(doc_window),
        )
        return F.struct(F.lit(depth).alias("depth"), last_line.alias("last"))

    runs = F.array(*map(build_run_struct, range(1, max_depth + 1)))
    occurrences = occurrences.withColumns(
        {"stretch": F.col("place") - F.rank().over(doc_window), "runs": runs}
    )
    segment_window = Window.partitionBy(*DOC_KEY_COLUMNS, "stretch")
    offset = F.col("place") - F.min("place").over(segment_window)
    suffix_length = F.max("place").over(segment_window) + 1 - F.col("place")
    contains_run = (offset + suffix_length >= min_lines) | (
        F.sum("chars").over(segment_window) >= min_chars
    )
    occurrences = occurrences.withColumns(
        {"behind": offset, "ahead": suffix_length, "holds_run": contains_run}
    ).filter("holds_run")
    occurrences = occurrences.select(
        *DOC_KEY_COLUMNS, "first", "runs", "symbol", "behind", "ahead"
    )
    indexed_lines = with_global_index(
        occurrences, [*DOC_KEY_COLUMNS, "first"], "position", materialize
    )
    return indexed_lines.withColumns(
        {
            "start": F.col("position") - F.col("behind"),
            "end": F.col("position") + F.col("ahead"),
        }
    )


def _apply_line_deletions(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return the wrapped rows with their deleted ``runs``, original ``lines`` and remaining lines (``kept``)."""
    rows = sparse_left_join(
        wrap_rows(docs), find_repeated_runs(docs, min_lines, min_chars), DOC_KEY_COLUMNS
    )
    rows = rows.withColumns(
        {"runs": F.coalesce("runs", F.array()), "lines": F.split("row.text", "\n")}
    )
    starts = F.concat(
        F.array(F.lit(0)), F.transform("runs.last", lambda last: last + 1)
    )
    ends = F.concat("runs.first", F.array(F.size("lines")))
    remaining_lines = F.flatten(
        F.zip_with(
            starts, ends, lambda start, end: F.slice("lines", start + 1, end - start)
        )
    )
    return rows.withColumn(
        "kept", F.when(F.size("runs") > 0, remaining_lines).otherwise(F.col("lines"))
    )


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(WHITESPACE_CHARS))
