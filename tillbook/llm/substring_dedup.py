"""Exact substring deduplication using a distributed sparse suffix array.

Sorting all suffixes would shuffle each byte hundreds of times. Instead, each window selects a content-defined
anchor, and only the suffixes at anchors are sorted, each with a few bytes of left context. An anchor with a unique
fingerprint cannot be in a duplicate window, so it is pruned too. Neither step causes false negatives.

Spark samples range boundaries and partitions the suffixes by their leading bytes. Positions break ties, so a
passage with millions of copies spreads over many buckets. Each bucket runs a multikey quicksort and compares
adjacent suffixes. Windows that match its first or last suffix are compared across buckets by a 128-bit digest.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tillbook.llm.documents import (
    DOC_KEY_COLUMNS,
    Materializer,
    sparse_left_join,
    key_columns,
    scratch_tables,
    split_by_bloom_filter,
)
from tillbook.llm.suffix_buckets import find_anchors, compare_windows
from tillbook.llm.tasks import (
    OUTPUT_ROWS,
    Batches,
    arrow_schema,
    to_record_batch,
    map_batches,
    map_chunks,
    tuples_of,
)
from tillbook.operators.checkpoints import checkpoint_df

MIN_BYTES = 200
BUCKET_SUFFIXES = 50_000
SUFFIX_SCHEMA = "suffix binary, lead binary, doc_id long, variant int, start int, end int, repeated boolean"
SPAN_SCHEMA = "doc_id long, variant int, start int, end int, digest binary"
RESULT_SCHEMA = (
    "doc_id long, n_bytes long, spans array<struct<start: int, end: int>>, kept binary"
)


def remove_repeated_strings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_suffixes: int = BUCKET_SUFFIXES
) -> DataFrame:
    """Remove duplicate substrings, returning ``doc_id``, ``n_bytes``, removed ``spans`` and ``kept`` bytes per row.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` bytes that also occurs at another
    position, in any row, even if the two overlap. All occurrences are removed, including the first. Spans are maximal
    and end-exclusive. ``kept`` may contain partial characters, which ``make_valid_utf8`` can repair. Null text is
    treated as empty. Duplicate rows count as separate occurrences. Rows with a null id are excluded from matching
    and left intact.
    """
    if min_bytes < 1:
        raise ValueError("Repeated strings must have at least one byte.")
    texts = docs.select(
        *key_columns(),
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("data"),
    )
    with scratch_tables(docs.sparkSession) as materialize:
        shared_anchors = materialize(
            _find_shared_anchors(texts, min_bytes, materialize)
        )
        candidate_docs = split_by_bloom_filter(texts, shared_anchors, "doc_id")[0].join(
            shared_anchors, DOC_KEY_COLUMNS
        )
        suffixes = map_chunks(
            candidate_docs, partial(_extract_suffixes, min_bytes), SUFFIX_SCHEMA
        )
        n_buckets = math.ceil(
            (shared_anchors.agg(F.sum(F.size("anchors"))).first()[0] or 1)
            / bucket_suffixes
        )
        bucketed = suffixes.repartitionByRange(n_buckets, "suffix", "doc_id", "start")
        matches = materialize(
            map_batches(
                bucketed,
                partial(_search_bucket, min_bytes, arrow_schema(SPAN_SCHEMA)),
                SPAN_SCHEMA,
            )
        )
        # Each bucket emits a window at most once, so the rows per digest are bounded by the number of buckets.
        boundary_spans = matches.dropna().withColumn(
            "buckets", F.count("*").over(Window.partitionBy("digest"))
        )
        duplicates = matches.filter(F.col("digest").isNull()).union(
            boundary_spans.filter("buckets > 1").drop("buckets")
        )
        spans = checkpoint_df(_merged(duplicates))
    return map_chunks(
        sparse_left_join(texts, spans, DOC_KEY_COLUMNS), _remove_spans, RESULT_SCHEMA
    )


def _find_shared_anchors(
    texts: DataFrame, length: int, materialize: Materializer
) -> DataFrame:
    """For each document, return the indices of the anchors whose fingerprints occur more than once in the corpus."""

    def hash_anchors(rows: list[tuple]) -> list[tuple]:
        return [(*key, find_anchors(data, length)[3]) for *key, data in rows]

    hashed = map_chunks(
        texts.dropna(subset="doc_id"),
        hash_anchors,
        "doc_id long, variant int, found array<long>",
    )
    anchors = materialize(hashed).select(
        *DOC_KEY_COLUMNS, F.posexplode("found").alias("anchor", "fingerprint")
    )
    duplicates = materialize(
        anchors.groupBy("fingerprint").count().filter("count > 1").drop("count")
    )
    shared = split_by_bloom_filter(anchors, duplicates, "fingerprint")[0].join(
        duplicates, "fingerprint", "semi"
    )
    return shared.groupBy(*DOC_KEY_COLUMNS).agg(
        F.collect_set("anchor").alias("anchors")
    )


def _extract_suffixes(length: int, rows: list[tuple]) -> Iterator[tuple]:
    """Yield the suffixes at shared anchors. Duplicates within ``rows`` carry only their span, to reduce the shuffle."""
    first_seen, duplicates = {}, set()
    for *key, data, anchor_indices in rows:
        spans = []
        for anchor, start, end in zip(
            *find_anchors(data, length)[:3, sorted(anchor_indices)].tolist(),
            strict=True,
        ):
            context = data[anchor:end], data[start:anchor]
            if context in first_seen:
                duplicates.add(context)
                spans.append(
                    (spans.pop()[0] if spans and start <= spans[-1][1] else start, end)
                )
            else:
                first_seen[context] = (*key, start, end)
        yield from ((None, None, *key, *span, True) for span in spans)
    yield from (
        (*context, *location, context in duplicates)
        for context, location in first_seen.items()
    )


def _search_bucket(length: int, layout: pa.Schema, batches: Batches) -> Batches:
    for spans in batched(
        _find_repeated_spans(length, chain.from_iterable(map(tuples_of, batches))),
        OUTPUT_ROWS,
    ):
        yield to_record_batch(zip(*spans, strict=True), layout)


def _find_repeated_spans(length: int, rows: Iterable[tuple]) -> Iterator[tuple]:
    """Yield confirmed duplicate spans with a null digest, and windows at the bucket boundaries with their digest."""
    locations, duplicates = defaultdict(list), set()
    for suffix, left_context, *location, is_duplicate in rows:
        if suffix is None:
            yield *location, None
        else:
            locations[suffix, left_context].append(location)
            if is_duplicate:
                duplicates.add((suffix, left_context))
    if not locations:
        return
    contexts = list(locations)
    min_offsets = np.full(len(contexts), length)
    max_offsets = np.full(len(contexts), -1)
    for anchor_offset, matches, boundary_indices in compare_windows(
        *map(list, zip(*contexts, strict=True)), length
    ):
        min_offsets[matches], max_offsets[matches] = (
            np.minimum(min_offsets[matches], anchor_offset),
            anchor_offset,
        )
        for suffix, left_context in map(
            contexts.__getitem__, boundary_indices.tolist()
        ):
            *key, start, _ = locations[suffix, left_context][0]
            window_offset = len(left_context) - anchor_offset
            window = left_context[window_offset:] + suffix[: length - anchor_offset]
            yield *key, start + window_offset, start + window_offset + length, xxh3_128_digest(
                window
            )
    for context, min_offset, max_offset in zip(
        contexts, min_offsets.tolist(), max_offsets.tolist(), strict=True
    ):
        if len(locations[context]) > 1 or context in duplicates:
            yield from ((*location, None) for location in locations[context])
        elif max_offset >= 0:
            *key, start, _ = locations[context][0]
            anchor = start + len(context[1])
            yield *key, anchor - max_offset, anchor - min_offset + length, None


def _merged(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and collect them into one sorted array per document."""
    doc_window = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens", F.col("start") > F.coalesce(prev_max_end, F.lit(-1))
    )
    runs = flagged.withColumn("run", F.count_if("opens").over(doc_window)).groupBy(
        *DOC_KEY_COLUMNS, "run"
    )
    merged_spans = runs.agg(
        F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("span")
    )
    return merged_spans.groupBy(*DOC_KEY_COLUMNS).agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )


def _remove_spans(rows: list[tuple]) -> Iterator[tuple]:
    for doc_id, _, data, spans in rows:
        spans = [(span["start"], span["end"]) for span in spans or []]
        gaps = pairwise([(0, 0), *spans, (len(data), len(data))])
        yield doc_id, len(data), spans, b"".join(
            data[end:start] for (_, end), (start, _) in gaps
        )
