"""Helpers for running Python in Spark tasks over size-limited Arrow batches."""

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import batched
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 4 * 1024 * 1024
OUTPUT_ROWS = 10_000
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def prepare_workers(spark: SparkSession) -> None:
    """Set a small default Arrow batch size and, in local mode, add the library to the workers' ``PYTHONPATH``.

    On a cluster, distribute the library with ``--py-files``.
    """
    spark.conf.set(
        BATCH_BYTES_SETTING,
        spark.conf.get(BATCH_BYTES_SETTING, str(CHUNK_BYTES * 7 // 8)),
    )
    environment = spark.sparkContext.environment
    project_root = str(Path(__file__).parents[2])
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if spark.sparkContext.master.startswith("local") and project_root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join(
            filter(None, [*paths, project_root])
        )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` to batches of at most ``CHUNK_BYTES``; an oversized row gets its own batch."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(lambda batches: func(split_batches(batches)), schema)


def map_chunks(
    df: DataFrame, func: Callable[[list[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Like ``map_batches``, but ``func`` takes a list of row tuples and returns any number of row tuples."""
    output_schema = arrow_schema(schema)

    def process_batches(batches: Batches) -> Batches:
        for batch in batches:
            for output_rows in batched(func(tuples_of(batch)), OUTPUT_ROWS):
                yield to_record_batch(zip(*output_rows, strict=True), output_schema)

    return map_batches(df, process_batches, schema)


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def tuples_of(batch: pa.RecordBatch) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in batch.columns], strict=True))


def to_record_batch(columns: Iterable, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def split_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
    for batch in batches:
        if batch.nbytes > CHUNK_BYTES and len(batch) > 1:
            yield from split_batches(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]]
            )
        elif len(batch):
            yield batch
