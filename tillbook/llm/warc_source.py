"""The ``warc`` data source, which exposes web archives as a table with one row per record.

Paths must be files or directories that ``pyarrow.fs`` can open on every executor, such as ``hdfs://`` or ``s3://``.
"""

import io
import math
import operator
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as source
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.llm.tasks import (
    CHUNK_BYTES,
    OUTPUT_ROWS,
    to_record_batch,
    split_batches,
    prepare_workers,
)
from tillbook.llm.warc_format import (
    CorruptArchiveError,
    Headers,
    align_range,
    serialize_record,
    read_records,
    split_http,
)

# Maps column names to WARC headers. Page-ID is a custom header defined by this library.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
    "page_id": "Page-ID",
}
BLOCK_COLUMNS = {"http_status": "int", "payload": "binary"}
NUMERIC_COLUMNS = {"content_length": "long", "page_id": "long"}
OTHER_COLUMNS = {"headers": "map<string, string>", "file": "string"}
COLUMNS = (
    dict.fromkeys(HEADER_COLUMNS, "string")
    | NUMERIC_COLUMNS
    | OTHER_COLUMNS
    | BLOCK_COLUMNS
)

MIN_PARTITION_BYTES = 1 << 20
PARTITION_BYTES = 128 << 20
FILE_BYTES = 1 << 30

COMPARISONS = {
    source.EqualTo: operator.eq,
    source.GreaterThan: operator.gt,
    source.GreaterThanOrEqual: operator.ge,
    source.LessThan: operator.lt,
    source.LessThanOrEqual: operator.le,
    source.In: lambda value, choices: value in choices
    or (None if None in choices else False),
    source.StringStartsWith: str.startswith,
    source.StringEndsWith: str.endswith,
    source.StringContains: operator.contains,
}


def read_warc(
    spark: SparkSession,
    path: str,
    columns: list[str] | None = None,
    where: Column | str | None = None,
    **options,
) -> DataFrame:
    """Read ``.warc`` and ``.warc.gz`` files from ``path`` recursively; the result is empty if there are none.

    Predicates on header columns in ``where`` are pushed down and evaluated before a block is decompressed. Blocks
    are skipped unless ``columns`` includes ``payload`` or ``http_status``. The payload is the body for HTTP messages
    and the whole block for other records. Missing headers are null. A corrupt file raises an error unless
    ``ignoreCorruptFiles`` is set, in which case each task keeps the records it read before the corruption.

    ``partitionBytes`` limits the split size for files gzipped per record, regardless of which tool wrote them.
    Each task decompresses a few records to find its split boundaries. Other files are not splittable.
    """
    _register(spark)
    schema = ", ".join(f"{name} {COLUMNS[name]}" for name in columns or COLUMNS)
    reader = (
        spark.read.format("warc")
        .schema(schema)
        .option("minPartitions", spark.sparkContext.defaultParallelism)
    )
    records = reader.options(**options, pushDown=where is not None).load(path)
    if where is None:
        return records
    # All scans of a loaded Python source share the last pushed filters; observe() blocks pushdown of later filters.
    return records.where(where).observe(
        f"warc-{uuid.uuid4().hex}", F.count("*").alias("records")
    )


def write_warc(records: DataFrame, path: str, **options) -> None:
    """Append ``.warc.gz`` files to a directory, writing one record per row. Existing files are never modified.

    The input has a binary ``block`` (null is written as empty) and any header columns; null headers are omitted.
    Files are committed only after all tasks succeed. Supported options are ``fileBytes`` and ``compressionLevel``.
    """
    _register(records.sparkSession)
    records.write.format("warc").mode("append").options(**options).save(path)


class WarcSource(source.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{name} {data_type}" for name, data_type in COLUMNS.items())

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("Archives are only ever added to; use the mode append.")
        return WarcWriter(self.options)


@dataclass
class FileRanges(source.InputPartition):
    ranges: list[tuple[str, int, int]] = field(default_factory=list)


class WarcReader(source.DataSourceReader):
    def __init__(self, schema: StructType, options: dict[str, str]):
        self.layout = to_arrow_schema(schema)
        self.options = options
        self.tests = []

    def pushFilters(self, filters: list[source.Filter]) -> Iterator[source.Filter]:
        for condition in filters:
            if self.options.get("pushDown") == "true" and (
                predicate := _build_header_predicate(condition)
            ):
                self.tests.append(predicate)
            else:
                yield condition

    def partitions(self) -> list[FileRanges]:
        """Plan partitions without opening any files: split large files into byte ranges and combine small ones."""
        filesystem, root = _resolve_filesystem(self.options["path"])
        entries = [filesystem.get_file_info(root)]
        if not entries[0].is_file:
            entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        sizes = {
            info.path: info.size
            for info in entries
            if info.is_file and info.path.endswith((".warc", ".warc.gz"))
        }
        target_bytes = math.ceil(
            sum(sizes.values()) / int(self.options.get("minPartitions", 1))
        )
        max_bytes = min(
            int(self.options.get("partitionBytes", PARTITION_BYTES)),
            max(target_bytes, MIN_PARTITION_BYTES),
        )
        partitions = [FileRanges()]
        remaining_bytes = max_bytes
        for path, size in sorted(sizes.items()):
            split_offsets = (
                range(remaining_bytes or max_bytes, size, max_bytes)
                if path.endswith(".gz")
                else []
            )
            for start, end in pairwise([0, *split_offsets, size]):
                if not remaining_bytes:
                    partitions.append(FileRanges())
                    remaining_bytes = max_bytes
                partitions[-1].ranges.append((path, start, end))
                remaining_bytes = max(0, remaining_bytes - (end - start))
        return partitions

    def read(self, partition: FileRanges) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for path, start, end in partition.ranges:
            for headers, block in self._records(path, start, end):
                is_http = block and headers.get("content-type", "").lower().startswith(
                    "application/http"
                )
                status, payload = split_http(block) if is_http else (None, block)
                fields = {
                    "headers": headers,
                    "file": path,
                    "http_status": status,
                    "payload": payload,
                }
                rows.append(
                    [
                        fields[name] if name in fields else _value(headers, name)
                        for name in self.layout.names
                    ]
                )
                batch_bytes += len(block or b"")
                if batch_bytes >= CHUNK_BYTES or len(rows) >= OUTPUT_ROWS:
                    yield to_record_batch(zip(*rows, strict=True), self.layout)
                    rows, batch_bytes = [], 0
        if rows:
            yield to_record_batch(zip(*rows, strict=True), self.layout)

    def _records(
        self, path: str, start: int, end: int
    ) -> Iterator[tuple[Headers, bytes | None]]:
        needs_block = not BLOCK_COLUMNS.keys().isdisjoint(self.layout.names)
        with io.BufferedReader(
            _resolve_filesystem(self.options["path"])[0].open_input_file(path), 1 << 18
        ) as file:
            start, end = align_range(file, start, end)
            try:
                records = read_records(
                    file,
                    start,
                    end,
                    lambda headers: needs_block and self._passes(headers),
                )
                yield from (record for record in records if self._passes(record[0]))
            except CorruptArchiveError as error:
                if self.options.get("ignoreCorruptFiles") != "true":
                    raise CorruptArchiveError(f"{path}: {error}") from error

    def _passes(self, headers: Headers) -> bool:
        return all(predicate(headers) for predicate in self.tests)


@dataclass
class WrittenFiles(source.WriterCommitMessage):
    paths: list[str]


class WarcWriter(source.DataSourceArrowWriter):
    """Each task attempt writes its own temporary ``.open`` files; job commit renames those of successful attempts."""

    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.file_bytes = int(options.get("fileBytes", FILE_BYTES))
        self.level = int(options.get("compressionLevel", 3))

    def write(self, batches: Iterator[pa.RecordBatch]) -> WrittenFiles:
        filesystem, root = _resolve_filesystem(self.path)
        filesystem.create_dir(root)
        rows = (row for batch in split_batches(batches) for row in batch.to_pylist())
        records, paths = map(self._packed, rows), []
        while record := next(records, None):
            paths.append(f"{root}/part-{uuid.uuid4().hex}.warc.gz")
            bytes_written = 0
            with filesystem.open_output_stream(
                f"{paths[-1]}.open", buffer_size=1 << 20
            ) as file:
                while record:
                    bytes_written += file.write(record)
                    record = (
                        next(records, None) if bytes_written < self.file_bytes else None
                    )
        return WrittenFiles(paths)

    def commit(self, messages: list[WrittenFiles]) -> None:
        filesystem, root = _resolve_filesystem(self.path)
        filesystem.create_dir(root)
        for message in messages:
            for path in message.paths:
                filesystem.move(f"{path}.open", path)

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        filesystem, _ = _resolve_filesystem(self.path)
        for message in filter(None, messages):
            for path in message.paths:
                filesystem.delete_file(f"{path}.open")

    def _packed(self, row: dict) -> bytes:
        block = row.pop("block") or b""
        row.pop("content_length", None)
        headers = {
            header: row[name]
            for name, header in HEADER_COLUMNS.items()
            if row.get(name) is not None
        }
        return serialize_record(headers, block, self.level)


def _register(spark: SparkSession) -> None:
    prepare_workers(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith(("/", "file:")):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").strip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1).rstrip("/"))


def _value(headers: Headers, column: str) -> str | int | None:
    value = headers.get(HEADER_COLUMNS[column].lower())
    if value is None or column not in NUMERIC_COLUMNS:
        return value
    return int(value) if value.removeprefix("-").isdecimal() else None


def _build_header_predicate(
    condition: source.Filter,
) -> Callable[[Headers], bool | None] | None:
    """Convert a Spark filter to a header predicate, or return ``None`` if it cannot be pushed down.

    The predicate follows SQL three-valued logic, returning ``None`` for unknown.
    """
    if isinstance(condition, source.Not):
        child_predicate = _build_header_predicate(condition.child)
        return child_predicate and (
            lambda headers: (
                None if (result := child_predicate(headers)) is None else not result
            )
        )
    column = ".".join(condition.attribute)
    if column not in HEADER_COLUMNS:
        return None
    if isinstance(condition, source.IsNull | source.IsNotNull):
        return lambda headers: (_value(headers, column) is None) == isinstance(
            condition, source.IsNull
        )
    if compare := COMPARISONS.get(type(condition)):
        return lambda headers: (
            None
            if (value := _value(headers, column)) is None
            else compare(value, condition.value)
        )
    return None
