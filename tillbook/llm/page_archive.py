"""Archive web pages as WARC files, deduplicating identical payloads."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.documents import sparse_left_join
from tillbook.llm.warc_source import read_warc, write_warc
from tillbook.operators.checkpoints import checkpoint_df
from tillbook.operators.lookups import skew_safe_join

MIN_REVISIT_BYTES = 100
# The WARC 1.1 profile for revisit records with an unchanged payload.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to new WARC files under ``path``.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Payloads of at least ``min_revisit_bytes``
    are deduplicated: the page with the smallest id is a ``response`` and the rest are ``revisit`` records that refer
    to it. Duplicate rows produce identical records. A page with a null id is always a response, and a page with a
    null URL has no target URI.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    payloads = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload")
    )
    payloads = payloads.withColumn("digest", F.sha2("payload", 256))
    digests = checkpoint_df(
        payloads.filter(F.length("payload") >= min_revisit_bytes).select(
            "page_id", "digest"
        )
    )
    originals = digests.groupBy("digest").agg(F.min("page_id").alias("original"))
    revisits = skew_safe_join(digests, originals, ["digest"]).filter(
        F.col("page_id") != F.col("original")
    )
    is_revisit = F.col("original").isNotNull()
    header = F.concat(
        F.lit(HTTP_HEADER_PREFIX), F.length("payload").cast("string"), F.lit("\r\n\r\n")
    ).cast("binary")
    records = sparse_left_join(
        payloads, checkpoint_df(revisits.distinct()), ["page_id", "digest"]
    ).select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("page_id").alias("record_id"),
        F.lit(
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        ).alias("date"),
        F.col("url").alias("target_uri"),
        F.when(is_revisit, _record_id("original")).alias("refers_to"),
        F.when(is_revisit, IDENTICAL_PAYLOAD_PROFILE).alias("profile"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        "page_id",
        F.when(is_revisit, header)
        .otherwise(F.concat(header, "payload"))
        .alias("block"),
    )
    write_warc(records, path)


def read_archived_pages(
    spark: SparkSession, path: str, **payload_cols: Column
) -> DataFrame:
    """Read each archived page's ``page_id``, ``url``, ``record_type`` and ``refers_to`` (the original's page id).

    ``payload_cols`` defines extra columns as expressions over ``payload``, and defaults to the payload itself.
    A revisit inherits these values from its response, or gets nulls if the response is missing. The expressions are
    evaluated before the join, so small results keep it cheap.
    """
    payload_cols = payload_cols or {"payload": F.col("payload")}
    columns = ["page_id", "target_uri", "record_type", "record_id"]
    responses = read_warc(
        spark, path, [*columns, "payload"], F.col("record_type") == "response"
    )
    responses = checkpoint_df(
        responses.select(
            *columns, *[expr.alias(name) for name, expr in payload_cols.items()]
        )
    )
    revisits = read_warc(
        spark, path, [*columns[:3], "refers_to"], F.col("record_type") == "revisit"
    )
    originals = responses.select(
        "record_id", F.col("page_id").alias("refers_to"), *payload_cols
    )
    resolved = skew_safe_join(
        revisits.toDF(*columns), originals.dropDuplicates(["record_id"]), ["record_id"]
    )
    all_pages = resolved.unionByName(responses, allowMissingColumns=True)
    return all_pages.select(
        "page_id",
        *payload_cols,
        "record_type",
        "refers_to",
        F.col("target_uri").alias("url"),
    )


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID, so revisits can derive their response's id and task retries write the same ids."""
    name_hash = F.md5(F.concat_ws(" ", F.col(page_id_col).cast("string"), "digest"))
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
