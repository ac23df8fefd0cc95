"""Document keys, and helpers for joining small results back to documents without shuffling the whole corpus."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.checkpoints import get_checkpoint_dir
from tillbook.sources.storage import Storage

# Ids may not be unique, so the document key also includes a hash of the text.
DOC_KEY_COLUMNS = ["doc_id", "variant"]
# Bloom filter size in bits. Stored as a table of 64-bit words, it has at most 2^20 rows.
SIEVE_BITS = 1 << 26

Materializer = Callable[[DataFrame], DataFrame]


def key_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.hash("text").alias("variant"),
    ]


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, ensuring the text is non-null and valid UTF-8."""
    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))


def wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the document key, and nest all input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(*key_columns(), F.struct("*").alias("row"))


def lot(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def sampling_threshold(sample_size: int, row_count: int) -> float:
    """Return a threshold that keeps several times ``sample_size`` rows, so sampling only sorts that subset."""
    return (4 * sample_size + 40) / max(row_count, 1)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames in shared storage. They are valid until the context exits."""
    storage = Storage(spark, get_checkpoint_dir(spark))
    with storage.work_folder() as temp_dir:

        def materialize(df: DataFrame) -> DataFrame:
            path = storage.uri(f"{temp_dir}/{uuid.uuid4().hex}")
            df.write.option("parquet.enable.dictionary", "false").parquet(
                path, compression="zstd"
            )
            return spark.read.schema(df.schema).parquet(path)

        yield materialize


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, column: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``keys_df`` on ``column`` and rows that cannot.

    The Bloom filter has a fixed size, so its false positive rate grows with the number of keys.
    Nulls never pass, since they match no key and would cause skew by all going to one task.
    """
    bit_index = f"pmod(xxhash64(`{column}`), {SIEVE_BITS})"
    word_index = F.expr(f"{bit_index} div 64")
    bit_mask = F.expr(f"shiftleft(1L, int({bit_index} % 64))")
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    joined_df = df.join(F.broadcast(bloom_df), word_index == F.col("_word"), "left")
    might_match = F.col(column).isNotNull() & (
        F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    )
    return joined_df.filter(might_match).drop("_word", "_bits"), joined_df.filter(
        ~might_match
    ).drop("_word", "_bits")


def sparse_left_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left-join a materialized table that matches only some rows. Rows a Bloom filter rejects skip the shuffle."""
    candidates_df, unmatched_df = split_by_bloom_filter(df, lookup_df, join_keys[0])
    return candidates_df.join(lookup_df, list(join_keys), "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )
