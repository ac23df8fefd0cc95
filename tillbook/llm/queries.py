"""Run the corpus operators with their production parameters on the tables in a data directory."""

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.decontamination import flag_contaminated
from tillbook.llm.embedding_dedup import link_embeddings
from tillbook.llm.jaccard_join import jaccard_components
from tillbook.llm.language_id import fit_dictionaries, identify_languages
from tillbook.llm.license_scan import scan_licenses
from tillbook.llm.line_dedup import delete_repeated_lines
from tillbook.llm.mixing import build_mixing_plan
from tillbook.llm.page_archive import archive_pages, read_archived_pages
from tillbook.llm.substring_dedup import remove_repeated_strings
from tillbook.llm.token_counts import (
    max_prefix_length,
    prefix_token_counts,
    total_tokens,
)
from tillbook.operators.checkpoints import get_checkpoint_dir
from tillbook.sources.storage import Storage

TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
# Each domain's target share of the tokens in the mixture.
DOMAIN_TARGETS = {"clean": 0.94, "low_quality": 0.05, "toxic": 0.01}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table_name}.parquet")


def derive_domain_labels(labels: DataFrame) -> DataFrame:
    """Map each ``doc_id`` to a ``domain``: low quality, toxic or clean, in that priority, or null if undetermined."""
    domain = F.when(F.col("quality") == 0, "low_quality").when(
        F.col("toxic") == 1, "toxic"
    )
    return labels.select(
        "doc_id",
        domain.when(F.expr("quality = 1 AND toxic = 0"), "clean").alias("domain"),
    )


def is_held_out() -> Column:
    """Return a predicate for the third of the documents held out from language identification training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have a Jaccard similarity of at least 0.9."""
    return jaccard_components(
        read_corpus_table(spark, data_dir, "documents"), words=3, min_similarity=0.9
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that already occurred earlier in the corpus from each document."""
    return delete_repeated_lines(read_corpus_table(spark, data_dir, "documents"))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens and the characters that fit within the token limit.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    return prefix_token_counts(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_path
    ).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        total_tokens().alias("n_tokens"),
        (total_tokens() > TOKEN_LIMIT).alias("over_limit"),
        max_prefix_length(TOKEN_LIMIT).alias("chars_within_limit"),
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings into connected components, linking pairs with a cosine similarity of at least 0.9."""
    return link_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, allowing up to 10% of their characters to differ."""
    return flag_contaminated(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages in a new subdirectory of the shared checkpoint directory and summarize what is read back."""
    archive_dir = Storage(spark, get_checkpoint_dir(spark)).uri(
        f"warc-{uuid.uuid4().hex}"
    )
    archive_pages(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    size = F.length("payload").cast("long")
    digest = F.sha2("payload", 256)
    return read_archived_pages(
        spark, archive_dir, payload_bytes=size, payload_digest=digest
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes and summarize the result for each document."""
    return remove_repeated_strings(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def domain_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates that give each labelled domain its target share of the tokens."""
    labels = derive_domain_labels(read_corpus_table(spark, data_dir, "labels"))
    return build_mixing_plan(
        read_corpus_table(spark, data_dir, "documents"), labels, DOMAIN_TARGETS
    ).drop("variant")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using dictionaries fitted on the training split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, fit_dictionaries(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), *predictions.columns[1:]
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the license statements in each document."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))
