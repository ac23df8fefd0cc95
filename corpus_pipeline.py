"""Five-stage pipeline that turns raw documents into a training mixture.

Each stage takes a Spark session, the output of the previous stage, and the data directory containing the other
tables. It returns documents with the same columns. See the operators' docstrings for edge-case handling.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.decontamination import drop_contaminated
from tillbook.llm.jaccard_join import drop_near_duplicates
from tillbook.llm.language_id import drop_unidentified, fit_dictionaries
from tillbook.llm.line_dedup import drop_repeated_lines
from tillbook.llm.mixing import apply_mixing, build_mixing_plan
from tillbook.llm.queries import DOMAIN_TARGETS, read_corpus_table, derive_domain_labels
from tillbook.operators.checkpoints import get_checkpoint_dir


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or whose compression-based language prediction is ambiguous."""
    return drop_unidentified(docs, fit_dictionaries(docs))


def delete_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line runs (keeping the first occurrence), drop emptied documents, and recompute ``n_chars``."""
    return drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (Jaccard similarity >= 0.8 on five-word shingles), keeping the lowest ID per cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents so that each domain reaches its target token share."""
    labels = derive_domain_labels(read_corpus_table(spark, sf_dir, "labels"))
    return apply_mixing(docs, build_mixing_plan(docs, labels, DOMAIN_TARGETS))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", delete_copied_lines),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("domain_mixing", mix_to_targets),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training mixture.

    Each stage's output is written as Parquet under the stage name and read back as input to the next.
    ``output_dir`` must not already contain stage outputs. It defaults to a new subdirectory of the shared
    checkpoint directory.
    """
    output_dir = output_dir or f"{get_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
