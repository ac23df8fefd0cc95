"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "variant row key data runs lines kept spans leaks copies rank count rate size component_id _word _bits a.b"
).split()


def create_corpus_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with three partitions, adding ``CONFLICTING_COLUMNS`` to expose name collisions."""
    names = [column.split()[0] for column in schema.split(", ")]
    columns = list(zip(*rows, strict=True))
    base_df = spark.createDataFrame(
        pa.table(list(map(list, columns)), names) if columns else [], schema
    )
    return base_df.repartition(3).select(
        "*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    )


def words(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi ne su ta ri vo"
) -> list[str]:
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int, **options) -> str:
    return " ".join(words(random.Random(seed), num_words, **options))


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def collect_by_id(df: DataFrame) -> dict:
    return {row[0]: row for row in df.collect()}
