"""Iterative message passing over a graph without reshuffling the edges on each iteration."""

from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.crowding import find_skewed_keys

EDGES_PER_PARTITION = 2_000_000
# Number of salt buckets for the edges of a skewed source node.
NUM_SALTS = 1024


class Outlinks:
    """Context manager that caches directed edges, partitioned and sorted for joins on the source node.

    The cache keeps its lineage, so partitions can be recomputed after executor loss.
    """

    def __init__(self, edges: DataFrame, source: str, target: str):
        num_partitions = max(
            edges.sparkSession.sparkContext.defaultParallelism,
            edges.count() // EDGES_PER_PARTITION,
        )
        self._keys = [source]
        self._crowds = find_skewed_keys(edges, [source])
        if self._crowds:
            self._keys = [source, "_salt"]
            edges = self._salted(edges, F.pmod(F.hash(target), NUM_SALTS))
        by_source = edges.select(*self._keys, target).repartition(
            num_partitions, *self._keys
        )
        self._links = by_source.sortWithinPartitions(*self._keys)

    def __enter__(self) -> Self:
        self._links.persist().count()
        return self

    def __exit__(self, *_exc_info) -> None:
        self._links.unpersist()

    def send(self, messages: DataFrame) -> DataFrame:
        """Expand one row per source node into one row per edge, with the target and the source's value columns."""
        if self._crowds:
            messages = self._salted(
                messages, F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)))
            )
        return self._links.join(messages.hint("merge"), self._keys).drop(*self._keys)

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        non_skewed = self._crowds.others(df).withColumn("_salt", F.lit(0))
        return non_skewed.union(self._crowds.members(df).withColumn("_salt", salt))
