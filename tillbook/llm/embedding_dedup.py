"""Near-duplicate vectors by an exact range join in a metric space.

Cosine is a distance between unit vectors. Each vector lives in the cell of its nearest pivot. By the triangle
inequality, it can have a neighbour within distance r in another cell only if that cell's pivot is at most 2r
further away than its own. Of those cells it visits the ones whose border with its own lies within r.

Cells are laid end to end and cut into shards of equal size, so small cells share a shard and a full one is split.
Each shard compares its residents with each other and with its visitors, and reports counts and a spanning forest,
never all pairs.

The bounds prune well where vectors form clusters. Where they spread evenly over many dimensions they cannot, and
the join becomes a blocked comparison of everything, as any exact method must.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.documents import sampling_threshold, lot, scratch_tables
from tillbook.llm.tasks import (
    Batches,
    arrow_schema,
    to_record_batch,
    map_batches,
    tuples_of,
)
from tillbook.operators.checkpoints import checkpoint_df
from tillbook.operators.components import connected_components
from tillbook.operators.lookups import skew_safe_join

MIN_COSINE = 0.9
SHARD_BYTES = 32 * 1024 * 1024
MAX_PIVOTS = 2048
# Vectors are compared in blocks of at most this many rows and this many cosines.
BLOCK_ROWS, BLOCK_COSINES = 256, 1 << 21
# Allowance for rounding: in distances, and in cosines that are close enough to the threshold to be computed again.
DISTANCE_SLACK, COSINE_SLACK = 1e-6, 1e-12

CELL_SIZE_SCHEMA = "dimension int, cell int, size long"
ROUTED_POINTS_SCHEMA = "dimension int, shard long, visiting boolean, points binary"
LINK_SCHEMA = "vec_id long, mark long, links long, peer long"

Pivots = dict[int, np.ndarray]


def link_embeddings(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    shard_bytes: int = SHARD_BYTES,
    max_pivots: int = MAX_PIVOTS,
) -> DataFrame:
    """One row for each row (``vec_id``, ``embedding``): ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if their cosine, in double precision, is at least ``min_cosine``. ``component_id`` is the
    smallest id that links lead to, and the vector with that id is kept. Vectors that are null, zero or hold a null
    or non-finite number link with nothing, nor do rows without an id, which are kept. Vectors of different lengths
    never link. Rows that share an id count their links apart, but lie in one component.

    A shard holds about ``shard_bytes`` of vectors at most. Neither that nor ``max_pivots`` changes the result.
    """
    # Single-precision vectors travel as they are, and are widened where they are compared.
    is_single = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    kind, number = ("array<float>", "<f4") if is_single else ("array<double>", "<f8")
    rows = embeddings.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(kind).alias("vector")
    )
    finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))
    usable = F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    marks = {
        "mark": F.when(usable, F.xxhash64("vector")),
        "check": F.xxhash64(F.size("vector"), "vector"),
    }
    rows = rows.withColumns(marks)
    with scratch_tables(embeddings.sparkSession) as store:
        firsts = (
            F.min("vec_id").alias("vec_id"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
        )
        points = store(rows.dropna(subset="mark").groupBy(*marks).agg(*firsts))
        findings = store(
            _range_join(points, number, min_cosine, shard_bytes, max_pivots)
        )
        links = findings.groupBy("vec_id", "mark").agg(F.sum("links").alias("links"))
        n_links = (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links")
        totals = points.join(links, ["vec_id", "mark"], "left").select(
            *marks, F.col("vec_id").alias("peer"), n_links
        )
        members = checkpoint_df(
            skew_safe_join(rows.drop("vector"), totals, list(marks)).drop(*marks)
        )
        components = connected_components(
            members.select("vec_id", "peer").union(findings.select("vec_id", "peer"))
        )
    component = F.coalesce("component", "vec_id")
    return members.join(components, F.col("vec_id") == F.col("node"), "left").select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _range_join(
    points: DataFrame, number: str, min_cosine: float, shard_bytes: int, max_pivots: int
) -> DataFrame:
    """Every further shard means more visits, so there are only as many as memory and the number of cores ask for."""
    count = points.count()
    cores = points.sparkSession.sparkContext.defaultParallelism
    wanted = min(max_pivots, math.ceil(2 * math.sqrt(count)))
    sample = (
        points.filter(lot("mark") < sampling_threshold(wanted, count))
        .orderBy("mark")
        .limit(wanted)
    )
    drawn = sorted((row.vector for row in sample.collect()), key=len)
    pivots = {
        dimension: _l2_normalize(np.array(list(vectors)))
        for dimension, vectors in groupby(drawn, len)
    }
    counted = map_batches(
        points,
        partial(_count_cells, pivots, arrow_schema(CELL_SIZE_SCHEMA)),
        CELL_SIZE_SCHEMA,
    )
    sizes = {}
    for dimension, cell, size in (
        counted.groupBy("dimension", "cell").sum("size").collect()
    ):
        sizes.setdefault(dimension, np.ones(len(_get_pivots(pivots, dimension)), int))[
            cell
        ] = size
    shard_rows = {
        dimension: math.ceil(min(count / cores, shard_bytes / (8 * dimension)))
        for dimension in sizes
    }
    radius = math.sqrt(max(0.0, 2 - 2 * min_cosine))
    parcels = map_batches(
        points,
        partial(
            _route_to_shards,
            pivots,
            sizes,
            shard_rows,
            radius,
            arrow_schema(ROUTED_POINTS_SCHEMA),
        ),
        ROUTED_POINTS_SCHEMA,
    )
    arrived = parcels.repartition("dimension", "shard").sortWithinPartitions(
        "dimension", "shard", "visiting"
    )
    return map_batches(
        arrived,
        partial(_join_shards, number, min_cosine, arrow_schema(LINK_SCHEMA)),
        LINK_SCHEMA,
    )


def _count_cells(pivots: Pivots, layout: pa.Schema, batches: Batches) -> Batches:
    for dimension, _, distances in _iter_pivot_distances(pivots, batches):
        cells, sizes = np.unique(distances.argmin(1), return_counts=True)
        yield to_record_batch([[dimension] * len(cells), cells, sizes], layout)


def _route_to_shards(
    pivots: Pivots,
    sizes: dict,
    shard_rows: dict,
    radius: float,
    layout: pa.Schema,
    batches: Batches,
) -> Batches:
    """Pack the points for their own shard and for those they visit. Of two shards, only one visits the other."""
    gaps = {
        dimension: _distances(*[_get_pivots(pivots, dimension)] * 2)
        for dimension in sizes
    }
    for dimension, points, distances in _iter_pivot_distances(pivots, batches):
        counts = sizes[dimension]
        rows = shard_rows[dimension]
        cells = distances.argmin(1)
        starts = np.cumsum(counts) - counts
        firsts = starts // rows
        lasts = (starts + counts - 1) // rows
        homes = (starts[cells] + points["mark"] % counts[cells]) // rows
        reaches = _find_candidate_cells(distances, gaps[dimension][cells], radius)
        for shard in range(lasts[-1] + 1):
            near = reaches[
                :, lasts.searchsorted(shard) : firsts.searchsorted(shard, "right")
            ].any(1)
            travels = near & np.where(
                (homes + shard) % 2 == 1, homes < shard, homes > shard
            )
            for visiting, chosen in ((False, homes == shard), (True, travels)):
                if chosen.any():
                    yield to_record_batch(
                        [[dimension], [shard], [visiting], [points[chosen].tobytes()]],
                        layout,
                    )


def _find_candidate_cells(
    distances: np.ndarray, gaps: np.ndarray, radius: float
) -> np.ndarray:
    """The cells where each point may have a neighbour. ``gaps`` are the distances of its own pivot to the others."""
    own = distances.min(1, keepdims=True)
    by_pivot = distances - own <= 2 * radius + DISTANCE_SLACK
    by_border = distances**2 - own**2 <= 2 * radius * gaps + DISTANCE_SLACK
    return by_pivot & by_border


def _join_shards(
    number: str, min_cosine: float, layout: pa.Schema, batches: Batches
) -> Batches:
    """Holds the residents of one shard at a time, and lets its visitors stream past."""
    parcels = chain.from_iterable(map(tuples_of, batches))
    for (dimension, _), of_shard in groupby(parcels, lambda parcel: parcel[:2]):
        shard = None
        for visiting, some in groupby(of_shard, lambda parcel: parcel[2]):
            unpacked = (
                np.frombuffer(parcel[3], _point_dtype(dimension, number))
                for parcel in some
            )
            if not visiting:
                shard = _Shard(np.concatenate(list(unpacked)), min_cosine)
            elif shard:
                yield from (
                    to_record_batch(found, layout)
                    for visitors in unpacked
                    for found in shard.receive(visitors)
                )
        if shard:
            yield to_record_batch(shard.findings(), layout)


class _Shard:
    def __init__(self, residents: np.ndarray, min_cosine: float):
        self.residents = residents
        self.min_cosine = min_cosine
        self.units = _l2_normalize(residents["vector"])
        self.links = np.zeros(len(residents), int)
        self.trees = np.arange(len(residents))
        self.block_rows = min(BLOCK_ROWS, math.ceil(BLOCK_COSINES / len(residents)))
        for start in range(0, len(residents), self.block_rows):
            block = residents[start : start + self.block_rows]
            close = self._close(block)
            np.fill_diagonal(close[:, start:], True)
            self._record(block[linked := close.sum(1) > 1], close[linked])
        self.links -= np.where(self.links > 0, residents["copies"], 0)

    def receive(self, visitors: np.ndarray) -> Iterator[list]:
        for start in range(0, len(visitors), self.block_rows):
            block = visitors[start : start + self.block_rows]
            close = self._close(block)
            if (linked := close.any(1)).any():
                block, close = block[linked], close[linked]
                self._record(block, close)
                peers = self.residents["vec_id"][close.argmax(1)]
                yield [
                    block["vec_id"],
                    block["mark"],
                    close @ self.residents["copies"].copy(),
                    peers,
                ]

    def findings(self) -> list:
        linked = self.links > 0
        ids = self.residents["vec_id"]
        return [
            ids[linked],
            self.residents["mark"][linked],
            self.links[linked],
            ids[self.trees[linked]],
        ]

    def _close(self, block: np.ndarray) -> np.ndarray:
        cosines = _l2_normalize(block["vector"]) @ self.units.T
        close = cosines >= self.min_cosine - COSINE_SLACK
        for row in np.flatnonzero(close.any(1)):
            for column in np.flatnonzero(
                close[row] & (cosines[row] < self.min_cosine + COSINE_SLACK)
            ):
                a, b = _rescale_vectors(
                    np.stack([block["vector"][row], self.residents["vector"][column]])
                )
                close[row, column] = (
                    a @ b / math.sqrt((a @ a) * (b @ b)) >= self.min_cosine
                )
        return close

    def _record(self, block: np.ndarray, close: np.ndarray) -> None:
        """Count the residents' links to a block, and join the trees of residents that share a neighbour in it."""
        for copies, neighbours in zip(block["copies"], close, strict=True):
            self.links[neighbours] += copies
            trees = self.trees[neighbours]
            if trees.min() != trees.max():
                self.trees[np.isin(self.trees, trees)] = trees[0]


def _iter_pivot_distances(
    pivots: Pivots, batches: Batches
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of points of one dimension, with their distances to its pivots."""
    for batch in batches:
        lengths = pc.list_value_length(batch["vector"])
        for dimension in lengths.unique().to_pylist():
            rows = batch.filter(pc.equal(lengths, dimension))
            centres = _get_pivots(pivots, dimension)
            vectors = rows["vector"].flatten().to_numpy().reshape(-1, dimension)
            points = np.empty(len(rows), _point_dtype(dimension, vectors.dtype.str))
            for name in ("vec_id", "mark", "copies"):
                points[name] = rows[name].to_numpy()
            points["vector"] = vectors
            for block in np.array_split(
                points, math.ceil(len(points) * len(centres) / BLOCK_COSINES)
            ):
                yield dimension, block, _distances(
                    _l2_normalize(block["vector"]), centres
                )


def _get_pivots(pivots: Pivots, dimension: int) -> np.ndarray:
    """A dimension without pivots is one cell."""
    return pivots.get(dimension, np.eye(1, dimension))


def _distances(units: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * (units @ others.T)))


def _point_dtype(dimension: int, number: str) -> np.dtype:
    return np.dtype(
        [
            ("vec_id", "<i8"),
            ("mark", "<i8"),
            ("copies", "<i8"),
            ("vector", number, (dimension,)),
        ]
    )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """As doubles, scaled by a power of two, which is exact, so that squares neither overflow nor vanish."""
    vectors = vectors.astype(np.float64, copy=False)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
