import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import create_corpus_df, reference_connected_components
from tillbook.llm import embedding_dedup
from tillbook.llm.embedding_dedup import link_embeddings
from tillbook.llm.tasks import arrow_schema

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize(
    ("dimension", "min_cosine", "kind"),
    [(3, 0.995, "double"), (8, 0.9, "double"), (64, 0.9, "double"), (6, 0.9, "float")],
)
def test_links_and_components_match_brute_force(strained, dimension, min_cosine, kind):
    rng = np.random.default_rng(dimension)
    base_vectors = rng.normal(size=(500, dimension))
    cluster = base_vectors[0] + rng.normal(size=(250, dimension)) * 0.3
    vectors = rng.permutation(
        np.concatenate(
            [base_vectors, cluster, base_vectors[[1] * 40], 3 * base_vectors[:20]]
        )
    )
    vectors = vectors.astype(np.float32).astype(float) if kind == "float" else vectors
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= min_cosine
    component_ids = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, adjacency[n].sum() - 1, component_id, component_id == n)
        for n, component_id in component_ids.items()
    ]
    embeddings = create_corpus_df(
        strained, enumerate(vectors.tolist()), f"vec_id long, embedding array<{kind}>"
    )
    assert (
        collect_sorted_rows(
            link_embeddings(embeddings, min_cosine, shard_bytes=40 * 8 * dimension)
        )
        == expected
    )


def test_loosely_clustered_vectors_are_rarely_replicated_across_shards(spark):
    centroids = np.eye(20, 64)
    vectors = (
        centroids.repeat(100, 0)
        + np.random.default_rng(0).normal(size=(2000, 64)) * 0.08
    )
    ids = np.arange(2000)
    points = pa.record_batch(
        {
            "vec_id": ids,
            "mark": ids,
            "copies": np.ones_like(ids),
            "vector": vectors.tolist(),
        }
    )
    schema = arrow_schema(embedding_dedup.ROUTED_POINTS_SCHEMA)
    batches = embedding_dedup._route_to_shards(
        {64: centroids}, {64: np.full(20, 100)}, {64: 100}, 0.2**0.5, schema, [points]
    )
    num_routed = (
        sum(len(batch["points"][0].as_py()) for batch in batches)
        / embedding_dedup._point_dtype(64, "<f8").itemsize
    )
    assert 2000 <= num_routed < 2200


def test_invalid_vectors_are_not_linked_and_threshold_is_inclusive(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid * 2),
        (20, [1e-200, 0.0]),
        (21, [4.0, 3.0]),
        (22, [1.0, 0.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    rows += [(23, [-1e200, 0.0]), (23, [-1e200, 0.0])]
    assert collect_sorted_rows(
        link_embeddings(create_corpus_df(spark, rows, EMBEDDING_SCHEMA), 0.8)
    ) == [
        *[(n, 0, n, True) for n in range(14)],
        *[
            (20, 1, 20, True),
            (21, 1, 20, False),
            (22, 0, 22, True),
            (23, 1, 23, True),
            (23, 1, 23, True),
        ],
        (None, 0, None, True),
    ]
