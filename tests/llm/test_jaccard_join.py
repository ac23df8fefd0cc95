import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.comparing import in_order, collect_sorted_rows
from tests.llm.corpora import (
    create_corpus_df,
    generate_text,
    reference_connected_components,
    words,
)
from tillbook.llm import jaccard_join
from tillbook.llm.jaccard_join import drop_near_duplicates, jaccard_components


def brute_force_components(
    texts: list[str], width: int, similarity: str
) -> list[tuple]:
    sets = []
    for text in texts:
        tokens = (text or "").encode().lower().split()
        sets.append(
            {
                tuple(tokens[n : n + width])
                for n in range(max(1, len(tokens) - width + 1))
            }
            - {()}
        )
    pairs = combinations([n for n, shingles in enumerate(sets) if shingles], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) >= Fraction(similarity) * len(sets[a] | sets[b])
    ]
    return [
        (n, len(sets[n]), component_id)
        for n, component_id in reference_connected_components(
            range(len(texts)), edges
        ).items()
    ]


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate texts by successive small edits, so that many pairs fall near any similarity threshold."""
    rng, texts = random.Random(seed), []
    for size in (1, 2, 4, 9, 12, 20, 40, 60, 100, 250):
        variants = [words(rng, size)]
        for _ in range(30):
            tokens, pos = list(rng.choice(variants)), rng.randrange(size)
            tokens[pos : pos + rng.randint(0, 2)] = words(rng, rng.randint(0, 2))
            variants.append(tokens[rng.choice([0, 0, size // 12]) :])
        texts += [rng.choice(" \n\t").join(tokens) for tokens in variants]
    rng.shuffle(texts)
    return [*texts, texts[0].upper(), None, "", " \n ", "É x", "é x", "a\xa0b", "a b"]


@pytest.mark.parametrize(("width", "similarity"), [(3, "0.9"), (5, "0.8"), (1, "0.5")])
def test_components_match_brute_force(strained, monkeypatch, width, similarity):
    monkeypatch.setattr(jaccard_join, "SLICE_ENTRIES", 4)
    texts = generate_near_duplicates(width)
    result_df = jaccard_components(
        create_corpus_df(strained, enumerate(texts)), width, float(similarity)
    )
    assert collect_sorted_rows(result_df) == brute_force_components(
        texts, width, similarity
    )


def test_link_counts_match_brute_force(strained, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SLICE_ENTRIES", 4)
    texts = generate_near_duplicates(7)
    extra_text = generate_text(5, 50)
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (1, texts[2]),
        (None, texts[0]),
        (900, extra_text),
        (900, f"{extra_text} more"),
    ]
    sets = [set((text or "").encode().lower().split()) for _, text in rows]
    pairs = combinations(
        [n for n, (doc_id, _) in enumerate(rows) if sets[n] and doc_id is not None], 2
    )
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]
    ids = [doc_id for doc_id, _ in rows]
    component_ids = reference_connected_components(
        set(ids) - {None}, [(ids[a], ids[b]) for a, b in edges]
    )
    expected = [
        (i, len(sets[n]), component_ids.get(i), sum(n in edge for edge in edges))
        for n, i in enumerate(ids)
    ]
    assert collect_sorted_rows(
        jaccard_components(create_corpus_df(strained, rows), 1, 0.8, count_links=True)
    ) == in_order(expected)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    long_text = generate_text(1, 200_000)
    texts = [
        "a b c d e f g h i j",
        "a b c d e f g h i",
        "k l m n o p q r s",
        "k l m n o p q r",
        long_text,
        f"{long_text} x",
    ]
    result_df = jaccard_components(
        create_corpus_df(
            spark, enumerate([*texts, f"{long_text} {' '.join(map(str, range(900)))}"])
        ),
        1,
        0.9,
    )
    assert [row[2] for row in collect_sorted_rows(result_df)] == [0, 0, 2, 3, 4, 4, 6]


def test_large_near_duplicate_cluster_needs_few_verifications(spark, monkeypatch):
    base_tokens = generate_text(2, 400).split()
    candidate_counts = []
    verify = jaccard_join._verified
    texts = [
        " ".join([*base_tokens[:n], f"edit{n}", *base_tokens[n + 1 :]])
        for n in range(400)
    ]
    monkeypatch.setattr(
        jaccard_join,
        "_verified",
        lambda *args: candidate_counts.append(args[0].count()) or verify(*args),
    )
    assert (
        collect_sorted_rows(
            jaccard_components(create_corpus_df(spark, enumerate(texts))),
            "component_id",
        )
        == [(0,)] * 400
    )
    assert sum(candidate_counts) < 10 * len(texts)


def test_prunes_candidate_pairs_just_below_threshold(spark):
    """An all-pairs comparison would take hours. Only document 0, which has just the shared text, can match the rest."""
    is_base_doc, num_docs = F.col("id") == 0, 300_000
    num_unique = F.when(is_base_doc, 0).otherwise(80)
    docs = spark.range(num_docs).select(
        F.col("id").alias("doc_id"),
        (920 + num_unique).alias("size"),
        num_unique.alias("alone"),
    )
    postings = docs.withColumns(
        {"token": F.lit(1), "place": F.col("alone"), "matches": F.lit(1)}
    )
    sets = docs.withColumn(
        "bitmap", F.array_repeat(F.lit(0).cast("long"), jaccard_join.BITMAP_WORDS)
    )
    empty_components = spark.createDataFrame([], "node long, component long")
    pairs = jaccard_join._find_cross_component_candidates(
        postings, empty_components, sets, Fraction(9, 10)
    )
    assert collect_sorted_rows(pairs.groupBy("low").count()) == [(0, num_docs - 1)]


def test_adaptive_prefix_extends_unless_it_reaches_long_posting_list(spark):
    rows = [
        (doc_id, 1000, pos, pos, 10**6 if doc_id and pos > 101 else 2)
        for doc_id in (0, 1)
        for pos in range(106)
    ]
    postings = spark.createDataFrame(
        rows, "doc_id long, size int, place int, token long, others long"
    )
    prefix_lengths = (
        jaccard_join._apply_adaptive_prefix_filter(postings, Fraction(9, 10))
        .groupBy("doc_id", "matches")
        .count()
    )
    assert collect_sorted_rows(prefix_lengths) == [(0, 6, 106), (1, 2, 102)]


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    a = generate_text(3, 100)
    b = generate_text(4, 100)
    expected = [
        (1, f"{a} more"),
        (3, b),
        (4, None),
        (5, ""),
        (6, ""),
        (None, a),
        (None, a),
    ]
    docs = create_corpus_df(spark, [*expected, (2, a), (3, b), (7, b)])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == in_order(expected)
