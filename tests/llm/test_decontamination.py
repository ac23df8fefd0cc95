import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import in_order, collect_sorted_rows
from tests.llm.corpora import create_corpus_df, generate_text
from tillbook.llm.decontamination import (
    normalize_text,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    myers_distances,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def min_substring_edit_distance(pattern: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Simulate text corruption with random insertions, deletions and substitutions."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", "é"]) + text[pos + rng.randint(0, 1) :]
    return text


@settings(deadline=None, derandomize=True, database=None)
@given(st.text("abc", min_size=1, max_size=80), st.text("abc", min_size=1))
def test_myers_distance_matches_dynamic_programming(pattern, text):
    masks = [
        sum(
            1 << n
            for n, pattern_char in enumerate(pattern)
            if pattern_char == text_char
        )
        for text_char in text
    ]
    assert min(
        myers_distances(masks, 1 << (len(pattern) - 1), len(pattern))
    ) == min_substring_edit_distance(pattern, text)


@pytest.mark.parametrize(
    ("error_rate", "shard_chars"), [(0, 1000), (0.02, 1000), (0.1, 150), (0.3, 1000)]
)
def test_find_leaks_matches_brute_force(spark, error_rate, shard_chars):
    rng = random.Random(1)
    items = [generate_text(n, size) for n, size in enumerate([4, 8, 12, 18])]
    texts = []
    expected = []
    for n in range(80):
        item = rng.choice(items)
        edited_item = apply_random_edits(
            rng, item, rng.randint(0, int(2 * error_rate * len(item)) + 1)
        )
        texts.append(
            generate_text(100 + n, n % 3) + edited_item + generate_text(200 + n, n % 2)
        )
        distances = [
            min_substring_edit_distance(item, normalize_text(texts[-1]))
            for item in items
        ]
        expected += [
            (n, k, d)
            for k, d in enumerate(distances)
            if d <= math.floor(len(items[k]) * error_rate)
        ]
    benchmark = create_corpus_df(spark, enumerate(items), BENCHMARK_SCHEMA)
    leaks_df = find_leaks(
        create_corpus_df(spark, enumerate(texts)), benchmark, error_rate, 1, shard_chars
    )
    assert 10 < len(expected) != len(texts)
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id", "distance") == expected


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    item = generate_text(1, 30)
    benchmark = create_corpus_df(
        spark,
        [
            (1, item),
            (1, item),
            (2, item),
            (3, None),
            (4, ""),
            (5, "yes"),
            (6, "?" * 50),
        ],
        BENCHMARK_SCHEMA,
    )
    clean = [
        (1, None),
        (2, ""),
        (3, "yes"),
        (4, item[:100]),
        (5, item[100:]),
        (6, "other text"),
        (None, "no id"),
    ]
    contaminated = [
        (6, item.upper().replace(" ", "!!\n")),
        (7, f"{generate_text(2, 100_000)} {item}"),
        (None, item),
    ] * 2
    docs = create_corpus_df(spark, clean + contaminated)
    expected = [(n, False, [], None) for n, _ in clean] + [
        (n, True, [1, 2], 0) for n, _ in contaminated
    ]
    assert collect_sorted_rows(flag_contaminated(docs, benchmark)) == in_order(expected)
    clean_df = drop_contaminated(docs, benchmark)
    assert (clean_df.columns, collect_sorted_rows(clean_df, "doc_id", "text")) == (
        docs.columns,
        clean,
    )
    assert drop_contaminated(
        docs, create_corpus_df(spark, [], BENCHMARK_SCHEMA)
    ).count() == len(expected)
