import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.comparing import in_order
from tests.llm.corpora import create_corpus_df, generate_text
from tillbook.llm.substring_dedup import remove_repeated_strings
from tillbook.llm.suffix_buckets import multikey_quicksort


def brute_force_substring_dedup(rows: list[tuple], length: int) -> list[tuple]:
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    texts_with_id = [data for doc_id, data in encoded_docs if doc_id is not None]
    counts = Counter(
        data[n : n + length]
        for data in texts_with_id
        for n in range(len(data) - length + 1)
    )
    result = []
    for doc_id, data in encoded_docs:
        duplicate_mask = bytearray(len(data))
        for n in range(len(data) - length + 1):
            if doc_id is not None and counts[data[n : n + length]] > 1:
                duplicate_mask[n : n + length] = b"x" * length
        deduplicated = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        result.append(
            (
                doc_id,
                len(data),
                [match.span() for match in re.finditer(b"x+", duplicate_mask)],
                deduplicated,
            )
        )
    return in_order(result)


def test_multikey_quicksort_orders_rows():
    keys = np.random.default_rng(1).integers(0, 3, (3000, 9))
    assert keys[multikey_quicksort(keys)].tolist() == sorted(keys.tolist())


@pytest.mark.parametrize(
    ("length", "bucket_suffixes"), [(1, 100_000), (13, 100), (16, 100_000)]
)
def test_dedup_matches_brute_force_on_binary_alphabet(
    strained, length, bucket_suffixes
):
    rng = random.Random(length)
    rows = [(n, "".join(rng.choices("a\0", k=rng.randint(0, 150)))) for n in range(60)]
    result_df = remove_repeated_strings(
        create_corpus_df(strained, rows), length, bucket_suffixes
    )
    assert in_order(result_df.collect()) == brute_force_substring_dedup(rows, length)


@pytest.mark.parametrize("bucket_suffixes", [150, 100_000])
def test_dedup_matches_brute_force_on_overlapping_excerpts_and_edge_cases(
    spark, bucket_suffixes
):
    rng = random.Random(1)
    passage = generate_text(1, 400)
    excerpts = [
        passage[start : start + rng.randint(120, 260)]
        for start in rng.choices(range(2500), k=100)
    ]
    texts = [
        f"{generate_text(10 + n, n % 30)}é{excerpt}{generate_text(500 + n, n % 7)}"
        for n, excerpt in enumerate(excerpts)
    ]
    at_threshold = generate_text(2, 50)[:200]
    below_threshold = generate_text(3, 50)[:199]
    texts += [
        at_threshold,
        f"<{at_threshold}>",
        f"({below_threshold})",
        f"[{below_threshold}]",
        "z" * 200,
        "y" * 201,
        "ab" * 500,
        None,
        "",
    ]
    rows = [
        *enumerate(texts),
        (None, at_threshold),
        (0, generate_text(5, 50)),
        *[(200, generate_text(4, 50))] * 2,
    ]
    result_df = remove_repeated_strings(
        create_corpus_df(spark, rows), bucket_suffixes=bucket_suffixes
    )
    assert in_order(result_df.collect()) == brute_force_substring_dedup(rows, 200)


def test_dedup_matches_brute_force_on_long_texts(spark):
    long_text = generate_text(6, 40_000)
    rows = [
        (1, long_text),
        (2, long_text[65_400:65_800] + "|" + long_text[-300:]),
        (3, "-" * 200_000),
    ]
    assert in_order(
        remove_repeated_strings(create_corpus_df(spark, rows)).collect()
    ) == brute_force_substring_dedup(rows, 200)
