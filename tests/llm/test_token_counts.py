import os
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import in_order, collect_sorted_rows
from tests.llm.corpora import create_corpus_df, generate_text
from tillbook.llm.prefix_bpe import PrefixCounter
from tillbook.llm.queries import TOKENIZER, read_corpus_table, token_counts
from tillbook.llm.token_counts import (
    prefix_token_counts,
    token_count_at_prefix,
    total_tokens,
    truncate_to_tokens,
)

# Fragments that exercise edge cases in normalization, contractions and special tokens.
FRAGMENTS = [
    *"aaerstv'' \n!1=\0\x1c\x85\xa0éßΣİ😀漢",
    *"̸̣́̇क़각Å",
    *[
        "ll",
        "ing",
        "the",
        "<|",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "internationalization",
    ],
]


@pytest.fixture(scope="module")
def tokenizer_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER)


@pytest.fixture(scope="module")
def count(tokenizer_file):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter(tokenizer_file) -> PrefixCounter:
    return PrefixCounter(tokenizer_file.read_text(encoding="utf-8"))


@settings(max_examples=1000, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=16).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_prefix_counts_match_reference_tokenizer(counter, count, texts):
    expected = [[count(text[:end]) for end in range(len(text) + 1)] for text in texts]
    assert [table.tolist() for table in counter.tables(texts)] == expected


def test_total_tokens_handles_edge_cases_and_long_texts(spark, tokenizer_file, count):
    texts = [
        None,
        "",
        " ",
        "a" * 300_000,
        "!?" * 50_000,
        "é" * 3_000,
        " " * 100_000,
        generate_text(1, 100_000),
    ]
    rows = [*enumerate(texts), (None, "no id"), (9, "twice"), (9, "twice")]
    result_df = prefix_token_counts(
        create_corpus_df(spark, rows), str(tokenizer_file)
    ).select("doc_id", total_tokens())
    assert collect_sorted_rows(result_df) == in_order(
        (doc_id, count(text)) for doc_id, text in rows
    )


def test_stored_counts_support_truncation_and_prefix_lookup(
    spark, tokenizer_file, count, tmp_path
):
    texts = [
        "",
        "They've misunderstood internationalization, haven't they?",
        generate_text(2, 20),
    ]
    prefix_token_counts(
        create_corpus_df(spark, enumerate(texts)), str(tokenizer_file)
    ).write.parquet(str(tmp_path / "counts"))
    for budget in (0, 3, 1000):
        result_df = spark.read.parquet(str(tmp_path / "counts")).select(
            "doc_id", truncate_to_tokens(budget), token_count_at_prefix(15)
        )
        longest_prefixes = [
            max(
                text[:end]
                for end in range(len(text) + 1)
                if count(text[:end]) <= budget
            )
            for text in texts
        ]
        assert collect_sorted_rows(result_df) == [
            (n, longest_prefixes[n], count(text[:15])) for n, text in enumerate(texts)
        ]


def test_rejects_unsupported_tokenizer(spark, tokenizer_file):
    with pytest.raises(ValueError, match="word ends"):
        prefix_token_counts(
            create_corpus_df(spark, []),
            str(tokenizer_file.with_name("byte_bpe_50k.json")),
        )


def test_sample_token_counts_match_reference_tokenizer(spark, sample_data, count):
    docs = collect_sorted_rows(
        read_corpus_table(spark, sample_data / "sf0.01", "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, len(text.encode()), num_tokens := count(text), num_tokens > 2048)
        for doc_id, text in docs
    ]
    assert (
        collect_sorted_rows(
            token_counts(spark, sample_data / "sf0.01").drop("chars_within_limit")
        )
        == expected
    )
