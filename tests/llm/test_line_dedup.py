import os
import random
from itertools import combinations

import pytest

from tests.comparing import in_order, collect_sorted_rows
from tests.llm.corpora import collect_by_id, create_corpus_df, generate_text
from tillbook.llm.documents import scratch_tables
from tillbook.llm.line_dedup import delete_repeated_lines, drop_repeated_lines
from tillbook.llm.suffix_array import build_suffix_array


def brute_force_line_dedup(
    texts: list[str], min_lines: int, min_chars: int
) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in enumerate(texts):
        lines, deleted = text.split("\n"), set()
        nonblank_indices = [index for index, line in enumerate(lines) if line.strip()]
        for start, end in combinations(range(len(nonblank_indices) + 1), 2):
            run_indices = nonblank_indices[start:end]
            run = tuple(lines[index].strip() for index in run_indices)
            if run in seen and (
                len(run) >= min_lines or sum(map(len, run)) >= min_chars
            ):
                deleted.update(range(run_indices[0], run_indices[-1] + 1))
            seen.add(run)
        result.append(
            (
                doc_id,
                "\n".join(line for n, line in enumerate(lines) if n not in deleted),
                len(deleted),
            )
        )
    return result


def test_suffix_array_and_lcp_match_naive_sort(strained):
    rng, rows, suffixes = random.Random(1), [], []
    sequences = [rng.choices([0, 0, 0, 1, 2], k=rng.randint(1, 16)) for _ in range(60)]
    for sequence in [*sequences, *sequences[:9], [0] * 16, [0] * 11 + [1], [0, 1] * 7]:
        start = len(rows)
        rows += [
            (start + n, start, start + len(sequence), symbol)
            for n, symbol in enumerate(sequence)
        ]
        suffixes += [(sequence[n:], start + n) for n in range(len(sequence))]
    suffixes.sort()
    expected = [
        (
            position,
            index,
            len(os.path.commonprefix([suffix, suffixes[index - 1][0]])) if index else 0,
        )
        for index, (suffix, position) in enumerate(suffixes)
    ]
    with scratch_tables(strained) as materialize:
        symbols_df = materialize(
            strained.createDataFrame(
                rows, "position long, start long, end long, symbol long"
            )
        )
        assert collect_sorted_rows(
            build_suffix_array(symbols_df, materialize)
        ) == sorted(expected)


@pytest.mark.parametrize(("min_lines", "min_chars"), [(1, 200), (3, 200), (4, 8)])
def test_line_dedup_matches_brute_force(strained, min_lines, min_chars):
    rng = random.Random(min_lines)
    lines = ["menu", "menu", "menu", " menu\r", "home", "über uns", "", "  "]
    texts = [
        "\n".join(rng.choices([*lines, f"only {n}"], k=rng.randint(0, 9)))
        for n in range(400)
    ]
    result_df = delete_repeated_lines(
        create_corpus_df(strained, enumerate(texts)), min_lines, min_chars
    )
    assert collect_sorted_rows(
        result_df, "doc_id", "text", "n_deleted"
    ) == brute_force_line_dedup(texts, min_lines, min_chars)


def test_removes_later_duplicates_of_single_short_line(spark):
    docs = create_corpus_df(
        spark,
        [
            (1, "Home\none\n©"),
            (2, "Home\ntwo\n©"),
            (3, "x\nthree\n Home\nfour\nx"),
            (4, "Home"),
        ],
    )
    expected = [(1, "Home\none\n©"), (2, "two"), (3, "x\nthree\nfour")]
    assert collect_sorted_rows(delete_repeated_lines(docs), "doc_id", "text") == [
        *expected,
        (4, ""),
    ]
    assert collect_sorted_rows(drop_repeated_lines(docs), "doc_id", "text") == expected


def test_min_lines_two_removes_duplicate_paragraph_and_keeps_common_heading(spark):
    paragraph = generate_text(1, 51)
    rows = [
        (1, f"Summary\none\n{paragraph}"),
        (2, f"Summary\ntwo\n {paragraph}\nthree"),
        (3, paragraph),
    ]
    result_df = delete_repeated_lines(create_corpus_df(spark, rows), min_lines=2)
    assert collect_sorted_rows(result_df, "doc_id", "text") == [
        rows[0],
        (2, "Summary\ntwo\nthree"),
        (3, ""),
    ]


def test_removes_maximal_duplicate_run_at_end_of_long_text(spark):
    unique_lines = [f"line {n}" for n in range(50_000)]
    rows = [
        (1, "a\nb\nc"),
        (2, "\n".join([*unique_lines, "a", "", "b", "c", "end"])),
        (3, None),
        (4, "c\nend"),
    ]
    rows_by_id = collect_by_id(delete_repeated_lines(create_corpus_df(spark, rows)))
    assert (rows_by_id[2].text, rows_by_id[2].runs) == (
        "\n".join([*unique_lines, "end"]),
        [(50_000, 50_003)],
    )
    assert [rows_by_id[n][1:] for n in (1, 3, 4)] == [
        ("a\nb\nc", 3, 0, []),
        (None, 0, 0, []),
        ("", 2, 2, [(0, 1)]),
    ]


def test_drops_emptied_documents_and_preserves_edge_case_rows(spark):
    unchanged = [(1, "a\nb"), (1, "a\nb"), (4, ""), (5, None), (None, "a\nb")]
    docs = create_corpus_df(
        spark, [*unchanged, (2, "a\nb\n"), (3, "a\nb\nown"), (6, "a")]
    )
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == in_order(
        [*unchanged, (3, "own")]
    )
    min_two_lines_df = drop_repeated_lines(docs, min_lines=2)
    assert collect_sorted_rows(min_two_lines_df, "doc_id", "text") == in_order(
        [*unchanged, (3, "own"), (6, "a")]
    )
