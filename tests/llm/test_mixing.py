import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import in_order, collect_sorted_rows
from tests.llm.corpora import create_corpus_df, generate_text
from tillbook.llm.documents import key_columns
from tillbook.llm.domains import fit_domains, predict_domains
from tillbook.llm.mixing import (
    COPIES_PER_BLOCK,
    STEPS_PER_CHECKPOINT,
    apply_mixing,
    fit_rates,
    build_mixing_plan,
)
from tillbook.llm.queries import (
    DOMAIN_TARGETS,
    read_corpus_table,
    domain_mixing,
    derive_domain_labels,
)

POSTERIOR_SCHEMA = "rows long, n_tokens long, posterior array<double>"


def expected_shares(plan: list, rate_col: str = "rate") -> list[float]:
    domain_tokens = sum(
        row[rate_col] * row.rows * row.n_tokens * np.array(row.posterior)
        for row in plan
    )
    return list(domain_tokens / sum(row.rows * row.n_tokens for row in plan))


def test_soft_assignments_reach_targets_within_rate_bounds(spark):
    rng = np.random.default_rng(1)
    rows = [
        (1 + n % 2, int(rng.integers(0, 500)), rng.dirichlet([0.9, 0.6, 0.3]).tolist())
        for n in range(300)
    ]
    plan = fit_rates(
        spark.createDataFrame(rows, POSTERIOR_SCHEMA).coalesce(1),
        [0.25, 0.35, 0.4],
        max_rate=3,
    ).collect()
    assert expected_shares(plan) == pytest.approx([0.25, 0.35, 0.4], abs=1e-4)
    assert (
        min(row.rate for row in plan) == 0 and 2.5 < max(row.rate for row in plan) <= 3
    )


@pytest.mark.parametrize(
    ("fitting", "rates"), [({}, [0.5, 4.5]), ({"max_rate": 4}, [0.5, 4])]
)
def test_infeasible_target_is_approximated_and_logged(spark, caplog, fitting, rates):
    df = spark.createDataFrame(
        [(1, 90, [1.0, 0.0, 0.0]), (1, 10, [0.0, 1.0, 0.0])], POSTERIOR_SCHEMA
    )
    assert [
        row.rate for row in fit_rates(df, [0.45, 0.45, 0.1], **fitting).collect()
    ] == pytest.approx(rates)
    assert "misses its target by 10 of 100 tokens" in caplog.text


def test_rare_domain_is_upsampled_to_target(spark, caplog):
    rows = [
        (1, 100, [0.98, 0.02, 0.0]),
        (1, 6_000, [0.002, 0.998, 0.0]),
        (1, 3_900, [0.0, 0.05, 0.95]),
    ]
    plan = fit_rates(
        spark.createDataFrame(rows, POSTERIOR_SCHEMA).coalesce(1), [0.94, 0.05, 0.01]
    ).collect()
    assert expected_shares(plan) == pytest.approx([0.94, 0.05, 0.01], abs=1e-4)
    assert "misses its target" not in caplog.text


def test_rate_filter_query_plan_does_not_grow_with_iterations(spark):
    df = spark.createDataFrame(
        [(1, 90, [0.6, 0.4]), (1, 10, [0.4, 0.6])], POSTERIOR_SCHEMA
    ).coalesce(1)

    def get_plan_length(steps: int) -> int:
        filtered_df = fit_rates(df, [0.45, 0.55], max_steps=steps).filter("rate >= 1")
        return len(filtered_df._jdf.queryExecution().optimizedPlan().toString())

    assert get_plan_length(STEPS_PER_CHECKPOINT) < 2 * get_plan_length(1)


def test_copy_counts_are_exact_across_block_boundaries(spark):
    copy_counts = [
        0,
        1,
        COPIES_PER_BLOCK,
        COPIES_PER_BLOCK + 1,
        3 * COPIES_PER_BLOCK - 1,
    ]
    docs = spark.createDataFrame(
        [(n, "text") for n in copy_counts], "doc_id long, text string"
    )
    mixed_df = apply_mixing(
        docs, docs.select(*key_columns(), F.col("doc_id").alias("copies"))
    )
    assert collect_sorted_rows(mixed_df.groupBy("doc_id").count()) == [
        (n, n) for n in copy_counts[1:]
    ]


def test_edge_case_rows_follow_mixing_plan(spark):
    syllables = {"soft": "la lo", "hard": "kt pr"}
    domains = random.Random(1).choices(list(syllables), [3, 1], k=400)
    rows = [
        (n, generate_text(n, 30, syllables=syllables[domain]))
        for n, domain in enumerate(domains)
    ]
    rows += [
        rows[0],
        (1, "other text"),
        (None, rows[2][1]),
        (500, None),
        (501, " "),
        (502, "lala " * 3_000),
    ]
    label_rows = [*enumerate(domains[:300]), (None, "soft"), (3, None), (4, "?")]
    labels = create_corpus_df(spark, label_rows, "doc_id long, domain string")
    docs = create_corpus_df(spark, rows)
    plan = build_mixing_plan(docs, labels, {"soft": 1, "hard": 1})
    plan_rows = plan.collect()
    assert expected_shares(plan_rows) == pytest.approx([0.5, 0.5], abs=1e-4)
    assert all(
        row.domain == domains[row.doc_id]
        for row in plan_rows
        if row.doc_id in range(300, 400)
    )
    assert [row.copies for row in plan_rows if row.doc_id in (500, 501)] == [0, 0]
    mixed_df = apply_mixing(docs, plan)
    assert mixed_df.columns == docs.columns
    assert collect_sorted_rows(mixed_df, "doc_id") == in_order(
        (row.doc_id,) for row in plan_rows for _ in range(row.rows * row.copies)
    )


def test_predicts_held_out_domain_labels_on_sample_data(spark, sample_data):
    docs, labels = (
        read_corpus_table(spark, sample_data / "sf0.1", name)
        for name in ("documents", "labels")
    )
    labels = derive_domain_labels(labels)
    domains = list(DOMAIN_TARGETS)
    model = fit_domains(docs, labels.filter(F.col("doc_id") % 2 == 0), domains)
    held_out = (
        predict_domains(docs, model)
        .join(labels.filter(F.col("doc_id") % 2 == 1), "doc_id")
        .collect()
    )
    for domain in domains:
        assert (
            np.mean(
                [
                    domains[np.argmax(row.posterior)] == domain
                    for row in held_out
                    if row.domain == domain
                ]
            )
            > 0.8
        )


def test_reaches_domain_targets_on_sample_data(spark, sample_data):
    plan = domain_mixing(spark, sample_data / "sf0.01").collect()
    targets = list(DOMAIN_TARGETS.values())
    assert expected_shares(plan) == pytest.approx(targets, abs=1e-4)
    assert expected_shares(plan, "copies") == pytest.approx(targets, abs=0.05)
