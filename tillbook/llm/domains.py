"""Predict each document's domain posteriors with naive Bayes, using only built-in Spark functions."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.documents import DOC_KEY_COLUMNS, sampling_threshold, key_columns, lot
from tillbook.operators.checkpoints import checkpoint_df

# Feature hashing bounds the model size regardless of vocabulary size.
NUM_FEATURE_BUCKETS = 1 << 20
MAX_LABELLED = 20_000
# Keep a feature only if its count in some domain is at least this many standard deviations from the expected count.
SIGNIFICANCE = 3.5
# Pseudocount that smooths each domain's feature probabilities towards the global probabilities.
SMOOTHING = 2.0
# Emitted exactly once per document, so it can be used to count documents.
BIAS_FEATURE = -1


@dataclass(frozen=True)
class DomainModel:
    domains: Sequence[str]
    log_priors: Sequence[float]
    weights: DataFrame


def fit_domains(
    docs: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    max_labelled: int = MAX_LABELLED,
) -> DomainModel:
    """Fit a model on at most ``max_labelled`` rows of ``labels`` (``doc_id``, ``domain``), sampled by id hash.

    Labels that are null or not in ``domains`` are ignored, and texts are deduplicated within each domain.
    """
    valid_labels_df = labels.filter(F.col("domain").isin(list(domains))).select(
        F.col("doc_id").cast("long"), "domain"
    )
    candidates_df = valid_labels_df.filter(
        lot("doc_id") < sampling_threshold(max_labelled, valid_labels_df.count())
    )
    sample_df = candidates_df.orderBy(lot("doc_id"), "doc_id", "domain").limit(
        max_labelled
    )
    train_df = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample_df), "doc_id")
        .select("domain", "text")
        .distinct()
    )
    domain_indices = range(len(domains))
    doc_freq_aggs = [
        F.count_if(F.col("domain") == domain).alias(f"holders_{i}")
        for i, domain in enumerate(domains)
    ]
    features_df = _extract_features(train_df, F.col("domain"))
    counts_df = checkpoint_df(features_df.groupBy("feature").agg(*doc_freq_aggs))
    n_docs = counts_df.filter(F.col("feature") == BIAS_FEATURE).drop(
        "feature"
    ).first() or [0] * len(domains)

    doc_freqs = [F.col(f"holders_{i}") for i in domain_indices]
    global_prob = (reduce(add, doc_freqs) + 0.5) / (sum(n_docs) + 1)
    z_scores = [
        F.abs(doc_freqs[i] - global_prob * n_docs[i])
        / F.sqrt(global_prob * n_docs[i] + 1)
        for i in domain_indices
    ]
    significant_df = counts_df.filter(F.array_max(F.array(*z_scores)) >= SIGNIFICANCE)
    smoothed_probs = [
        (doc_freqs[i] + SMOOTHING * global_prob) / (n_docs[i] + SMOOTHING)
        for i in domain_indices
    ]
    totals = significant_df.agg(*map(F.sum, smoothed_probs)).first()
    weights = [
        F.log(smoothed_probs[i] / (totals[i] or 1.0)).alias(f"weight_{i}")
        for i in domain_indices
    ]
    return DomainModel(
        domains,
        [math.log(count + 0.5) for count in n_docs],
        significant_df.select("feature", *weights),
    )


def predict_domains(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Return the row count (``rows``), words per row (``n_tokens``) and domain ``posterior`` array for each key."""
    domain_indices = range(len(model.domains))
    weighted_df = _extract_features(docs, *key_columns()).join(
        F.broadcast(model.weights), "feature", "left"
    )
    significant_df = weighted_df.filter(
        (F.col("feature") == BIAS_FEATURE) | F.col("weight_0").isNotNull()
    )
    log_likelihoods_df = significant_df.groupBy(*DOC_KEY_COLUMNS, "n_tokens").agg(
        F.count_if(F.col("feature") == BIAS_FEATURE).alias("rows"),
        *[
            F.zeroifnull(F.sum(f"weight_{i}")).alias(f"evidence_{i}")
            for i in domain_indices
        ],
    )
    scores = [
        F.col(f"evidence_{i}") / F.col("rows") + model.log_priors[i]
        for i in domain_indices
    ]
    scored_df = log_likelihoods_df.select(
        *DOC_KEY_COLUMNS, "rows", "n_tokens", F.array(*scores).alias("scores")
    )
    odds_df = scored_df.withColumn(
        "odds",
        F.transform("scores", lambda score: F.exp(score - F.array_max("scores"))),
    )
    total = F.aggregate("odds", F.lit(0.0), lambda acc, x: acc + x)
    return odds_df.select(
        *DOC_KEY_COLUMNS,
        "rows",
        "n_tokens",
        F.transform("odds", lambda x: x / total).alias("posterior"),
    )


def _extract_features(docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
    """Return one row per document feature: bias, length bucket, lexical diversity bucket and each distinct word."""
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), r"\s+"), "")
    tokenized_df = docs.select(*passthrough_cols, words.alias("words"))
    col_names = tokenized_df.columns[:-1]
    terms_df = tokenized_df.select(
        *col_names,
        F.size("words").alias("n_tokens"),
        F.array_distinct("words").alias("words"),
    )
    length_bucket = F.concat(
        F.lit(" length "), F.floor(F.log2(F.col("n_tokens") + 1)).cast("string")
    )
    diversity_bucket = F.concat(
        F.lit(" variety "),
        F.floor(10 * F.size("words") / (F.col("n_tokens") + 1)).cast("string"),
    )
    exploded_terms = F.explode(
        F.concat(F.array(F.lit(None), length_bucket, diversity_bucket), "words")
    ).alias("word")
    feature = F.when(F.col("word").isNull(), BIAS_FEATURE).otherwise(
        F.hash("word").bitwiseAND(NUM_FEATURE_BUCKETS - 1)
    )
    return terms_df.select(*col_names, "n_tokens", exploded_terms).select(
        *col_names, "n_tokens", feature.alias("feature")
    )
