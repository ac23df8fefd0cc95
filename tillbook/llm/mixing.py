"""Resample a corpus to target domain weights, given probabilistic domain assignments.

Each document gets a sampling rate, its expected number of copies. A domain's expected token count is linear in
the rates, so they are fitted by nonnegative least squares using accelerated projected gradient descent. The rates
stay distributed; each iteration collects two sums per domain. No Python code runs on the executors.
"""

import logging
from collections.abc import Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.documents import DOC_KEY_COLUMNS, lot, wrap_rows
from tillbook.llm.domains import MAX_LABELLED, fit_domains, predict_domains
from tillbook.operators.checkpoints import checkpoint_df
from tillbook.operators.lookups import skew_safe_join

STEPS_PER_CHECKPOINT = 8
# The optimizer state is only a few numbers per document, so it needs far fewer partitions than the texts.
ROWS_PER_TASK = 2_000_000
# Rates can be unbounded, so rows are replicated in blocks to avoid building one huge array.
COPIES_PER_BLOCK = 10_000

log = logging.getLogger(__name__)


def build_mixing_plan(
    docs: DataFrame,
    labels: DataFrame,
    targets: Mapping[str, float],
    seed: int = 0,
    max_labelled: int = MAX_LABELLED,
    **fit_kwargs,
) -> DataFrame:
    """Return each document's key, ``rows``, ``n_tokens``, ``posterior``, predicted ``domain``, ``rate`` and ``copies``.

    ``labels`` (``doc_id``, ``domain``) trains the classifier, ``targets`` gives each domain's share of the tokens,
    and ``fit_kwargs`` is passed to ``fit_rates``. ``copies`` is the rate, stochastically rounded using a hash of the
    key and ``seed``. Rows with the same id (possibly null) and text count as one document, weighted by their row
    count. Null and empty texts have no tokens and a rate of 0. Without labels, all domains are equally likely.
    """
    if not targets or min(targets.values()) < 0 or sum(targets.values()) <= 0:
        raise ValueError(
            "Target weights must not be negative, and one must be positive."
        )
    posteriors = predict_domains(
        docs, fit_domains(docs, labels, list(targets), max_labelled)
    )
    rates = fit_rates(
        posteriors,
        [weight / sum(targets.values()) for weight in targets.values()],
        **fit_kwargs,
    )
    top_index = F.array_position("posterior", F.array_max("posterior")).cast("int")
    uniform_draw = lot(*DOC_KEY_COLUMNS, F.lit(seed))
    return rates.withColumns(
        {
            "domain": F.element_at(F.lit(list(targets)), top_index),
            "copies": F.floor(F.col("rate") + uniform_draw),
        }
    )


def fit_rates(
    posteriors: DataFrame,
    shares: list[float],
    size: float = 1.0,
    max_rate: float = float("inf"),
    tolerance: float = 1e-4,
    max_steps: int = 200,
) -> DataFrame:
    """Add a sampling ``rate`` in [0, ``max_rate``] that yields ``size`` times the corpus tokens in the given shares.

    Rates start uniform and are updated until every domain is within ``tolerance`` of its target, as a fraction of
    the total target tokens. If the targets are infeasible, fitting stops when progress stalls and logs the error.
    Rates are uncapped by default, so a scarce domain is upsampled as much as its target requires.
    """
    domains = range(len(shares))

    def tokens_per_domain(rate: Column) -> Column:
        tokens = rate * F.col("rows") * F.col("n_tokens")
        return F.array(
            *[F.zeroifnull(F.sum(tokens * F.col("posterior")[i])) for i in domains]
        )

    rate_cap = F.when(F.col("n_tokens") > 0, float(max_rate)).otherwise(0.0)
    initial_rate = F.least(F.lit(float(size)), rate_cap)
    state = checkpoint_df(
        posteriors.withColumns({"rate": initial_rate, "ahead": initial_rate})
    )
    state = state.coalesce(
        max(
            state.sparkSession.sparkContext.defaultParallelism,
            state.count() // ROWS_PER_TASK,
        )
    )
    available = state.agg(tokens_per_domain(F.lit(1.0))).first()[0]
    targets = [share * size * sum(available) for share in shares]
    abs_tolerance = tolerance * size * sum(available)
    previous, momentum_steps = [float("inf")] * len(shares), 0

    def loss(tokens: list[float]) -> float:
        return sum(
            (tokens[i] - targets[i]) ** 2 / max(available[i], 1.0) for i in domains
        )

    for step in range(1, max_steps + 1):
        current, extrapolated = state.agg(
            tokens_per_domain(F.col("rate")), tokens_per_domain(F.col("ahead"))
        ).first()
        max_error = max(abs(current[i] - targets[i]) for i in domains)
        if max_error <= abs_tolerance:
            break
        if (
            step == max_steps
            or max(abs(current[i] - previous[i]) for i in domains) <= max_error / 1000
        ):
            log.warning(
                "A domain misses its target by %.0f of %.0f tokens.",
                max_error,
                sum(targets),
            )
            break
        momentum_steps = momentum_steps + 1 if loss(current) < loss(previous) else 1
        previous = current
        # Errors are scaled by each domain's available tokens and rates are token-weighted, so step size 1 is safe.
        errors = [
            (extrapolated[i] - targets[i]) / max(available[i], 1.0) for i in domains
        ]
        gradient = reduce(add, [F.col("posterior")[i] * errors[i] for i in domains])
        updated = state.withColumn(
            "moved",
            F.greatest(F.lit(0.0), F.least(F.col("ahead") - gradient, rate_cap)),
        )
        lookahead = F.col("moved") + (F.col("moved") - F.col("rate")) * (
            (momentum_steps - 1) / (momentum_steps + 2)
        )
        state = updated.withColumns({"ahead": lookahead, "rate": F.col("moved")}).drop(
            "moved"
        )
        if step % STEPS_PER_CHECKPOINT == 0:
            state = checkpoint_df(state)
    # Checkpoint to block predicate pushdown: a filter on the rate would more than double in size per pending step.
    return checkpoint_df(state.drop("ahead"))


def apply_mixing(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs``, unchanged, according to its ``copies`` in the plan."""
    joined = skew_safe_join(
        wrap_rows(docs),
        plan.select(*DOC_KEY_COLUMNS, "copies"),
        DOC_KEY_COLUMNS,
        "inner",
    )
    remaining = F.explode(
        F.sequence(F.col("copies").cast("long"), F.lit(1), F.lit(-COPIES_PER_BLOCK))
    ).alias("left")
    block = F.array_repeat(
        F.lit(0), F.least("left", F.lit(COPIES_PER_BLOCK)).cast("int")
    )
    return (
        joined.filter("copies >= 1")
        .select("row", remaining)
        .select("row", F.explode(block))
        .select("row.*")
    )
