"""Exact Jaccard self-join on word shingles, using adaptive prefix filtering.

Under a global token order, two similar sets share at least one prefix token. If both prefixes are extended by m - 1
tokens, they share at least m (Wang, Li and Feng, "Can we beat the prefix filtering?", 2012). Each document uses the m
with the lowest estimated cost, and a pair is verified only if its prefix overlap reaches the bound for both prefixes.

In a cluster of near-duplicates, every pair would be a candidate. To avoid this, the documents in a posting list are
first compared with a few hub documents. The full join then covers only pairs that are not yet connected: it finds
every edge that could change a component and skips pairs within one. Counting links requires all edges, so that mode
verifies every candidate pair of distinct sets and weights it by the number of rows with each set.
"""

import math
from fractions import Fraction
from functools import cache, partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tillbook.llm.documents import (
    Materializer,
    sparse_left_join,
    scratch_tables,
    split_by_bloom_filter,
    wrap_rows,
)
from tillbook.llm.shingles import (
    BITMAP_WORDS,
    build_frequency_sketch,
    parity_bitmap,
    select_rarest_tokens,
    shingle_set,
)
from tillbook.llm.tasks import map_chunks
from tillbook.operators.checkpoints import checkpoint_df
from tillbook.operators.components import connected_components
from tillbook.operators.lookups import skew_safe_join

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
MAX_MATCHES = 6
# Reading one posting list entry costs about as much as verifying this many shingles.
SHINGLES_PER_ENTRY = 10
# Posting lists are probed in slices of about this many entries, so a long list can be spread across tasks.
SLICE_ENTRIES = 2000
POSTING_COLUMNS = ["doc_id", "size", "place", "alone", "matches"]
PAIR_COLUMNS = ["low", "high"]


def jaccard_components(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the component's smallest id) for each input row.

    Documents are linked if the Jaccard similarity of their shingle sets is at least ``min_similarity``, treated
    as an exact decimal. Shingles are compared by 64-bit hash; see ``shingle_set``. Text that is null or has no
    words yields an empty set and no links. Rows with the same id belong to the same component. Rows with a null
    id have no links and a null ``component_id``.

    ``count_links`` adds ``n_links``, the exact number of other rows linked to each row. The cost is then quadratic
    in the number of distinct sets in a cluster of near-duplicates.
    """
    threshold = Fraction(min_similarity).limit_denominator(1_000_000)
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need a word, and the similarity must be above 0 and at most 1."
        )
    data = F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("data")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), data)
    verify_args = texts, words, threshold
    with scratch_tables(docs.sparkSession) as materialize:
        prefixes = materialize(_build_prefixes(texts, words, threshold))
        valid_prefixes = prefixes.filter(
            F.col("doc_id").isNotNull() & (F.col("size") > 0)
        )
        canonical_docs = valid_prefixes.groupBy("digest").agg(
            F.min("doc_id").alias("original"), F.count("*").alias("rows")
        )
        duplicates = skew_safe_join(
            valid_prefixes.select("doc_id", "digest"), canonical_docs, ["digest"]
        ).filter("doc_id != original")
        duplicates = materialize(duplicates.drop("rows"))
        deduplicated = sparse_left_join(
            valid_prefixes, duplicates.distinct(), ["doc_id", "digest"]
        ).filter(F.col("original").isNull())
        postings = materialize(
            _apply_adaptive_prefix_filter(
                _build_shared_postings(deduplicated, threshold, materialize), threshold
            )
        )

        if count_links:
            similar_pairs = materialize(
                _verified(
                    materialize(
                        _find_all_candidates(
                            postings, canonical_docs, prefixes, threshold
                        )
                    ),
                    *verify_args,
                )
            )
            edges = similar_pairs.select(*PAIR_COLUMNS)
            doc_stats = skew_safe_join(
                prefixes, _count_links(similar_pairs, canonical_docs), ["digest"]
            )
            count_columns = {
                "n_links": F.zeroifnull(
                    F.when(F.col("doc_id").isNotNull(), F.col("n_links"))
                )
            }
        else:
            hub_pairs = materialize(_find_hub_candidates(postings, threshold))
            hub_components = connected_components(
                _verified(hub_pairs, *verify_args).select(*PAIR_COLUMNS)
            )
            remaining_pairs = materialize(
                _find_cross_component_candidates(
                    postings, hub_components, prefixes, threshold
                ).join(hub_pairs, PAIR_COLUMNS, "anti")
            )
            edges = (
                _verified(remaining_pairs, *verify_args)
                .select(*PAIR_COLUMNS)
                .union(hub_components)
            )
            doc_stats, count_columns = prefixes, {}
        components = connected_components(
            edges.union(duplicates.select("doc_id", "original"))
        )
        doc_stats = doc_stats.withColumns(
            {"n_shingles": F.col("size").cast("long"), **count_columns}
        )
        doc_counts = checkpoint_df(
            doc_stats.select("doc_id", "n_shingles", *count_columns)
        )
    labelled = doc_counts.join(components, F.col("doc_id") == F.col("node"), "left")
    return labelled.select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        *count_columns,
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Keep one unchanged row per component, the one with the smallest id. All rows with a null id are kept."""
    id_counts = (
        jaccard_components(docs, words, min_similarity)
        .groupBy("doc_id", "component_id")
        .count()
    )
    duplicate_ids = checkpoint_df(
        id_counts.filter("doc_id != component_id OR doc_id IS NOT NULL AND count > 1")
    )
    candidate_rows, unmatched_rows = split_by_bloom_filter(
        wrap_rows(docs), duplicate_ids, "doc_id"
    )
    joined = candidate_rows.join(duplicate_ids, "doc_id", "left")
    ranked = joined.withColumn(
        "rank", F.row_number().over(Window.partitionBy("doc_id").orderBy("variant"))
    )
    deduplicated = ranked.filter(
        "component_id IS NULL OR doc_id = component_id AND rank = 1"
    )
    return (
        deduplicated.select("row").union(unmatched_rows.select("row")).select("row.*")
    )


def _build_prefixes(texts: DataFrame, words: int, threshold: Fraction) -> DataFrame:
    """Compute the size, digest, bitmap and maximum-length prefix of each document's shingle set."""
    sketch = texts.sparkSession.sparkContext.broadcast(
        build_frequency_sketch(texts, words)
    )

    def build_prefix_row(doc_id: int, data: bytes) -> tuple:
        tokens = shingle_set(data, words)
        prefix = select_rarest_tokens(
            tokens,
            sketch.value,
            len(tokens) - math.ceil(threshold * len(tokens)) + MAX_MATCHES,
        )
        return (
            doc_id,
            len(tokens),
            xxh3_128_digest(tokens),
            parity_bitmap(tokens),
            prefix.view(np.int64),
        )

    schema = (
        "doc_id long, size int, digest binary, bitmap array<long>, prefix array<long>"
    )
    return map_chunks(
        texts, lambda rows: [build_prefix_row(*row) for row in rows], schema
    )


def _build_shared_postings(
    prefixes: DataFrame, threshold: Fraction, materialize: Materializer
) -> DataFrame:
    """Build postings for shared prefix tokens, with their position (``place``) and count of other postings (``others``).

    A token counts as shared only if two documents that contain it are in the same or adjacent size classes.
    """
    postings = prefixes.select(
        "doc_id", "size", F.posexplode("prefix").alias("place", "token")
    )
    size_class_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), _size_class(threshold) % 64
    )
    token_stats = postings.groupBy("token").agg(
        (F.count("*") - 1).alias("others"), F.bit_or(size_class_bit).alias("classes")
    )
    has_compatible_sizes = "bit_count(classes) <= others OR (classes & ((classes << 1) | (classes >>> 63))) != 0"
    token_stats = materialize(token_stats.filter(has_compatible_sizes).drop("classes"))
    return split_by_bloom_filter(postings, token_stats, "token")[0].join(
        token_stats, "token"
    )


def _apply_adaptive_prefix_filter(
    postings: DataFrame, threshold: Fraction
) -> DataFrame:
    """Truncate each document's prefix using the number of required ``matches`` with the lowest estimated cost.

    The cost is the number of posting list entries read, plus one verification per candidate. If a candidate needs
    m matches, there are at most entries / m candidates. ``alone`` counts the preceding unshared tokens. These count
    against the document's allowed mismatches, and tokens past that limit are pruned.
    """
    doc_window = Window.partitionBy("doc_id")
    max_mismatches = F.col("size") - _ceil_multiply(F.col("size"), threshold)
    costs = []
    for matches in range(1, MAX_MATCHES + 1):
        entry_count = F.sum(
            F.when(
                F.col("place") < max_mismatches + matches, F.col("others")
            ).otherwise(0)
        ).over(doc_window)
        cost = entry_count * (1 + F.col("size") / (SHINGLES_PER_ENTRY * matches))
        costs.append(F.struct(cost.alias("cost"), F.lit(matches).alias("matches")))
    unshared_count = (
        F.col("place") + 1 - F.dense_rank().over(doc_window.orderBy("place"))
    )
    annotated = postings.withColumns(
        {"matches": F.least(*costs)["matches"], "alone": unshared_count}
    )
    in_prefix = (F.col("place") < max_mismatches + F.col("matches")) & (
        F.col("alone") <= max_mismatches
    )
    return annotated.filter(in_prefix).select("token", *POSTING_COLUMNS)


def _find_hub_candidates(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Find candidate pairs with a hub: per token and size class, the document with the fewest unshared tokens."""
    hub = F.min_by(F.struct(*POSTING_COLUMNS), F.struct("alone", "doc_id")).alias("b")
    hubs = (
        postings.groupBy("token", _size_class(threshold)).agg(hub).select("token", "b")
    )
    return _filter_candidate_pairs(
        postings.select("token", F.struct(*POSTING_COLUMNS).alias("a")).join(
            hubs, "token"
        ),
        threshold,
    )


def _find_cross_component_candidates(
    postings: DataFrame, components: DataFrame, prefixes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find all candidate pairs across components. A posting list's largest component is left off the probe side.

    The smaller set in a pair allows only about half as many mismatches, so one of the two postings must be ``early``.
    Late postings probe only early slices, which avoids pairing up a large cluster that is just below the threshold.
    A document just outside a large cluster shares its prefix with every member, so a bitmap filter is also applied.
    """
    max_mismatches = F.col("size") - _ceil_multiply(
        F.col("size"), 2 * threshold / (1 + threshold)
    )
    is_early = (
        (F.col("alone") <= max_mismatches)
        & (F.col("place") < max_mismatches + F.col("matches"))
    ).alias("early")
    labelled = postings.join(components, F.col("doc_id") == F.col("node"), "left")
    labelled = labelled.select(
        "token",
        F.coalesce("component", "doc_id").alias("group"),
        is_early,
        *POSTING_COLUMNS,
    )
    group_sizes = labelled.groupBy("token", "group").agg(
        F.count("*").alias("count"), F.count_if("early").alias("early")
    )
    token_stats = group_sizes.groupBy("token").agg(
        F.max(F.struct("count", "group"))["group"].alias("largest"),
        F.count("*").alias("groups"),
        F.ceil(F.sum("early") / SLICE_ENTRIES).alias("early_slices"),
        F.ceil(F.sum(F.col("count") - F.col("early")) / SLICE_ENTRIES).alias(
            "late_slices"
        ),
    )
    shared_postings = skew_safe_join(
        labelled,
        token_stats.filter("groups > 1 AND early_slices > 0").drop("groups"),
        ["token"],
        "inner",
    )
    shared_postings = shared_postings.join(
        prefixes.select("doc_id", "size", "bitmap"), ["doc_id", "size"]
    )
    shared_postings = checkpoint_df(
        shared_postings.withColumn("a", F.struct(*POSTING_COLUMNS, "bitmap")).drop(
            *POSTING_COLUMNS, "bitmap"
        )
    )

    index_slice = F.expr(
        "if(early, pmod(hash(a.doc_id), early_slices), early_slices + pmod(hash(a.doc_id), late_slices))"
    )
    probe_slices = F.explode(
        F.expr("sequence(0L, early_slices + if(early, late_slices, 0) - 1)")
    )
    index_side = shared_postings.select(
        "token",
        index_slice.alias("slice"),
        F.col("group").alias("other_group"),
        F.col("a").alias("b"),
    )
    probe_side = shared_postings.filter("group != largest").select(
        "token", probe_slices.alias("slice"), "group", "largest", "a"
    )
    posting_pairs = probe_side.join(index_side, ["token", "slice"]).filter(
        "other_group = largest OR group < other_group"
    )
    hamming_distance = F.expr(
        " + ".join(
            f"bit_count(a.bitmap[{n}] ^ b.bitmap[{n}])" for n in range(BITMAP_WORDS)
        )
    )
    return _filter_candidate_pairs(
        posting_pairs.filter(
            hamming_distance
            <= F.expr("a.size + b.size") - 2 * _required_overlap(threshold)
        ),
        threshold,
    )


def _find_all_candidates(
    postings: DataFrame,
    canonical_docs: DataFrame,
    prefixes: DataFrame,
    threshold: Fraction,
) -> DataFrame:
    """Find all candidate pairs of distinct sets. An id with multiple sets is also paired with itself."""
    empty_components = postings.selectExpr(
        "doc_id AS node", "doc_id AS component"
    ).limit(0)
    shared_ids = canonical_docs.groupBy("original").count().filter("count > 1")
    return _find_cross_component_candidates(
        postings, empty_components, prefixes, threshold
    ).union(shared_ids.select("original", "original"))


def _count_links(similar_pairs: DataFrame, canonical_docs: DataFrame) -> DataFrame:
    """Compute the per-row ``n_links`` for each ``digest``: other rows with that set, plus rows with similar sets."""
    symmetric_edges_expr = (
        "stack(2, low_digest, high_digest, high_digest, low_digest) AS (own, digest)"
    )
    neighbours = (
        similar_pairs.filter("low_digest != high_digest")
        .selectExpr(symmetric_edges_expr)
        .distinct()
    )
    neighbour_counts = skew_safe_join(neighbours, canonical_docs, ["digest"]).select(
        "own", "rows"
    )
    link_counts = canonical_docs.selectExpr("digest", "`rows` - 1 AS n_links").union(
        neighbour_counts
    )
    return link_counts.groupBy("digest").agg(F.sum("n_links").alias("n_links"))


def _filter_candidate_pairs(posting_pairs: DataFrame, threshold: Fraction) -> DataFrame:
    """Reduce same-token postings ``a`` and ``b`` to the id pairs that pass the positional and prefix overlap filters."""
    a = F.col("a")
    b = F.col("b")
    overlap = _required_overlap(threshold)
    required_matches = F.least(a["matches"], b["matches"], overlap)
    for side in (a, b):
        max_mismatches = side["size"] - overlap
        posting_pairs = posting_pairs.filter(
            (F.greatest(side["alone"], F.lit(0)) <= max_mismatches)
            & (side["place"] < max_mismatches + required_matches)
        )
    ids = F.least(a["doc_id"], b["doc_id"]).alias("low"), F.greatest(
        a["doc_id"], b["doc_id"]
    ).alias("high")
    pairs = posting_pairs.filter(a["doc_id"] != b["doc_id"]).groupBy(*ids)
    return (
        pairs.agg((F.count("*") >= F.min(required_matches)).alias("enough"))
        .filter("enough")
        .drop("enough")
    )


def _verified(
    pairs: DataFrame, texts: DataFrame, words: int, threshold: Fraction
) -> DataFrame:
    """Return the pairs whose full shingle sets meet the similarity threshold, with their digests.

    Texts are shuffled instead of shingle sets because they are smaller.
    """

    def verify_pairs(rows: list[tuple]):
        get_shingles = cache(partial(shingle_set, width=words))
        for low, high, *pair_texts in rows:
            merged_tokens = np.sort(
                np.concatenate([get_shingles(data) for data in pair_texts])
            )
            overlap = int(np.count_nonzero(merged_tokens[1:] == merged_tokens[:-1]))
            if overlap and overlap >= threshold * (len(merged_tokens) - overlap):
                yield low, high, *(
                    xxh3_128_digest(get_shingles(data)) for data in pair_texts
                )

    joined = pairs
    for side in ("high", "low"):
        joined = joined.join(
            split_by_bloom_filter(texts.toDF(side, f"{side}_data"), pairs, side)[0],
            side,
        )
    schema = "low long, high long, low_digest binary, high_digest binary"
    return map_chunks(
        joined.select("low", "high", "low_data", "high_data"), verify_pairs, schema
    )


def _size_class(threshold: Fraction) -> Column:
    """Bucket set sizes on a log scale so that similar sets are at most one class apart."""
    return F.floor(F.log("size") / (0.001 - math.log(threshold))).cast("int")


def _required_overlap(threshold: Fraction) -> Column:
    """Return the minimum number of tokens that the sets of postings ``a`` and ``b`` must share."""
    return _ceil_multiply(
        F.col("a.size").cast("long") + F.col("b.size"), threshold / (1 + threshold)
    )


def _ceil_multiply(count: Column, share: Fraction) -> Column:
    scaled = count.cast("long") * share.numerator + (share.denominator - 1)
    return F.call_function("div", scaled, F.lit(share.denominator))
