"""Detect benchmark contamination in documents using approximate string matching.

An item that allows k edits is split into k + 1 seeds, so any match contains at least one exact seed. Aho-Corasick
finds the seeds, and the bit-parallel algorithm of Myers (1999) computes the edit distance around each hit.

Hits are verified in two stages. When seeds are grouped, any match must also contain a group of g seeds with fewer
than g edits. Each group fits in a machine word, so numpy can prefilter the hits in a vectorized pass. The few
remaining candidates are then verified against the full item.
"""

import math
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import batched, chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.characters import CharacterLookupTable, code_points, from_code_points
from tillbook.llm.documents import (
    DOC_KEY_COLUMNS,
    sparse_left_join,
    key_columns,
    wrap_rows,
)
from tillbook.llm.tasks import (
    Batches,
    arrow_schema,
    to_record_batch,
    map_batches,
    tuples_of,
)
from tillbook.operators.checkpoints import checkpoint_df

ERROR_RATE = 0.1
MIN_ITEM_CHARS = 20
SHARD_CHARS = 2_000_000
LEAK_SCHEMA = "doc_id long, variant int, item_id long, distance int"
GROUP_CHARS = 40
HIT_BATCH_SIZE = 20_000
# The prefilter compares code points modulo this value, which can cause false positives but never false negatives.
FOLDED_ALPHABET_SIZE = 128

SPACE = ord(" ")
_normalize_code_points = CharacterLookupTable(
    lambda char: ord(char) if char.isalnum() else SPACE
)


def normalize_text(text: str) -> str:
    """NFC-normalize and case-fold the text, collapse non-alphanumeric runs to single spaces, and trim it."""
    points = _normalize_code_points(
        code_points(unicodedata.normalize("NFC", text).casefold())
    )
    keep_mask = points != SPACE
    keep_mask[1:] |= points[:-1] != SPACE
    return from_code_points(points[keep_mask]).rstrip(" ")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_item_chars: int = MIN_ITEM_CHARS,
    shard_chars: int = SHARD_CHARS,
) -> DataFrame:
    """Return the document key, ``item_id`` and ``distance`` for each ``benchmark`` item found in a document.

    Both sides are first normalized with ``normalize_text``. An item of n characters matches if the document has
    a substring within Levenshtein distance ``floor(error_rate * n)``. Null texts never match. Items that are null
    or shorter than ``min_item_chars`` are ignored, since they are not evidence of contamination.

    The benchmark is sent to tasks in shards of about ``shard_chars`` characters, with one corpus scan per shard.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("The error rate must be at least 0 and below 1.")
    items_df = benchmark.select(
        F.col("item_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    items_df = items_df.dropna(subset="text").distinct()
    num_shards = max(
        1,
        math.ceil(
            (items_df.agg(F.sum(F.length("text"))).first()[0] or 0) / shard_chars
        ),
    )
    texts_df = docs.filter(F.col("text").isNotNull()).select(
        *key_columns(), F.make_valid_utf8("text")
    )
    leak_dfs = []
    for shard_id in range(num_shards):
        shard_items = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard_id
        ).collect()
        patterns = [(item_id, normalize_text(text)) for item_id, text in shard_items]
        patterns = [
            pattern for pattern in patterns if len(pattern[1]) >= max(1, min_item_chars)
        ]
        leak_dfs.append(
            checkpoint_df(
                map_batches(
                    texts_df,
                    partial(_scan, patterns, error_rate, arrow_schema(LEAK_SCHEMA)),
                    LEAK_SCHEMA,
                )
            )
        )
    return reduce(DataFrame.unionByName, leak_dfs)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, **match_options
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, sorted ``item_ids`` and the minimum ``distance`` for each input row.

    ``match_options`` are passed to ``find_leaks``. Each row is evaluated on its own text, even if ids repeat.
    """
    item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
    leaks_by_doc = find_leaks(docs, benchmark, **match_options).groupBy(
        F.struct(*DOC_KEY_COLUMNS).alias("key")
    )
    keys_df = docs.select(F.struct(*key_columns()).alias("key"))
    return keys_df.join(
        leaks_by_doc.agg(item_ids, F.min("distance").alias("distance")), "key", "left"
    ).select(
        "key.doc_id",
        F.col("distance").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        "distance",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **match_options
) -> DataFrame:
    """Drop rows that contain a benchmark item, leaving the remaining rows unchanged."""
    key = F.struct(*DOC_KEY_COLUMNS).alias("key")
    leaks_df = (
        find_leaks(docs, benchmark, **match_options)
        .select(key, F.lit(True).alias("leaks"))
        .distinct()
    )
    return (
        sparse_left_join(wrap_rows(docs).select(key, "row"), leaks_df, ["key"])
        .filter(F.col("leaks").isNull())
        .select("row.*")
    )


def myers_distances(matches: Iterable, last_bit, length) -> Iterator:
    """For each text position, yield the minimum edit distance between the pattern and a substring ending there.

    ``matches`` holds one bitmask per text character, marking its positions in the pattern. All values are either
    Python integers, for one pattern of any length, or uint64 arrays, to vectorize over many short patterns.
    """
    full_mask = (last_bit << 1) - 1
    vert_pos = full_mask
    vert_neg = full_mask & 0
    distance = length
    for match_mask in matches:
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        distance = (
            distance + ((horiz_pos & last_bit) != 0) - ((horiz_neg & last_bit) != 0)
        )
        vert_neg = (horiz_pos << 1) & diag_zero & full_mask
        vert_pos = ((horiz_neg << 1) | ~((horiz_pos << 1) | diag_zero)) & full_mask
        yield distance


class _ItemIndex:
    """Seed index over benchmark items, with the metadata needed to verify hits."""

    def __init__(self, patterns: list[str], error_rate: float):
        self.patterns = patterns
        self.budgets = [math.floor(len(pattern) * error_rate) for pattern in patterns]
        self.pieces = ahocorasick.Automaton()
        groups, postings_by_seed = [], defaultdict(list)
        for item_idx, (pattern, max_edits) in enumerate(
            zip(patterns, self.budgets, strict=True)
        ):
            boundaries = [
                len(pattern) * i // (max_edits + 1) for i in range(max_edits + 2)
            ]
            for seed_spans in batched(
                pairwise(boundaries), max(1, GROUP_CHARS // (boundaries[1] + 1))
            ):
                group_start = seed_spans[0][0]
                for start, end in seed_spans:
                    postings_by_seed[pattern[start:end]].append(
                        (len(groups), end - 1 - group_start)
                    )
                groups.append(
                    (
                        item_idx,
                        group_start,
                        min(seed_spans[-1][1] - group_start, GROUP_CHARS),
                        len(seed_spans) - 1,
                    )
                )
        for seed, postings in postings_by_seed.items():
            self.pieces.add_word(seed, postings)
        self.pieces.make_automaton()
        self.groups = np.array(groups)
        self.masks = np.zeros((len(groups), FOLDED_ALPHABET_SIZE), np.uint64)
        for group_idx, (item_idx, group_start, length, _) in enumerate(groups):
            char_codes = (
                code_points(patterns[item_idx][group_start : group_start + length])
                % FOLDED_ALPHABET_SIZE
            )
            np.bitwise_or.at(
                self.masks[group_idx],
                char_codes,
                1 << np.arange(length, dtype=np.uint64),
            )

    def search(self, texts: list[str]) -> Iterator[tuple[int, int, int]]:
        """Yield the text index, item index and edit distance of every match."""
        joined_text = "\n".join(texts)
        text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        char_codes = code_points(joined_text) % FOLDED_ALPHABET_SIZE
        hits = (
            (end, *posting)
            for end, postings in self.pieces.iter(joined_text)
            for posting in postings
        )
        candidates = defaultdict(set)
        for hit_batch in batched(hits, HIT_BATCH_SIZE):
            for end, item_idx, item_start in self._promising(
                char_codes, np.array(hit_batch)
            ).tolist():
                text_idx = int(np.searchsorted(text_offsets, end, "right")) - 1
                candidates[text_idx, item_idx].add(
                    item_start - int(text_offsets[text_idx])
                )
        for (text_idx, item_idx), item_starts in candidates.items():
            distance = self._distance(texts[text_idx], item_idx, sorted(item_starts))
            if distance <= self.budgets[item_idx]:
                yield text_idx, item_idx, distance

    def _promising(self, char_codes: np.ndarray, hits: np.ndarray) -> np.ndarray:
        """Return the seed end offset, item index and estimated item start for hits whose seed group matches."""
        end, group_idx, offset_in_group = hits.T
        item_idx, group_start, length, max_edits = self.groups[group_idx].T
        window_start = end - offset_in_group - max_edits
        steps = range((length + 2 * max_edits).max())
        matches = (
            self.masks[group_idx, char_codes.take(window_start + step, mode="clip")]
            for step in steps
        )
        length = length.astype(np.uint64)
        min_distances = reduce(
            np.minimum, myers_distances(matches, 1 << (length - 1), length)
        )
        return np.column_stack([end, item_idx, end - offset_in_group - group_start])[
            min_distances <= max_edits
        ]

    def _distance(self, text: str, item_idx: int, item_starts: list[int]) -> int:
        pattern = self.patterns[item_idx]
        max_edits = self.budgets[item_idx]
        windows = []
        for item_start in item_starts:
            start = max(0, item_start - max_edits)
            if windows and start <= windows[-1][1]:
                start = windows.pop()[0]
            windows.append((start, item_start + len(pattern) + max_edits))
        masks = defaultdict(int)
        for position, char in enumerate(pattern):
            masks[char] |= 1 << position
        compute_distances = partial(
            myers_distances, last_bit=1 << (len(pattern) - 1), length=len(pattern)
        )
        return min(
            chain.from_iterable(
                compute_distances(map(masks.__getitem__, text[start:end]))
                for start, end in windows
            )
        )


def _scan(
    items: list[tuple], error_rate: float, layout: pa.Schema, batches: Batches
) -> Batches:
    index = _ItemIndex([pattern for _, pattern in items], error_rate)
    for rows in map(tuples_of, batches):
        matches = (
            index.search([normalize_text(text) for *_, text in rows]) if items else []
        )
        if leaks := [
            (*rows[text_idx][:2], items[item_idx][0], distance)
            for text_idx, item_idx, distance in matches
        ]:
            yield to_record_batch(zip(*leaks, strict=True), layout)
