"""Hash word shingles to 64-bit tokens and define a global token order by ascending frequency."""

from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from tillbook.llm.tasks import (
    Batches,
    arrow_schema,
    to_record_batch,
    map_batches,
    tuples_of,
)
from tillbook.operators.layout import estimate_size_bytes

# The frequency sketch has one counter per BYTES_PER_COUNTER bytes of stored text, clamped to these bounds.
BYTES_PER_COUNTER = 32
MIN_COUNTERS = 1 << 12
MAX_COUNTERS = 1 << 23
SKETCH_SLICES = 256
BITMAP_WORDS = 8
SKETCH_SLICE_SCHEMA = "slice int, counts binary"
# 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(data: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct hashes of all ``width``-word shingles. A shorter text forms a single shingle.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased.
    """
    word_hashes = np.fromiter(map(xxh3_64_intdigest, data.lower().split()), np.uint64)
    n_shingles = max(1, len(word_hashes) - width + 1)
    tokens = word_hashes[:n_shingles]
    for offset in range(1, min(width, len(word_hashes))):
        tokens = (tokens ^ (tokens >> 29)) * HASH_MULTIPLIER + word_hashes[
            offset : offset + n_shingles
        ]
    tokens = np.sort(tokens)
    return np.concatenate([tokens[:1], tokens[1:][tokens[1:] != tokens[:-1]]])


def parity_bitmap(tokens: np.ndarray) -> np.ndarray:
    """Build a bitmap in which each token flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of their sets' symmetric difference.
    """
    flips = np.bincount(
        (tokens >> 32).view(np.int64) % (64 * BITMAP_WORDS), minlength=64 * BITMAP_WORDS
    )
    return np.packbits(flips & 1).view(np.int64)


def build_frequency_sketch(texts: DataFrame, width: int) -> np.ndarray:
    """Build an array of approximate document frequencies, indexed by each token's low bits.

    Hash collisions inflate the counts. This can make the token order less selective, but never affects correctness.
    """
    target_size = min(
        max(estimate_size_bytes(texts) // BYTES_PER_COUNTER, MIN_COUNTERS), MAX_COUNTERS
    )
    n_counters = 1 << (target_size - 1).bit_length()
    schema = arrow_schema(SKETCH_SLICE_SCHEMA)

    def count_tokens(batches: Batches) -> Batches:
        counts = np.zeros(n_counters, np.uint32)
        for batch in batches:
            tokens = np.concatenate(
                [shingle_set(data, width) for data in batch["data"].to_pylist()]
            )
            np.add.at(counts, tokens.view(np.int64) & (n_counters - 1), np.uint32(1))
        yield from _packed(dict(enumerate(counts.reshape(SKETCH_SLICES, -1))), schema)

    def merge_counts(batches: Batches) -> Batches:
        sums = {}
        for batch in batches:
            for slice_id, counts in tuples_of(batch):
                sums[slice_id] = sums.get(slice_id, 0) + _unpack_counters(
                    counts, n_counters
                )
        yield from _packed(sums, schema)

    partial_counts = map_batches(
        texts.select("data"), count_tokens, SKETCH_SLICE_SCHEMA
    )
    sketch = np.zeros((SKETCH_SLICES, n_counters // SKETCH_SLICES), np.uint32)
    for slice_id, counts in map_batches(
        partial_counts.repartition("slice"), merge_counts, SKETCH_SLICE_SCHEMA
    ).collect():
        sketch[slice_id] = _unpack_counters(counts, n_counters)
    return sketch.ravel()


def select_rarest_tokens(
    tokens: np.ndarray, sketch: np.ndarray, limit: int
) -> np.ndarray:
    """Return the ``limit`` least frequent of the sorted ``tokens``, ordered by sketch count and then by token."""
    sort_keys = sketch[tokens.view(np.int64) & (len(sketch) - 1)].astype(
        np.int64
    ) << 31 | np.arange(len(tokens))
    return tokens[np.sort(sort_keys)[:limit] & ((1 << 31) - 1)]


def _packed(slices: dict[int, np.ndarray], schema: pa.Schema) -> Batches:
    """Serialize the nonzero sketch slices, splitting counters into byte planes so that small counts compress well."""
    nonzero_slices = (
        (slice_id, counts) for slice_id, counts in slices.items() if counts.any()
    )
    for chunk in batched(nonzero_slices, 16):
        planes = [
            counts.view(np.uint8).reshape(-1, 4).T.tobytes() for _, counts in chunk
        ]
        yield to_record_batch(
            [
                [slice_id for slice_id, _ in chunk],
                [pa.compress(data, "zstd", True) for data in planes],
            ],
            schema,
        )


def _unpack_counters(data: bytes, n_counters: int) -> np.ndarray:
    planes = np.frombuffer(
        pa.decompress(data, 4 * n_counters // SKETCH_SLICES, "zstd"), np.uint8
    )
    return planes.reshape(4, -1).T.copy().view(np.uint32).ravel()
