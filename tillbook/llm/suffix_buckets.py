"""Per-document and per-bucket suffix algorithms for finding duplicate byte substrings."""

from collections.abc import Iterator

import numpy as np

BLOCK_BYTES = 1 << 16
# Odd multipliers with well-mixed bits; the first is 2^64 divided by the golden ratio.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
FINISHER = np.uint64(0xBF58476D1CE4E5B9)
LOW_BITS_MASK = np.uint64((1 << 32) - 1)


def anchor_bytes(length: int) -> int:
    """Return the anchor n-gram size, a power of two, for windows of ``length`` bytes."""
    return 1 << (max(length // 3, 1).bit_length() - 1)


def find_anchors(data: bytes, length: int) -> np.ndarray:
    """Return a matrix with one column per anchor: position, first window start, last window end and fingerprint.

    The anchor of a ``length``-byte window is its minimizer: the n-gram of size ``anchor_bytes`` with the smallest
    hash. Identical windows therefore have the same anchor offset, and adjacent windows usually share an anchor.
    """
    anchors = [np.empty((4, 0), np.int64)]
    ngrams_per_window = length - anchor_bytes(length) + 1
    for offset in range(0, len(data) - length + 1, BLOCK_BYTES):
        hashes = _hash_ngrams(
            data[offset : offset + BLOCK_BYTES + length - 1], anchor_bytes(length)
        )
        minimizers = hashes & ~LOW_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while span < ngrams_per_window:
            step = min(span, ngrams_per_window - span)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            span = span + step
        bounds = np.concatenate(
            [
                [0],
                np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1,
                [len(minimizers)],
            ]
        )
        positions = (minimizers[bounds[:-1]] & LOW_BITS_MASK).view(np.int64)
        bounds += offset
        anchors.append(
            [
                positions + offset,
                bounds[:-1],
                bounds[1:] + (length - 1),
                hashes[positions].view(np.int64),
            ]
        )
    return np.concatenate(anchors, axis=1)


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a digit matrix lexicographically (Bentley and Sedgewick, 1997).

    Each range is partitioned three ways around a pivot digit; only rows equal to the pivot advance to the next
    digit. All unsorted ranges are partitioned in the same pass.
    """
    order = np.arange(len(keys))
    positions = np.arange(len(keys))
    range_ids = np.zeros(len(keys), int)
    depths = np.zeros(len(keys), int)
    rng = np.random.default_rng(0)
    while len(positions):
        starts = np.flatnonzero(np.diff(range_ids, prepend=-1))
        sizes = np.diff(starts, append=len(range_ids))
        digits = keys[order[positions], depths]
        pivots = np.repeat(digits[starts + rng.integers(sizes)], sizes)
        range_ids = (
            3 * np.repeat(np.arange(len(starts)), sizes)
            + (digits >= pivots)
            + (digits > pivots)
        )
        perm = np.argsort(range_ids, kind="stable")
        order[positions], range_ids, depths = (
            order[positions][perm],
            range_ids[perm],
            (depths + (digits == pivots))[perm],
        )
        unsorted = (np.bincount(range_ids)[range_ids] > 1) & (depths < keys.shape[1])
        positions = positions[unsorted]
        range_ids = range_ids[unsorted]
        depths = depths[unsorted]
    return order


class SortedStrings:
    """Sort ranks and longest common prefix (LCP) array for a list of byte strings."""

    def __init__(self, strings: list[bytes]):
        self.lengths = np.fromiter(map(len, strings), int)
        width = 8 * (self.lengths.max() // 8 + 1)
        padded = np.array(strings, f"S{width}").view(np.uint8).reshape(-1, width)
        order = multikey_quicksort(
            np.column_stack([padded.view(">u8"), self.lengths.astype(np.uint64)])
        )
        mismatches = padded[order[1:]] != padded[order[:-1]]
        mismatches[:, -1] = True
        min_lengths = np.minimum(self.lengths[order[1:]], self.lengths[order[:-1]])
        self._common = np.concatenate(
            [[-1], np.minimum(mismatches.argmax(1), min_lengths)]
        )
        self._ranks = np.argsort(order)

    def intervals(self, depth: int) -> np.ndarray:
        """Return each string's 1-based LCP interval ID; strings in an interval share their first ``depth`` bytes."""
        return np.cumsum(self._common < depth)[self._ranks]


def compare_windows(
    suffixes: list[bytes], left_contexts: list[bytes], length: int
) -> Iterator[tuple]:
    """Find duplicate windows among a bucket's anchored suffixes; ``left_contexts`` are the bytes before each anchor.

    For each offset from window start to anchor, yield the offset, the indices of suffixes whose window is duplicated
    within the bucket, and one representative index for each window that may also occur in another bucket.
    """
    forward = SortedStrings(suffixes)
    backward = SortedStrings([context[::-1] for context in left_contexts])
    for offset in range(backward.lengths.max() + 1):
        candidates = np.flatnonzero(
            (backward.lengths >= offset) & (forward.lengths >= length - offset)
        )
        fwd_ids = forward.intervals(length - offset)
        window_ids = (
            fwd_ids[candidates] * (len(left_contexts) + 1)
            + backward.intervals(offset)[candidates]
        )
        _, first_idx, inverse, counts = np.unique(
            window_ids, return_index=True, return_inverse=True, return_counts=True
        )
        distinct = candidates[first_idx]
        yield offset, candidates[counts[inverse] > 1], distinct[
            (fwd_ids[distinct] == 1) | (fwd_ids[distinct] == fwd_ids.max())
        ]


def _hash_ngrams(data: bytes, size: int) -> np.ndarray:
    span = min(size, 8)
    hashes = np.ndarray(len(data) - span + 1, f"<u{span}", data, strides=1).astype(
        np.uint64
    )
    while span < size:
        left_hashes = hashes[:-span] * MULTIPLIER
        hashes = (left_hashes ^ (left_hashes >> 32)) + hashes[span:]
        span = 2 * span
    return hashes * FINISHER
