"""Count the BPE tokens in every prefix of a text using dynamic programming.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair re-encodes to the same two
tokens (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). So exactly one of the tokens ending at a
position is compatible with the last token of the preceding prefix, and ``count[i] = count[i - len(token)] + 1``.
"""

import json
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from tillbook.llm.characters import CharacterLookupTable, code_points, from_code_points

# Supported tokenizers apply these normalizers, then pre-tokenize the text into pieces that are encoded independently.
NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
CONTRACTIONS = r"'s|'t|'re|'ve|'m|'ll|'d"
PRETOKENIZER_PATTERN = CONTRACTIONS + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
SPACE, LETTER, DIGIT, OTHER = range(4)
# A base character plus any combining marks and Hangul vowels and finals that normalization may compose with it.
GRAPHEME_PATTERN = regex.compile(r".[\p{M}\u1160-\u11ff]*", regex.DOTALL)
# The only character that expands to multiple code points when lowercased.
DOTTED_CAPITAL_I = "İ"
MAX_CACHE_ENTRIES = 500_000


class _BoundedCache(dict):
    """Memoizes a function, clearing the cache when it reaches ``MAX_CACHE_ENTRIES``."""

    def __init__(self, function):
        self._function = function

    def __missing__(self, key):
        if len(self) >= MAX_CACHE_ENTRIES:
            self.clear()
        value = self[key] = self._function(key)
        return value


class PieceCounter:
    """Counts the tokens in every prefix of a piece, reusing work when consecutive pieces share a prefix."""

    def __init__(self, merges: list, eow_suffix: str):
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        unprintable = [byte for byte in range(256) if byte not in printable]
        alphabet = {byte: chr(byte) for byte in printable} | {
            byte: chr(256 + i) for i, byte in enumerate(unprintable)
        }
        # Token ids are assigned in order: single bytes, their end-of-word (EOW) variants, then merges by rank.
        vocab = {
            alphabet[byte] + eow_suffix * is_eow: byte + 256 * is_eow
            for is_eow in (0, 1)
            for byte in range(256)
        }
        tokens = [(bytes([byte]), is_eow) for is_eow in (0, 1) for byte in range(256)]
        self._parts, self._merged = [None] * 512, {}
        for left, right in (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ):
            pair = vocab.get(left), vocab.get(right)
            if None not in pair and self._stay_apart(*pair):
                vocab[left + right] = self._merged[pair] = len(tokens)
                tokens.append(
                    (tokens[pair[0]][0] + tokens[pair[1]][0], tokens[pair[1]][1])
                )
                self._parts.append(pair)
        self._tokens = {token: token_id for token_id, token in enumerate(tokens)}
        self._beginnings = {
            data[:end] for data, _ in tokens for end in range(1, len(data) + 1)
        }
        self._may_follow = _BoundedCache(
            lambda pair: pair < 0 or self._stay_apart(*divmod(pair, len(tokens)))
        )
        self._endings = _BoundedCache(self._tokens_ending)
        # DP state for the latest piece. Each prefix stores its last token and token count when inside a word,
        # its token count as a complete word, and its longest suffix that is also a token prefix.
        self._piece = b""
        self._table = [(-1, 0, 0, b"")]
        self._steps = array("i")

    def steps(self, pieces: list[bytes]) -> Iterator[bytes]:
        """Yield the per-byte token count deltas for each of the sorted ``pieces``, packed as 32-bit integers."""
        prefixes = (
            np.array([self._piece, *pieces], "S16").view(np.uint8).reshape(-1, 16)
        )
        matches = (prefixes[1:] == prefixes[:-1]) & (prefixes[1:] != 0)
        for piece, prefix_len in zip(
            pieces, matches.cumprod(1, np.int8).sum(1).tolist(), strict=True
        ):
            self._extend(piece, prefix_len)
            yield bytes(4 * len(piece)) if piece.isspace() else self._steps.tobytes()

    def count(self, piece: bytes) -> int:
        prefix_len = max_prefix_len = min(len(piece), len(self._piece))
        while not piece.startswith(self._piece[:prefix_len]):
            prefix_len = max(0, 2 * prefix_len - max_prefix_len - 1)
        self._extend(piece, prefix_len)
        return self._table[-1][2]

    def _extend(self, piece: bytes, prefix_len: int) -> None:
        """Fill the DP table for a piece that shares its first ``prefix_len`` bytes with the previous piece."""
        table = self._table
        deltas = self._steps
        is_compatible = self._may_follow
        vocab_size = len(self._parts)
        del table[prefix_len + 1 :], deltas[prefix_len:]
        _, _, prev_count, suffix = table[-1]
        for end in range(prefix_len, len(piece)):
            suffix, inner_tokens, eow_tokens = self._endings[
                suffix + piece[end : end + 1]
            ]
            for token_id, offset in eow_tokens:
                if is_compatible[table[offset][0] * vocab_size + token_id]:
                    break
            eow_count = table[offset][1] + 1
            for token_id, offset in inner_tokens:
                if is_compatible[table[offset][0] * vocab_size + token_id]:
                    break
            table.append((token_id, table[offset][1] + 1, eow_count, suffix))
            deltas.append(eow_count - prev_count)
            prev_count = eow_count
        self._piece = piece

    def _tokens_ending(self, data: bytes) -> tuple:
        """Return the longest suffix of ``data`` that is a token prefix, and the inner and EOW tokens that end it."""
        if data not in self._beginnings:
            return self._endings[data[1:]]
        candidates = [], []
        for start in range(len(data)):
            for is_eow in (0, 1):
                if (data[start:], is_eow) in self._tokens:
                    candidates[is_eow].append(
                        (self._tokens[data[start:], is_eow], start - len(data))
                    )
        return data, *candidates

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge crosses the boundary between two tokens, by undoing their merges in reverse order."""
        rank_limit = len(self._parts)
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if max(left, right) < 512:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                # Merges of equal rank apply left to right, so the one across the boundary wins a tie.
                rank_limit = right + 1
                right = self._parts[right][0]
        return False


class PrefixCounter:
    """Counts the tokens in every prefix of a text, given a ``tokenizers`` BPE config with an end-of-word suffix."""

    def __init__(self, tokenizer_json: str):
        settings = parse_tokenizer_settings(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._normalize = lru_cache(1 << 12)(tokenizer.normalizer.normalize_str)
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._pieces = PieceCounter(
            settings["model"]["merges"], settings["model"]["end_of_word_suffix"]
        )
        special_patterns = [
            re.escape(token["content"]) for token in settings["added_tokens"]
        ]
        self._special = re.compile("|".join(special_patterns) or "(?!)")
        self._lowered = CharacterLookupTable(
            lambda character: ord(self._normalize(character))
        )
        self._kinds = CharacterLookupTable(self._kind)

    def tables(self, texts: list[str]) -> list[np.ndarray]:
        """For each text, return the token counts of ``text[:0]``, ``text[:1]`` and so on up to the full text."""
        segments = [segment for text in texts for segment in self._parts(text)]
        normalized = [self._normal_form(segment) for segment, _ in segments]
        joined = "".join(f"{text} " for text, _, _ in normalized)
        starts, counts = self._count(joined)
        tables = []
        chunks = [np.zeros(1, np.int32)]
        offset = 0
        for (_, special_len), (text, ends, divergent_prefixes) in zip(
            segments, normalized, strict=True
        ):
            table = counts[offset : offset + len(text) + 1][ends] - counts[offset]
            for index, common_len, suffix in divergent_prefixes:
                table[index] = (
                    self._count_detour(
                        joined, starts, counts, offset + common_len, suffix
                    )
                    - counts[offset]
                )
            if special_len:
                table[-1] = table[-1 - special_len] + 1
            chunks.append(table[1:] + chunks[-1][-1])
            if not special_len:
                tables.append(np.concatenate(chunks))
                del chunks[1:]
            offset += len(text) + 1
        return tables

    def _parts(self, text: str) -> list[tuple[str, int]]:
        """Split the text after each special token into (segment, length of its trailing special token) pairs."""
        matches = list(self._special.finditer(text))
        spans = pairwise([0, *(match.end() for match in matches), len(text)])
        lengths = [*(len(match[0]) for match in matches), 0]
        return [
            (text[start:end], length)
            for (start, end), length in zip(spans, lengths, strict=True)
        ]

    def _normal_form(self, text: str) -> tuple[str, slice | list[int], list[tuple]]:
        """Return the normalized text, each prefix's end offset in it, and the prefixes that normalize differently."""
        if unicodedata.is_normalized("NFC", text) and DOTTED_CAPITAL_I not in text:
            return from_code_points(self._lowered(code_points(text))), slice(None), []
        clusters, ends, divergent_prefixes = [], [0], []
        for cluster in GRAPHEME_PATTERN.findall(text):
            common_len = ends[-1]
            clusters.append(self._normalize(cluster))
            for length in range(1, len(cluster) + 1):
                suffix = self._normalize(cluster[:length])
                if not clusters[-1].startswith(suffix):
                    divergent_prefixes.append((len(ends), common_len, suffix))
                ends.append(common_len + min(len(suffix), len(clusters[-1])))
        return "".join(clusters), ends, divergent_prefixes

    def _count(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return a normalized text's piece offsets and prefix token counts, processing each distinct piece once."""
        classes = self._kinds(code_points(text)).astype(np.int8)
        is_boundary = np.concatenate(
            [[True], (classes[1:] != classes[:-1]) | (classes[1:] == DIGIT), [True]]
        )
        contractions = [
            match.span()
            for match in re.finditer(CONTRACTIONS, text)
            if is_boundary[match.start()]
        ]
        for start, end in contractions:
            is_boundary[start + 1], is_boundary[end] = False, True
        starts = np.flatnonzero(is_boundary)
        data = np.frombuffer(f"{text} ".encode(), np.uint8)
        offsets = np.flatnonzero(data & 0xC0 != 0x80)
        buffers = [None, pa.py_buffer(offsets[starts]), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(starts) - 1, buffers
        ).dictionary_encode()
        order = pc.sort_indices(pieces.dictionary).to_numpy()
        deltas = pa.array(
            self._pieces.steps(pieces.dictionary.take(order).to_pylist()),
            pa.large_binary(),
        )
        deltas = deltas.take(np.argsort(order)).take(pieces.indices)
        counts = np.zeros(len(data), np.int32)
        np.cumsum(
            np.frombuffer(deltas.buffers()[2], np.int32, len(data) - 1), out=counts[1:]
        )
        counts = counts[offsets]
        for start, end in contractions:
            # An incomplete contraction, such as "'r" from "'re", splits into two single-byte pieces.
            counts[start + 2 : end] = counts[start] + 2
        return starts, counts

    def _count_detour(
        self,
        text: str,
        starts: np.ndarray,
        counts: np.ndarray,
        common_len: int,
        suffix: str,
    ) -> int:
        """Count the tokens in ``text[:common_len] + suffix``. Only the last few characters can split differently."""
        start = starts[np.searchsorted(starts, max(common_len - 3, 0), "right") - 1]
        tail_start = common_len - 4 if common_len - start > 8 else start
        tail = text[tail_start:common_len] + suffix
        pieces = [
            (text[start:tail_start] if lo == 0 else "") + tail[lo:hi]
            for _, (lo, hi) in self._split(tail)
        ]
        return counts[start] + sum(
            self._pieces.count(piece.encode()) for piece in pieces
        )

    def _kind(self, character: str) -> int:
        """Classify a character using the tokenizer, whose Unicode version may differ from Python's."""
        if not self._split(character):
            return SPACE
        if len(self._split(f"a{character}")) == 1:
            return LETTER
        return OTHER if len(self._split(f"!{character}")) == 1 else DIGIT


def parse_tokenizer_settings(tokenizer_json: str) -> dict:
    settings = json.loads(tokenizer_json)
    splitters = (settings["pre_tokenizer"] or {}).get("pretokenizers", [])
    if (
        (settings["normalizer"] or {}).get("normalizers") != NORMALIZERS
        or [splitter.get("pattern", splitter["type"]) for splitter in splitters]
        != [{"Regex": PRETOKENIZER_PATTERN}, "ByteLevel"]
        or not settings["model"].get("end_of_word_suffix")
    ):
        raise ValueError(
            "Only lower-casing byte-level BPE tokenizers with word ends are supported."
        )
    return settings
