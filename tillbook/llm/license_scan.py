"""License statement detection using conditional compression.

A text block that contains a template compresses better when that template is used as the zstandard dictionary.
Templates are ranked by bytes saved, and the top candidates are verified against the block with a word-level diff.
"""

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import lru_cache
from itertools import count
from typing import NamedTuple

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.documents import select_texts
from tillbook.llm.license_templates import (
    CATEGORIES,
    CUES,
    DECISIVE_WORDS,
    LICENSES,
    Template,
    default_templates,
)
from tillbook.llm.tasks import map_chunks

MIN_SIMILARITY = 0.8
# Minimum bytes saved per template byte for a template to be a candidate. A license name can be too short to save
# any, so templates that appear verbatim in the block are also candidates.
MIN_COMPRESSION_GAIN = 0.1
COMPRESSION_LEVEL = 12
WORD_PATTERN = re.compile(r"\d+(?:\.\d+)+|[^\W_]+")
FIELD_PATTERN = re.compile(r"\w+[^\w:=]*[:=]")
SENTENCE_END_PATTERN = re.compile(r"[.!?;]\s")
# Matches "not" in the same sentence, followed by at most one word and an optional lead-in such as "under the".
NEGATION_PATTERN = re.compile(
    r"\bnot{0}(\w+{0})?((under|the|terms|of|an?){0})*\Z".format(r"[^\w.!?;]+"),
    re.IGNORECASE,
)
NEGATION_LOOKBACK_CHARS = 200
FINDINGS_SCHEMA = (
    "array<struct<license: string, start: int, end: int, bytes_saved: int, similarity: double, "
    "missing_words: array<string>, added_words: array<string>>>"
)


class Finding(NamedTuple):
    license: str
    start: int
    end: int
    bytes_saved: int
    similarity: float
    missing_words: list[str]
    added_words: list[str]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    cues: Sequence[str] = CUES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return ``doc_id``, sorted ``licenses``, their strictest ``category`` and ``findings`` for each input row.

    A finding records a statement's character span and the words that differ from the template. Case, punctuation
    and line breaks are ignored. A match requires word similarity of at least ``min_similarity`` and no difference
    in version, name or negation. When findings overlap, the one with more matching text is kept, with ties broken
    by bytes saved. Null and empty texts have no findings and the category ``none``. Licenses defined only by
    custom templates have the category ``other``.

    Punctuation is checked only to avoid false positives in ordinary prose: a field such as "License: MIT" requires
    a colon or an equals sign, and a two-word name must not cross a sentence boundary.
    """
    scanner_args = (
        tuple(default_templates() if templates is None else templates),
        tuple(cues),
        min_similarity,
    )

    def scan_chunk(rows: list[tuple]) -> list[tuple]:
        scanner = _get_scanner(*scanner_args)
        return [(doc_id, scanner.findings(text)) for doc_id, text in rows]

    licenses = F.array_sort(F.array_distinct("findings.license"))
    category = F.when(F.size("findings") == 0, "none")
    for category_name in CATEGORIES:
        license_ids = [
            name
            for name, (license_category, _) in LICENSES.items()
            if license_category == category_name
        ]
        category = category.when(
            F.arrays_overlap(licenses, F.lit(license_ids)), category_name
        )
    scanned = map_chunks(
        select_texts(docs), scan_chunk, f"doc_id long, findings {FINDINGS_SCHEMA}"
    )
    return scanned.select(
        "doc_id",
        licenses.alias("licenses"),
        category.otherwise("other").alias("category"),
        "findings",
    )


class _Scanner:
    def __init__(
        self, templates: Sequence[Template], cues: Sequence[str], min_similarity: float
    ):
        self.min_similarity = min_similarity
        self.cues = [
            (
                cue.split(),
                re.compile(
                    r"[\W_]+".join(map(re.escape, cue.split(" "))), re.IGNORECASE
                ),
            )
            for cue in cues
        ]
        self.plain = _create_compressor(b"\0" * 64)
        # Noise in a long block would mask a short template's savings, so each length bucket has its own block size.
        self.by_reach: dict[int, list[tuple]] = {}
        for name, template_text in templates:
            if words := _normalize_words(WORD_PATTERN.findall(template_text)):
                radius = next(
                    radius
                    for power in count()
                    if (radius := 64 * 4**power) >= 1.25 * len(template_text)
                )
                is_field = (
                    bool(FIELD_PATTERN.match(template_text)) and words[0] == "license"
                )
                self.by_reach.setdefault(radius, []).append(
                    (name, words, is_field, _create_compressor(_encode_words(words)))
                )

    def findings(self, text: str) -> list[Finding]:
        lower_text = text.lower()
        cue_patterns = [
            pattern
            for parts, pattern in self.cues
            if all(map(lower_text.__contains__, parts))
        ]
        cues = sorted(
            (cue for pattern in cue_patterns for cue in pattern.finditer(text)),
            key=re.Match.start,
        )
        all_findings = []
        for radius, templates in self.by_reach.items():
            for start, end in _merge_cue_windows(cues, radius):
                all_findings += self._confirmed(
                    text, _find_whole_words(text, start, end), templates
                )
        non_overlapping = []
        for finding in sorted(all_findings, key=lambda finding: finding.start):
            if non_overlapping and finding.start < non_overlapping[-1].end:
                finding = max(
                    non_overlapping.pop(),
                    finding,
                    key=lambda f: ((f.end - f.start) * f.similarity, f.bytes_saved),
                )
            non_overlapping.append(finding)
        return non_overlapping

    def _confirmed(
        self, text: str, spans: list[re.Match], templates: list[tuple]
    ) -> Iterator[Finding]:
        words = _normalize_words([span[0] for span in spans])
        block = _encode_words(words)
        baseline_size = len(self.plain.compress(block))
        scored_templates = [
            (baseline_size - len(compressor.compress(block)), *template)
            for *template, compressor in templates
        ]
        for bytes_saved, name, template_words, is_field in sorted(
            scored_templates, reverse=True
        ):
            if (
                bytes_saved
                < MIN_COMPRESSION_GAIN
                * len(template_bytes := _encode_words(template_words))
                and template_bytes not in block
            ):
                continue
            match_start, match_end, missing, added = _diff_words(template_words, words)
            similarity = (len(template_words) - len(missing)) / max(
                len(template_words), match_end - match_start
            )
            changes_terms = DECISIVE_WORDS.intersection(missing + added) or re.search(
                r"\d", "".join(missing)
            )
            if (
                match_end <= match_start
                or similarity < self.min_similarity
                or changes_terms
            ):
                continue
            start = spans[match_start].start()
            end = spans[match_end - 1].end()
            lacks_separator = is_field and not FIELD_PATTERN.match(text, start, end)
            spans_sentences = len(template_words) == 2 and SENTENCE_END_PATTERN.search(
                text, start, end
            )
            if not (
                lacks_separator
                or spans_sentences
                or NEGATION_PATTERN.search(
                    text, max(0, start - NEGATION_LOOKBACK_CHARS), start
                )
            ):
                yield Finding(name, start, end, bytes_saved, similarity, missing, added)


def _find_whole_words(text: str, start: int, end: int) -> list[re.Match]:
    """Return the words fully inside a block. A truncated word could match the wrong license ("GPL" from "LGPL")."""
    word_matches = WORD_PATTERN.finditer(text, max(0, start - 1), end + 2)
    return [
        word for word in word_matches if start <= word.start() and word.end() <= end
    ]


def _merge_cue_windows(cues: list[re.Match], radius: int) -> list[tuple[int, int]]:
    """Return the context windows around the cues, merging nearby windows into one block."""
    blocks = []
    for cue in cues:
        start = max(0, cue.start() - radius)
        end = cue.end() + radius
        if blocks and end - blocks[-1][0] <= 3 * radius:
            start = blocks.pop()[0]
        blocks.append((start, end))
    return blocks


def _diff_words(
    template_words: list[str], words: list[str]
) -> tuple[int, int, list[str], list[str]]:
    """Return the span of ``words`` that best matches the template, along with the missing and added words."""
    anchor = SequenceMatcher(
        None, words, template_words, autojunk=False
    ).find_longest_match()
    padding = len(template_words) // 4 + 1
    offset = max(0, anchor.a - anchor.b - padding)
    window_words = words[offset : anchor.a - anchor.b + len(template_words) + padding]
    opcodes = SequenceMatcher(
        None, template_words, window_words, autojunk=False
    ).get_opcodes()
    equal_opcodes = [opcode for opcode in opcodes if opcode[0] == "equal"]
    match_start, match_end = (
        (equal_opcodes[0][3], equal_opcodes[-1][4]) if equal_opcodes else (0, 0)
    )
    missing, added = [], []
    for tag, template_start, template_end, start, end in opcodes:
        if tag != "equal":
            missing += template_words[template_start:template_end]
            added += window_words[max(start, match_start) : min(end, match_end)]
    return offset + match_start, offset + match_end, missing, added


def _normalize_words(words: list[str]) -> list[str]:
    """Normalize words for comparison: lowercase them, replace "licence" with "license" and strip a trailing ".0"."""
    return [
        word.lower().replace("licenc", "licens").removesuffix(".0") for word in words
    ]


def _encode_words(words: list[str]) -> bytes:
    return f" {' '.join(words)} ".encode()


def _create_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(level=COMPRESSION_LEVEL, dict_data=dictionary)


@lru_cache(1)
def _get_scanner(
    templates: tuple[Template, ...], cues: tuple[str, ...], min_similarity: float
) -> _Scanner:
    return _Scanner(templates, cues, min_similarity)
