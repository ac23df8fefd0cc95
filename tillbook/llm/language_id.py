"""Compression-based language identification.

Text compresses best with a dictionary of its own language. A zstandard raw-content dictionary is built for each
language from labelled excerpts. The predicted language is the one whose dictionary gives the smallest output.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.documents import sampling_threshold, lot
from tillbook.llm.tasks import arrow_schema, prepare_workers

UNDETERMINED = "und"
PREDICTION_SCHEMA = "lang_pred string, score double, margin double, rejected boolean"
MIN_MARGIN = 0.01
COMPRESSION_LEVEL = 5
# Compress in blocks. Otherwise a long text would mostly match against itself rather than the dictionary.
BLOCK_BYTES = 512
# zstandard skips matching at both ends of a block and stores poorly compressible blocks raw. Padding avoids both.
LEAD, TRAIL = b"\0 ", bytes(32)

Dictionaries = dict[str, bytes]


def fit_dictionaries(
    labelled: DataFrame,
    excerpts: int = 512,
    excerpt_chars: int = 512,
    max_languages: int = 256,
) -> Dictionaries:
    """Build a dictionary for each ``lang`` from at most ``excerpts`` documents, sampled by a hash of ``doc_id``.

    Rows with no language or no letters are ignored, and excerpts are deduplicated. The model size is bounded by
    ``max_languages * excerpts * excerpt_chars`` characters. Exceeding ``max_languages`` raises ``ValueError``.
    """
    lang_counts = dict(
        labelled.dropna(subset="lang").groupBy("lang").count().take(max_languages + 1)
    )
    if len(lang_counts) > max_languages:
        raise ValueError(f"There are more than {max_languages} languages.")
    if not lang_counts:
        return {}
    thresholds = F.map_from_arrays(
        F.lit(list(lang_counts)),
        F.lit([sampling_threshold(excerpts, count) for count in lang_counts.values()]),
    )
    sampled_docs = labelled.filter(
        (lot("doc_id") < thresholds[F.col("lang")]) & F.col("text").rlike(r"\p{L}")
    )
    offset = F.pmod(
        F.hash("doc_id"), F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1))
    )
    excerpt = F.make_valid_utf8(F.substring("text", offset + 1, excerpt_chars))
    sampled_excerpts = sampled_docs.select(
        "lang", lot("doc_id").alias("lot"), excerpt.alias("excerpt")
    )
    sample_rank = F.row_number().over(
        Window.partitionBy("lang").orderBy("lot", "excerpt")
    )
    excerpts_by_lang: dict[str, set[bytes]] = {}
    for row in (
        sampled_excerpts.withColumn("place", sample_rank)
        .filter(F.col("place") <= excerpts)
        .collect()
    ):
        excerpts_by_lang.setdefault(row.lang, set()).add(_normalize_text(row.excerpt))
    return {
        lang: b"\n".join(sorted(excerpts_by_lang[lang]))
        for lang in sorted(excerpts_by_lang)
    }


def identify_languages(
    docs: DataFrame, dictionaries: Dictionaries, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score``, ``margin`` and ``rejected`` for each input row.

    ``margin`` is the fraction of bytes the best language saves over the second best, and ``score`` is a confidence
    from 0 to 1. Documents below ``min_margin`` are rejected but still get a prediction. Ties are broken by language
    name. With only one language, the margin is 1. If the text is null or has no letters, or there are no
    dictionaries, the row is rejected as ``und`` with score 0. Predictions depend only on the text.
    """
    prediction = _predict_language(docs, dictionaries, min_margin)
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_unidentified(
    docs: DataFrame, dictionaries: Dictionaries, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Filter out the rows that ``identify_languages`` rejects, without a shuffle. Other rows are unchanged."""
    return docs.filter(~_predict_language(docs, dictionaries, min_margin)["rejected"])


def _predict_language(
    docs: DataFrame, dictionaries: Dictionaries, min_margin: float
) -> Column:
    prepare_workers(docs.sparkSession)
    prediction_type = pa.struct(arrow_schema(PREDICTION_SCHEMA))

    @F.arrow_udf(PREDICTION_SCHEMA)
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = {
            lang: _create_compressor(content) for lang, content in dictionaries.items()
        }
        for texts in batches:
            yield pa.array(
                [
                    _classify(text.as_py() or "", compressors, min_margin)
                    for text in texts
                ],
                prediction_type,
            )

    return classify(F.make_valid_utf8("text"))


def _classify(
    text: str, compressors: dict[str, zstandard.ZstdCompressor], min_margin: float
) -> tuple:
    if not compressors or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0, 0.0, True
    data = _normalize_text(text)
    blocks = [
        LEAD + data[start : start + BLOCK_BYTES] + TRAIL
        for start in range(0, len(data), BLOCK_BYTES)
    ]
    sizes = sorted(
        (sum(len(compressor.compress(block)) for block in blocks), lang)
        for lang, compressor in compressors.items()
    )
    best_size, best_lang = sizes[0]
    margin = 1 - best_size / sizes[1][0] if len(sizes) > 1 else 1.0
    # Random variation between compressed sizes grows with the square root of the size.
    score = 1 / sum(
        math.exp(4 * (best_size - size) / math.sqrt(best_size)) for size, _ in sizes
    )
    return best_lang, score, margin, margin < min_margin


def _create_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(level=COMPRESSION_LEVEL)
    return zstandard.ZstdCompressor(
        level=COMPRESSION_LEVEL, dict_data=dictionary, write_content_size=False
    )


def _normalize_text(text: str) -> bytes:
    return text.lower().encode()
