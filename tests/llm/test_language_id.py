import zlib

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import collect_by_id, create_corpus_df, generate_text
from tillbook.llm.language_id import (
    drop_unidentified,
    fit_dictionaries,
    identify_languages,
)
from tillbook.llm.queries import read_corpus_table, is_held_out, language_id

LABELLED_SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {"aa": "ka lo mi ne su", "bb": "zür öch ßtr ung heit"}


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [
        (n, generate_text(n, 60, syllables=syllables), lang)
        for n in range(30)
        for lang, syllables in SYLLABLES.items()
    ]
    return fit_dictionaries(
        create_corpus_df(
            spark,
            [*rows, *rows, (1, None, "cc"), (2, "12", "cc"), (None, "x", None)],
            LABELLED_SCHEMA,
        )
    )


def test_prediction_uses_full_text_and_is_undetermined_without_letters(
    spark, dictionaries
):
    aa_text, bb_text = (
        generate_text(99, 2_000, syllables=syllables)
        for syllables in SYLLABLES.values()
    )
    rows = [
        (1, aa_text.upper()),
        (2, aa_text + bb_text * 50),
        (3, None),
        (4, ""),
        (5, "12 ?!"),
        (6, "漢"),
        (None, bb_text),
    ]
    docs = create_corpus_df(spark, [*rows, rows[0]])
    predictions = collect_by_id(identify_languages(docs, dictionaries))
    assert [(predictions[n].lang_pred, predictions[n].rejected) for n, _ in rows] == [
        *[
            ("aa", False),
            ("bb", False),
            ("und", True),
            ("und", True),
            ("und", True),
            ("aa", True),
            ("bb", False),
        ]
    ]
    assert [predictions[n].score for n in (1, 3, 6)] == pytest.approx([1, 0, 0.5])
    identified_df = drop_unidentified(docs, dictionaries)
    assert (identified_df.columns, collect_sorted_rows(identified_df, "doc_id")) == (
        docs.columns,
        [(1,), (1,), (2,), (None,)],
    )


def test_handles_zero_or_one_language_and_enforces_max_languages(spark, dictionaries):
    docs = create_corpus_df(
        spark, [(1, "some text", "aa"), (2, "more text", "bb")], LABELLED_SCHEMA
    )
    assert collect_sorted_rows(identify_languages(docs, {}))[0] == (
        1,
        "und",
        0,
        0,
        True,
    )
    assert collect_sorted_rows(identify_languages(docs, {"bb": dictionaries["bb"]}))[
        0
    ] == (1, "bb", 1, 1, False)
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_dictionaries(docs, max_languages=1)


def test_held_out_documents_are_excluded_from_training_and_predicted_accurately(
    spark, sample_data, tmp_path
):
    docs = read_corpus_table(spark, sample_data / "sf0.01", "documents")
    mislabelled_df = docs.withColumn(
        "lang", F.when(is_held_out(), "wrong").otherwise(F.col("lang"))
    )
    mislabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    rows = language_id(spark, str(tmp_path)).join(docs, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        and 0 <= row.score <= 1
        for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) / len(is_correct) > 0.97
    assert sum(row.rejected for row in rows) / len(rows) < 0.02
