from tests.comparing import collect_sorted_rows
from tillbook.llm import documents


def test_saturated_bloom_filter_excludes_null_keys_from_join(spark, monkeypatch):
    monkeypatch.setattr(documents, "SIEVE_BITS", 64)
    df = spark.createDataFrame([(1,), (5000,), (None,)], "doc_id long")
    candidates_df, unmatched_df = documents.split_by_bloom_filter(
        df, spark.range(1000).toDF("doc_id"), "doc_id"
    )
    assert (collect_sorted_rows(candidates_df), collect_sorted_rows(unmatched_df)) == (
        [(1,), (5000,)],
        [(None,)],
    )
