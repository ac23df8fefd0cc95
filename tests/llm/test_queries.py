import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.llm.corpora import create_corpus_df, generate_text
from tillbook.llm import queries

QUERIES_WITH_SQL = [
    queries.jaccard_join,
    queries.embedding_dedup,
    queries.warc_round_trip,
]
QUERIES_WITHOUT_SQL = [
    queries.token_counts,
    queries.decontamination,
    queries.substring_dedup,
    queries.license_scan,
]


@pytest.fixture(scope="module")
def empty_corpus(sample_data, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in (
        f"{table}.parquet"
        for table in ("documents", "embeddings", "pages", "benchmark", "labels")
    ):
        pq.write_table(
            pq.read_schema(sample_data / "sf0.001" / name).empty_table(),
            data_dir / name,
        )
    return str(data_dir)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=lambda query: query.__name__)
def test_matches_reference_sql_on_sample_data(spark, sample_data, query):
    assert assert_matches_sql(
        query, query(spark, str(sample_data / "sf0.01")), sample_data / "sf0.01"
    )


@pytest.mark.parametrize(
    "query",
    [*QUERIES_WITH_SQL, *QUERIES_WITHOUT_SQL, corpus_pipeline.run],
    ids=lambda query: query.__name__,
)
def test_returns_no_rows_for_empty_tables(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_each_pipeline_stage_drops_expected_documents(spark, tmp_path):
    clean_docs = {
        n: "\n".join(generate_text(10 * n + line, 40) for line in range(3))
        for n in range(60)
    }
    benchmark_item = generate_text(1000, 30)
    unique_text = generate_text(1001, 40)
    dirty_docs = {
        100: None,
        101: "1 2 3",
        102: clean_docs[1],
        103: f"{clean_docs[2]}\n{unique_text}",
        104: clean_docs[3].replace("\n", " ") + " more",
        105: f"{generate_text(1002, 20_000)} {benchmark_item}",
    }
    rows = [
        (n, text, "aa", None, None)
        for n, text in [*clean_docs.items(), (0, clean_docs[0]), *dirty_docs.items()]
    ]
    tables = {
        "documents": create_corpus_df(
            spark,
            rows,
            "doc_id long, text string, lang string, source string, n_chars long",
        ),
        "benchmark": create_corpus_df(
            spark, [(1, benchmark_item)], "item_id long, text string"
        ),
        "labels": create_corpus_df(
            spark, [(n, 1, 0) for n in range(30)], "doc_id long, quality int, toxic int"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))

    mixed_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "stages"))

    stage_dfs = [
        spark.read.parquet(str(tmp_path / "stages" / name))
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == tables["documents"].dtypes for df in stage_dfs)
    remaining_ids = [
        [n for (n,) in collect_sorted_rows(df, "doc_id") if n in dirty_docs]
        for df in stage_dfs[:4]
    ]
    assert remaining_ids == [[102, 103, 104, 105], [103, 104, 105], [103, 105], [103]]
    expected = [
        (n, text, len(text)) for n, text in [*clean_docs.items(), (103, unique_text)]
    ]
    assert collect_sorted_rows(stage_dfs[3], "doc_id", "text", "n_chars") == expected
    assert mixed_df.count() > 40 and set(
        collect_sorted_rows(mixed_df, "doc_id", "text", "n_chars")
    ) <= set(expected)
