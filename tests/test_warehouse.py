"""Test that the warehouse overwrites whole date partitions, preserves the rest and recovers from interruptions."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.building import (
    JULY_1,
    JULY_2,
    JULY_3,
    make_fact_row,
    list_partition_files,
    create_df,
    list_visible_paths,
    stopping_at,
    write_tables,
)
from tests.comparing import collect_sorted_rows
from tillbook.operators.checkpoints import get_checkpoint_dir
from tillbook.schemas import AGENTS, FACT
from tillbook.sources.sandbox import Sandbox, discard_sandboxes
from tillbook.sources.storage import Storage, join_storage_path
from tillbook.sources.tables import read_table
from tillbook.sources.warehouse import Warehouse, build_table_ddl

THREE_DAY_ROWS = [
    make_fact_row("A", JULY_1),
    make_fact_row("B", JULY_2),
    make_fact_row("C", JULY_3),
]


def read_transaction_ids(warehouse: Warehouse) -> list[str]:
    return [
        row[0] for row in collect_sorted_rows(warehouse.read(FACT), "transaction_id")
    ]


def test_replace_overwrites_only_specified_partitions(spark, warehouse, root):
    warehouse.append(FACT, create_df(spark, FACT, THREE_DAY_ROWS))
    original_files = list_partition_files(root, FACT, JULY_3)
    warehouse.replace(
        FACT, create_df(spark, FACT, [make_fact_row("new", JULY_1)]), [JULY_1, JULY_2]
    )
    assert read_transaction_ids(warehouse) == ["C", "new"]
    assert list_partition_files(root, FACT, JULY_3) == original_files


def test_fact_files_are_sorted_by_terminal_and_compressed(spark, warehouse, root):
    warehouse.append(
        FACT,
        create_df(
            spark,
            FACT,
            [make_fact_row(terminal_id=terminal_id) for terminal_id in "dbeac"],
        ),
    )
    (file,) = (root / FACT.folder).glob("*/*.parquet")
    assert pq.ParquetFile(file).read()["terminal_id"].to_pylist() == list("abcde")
    id_metadata = pq.read_metadata(file).row_group(0).column(0)
    assert (id_metadata.compression, id_metadata.has_dictionary_page) == ("ZSTD", False)


@pytest.mark.parametrize("step", ["_insert", "_replace_with_nothing"])
def test_interrupted_rewrite_completes_on_next_access(spark, warehouse, reopen, step):
    warehouse.append(FACT, create_df(spark, FACT, THREE_DAY_ROWS))
    updated_df = warehouse.read(FACT, [JULY_1]).replace("A", "changed")
    with stopping_at(warehouse, step):
        warehouse.rewrite(FACT, updated_df, [JULY_1, JULY_2])
    assert read_transaction_ids(reopen()) == ["C", "changed"]


def test_partition_lost_during_commit_is_recovered(spark, warehouse, reopen, root):
    warehouse.append(FACT, create_df(spark, FACT, THREE_DAY_ROWS))
    with stopping_at(warehouse, "_insert"):
        warehouse.rewrite(FACT, warehouse.read(FACT))
    (root / FACT.folder / f"transaction_date={JULY_2}").rename(root / "lost")
    assert read_transaction_ids(reopen()) == ["A", "B", "C"]


def test_dropped_external_table_partitions_move_to_retired_dir(
    spark, warehouse, reopen, root
):
    warehouse.append(FACT, create_df(spark, FACT, THREE_DAY_ROWS))
    warehouse.drop_dates(FACT, [JULY_1])
    assert (
        read_transaction_ids(warehouse) == read_transaction_ids(reopen()) == ["B", "C"]
    )
    assert read_table(spark, str(root), FACT).count() == 2
    assert (
        len(
            list_visible_paths(
                root / "retired", f"*/*/transaction_date={JULY_1}/*.parquet"
            )
        )
        == 1
    )


def test_dropped_managed_table_partitions_are_deleted(spark, warehouse, root):
    spark.sql(build_table_ddl(FACT, warehouse.database))
    warehouse.append(FACT, create_df(spark, FACT, THREE_DAY_ROWS))
    warehouse.drop_dates(FACT, [JULY_1, JULY_2])
    assert list_visible_paths(root, "**/transaction_date=*") == [
        f"{FACT.name}/transaction_date={JULY_3}"
    ]


def test_table_with_static_partition_overwrite_is_rejected(spark, warehouse):
    spark.sql(build_table_ddl(FACT, warehouse.database).replace("dynamic", "static"))
    with pytest.raises(ValueError, match="partitionOverwriteMode"):
        warehouse.read(FACT)


def test_database_cannot_be_shared_between_warehouses(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="belongs to"):
        Warehouse(spark, str(tmp_path / "elsewhere"), warehouse.database)


def test_sandbox_leaves_source_tables_unchanged_and_cleans_up(spark, tmp_path):
    data_dir = write_tables(tmp_path, {FACT: THREE_DAY_ROWS, AGENTS: [{"agent_id": 1}]})
    original_paths = list_visible_paths(tmp_path, "**/*")
    sandbox = Sandbox(spark, data_dir, borrowed=[AGENTS], copied=[FACT])
    sandbox_dir = Path(sandbox.files.root.removeprefix("file:"))
    assert sandbox_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert spark.table(sandbox.name(AGENTS)).count() == 1
    with pytest.raises(PermissionError):
        sandbox.replace(AGENTS, sandbox.read(AGENTS).limit(0))
    discard_sandboxes()
    assert not sandbox_dir.exists()
    assert list_visible_paths(tmp_path, "**/*") == original_paths


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_storage_location_is_joined_with_prefix():
    assert (
        join_storage_path(" 'gs://example-bucket/team/' ", "/lake/prod/")
        == "gs://example-bucket/team/lake/prod"
    )


@pytest.mark.parametrize("location", ["", "  ", "''", "gs://", "/", None])
def test_empty_storage_location_is_rejected(location):
    with pytest.raises(ValueError, match="empty"):
        join_storage_path(location, "prefix")


def test_move_does_not_overwrite_existing_file(spark, tmp_path):
    for name in "ab":
        (tmp_path / name).write_text(name)
    with pytest.raises(FileExistsError):
        Storage(spark, str(tmp_path)).move("a", "b")
    assert (tmp_path / "b").read_text() == "b"
