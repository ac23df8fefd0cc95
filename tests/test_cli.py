"""Tests for the warehouse command-line interface."""

import uuid

import pytest

from tests.building import (
    JULY_1,
    make_landing_row,
    list_visible_paths,
    write_landing_file,
)
from tillbook.cli import build_parser, main
from tillbook.queries import discover_queries


def test_load_fails_without_dimensions(spark, root):
    write_landing_file(root, "lnd_20260701.csv", make_landing_row())
    with pytest.raises(ValueError, match="dimensions first"):
        main(["load", str(root), str(JULY_1), "--database", f"test_{uuid.uuid4().hex}"])
    assert list_visible_paths(root / "landing") == ["lnd_20260701.csv"]


def test_query_parameters_are_parsed_as_options():
    args = build_parser().parse_args(
        ["query", "dormant_agents", "tables", "--as-of", "2026-07-01"]
    )
    assert (args.data_dir, args.as_of) == ("tables", JULY_1)


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert set(capsys.readouterr().out.split()) >= set(discover_queries())
