"""Test that a warehouse imported from a data directory returns the same results as its source."""

import pytest

from tests.building import make_fact_row, write_tables
from tillbook.jobs.takeover import import_tables
from tillbook.schemas import FACT


def test_unpartitioned_export_raises_instead_of_reading_as_empty(warehouse, root):
    write_tables(root, {FACT: [make_fact_row()]})
    with pytest.raises(ValueError, match="not partitioned"):
        warehouse.read(FACT)
