"""Tests that empty source tables, as in a new depot, produce empty results or a clear error."""

import pytest

from parcelpace.catalog import QUERIES


@pytest.mark.parametrize("name", ["source_link_audit", "history_filter_funnel"])
def test_fixed_row_reports_return_zero_counts(spark, empty, name):
    rows = QUERIES[name](spark, empty).collect()
    assert len(rows) == 12
    assert {count for row in rows for count in row[2:]} == {0}
