"""Tests that each query with a DuckDB reference statement returns the same rows as that statement."""

import pytest

from maisonry import statements
from maisonry.catalog import QUERIES
from tests.support import assert_same_rows, collect_dicts, run_statement

QUERIES_WITH_SQL = [name for name in QUERIES if name in statements.names()]


@pytest.mark.parametrize(
    ("name", "result"),
    [(name, name) for name in QUERIES_WITH_SQL],
    indirect=["result"],
    ids=QUERIES_WITH_SQL,
)
def test_query_matches_reference_sql(sample, name, result):
    expected = run_statement(name, sample)
    assert len(expected) > 0
    assert result.column_names == expected.column_names
    assert_same_rows(collect_dicts(result), collect_dicts(expected))
