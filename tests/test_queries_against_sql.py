"""Test that every query with a SQL equivalent returns the same rows as DuckDB."""

import pytest

from tests.comparing import assert_same_rows, run_sql, collect_sql_statements

STATEMENTS = collect_sql_statements()


@pytest.fixture(scope="module")
def results(request, start_query):
    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    cases = [(params["name"], params["tables"]) for params in selected_params]
    return {
        (name, tables): start_query(name, request.getfixturevalue(tables))
        for name, tables in cases
    }


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(request, results, name, tables):
    expected = run_sql(STATEMENTS[name], request.getfixturevalue(tables))
    assert_same_rows(results.pop((name, tables)).result(), expected)
