"""Helpers for comparing Spark query results against equivalent DuckDB SQL."""

import importlib
import importlib.util

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.dataset

from layerloom.plans.catalog import all_queries
from layerloom.sources.tables import SCHEMAS


def collect_sql_statements():
    """Map each query name to its SQL, defined under the upper-cased name in the sibling `*_sql` module."""
    statements = {}
    for name, query in all_queries().items():
        if importlib.util.find_spec(module := f"{query.__module__}_sql"):
            statements[name] = getattr(
                importlib.import_module(module), name.upper(), None
            )
    return {name: statement for name, statement in statements.items() if statement}


def run_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.register(
                name, pyarrow.dataset.dataset(f"{data_dir}/{name}.parquet")
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_fields = [
        field
        for field in actual.schema
        if field.type != pa.float64() and not pa.types.is_list(field.type)
    ]
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(
            actual[name].combine_chunks(), expected[name].combine_chunks(), name
        )


def _assert_same_values(actual, expected, name):
    assert actual.is_null().equals(expected.is_null()), name
    if pa.types.is_list(actual.type):
        assert (
            actual.value_lengths().to_pylist() == expected.value_lengths().to_pylist()
        ), name
        _assert_same_values(actual.flatten(), expected.flatten(), name)
    elif pa.types.is_timestamp(actual.type):
        assert actual.cast("int64").equals(expected.cast("int64")), name
    else:
        assert actual.type == expected.type, name
        if pa.types.is_floating(actual.type):
            values = (array.drop_null().to_numpy() for array in (actual, expected))
            np.testing.assert_allclose(*values, rtol=1e-9, atol=1e-12, err_msg=name)
        else:
            assert actual.to_pylist() == expected.to_pylist(), name
