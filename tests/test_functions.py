from math import inf, nan

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import array, avg, col, lit, struct, var_pop

from layerloom.functions import vectors as V
from layerloom.functions.draws import poisson_count, uniform_draw
from layerloom.operators.examples import (
    densify,
    count_examples_by_verdict,
    pack,
    unpack,
)
from layerloom.sources.pair_lines import parse_pairs, write_pairs
from layerloom.sources.text import load_lines

numbers = st.floats(allow_nan=False, allow_infinity=False)
spark_hypothesis_settings = settings(max_examples=4, deadline=None, database=None)


def evaluate(spark, expression, schema, *rows):
    return [
        value
        for (value,) in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def test_vector_checks_never_return_null(spark):
    vectors = [
        ([0.0, 1.0],),
        ([],),
        (None,),
        ([None],),
        ([0.5, None],),
        ([nan, 0.5],),
        ([inf],),
        ([-inf],),
        ([2.0],),
    ]
    checks = evaluate(
        spark,
        array(V.all_finite("v"), V.all_within("v", 0, 1)),
        "v array<double>",
        *vectors,
    )
    assert checks == [[True, True], [True, False], *[[False, False]] * 6, [True, False]]


def test_one_hot_encodes_label(spark):
    assert evaluate(spark, V.one_hot("y", 3), "y int", (0,), (2,), (None,)) == [
        [1, 0, 0],
        [0, 0, 1],
        None,
    ]


@pytest.mark.parametrize("label", [-1, 3])
def test_one_hot_fails_on_out_of_range_label(spark, label):
    with pytest.raises(PySparkException, match=f"label {label} is outside 0 to 2"):
        evaluate(spark, V.one_hot("y", 3), "y int", (label,))


def test_ties_are_broken_by_lowest_class_index(spark):
    metrics = struct(
        V.top_class("p"),
        V.top_margin("p"),
        V.class_rank("p", lit(2)),
        V.indices_at_least("p", 0.9),
    )
    assert evaluate(spark, metrics, "p array<double>", ([0.2, 0.9, 0.9],)) == [
        (1, 0.0, 2, [1, 2])
    ]


def test_sigmoid_saturates(spark):
    assert evaluate(
        spark, V.sigmoid("z"), "z array<double>", ([-1e308, 0.0, 1e308],)
    ) == [[0.0, 0.5, 1.0]]


def test_squared_error_fails_on_unequal_widths(spark):
    with pytest.raises(PySparkException, match="differ in width"):
        evaluate(
            spark,
            V.squared_error("p", "t"),
            "p array<double>, t array<double>",
            ([0.5], [1.0, 0.0]),
        )


def test_hash_based_samples_have_expected_mean_and_variance(spark):
    samples_df = (
        spark.range(100_000)
        .select(uniform_draw(1, "id").alias("u"))
        .withColumn("k", poisson_count(col("u")))
    )
    moments = samples_df.select(avg("u"), var_pop("u"), avg("k"), var_pop("k")).first()
    assert tuple(moments) == pytest.approx((1 / 2, 1 / 12, 1, 1), rel=0.02)


@spark_hypothesis_settings
@given(
    st.lists(
        st.tuples(st.lists(numbers, min_size=1), st.lists(numbers, min_size=1)),
        min_size=10,
    )
)
def test_pack_unpack_round_trip(spark, rows):
    examples_df = spark.createDataFrame(
        rows, "features array<double>, target array<double>"
    )
    assert unpack(pack(examples_df)).collect() == rows


@spark_hypothesis_settings
@given(st.lists(st.lists(st.just(0.0) | numbers, min_size=1), min_size=10))
def test_densify_restores_sparse_vectors(spark, vectors):
    sparse_rows = [
        ((len(values), np.flatnonzero(values).tolist(), [v for v in values if v]),)
        for values in vectors
    ]
    sparse_df = spark.createDataFrame(
        sparse_rows, "vec struct<width: int, indices: array<int>, vals: array<double>>"
    )
    assert [row.features for row in densify(sparse_df).collect()] == vectors


def test_pair_text_round_trip_preserves_precision(spark, tmp_path):
    doubles = np.random.default_rng(0).integers(0, 2**62, 200).view(np.float64).tolist()
    rows = [
        (doubles, doubles[::-1]),
        ([0.1, 1 / 3, 5e-324], [-1.7976931348623157e308, 2e23, 1.0]),
        ([0.25], [1.0]),
    ]
    write_pairs(
        spark.createDataFrame(rows, "prediction array<double>, target array<double>"),
        str(tmp_path / "out"),
    )
    parsed_rows = parse_pairs(load_lines(spark, str(tmp_path / "out"))).collect()
    assert sorted((row.prediction, row.target) for row in parsed_rows) == sorted(rows)
    assert "([0.25],[1.0])" in [row.line for row in parsed_rows]


def test_strict_validation_fails_on_any_invalid_example(spark):
    schema = (
        "example_id bigint, task string, features array<double>, target array<double>"
    )
    valid_rows = [(1, "t", [1.0], [0.0]), (2, "t", [2.0], [1.0])]
    assert count_examples_by_verdict(
        spark.createDataFrame(valid_rows, schema), strict=True
    ).collect() == [("t", "good", 2, 1)]
    with pytest.raises(ValueError, match="example 3 of task 't' has the fault 'range'"):
        count_examples_by_verdict(
            spark.createDataFrame([*valid_rows, (3, "t", [1.0], [1.5])], schema),
            strict=True,
        )
