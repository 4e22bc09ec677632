import re

import pyarrow as pa
from pyspark.sql.functions import array_repeat, col, lit, nullif

from layerloom.session import overridden
from layerloom.streaming import deliveries


def test_removes_duplicates_and_sends_only_key_columns_to_python(spark, capsys):
    key = nullif(col("id") % 5, lit(4))
    input_df = spark.range(0, 40, 1, 2).select(
        key.alias("key"), array_repeat(key, 3).alias("payload")
    )
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        deduplicated_df = deliveries.deduplicate_stream(
            input_df, ["key"], "unused", None
        )
        deduplicated_df.explain()
        rows = deduplicated_df.orderBy("key").collect()
    (python_plan_node,) = re.findall(
        ".*(?:EvalPython|InArrow).*", capsys.readouterr().out
    )
    assert "payload" not in python_plan_node
    assert rows == [(key, [key] * 3) for key in (None, 0, 1, 2, 3)]


def test_first_occurrence_mask_uses_null_safe_composite_key():
    keys = pa.array([1, 1, None, 1, None, 2]), pa.array(
        ["a", "b", None, "a", None, "a"]
    )
    assert deliveries._first_occurrence_mask(*keys).to_pylist() == [
        True,
        True,
        True,
        False,
        False,
        True,
    ]
