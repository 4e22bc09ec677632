import re

import pytest

from layerloom.llm import frames
from layerloom.session import overridden


@pytest.fixture(scope="package", autouse=True)
def two_shuffle_partitions(spark):
    with overridden(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def natively(monkeypatch, capsys):
    """Collect a DataFrame, failing if its plan or that of any staged table contains a Python UDF or cross join."""

    def check_plan(df):
        df.explain()
        assert not re.search(
            "Python|Pandas|InArrow|Cartesian|NestedLoop", capsys.readouterr().out
        )
        return df

    materialize = frames.stored
    monkeypatch.setattr(
        frames, "stored", lambda df, *args: materialize(check_plan(df), *args)
    )
    return lambda df: check_plan(df).collect()
