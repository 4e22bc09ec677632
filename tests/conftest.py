import os
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

from layerloom.plans.catalog import all_queries
from layerloom.session import build_session
from layerloom.sources.folders import OUTPUT_DIR_KEY
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "3g",
        "spark.default.parallelism": "4",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Results must not depend on the time zone. This one has a half-hour offset and a DST change in the test data.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("layerloom tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="module")
def start_query(spark):
    """Submit a query by name and return a future of its Arrow table. Small queries mostly idle, so four run at once."""

    def run_query(name, data_dir, output_dir=None):
        session = spark.newSession()
        if output_dir:
            session.conf.set(OUTPUT_DIR_KEY, str(output_dir))
        return all_queries()[name](session, data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield partial(pool.submit, run_query)
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the sf0.01 sample tables, which are large enough for model training."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write small multi-file tables with edge-case rows, ties and hot keys."""
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"), awkward_tables.build_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write a dataset in which every table is empty except for the saved models."""
    tables = {
        name: rows if name == "flat_models" else []
        for name, rows in awkward_tables.build_tables().items()
    }
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), tables)
