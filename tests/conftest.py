import os
from functools import partial

import pytest
from pyspark import cloudpickle

import tests
from scanloom.queries.site import load_site_languages
from scanloom.session import build_session, changed_settings
from tests.brute_force import ReferenceDataset
from tests.odd_tables import write_edge_case_tables

cloudpickle.register_pickle_by_value(tests)


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Report finished tasks to the status tracker immediately. The Spark UI stays disabled.
        "spark.ui.liveUpdate.period": "0",
    }
    session = build_session(
        "scanloom-tests", "local[*]", settings | {"spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(autouse=True)
def away_from_utc(spark):
    """Use a time zone with a half-hour offset and DST to expose code that depends on the session time zone."""
    spark.conf.set("spark.sql.session.timeZone", "America/St_Johns")


@pytest.fixture
def settings(spark):
    """Provide a context manager that temporarily overrides Spark session settings."""
    return partial(changed_settings, spark)


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(
    scope="session", params=["odd rows", os.environ.get("TEST_SCALE", "sf0.01")]
)
def data_dir(request) -> str:
    if request.param == "odd rows":
        return request.getfixturevalue("odd_dir")
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="session")
def site(data_dir) -> ReferenceDataset:
    return ReferenceDataset(data_dir)


@pytest.fixture(scope="session")
def languages(spark, odd_dir):
    return load_site_languages(spark, odd_dir, detecting=True)
