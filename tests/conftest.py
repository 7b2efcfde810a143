import os

import pytest
from pyspark.sql import DataFrameWriter

from reelrank.session import build_session
from reelrank.sources.tables import SCHEMAS
from tests.support.awkward import make_edge_case_tables
from tests.support.plans import assert_distributed, get_physical_plan
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    """Small edge-case tables with nulls, duplicates, ties and malformed lines."""
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    """An empty version of every input table."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), {name: [] for name in SCHEMAS}
    )


@pytest.fixture
def folder(request) -> str:
    """The data folder of the fixture selected by indirect parametrization."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def executed_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of each Parquet or CSV write and assert that it is distributed."""
    plans = []

    def add_plan_check(write):
        def wrapper(writer, *args, **options):
            assert_distributed(writer._df)
            plans.append(get_physical_plan(writer._df))
            return write(writer, *args, **options)

        return wrapper

    for name in ("parquet", "csv"):
        monkeypatch.setattr(
            DataFrameWriter, name, add_plan_check(getattr(DataFrameWriter, name))
        )
    return plans


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
    original_settings = {}

    def apply(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield apply
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
