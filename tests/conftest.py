"""Shared Spark session and test data fixtures."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from launchlens.runtime import build_session, session_settings
from tests.odd_tables import write_edge_case_tables
from tests.support import LARGE_DATA_CONFIG, data_folder, write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", config)


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["small_data_routes", "large_data_routes"])
def either_route(request, spark) -> Iterator[None]:
    """Run the test on both the small-data and large-data code paths."""
    with session_settings(
        spark, LARGE_DATA_CONFIG if request.param == "large_data_routes" else {}
    ):
        yield


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def data_case(request, odd_folder, empty_folder) -> tuple[str, dict[str, str]]:
    """Return the folder and Spark config for the sample, edge-case or empty dataset.

    The edge cases use the large-data code paths and a time zone with a large UTC offset.
    """
    return {
        "sample": (data_folder("sf0.01"), {}),
        "odd": (
            odd_folder,
            {**LARGE_DATA_CONFIG, "spark.sql.session.timeZone": "Pacific/Auckland"},
        ),
        "empty": (empty_folder, {}),
    }[request.param]


@pytest.fixture
def any_folder(spark, data_case) -> Iterator[str]:
    """Yield the folder of each ``data_case`` with its Spark config applied."""
    folder, config = data_case
    with session_settings(spark, config):
        yield folder
