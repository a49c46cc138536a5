import os
from pathlib import Path

import pytest

from shelfcast.forecasting.model import BoostingConfig
from shelfcast.session import build_session
from shelfcast.sources.folders import Folder
from tests import awkward_data
from tests.compare import LARGE_DATA_SETTINGS


def pytest_addoption(parser):
    parser.addoption(
        "--scale", default="sf0.01", help="the folder of TEST_DATA_DIR to test on"
    )
    parser.addoption(
        "--trees", default=8, type=int, help="how many trees a test's model grows"
    )


@pytest.fixture(scope="session", autouse=True)
def all_trees(request):
    """Cap the tree count to speed up the many model fits. Yield the original, uncapped method."""
    original_regressor = BoostingConfig.regressor
    max_trees = request.config.getoption("--trees")

    def build_capped_regressor(config, n_rows):
        return original_regressor(config, n_rows).setMaxIter(
            min(config.n_trees, max_trees)
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(BoostingConfig, "regressor", build_capped_regressor)
        yield original_regressor


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir(request) -> str:
    """Return the directory containing the sample retail dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--scale"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return a directory of small tables with many data quality issues."""
    return awkward_data.write(
        tmp_path_factory.mktemp("awkward"), awkward_data.generate_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a directory containing an empty version of every table."""
    return awkward_data.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def output(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "output"))


@pytest.fixture
def set_conf(spark):
    """Override session config for the duration of one test."""
    original_conf = {}

    def override_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield override_conf
    for name, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(set_conf):
    for name, value in LARGE_DATA_SETTINGS.items():
        set_conf(name, value)
