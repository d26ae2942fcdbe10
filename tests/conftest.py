import os
from pathlib import Path

import pytest

from playweave.operators.hybrid import HybridModel
from playweave.plans.common import read_history, build_training_cells
from playweave.session import session_builder
from playweave.sources.inputs import read_items
from playweave.sources.schemas import TRACKS
from tests.odd_tables import generate_edge_case_tables
from tests.support import Dataset, configured

# Thresholds low enough that a few dozen rows exercise the large-data code paths.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.playweave.search.broadcastItems": "0",
    "spark.playweave.search.queriesPerTask": "16",
    "spark.playweave.join.rowsPerKey": "10",
}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="run the job tests on this folder under TEST_DATA_DIR, such as sf0.01",
    )
    parser.addoption(
        "--large-data-paths",
        action="store_true",
        help="never broadcast, and salt all joins",
    )


@pytest.fixture(scope="session")
def spark(request, tmp_path_factory):
    """A local session in a time zone with DST, to verify that results are time zone independent."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m",
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    if request.config.getoption("--large-data-paths", False):
        settings |= LARGE_DATA_CONF
    session = session_builder().master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def large_data_paths(spark):
    with configured(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> Dataset:
    return Dataset.write(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def data(request, odd) -> Dataset:
    """The dataset for job tests: the edge-case tables, unless ``--tables`` selects another."""
    dataset_name = request.config.getoption("--tables", None)
    return (
        Dataset(Path(os.environ["TEST_DATA_DIR"], dataset_name))
        if dataset_name
        else odd
    )


@pytest.fixture(scope="session")
def sample() -> Dataset:
    """A dataset large and regular enough for models to learn user preferences."""
    return Dataset(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


def trained_models(spark, data: Dataset, folder: Path) -> str:
    interactions = build_training_cells(read_history(spark, data.folder))
    HybridModel.fit(interactions, read_items(spark, data.folder, TRACKS)).save(
        spark, str(folder)
    )
    return str(folder)


@pytest.fixture(scope="session")
def odd_models(spark, odd, tmp_path_factory) -> str:
    return trained_models(spark, odd, tmp_path_factory.mktemp("models"))


@pytest.fixture(scope="session")
def saved_models(spark, data, odd, odd_models, tmp_path_factory) -> str:
    if data is odd:
        return odd_models
    return trained_models(spark, data, tmp_path_factory.mktemp("models"))


@pytest.fixture
def model_dir(spark, data, saved_models) -> str:
    """The folder of serving models trained once on ``data``, with factors registered for SQL."""
    data.register_factors(HybridModel.load(spark, saved_models).factors)
    return saved_models


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
