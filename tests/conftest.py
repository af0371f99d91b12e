import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import invented
from tests.compare import to_sorted_pandas
from wardscore.clinical.mortality import fixed_gamma_model
from wardscore.learning.model import RiskModel
from wardscore.plans.training import train_evaluate
from wardscore.session import STARTUP_SETTINGS, TUNING_SETTINGS
from wardscore.sources.files import Folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=STARTUP_SETTINGS | TUNING_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Half an hour off UTC, so that a result which depends on the session's zone comes out wrong.
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Change session settings for one test."""
    previous = {}

    def change(values):
        for key, value in values.items():
            previous.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield change
    for key, value in reversed(previous.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(settings, monkeypatch):
    """Make small inputs take the paths of large ones: no broadcasts, and no merging of small partitions."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    monkeypatch.setattr("wardscore.operators.joins.MAX_BROADCAST_BYTES", 0)


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Make a job die once, after writing the data of a table's given version and before making it current."""

    def arrange(table, version):
        publish = Folder.publish_text
        pending = {(table, f"version-{version:08d}.json")}

        def publish_or_stop(folder, name, text):
            if (Path(folder.path).name, name) in pending:
                pending.clear()
                raise InterruptedError
            publish(folder, name, text)

        monkeypatch.setattr(Folder, "publish_text", publish_or_stop)

    return arrange


@pytest.fixture(scope="session")
def small_data():
    """About 200 training stays."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    """About 2,000 training stays, enough to learn from."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_data(tmp_path_factory):
    return invented.write_tables(
        tmp_path_factory.mktemp("messy"), **invented.generate_messy_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return invented.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def trained(spark, medium_data, tmp_path_factory):
    """The rows that training returns, and the output folder that holds the saved model."""
    output = str(tmp_path_factory.mktemp("trained"))
    return to_sorted_pandas(train_evaluate(spark, medium_data, output)), output


@pytest.fixture(scope="session")
def model(spark, trained):
    return RiskModel.load(spark, f"{trained[1]}/model")


@pytest.fixture(scope="session")
def untuned_model(spark, medium_data, trained):
    """The model of the jobs that fix gamma, trained into the folder that already holds the tuned one."""
    untuned = fixed_gamma_model(spark, medium_data, trained[1])
    assert untuned.parameters()["gamma"] == 0.01
    return untuned
