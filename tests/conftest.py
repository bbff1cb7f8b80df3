"""Shared fixtures for the Spark session and the raw test datasets."""

import itertools
import os
from pathlib import Path

import pytest

from tests.shops import generate_messy_tables, write_shop
from tillhouse import Warehouse, build_session
from tillhouse.sources.table import Version


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Hadoop's bytes-read metric does not count vectored reads.
        "spark.hadoop.parquet.hadoop.vectored.io.enabled": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """A session with automatic broadcast joins disabled, so small tables are shuffled like large ones.

    It uses a time zone that skipped a calendar day, which must not affect any result.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Apia")
    return session


@pytest.fixture(scope="session")
def sample_tables():
    """The directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_shop(sample_tables):
    """A realistic sales dataset with about 17,000 line items."""
    return str(sample_tables / "sf0.01")


@pytest.fixture(scope="session")
def messy_shop(tmp_path_factory):
    return write_shop(tmp_path_factory.mktemp("messy"), **generate_messy_tables())


@pytest.fixture(scope="session")
def sparse_shop(tmp_path_factory):
    """A small, null-heavy dataset in which some groups have only null values."""
    return write_shop(
        tmp_path_factory.mktemp("sparse"),
        **generate_messy_tables(seed=3, size=12, null_share=0.35)
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return write_shop(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def run_with_stops(monkeypatch):
    """Retry a job until it completes, interrupting the nth attempt after its nth publish."""
    original_publish = Version.publish

    def run(job, *args, **kwargs):
        for max_publishes in itertools.count(1):
            countdown = itertools.count(max_publishes - 1, -1)

            def publish_and_interrupt(version, countdown=countdown):
                original_publish(version)
                if next(countdown) == 0:
                    raise InterruptedError("stopped by the test")
                return version

            with monkeypatch.context() as patch:
                patch.setattr(Version, "publish", publish_and_interrupt)
                try:
                    return job(*args, **kwargs)
                except Exception as error:
                    if "stopped by the test" not in str(error):
                        raise

    return run
