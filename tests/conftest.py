"""Shared SparkSession and dataset fixtures."""

import os
from collections.abc import Callable, Iterator
from contextlib import chdir, contextmanager
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.small_case import write_incident_csv
from tests.tables import generate_edge_case_tables, write_tables
from tocsin.plans.bulk_load import load_incident_csv
from tocsin.session import build_session
from tocsin.sources.deliveries import DeliveryLog


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # The suite runs thousands of tiny jobs, so these settings reduce per-job overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    # Start outside the repository so Python workers cannot import the package, as on a cluster.
    with chdir(tmp_path_factory.mktemp("workers")):
        session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def as_if_large(spark: SparkSession) -> SparkSession:
    """Return a session that forces the large-data code paths: shuffling, salting and splitting."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample data sf0.01.", False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def any_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def small_warehouse(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    base_dir = tmp_path_factory.mktemp("small")
    load_incident_csv(spark, write_incident_csv(base_dir), str(base_dir / "warehouse"))
    return str(base_dir / "warehouse")


@contextmanager
def stopping(completes: bool, name_ending: str) -> Iterator[None]:
    """Inject and expect a failure when committing the delivery whose name ends in ``name_ending``."""
    original_complete = DeliveryLog.complete

    def failing_complete(log: DeliveryLog, delivery: str) -> None:
        if completes or not delivery.endswith(name_ending):
            original_complete(log, delivery)
        if delivery.endswith(name_ending):
            raise RuntimeError("The test stops the job here.")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stops the job"
    ):
        patch.setattr(DeliveryLog, "complete", failing_complete)
        yield


@pytest.fixture
def stop_before_completing() -> Callable:
    """Fail a job after it writes a delivery's rows but before it writes the commit marker."""
    return partial(stopping, False)


@pytest.fixture
def stop_after_completing() -> Callable:
    """Fail a stream after it commits a delivery but before it updates the checkpoint."""
    return partial(stopping, True)
