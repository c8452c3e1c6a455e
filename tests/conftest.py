import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from threading import Event, Thread

import pytest
from pyspark.sql import SparkSession

from flockroll.operators.sizes import MAX_GROUP_ROWS_SETTING
from flockroll.session import build_session
from flockroll.sources.warehouse import Draft, Warehouse
from tests.builders import write_tables
from tests.messy import generate_messy_tables

SECONDS_BETWEEN_FAILURES = 2
MAX_INJECTED_FAILURES = 10


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session with a large UTC offset to verify that results are independent of the time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.driver.memory": "4g",
        "spark.stage.maxConsecutiveAttempts": "100",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample data at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small random tables in which nearly every row is an edge case."""
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture
def tables(tmp_path: Path) -> Callable[..., str]:
    """Return a function that writes the given rows to a data directory, leaving all other tables empty."""
    return lambda **rows: write_tables(tmp_path / "data", **rows)


@pytest.fixture
def output_dir(tmp_path: Path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides session settings for the duration of the test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def few_state_stores(settings: Callable[[dict[str, str]], None]) -> None:
    """Limit streaming state to two partitions, since each one adds a commit per micro-batch."""
    settings({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def hot_groups(settings: Callable[[dict[str, str]], None]) -> None:
    """Trigger skew handling on very small groups and disable automatic broadcast joins."""
    settings(
        {
            MAX_GROUP_ROWS_SETTING: "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def stop_at_version() -> Callable:
    """Return a context manager that fails the job just before or just after it commits the given version."""

    @contextmanager
    def inject_commit_failure(
        version: int, after_commit: bool = False
    ) -> Iterator[None]:
        original_commit = Warehouse.commit

        def commit_or_fail(warehouse: Warehouse, draft: Draft) -> None:
            should_fail = warehouse.version + 1 == version
            if after_commit or not should_fail:
                original_commit(warehouse, draft)
            if should_fail:
                raise RuntimeError("stopped by the test")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Warehouse, "commit", commit_or_fail)
            yield

    return inject_commit_failure


@pytest.fixture
def failing_machine(spark) -> Iterator[None]:
    """Repeatedly simulate the loss of the worker that holds all shuffle output."""
    spark_context = spark._jsc.sc()
    stop_event = Event()
    host = spark_context.env().blockManager().blockManagerId().host()

    def inject_worker_failures() -> None:
        for _ in range(MAX_INJECTED_FAILURES):
            if stop_event.wait(SECONDS_BETWEEN_FAILURES):
                return
            spark_context.dagScheduler().workerRemoved(
                "worker", host, "lost by the test"
            )

    thread = Thread(target=inject_worker_failures)
    thread.start()
    yield
    stop_event.set()
    thread.join()
