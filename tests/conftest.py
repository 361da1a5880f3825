from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.sql import SparkSession

from tests.builders import write_export
from tests.unruly import generate_edge_case_tables
from threadtally.operators import skew
from threadtally.session import build_session
from threadtally.sources.locations import Location


class WorkMetrics(NamedTuple):
    rows_read: int
    scanning_stages: int


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session whose time zone (45-minute offset, with DST) must never affect results."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def exports() -> Path:
    """Return the directory containing the sample exports sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(exports: Path) -> str:
    return str(exports / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(exports: Path) -> str:
    return str(exports / "sf0.1")


@pytest.fixture(scope="session")
def unruly_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_export(
        tmp_path_factory.mktemp("unruly"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_export(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides a Spark config value until the end of the test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(
    configure: Callable[[str, str], None], monkeypatch: pytest.MonkeyPatch
) -> None:
    """Force large-data code paths on small inputs: shuffle joins, many partitions, salted keys."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.files.openCostInBytes", "1")
    configure("spark.sql.files.minPartitionNum", "2")
    monkeypatch.setattr(skew, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "MIN_SIGHTINGS", 1)


@pytest.fixture
def work_of(spark: SparkSession) -> Callable[[Callable[[], object]], WorkMetrics]:
    """Return a function that runs an action and aggregates input metrics over its Spark stages."""
    jvm_context = spark.sparkContext._jsc.sc()

    def measure(action: Callable[[], object]) -> WorkMetrics:
        first_stage_id = jvm_context.dagScheduler().nextStageId()
        action()
        jvm_context.listenerBus().waitUntilEmpty()
        stage_ids = range(first_stage_id, jvm_context.dagScheduler().nextStageId())
        stages = list(map(jvm_context.statusStore().lastStageAttempt, stage_ids))
        return WorkMetrics(
            rows_read=sum(stage.inputRecords() for stage in stages),
            scanning_stages=sum(stage.inputRecords() > 0 for stage in stages),
        )

    return measure


@pytest.fixture
def crash_at(monkeypatch: pytest.MonkeyPatch) -> Callable[..., AbstractContextManager]:
    """Return a context manager that injects a failure just before or after a table's commit."""
    original_write_text = Location.write_text

    @contextmanager
    def inject_crash(table: str, after: bool = False) -> Iterator[None]:
        def write_or_crash(marker: Location, text: str = "") -> None:
            is_target = f"/{table}/_commits/" in marker.path
            if after or not is_target:
                original_write_text(marker, text)
            if is_target:
                raise RuntimeError("crash made up for the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="crash made up"
        ):
            patch.setattr(Location, "write_text", write_or_crash)
            yield

    return inject_crash
