"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from contextlib import contextmanager
from itertools import count
from types import SimpleNamespace
from uuid import uuid4

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_tables import write_edge_case_tables
from tests.samples import SimulatedCrash
from tillhouse.operators.joins import BROADCAST_SETTING
from tillhouse.runtime import CHECKPOINT_DIR_KEY, build_session
from tillhouse.sources.csv_folders import CsvFolder
from tillhouse.sources.tables import StoredTable


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            CHECKPOINT_DIR_KEY: str(temp_dir / "shared"),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample_dir", "large_dir", "awkward_dir"])
def any_dir(request) -> str:
    """Parametrize over the sample, large and edge-case datasets; the large one exposes estimation error."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def target(tmp_path) -> str:
    """Return an output path that does not exist yet."""
    return str(tmp_path / "target")


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark configuration for the duration of the test."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_tasks(setting) -> None:
    """Disable AQE partition coalescing so that small shuffles use many tasks, as large ones would."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def nothing_is_small(setting) -> None:
    """Disable broadcast joins so that every join uses the code path for large tables."""
    setting(BROADCAST_SETTING, -1)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def crash_at(monkeypatch):
    """Return a context manager that crashes the job just before it publishes to a table with the given path suffix."""

    @contextmanager
    def inject_crash(path_suffix: str, after: int = 0):
        original_publish = {
            table_cls: table_cls.publish for table_cls in (StoredTable, CsvFolder)
        }
        attempts = count()

        def publish_or_crash(table, *args, **kwargs):
            if table.path.endswith(path_suffix) and next(attempts) >= after:
                raise SimulatedCrash(table.path)
            original_publish[type(table)](table, *args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(
            (SimulatedCrash, StreamingQueryException), match=path_suffix
        ):
            for table_cls in original_publish:
                patch.setattr(table_cls, "publish", publish_or_crash)
            yield

    return inject_crash


@pytest.fixture
def measured(spark):
    """Return a context manager that records the Spark job count and input, output and shuffle metrics."""
    sc = spark.sparkContext

    @contextmanager
    def collect_metrics():
        metrics = SimpleNamespace()
        sc.setJobGroup(group_id := uuid4().hex, "")
        yield metrics
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        store = sc._jsc.sc().statusStore()
        jobs = [
            tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(group_id)
        ]
        executed_stage_ids = filter(
            tracker.getStageInfo,
            {stage_id for job in jobs for stage_id in job.stageIds},
        )
        stages = list(map(store.lastStageAttempt, executed_stage_ids))
        metrics.jobs, metrics.read = len(jobs), sum(
            stage.inputRecords() for stage in stages
        )
        metrics.written = sum(stage.outputRecords() for stage in stages)
        metrics.shuffled = sum(stage.shuffleWriteRecords() for stage in stages)
        metrics.shuffled_bytes = sum(stage.shuffleWriteBytes() for stage in stages)

    return collect_metrics
