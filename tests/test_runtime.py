"""Test scratch directory management and error handling in concurrent steps."""

from __future__ import annotations

import time
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.samples import SimulatedCrash
from tillhouse.runtime import CHECKPOINT_DIR_KEY, run_concurrently, get_scratch_dir


def make_mock_session(master: str, checkpoint_dir: str | None = None) -> Mock:
    """Return a mock SparkSession, since tests cannot connect to a real cluster."""
    session = Mock(
        conf={} if checkpoint_dir is None else {CHECKPOINT_DIR_KEY: checkpoint_dir}
    )
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_session_uses_configured_checkpoint_dir():
    session = make_mock_session("yarn", "hdfs:///scratch")
    assert get_scratch_dir(session) == "hdfs:///scratch"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch")


def test_only_local_session_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert Path(get_scratch_dir(make_mock_session("local[2]"))).parent == tmp_path
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_scratch_dir(make_mock_session("yarn"))


def test_only_temp_dir_is_removed_at_exit(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    monkeypatch.setattr("atexit.register", mock_register := Mock())
    Path(get_scratch_dir(make_mock_session("local[2]")), "rows").touch()
    get_scratch_dir(make_mock_session("local[2]", str(tmp_path)))
    for (callback, *args), kwargs in mock_register.call_args_list:
        callback(*args, **kwargs)
    assert list(tmp_path.iterdir()) == []


def test_run_concurrently_waits_for_running_steps_before_raising(spark):
    finished = []

    def slow_step() -> None:
        time.sleep(0.2)
        finished.append(True)

    def failing_step() -> None:
        raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        run_concurrently(spark, [failing_step, slow_step])
    assert finished
