"""Test that task file writes are atomic under failed and duplicate task attempts."""

from __future__ import annotations

import pytest

from tests.samples import SimulatedCrash
from tillhouse.llm.executors import create_file


def test_failed_attempt_commits_no_file_and_concurrent_attempts_commit_one(tmp_path):
    output_dir = f"file:{tmp_path}"
    with pytest.raises(SimulatedCrash), create_file(
        output_dir, "part-1"
    ) as failed_attempt:
        failed_attempt.write(b"half")
        raise SimulatedCrash
    assert not list(tmp_path.glob("[!.]*"))
    with create_file(output_dir, "part-1") as original_attempt, create_file(
        output_dir, "part-1"
    ) as speculative_attempt:
        original_attempt.write(b"whole")
        speculative_attempt.write(b"whole")
    assert [file.read_bytes() for file in tmp_path.glob("[!.]*")] == [b"whole"]
