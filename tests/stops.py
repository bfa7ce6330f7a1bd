"""Fault injection helpers that simulate a job being killed at a chosen point."""

import secrets
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tickloom.sources import files

INJECTED_FAILURE_MESSAGE = "stopped by the test"


def inject_failure_after(monkeypatch, target, name):
    """Patch a function so that its next call runs to completion and then raises ``InterruptedError``."""
    original = getattr(target, name)

    def fail_once(*args):
        monkeypatch.setattr(target, name, original)
        original(*args)
        raise InterruptedError(INJECTED_FAILURE_MESSAGE)

    monkeypatch.setattr(target, name, fail_once)


def assert_injected_failure(query):
    with pytest.raises(StreamingQueryException, match=INJECTED_FAILURE_MESSAGE):
        query.awaitTermination()


def simulate_restart():
    """Generate a new run ID so that existing files are treated as output of a previous run."""
    files.RUN_ID = secrets.token_hex(6)


def run_with_failure_at(step, table, job):
    """Run a job, injecting a failure before file operation ``step`` on the table; return whether it was triggered.

    Spark writes have two extra failure points: after all but one file is written, and after all files are written.
    Each failure simulates a restart, so the next attempt behaves like a new process.
    """
    step_counter = count()
    original_add_parquet = files.add_parquet

    def should_fail(path):
        return f"{path}/".startswith(f"{table.path}/") and next(step_counter) == step

    def with_failure_injection(operation):
        def wrapper(spark, path, *args):
            if should_fail(path):
                raise InterruptedError(INJECTED_FAILURE_MESSAGE)
            operation(spark, path, *args)

        return wrapper

    def add_parquet_with_failure(spark, path, writer):
        existing_files = set(Path(path).glob("*=*/**/*.parquet"))
        original_add_parquet(spark, path, writer)
        for n_missing_files in (1, 0):
            if should_fail(path):
                for file in sorted(
                    set(Path(path).glob("*=*/**/*.parquet")) - existing_files
                )[:n_missing_files]:
                    file.unlink()
                raise InterruptedError(INJECTED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "add_parquet", add_parquet_with_failure)
        for name in ("add_parquet", "make_folder", "write_bytes", "remove_own"):
            patch.setattr(files, name, with_failure_injection(getattr(files, name)))
        try:
            job()
        except (InterruptedError, StreamingQueryException) as exc:
            assert INJECTED_FAILURE_MESSAGE in str(exc)
            simulate_restart()
            return True
    return False


def inject_failure_at_each_step(table, job):
    """Retry a job until it succeeds, injecting the failure one step later each time and yielding each failed step."""
    for step in count():
        if not run_with_failure_at(step, table, job):
            assert step > 1
            return
        yield step
