"""Tests that jobs produce the same results when tasks are killed during file operations."""

from __future__ import annotations

import os
from pathlib import Path
from random import Random

import pytest
from pyspark import TaskContext

from claimloom.plans.catalog import QUERIES
from claimloom.plans.sql import load_reference_sql
from claimloom.storage import distributed
from claimloom.storage.tasks import TaskFiles
from tests.support.compare import assert_matches_sql


@pytest.fixture
def dying_workers(monkeypatch, tmp_path) -> Path:
    """Inject a worker crash into a task's first attempt, on one of its first few storage calls."""

    class CrashingStorage:
        def __init__(self, storage, task_context: TaskContext) -> None:
            self._storage = storage
            self._name = str(task_context.taskAttemptId())
            self._n_calls_left = Random(self._name).randrange(12)

        def __getattr__(self, name: str):
            self._n_calls_left -= 1
            if self._n_calls_left < 0:
                (tmp_path / self._name).touch()
                os._exit(1)
            return getattr(self._storage, name)

    class CrashingTaskFiles(TaskFiles):
        def __init__(self, settings) -> None:
            super().__init__(settings)
            task_context, (storage, root) = (
                TaskContext.get(),
                self._connections["file", ""],
            )
            if task_context.attemptNumber() == 0:
                self._connections["file", ""] = (
                    CrashingStorage(storage, task_context),
                    root,
                )

    monkeypatch.setattr(distributed, "TaskFiles", CrashingTaskFiles)
    return tmp_path


@pytest.mark.parametrize(
    "name", ["merge_plain_files", "daily_refresh_landed", "rewrite_typed_reports"]
)
def test_worker_crashes_do_not_affect_results(
    spark, awkward_tables, dying_workers, name
):
    assert_matches_sql(
        QUERIES[name](spark, awkward_tables), load_reference_sql()[name], awkward_tables
    )
    assert len(list(dying_workers.iterdir())) >= 3
