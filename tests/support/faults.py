"""Making the storage fail, on purpose, inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from claimloom.storage import distributed
from claimloom.storage.tasks import TaskFiles


@contextmanager
def task_files(replacement: type[TaskFiles]) -> Iterator[None]:
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(distributed, "TaskFiles", replacement)
        yield


def make_failing_install_files(ending: str, for_good: bool = False) -> type[TaskFiles]:
    """Files that cannot move a staged folder to a path with this ending, or ``for_good`` any folder at all."""

    class RefusingFiles(TaskFiles):
        def move(self, source: str, destination: str) -> None:
            if destination.endswith(ending) and (for_good or "_staging" in source):
                raise OSError("storage is down")
            super().move(source, destination)

    return RefusingFiles


def make_corrupting_upload_files() -> type[TaskFiles]:
    class DamagingFiles(TaskFiles):
        def write(
            self, path: str, content: bytes, modified_micros: int | None = None
        ) -> None:
            super().write(
                path,
                (
                    content[::-1]
                    if "_staging" in path and path.endswith(".csv")
                    else content
                ),
            )

    return DamagingFiles
