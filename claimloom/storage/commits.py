"""Replace multiple published folders in a single all-or-nothing commit.

A commit record lists the folders being replaced, and its file name tracks the current phase. All live folders
are moved to backup before any staged folder is installed, so readers never see a mix of old and new data. The
commit is final once the record is archived. Errors roll back immediately; a crash is rolled back on the next start.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Sequence
from typing import NamedTuple, Protocol

PENDING_FOLDER = "_pending"
BACKUP_FOLDER = "_replaced"

_INSTALLING_SUFFIX = ".installing"


class Store(Protocol):
    def exists(self, path: str) -> bool: ...

    def move(self, source: str, destination: str) -> None: ...

    def read_whole(self, path: str) -> bytes | None: ...

    def write(self, path: str, content: bytes) -> None: ...


class Swap(NamedTuple):
    staged: str
    live: str
    retired: str


def commit(files: Store, record: str, swaps: Sequence[Swap]) -> None:
    """Apply all swaps or none. ``record`` is the commit record's path in these live folders' ``PENDING_FOLDER``."""
    undo(files, record)
    try:
        files.write(record, json.dumps(swaps).encode())
        for swap in swaps:
            _move_if_exists(files, swap.live, swap.retired)
        files.move(record, record + _INSTALLING_SUFFIX)
        for swap in swaps:
            files.move(swap.staged, swap.live)
        _archive_commit_record(files, record + _INSTALLING_SUFFIX, "committed")
    except Exception:
        undo(files, record)
        raise


def undo(files: Store, record: str) -> None:
    """Roll back this record's commit if it is incomplete, restoring the previous live folders. Idempotent."""
    record = record.removesuffix(_INSTALLING_SUFFIX)
    if swaps := _read_commit_record(files, record + _INSTALLING_SUFFIX):
        for swap in swaps:
            _move_if_exists(files, swap.live, swap.staged)
        files.move(record + _INSTALLING_SUFFIX, record)
    if swaps := _read_commit_record(files, record):
        for swap in swaps:
            _move_if_exists(files, swap.retired, swap.live)
        _archive_commit_record(files, record, "undone")


def _read_commit_record(files: Store, record: str) -> list[Swap]:
    return [Swap(*paths) for paths in json.loads(files.read_whole(record) or "[]")]


def _move_if_exists(files: Store, source: str, destination: str) -> None:
    if files.exists(source):
        files.move(source, destination)


def _archive_commit_record(files: Store, record: str, status: str) -> None:
    root = posixpath.dirname(posixpath.dirname(record))
    files.move(
        record, f"{root}/{BACKUP_FOLDER}/_records/{uuid.uuid4().hex}-{status}.json"
    )
