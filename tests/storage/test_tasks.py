from __future__ import annotations

import codecs
from itertools import count

import pytest
from pyarrow import fs as arrow_fs

from claimloom.storage import tasks
from claimloom.storage.commits import Swap, commit, undo
from claimloom.storage.tasks import TaskFiles
from tests.support import model
from tests.support.landing import write_landing_folder, snapshot_files


@pytest.fixture(params=["file system", "object store"])
def storage(request, tmp_path) -> tuple[TaskFiles, str]:
    files = TaskFiles()
    if request.param == "file system":
        return files, f"file:{tmp_path}"
    # Simulate an object store that is not known to support directory renames.
    files._connections["store", "bucket"] = (
        arrow_fs.SubTreeFileSystem(str(tmp_path), arrow_fs.LocalFileSystem()),
        "",
    )
    return files, "store://bucket"


class SimulatedCrash(BaseException):
    """Simulates a killed process, where no cleanup runs."""


def inject_move_failure(
    files: TaskFiles, call_index: int, error_type: type[BaseException]
) -> None:
    original_move, call_counter = files.move, count()

    def move_or_fail(source: str, destination: str) -> None:
        if next(call_counter) == call_index:
            raise error_type
        original_move(source, destination)

    files.move = move_or_fail


@pytest.mark.parametrize("error", [OSError, SimulatedCrash])
@pytest.mark.parametrize("number", range(7))
def test_commit_rolls_back_after_error_or_crash_at_any_move(
    storage, tmp_path, number, error
):
    files, root = storage
    old_files = {f"{name}/part-{part}-old": "old" for name in "ab" for part in "01"}
    new_files = {f"{name}/part-new": "new" for name in "abc"}
    write_landing_folder(tmp_path / "live", old_files)
    write_landing_folder(tmp_path / "staged", new_files)
    commit_record_path = f"{root}/_pending/unit"
    swaps = [
        Swap(*(f"{root}/{folder}/{name}" for folder in ("staged", "live", "kept")))
        for name in "abc"
    ]

    inject_move_failure(files, number, error)
    with pytest.raises(error):
        commit(files, commit_record_path, swaps)
    assert (
        len({content for content, _ in snapshot_files(tmp_path / "live").values()}) <= 1
    ), "old and new never mix"
    if error is SimulatedCrash:
        undo(files, commit_record_path)
    assert snapshot_files(tmp_path / "live").keys() == old_files.keys()

    commit(files, commit_record_path, swaps)
    undo(files, commit_record_path)
    assert snapshot_files(tmp_path / "live").keys() == new_files.keys()
    assert snapshot_files(tmp_path / "kept").keys() == old_files.keys()


def test_discard_staging_rejects_non_staging_folder(tmp_path):
    with pytest.raises(ValueError, match="no staging folder"):
        TaskFiles().discard_staging(f"file:{tmp_path}")


def test_failed_write_preserves_existing_file_and_leaves_no_temp_files(
    storage, tmp_path
):
    files, root = storage
    write_landing_folder(
        tmp_path,
        {"out/report.csv": "old", "parts/part-0": "a\n", "parts/part-1/unreadable": ""},
    )
    before = snapshot_files(tmp_path / "out")
    with pytest.raises(OSError):
        files.join_parts(f"{root}/parts", f"{root}/out/report.csv")
    assert snapshot_files(tmp_path / "out") == before


def test_join_parts_concatenates_in_order_and_skips_marker_files(storage, tmp_path):
    files, root = storage
    write_landing_folder(
        tmp_path,
        {
            "parts/part-1": "b\n",
            "parts/part-0": "a\n",
            "parts/_SUCCESS": "x",
            "parts/.part-0.crc": "x",
        },
    )
    files.join_parts(f"{root}/parts", f"{root}/out/report.csv.gz", "header\n")
    assert (tmp_path / "out/report.csv.gz").read_text() == "header\na\nb\n"


@pytest.mark.parametrize(
    "content",
    # Synthetic inputs that are deliberately not valid UTF-8.
    [
        "a👍é".encode("utf-16"),
        codecs.BOM_UTF16_BE + "a👍".encode("utf-16-be"),
        codecs.BOM_UTF16_LE + b"a\0b",
        codecs.BOM_UTF8 + b"\xe9",
    ],
)
def test_transcoding_is_independent_of_buffer_boundaries(
    tmp_path, monkeypatch, content
):
    monkeypatch.setattr(tasks, "_COPY_BYTES", 3)
    write_landing_folder(tmp_path, {"in": content})
    encoding, text = model.decode(content)
    actual = TaskFiles().recode(f"file:{tmp_path}/in", f"file:{tmp_path}/out")
    assert actual == {"encoding": encoding, "size_bytes": len(text.encode())}
    assert (tmp_path / "out").read_bytes() == text.encode()
