from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import strategies as st
from pyarrow import parquet

from claimloom.storage.parts import (
    describe_part,
    upload_part,
    write_part,
    write_chunked_part,
)
from claimloom.storage.tasks import TaskFiles
from tests.support.examples import examples

TEXT = st.text('aé👍,"\r\n \t\\\x00\ufeff', max_size=5)


@st.composite
def tables(draw) -> pa.Table:
    column_names = draw(
        st.lists(TEXT.filter(bool), min_size=1, max_size=3, unique=True)
    )
    n_rows = draw(st.integers(0, 4))
    column_strategy = st.lists(st.none() | TEXT, min_size=n_rows, max_size=n_rows)
    table = pa.table(
        [pa.array(draw(column_strategy), pa.string()) for _ in column_names],
        column_names,
    )
    return pa.concat_tables([table[:0], table[:2], table[:0], table[2:]])


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_arbitrary_column_names_and_values_round_trip(tmp_path, file_format):
    files = TaskFiles()
    for table in examples(tables(), 400):
        part = write_part(files, table, f"file:{tmp_path}", "label", file_format)
        n_chars = sum(
            len(cell or "") for column in table.columns for cell in column.to_pylist()
        )
        assert describe_part(files, part) == {
            "column_names": table.column_names,
            "n_rows": len(table),
            "n_chars": n_chars,
        }


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_chunked_write_matches_single_write(tmp_path, file_format):
    files, folder = TaskFiles(), f"file:{tmp_path}"
    for table in examples(tables(), 400):
        part = write_chunked_part(
            files,
            iter([table[:0], table[:1], table[:0], table[1:]]),
            folder,
            "label",
            file_format,
        )
        assert upload_part(files, part, f"{folder}/staged", folder)
        if file_format == "csv":
            assert part == write_part(files, table, folder, "label", file_format)
        else:
            assert parquet.ParquetFile(part.removeprefix("file:")).read().equals(table)


def test_chunked_write_leaves_no_part_file_if_verification_fails(tmp_path, monkeypatch):
    table = pa.table({"a": ["x", None]})
    corrupted_table = pa.table({"a": ["x", ""]})
    write_table = parquet.ParquetWriter.write_table
    # Simulate a faulty writer that converts a null to an empty string.
    monkeypatch.setattr(
        parquet.ParquetWriter,
        "write_table",
        lambda writer, _, **options: write_table(writer, corrupted_table),
    )
    with pytest.raises(OSError, match="do not read back"):
        write_chunked_part(
            TaskFiles(), iter([table, table]), f"file:{tmp_path}", "label", "parquet"
        )
    assert not list(tmp_path.glob("part-*"))
