"""Single-file operations that run inside Spark tasks (see ``claimloom.storage.distributed``).

All paths are fully qualified (``file:/...``, ``hdfs://...``). Every operation is safe to
repeat when a task is retried.
"""

from __future__ import annotations

import codecs
import os
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import chain, islice

from pyarrow import NativeFile
from pyarrow.fs import FileSelector, FileSystem, FileType

from claimloom.storage.stores import Settings, resolve_mount_path, connect, split_uri

# Remote storage has high latency but handles concurrency well, so each task keeps this many requests in flight.
CONCURRENT_CALLS = 16
STAGING_PREFIX = "_staging"

# Each concurrent call holds a few buffers of this size.
_COPY_BYTES = 1 << 20
_SEARCH_BYTES = 16 << 10
_FOLDER_RENAME_FILESYSTEMS = ("local", "hdfs")
# Matches the temporary file of an in-progress write. A killed task leaves one behind.
_PARTIAL_NAME_PATTERN = re.compile(r"\.[0-9a-f]{32}\.partial")
_STAGING_NAME_PATTERN = re.compile(rf"{STAGING_PREFIX}-[0-9a-f]{{32}}-[0-9a-f]{{64}}")


class TaskFiles:
    """Per-task filesystem client that caches one connection per store, configured from the session's ``settings``."""

    def __init__(self, settings: Settings | None = None) -> None:
        self._settings = settings or {}
        self._connections = {("file", ""): connect("file", "", self._settings)}

    def exists(self, path: str) -> bool:
        filesystem, fs_path = self._resolve(path)
        return filesystem.get_file_info(fs_path).type != FileType.NotFound

    def entries(self, folder: str) -> list[dict]:
        """List a folder non-recursively, with UTC modification times. Return an empty list if it does not exist."""
        filesystem, fs_path = self._resolve(folder)
        try:
            file_infos = filesystem.get_file_info(
                FileSelector(fs_path, allow_not_found=True)
            )
        except NotADirectoryError:
            return []
        return [
            {
                "path": f"{folder}/{info.base_name}",
                "name": info.base_name,
                "is_folder": not info.is_file,
                "size_bytes": info.size,
                "modified_at": (info.mtime_ns or 0) // 1000,
            }
            for info in file_infos
            if info.type != FileType.NotFound
            and not _PARTIAL_NAME_PATTERN.fullmatch(info.base_name)
        ]

    def read(self, path: str, offset: int, n_bytes: int) -> bytes:
        """Read exactly ``n_bytes`` starting at ``offset``, raising ``OSError`` on a short read."""
        with self.open(path) as file:
            content = file.read_at(n_bytes, offset)
        if len(content) != n_bytes:
            raise OSError(f"{path} shrank after it was listed")
        return content

    def read_whole(self, path: str) -> bytes | None:
        """Read a whole file into memory, or return None if it does not exist. Use only for files of bounded size."""
        try:
            with self.open(path) as file:
                return file.read()
        except (FileNotFoundError, NotADirectoryError):
            return None

    def find_line_end(self, path: str, offset: int, n_bytes: int) -> int | None:
        """Return the offset of the first CR or LF in the byte range, or None. Reads in chunks to limit read-ahead."""
        start, end = offset, offset + n_bytes
        while start < end:
            chunk_size = min(
                max(start - offset, _SEARCH_BYTES), _COPY_BYTES, end - start
            )
            match = re.search(rb"[\r\n]", self.read(path, start, chunk_size))
            if match:
                return start + match.start()
            start += chunk_size
        return None

    def read_first_line(self, path: str, offset: int, size_bytes: int) -> bytes:
        """Read the first line, including its terminator, of the ``size_bytes``-long file stored at ``offset``."""
        line_end = self.find_line_end(path, offset, size_bytes)
        return self.read(
            path, offset, size_bytes if line_end is None else line_end + 1 - offset
        )

    def write(
        self, path: str, content: bytes, modified_micros: int | None = None
    ) -> None:
        """Overwrite a file. The modification time can only be set on a locally mounted filesystem."""
        self._replace(path, [content])
        if modified_micros is not None and resolve_mount_path(
            path, self._settings
        ).startswith("file:"):
            os.utime(self._resolve(path)[1], ns=(modified_micros * 1000,) * 2)

    def copy(self, source: str, destination: str) -> None:
        """Copy a file, overwriting ``destination``. Small files take a single write; larger ones are streamed."""
        chunks = self.chunks(source)
        head = list(islice(chunks, 2))
        if len(head) < 2:
            self.write(destination, b"".join(head))
        else:
            self._replace(destination, chain(head, chunks))

    def join_parts(self, folder: str, destination: str, header: str = "") -> None:
        """Concatenate ``header`` and the folder's part files, in name order, overwriting ``destination``."""
        part_chunks = chain.from_iterable(map(self.chunks, self.part_files(folder)))
        self._replace(destination, chain([header.encode()], part_chunks))

    def recode(self, path: str, destination: str) -> dict:
        """Transcode a non-UTF-8 file to UTF-8: from UTF-16 if it has that BOM and is valid, otherwise from Latin-1."""

        def transcode_from(encoding: str, offset: int) -> dict:
            text_chunks = codecs.iterdecode(self.chunks(path, offset), encoding)
            return {
                "encoding": encoding,
                "size_bytes": self._replace(destination, map(str.encode, text_chunks)),
            }

        head = next(self.chunks(path), b"")
        if head.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
            try:
                return transcode_from("utf-16", 0)
            except UnicodeDecodeError:
                return transcode_from("latin-1", 0)
        return transcode_from(
            "latin-1", len(codecs.BOM_UTF8) if head.startswith(codecs.BOM_UTF8) else 0
        )

    def part_files(self, folder: str) -> list[str]:
        """List a dataset's part files in name order, excluding hidden and marker files."""
        return sorted(
            entry["path"]
            for entry in self.entries(folder)
            if not entry["name"].startswith((".", "_"))
        )

    def move(self, source: str, destination: str) -> None:
        """Rename a file or folder, creating parent folders. On object stores, folders are moved file by file."""
        filesystem, dest_path = self._resolve(destination)
        src_path = self._resolve(source)[1]
        if (
            filesystem.type_name in _FOLDER_RENAME_FILESYSTEMS
            or filesystem.get_file_info(src_path).type != FileType.Directory
        ):
            filesystem.create_dir(posixpath.dirname(dest_path))
            filesystem.move(src_path, dest_path)
            return
        names = [entry["name"] for entry in self.entries(source)]
        with ThreadPoolExecutor(CONCURRENT_CALLS) as pool:
            list(
                pool.map(
                    lambda name: self.move(f"{source}/{name}", f"{destination}/{name}"),
                    names,
                )
            )

    def discard_staging(self, folder: str) -> None:
        """Delete a staging folder generated by this run. Reject paths that do not match the staging name pattern."""
        if not _STAGING_NAME_PATTERN.fullmatch(posixpath.basename(folder)):
            raise ValueError(f"{folder} is no staging folder")
        filesystem, fs_path = self._resolve(folder)
        if self.exists(folder):
            filesystem.delete_dir(fs_path)

    def _resolve(self, path: str) -> tuple[FileSystem, str]:
        scheme, authority, uri_path = split_uri(
            resolve_mount_path(path, self._settings)
        )
        if (scheme, authority) not in self._connections:
            self._connections[scheme, authority] = connect(
                scheme, authority, self._settings
            )
        filesystem, prefix = self._connections[scheme, authority]
        return filesystem, prefix + uri_path

    def open(self, path: str) -> NativeFile:
        filesystem, fs_path = self._resolve(path)
        return filesystem.open_input_file(fs_path)

    def chunks(self, path: str, offset: int = 0) -> Iterator[bytes]:
        with self.open(path) as file:
            file.seek(offset)
            while chunk := file.read(min(_COPY_BYTES, file.size() - file.tell())):
                yield chunk

    def _replace(self, path: str, chunks: Iterable[bytes]) -> int:
        with self.replacing(path) as stream:
            return sum(map(stream.write, chunks))

    @contextmanager
    def replacing(self, path: str) -> Iterator[NativeFile]:
        """Yield a stream to a hidden temporary file, then verify its stored size and rename it to ``path``."""
        filesystem, fs_path = self._resolve(path)
        folder = posixpath.dirname(fs_path)
        filesystem.create_dir(folder)
        temp_path = f"{folder}/.{uuid.uuid4().hex}.partial"
        stream = filesystem.open_output_stream(temp_path, compression=None)
        try:
            with stream:
                yield stream
                bytes_written = stream.tell()
            if filesystem.get_file_info(temp_path).size != bytes_written:
                raise OSError(
                    f"{path} was stored with another size than the {bytes_written} bytes sent"
                )
            filesystem.move(temp_path, fs_path)
        except BaseException:
            filesystem.delete_file(temp_path)
            raise
