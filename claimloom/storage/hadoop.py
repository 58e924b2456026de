"""Driver-side folder operations on the Hadoop file systems configured for the Spark session."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from claimloom.storage.stores import STORE_SETTINGS_PATTERN, UnusableStoreError
from claimloom.storage.tasks import TaskFiles


def escape_glob(path: str) -> str:
    """Escape wildcard characters in a path, since Spark's readers treat paths as glob patterns."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


@contextmanager
def mounted(spark: SparkSession, **folders: str) -> Iterator[str]:
    """Temporarily mount fully qualified folders by name in a new ``viewfs`` mount table and yield its URI."""
    mount_table = f"store-{uuid.uuid4().hex}"
    links = {
        f"fs.viewfs.mounttable.{mount_table}.link./{name}": quote(path, safe=":/@")
        for name, path in folders.items()
    }
    for conf_key, path in links.items():
        spark.conf.set(conf_key, path)
    try:
        yield f"viewfs://{mount_table}"
    finally:
        for conf_key in links:
            spark.conf.unset(conf_key)


class HadoopFiles:
    """Minimal Hadoop FileSystem wrapper for managing job folders. Per-data-file work belongs on the executors."""

    def __init__(self, spark: SparkSession) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def _resolve(self, path: str):
        hadoop_path = self._path_class(path)
        try:
            return hadoop_path.getFileSystem(self._configuration), hadoop_path
        except Py4JJavaError as error:
            raise UnusableStoreError(
                f"the session cannot open {path}: {error.java_exception.getMessage()}"
            ) from None

    def settings(self) -> dict[str, str]:
        """Return the session's mount tables, endpoints and credentials, so tasks can access the same stores."""
        store_conf = self._configuration.getValByRegex(STORE_SETTINGS_PATTERN)
        return {key: store_conf.get(key) for key in store_conf.keySet().toArray()}

    def qualify(self, path: str) -> str:
        """Return the absolute path with its scheme, which resolves to the same location on every node."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def require(self, path: str) -> str:
        """Return a folder's qualified path, raising ``FileNotFoundError`` if it does not exist."""
        if not self.exists(path):
            raise FileNotFoundError(f"{path} does not exist")
        return self.qualify(path)

    def require_reachable(self, path: str) -> str:
        """Like ``require``, but also check that tasks can open the folder without Spark's readers and writers."""
        qualified_path = self.require(path).rstrip("/")
        try:
            is_visible = TaskFiles(self.settings()).exists(qualified_path)
        except OSError as error:
            raise UnusableStoreError(f"tasks cannot open {path}: {error}") from error
        if not is_visible:
            raise UnusableStoreError(f"tasks do not see {path}")
        return qualified_path

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._resolve(path)
        if not fs.mkdirs(hadoop_path):
            raise OSError(f"cannot create {path}")

    def touch(self, path: str) -> None:
        fs, hadoop_path = self._resolve(path)
        fs.create(hadoop_path, True).close()

    def write(self, path: str, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        folder, _, name = path.rpartition("/")
        fs, temp_path = self._resolve(f"{folder}/.{name}.{uuid.uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        self.move(temp_path.toString(), path)

    def read_whole(self, path: str) -> bytes | None:
        """Return the contents of a small file, or None if it does not exist."""
        fs, hadoop_path = self._resolve(path)
        if not fs.exists(hadoop_path):
            return None
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def move(self, source: str, destination: str) -> None:
        """Rename ``source``, creating parent folders as needed. Fails if ``destination`` already exists."""
        fs, hadoop_path = self._resolve(destination)
        fs.mkdirs(hadoop_path.getParent())
        if fs.exists(hadoop_path) or not fs.rename(
            self._path_class(source), hadoop_path
        ):
            raise OSError(f"cannot move {source} to {destination}")

    def matching(self, folder: str, pattern: str) -> list[str]:
        """Return the paths under ``folder`` that match a glob pattern."""
        fs, hadoop_path = self._resolve(f"{escape_glob(folder)}/{pattern}")
        return [
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
        ]

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a uniquely named folder in ``parent`` and delete it on exit. Nothing else is ever deleted."""
        path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(path)
        try:
            yield path
        finally:
            fs, hadoop_path = self._resolve(path)
            fs.delete(hadoop_path, True)
