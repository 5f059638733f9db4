"""Listing, renaming and marker file helpers for Spark's configured file system. They never read or write table data."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


@contextmanager
def storage_errors() -> Iterator[None]:
    """Re-raise storage and database failures as ``OSError``. Other exceptions propagate unchanged."""
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(str(error)) from error
        if (error.getCondition() or "").startswith("FAILED_JDBC"):
            raise OSError(str(error)) from error
        raise
    except Py4JJavaError as error:
        cause = error.java_exception
        while cause is not None and not _is_io_exception(cause):
            cause = cause.getCause()
        if cause is not None:
            raise OSError(cause.toString()) from error
        raise


def _is_io_exception(throwable) -> bool:
    java_class = throwable.getClass()
    while java_class is not None and java_class.getName() not in (
        "java.io.IOException",
        "java.sql.SQLException",
    ):
        java_class = java_class.getSuperclass()
    return java_class is not None


class Folder:
    """A folder on a Hadoop-compatible file system. Names are relative to it and may contain slashes."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def path(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.root}/{name}"

    @storage_errors()
    def absolute_root(self) -> str:
        """Return the folder's fully qualified URI, which is independent of the working directory."""
        return (
            self._file_system().makeQualified(self._hadoop_path(self.root)).toString()
        )

    @storage_errors()
    def exists(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._file_system().exists(self._entry(name))

    @storage_errors()
    def matching(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        depth = pattern.count("/") + 1
        statuses = self._file_system().globStatus(self._entry(pattern)) or []
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    @storage_errors()
    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern without fetching their names."""
        return len(self._file_system().globStatus(self._entry(pattern)) or [])

    @storage_errors()
    def size(self, names: Iterable[str | None]) -> int:
        """Return the total size of the given subfolders in bytes, skipping ``None`` and empty names."""
        return sum(
            self._file_system().getContentSummary(self._entry(name)).getLength()
            for name in names
            if name
        )

    @storage_errors()
    def read_text(self, name: str) -> str:
        """Read a small marker file as text."""
        stream = self._file_system().open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    @storage_errors()
    def write_text(self, name: str, text: str) -> None:
        """Write a small marker file, creating parent folders as needed."""
        stream = self._file_system().create(self._entry(name), True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    @storage_errors()
    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small file by renaming a temp file. Raise ``FileExistsError`` instead of overwriting."""
        temp_name = f"{name}.draft-{uuid.uuid4().hex}"
        file_system = self._file_system()
        self.write_text(temp_name, text)
        if self.exists(name):
            raise FileExistsError(self.path(name))
        if not file_system.rename(self._entry(temp_name), self._entry(name)):
            raise OSError(f"Could not put {self.path(name)} in place")

    @contextmanager
    def temporary_subfolder(self, prefix: str) -> Iterator[str]:
        """Yield a unique subfolder name and recursively delete the subfolder on exit."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._file_system().delete(self._entry(name), True)

    def _entry(self, name: str):
        return self._hadoop_path(self.path(name))

    def _file_system(self):
        return self._hadoop_path(self.root).getFileSystem(self._configuration)
