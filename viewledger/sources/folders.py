"""File and folder utilities for any file system Spark is configured to access."""

import io
import re
import uuid
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

ARROW_SCHEMES = ("file:", "hdfs:", "s3:", "s3a:", "gs:")
_COMMIT_MARKER = "_SUCCESS"
_WRITE_IN_PROGRESS = "_temporary"


class UnfinishedOutputError(RuntimeError):
    """Raised when the job writing a folder is still running or stopped before committing."""


def literal_path(path: str) -> str:
    """Escape glob characters so Spark reads the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def arrow_file_system(absolute_path: str) -> tuple[fs.FileSystem, str]:
    """Resolve an `ARROW_SCHEMES` URI to a PyArrow file system and path for use inside tasks."""
    if absolute_path.startswith("file:"):
        return fs.LocalFileSystem(), absolute_path.removeprefix("file:")
    return fs.FileSystem.from_uri(
        quote(absolute_path.replace("s3a:", "s3:", 1), safe="/:@")
    )


class SparkFile(io.RawIOBase):
    """A read-only file opened on the driver through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._size = hadoop_fs.getFileStatus(hadoop_path).getLen()
        self._position = 0
        self._stream = hadoop_fs.open(hadoop_path)

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = offset + (0, self._position, self._size)[whence]
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        self._stream.seek(self._position)
        content = self._stream.readNBytes(len(buffer))
        buffer[: len(content)] = content
        self._position += len(content)
        return len(content)

    def close(self) -> None:
        self._stream.close()
        super().close()


class Folder:
    """An output folder for Spark jobs, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._locate = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._locate(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._locate(self.path)).toString()

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry with this name."""
        return self._files.exists(self._locate(self.path, name))

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries."""
        if not self._files.exists(self._locate(self.path)):
            return []
        statuses = self._files.listStatus(self._locate(self.path))
        # Fetch the listing from the JVM as one string to avoid several Py4J calls per entry.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def is_empty(self) -> bool:
        """Return whether the folder is missing or has no entries."""
        path = self._locate(self.path)
        return not (self._files.exists(path) and len(self._files.listStatus(path)))

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._locate(self.path)).getLength()

    def mark(self, name: str) -> None:
        """Create an empty marker file in the folder."""
        self.write(name, b"")

    def write(self, name: str, content: bytes) -> None:
        """Write a small file to the folder, overwriting it if it exists."""
        stream = self._files.create(self._locate(self.path, name), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def make(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._locate(self.path))

    def is_committed(self) -> bool:
        """Return whether the folder has the `_SUCCESS` marker of a committed Spark job."""
        return self.has(_COMMIT_MARKER)

    def committed_at(self) -> int:
        """Return the commit time in epoch milliseconds, or 0 if the folder is not committed."""
        if not self.is_committed():
            return 0
        marker_status = self._files.getFileStatus(
            self._locate(self.path, _COMMIT_MARKER)
        )
        return marker_status.getModificationTime()

    def require_finished(self) -> None:
        """Raise on incomplete job output, which would otherwise be read as empty input.

        Files written by other tools do not need a commit marker.
        """
        if self.is_committed():
            return
        if self.has(_WRITE_IN_PROGRESS) or self.is_empty():
            raise UnfinishedOutputError(f"{self.path} holds no finished output")


class ScratchFolder(Folder):
    """A uniquely named folder under `parent`, deleted on application exit if not removed sooner."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/viewledger-{uuid.uuid4().hex}")
        self.make()
        self._files.deleteOnExit(self._locate(self.path))

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._files.delete(self._locate(self.path), True)
        self._files.cancelDeleteOnExit(self._locate(self.path))
