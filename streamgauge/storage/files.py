"""File and folder operations on any file system Spark supports (local, HDFS, object stores)."""

import errno
import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import Literal

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from streamgauge.session import default_settings

# Opening a file takes longer than writing a small one, so even small writes should use all cores.
_WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "32KB"}
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

_READ_BYTES = 2**18

# Error codes returned by mounted file systems that don't support hard links.
_LINK_UNSUPPORTED_ERRNOS = (errno.EPERM, errno.ENOSYS, errno.EOPNOTSUPP)


@dataclass(frozen=True)
class Location:
    """A file or folder on shared storage. Use `/` to join path components."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI, which resolves the same way on every node."""
        return (
            self._file_system.makeQualified(self._hadoop_path).toUri().toASCIIString()
        )

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._hadoop_path)

    def make_folder(self) -> None:
        """Create the folder and its parents if they don't exist."""
        self._file_system.mkdirs(self._hadoop_path)

    def make_new_folder(self) -> None:
        """Create a folder for a single writer. Raises `FileExistsError` if it isn't empty."""
        if self.names():
            raise FileExistsError(f"{self.path} holds files already")
        self.make_folder()

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the folder doesn't exist."""
        if not self.exists():
            return []
        statuses = self._file_system.listStatus(self._hadoop_path)
        names = [statuses[i].getPath().getName() for i in range(len(statuses))]
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def files_and_bytes(self) -> tuple[int, int]:
        """Return the folder's recursive file count and total size in bytes."""
        summary = self._file_system.getContentSummary(self._hadoop_path)
        return summary.getFileCount(), summary.getLength()

    def read_text(self) -> str:
        """Read the entire contents of a small UTF-8 file."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def lines_backwards(self) -> Iterator[str]:
        """Yield the lines of a UTF-8 file in reverse order, reading chunks lazily."""
        end = self._file_system.getFileStatus(self._hadoop_path).getLen()
        partial_line = b""
        while end:
            start = max(0, end - _READ_BYTES)
            stream = self._file_system.open(self._hadoop_path)
            try:
                stream.seek(start)
                chunk = bytes(stream.readNBytes(end - start))
            finally:
                stream.close()
            partial_line, *lines = (chunk + partial_line).split(b"\n")
            yield from (line.decode() for line in reversed(lines))
            end = start
        yield partial_line.decode()

    def publish_text(self, content: str) -> None:
        """Atomically create a UTF-8 text file. See `publish_bytes`."""
        self.publish_bytes(content.encode())

    def publish_bytes(self, content: bytes) -> None:
        """Create the file atomically so that readers never see a partial write.

        With concurrent writers, one succeeds and the others get `FileExistsError`, provided that
        the file system supports hard links or, like HDFS, a rename that doesn't overwrite.
        """
        folder, _, name = self.path.rpartition("/")
        temp_file = Location(self.spark, f"{folder}/.{name}.{uuid.uuid4().hex}")
        if self._file_system.getScheme() == "file" and self._publish_by_link(
            content, temp_file.name
        ):
            return
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)

    def write_rows(
        self,
        rows: DataFrame,
        *partitions: str,
        file_format: str = "parquet",
        mode: Literal["error", "append"] = "error",
        **options: str,
    ) -> None:
        """Write the DataFrame to this folder, partitioned by the given columns."""
        with default_settings(self.spark, _WRITE_SETTINGS):
            rows.write.save(
                self.path,
                file_format,
                mode,
                partitions,
                **_NO_SUCCESS_MARKER_OPTIONS,
                **options,
            )

    def move_to(self, target: "Location") -> None:
        """Rename this file or folder. Raises `FileExistsError` if the target exists."""
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            error_type = FileExistsError if target.exists() else OSError
            raise error_type(f"can't move {self.path} to {target.path}")

    def _publish_by_link(self, content: bytes, temp_name: str) -> bool:
        """Publish the file using a hard link. Return False if hard links are unsupported.

        A local rename would overwrite an existing target, whereas creating a link fails.
        """
        target_path = Path(
            self._file_system.makeQualified(self._hadoop_path).toUri().getPath()
        )
        self._file_system.mkdirs(self._hadoop_path.getParent())
        temp_path = target_path.with_name(temp_name)
        temp_path.write_bytes(content)
        try:
            os.link(temp_path, target_path)
        except OSError as error:
            if error.errno in _LINK_UNSUPPORTED_ERRNOS:
                return False
            raise
        finally:
            temp_path.unlink()
        return True

    @cached_property
    def _hadoop_path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
