"""Batch and streaming readers for landing folders of JSON lines or whole JSON documents."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.functions import col, regexp_replace, xxhash64
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from streamgauge.storage.files import Location

# JSON writers truncate timestamps to milliseconds by default.
TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Moved files keep their modification time. By default, a stream silently skips files that are
# more than a week older than the newest one.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "365000d"}


@dataclass(frozen=True)
class LandingFolder:
    """A landing folder of line-delimited files, read recursively.

    Each line is read as `body`, along with its `source_file` and that file's
    `source_modified_at`. Collectors and archives often wrap each raw line in a JSON envelope
    with source metadata. Pass its DDL schema, including `body`, as `envelope`.
    """

    folder: Location
    envelope: str | None = None
    max_bytes_per_batch: int | None = None

    @cached_property
    def origin(self) -> StructType:
        """The schema of the source metadata columns: every column except `body`."""
        envelope_fields = StructType.fromDDL(self.envelope) if self.envelope else []
        metadata_schema = StructType(
            [field for field in envelope_fields if field.name != "body"]
        )
        return metadata_schema.add("source_file", "string").add(
            "source_modified_at", "timestamp"
        )

    def read(self, files: Sequence[str] = ()) -> DataFrame:
        """Read lines from the given files, defaulting to all files currently in the folder."""
        return self._lines(self.folder.spark.read, list(files) or self.folder.path)

    def stream(self) -> DataFrame:
        """Read lines as a stream, discovering each file once."""
        reader = self.folder.spark.readStream.options(**UNLIMITED_FILE_AGE_OPTIONS)
        if self.max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", self.max_bytes_per_batch)
        return self._lines(reader, self.folder.path)

    def _lines(
        self, reader: DataFrameReader | DataStreamReader, path: str | list
    ) -> DataFrame:
        reader = reader.option("recursiveFileLookup", True)
        if self.envelope:
            lines_df = reader.schema(self.envelope).json(path)
            projection = "*"
        else:
            lines_df = reader.text(path, lineSep="\n")
            projection = "value as body"
        return lines_df.selectExpr(
            projection,
            "_metadata.file_path as source_file",
            "_metadata.file_modification_time as source_modified_at",
        )


def read_event_logs(folder: Location) -> DataFrame:
    """Read a folder of rolling or single-file Spark event logs into the `event_log_lines` schema.

    The files have no line numbers, so IDs are derived by hashing the line and its application path.
    """
    application_path = regexp_replace("source_file", r"/events_\d+_[^/]*$", "")
    lines_df = LandingFolder(folder).read()
    return lines_df.select(
        xxhash64("source_file", "body").alias("line_id"),
        xxhash64(application_path).alias("session_id"),
        "body",
    )


def read_whole_files(folder: Location) -> DataFrame:
    """Read multi-line documents as one row per file: `file_id`, `file_path` and the full `body`."""
    files_df = folder.spark.read.text(
        folder.path, wholetext=True, recursiveFileLookup=True
    )
    return files_df.select(
        xxhash64("_metadata.file_path").alias("file_id"),
        col("_metadata.file_path").alias("file_path"),
        col("value").alias("body"),
    )
