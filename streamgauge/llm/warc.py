"""Write pages to WARC archives and read archives of any size in parallel byte-range splits."""

import string
import uuid
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    sequence,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from streamgauge.llm.shared_files import create_file, open_file
from streamgauge.llm.steps import store
from streamgauge.llm.tables import deduplicate_by_key
from streamgauge.llm.tasks import (
    Batches,
    map_partitions,
    repartition_if_few_files,
    shuffle_partition_count,
)
from streamgauge.llm.warc_records import Archive, Record, encode_record, payload_digest
from streamgauge.operators.joins import lookup
from streamgauge.storage.files import Location

RECORD_SCHEMA = """
    path string, offset bigint, record_type string, record_id string, url string,
    refers_to string, headers map<string, string>, http_head binary, payload binary,
    payload_digest string"""

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BYTES_PER_BATCH = 8 * 2**20
_RECORDS_PER_BATCH = 4096


def write_warc(
    pages: DataFrame,
    folder: Location,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per page (`page_id`, `url`, binary `payload`) to a new folder.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id becomes
    a response record, and the others become revisit records that reference it and store no
    payload. The id is written to the `Page-ID` header. Null payloads are written as empty, null
    URLs as `about:blank`, and whitespace in URLs is escaped. Pages are deduplicated by id, and
    those with a null id are dropped.

    Returns the `path`, `records` and `bytes` of each archive. Each non-empty task writes one.
    """
    folder.make_new_folder()
    pages = deduplicate_by_key(pages, "page_id", "url", "payload")
    pages = pages.withColumn("payload", coalesce("payload", lit(b"")))
    revisits = store(
        _find_revisits(pages.where(length("payload") >= min_revisit_bytes))
    )
    records_df = repartition_if_few_files(pages, "page_id").join(
        revisits.join_side(), "page_id", "left"
    )
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(_write_archive, folder.uri, date)
    return store(
        map_partitions(
            records_df, write_partition, "path string, records bigint, bytes bigint"
        )
    ).rows


def read_warc(
    folder: Location, split_bytes: int = 64 * 2**20, skip_damaged: bool = False
) -> DataFrame:
    """Recursively read the folder's `*.warc.gz` files into a DataFrame with `RECORD_SCHEMA`.

    Files are divided into splits of `split_bytes`. Each task scans its split for the gzip magic
    bytes, decodes candidates until it finds a valid record, and reads the records that start in
    the split. No index is needed, and each record is read once regardless of split boundaries.

    `payload_digest` is computed from the stored payload, so it is null for revisits. Corrupt data
    fails the read unless `skip_damaged` is set, in which case reading resumes at the next 64 KiB
    of consecutive valid records. Empty files and folders produce no rows.
    """
    spark = folder.spark
    files = spark.read.load(
        folder.path, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    split_starts = sequence(lit(0), col("length") - 1, lit(split_bytes))
    path_col = col("_metadata.file_path").alias("path")
    splits = files.where("length > 0").select(
        path_col, explode(split_starts).alias("start")
    )
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))
    read_partition = partial(_read_ranges, schema, split_bytes, skip_damaged)
    repartitioned_splits = splits.repartition(
        shuffle_partition_count(spark), "path", "start"
    )
    return map_partitions(repartitioned_splits, read_partition, RECORD_SCHEMA)


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Map each duplicate's `page_id` to its `original`, shuffling digests instead of payloads."""
    digests = store(
        pages.select("page_id", unhex(sha2("payload", 256)).alias("digest"))
    ).rows
    duplicate_digests = (
        digests.groupBy("digest")
        .agg(F.min("page_id").alias("original"), count("*").alias("copies"))
        .where("copies > 1")
    )
    duplicate_pages = lookup(
        digests, store(duplicate_digests).rows, ["digest"], ["page_id"], "inner"
    )
    return duplicate_pages.where("page_id != original").select("page_id", "original")


def _write_archive(folder_uri: str, date: str, batches: Batches) -> Batches:
    pages = (
        page
        for batch in batches
        for offset in range(0, len(batch), 256)
        for page in batch.slice(offset, 256).to_pylist()
    )
    if not (first_page := next(pages, None)):
        return
    uri = f"{folder_uri}/part-{TaskContext.get().partitionId():06d}.warc.gz"
    record_count = bytes_written = 0
    with create_file(uri) as file:
        for page in chain([first_page], pages):
            bytes_written += file.write(_encode_page_record(page, date))
            record_count += 1
    yield pa.record_batch(
        {"path": [uri], "records": [record_count], "bytes": [bytes_written]}
    )


def _encode_page_record(page: dict[str, Any], date: str) -> bytes:
    payload = page["payload"]
    digest = payload_digest(page["payload"])

    def make_record_id(page_id: int) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {date} {digest}').urn}>"

    headers = {
        "WARC-Type": "response" if page["original"] is None else "revisit",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = f"HTTP/1.1 200 OK\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if page["original"] is None:
        return encode_record(headers, http_head + payload)
    headers |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(page["original"]),
    }
    return encode_record(headers, http_head)


def _read_ranges(
    schema: pa.Schema, split_bytes: int, skip_damaged: bool, batches: Batches
) -> Batches:
    rows, buffered_bytes = [], 0
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        path, start = split["path"], split["start"]
        with open_file(path) as file:
            for record in Archive(file, path).records(
                start, start + split_bytes, skip_damaged
            ):
                rows.append(_record_to_row(path, record))
                buffered_bytes += len(record.block)
                if (
                    buffered_bytes >= _BYTES_PER_BATCH
                    or len(rows) >= _RECORDS_PER_BATCH
                ):
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)


def _record_to_row(path: str, record: Record) -> dict[str, Any]:
    http_head, payload = record.head_and_payload()
    is_revisit = record.headers["warc-type"] == "revisit"
    return {
        "path": path,
        "offset": record.start,
        "record_type": record.headers["warc-type"],
        "record_id": record.headers.get("warc-record-id"),
        "url": record.headers.get("warc-target-uri"),
        "refers_to": record.headers.get("warc-refers-to"),
        "headers": record.headers,
        "http_head": http_head,
        "payload": None if is_revisit else payload,
        "payload_digest": None if is_revisit else payload_digest(payload),
    }
