"""Tests for WARC round trips across split boundaries. The corrupt archives are synthetic."""

import gzip
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest

from streamgauge.llm.warc import read_warc, write_warc
from streamgauge.llm.warc_records import (
    GZIP_MAGIC,
    Archive,
    CorruptArchiveError,
    encode_record,
)
from streamgauge.sources.tables import create_local_dataframe
from tests.llm.corpora import make_dirty_data
from tests.support.compare import collect_dicts

PAGES_SCHEMA = "page_id bigint, url string, payload binary"


def resource(block, stored=False):
    member = encode_record({"WARC-Type": "resource"}, block)
    return gzip.compress(gzip.decompress(member), 0) if stored else member


def read_blocks_by_split(content, split_bytes, skip_damaged=False):
    archive = Archive(pa.BufferReader(content), "test")
    return [
        record.block
        for start in range(0, len(content), split_bytes)
        for record in archive.records(start, start + split_bytes, skip_damaged)
    ]


def test_each_record_is_read_exactly_once_for_any_split_size():
    blocks = [
        b"",
        b"plain",
        GZIP_MAGIC * 9,
        b"\r\n\r\nWARC/1.1\r\n",
        gzip.compress(b"no record"),
    ]
    content = b"".join(resource(block, stored=True) for block in blocks)
    for split_bytes in [*range(1, 40), len(content), len(content) + 1]:
        assert read_blocks_by_split(content, split_bytes) == blocks


@pytest.mark.parametrize("split_bytes", [997, 30_011, 70_001])
def test_nested_archive_in_payload_is_not_parsed_as_records(split_bytes):
    nested_archive = b"".join(
        resource(Random(seed).randbytes(3_000)) for seed in range(50)
    )
    blocks = [
        b"first",
        nested_archive,
        b"between",
        resource(b"one inner record"),
        nested_archive,
    ]
    content = b"".join(resource(block, stored=True) for block in blocks)
    assert read_blocks_by_split(content, split_bytes) == blocks


@pytest.mark.parametrize("split_bytes", [7_000, 50_000, 10**6])
def test_corrupt_record_raises_unless_skipping_is_enabled(split_bytes):
    blocks = [Random(seed).randbytes(9_000) for seed in range(30)]
    members = list(map(resource, blocks))
    content = b"".join(members[:15]) + members[15][:-99] + b"".join(members[16:])
    with pytest.raises(CorruptArchiveError):
        read_blocks_by_split(content, split_bytes)
    recovered = read_blocks_by_split(content, split_bytes, skip_damaged=True)
    assert (
        recovered[:7] == blocks[:7]
        and recovered[-14:] == blocks[16:]
        and blocks[15] not in recovered
    )


def test_pages_round_trip_with_deduplicated_payloads(spark, folder):
    large_payload = Random(1).randbytes(300_000)
    payloads = [
        large_payload,
        b"ab",
        None,
        large_payload,
        b"ab",
        b"",
        "żółw".encode(),
        large_payload,
    ]
    urls = [
        None,
        "http://example.test/a b\r\nPage-ID: 9",
        *["http://example.test/"] * 6,
    ]
    rows = [
        dict(page_id=i, url=urls[i], payload=payload)
        for i, payload in enumerate(payloads)
    ]
    output_dir = folder / "crawl é 100%"
    pages_df = make_dirty_data(
        create_local_dataframe(spark, rows, PAGES_SCHEMA), "page_id"
    )
    write_stats_df = write_warc(pages_df, output_dir, min_revisit_bytes=3)
    assert sum(row.records for row in write_stats_df.collect()) == len(rows)

    records = collect_dicts(read_warc(output_dir, split_bytes=40_000))
    records.sort(key=lambda record: int(record["headers"]["page-id"]))
    assert [record["payload"] for record in records] == [
        large_payload,
        b"ab",
        b"",
        None,
        *payloads[4:7],
        None,
    ]
    assert [
        i for i, record in enumerate(records) if record["record_type"] == "revisit"
    ] == [3, 7]
    assert records[3]["refers_to"] == records[7]["refers_to"] == records[0]["record_id"]
    assert records[0]["url"] == "about:blank"
    assert records[1]["url"] == "http://example.test/a%20b%0D%0APage-ID:%209"
    for file in Path(output_dir.path).glob("*.warc.gz"):
        assert gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
    with pytest.raises(FileExistsError):
        write_warc(create_local_dataframe(spark, rows, PAGES_SCHEMA), output_dir)
