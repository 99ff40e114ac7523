"""Tests for WARC round trips and recovery from corrupted archives. All pages are synthetic."""

import datetime as dt
import gzip
import hashlib
import io
import tracemalloc
import zlib
from types import SimpleNamespace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql.functions import col, spark_partition_id

from panelcast.llm import warc, warc_records
from panelcast.llm.warc import parse_page_id, read_archives, write_archives
from panelcast.llm.warc_records import Gap, Record, build_record, recover_records
from tests.llm.corpus import generate_text, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
NOON = dt.datetime(2021, 3, 1, 12, tzinfo=dt.timezone.utc)


def record(number, block=None):
    fields = {"WARC-Type": "resource", "WARC-Record-ID": f"<urn:test:{number}>"}
    return build_record(
        fields, generate_text(number, 40).encode() if block is None else block
    )


def summarize_records(content, **options):
    """Return the recovered items, with valid records reduced to their numeric IDs and gaps as is."""
    return [
        item if isinstance(item, Gap) else int(item.fields["warc-record-id"][10:-1])
        for item in recover_records(io.BytesIO(content), **options)
    ]


def test_round_trip_stores_duplicates_as_revisit_records(spark, either_join, tmp_path):
    large_html = "é" * 50
    embedded_warc = f"\r\n\r\n{record(1).decode()}"
    htmls = [
        large_html,
        None,
        "",
        "x" * 99,
        "x" * 99,
        large_html,
        embedded_warc,
        generate_text(1, 200_000),
        large_html,
    ]
    url = "http://example.org/\r\nWARC-Type: x"
    rows = [(n - 1, url, html) for n, html in enumerate(htmls)]
    pages = spark.createDataFrame(
        [*rows, rows[5], (None, None, large_html)], PAGE_SCHEMA
    )
    output_dir = str(tmp_path / "May archives")
    manifest_df = write_archives(with_conflicting_columns(pages), output_dir, NOON)
    assert sum(row.records for row in manifest_df.collect()) == 11

    id_columns = {
        "page": parse_page_id(col("record_id")),
        "original": parse_page_id(col("refers_to")),
    }
    results = read_archives(spark, output_dir).withColumns(id_columns).collect()
    assert sorted(str(row.page) for row in results) == sorted(
        str(row[0]) for row in pages.collect()
    )
    for row in results:
        payload = (
            large_html if row.page is None else htmls[row.page + 1] or ""
        ).encode()
        assert row.payload_bytes == len(payload) and row.date == "2021-03-01T12:00:00Z"
        assert row.payload_digest == hashlib.sha256(payload).hexdigest()
        expected = (
            ("revisit", -1, b"") if row.page in (4, 7) else ("response", None, payload)
        )
        assert (row.record_type, row.original, row.payload) == expected
        assert row.url.endswith(
            "about:blank" if row.page is None else "%0D%0AWARC-Type:%20x"
        )
    with pytest.raises(FileExistsError):
        write_archives(pages, output_dir, NOON)


def test_empty_input_writes_empty_directory(spark, tmp_path):
    write_archives(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path / "new"), NOON)
    assert read_archives(spark, str(tmp_path / "new")).collect() == []


def test_gaps_are_reported_by_file_and_offset(spark, tmp_path):
    first = gzip.compress(record(1))
    second = gzip.compress(record(2))
    (tmp_path / "a.warc.gz").write_bytes(first + b"rubbish" + second + first[:30])
    (tmp_path / "b.warc").write_bytes(record(3))
    (tmp_path / "empty.warc").touch()
    df = read_archives(spark, str(tmp_path)).orderBy("path", "offset")
    assert df.select("offset", "record_type", "gap_bytes", "reason").collect() == [
        (0, "resource", None, None),
        (len(first), "quarantined", 7, "no_version_line"),
        (len(first) + 7, "resource", None, None),
        (len(first + second) + 7, "quarantined", 30, "truncated_member"),
        (0, "resource", None, None),
    ]


@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (record(2, b"abc").replace(b"Length: 3", b"Length: 300"), "bad_length"),
        (record(2, b"abc").replace(b"Length: 3", b"Length: 99999"), "truncated_record"),
        (record(2, b"abc").replace(b"Length: 3", b"Length: -3"), "bad_header"),
        (record(2, b"abc").replace(b"\nabc", b"\nabd"), "bad_digest"),
        (record(2)[:40], "bad_header"),
        (gzip.compress(record(2))[:-8] + bytes(8), "corrupt_member"),
        (
            gzip.compress(record(2, b"a" + bytes(50_000)).replace(b"\na\0", b"\nb\0")),
            "bad_digest",
        ),
        (b"\x00" * 16_380 + b"WARC/1.1\r\n" + b"\x1f\x8b\x08" * 9, "no_version_line"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_validation_quarantines_only_corrupt_bytes(damaged, reason):
    content = record(1) + damaged + record(3) + gzip.compress(record(4) + record(5))
    gap = Gap(len(record(1)), len(record(1) + damaged), reason)
    assert summarize_records(content, buffer_bytes=10_000) == [1, gap, 3, 4, 5]


@pytest.mark.parametrize("stored", [bytes, gzip.compress])
def test_valid_record_larger_than_buffer_is_read_intact(stored):
    block = bytes(range(256)) * 50_000
    recovered = list(
        recover_records(
            io.BytesIO(stored(record(1) + record(2, block) + record(3))), 10_000
        )
    )
    assert len(recovered) == 3 and recovered[1].block == block


def test_bad_content_length_exceeding_buffer_preserves_later_records_in_member():
    bad_record = record(2, b"abc").replace(
        b"Content-Length: 3", b"Content-Length: 11000000"
    )
    content = gzip.compress(bad_record + record(3) + record(4, bytes(12_000_000)))
    assert summarize_records(content, buffer_bytes=10_000) == [
        3,
        4,
        Gap(0, len(content), "bad_length"),
    ]


@settings(max_examples=300, deadline=None)
@given(st.booleans(), st.floats(0, 1), st.integers(0, 400), st.binary(max_size=50))
def test_recovers_intact_records_after_random_corruption(
    compressed, position, n_removed, inserted
):
    parts = [
        gzip.compress(record(n), mtime=0) if compressed else record(n) for n in range(6)
    ]
    original = b"".join(parts)
    start = int(position * len(original))
    content = original[:start] + inserted + original[start + n_removed :]
    blocks = [
        item.block
        for item in recover_records(io.BytesIO(content))
        if isinstance(item, Record)
    ]
    assert {
        generate_text(n, 40).encode() for n, part in enumerate(parts) if part in content
    } <= set(blocks)


@pytest.mark.parametrize("level", [0, 6])
@pytest.mark.parametrize("held_bytes", [1000, 1 << 20])
def test_truncated_gzip_member_preserves_earlier_records(
    monkeypatch, level, held_bytes
):
    monkeypatch.setattr(warc_records, "_HELD_BYTES", held_bytes)
    truncated = gzip.compress(b"".join(map(record, range(300))), level)[:-700]
    n_headers = (
        zlib.decompressobj(wbits=31).decompress(truncated).count(b"WARC/1.1\r\n")
    )
    *record_ids, gap = summarize_records(truncated)
    assert record_ids == [*range(n_headers - 1)]
    assert gap.offset > len(truncated) - 700 and gap[1:] == (
        len(truncated),
        "truncated_member",
    )


def test_corrupt_gzip_member_yields_only_digest_verified_records():
    records = [record(n, b"abc" if n == 3 else None) for n in range(200)]
    records[5] = records[5].replace(b"WARC-Block-Digest", b"Other")
    member = gzip.compress(b"".join(records), 0).replace(b"\nabc", b"\nabd")
    summary = summarize_records(member + gzip.compress(record(200)))
    assert [n for n in summary if isinstance(n, int)] == [
        n for n in range(201) if n not in (3, 5)
    ]
    assert next(gap for gap in summary if isinstance(gap, Gap))[::2] == (
        0,
        "corrupt_member",
    )


def test_single_member_gzip_file_is_read_in_bounded_memory():
    member = gzip.compress(b"".join(record(n, bytes(100_000)) for n in range(1000)), 1)
    tracemalloc.start()
    summary = summarize_records(member, buffer_bytes=50 << 20)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert summary == [*range(1000)] and peak_bytes < 30 << 20


@pytest.mark.parametrize("split_bytes", [700, 5000])
def test_splitting_file_across_tasks_returns_same_rows(spark, tmp_path, split_bytes):
    nested = record(1, b"".join(record(n) for n in range(100, 110)))
    members = b"".join(gzip.compress(record(n)) for n in range(3, 9))
    content = record(0) + nested + bytes(2000) + record(2) + members + record(9)[:-9]
    (tmp_path / "large.warc").write_bytes(content)
    (tmp_path / "small.warc").write_bytes(record(10, b""))
    expected = read_archives(spark, str(tmp_path)).collect()
    split_df = read_archives(spark, str(tmp_path), split_bytes=split_bytes)
    rows = split_df.withColumn("task", spark_partition_id()).collect()
    assert len(expected) == 12 and sorted(row[:-1] for row in rows) == sorted(expected)
    assert len({row.task for row in rows if row.path.endswith("large.warc")}) > 1


def test_reads_base32_digests_and_folded_headers_from_other_writers():
    header = "WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:test:7>\r\nContent-Length:0"
    digest = "\r\nWARC-Block-Digest: sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    assert summarize_records(f"{header}{digest}\r\n\r\n\r\n\r\n".encode()) == [7]


def test_task_retries_leave_one_complete_file(monkeypatch, tmp_path):
    page = dict(page_id=1, url=None, digest="", size=1, payload=b"x", original=None)
    batch = pa.RecordBatch.from_pylist([page])
    output_uri = tmp_path.as_uri()
    monkeypatch.setattr(
        TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 3)
    )

    def fail_after_first_batch():
        yield batch
        raise OSError("loss of an executor, made up for the test")

    with pytest.raises(OSError):
        list(warc._write_partition(output_uri, "", fail_after_first_batch()))
    assert list(tmp_path.glob("*.gz")) == []
    for _ in range(2):
        list(warc._write_partition(output_uri, "", iter([batch, batch])))
    [archive] = tmp_path.glob("*.gz")
    assert [
        type(item) for item in recover_records(io.BytesIO(archive.read_bytes()))
    ] == [Record] * 2
