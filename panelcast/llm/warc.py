"""Write pages to WARC archives and recover the valid records from a folder of archives.

Tasks stream files through Arrow filesystems, so the folder must be accessible from every
executor: a shared mount, HDFS or an object store.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import io
import re
from collections.abc import Iterator
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    lag,
    least,
    length,
    lit,
    regexp_extract,
    sequence,
    sha2,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from panelcast.llm.warc_records import (
    BUFFER_BYTES,
    Gap,
    Record,
    build_record,
    recover_records,
)
from panelcast.operators.lookups import Lookup
from panelcast.sources import files
from panelcast.sources.scratch import checkpoint

QUARANTINED = "quarantined"
# Twice the typical archive size, so only unusually large files are split into byte ranges.
SPLIT_BYTES = 2 << 30

_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "gap_bytes": pa.int64(),
        "reason": pa.string(),
    }
)
_PAGE_URN = "urn:page:"
_BATCH_BYTES = 8 << 20
_IO_BYTES = 1 << 20
_ENTRY_BYTES = 1024


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: dt.datetime,
    min_revisit_bytes: int = 100,
) -> DataFrame:
    """Write one record per page to a new or empty folder; return file paths and record counts.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id becomes a response record and the rest become revisit records. Each partition is
    written as one file of gzip members and renamed only when complete, so task retries are safe.

    Null html becomes an empty payload, and long payloads are never truncated. A null URL becomes
    ``about:blank``; spaces and control characters in URLs are percent-encoded. A page with a null
    id is always a response. Duplicate rows produce duplicate records. Extra columns are ignored,
    and empty input produces an empty folder.
    """
    spark = pages.sparkSession
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} isn't empty")
    folder_uri = files.make_folder(spark, folder)
    payload = coalesce("html", lit("")).cast("binary")
    page_id = col("page_id")
    df = pages.select(
        page_id, "url", payload.alias("payload"), sha2(payload, 256).alias("digest")
    )
    originals_df = (
        df.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min(page_id).alias("first"), F.max(page_id).alias("last"))
        .where(col("first") < col("last"))
        .drop("last")
    )
    is_revisit = page_id > col("first")
    records_df = (
        Lookup.of(originals_df)
        .attach(df, ["digest"], ["page_id"])
        .select(
            page_id,
            "url",
            "digest",
            length("payload").alias("size"),
            when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
            when(is_revisit, col("first")).alias("original"),
        )
    )
    date = captured_at.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_fn = partial(_write_partition, folder_uri, date)
    return checkpoint(records_df.mapInArrow(write_fn, "path string, records long"))


def read_archives(
    spark: SparkSession,
    folder: str,
    buffer_bytes: int = BUFFER_BYTES,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read a folder's ``.warc`` and ``.warc.gz`` files into one row per valid record or gap.

    Every row has the file's ``path`` and an ``offset``. Records also have ``record_type``,
    ``record_id``, ``refers_to``, ``url``, ``date`` and ``payload``. ``payload_bytes`` and the hex
    SHA-256 ``payload_digest`` are computed from the payload, except for revisit records, whose
    headers declare the original's values.

    Corruption affects only the records it overlaps. Each unreadable byte range produces a row of
    type 'quarantined' with ``gap_bytes`` and ``reason``. An empty file or folder produces no rows.

    A record whose declared length exceeds ``buffer_bytes`` is first validated in chunks, so an
    incorrect length can't exhaust memory. Valid records are returned in full up to Spark's 2 GB
    value limit; larger ones are reported as gaps with reason 'too_large'.

    Files larger than ``split_bytes`` are split across tasks, at the cost of being read twice. A
    single gzip member isn't splittable, so one task streams it.
    """
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    path = col("_metadata.file_path")
    start = lit(0).cast("long")
    ranges_df = (
        reader.load(folder).select(path, start, "length").toDF("path", "start", "stop")
    )
    is_large = col("stop") > split_bytes
    if (
        num_tasks := ranges_df.where(is_large)
        .agg(F.sum(ceil(col("stop") / split_bytes)))
        .first()[0]
    ):
        splits_df = _split_at_records(
            ranges_df.where(is_large), split_bytes, num_tasks, buffer_bytes
        )
        ranges_df = ranges_df.where(~is_large).union(splits_df)
    return ranges_df.mapInArrow(
        partial(_read_ranges, buffer_bytes), from_arrow_schema(_ENTRY_SCHEMA)
    )


def parse_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id written by ``write_archives``; null for other ids."""
    return regexp_extract(record_id, rf"^<{_PAGE_URN}(-?\d+)>$", 1).try_cast("long")


def _write_partition(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    fs, base_path = FileSystem.from_uri(folder)
    name = f"part-{TaskContext.get().partitionId():06}.warc.gz"
    temp_path = f"{base_path}/_{uuid4().hex}"
    num_records = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_IO_BYTES
    ) as file:
        for batch in chain([first_batch], batches):
            for start in range(0, len(batch), 256):
                for page in batch.slice(start, 256).to_pylist():
                    file.write(
                        gzip.compress(
                            _build_page_record(date, **page), compresslevel=1, mtime=0
                        )
                    )
            num_records += len(batch)
    fs.move(temp_path, f"{base_path}/{name}")
    yield pa.record_batch({"path": [f"{folder}/{name}"], "records": [num_records]})


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    digest: str,
    size: int,
    payload: bytes,
    original: int | None,
) -> bytes:
    target_uri = re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": (
            f"<{uuid4().urn}>" if page_id is None else f"<{_PAGE_URN}{page_id}>"
        ),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if original is not None:
        fields["WARC-Refers-To"] = f"<{_PAGE_URN}{original}>"
        fields["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
    http_lines = [
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {size}",
    ]
    return build_record(fields, "\r\n".join([*http_lines, "", ""]).encode() + payload)


def _split_at_records(
    archives: DataFrame, split_bytes: int, num_tasks: int, limit: int
) -> DataFrame:
    """Split files into contiguous ranges of about ``split_bytes``, aligned to record boundaries.

    A payload may itself contain an archive, so an apparent record may be nested inside one that
    started in an earlier range. Each split therefore ends at the running maximum end offset.
    """
    size, start = col("size"), col("start")
    starts = explode(sequence("start", col("stop") - 1, lit(split_bytes))).alias(
        "start"
    )
    splits_df = archives.select("path", col("stop").alias("size"), starts)
    splits_df = splits_df.withColumn(
        "stop", least(start + split_bytes, size)
    ).repartition(num_tasks)
    end_offsets_df = splits_df.mapInArrow(
        partial(_with_end_offsets, limit),
        "path string, size long, start long, stop long, end long",
    )
    window = Window.partitionBy("path").orderBy("start")
    end = when(col("stop") == size, size).otherwise(F.max("end").over(window))
    boundaries_df = end_offsets_df.select("path", "start", end.alias("stop"))
    ranges_df = boundaries_df.withColumn("start", lag("stop", 1, 0).over(window))
    return ranges_df.where(start < col("stop")).repartition(num_tasks)


def _recover_range(
    limit: int, path: str, start: int, stop: int
) -> Iterator[Record | Gap]:
    fs, file_path = FileSystem.from_uri(path)
    # Buffer reads to avoid several object store requests per record.
    with io.BufferedReader(fs.open_input_file(file_path), _IO_BYTES) as file:
        yield from recover_records(file, limit, start, stop)


def _with_end_offsets(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def find_last_record_end(file_range: dict) -> int:
        items = _recover_range(limit, **file_range)
        return max((item.end for item in items if isinstance(item, Record)), default=0)

    for batch in batches:
        end_offsets = map(find_last_record_end, batch.drop_columns("size").to_pylist())
        yield batch.append_column("end", pa.array(end_offsets, pa.int64()))


def _read_ranges(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for file_range in (
        file_range for batch in batches for file_range in batch.to_pylist()
    ):
        rows, buffered_bytes = [], 0
        for item in _recover_range(limit, **file_range):
            rows.append(
                {
                    "path": file_range["path"],
                    "offset": item.offset,
                    **_build_entry(item),
                }
            )
            buffered_bytes += _ENTRY_BYTES + len(rows[-1].get("payload", b""))
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)


def _build_entry(item: Record | Gap) -> dict[str, object]:
    if isinstance(item, Gap):
        gap = {"gap_bytes": item.end - item.offset, "reason": item.reason}
        return {"record_type": QUARANTINED, **gap}
    fields, (http_headers, payload) = item.fields, item.http_parts()
    size = len(payload)
    digest = hashlib.sha256(payload).hexdigest()
    if fields["warc-type"] == "revisit":
        length_match = re.fullmatch(
            "[0-9]{1,18}", http_headers.get("content-length", "")
        )
        digest_match = re.fullmatch(
            "sha256:([0-9a-f]{64})", fields.get("warc-payload-digest", "")
        )
        size = length_match and int(length_match[0])
        digest = digest_match and digest_match[1]
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to": fields.get("warc-refers-to"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
    }
