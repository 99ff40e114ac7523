"""Parallel reads of multiline CSV files, whose quoted fields contain line breaks.

Spark reads such a file in a single task, because a task that starts mid-file can't know whether it
starts inside quotes. Here, each chunk of lines computes its final quote state for both possible
initial states. A prefix scan over these two bits per chunk resolves the actual initial states. The
chunks are then split into records within their partitions, and only the first and last fragment of
each is shuffled for reassembly.

As in most CSV readers, a quote opens a quoted field only as the field's first character. Use
``read_sections`` instead when an unmatched quote must invalidate only its own line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    desc,
    first,
    lag,
    last,
    lead,
    lit,
    posexplode_outer,
    regexp_extract_all,
    rtrim,
    size,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
    zeroifnull,
)

from panelcast.functions.csv_fields import split_continuation_lines, split_records
from panelcast.functions.values import explode_variants
from panelcast.operators.checks import DataValidationError
from panelcast.operators.lookups import broadcast_if_small
from panelcast.sources.scratch import checkpoint

# Possessive quantifiers keep the regex engine from backtracking, or recursing on very long fields.
_OPENED = '"(?:[^"]++|"")*+'
_UNQUOTED = r"[^,\n]*+"
_CLOSED_FIELD = f'(?:{_OPENED}"|(?!")){_UNQUOTED}'
_ALL_CLOSED = rf"\A{_CLOSED_FIELD}(?:[,\n]{_CLOSED_FIELD})*+\z"
_FIELD = f'(?:{_OPENED}"?+)?+{_UNQUOTED}'
_RECORD = rf"(?![\r\n]|\z){_FIELD}(?:,{_FIELD})*+"

# Equivalent patterns for Arrow's regex engine, which runs in linear time but has no lookahead.
_ARROW_FIELD = r'(?:"[^"]*")*(?:[^",\n][^,\n]*)?'
_ARROW_ALL_CLOSED = rf"\A{_ARROW_FIELD}(?:[,\n]{_ARROW_FIELD})*\z"

_CHUNK_KEYS = ["file", "start", "number"]


def has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Return whether any line ends inside quotes. The scan stops at the first match."""
    return not spark.read.text(path).filter(_ends_in_quotes(col("value"))).isEmpty()


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or folder into rows of ``file_name`` and ``record``, excluding headers.

    Records end with LF or CRLF, and empty lines between them are skipped. Raises
    ``DataValidationError`` if a file ends inside quotes. The files are read once and checkpointed,
    so the result doesn't depend on Spark's input splits.
    """
    chunks_df = checkpoint(_build_chunks(_read_lines(spark, path)))
    states_df = checkpoint(_resolve_quote_states(chunks_df))
    if unclosed := states_df.filter("is_last AND ends_inside").first():
        raise DataValidationError(
            f"{unclosed.file_name} ends inside a quoted field (reading {path})"
        )

    continuations_df = broadcast_if_small(
        states_df.filter("continues").select(*_CHUNK_KEYS, "continues")
    )
    chunks_df = chunks_df.join(continuations_df, _CHUNK_KEYS, "left").fillna(
        False, "continues"
    )
    text = when(col("continues"), _prepend_quote(col("text"))).otherwise(col("text"))
    parts = regexp_extract_all(text, lit(_RECORD), 0).alias("parts")
    fragments_df = chunks_df.select("file_name", *_CHUNK_KEYS, "continues", parts)
    # With a nullable count or a non-outer explode, Spark infers filters that each rerun the regex.
    fragments_df = fragments_df.withColumn("count", coalesce(size("parts"), lit(0)))
    fragments_df = fragments_df.select(
        "*", posexplode_outer("parts").alias("place", "record")
    ).drop("parts")
    is_interior = col("place").between(1, col("count") - 2)
    reassembled_df = checkpoint(_reassemble_records(fragments_df.filter(~is_interior)))
    records_df = (
        fragments_df.filter(is_interior)
        .select("file_name", "record")
        .union(reassembled_df)
    )
    return records_df.withColumn("record", rtrim("record", lit("\r")))


def read_sections(spark: SparkSession, paths: list[str], separator: str) -> DataFrame:
    """Read CSV files with headers and split each into sections, tolerating malformed lines.

    Each section's ``content`` starts with its file's header, and ``skipped`` counts the records
    between the header and the section. Boundaries never fall inside a well-formed record, so
    ``split_records`` finds the same records as in the whole file. A section is about one chunk
    long, unless a field is longer, or every quoted line in a chunk could either end or begin a
    record.
    """
    chunks_df = _build_chunks(_read_lines(spark, paths))
    chunks_df = chunks_df.select(
        "file_name", *_CHUNK_KEYS, *split_continuation_lines(col("text"), separator)
    )
    sections_df = checkpoint(_build_sections(checkpoint(chunks_df)))
    section_keys = ["file", "section"]
    records_df = sections_df.select(
        *section_keys, split_records(col("text"), separator).alias("records")
    )
    # Don't count the empty record after the trailing line break.
    counts_df = records_df.selectExpr(
        *section_keys, "size(records) - 1 AS count", "records[0] AS first"
    )
    preceding_window = Window.partitionBy("file").orderBy("section")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets_df = counts_df.select(
        *section_keys,
        first("first").over(preceding_window).alias("header"),
        zeroifnull(F.sum("count").over(preceding_window) - 1).alias("skipped"),
    )
    return sections_df.join(broadcast_if_small(offsets_df), section_keys).select(
        "file",
        "file_name",
        "skipped",
        concat_ws("\n", "header", "text").alias("content"),
    )


def _build_sections(chunks_df: DataFrame) -> DataFrame:
    """Build sections, appending a chunk's head to the preceding text if a record may span both."""
    closes_record = col("closes")
    has_boundary = col("is_cut")
    chunks_df = chunks_df.withColumn("is_cut", col("rest") != "")
    file_window = Window.partitionBy("file")
    # A chunk that neither closes a record nor rules one out is backfilled from the next chunk.
    backfilled_closes = last(
        when(closes_record | has_boundary, closes_record), ignorenulls=True
    )
    is_continuation = backfilled_closes.over(
        file_window.orderBy(desc("start"), desc("number"))
    ).eqNullSafe(True)
    starts_df = chunks_df.select(
        *_CHUNK_KEYS,
        ((~is_continuation).cast("int") + has_boundary.cast("int")).alias("begun"),
    )
    last_section = (
        F.sum("begun").over(file_window.orderBy("start", "number")).alias("last")
    )
    chunk_parts = [
        {"section": col("last") - has_boundary.cast("int"), "text": col("head")},
        {"section": col("last"), "text": col("rest")},
    ]
    numbered_df = chunks_df.join(
        broadcast_if_small(starts_df.select(*_CHUNK_KEYS, last_section)), _CHUNK_KEYS
    )
    parts_df = numbered_df.select(
        "file_name", *_CHUNK_KEYS, explode_variants(chunk_parts)
    ).filter("text != ''")
    sorted_parts = sort_array(collect_list(struct("start", "number", "text")))
    text = array_join(sorted_parts["text"], "").alias("text")
    return parts_df.groupBy("file", "file_name", "section").agg(text)


def _read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_name").alias("file_name"),
        xxhash64("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("start"),
        concat("value", lit("\n")).alias("line"),
    )


def _build_chunks(lines_df: DataFrame) -> DataFrame:
    """Concatenate consecutive lines into ``text`` chunks, numbered in order per input split.

    ``from_outside`` and ``from_inside`` indicate whether a chunk ends inside quotes when it starts
    outside or inside quotes, respectively.
    """

    def ends_in_quotes(prefix: bytes, texts: pa.Array) -> pa.Array:
        prefixed = pc.binary_replace_slice(texts.cast(pa.binary()), 0, 0, prefix)
        return pc.invert(pc.match_substring_regex(prefixed, _ARROW_ALL_CLOSED))

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_index, batch in enumerate(batches):
            file_ids = batch["file"].to_numpy()
            block_starts = batch["start"].to_numpy()
            is_boundary = (file_ids[1:] != file_ids[:-1]) | (
                block_starts[1:] != block_starts[:-1]
            )
            offsets = np.flatnonzero(np.r_[True, is_boundary])
            chunk_lines = pa.ListArray.from_arrays(
                [*offsets, len(batch)], batch["line"]
            )
            key_arrays = [
                file_ids[offsets],
                block_starts[offsets],
                [batch_index] * len(offsets),
            ]
            texts = pc.binary_join(chunk_lines, "")
            end_states = [ends_in_quotes(prefix, texts) for prefix in (b"", b'"')]
            names = [*_CHUNK_KEYS, "file_name", "text", "from_outside", "from_inside"]
            yield pa.record_batch(
                [*key_arrays, batch["file_name"].take(offsets), texts, *end_states],
                names,
            )

    schema = "file long, start long, number long, file_name string, text string"
    return lines_df.mapInArrow(
        chunk_batches, f"{schema}, from_outside boolean, from_inside boolean"
    )


def _resolve_quote_states(chunks_df: DataFrame) -> DataFrame:
    """Determine whether each chunk ``continues`` a quoted field and whether it ``ends_inside`` one.

    A chunk preserves the quote state, toggles it, or resets it to a fixed value. The current state
    is therefore the value at the last reset, flipped once for every toggle since.
    """
    file_window = Window.partitionBy("file").orderBy("start", "number")
    from_outside, from_inside, flipped = map(
        col, ("from_outside", "from_inside", "flipped")
    )
    transitions_df = chunks_df.drop("text")
    base_state = last(
        when(from_outside == from_inside, from_outside != flipped), ignorenulls=True
    )
    return (
        transitions_df.withColumn(
            "flipped", count_if(from_outside & ~from_inside).over(file_window) % 2 == 1
        )
        .withColumn(
            "ends_inside", coalesce(base_state.over(file_window), lit(False)) != flipped
        )
        .withColumn("continues", lag("ends_inside", 1, False).over(file_window))
        .withColumn("is_last", lead("file").over(file_window).isNull())
    )


def _reassemble_records(fragments_df: DataFrame) -> DataFrame:
    """Merge the fragments at chunk boundaries into records, dropping each file's header."""
    is_continuation = col("continues") & (col("place") == 0)
    original_text = when(is_continuation, substr("record", lit(2))).otherwise(
        col("record")
    )
    sort_keys = ["start", "number", "place"]
    record_number = count_if(~is_continuation).over(
        Window.partitionBy("file").orderBy(*sort_keys)
    )
    sorted_fragments = sort_array(
        collect_list(struct(*sort_keys, original_text.alias("text")))
    )
    grouped = (
        fragments_df.withColumn("nbr", record_number)
        .filter("nbr > 1")
        .groupBy("file_name", "file", "nbr")
    )
    return grouped.agg(array_join(sorted_fragments["text"], "").alias("record")).drop(
        "file", "nbr"
    )


def _ends_in_quotes(text: Column) -> Column:
    return text.contains('"') & ~text.rlike(_ALL_CLOSED)


def _prepend_quote(text: Column) -> Column:
    return concat(lit('"'), text)
