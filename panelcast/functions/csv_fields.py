"""Strict parsing of delimited text in a string column.

Spark's CSV reader repairs malformed quoting, and its casts accept values such as ``1d`` or
``2021-1-1``. Jobs that need to detect malformed lines use these expressions instead. Each returns
null for input it rejects.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    get,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Possessive quantifiers prevent regex backtracking and deep recursion on very long fields.
_QUOTED = '"(?:[^"]++|"")*+"'
_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_INTEGER = "[+-]?[0-9]+"

# Accepted text format for each Spark type.
_FORMATS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "double": rf"{_INTEGER}(\.[0-9]+)?([eE]{_INTEGER})?",
    "date": _DATE,
    "timestamp_ntz": _DATE + "T[0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def split_fields(line: Column, separator: str) -> Column:
    """Split an RFC 4180 line into unquoted fields, or return null if its quoting is malformed."""
    sep = re.escape(separator)
    field = f'{_QUOTED}|[^"{sep}]*+'
    raw = regexp_extract_all(concat(lit(separator), line), lit(f"{sep}({field})"), 1)
    return when(~line.contains('"'), split(line, sep)).when(
        line.rlike(rf"\A(?:{field})(?:{sep}(?:{field}))*+\z"), transform(raw, _unquote)
    )


def split_records(text: Column, separator: str) -> Column:
    """Split text into LF- or CRLF-terminated records, including empty ones.

    A well-formed record may contain quoted line breaks. A malformed record is treated as a single
    line, so an unclosed quote does not consume subsequent records.
    """
    sep = re.escape(separator)
    field = rf'{_QUOTED}|[^"{sep}\r\n]*+'
    record = rf"((?:{field})(?:{sep}(?:{field}))*+|[^\n]*?)(?:\r?\n|\z)"
    return regexp_extract_all(text, lit(record), 1)


def split_continuation_lines(text: Column, separator: str) -> list[Column]:
    """Split a block of complete lines before the first that cannot continue an earlier record.

    ``rest`` therefore starts on a ``split_records`` boundary, regardless of what precedes ``head``.
    ``closes`` is true if ``head`` would terminate a record left open inside a quoted field.
    """
    sep = re.escape(separator)
    content = r'(?:[^"\n]++|"")*+'
    field = rf'(?:"{content}"|[^"{sep}\r\n]*+)'
    open_line = rf'{content}(?:"{sep}(?:{field}{sep})*+"{content})?+\n'
    closing_line = rf'{content}"(?:{sep}{field})*+\r?\n'
    split_pattern = rf"(?s)\A((?:{open_line}|{closing_line})*+)(.*)"
    return [
        regexp_extract(text, split_pattern, 1).alias("head"),
        regexp_extract(text, split_pattern, 2).alias("rest"),
        text.rlike(rf"\A(?:{open_line})*+{closing_line}").alias("closes"),
    ]


def select_fields(fields: Column, positions: Column) -> Column:
    """Select fields by 0-based position. Empty or missing fields become null."""
    return transform(positions, lambda position: nullif(get(fields, position), lit("")))


def parse_field(text: Column, dtype: str, zero_fraction: bool = False) -> Column:
    """Parse a field as the Spark type ``dtype``, returning null if it is invalid or out of range.

    With ``zero_fraction``, also accept integers formatted like 4.0, which some tools produce.
    """
    if dtype == "string":
        return text
    suffix = r"(?:\.0+)?" if zero_fraction and _FORMATS[dtype] == _INTEGER else ""
    matched = get(
        regexp_extract_all(text, lit(rf"\A({_FORMATS[dtype]}){suffix}\z"), 1), 0
    )
    value = matched.try_cast(dtype)
    return when(F.abs(value) < float("inf"), value) if dtype == "double" else value


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
