"""CSV parsing with regular expressions.

A field is quoted only if it starts with a quote. Inside quotes, commas and line breaks are literal
and a doubled quote is an escaped quote; an unterminated field extends to the end of the text. All
quantifiers are possessive, so matching takes linear time and long input can't overflow the stack.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

_QUOTED = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED}"?+)?+[^,\r\n]*+'
_RECORD = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"

# Fast path: most records have no comma or quote inside any field, and are much cheaper to split.
_SIMPLE_FIELD = r'(?:"[^",]*+"|[^",]*+)'
_SIMPLE_RECORD = rf"\A{_SIMPLE_FIELD}(?:,{_SIMPLE_FIELD})*+\z"


def normalize_line_endings(text: Column) -> Column:
    """Convert CRLF and CR line endings to LF."""
    return when(text.contains("\r"), regexp_replace(text, r"\r\n?", "\n")).otherwise(
        text
    )


def first_record(text: Column) -> Column:
    """Return the first CSV record, or an empty string if the first line is empty."""
    return regexp_extract(text, rf"\A{_RECORD}", 0)


def split_records(text: Column) -> Column:
    """Split CSV text into records, skipping empty lines."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def split_fields(record: Column) -> Column:
    """Split a record into unquoted field values, preserving whitespace."""
    return (
        when(~record.contains('"'), split(record, ","))
        .when(record.rlike(_SIMPLE_RECORD), split(replace(record, lit('"')), ","))
        .otherwise(transform(_extract_raw_fields(record), _unquote))
    )


def ends_in_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Check whether a line ends inside a quoted field, so its record continues on the next line."""
    if starts_in_quotes:
        line = concat(lit('"'), line)
    return line.contains('"') & line.rlike(rf'\A(?:{_FIELD},)*+"{_QUOTED}\z')


def _extract_raw_fields(record: Column) -> Column:
    return regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED})"?+(.*)'
    unescaped = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    unquoted = concat(unescaped, regexp_extract(field, pattern, 2))
    return when(field.startswith('"'), unquoted).otherwise(field)
