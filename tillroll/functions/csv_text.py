"""Parse CSV file contents stored in a string column.

Spark's CSV reader applies one schema to all of its input. Headers vary between the files in a backlog, so they are
parsed with regular expressions instead. Every quantifier is possessive, so matching takes linear time and does not
grow the stack, regardless of field length.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.layout import JOIN_KEY_MARKER

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+[^,\r\n]*+'
_LINE = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"
_STRICT_FIELD = f'(?:"{_QUOTED_TEXT}"|[^,"]*+)'
_SIMPLE_FIELD = '(?:"[^"]*+"|[^,"]*+)'
_SIMPLE_LINE = rf"\A{_SIMPLE_FIELD}(?:,{_SIMPLE_FIELD})*+\z"
_HEADER = rf"\A{BYTE_ORDER_MARK}?+({_LINE})"
# A record must follow the header or the previous record, so a file without a header yields no records.
_RECORD = rf"(?:{_HEADER}|\G(?!\A))[\r\n]++({_LINE})"


def extract_header_line(text: Column) -> Column:
    """Return a file's first line without the byte-order mark, or an empty string if it has no header."""
    return F.regexp_extract(text, _HEADER, 1)


def extract_record_lines(text: Column) -> Column:
    """Return a file's raw records, skipping empty lines and preserving line breaks inside quotes."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 2)


def has_records(text: Column) -> Column:
    """Check whether a file has a header and at least one record."""
    return text.rlike(_RECORD)


def split_lines(text: Column) -> Column:
    """Split a file chunk into non-empty lines, preserving quoted line breaks. The chunk must start outside quotes."""
    return F.regexp_extract_all(text, F.lit(_LINE), 0)


def is_well_quoted(line: Column) -> Column:
    """Check whether every field either has no quotes or is fully quoted with its embedded quotes doubled."""
    return ~line.contains('"') | line.rlike(
        rf"\A{_STRICT_FIELD}(?:,{_STRICT_FIELD})*+\z"
    )


def normalize_quoting(line: Column) -> Column:
    """Quote and escape every field so that all parsers read the same values, even if the line has stray quotes."""
    escaped = F.transform(
        split_fields(line), lambda field: F.replace(field, F.lit('"'), F.lit('""'))
    )
    return F.concat(F.lit('"'), F.array_join(escaped, '","'), F.lit('"'))


def split_fields(line: Column) -> Column:
    """Split a line into fields, unquoted but otherwise unchanged. An empty line yields an empty array.

    Per-field unquoting is slow, so it is only used for the few lines with embedded quotes.
    """

    def extract_fields(field: str) -> Column:
        return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",{field}"), 1)

    return (
        F.when(line == "", F.array())
        .when(~line.contains('"'), F.split(line, ",", -1))
        .when(line.rlike(_SIMPLE_LINE), extract_fields('"?+((?<=")[^"]*+|[^,]*+)'))
        .otherwise(F.transform(extract_fields(f"({_FIELD})"), _unquote))
    )


def get_field(fields: Column, position: Column) -> Column:
    """Return the field at a 1-based position, or null if it is empty or missing, or the position is 0."""
    value = F.get(fields, position - 1)
    return F.when(value != "", value)


def find_column_position(header: Column, name: str) -> Column:
    """Return the 1-based position of the column with exactly this name, or 0 if not found."""
    return F.array_position(header, name).cast("int")


def find_join_key_position(header: Column) -> Column:
    """Return the 1-based position of the join key in the header, or 0 if not found."""
    return F.array_position(
        F.transform(header, lambda name: name.contains(JOIN_KEY_MARKER)), True
    ).cast("int")


def has_repeats(header: Column) -> Column:
    """Check whether the header has duplicate column names."""
    return F.size(F.array_distinct(header)) < F.size(header)


def is_valid_header(header: Column) -> Column:
    """Check whether all column names are unique and non-empty."""
    return ~has_repeats(header) & ~F.array_contains(header, "")


def fits(header: Column, allowed_columns: Sequence[str]) -> Column:
    """Check whether the header contains only allowed columns, with no duplicates."""
    return F.size(F.array_intersect(header, F.lit(list(allowed_columns)))) == F.size(
        header
    )


def _unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape embedded ones. Text after the closing quote is kept as is."""
    content, suffix = (
        F.regexp_extract(field, rf'\A"({_QUOTED_TEXT})"?+([^,]*+)', group)
        for group in (1, 2)
    )
    return F.when(
        field.startswith('"'),
        F.concat(F.replace(content, F.lit('""'), F.lit('"')), suffix),
    ).otherwise(field)
