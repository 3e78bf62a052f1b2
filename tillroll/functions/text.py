"""Helpers for cleaning and comparing strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report label for a null group key.
MISSING_LABEL = "nan"


def empty_as_null(text: Column | str) -> Column:
    """Replace an empty string with null. Strings such as ' ', '0' and 'NULL' are left unchanged."""
    return F.nullif(text, F.lit(""))


def null_as_empty(text: Column | str) -> Column:
    """Replace null with an empty string so that missing values match each other in joins and hashes."""
    return F.coalesce(text, F.lit(""))


def folded(text: Column | str) -> Column:
    """Trim and lowercase a string, returning null if the result is empty."""
    return empty_as_null(F.lower(F.trim(text)))


def normalize_id(text: Column | str) -> Column:
    """Strip the surrounding spaces, trailing '.0' and leading zeros that exports add to an ID; return null if empty."""
    return empty_as_null(F.regexp_replace(F.trim(text), r"\A0+|\.0\z", ""))


def as_label(value: Column) -> Column:
    """Format a group key as a bar chart label, using `MISSING_LABEL` for null."""
    return F.coalesce(value.cast("string"), F.lit(MISSING_LABEL))


def is_email(text: Column | str) -> Column:
    """Check whether the trimmed string has two non-empty parts, without spaces, separated by a single @."""
    return F.trim(text).rlike(r"\A[^ @]+@[^ @]+\z")


def quoted(identifier: str) -> str:
    """Backtick-quote a column or table name so that Spark parses it as one identifier, even with special characters."""
    return "`" + identifier.replace("`", "``") + "`"
