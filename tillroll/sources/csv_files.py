"""Find, read and archive CSV extracts in a landing folder.

An extract is a single UTF-8 file, or a folder of part files that all start with the same header.
"""

import csv
import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillroll.errors import LoadError, MissingInputError
from tillroll.files import (
    join_path,
    literal_path,
    move,
    list_entry_names,
    get_mtime_and_size,
)
from tillroll.functions import csv_text
from tillroll.operators.rows import with_expensive_column
from tillroll.sources.csv_records import read_records

ARCHIVE_FOLDER = "retired"

# By default, Spark treats backslash as the escape character and drops NUL characters.
_CSV_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# `from_csv` treats this character as a line separator when it is unquoted.
_SENTINEL_CHAR = "\uffff"

_FileFingerprints = Mapping[str, tuple[int, int] | None]


def find_inputs(
    spark: SparkSession, folder: str, *candidates: Sequence[str]
) -> list[str]:
    """Return the path of the first exact match in the folder for each list of candidate names.

    If any list has no match, raises `MissingInputError` listing all the missing candidates.
    """
    existing_names = list_entry_names(spark, folder)
    missing = [
        " or ".join(names) for names in candidates if existing_names.isdisjoint(names)
    ]
    if missing:
        raise MissingInputError(f"{folder} has no {' and no '.join(missing)}.")
    return [
        join_path(folder, next(name for name in names if name in existing_names))
        for names in candidates
    ]


def snapshot_inputs(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> _FileFingerprints:
    """Return the modification time and size of each named file currently in the folder, for `archive_inputs`."""
    return {
        name: get_mtime_and_size(spark, join_path(folder, name))
        for name in sorted(list_entry_names(spark, folder).intersection(names))
    }


def archive_inputs(
    spark: SparkSession, folder: str, fingerprints: _FileFingerprints
) -> str:
    """Move the files recorded by `snapshot_inputs` to a new subfolder of `retired` and return its path.

    Files added or replaced since the snapshot are left for the next run. Nothing is deleted.
    """
    archive_path = join_path(
        folder,
        ARCHIVE_FOLDER,
        f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}",
    )
    for name, fingerprint in fingerprints.items():
        if get_mtime_and_size(spark, join_path(folder, name)) == fingerprint:
            move(spark, join_path(folder, name), join_path(archive_path, name))
    return archive_path


def build_string_schema(column_names: Iterable[str]) -> StructType:
    """Build a schema of nullable string columns with the given names."""
    return StructType([StructField(name, StringType()) for name in column_names])


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return an extract's column names verbatim, or an empty list if its first line is empty."""
    first_split_df = spark.read.text(literal_path(path)).where(
        F.col("_metadata.file_block_start") == 0
    )
    line, is_well_quoted = first_split_df.select(
        "value", csv_text.is_well_quoted(F.col("value"))
    ).first() or ("", True)
    if not is_well_quoted:
        line = read_records(spark, [path]).where(F.isnotnull("header_of")).first().line
    try:
        return next(csv.reader([line]))
    except csv.Error as error:
        raise LoadError(f"The header of {path} cannot be read: {error}.") from error


def read_csv(
    spark: SparkSession, path: str, multi_line: bool | None = None
) -> DataFrame:
    """Read an extract into untrimmed string columns named by its header, with empty fields as null.

    Short records are padded, long ones are truncated and empty lines are skipped. A file without a header yields no
    columns and no rows. An empty or duplicate column name raises `LoadError`. See `read_csv_files` for `multi_line`.
    """
    header = read_header(spark, path)
    if not header:
        return spark.range(0).select()
    if "" in header or len(set(header)) < len(header):
        raise LoadError(
            f"The header of {path} has an empty or repeated name: {header}."
        )
    return read_csv_files(spark, [path], header, multi_line)


def read_csv_files(
    spark: SparkSession,
    paths: Sequence[str],
    header: Sequence[str],
    multi_line: bool | None = None,
) -> DataFrame:
    """Read CSV files that each have this header or none. Large files are read in parallel regardless of line endings.

    Fields are always parsed by Spark, and file size does not affect the parsed values. If every line is a plain record,
    Spark also finds the record boundaries. Otherwise the slower `read_records` is used. A pre-scan, which stops at the
    first irregular line, selects the reader. Set `multi_line` explicitly to skip that scan.
    """
    # Spark's file reader does not support column names that differ only in case.
    has_case_collision = len({name.lower() for name in header}) < len(header)
    if (
        has_case_collision
        or multi_line
        or (multi_line is None and not _has_only_plain_lines(spark, paths))
    ):
        return _parse_records(read_records(spark, paths), header)
    reader = spark.read.schema(build_string_schema(header)).options(
        header=True, enforceSchema=False, **_CSV_OPTIONS
    )
    return reader.csv(list(map(literal_path, paths)))


def _has_only_plain_lines(spark: SparkSession, paths: Sequence[str]) -> bool:
    """Return True if there are no blank lines (which Spark would skip) and no stray or unclosed quotes on any line."""
    line = F.col("value")
    is_blank = (line < "!") & line.rlike(r"\A[\x00- ]*\z")
    return (
        spark.read.text(list(map(literal_path, paths)))
        .where(is_blank | ~csv_text.is_well_quoted(line))
        .isEmpty()
    )


def _parse_records(records_df: DataFrame, header: Sequence[str]) -> DataFrame:
    line = F.col("line")
    is_data_row = (
        F.when(F.isnull("header_of"), True)
        .when(csv_text.split_fields(line) == F.lit(list(header)), False)
        .otherwise(
            F.raise_error(
                F.concat(
                    "header_of", F.lit(f" does not have the header {list(header)}.")
                )
            )
        )
    )
    normalized_line = F.when(
        csv_text.is_well_quoted(line) & ~line.contains(_SENTINEL_CHAR), line
    ).otherwise(csv_text.normalize_quoting(line))
    positional_schema = ", ".join(f"_{index} string" for index in range(len(header)))
    fields = F.from_csv(
        normalized_line, positional_schema, {"multiLine": "true", **_CSV_OPTIONS}
    )
    return (
        with_expensive_column(records_df.where(is_data_row), "fields", fields)
        .select("fields.*")
        .toDF(*header)
    )
