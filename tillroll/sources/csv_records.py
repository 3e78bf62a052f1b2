"""Find record boundaries in multi-line CSV files without reading each file sequentially.

Files too small for Spark to split are read whole. In larger files, a task cannot tell whether its split starts inside a
quoted field, so the first pass computes each split's ending quote state for both cases. Chaining these transitions
gives each split's actual starting state. The second pass concatenates the lines of each record. Nothing is persisted,
and only records that cross a split boundary are shuffled. For both small and large files, the same expression then
splits the text into records.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import chain, groupby, pairwise
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.files import literal_path, read_bytes
from tillroll.functions import csv_text
from tillroll.session import get_min_split_bytes, with_fixed_splits

# Match text that starts outside quotes and ends inside a quoted field, in Arrow's regex syntax.
_UNCLOSED_FIELD_PATTERN = r'"(?:[^"]|"")*'
_ENDS_IN_QUOTES_PATTERN = rf'\A(?:(?:{_UNCLOSED_FIELD_PATTERN}")?(?:[^",\r\n][^,\r\n]*)?[,\r\n])*{_UNCLOSED_FIELD_PATTERN}\z'

_FILE_PATH_COLUMN = "_metadata.file_path"
_SAMPLE_BYTES = 1 << 16


class _Split(NamedTuple):
    file: str
    start: int
    is_last: bool


class _SplitEndState(NamedTuple):
    """Parser state after the split at `start`. `open_since` is the offset of the split where any open record began."""

    start: int = -1
    open_since: int | None = None
    has_header: bool = True


def read_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return each record's raw text in `line`. The first record of each file has the file path in `header_of`.

    Empty lines are skipped, and a file whose first line is empty yields no records. An unclosed quote extends to the
    end of the file, excluding trailing line separators.
    """
    files_df = spark.read.format("binaryFile").load(list(map(literal_path, paths)))
    sizes = dict(files_df.select("path", "length").collect())
    min_split_bytes = get_min_split_bytes(spark)
    large_file_seps = {
        path: _detect_line_separator(spark, path, size)
        for path, size in sizes.items()
        if size > min_split_bytes
    }
    text_dfs = [
        _read_whole_files(
            spark, sizes.keys() - large_file_seps.keys() if large_file_seps else paths
        )
    ]
    for line_sep in set(large_file_seps.values()):
        matching_paths = [
            path for path in large_file_seps if large_file_seps[path] == line_sep
        ]
        text_dfs.append(
            _reassemble_records(
                with_fixed_splits(_read_lines(spark, matching_paths, line_sep)),
                line_sep,
            )
        )

    text = F.col("text")
    lines = F.when(
        text.contains("\r") | text.contains("\n"), csv_text.split_lines(text)
    ).otherwise(F.array(text))
    records_df = reduce(DataFrame.union, text_dfs).select(
        "header_of", F.posexplode(lines).alias("index", "line")
    )
    return records_df.where(F.col("line") != "").select(
        F.when(F.col("index") == 0, F.col("header_of")).alias("header_of"),
        F.rtrim("line", F.lit("\r\n")).alias("line"),
    )


def _read_whole_files(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    text = F.regexp_replace("value", rf"\A{csv_text.BYTE_ORDER_MARK}", "").alias("text")
    files_df = spark.read.text(list(map(literal_path, paths)), wholetext=True)
    return files_df.where(csv_text.extract_header_line(F.col("value")) != "").select(
        F.col(_FILE_PATH_COLUMN).alias("header_of"), text
    )


def _detect_line_separator(spark: SparkSession, path: str, size: int) -> str:
    """Choose CR or LF by sampling the file. Both yield the same records, but an absent one produces one huge line."""
    sample = read_bytes(spark, path, size // 2, _SAMPLE_BYTES)
    return "\r" if sample.count(b"\r") > sample.count(b"\n") else "\n"


def _read_lines(spark: SparkSession, paths: Sequence[str], line_sep: str) -> DataFrame:
    start = F.col("_metadata.file_block_start")
    return spark.read.text(list(map(literal_path, paths)), lineSep=line_sep).select(
        F.col(_FILE_PATH_COLUMN).alias("file"),
        start.alias("start"),
        (
            start + F.col("_metadata.file_block_length") >= F.col("_metadata.file_size")
        ).alias("is_last"),
        F.col("value").cast("binary"),
    )


def _collect_split_end_states(lines_df: DataFrame) -> dict[str, list[_SplitEndState]]:
    """Run the first pass. Collects one small row per split, comparable to the split list Spark builds for the scan."""
    schema = "file string, start bigint, has_header boolean, opens boolean, keeps_open boolean, ends_record boolean"
    transitions_df = lines_df.where(~F.col("is_last")).mapInArrow(
        _compute_quote_transitions, schema
    )
    end_states = {}
    for file, start, has_header, opens_quote, keeps_quote_open, ends_record in sorted(
        transitions_df.collect()
    ):
        previous_state = end_states.setdefault(file, [_SplitEndState()])[-1]
        open_since = previous_state.open_since
        if open_since is None or ends_record:
            open_since = (
                start
                if (opens_quote if open_since is None else keeps_quote_open)
                else None
            )
        end_states[file].append(
            _SplitEndState(start, open_since, previous_state.has_header and has_header)
        )
    return end_states


def _compute_quote_transitions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for split, chunks, has_header in _iter_splits(batches):
        opens_quote = False
        keeps_quote_open = True
        ends_record = False
        for lines in chunks:
            from_outside, from_inside = _compute_quote_states(
                lines, opens_quote, keeps_quote_open
            )
            opens_quote = from_outside[-1]
            keeps_quote_open = from_inside[-1]
            ends_record = ends_record or not from_inside.all()
        transition = {
            "has_header": has_header,
            "opens": opens_quote,
            "keeps_open": keeps_quote_open,
            "ends_record": ends_record,
        }
        yield pa.RecordBatch.from_pylist(
            [{"file": split.file, "start": split.start, **transition}]
        )


def _reassemble_records(lines_df: DataFrame, line_sep: str) -> DataFrame:
    """Return the `text` between unquoted occurrences of `line_sep`. It may still contain the other line separator."""
    end_states = _collect_split_end_states(lines_df)

    def reassemble_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for split, chunks, has_header in _iter_splits(batches):
            file_states = end_states.get(split.file, [_SplitEndState()])
            previous_state = file_states[
                bisect_left(file_states, split.start, key=attrgetter("start")) - 1
            ]
            if has_header and previous_state.has_header:
                yield from _reassemble_split(
                    split, chunks, previous_state.open_since, line_sep.encode()
                )

    text_df = lines_df.mapInArrow(
        reassemble_partition,
        "text binary, header_of string, piece_of string, start bigint",
    )
    text_df = text_df.withColumn("text", F.col("text").cast("string"))
    complete_df = text_df.where(F.isnull("piece_of")).select("header_of", "text")
    if all(state.open_since is None for state in chain(*end_states.values())):
        return complete_df
    sorted_fragments = F.sort_array(F.collect_list(F.struct("start", "text")))["text"]
    fragments_by_record = text_df.where(F.isnotnull("piece_of")).groupBy("piece_of")
    return complete_df.union(
        fragments_by_record.agg(
            F.max("header_of"), F.array_join(sorted_fragments, line_sep)
        ).drop("piece_of")
    )


def _reassemble_split(
    split: _Split, chunks: Iterator[pa.Array], open_since: int | None, line_sep: bytes
) -> Iterator[pa.RecordBatch]:
    """Yield a split's records. The first and last may be fragments, keyed by the split where their record began."""

    def build_batch(
        lines: pa.Array,
        offsets: Sequence[int],
        header_of: str | None,
        open_since: int | None,
    ) -> pa.RecordBatch:
        record_key = None if open_since is None else f"{open_since} {split.file}"
        metadata = {
            "header_of": pa.scalar(header_of, pa.string()),
            "piece_of": pa.scalar(record_key, pa.string()),
        }
        metadata_columns = {
            name: pa.repeat(value, len(offsets) - 1)
            for name, value in {**metadata, "start": split.start}.items()
        }
        return pa.record_batch(
            {
                "text": pc.binary_join(
                    pa.ListArray.from_arrays(offsets, lines), line_sep
                ),
                **metadata_columns,
            }
        )

    header_of, in_quotes, pending_lines = (
        split.file if split.start == 0 else None,
        open_since is not None,
        pa.array([], pa.binary()),
    )
    for chunk in chunks:
        (ends_in_quotes,) = _compute_quote_states(chunk, in_quotes)
        end_offsets = len(pending_lines) + 1 + np.flatnonzero(~ends_in_quotes)
        in_quotes = ends_in_quotes[-1]
        pending_lines = pa.concat_arrays([pending_lines, chunk])
        if len(end_offsets):
            yield build_batch(pending_lines, [0, end_offsets[0]], header_of, open_since)
            yield build_batch(pending_lines, end_offsets, None, None)
            header_of, open_since, pending_lines = (
                None,
                None,
                pending_lines[end_offsets[-1] :],
            )
    if len(pending_lines):
        yield build_batch(
            pending_lines,
            [0, len(pending_lines)],
            header_of,
            split.start if open_since is None and not split.is_last else open_since,
        )


def _iter_splits(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[_Split, Iterator[pa.Array], bool]]:
    """Yield `(split, chunks, has_header)`. The flag is False only if a file's first split starts with an empty line."""

    def slice_by_split(batch: pa.RecordBatch) -> Iterator[tuple[_Split, pa.Array]]:
        boundaries = {
            0,
            *chain(
                *(
                    pc.run_end_encode(batch[name]).run_ends.to_pylist()
                    for name in ("file", "start")
                )
            ),
        }
        for start, stop in pairwise(sorted(boundaries)):
            split = _Split(*(batch[name][start].as_py() for name in _Split._fields))
            yield split, batch["value"][start:stop].cast(pa.binary())

    for split, chunks in groupby(
        chain.from_iterable(map(slice_by_split, batches)), itemgetter(0)
    ):
        _, first_chunk = next(chunks)
        has_header = split.start > 0 or first_chunk[0].as_py()[:1] not in b"\r\n"
        yield split, chain([first_chunk], map(itemgetter(1), chunks)), has_header


def _compute_quote_states(lines: pa.Array, *initial_states: bool) -> list[np.ndarray]:
    """For each initial quote state, return a mask of the lines that end inside quotes.

    A line whose end state is independent of its start state resets the state. Any other line preserves or toggles it.
    """
    has_quote = pc.match_substring(lines, '"').to_numpy(zero_copy_only=False)
    opens_quote = np.zeros(len(lines), bool)
    keeps_quote_open = np.ones(len(lines), bool)
    for ends_in_quotes, prefix in ((opens_quote, b""), (keeps_quote_open, b'"')):
        prefixed_lines = pc.binary_join_element_wise(
            prefix, lines.filter(has_quote), b""
        )
        ends_in_quotes[has_quote] = pc.match_substring_regex(
            prefixed_lines, _ENDS_IN_QUOTES_PATTERN
        ).to_numpy(zero_copy_only=False)
    toggle_counts = np.cumsum(opens_quote & ~keeps_quote_open)
    last_reset = np.maximum.accumulate(
        np.where(opens_quote == keeps_quote_open, np.arange(len(lines)), -1)
    )
    return [
        (
            np.where(
                last_reset < 0,
                state,
                opens_quote[last_reset] + toggle_counts[last_reset],
            )
            + toggle_counts
        )
        % 2
        == 1
        for state in initial_states
    ]
