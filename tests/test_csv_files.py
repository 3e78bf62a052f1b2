"""Tests for finding, reading and archiving CSV extracts. The malformed files are synthetic."""

import csv
import io
import random
import re
from pathlib import Path

import pytest

from tests import by_hand
from tests.odd_rows import BYTE_ORDER_MARK
from tests.support import assert_rows_equal, get_max_partition_size, write_file
from tillroll.errors import LoadError, MissingInputError
from tillroll.session import using_settings
from tillroll.sources.csv_files import (
    find_inputs,
    snapshot_inputs,
    read_csv,
    archive_inputs,
)

CSV_CASES = {
    "mark_and_no_last_line_end": f"{BYTE_ORDER_MARK}Id,note\r\n1,a\r\n2,b",
    "nothing_is_trimmed_or_converted": 'Id,note\n 010 ," x, y "\nNULL,"q""r"\n\\,"a\\"\n#3,\0\n',
    "empty_fields": 'Id,note\n,\n"",""\n0, \n',
    "ragged_records_and_empty_lines": "Id,note\n1\n\n2,b,surplus\n\n",
    "record_equal_to_the_header": "Id,note\nId,note\n",
    "quoted_line_feeds": 'Id,note\n1,"a\n\nb"\n2,c\n',
    "quoted_carriage_returns": f'{BYTE_ORDER_MARK}Id,note\r\n1,"a\r\nb"\r\n2,"c\rd\ne"\r\n',
    "two_fields_that_span_lines": 'Id,note\r\n"1\n2","\na\n"\r\n3,c\r\n',
    "stray_quotes": 'Id,note\r\n1,5" nail\r\n2,"a\nb"\r\n3,size 5"\r\n4,"big" one\r\n',
    "text_after_closing_quotes": 'Id,note\n1,"big" one\n"Male" ,"a"b"c"\n',
    "a_character_that_is_none": 'Id,note\na\uffffb,"c\uffff"\n',
    "mixed_line_ends": "Id,note\r1,a\r\n2,b\n3,c\r",
    "line_of_spaces": "Id,note\n  \n1,a\n",
    "one_column": 'Id\n1\n""\n2\n',
    "odd_names": '"Note, long",a.b,`c`, d\n1,2,3,4\n',
    "name_with_a_line_break": 'Id,"Order\nTotal"\r\n1,2\r\n',
    "names_that_differ_only_in_case": "ID,Id\n1,2\n",
    "header_only": "Id,note\n",
}


def assert_matches_python_csv(df, text):
    assert df.columns == by_hand.parse_csv(text)[0]
    assert_rows_equal(df, by_hand.load_records(text))


@pytest.mark.parametrize("text", CSV_CASES.values(), ids=CSV_CASES)
def test_read_csv_matches_python_csv(spark, tmp_path, text):
    assert_matches_python_csv(
        read_csv(spark, write_file(tmp_path / "in [1].csv", text)), text
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
@pytest.mark.parametrize("split_bytes", ["16", "128m"])
def test_split_size_and_line_ending_do_not_affect_values(
    spark, tmp_path, line_end, split_bytes
):
    texts = [re.sub(r"\r\n?|\n", line_end, text) for text in CSV_CASES.values()]
    # Write texts that share a header as part files of a single extract.
    for index, parts in enumerate(
        by_hand.group_rows(
            texts, lambda text: tuple(by_hand.parse_csv(text)[0])
        ).values()
    ):
        for part, text in enumerate(parts):
            write_file(tmp_path / str(index) / f"{part}.csv", text)
        with using_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
            df = read_csv(spark, str(tmp_path / str(index)))
            assert df.columns == by_hand.parse_csv(parts[0])[0]
            assert_rows_equal(
                df, [record for text in parts for record in by_hand.load_records(text)]
            )


@pytest.mark.parametrize("multi_line", [False, True])
def test_multi_line_option_does_not_affect_single_line_records(
    spark, tmp_path, multi_line
):
    rng, buffer = random.Random(3), io.StringIO()
    records = [
        ["".join(rng.choices('a ,"\\#\t\0é', k=rng.randrange(5))) for _ in range(3)]
        for _ in range(500)
    ]
    csv.writer(buffer).writerows([["a", "b", "c"], *records])
    path = write_file(tmp_path / "in.csv", buffer.getvalue())
    assert_matches_python_csv(read_csv(spark, path, multi_line), buffer.getvalue())


def test_small_part_files_do_not_shift_large_file_split_boundaries(spark, tmp_path):
    texts = [
        "Id,note\n" + ('1,"' + "line\n" * 20 + '"\n') * record_count
        for record_count in (300, 1, 2, 3)
    ]
    for part, text in enumerate(texts):
        write_file(tmp_path / f"{part}.csv", text)
    with using_settings(spark, {"spark.sql.files.openCostInBytes": "1000"}):
        assert_rows_equal(read_csv(spark, str(tmp_path)), [("1", "line\n" * 20)] * 306)


def test_reads_long_multiline_header(spark, tmp_path):
    text = 'Id,"' + "line\r\n" * 1200 + '",last\n1,2,3\n'
    assert_matches_python_csv(
        read_csv(spark, write_file(tmp_path / "in.csv", text)), text
    )


def test_splits_large_cr_delimited_file_across_partitions(spark, tmp_path):
    text = "Id,note\r" + "".join(
        f'{record_id},"two\rlines"\r' for record_id in range(3000)
    )
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        df = read_csv(spark, write_file(tmp_path / "in.csv", text))
        assert get_max_partition_size(df) < 1000
        assert_matches_python_csv(df, text)


@pytest.mark.parametrize("text", ["", "\nId,note\n1,a\n"])
def test_missing_header_returns_empty_dataframe(spark, tmp_path, text):
    df = read_csv(spark, write_file(tmp_path / "in.csv", text))
    assert (df.columns, df.count()) == ([], 0)


@pytest.mark.parametrize("header", ["Id,Id", "Id,"])
def test_rejects_empty_or_duplicate_column_names(spark, tmp_path, header):
    with pytest.raises(LoadError, match="empty or repeated"):
        read_csv(spark, write_file(tmp_path / "in.csv", f"{header}\n1,2\n"))


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_reads_records_spanning_split_boundaries(spark, tmp_path, line_end):
    rng = random.Random(6)
    tokens = ["a", "text ", ",", '"', "\n", "\n", "\r\n", "\r"]
    records = [
        [
            "".join(rng.choices(tokens, k=rng.choice([0, 1, 3, 6, 400])))
            for _ in range(3)
        ]
        for _ in range(60)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows([["a", "b", "c"], *records])
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        df = read_csv(spark, write_file(tmp_path / "in.csv", buffer.getvalue()))
    assert_matches_python_csv(df, buffer.getvalue())


@pytest.mark.parametrize("lines_per_chunk", ["1", "3", "1000"])
def test_tracks_quote_state_across_splits(spark, tmp_path, lines_per_chunk):
    text = "a,b,c\n" + "".join(random.Random(8).choices('x,,""\n\r', k=4000)) + "x"
    arrow_settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": lines_per_chunk}
    with using_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "300", **arrow_settings}
    ):
        df = read_csv(spark, write_file(tmp_path / "in.csv", text))
    assert_matches_python_csv(df, text)


@pytest.mark.parametrize("value", ["a", '"a\r\nb"'])
def test_rejects_part_files_with_mismatched_headers(spark, tmp_path, value):
    write_file(tmp_path / "part-0.csv", f"Id,note\n1,{value}\n")
    write_file(tmp_path / "part-1.csv", "Id,note\n2,b\n")
    assert read_csv(spark, str(tmp_path)).count() == 2
    write_file(tmp_path / "part-2.csv", "note,Id\nc,3\n")
    with pytest.raises(Exception, match="header|part-2"):
        read_csv(spark, str(tmp_path)).collect()


def test_find_inputs_returns_first_existing_candidate(spark, tmp_path):
    fallback = write_file(tmp_path / "Order.csv", "Id\n1\n")
    assert find_inputs(spark, str(tmp_path), ["Orders.csv", "Order.csv"]) == [fallback]
    preferred = write_file(tmp_path / "Orders.csv", "")
    assert find_inputs(spark, str(tmp_path), ["Orders.csv", "Order.csv"]) == [preferred]


def test_missing_input_error_lists_all_candidates(spark, tmp_path):
    write_file(tmp_path / "customers.csv", "Id\n1\n")
    with pytest.raises(
        MissingInputError, match="no Customers.csv and no Orders.csv or Order.csv"
    ):
        find_inputs(
            spark, str(tmp_path), ["Customers.csv"], ["Orders.csv", "Order.csv"]
        )


def test_archiving_moves_only_inputs_and_deletes_nothing(spark, tmp_path):
    write_file(tmp_path / "Order.csv", "Id\n1\n")
    write_file(tmp_path / "notes.txt", "stays")
    archive = archive_inputs(
        spark,
        str(tmp_path),
        snapshot_inputs(spark, str(tmp_path), ["Orders.csv", "Order.csv"]),
    )
    assert Path(archive, "Order.csv").read_text() == "Id\n1\n"
    assert {path.name for path in tmp_path.iterdir()} == {"notes.txt", "retired"}
