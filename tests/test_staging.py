"""Test that loads behave the same in the Spark catalog and an external database (embedded Derby)."""

import uuid

import pytest

from tests.support import assert_rows_equal, write_file
from tillroll.sources.staging import LoadMode, get_header_names, load_csv

SCHEMA = "Id string, Full_Name string, age string"
ROWS = [("1", ' Ada "Q" ', "30"), ("1", ' Ada "Q" ', "30"), (None, "😀" * 20_000, None)]
TABLE = "Buyers"


@pytest.fixture
def namespace():
    return f"Shop_{uuid.uuid4().hex}"


@pytest.mark.parametrize("text", ["", "Id,age\r\n"])
def test_replace_load_with_no_records_preserves_existing_rows(tmp_path, table, text):
    load_csv(write_file(tmp_path / "first.csv", "Id,age\n1,30\n"), table)
    assert (
        load_csv(write_file(tmp_path / "second.csv", text), table, LoadMode.REPLACE)
        == 0
    )
    assert_rows_equal(table.read(), [("1", "30")])


def test_column_names_are_case_sensitive(tmp_path, table):
    load_csv(write_file(tmp_path / "first.csv", "ID,Id\nupper,mixed\n"), table)
    load_csv(write_file(tmp_path / "second.csv", "Id\nmixed\n"), table)
    assert get_header_names(table) == ["ID", "Id"]
    assert_rows_equal(table.read(), [("upper", "mixed"), (None, "mixed")])
