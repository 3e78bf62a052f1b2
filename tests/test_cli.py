"""Tests for the command-line interface."""

import pytest

from tests.support import assert_rows_equal, write_file
from tillroll.cli import get_query_registry, main
from tillroll.layout import ORDER_HEADER


def test_report_consumes_input_files_and_can_be_regenerated_from_tables(
    spark, tmp_path, table, capsys
):
    write_file(tmp_path / "Customers.csv", "Id,Full_Name,age,gender\n1,a,20,Female\n")
    write_file(tmp_path / "Orders.csv", "Id,Order_Status,Order_Total\n1,,12.5\n")
    command = [
        "report",
        str(tmp_path),
        "--namespace",
        table.namespace,
        "--report-folder",
        str(tmp_path / "reports"),
    ]
    assert main(command, spark) == 0
    assert "|Female|12.5" in capsys.readouterr().out
    assert main(command, spark) == 1
    assert "has no Customers.csv" in capsys.readouterr().err

    command.remove(str(tmp_path))
    assert main(command, spark) == 0
    assert "|Female|12.5" in capsys.readouterr().out


def test_report_supports_custom_table_names(spark, tmp_path, table, capsys):
    extracts = {
        "buyers": "Id,Full_Name,age,gender\n1,a,20,Male\n",
        "sales": "Id,Order_Status,Order_Total\n1,,3\n",
    }
    for name, text in extracts.items():
        main(
            [
                "load",
                write_file(tmp_path / name, text),
                "--namespace",
                table.namespace,
                "--table",
                name,
            ],
            spark,
        )
    table_args = [
        "--namespace",
        table.namespace,
        "--customers-table",
        "buyers",
        "--orders-table",
        "sales",
    ]
    assert main(["report", "--report-folder", str(tmp_path), *table_args], spark) == 0
    assert "|Male |3.0" in capsys.readouterr().out


def test_ingest_skips_already_processed_files(spark, tmp_path, table):
    write_file(tmp_path / "a.csv", ",".join(ORDER_HEADER) + "\n1\n")
    for _ in range(2):
        assert (
            main(
                [
                    "ingest",
                    str(tmp_path),
                    "--namespace",
                    table.namespace,
                    "--table",
                    table.name,
                ],
                spark,
            )
            == 0
        )
    assert table.read().count() == 1


def test_query_accepts_query_specific_options_and_writes_result(
    spark, odd_dir, tmp_path
):
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "query",
                "approx_heavy_order_keys",
                odd_dir,
                "--share",
                "0.25",
                "--output",
                output_path,
            ],
            spark,
        )
        == 0
    )
    assert_rows_equal(spark.read.parquet(output_path).select("id"), [("7",)])


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert set(get_query_registry()) <= set(capsys.readouterr().out.split())
