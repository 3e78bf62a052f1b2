"""Tests for landing folder backlogs against a Python reference that processes the files sequentially."""

import pytest
from pyspark.sql import functions as F

from tests import by_hand
from tests.odd_rows import BYTE_ORDER_MARK
from tests.support import (
    assert_rows_equal,
    get_max_partition_size,
    get_query_plan,
    read_rows,
    parse_utc,
    write_data_dir,
)
from tillroll.layout import CUSTOMER_HEADER, ORDER_HEADER
from tillroll.plans.landing import queries
from tillroll.plans.landing.files import select_input_files
from tillroll.sources.datasets import read_landing_files
from tillroll.sources.tables import Table, create_scratch_namespace


class File:
    def __init__(self, row):
        self.id = row["file_id"]
        self.folder = row["folder_id"]
        self.name = row["file_name"]
        self.text = row["file_text"] or ""
        self.header, self.written = by_hand.parse_csv(self.text)
        self.records = by_hand.load_records(self.text)
        self.key = next((name for name in self.header if "Id" in name), None)
        self.has_repeats = len(set(self.header)) < len(self.header)
        self.can_load = (
            bool(self.records) and not self.has_repeats and "" not in self.header
        )

    def fits(self, columns):
        return not self.has_repeats and set(self.header) <= set(columns)

    def values(self, columns):
        return [
            tuple(map(dict(zip(self.header, record, strict=True)).get, columns))
            for record in self.records
        ]


@pytest.fixture
def files(data_dir):
    """Return the backlog files in arrival order."""
    rows = read_rows(data_dir, "landing_files")
    return [
        File(row)
        for row in sorted(rows, key=lambda row: (row["modified_at"], row["file_id"]))
    ]


@pytest.fixture
def csv_files(files):
    return [file for file in files if file.name.endswith(".csv")]


@pytest.fixture
def customers_files(files):
    return [file for file in files if file.name == "Customers.csv"]


@pytest.fixture
def inputs(files):
    """Map each folder ID to its customers file and orders file."""
    get_file = {(file.folder, file.name): file for file in files}.get
    folders = {file.folder for file in files}
    return {
        folder: (
            get_file((folder, "Customers.csv")),
            get_file((folder, "Orders.csv")) or get_file((folder, "Order.csv")),
        )
        for folder in folders
    }


def simulate_folder_run(customers, orders):
    """Return a folder's run status and non-cancelled customer-order pairs (None if the run fails before the join)."""
    if not customers or not orders:
        return "missing_orders" if customers else "missing_customers", None
    if not (customers.can_load and orders.can_load):
        return "not_loaded", None
    if not (customers.key and orders.key):
        return "no_key", None
    if not (
        {"Full_Name", "age"} <= set(customers.header)
        and {"Order_Status", "Order_Total"} <= set(orders.header)
    ):
        return "missing_column", None

    def select_columns(file, *columns):
        return [
            dict(zip(["id", *map(str.lower, columns)], row, strict=True))
            for row in file.values([file.key, *columns])
        ]

    pairs = by_hand.kept_pairs(
        select_columns(customers, "age", "gender"),
        select_columns(orders, "Order_Status", "Order_Total"),
    )
    return by_hand.build_report(pairs)[0][0] if pairs else "no_rows", pairs


def test_records_are_padded_or_truncated_to_header_width(spark, data_dir, csv_files):
    records = [
        (file.id, record_number, len(raw_fields), values)
        for file in csv_files
        for record_number, (raw_fields, values) in enumerate(
            zip(file.written, file.records, strict=True), start=1
        )
    ]
    assert_rows_equal(
        queries.csv_scan_text(spark, data_dir),
        [(*record[:2], record[3]) for record in records],
    )
    assert_rows_equal(
        queries.csv_scan_ragged(spark, data_dir),
        [record for record in records if record[2] != len(record[3])],
    )


def test_detects_header_columns_and_join_key(spark, data_dir, csv_files):
    expected = [
        (
            file.id,
            index + 1,
            name,
            name == file.key and index == file.header.index(name),
        )
        for file in csv_files
        for index, name in enumerate(file.header)
    ]
    assert_rows_equal(queries.header_key_detection(spark, data_dir), expected)


def test_record_audit(spark, data_dir, csv_files):
    def audit_file(file):
        width = len(file.header)
        short_count = sum(len(row) < width for row in file.written)
        long_count = sum(len(row) > width for row in file.written)
        multiline_count = sum(
            bool({"\r", "\n"} & set("".join(row))) for row in file.written
        )
        return (
            file.id,
            file.text.startswith(BYTE_ORDER_MARK),
            width,
            len(file.written),
            short_count,
            long_count,
            multiline_count,
        )

    assert_rows_equal(
        queries.csv_record_audit(spark, data_dir), map(audit_file, csv_files)
    )


def test_header_drift(spark, data_dir, files):
    standard_headers = {
        "Customers.csv": CUSTOMER_HEADER,
        "Orders.csv": ORDER_HEADER,
        "Order.csv": ORDER_HEADER,
    }
    expected = []
    for file in files:
        standard_header, columns = standard_headers.get(file.name), list(
            dict.fromkeys(file.header)
        )
        if standard_header and tuple(file.header) != standard_header:
            positions = [
                standard_header.index(name)
                for name in columns
                if name in standard_header
            ]
            missing = [name for name in standard_header if name not in columns]
            unexpected = [name for name in columns if name not in standard_header]
            expected.append(
                (
                    file.id,
                    missing,
                    unexpected,
                    file.has_repeats,
                    positions != sorted(positions),
                )
            )
    assert_rows_equal(queries.header_drift(spark, data_dir), expected)


def test_folder_statuses_and_reports_match_standalone_runs(spark, data_dir, inputs):
    runs = {
        folder: simulate_folder_run(*input_files)
        for folder, input_files in inputs.items()
    }
    statuses = [
        (folder, outcome, None if pairs is None else len(pairs))
        for folder, (outcome, pairs) in runs.items()
    ]
    report_rows = [
        (folder, *row)
        for folder, (_, pairs) in runs.items()
        for row in by_hand.build_report(pairs or [])
    ]
    assert_rows_equal(queries.folder_run_status(spark, data_dir), statuses)
    assert_rows_equal(queries.folder_reports(spark, data_dir), report_rows)


@pytest.mark.parametrize("data_dir", ["odd"], indirect=True)
def test_edge_case_backlog_covers_every_outcome(inputs):
    assert (
        len({simulate_folder_run(*input_files)[0] for input_files in inputs.values()})
        == 8
    )


def test_orders_files_are_appended_by_column_name_or_rejected_entirely(
    spark, data_dir, inputs
):
    orders_files = [orders for _, orders in inputs.values() if orders]
    namespace = create_scratch_namespace(spark)
    loaded_df = queries.load_orders_append(spark, data_dir, namespace)
    assert_rows_equal(
        loaded_df,
        [
            row
            for file in orders_files
            if file.fits(ORDER_HEADER)
            for row in file.values(ORDER_HEADER)
        ],
    )
    log_df = (
        Table(spark, namespace, "backlog_orders_loads")
        .read()
        .select("file_id", "rows_inserted")
    )
    assert_rows_equal(
        log_df,
        [
            (file.id, len(file.records) * file.fits(ORDER_HEADER))
            for file in orders_files
        ],
    )


def test_full_refresh_retains_last_valid_file(spark, data_dir, customers_files):
    current_file_id = None
    current_rows = []
    expected_log = []
    for file in customers_files:
        outcome = (
            "empty"
            if not file.records
            else "loaded" if file.fits(CUSTOMER_HEADER) else "refused"
        )
        if outcome == "loaded":
            current_file_id = file.id
            current_rows = file.values(CUSTOMER_HEADER)
        expected_log.append(
            (
                file.id,
                outcome,
                len(current_rows) if outcome == "loaded" else 0,
                current_file_id,
                len(current_rows),
            )
        )
    namespace = create_scratch_namespace(spark)
    assert_rows_equal(
        queries.load_replace_history(spark, data_dir, namespace), expected_log
    )
    assert_rows_equal(
        Table(spark, namespace, "refreshed_customers").read(), current_rows
    )


def test_first_valid_file_defines_staging_schema(spark, data_dir, customers_files):
    header = next((file.header for file in customers_files if file.can_load), [])
    rows = [
        row
        for file in customers_files
        if file.fits(header)
        for row in file.values(header)
    ]
    expected = [
        (index + 1, name, len(rows), sum(row[index] is not None for row in rows))
        for index, name in enumerate(header)
    ]
    assert_rows_equal(queries.staging_table_columns(spark, data_dir), expected)


def write_landing_files(output_dir, *files):
    """Write a data directory containing the given landing files, each a (folder ID, name, text) tuple."""
    rows = (
        {
            "file_id": file_id,
            "folder_id": folder_id,
            "file_name": name,
            "modified_at": parse_utc("2024-05-01"),
            "file_text": text,
        }
        for file_id, (folder_id, name, text) in enumerate(files)
    )
    return write_data_dir(output_dir, landing_files=rows)


def test_staging_schema_supports_arbitrary_column_names(spark, tmp_path):
    columns = ["ID", "Id", "a.b", " `c` ", "x;y\nz", "Жанна"]
    first_csv = ",".join(f'"{name}"' for name in columns) + "\n1,2,3,4,5,6\n"
    data_dir = write_landing_files(
        tmp_path, (1, "Customers.csv", first_csv), (2, "Customers.csv", "Id\n7\n")
    )
    expected = [
        (position, name, 2, 2 if name == "Id" else 1)
        for position, name in enumerate(columns, start=1)
    ]
    assert_rows_equal(queries.staging_table_columns(spark, data_dir), expected)


def test_redelivered_folder_overwrites_only_its_own_report(spark, tmp_path):
    def make_files(folder_id, gender, total):
        yield folder_id, "Customers.csv", f"Id,Full_Name,age,gender\n1,a,20,{gender}\n"
        yield folder_id, "Orders.csv", f"Id,Order_Status,Order_Total\n1,,{total}\n"

    namespace = create_scratch_namespace(spark)
    queries.folder_reports(
        spark,
        write_landing_files(
            tmp_path / "first", *make_files(1, "", 5), *make_files(2, "x", 6)
        ),
        namespace,
    )
    reports_df = queries.folder_reports(
        spark,
        write_landing_files(tmp_path / "second", *make_files(1, "y", 7)),
        namespace,
    )
    assert_rows_equal(
        reports_df, [(1, "gender", 1, "y", 7.0), (2, "gender", 1, "x", 6.0)]
    )


def test_deduplicates_files_within_folder(spark, tmp_path):
    customers = (1, "Customers.csv", "Id,Full_Name,age,gender\n1,a,20,x\n")
    orders = (1, "Order.csv", "Id,Order_Status,Order_Total\n1,,5\n")
    reports_df = queries.folder_reports(
        spark, write_landing_files(tmp_path, customers, customers, orders, orders)
    )
    assert_rows_equal(reports_df, [(1, "gender", 1, "x", 5.0)])


def test_distributes_large_file_records_across_partitions(spark, tmp_path):
    text = "Id,note\n" + "".join(
        f'{record_number},"{"long, " * 40}"\n' for record_number in range(1, 8001)
    )
    records_df = queries.csv_scan_text(
        spark, write_landing_files(tmp_path, (1, "Orders.csv", text))
    )
    assert_rows_equal(
        records_df,
        [
            (0, record_number, [str(record_number), "long, " * 40])
            for record_number in range(1, 8001)
        ],
    )
    assert get_max_partition_size(records_df) < 3000


def test_input_check_prunes_file_text_and_input_selection_does_not_shuffle_it(
    spark, odd_dir
):
    assert "file_text" not in get_query_plan(
        queries.landing_input_check(spark, odd_dir)
    )
    _, selected_df = select_input_files(read_landing_files(spark, odd_dir))
    assert ") Exchange" not in get_query_plan(selected_df.select(F.length("file_text")))


def test_failed_redelivery_removes_folder_report(spark, tmp_path):
    def build_reports(status):
        texts = {
            "Customers.csv": "Id,Full_Name,age\n1,a,20",
            "Order.csv": f"Id,Order_Status,Order_Total\n1,{status},5",
        }
        files = [
            {"file_id": file_id, "folder_id": 1, "file_name": name, "file_text": text}
            for file_id, (name, text) in enumerate(texts.items())
        ]
        return queries.folder_reports(
            spark, write_data_dir(tmp_path / status, landing_files=files), namespace
        )

    namespace = create_scratch_namespace(spark)
    assert build_reports("COMPLETE").count() == 5
    assert build_reports("CANCELLED").isEmpty()


def test_consolidated_report_joins_orders_to_customers_across_folders(
    spark, data_dir, files
):
    customers, orders = {}, []
    folders_with_orders_csv = {
        file.folder for file in files if file.name == "Orders.csv"
    }
    for file in files:
        if file.name == "Customers.csv" and file.fits(CUSTOMER_HEADER):
            for buyer, gender, age in file.values(["Id", "gender", "age"]):
                previous_gender, previous_age = customers.get(buyer, (None, None))
                customers[buyer] = gender or previous_gender, age or previous_age
        elif file.name == (
            "Orders.csv" if file.folder in folders_with_orders_csv else "Order.csv"
        ) and file.fits(ORDER_HEADER):
            records = file.values(["Id", "Order_Status", "Order_Total"])
            orders += [
                dict(zip(("id", "order_status", "order_total"), record, strict=True))
                for record in records
            ]
    matched_orders = [
        order
        for order in by_hand.exclude_cancelled(orders)
        if order["id"] and order["id"] in customers
    ]

    def get_segment(order):
        gender, age = customers[order["id"]]
        return gender, by_hand.get_age_bucket(age) or "unknown"

    expected = [
        (
            *key,
            len(rows),
            len({row["id"] for row in rows}),
            float(sum(map(by_hand.amount, rows))),
        )
        for key, rows in by_hand.group_rows(matched_orders, get_segment).items()
    ]
    namespace = create_scratch_namespace(spark)
    queries.consolidated_backlog_report(spark, data_dir, namespace)
    assert_rows_equal(
        queries.consolidated_backlog_report(spark, data_dir, namespace), expected
    )
