"""Test that streaming results match their SQL regardless of batching, including after a mid-batch failure."""

import random
from importlib.resources import files

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from tests import by_hand
from tests.odd_rows import BYTE_ORDER_MARK, EDGE_CASE_TABLES
from tests.support import (
    append_part_file,
    assert_matches_sql,
    assert_rows_equal,
    counting_rows,
    create_df,
    get_scale_factor_dir,
    parse_utc,
    write_data_dir,
    write_file,
)
from tillroll.duckdb_sql import load_query_sql
from tillroll.layout import ORDER_HEADER
from tillroll.operators.pairs import prefilter_customers
from tillroll.session import using_settings
from tillroll.sources.datasets import read_customers, read_orders
from tillroll.sources.tables import Table, create_scratch_namespace
from tillroll.streaming import queries
from tillroll.streaming.ingest import read_appended_rows, ingest_orders
from tillroll.streaming.keyed_table import KeyedTable
from tillroll.streaming.runs import StreamRun

STREAMING_QUERIES = [
    getattr(queries, path.stem)
    for path in sorted(files("tillroll.streaming").glob("*.sql"))
]
HEADER = ",".join(ORDER_HEADER)


class CrashBeforeCommitRun(StreamRun):
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""

    def start(self, stream, write_batch, mode="append"):
        def write_and_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise InterruptedError("stopped")

        return super().start(stream, write_and_crash, mode)


@pytest.mark.parametrize("stream", STREAMING_QUERIES)
def test_stream_matches_sql_on_sample_tables(spark, stream):
    assert_matches_sql(
        stream(spark, get_scale_factor_dir("sf0.001")),
        get_scale_factor_dir("sf0.001"),
        load_query_sql(stream),
    )


@pytest.mark.parametrize("stream", STREAMING_QUERIES)
def test_stream_matches_sql_on_out_of_order_edge_cases_after_crash(
    spark, tmp_path, monkeypatch, stream
):
    def append_alternate_rows(offset):
        for name in ("order_rows", "customer_updates", "landing_files"):
            append_part_file(tmp_path, name, EDGE_CASE_TABLES[name][offset::2])

    data_dir = write_data_dir(tmp_path, customer_rows=EDGE_CASE_TABLES["customer_rows"])
    namespace = create_scratch_namespace(spark)
    assert stream(spark, data_dir, namespace).isEmpty()
    append_alternate_rows(0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(queries, "StreamRun", CrashBeforeCommitRun)
        stream(spark, data_dir, namespace)
    append_alternate_rows(1)
    assert_matches_sql(
        stream(spark, data_dir, namespace), data_dir, load_query_sql(stream)
    )


@pytest.mark.parametrize(
    "stream",
    [
        queries.stream_daily_age_totals,
        queries.stream_delivery_monitor,
        queries.stream_orders_awaiting_customer,
    ],
)
def test_small_batch_joins_customer_table_above_broadcast_threshold(
    spark, tmp_path, stream
):
    extra_customers = [{"id": f"other {i}"} for i in range(20_000)]
    data_dir = write_data_dir(
        tmp_path,
        **{
            **EDGE_CASE_TABLES,
            "customer_rows": EDGE_CASE_TABLES["customer_rows"] + extra_customers,
        },
    )
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        assert (
            prefilter_customers(
                read_customers(spark, data_dir), read_orders(spark, data_dir)
            ).count()
            < 100
        )
        assert_matches_sql(stream(spark, data_dir), data_dir, load_query_sql(stream))


@pytest.mark.parametrize(
    "stream",
    [
        queries.stream_buying_spells,
        queries.stream_delivery_monitor,
        queries.stream_orders_awaiting_customer,
        queries.stream_restated_totals,
    ],
)
def test_single_order_batch_shuffles_only_affected_keys(spark, tmp_path, stream):
    def append_orders_and_run(buyer_ids, received_date):
        records = [
            {
                "id": str(buyer_id),
                "delivery_id": buyer_id,
                "received_at": parse_utc(received_date),
            }
            for buyer_id in buyer_ids
        ]
        append_part_file(
            tmp_path,
            "order_rows",
            [{"order_datetime": "01/03/24", **record} for record in records],
        )
        return stream(spark, data_dir, namespace)

    customers = [{"id": str(buyer_id)} for buyer_id in range(0, 6000, 2)]
    data_dir = write_data_dir(tmp_path, customer_rows=customers)
    namespace = create_scratch_namespace(spark)
    append_orders_and_run(range(6000), "2024-03-01")
    append_orders_and_run([3], "2024-04-01")
    with counting_rows(spark) as row_counts:
        result = append_orders_and_run([5], "2024-04-02")
    assert 0 < row_counts["shuffled"] < 50
    assert_matches_sql(result, data_dir, load_query_sql(stream))


def test_large_backlog_is_deduplicated_in_small_tasks_regardless_of_session_config(
    spark, tmp_path
):
    # Use random, incompressible item values so that 16,000 orders take up 16 MB.
    rng = random.Random(0)
    for _ in range(16):
        append_part_file(
            tmp_path,
            "order_rows",
            [{"item": rng.randbytes(500).hex()} for _ in range(999)]
            + [{"id": "again"}],
        )
    data_dir = write_data_dir(tmp_path)
    low_parallelism_conf = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.files.minPartitionNum": "1",
    }
    with using_settings(spark, low_parallelism_conf), counting_rows(
        spark
    ) as row_counts:
        result = queries.stream_dedupe_orders(spark, data_dir)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "1"
    assert 0 < row_counts["largest_task"] < 3500
    assert_matches_sql(result, data_dir, load_query_sql(queries.stream_dedupe_orders))


def test_order_stays_pending_across_runs_until_customer_arrival_or_timeout(
    spark, tmp_path
):
    def append_and_get_outcomes(table_name, *records):
        append_part_file(
            tmp_path,
            table_name,
            [
                {"id": buyer_id, "received_at": parse_utc(received_at)}
                for buyer_id, received_at in records
            ],
        )
        queries.stream_orders_awaiting_customer(spark, data_dir, namespace)
        return dict(
            Table(spark, namespace, "held_orders")
            .read()
            .select("id", "outcome")
            .collect()
        )

    data_dir = write_data_dir(tmp_path)
    namespace = create_scratch_namespace(spark)
    assert append_and_get_outcomes(
        "order_rows", ("a", "2024-03-05"), ("b", "2024-03-05")
    ) == {"a": "waiting", "b": "waiting"}
    on_time_update = ("a", "2024-03-12")
    late_update = ("b", "2024-03-12T00:00:00.000001")
    assert append_and_get_outcomes("customer_updates", on_time_update, late_update) == {
        "a": "waited",
        "b": "expired",
    }
    assert append_and_get_outcomes("customer_updates", ("b", "2024-03-01")) == {
        "a": "waited",
        "b": "known",
    }


def test_each_landed_file_is_ingested_exactly_once(tmp_path, table):
    landing_dir = tmp_path / "landing"
    checkpoint_dir = str(tmp_path / "checkpoint")
    write_file(
        landing_dir / "a.csv",
        f'{BYTE_ORDER_MARK}{HEADER}\r\n1,,,5,"Cap, red"\r\n1,,,5,"Cap, red"',
    )
    with pytest.raises(StreamingQueryException, match="stopped"):
        ingest_orders(str(landing_dir), table, CrashBeforeCommitRun(checkpoint_dir))
    write_file(landing_dir / "b.csv", f'{HEADER}\n 2,,,"","two\nlines"\n')
    for _ in range(2):
        ingest_orders(str(landing_dir), table, StreamRun(checkpoint_dir))
    expected = [
        ("1", "5", "Cap, red"),
        ("1", "5", "Cap, red"),
        (" 2", None, "two\nlines"),
    ]
    assert_rows_equal(
        read_appended_rows(table).select("id", "order_total", "item"), expected
    )


def test_ingest_handles_mixed_line_endings(tmp_path, table):
    landing_dir = tmp_path / "landing"
    run = StreamRun(str(tmp_path / "checkpoint"))
    write_file(landing_dir / "a.csv", f"{HEADER}\r\n1\n2\r3\r\n")
    ingest_orders(str(landing_dir), table, run)
    write_file(landing_dir / "b 100% [new].csv", f'{HEADER}\r\n"4\r\n5"\n6')
    ingest_orders(str(landing_dir), table, run)
    assert_rows_equal(
        read_appended_rows(table).select("id"),
        [("1",), ("2",), ("3",), ("4\r\n5",), ("6",)],
    )


def test_streaming_ingest_matches_batch_load(tmp_path, table):
    file_contents = [
        f"{HEADER}\n  \n",
        f"\n{HEADER}\n1\n",
        "",
        HEADER,
        f'{HEADER}\n"big" one\n\n2\n',
    ]
    for i, text in enumerate(file_contents):
        write_file(tmp_path / "landing" / f"{i}.csv", text)
    ingest_orders(
        str(tmp_path / "landing"),
        table,
        StreamRun(str(tmp_path / "checkpoint")),
        files_per_batch=1,
    )
    assert_rows_equal(
        read_appended_rows(table),
        [record for text in file_contents for record in by_hand.load_records(text)],
    )


def test_ingest_archives_processed_files(spark, tmp_path, table):
    landing_dir = tmp_path / "landing"
    archive_dir = tmp_path / "archive"
    for i in range(3):
        write_file(landing_dir / f"{i}.csv", f"{HEADER}\n{i}\n")
    with using_settings(
        spark, {"spark.sql.streaming.fileSource.cleaner.numThreads": "0"}
    ):
        run = StreamRun(str(tmp_path / "checkpoint"))
        ingest_orders(
            str(landing_dir),
            table,
            run,
            str(archive_dir),
            files_per_batch=1,
            multi_line=False,
        )
    assert read_appended_rows(table).count() == 3
    assert (
        len(list(archive_dir.rglob("*.csv")))
        == 3 - len(list(landing_dir.iterdir()))
        >= 2
    )


def test_ingest_fails_on_header_mismatch(tmp_path, table):
    write_file(
        tmp_path / "landing" / "a.csv",
        ",".join(reversed(ORDER_HEADER)) + "\n1,2,3,4,5,6,7,8,9\n",
    )
    with pytest.raises(StreamingQueryException, match="a.csv"):
        ingest_orders(
            str(tmp_path / "landing"), table, StreamRun(str(tmp_path / "checkpoint"))
        )
    assert read_appended_rows(table).isEmpty()


def test_stream_with_trigger_interval_stays_active_until_stopped(tmp_path, table):
    write_file(tmp_path / "landing" / "a.csv", f"{HEADER}\n1\n")
    query = ingest_orders(
        str(tmp_path / "landing"),
        table,
        StreamRun(str(tmp_path / "checkpoint"), "1 second"),
    )
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_rows_equal(read_appended_rows(table).select("id"), [("1",)])


def test_keyed_table_upsert_is_idempotent_across_snapshots_and_reuses_partitions(
    spark, table
):
    schema = "name string, total bigint"
    totals_table = KeyedTable(
        table, StructType.fromDDL(schema), ["name"], snapshot_every=2
    )
    batches = [
        [("a", 1), (None, 1), ("b", 1)],
        [("a", 10)],
        [(None, 100)],
        [("c", 1000)],
        [("b", 5)],
        [],
    ]
    for batch_id in (0, 1, 2, 2, 3, 3, 4, 4, 5):
        totals_table.upsert(
            totals_table.plus(create_df(spark, schema, batches[batch_id]), batch_id),
            batch_id,
        )
    assert_rows_equal(
        totals_table.read(), [("a", 11), ("b", 6), ("c", 1000), (None, 101)]
    )
    assert len(table.sibling("changes").partition_values()) == 4
