"""Test catalog tables and the shared scratch directory."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    counting_rows,
    inject_task_failure,
    create_df,
)
from tillroll.errors import JobError
from tillroll.scratch import (
    keeping_only_result,
    materialize,
    materialize_with_count,
    scratch_scope,
    get_scratch_dir,
)
from tillroll.session import using_settings

SCHEMA = "name string, shelf int"


def test_replace_supports_repeated_self_overwrite(spark, table):
    table.append(spark.range(2))
    for _ in range(3):
        table.replace(table.read().select((F.col("id") + 10).alias("id")))
    assert_rows_equal(table.read(), [(30,), (31,)])


def test_failed_replace_preserves_orc_table(spark, table):
    spark.sql(f"CREATE TABLE {table} USING orc AS SELECT id FROM range(2)")
    with pytest.raises(Exception, match="broken"):
        table.replace(inject_task_failure(spark.range(9), "id", 8))
    table.replace(table.read().where("id = 1"))
    assert_rows_equal(table.read(), [(1,)])


def test_replace_keys_preserves_rows_with_other_keys(spark, table):
    table.replace_keys(
        create_df(spark, SCHEMA, [("a", 1), ("a", 2), ("b", 3)]), ["name"]
    )
    table.replace_keys(create_df(spark, SCHEMA, [("a", 4), ("c", 5)]), ["name"])
    assert_rows_equal(table.read(), [("a", 4), ("b", 3), ("c", 5)])


def test_replace_partitions_supports_dynamic_and_full_overwrite(spark, table):
    table.replace_partitions(
        create_df(spark, SCHEMA, [("a", 1), ("b", 2), ("c", None)]), "shelf"
    )
    table.replace_partitions(create_df(spark, SCHEMA, [("d", 2)]), "shelf")
    assert_rows_equal(table.read(), [("a", 1), ("d", 2), ("c", None)])
    table.replace_partitions(
        create_df(spark, SCHEMA, [("e", 3)]), "shelf", keep_others=False
    )
    assert_rows_equal(table.read(), [("e", 3)])


@pytest.mark.parametrize(
    "shelf",
    [
        "array('a/b: 5%', 'it\\'s {x}', null, 'a=b+c')[id]",
        "if(id = 2, null, date_add(date '2024-01-01', int(id)))",
        "timestamp_millis(500 * id)",
    ],
    ids=["texts", "dates", "instants"],
)
def test_full_overwrite_writes_once_and_drops_only_stale_partitions(
    spark, table, shelf
):
    for num_rows in (4, 3, 1, 0):
        df = (
            spark.range(num_rows)
            .withColumn("shelf", F.expr(shelf))
            .hint("rebalance", "shelf")
        )
        with counting_rows(spark) as row_counts:
            table.replace_partitions(df, "shelf", keep_others=False)
        assert_rows_equal(
            table.read().select("id"), [(row_id,) for row_id in range(num_rows)]
        )
        assert len(table.partition_values()) == row_counts["read"] == num_rows


def test_new_partition_is_visible_only_after_successful_write(spark, table):
    table.replace_partition(spark.range(2), "shelf", 1)
    with pytest.raises(Exception, match="broken"):
        table.replace_partition(
            inject_task_failure(spark.range(9), "id", 8), "shelf", 2
        )
    assert table.partition_values() == ["1"]


def test_failed_single_partition_overwrite_preserves_existing_rows(spark, table):
    table.replace_partition(spark.range(1), "shelf", 1)
    for iteration in range(3):
        with pytest.raises(Exception, match="broken"):
            table.replace_partition(
                inject_task_failure(spark.range(9), "id", 8), "shelf", 1
            )
        assert_rows_equal(table.read(), [(iteration, 1)])
        table.replace_partition(
            table.read().select((F.col("id") + 1).alias("id")), "shelf", 1
        )
    table.replace_partition(spark.range(0), "shelf", 1)
    assert table.read().isEmpty()


@pytest.mark.parametrize("keep_others", [True, False])
def test_failed_multi_partition_overwrite_preserves_existing_rows(
    spark, table, keep_others
):
    table.replace_partitions(spark.range(2).withColumn("shelf", F.col("id")), "shelf")
    failing_df = inject_task_failure(spark.range(9), "id", 8).withColumn(
        "shelf", F.col("id") % 2
    )
    with pytest.raises(Exception, match="broken"):
        table.replace_partitions(failing_df, "shelf", keep_others)
    assert_rows_equal(table.read(), [(0, 0), (1, 1)])


def test_materialize_writes_to_scratch_dir(spark):
    df, count = materialize_with_count(spark.range(7))
    assert count == df.count() == 7
    assert all(
        get_scratch_dir(spark).removeprefix("file:") in path for path in df.inputFiles()
    )


def test_scratch_scope_deletes_only_files_materialized_in_scope(spark):
    file_before = materialize(spark.range(1)).inputFiles()[0]
    with scratch_scope():
        file_in_scope = materialize(spark.range(1)).inputFiles()[0]
    file_after = materialize(spark.range(1)).inputFiles()[0]
    assert [
        Path(urlparse(file).path).exists()
        for file in (file_before, file_in_scope, file_after)
    ] == [True, False, True]


def test_scratch_dir_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        get_scratch_dir(spark)


def test_settings_are_restored_after_failure(spark):
    with pytest.raises(KeyError), using_settings(
        spark, {"spark.sql.shuffle.partitions": "9", "tillroll.unset": "x"}
    ):
        raise KeyError
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("tillroll.unset", None),
    ) == ("4", None)


def test_keeping_only_result_deletes_intermediate_files(spark, tmp_path):
    @keeping_only_result
    def run_job():
        return materialize(materialize(spark.range(3)).where("id > 0"))

    with using_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with using_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert_rows_equal(run_job(), [(1,), (2,)])
    assert len(list(tmp_path.iterdir())) == 1


def test_local_session_gets_stable_scratch_dir_without_setting_checkpoint_dir(
    spark, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", pytest.fail)
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    assert get_scratch_dir(spark) == get_scratch_dir(spark)
