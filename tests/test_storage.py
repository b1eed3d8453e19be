"""Test warehouse output folders and the shared scratch folder."""

import time
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, explode, floor, lit

from kelpline.sources.catalog import TableDescription
from kelpline.sources.files import Folder
from kelpline.sources.scratch import (
    materialize,
    new_scratch_folder,
    get_shared_folder,
    run_concurrently,
    temporary_tables,
)
from kelpline.sources.warehouse import Warehouse, publish_table, publish_tables


def ids(spark, output: str, table_name: str) -> list[int]:
    return sorted(row.id for row in Warehouse(spark, output).read(table_name).collect())


def test_overwrite_replaces_table_and_preserves_reader_snapshots(spark, output):
    snapshot_df = publish_table("numbers", spark.range(3), output)
    publish_table("numbers", spark.range(5, 7), output)
    assert ids(spark, output, "numbers") == [5, 6]
    assert snapshot_df.count() == 3


def test_unknown_table_error_lists_available_tables(spark, output):
    with pytest.raises(LookupError, match="no table 'letters'.*numbers"):
        publish_tables(spark, output, {"numbers": spark.range(1)}).read("letters")


def test_failed_write_leaves_all_tables_unchanged(spark, output):
    publish_tables(spark, output, {"first": spark.range(1), "second": spark.range(1)})
    failing_df = spark.range(9).filter(assert_true(col("id") < 8).isNull())
    with pytest.raises(PySparkException):
        publish_tables(spark, output, {"first": spark.range(9), "second": failing_df})
    assert ids(spark, output, "first") == ids(spark, output, "second") == [0]


def test_second_concurrent_writer_fails_to_publish(spark, output):
    stale_warehouse = Warehouse(spark, output)
    stale_warehouse.store("numbers", spark.range(9))
    publish_table("numbers", spark.range(1), output)
    with pytest.raises(FileExistsError):
        stale_warehouse.publish()
    assert ids(spark, output, "numbers") == [0]


def test_catalog_table_reflects_versions_published_by_other_jobs(spark, tmp_path):
    output = str(tmp_path / "diver's tables")
    warehouse = Warehouse(spark, output)
    warehouse.store("catalogued", spark.range(1))
    warehouse.register(
        "catalogued", TableDescription("One number.", {"id": "The number."})
    )
    warehouse.publish()
    assert spark.table("catalogued").count() == 1
    publish_table("catalogued", spark.range(5), output)
    assert spark.table("catalogued").count() == 5


def test_partitions_are_overwritten_cleared_or_preserved(spark, output):
    warehouse = Warehouse(spark, output)
    partition_expr = floor(col("id") / 10)
    warehouse.replace_parts("numbers", spark.range(0, 30, 5), partition_expr)
    warehouse.replace_parts("numbers", spark.range(11, 12), partition_expr, emptied=[2])
    warehouse.publish()
    assert ids(spark, output, "numbers") == [0, 5, 11]


def test_patches_upsert_and_delete_rows_with_bounded_folder_count(spark, output):
    rng, expected = Random(0), dict.fromkeys([None, *range(40)], 0)
    publish_table(
        "values",
        spark.createDataFrame(expected.items(), "key long, value long"),
        output,
    )
    for step in range(1, 13):
        deleted_key, *upserted_keys = rng.sample([None, *range(5), *range(38, 44)], 3)
        expected = {
            key: value for key, value in expected.items() if key != deleted_key
        } | dict.fromkeys(upserted_keys, step)
        keys_df = spark.range(1).select(explode(lit([deleted_key, *upserted_keys])))
        warehouse = Warehouse(spark, output)
        keys_df = keys_df.selectExpr("bigint(col) AS key")
        warehouse.patch(
            "values",
            keys_df,
            keys_df.filter(~col("key").eqNullSafe(deleted_key)).selectExpr(
                "*", f"{step}L value"
            ),
        )
        warehouse.publish()
        assert sorted(
            Warehouse(spark, output).read("values").collect(), key=hash
        ) == sorted(expected.items(), key=hash)
        assert dict(spark.sql(warehouse.query("values")).collect()) == expected
        assert len(warehouse.folders("values")) <= 5


def test_managed_table_is_not_replaced_in_catalog(spark, output):
    spark.range(3).write.saveAsTable("owned")
    warehouse = Warehouse(spark, output)
    warehouse.store("owned", spark.range(1))
    warehouse.register("owned", TableDescription("One number.", {"id": "The number."}))
    with pytest.raises(ValueError, match="its own data"):
        warehouse.publish()
    assert spark.table("owned").count() == 3


def test_temporary_table_cleanup_preserves_other_scratch_data(spark):
    materialized_df = materialize(spark.range(3))
    shared_folder = Folder(spark, get_shared_folder(spark))
    entries_before = set(shared_folder.names(""))
    with temporary_tables(spark) as store:
        assert store(materialized_df).count() == 3
    assert set(shared_folder.names("")) <= entries_before
    assert materialized_df.count() == 3


def test_concurrent_writes_preserve_session_config(spark):
    def write_after_delay(delay_seconds: float) -> None:
        time.sleep(delay_seconds)
        materialize(
            spark.range(1).selectExpr(
                "reflect('java.lang.Thread', 'sleep', 1000L) AS slept"
            )
        )

    run_concurrently(
        spark, lambda: write_after_delay(0), lambda: write_after_delay(0.5)
    )
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )


def test_only_replaced_folders_are_listed_as_unused(spark, output):
    replaced_folder = publish_tables(
        spark, output, {"numbers": spark.range(1)}
    ).location("numbers")
    warehouse = publish_tables(spark, output, {"numbers": spark.range(2)})
    warehouse.replace_parts("parted", spark.range(2), col("id"))
    assert warehouse.unused_folders() == [replaced_folder]


def make_fake_cluster_session(**conf: str) -> SimpleNamespace:
    """Return a stub SparkSession that appears to run on a YARN cluster."""
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_folders_use_configured_checkpoint_dir():
    session = make_fake_cluster_session(**{"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_folder(session).startswith("hdfs:///shared/kelpline-")
    assert new_scratch_folder(session) != new_scratch_folder(session)


def test_cluster_session_does_not_fall_back_to_local_folder():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_cluster_session())
