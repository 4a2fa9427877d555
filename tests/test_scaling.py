"""Tests for cluster scalability: physical plans, shuffle tuning, and shared storage."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when, xxhash64

from orderlake import session, workspace
from orderlake.operators.dedup import deduplicate_by_key
from orderlake.operators.joins import lookup_join
from orderlake.queries import cleaning, diagnostics, marts, quality, warehouse
from orderlake.session import temporary_settings
from orderlake.sources import database
from orderlake.sources.files import FileStore
from tests.comparison import assert_same_rows, collect_rows

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_physical_plan(df: DataFrame) -> str:
    with temporary_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skewed_join_key_is_split_across_tasks(spark, how):
    row_count = 300_000
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1_000).alias("key")
    skewed_df = spark.range(0, row_count, numPartitions=16).select(
        skewed_key, xxhash64("id").alias("payload")
    )
    lookup_df = deduplicate_by_key(
        spark.range(2_000).select((col("id") % 1_000).alias("key"), "id"), "key"
    )
    scaled_aqe_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
    }
    with temporary_settings(spark, NO_BROADCAST_CONF | scaled_aqe_conf):
        joined_df = lookup_join(skewed_df, lookup_df, "key", how).withColumn(
            "task", spark_partition_id()
        )
        rows_per_task = [
            size
            for _, size, _ in collect_rows(
                joined_df.groupBy("task").agg(count("*"), F.max("payload"))
            )
        ]
    assert sum(rows_per_task) == row_count and max(rows_per_task) < row_count / 6


@pytest.fixture(params=[1 << 20, 1 << 28, 1 << 46], ids=["1 MB", "256 MB", "64 TB"])
def sized(request, spark, monkeypatch):
    """Return an isolated session, with every table mocked to report the parametrized size."""
    monkeypatch.setattr(FileStore, "size", lambda *_: request.param)
    return spark.newSession()


def test_partial_deduplication_runs_before_single_shuffle(sized, small_dir):
    post_shuffle, pre_shuffle = get_physical_plan(
        cleaning.clean_order_items(sized, small_dir)
    ).split("Exchange")
    assert (
        re.search(r"WindowGroupLimit.*Partial", pre_shuffle)
        and "PushedFilters: [IsNotNull(order_item_id)]" in pre_shuffle
    )
    assert re.search(r"WindowGroupLimit.*Final", post_shuffle)


@pytest.mark.parametrize("query", [marts.sales_join, marts.sales_summary])
def test_sales_join_scans_each_table_once_without_forcing_broadcast(
    sized, small_dir, query
):
    with temporary_settings(sized, NO_BROADCAST_CONF):
        plan = get_physical_plan(query(sized, small_dir))
    assert plan.count("FileScan") == 4
    assert not re.search("Broadcast|Cartesian|Python|Expand", plan)


def test_audit_sample_cleans_orders_once_without_shuffling_by_status(spark, small_dir):
    plan = get_physical_plan(diagnostics.audit_sample_orders(spark, small_dir))
    assert "BroadcastHashJoin" in plan and not re.search(
        "hashpartitioning|Window", plan
    )


def test_fact_rules_use_single_scan_with_column_pruning(spark, small_dir):
    plan = get_physical_plan(quality.check_fact_rules(spark, small_dir))
    assert plan.count("FileScan") == 1 and "category" not in plan


def test_country_filter_uses_partition_pruning(spark, small_dir):
    plan = get_physical_plan(warehouse.query_warehouse(spark, small_dir))
    assert re.search(r"PartitionFilters: \[[^]]*country#\d+ = Veloria", plan)


def test_shuffle_partitions_scale_with_input_size_and_never_decrease(spark):
    isolated_spark = spark.newSession()

    def tune_and_get_settings(input_bytes):
        session.tune_shuffle_partitions(isolated_spark, input_bytes)
        return session.shuffle_partitions(isolated_spark), int(
            isolated_spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
        )

    assert tune_and_get_settings(1 << 20) == (8, 4 << 20)
    cores = spark.sparkContext.defaultParallelism
    assert (
        tune_and_get_settings(cores << 34)
        == tune_and_get_settings(1 << 20)
        == (512 * cores, 64 << 20)
    )
    assert session.fixed_task_count(isolated_spark) == 512 * cores


def test_configure_preserves_user_settings_but_forces_utc(spark):
    isolated_spark = spark.newSession()
    skew_factor_key = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
    isolated_spark.conf.set(skew_factor_key, "9")
    isolated_spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    session.configure(isolated_spark)
    assert (
        isolated_spark.conf.get(skew_factor_key),
        isolated_spark.conf.get("spark.sql.session.timeZone"),
    ) == ("9", "UTC")


@pytest.fixture
def name_shared_folder(spark, monkeypatch):
    """Pretend that the session was started with another `spark.checkpoint.dir`."""
    original_get = spark.conf.get
    return lambda checkpoint_dir: monkeypatch.setattr(
        spark.conf,
        "get",
        lambda key, *default: (
            checkpoint_dir
            if key == "spark.checkpoint.dir"
            else original_get(key, *default)
        ),
    )


def test_materialize_writes_to_configured_checkpoint_dir(
    spark, tmp_path, name_shared_folder
):
    name_shared_folder(str(tmp_path))
    materialized_df = workspace.materialize(spark.range(3))
    assert_same_rows(materialized_df, [(0,), (1,), (2,)])
    assert all(str(tmp_path) in file for file in materialized_df.inputFiles())


def test_cluster_does_not_fall_back_to_local_storage_or_database(
    spark, monkeypatch, name_shared_folder
):
    name_shared_folder(None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(spark)
    with pytest.raises(
        RuntimeError, match=database.URL_SETTING
    ), database.session_database(spark):
        pass
