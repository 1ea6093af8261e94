"""Tests for execution plan properties that matter on a cluster but don't affect small results."""

import io
import json
import re
from contextlib import redirect_stdout
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from farelake.operators.joins import filter_by_keys
from farelake.queries import QUERIES
from farelake.session import scoped_settings
from farelake.storage import ScratchSpace, get_checkpoint_root
from tests.compare import bag

# Disable auto-broadcast and lower the AQE thresholds so Spark plans small inputs like large ones.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def get_query_plan(df, mode="simple"):
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode=mode)
    return output.getvalue()


def measure_peak_writer_memory(spark, log_dir, write_fn):
    """Run `write_fn` and return the peak on-heap execution memory of any writer task, in bytes."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = context.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        write_fn()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_text().splitlines())
    task_metrics = (
        event["Task Metrics"] for event in events if "Task Metrics" in event
    )
    writer_metrics = (
        task for task in task_metrics if task["Output Metrics"]["Records Written"]
    )
    return max(task["Peak On Heap Execution Memory"] for task in writer_metrics)


@pytest.mark.parametrize(
    ("name", "shuffles", "columns"),
    [
        ("drop_empty_fill_defaults", 0, 19),
        ("trips_with_pickup_zone", 1, 19),
        ("trip_profile", 1, 2),
        ("cleaning_funnel", 2, 19),
        ("fare_component_audit", 1, 9),
        ("fare_tariff_model", 1, 7),
        ("approx_amount_quantiles", 1, 3),
        ("location_revenue_trend", 2, 4),
        ("driver_shifts", 2, 5),
    ],
)
def test_query_minimizes_shuffles_and_prunes_columns(
    spark, data_dir, name, shuffles, columns
):
    plan = get_query_plan(QUERIES[name](spark, data_dir), "formatted")
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert (
        max(schema.count(":") for schema in re.findall(r"ReadSchema: (.*)", plan))
        == columns
    )
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_lookup_filter_is_pushed_down_below_deduplication(spark, data_dir):
    plan = get_query_plan(QUERIES["sql_location_lookup"](spark, data_dir), "formatted")
    assert re.search(r"PushedFilters: .*EqualTo\(pulocationid,1\)", plan)


def test_vendor_filter_prunes_partitions(new_table, frame):
    table = new_table()
    table.create(frame("vendor int, n int", (1, 1), (2, 2)), partition_by="vendor")
    for file in table.files().filter("partition_value = '2'").collect():
        # Deliberately corrupt the file so the read fails unless this partition is pruned.
        Path(urlparse(file.path).path).write_bytes(b"not Parquet")
    assert table.read().filter("vendor = 1").collect() == [(1, 1)]


@pytest.mark.parametrize(
    "join",
    [
        lambda df, keys_df: filter_by_keys(df, keys_df, "key", "anti"),
        lambda df, keys_df: df.join(
            ScratchSpace(df.sparkSession, "t").keep(keys_df.distinct()), "key"
        ),
    ],
    ids=["filter_by_keys", "kept_side"],
)
def test_skew_join_splits_hot_key_when_broadcast_is_unavailable(spark, join):
    df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    with scoped_settings(spark, LARGE_SCALE_SETTINGS):
        joined_df = join(df, df.filter("id < 100").select("key"))
        joined_df.collect()
    assert "skew=true" in get_query_plan(joined_df)


def test_compaction_does_not_buffer_rows(spark, new_table, tmp_path):
    df = spark.range(0, 3000, numPartitions=4).selectExpr(
        "nullif(id % 3, 0) AS vendor", "id"
    )
    table = new_table()
    table.create(df, partition_by="vendor")
    assert measure_peak_writer_memory(spark, tmp_path, table.compact) == 0
    assert (table.files(0).count(), table.files(1).count()) == (12, 3)
    assert bag(table.read(1)) == bag(table.read(0)) == bag(df)


def test_append_to_few_partitions_does_not_buffer_rows(spark, new_table, tmp_path):
    df = spark.range(0, 3000, numPartitions=2).selectExpr(
        "nullif(id % 7, 0) AS vendor", "id"
    )
    table = new_table()
    table.declare(df.schema, partition_by="vendor")
    assert measure_peak_writer_memory(spark, tmp_path, lambda: table.append(df)) == 0
    assert table.files().count() == 14
    assert bag(table.read()) == bag(df)


def test_task_with_many_partitions_writes_one_file_per_partition(spark, new_table):
    df = spark.range(0, 3000, numPartitions=1).selectExpr(
        "nullif(id % 30, 0) AS vendor", "id"
    )
    table = new_table()
    assert table.create(df, partition_by="vendor").rows_written == 3000
    assert table.files().count() == 30
    assert bag(table.read()) == bag(df)


def test_task_retry_does_not_duplicate_rows_or_inflate_metrics(spark, new_table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure that is made up for the test")

    df = spark.range(0, 100, numPartitions=2).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    table = new_table()
    assert table.create(df).rows_written == 100
    assert table.read().agg(F.count("*"), F.count_distinct("id")).first() == (100, 100)


def test_scratch_space_is_under_checkpoint_dir(spark):
    path = ScratchSpace(spark, "test").path
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert path.startswith(checkpoint_dir)


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))


def test_scoped_settings_are_restored_after_error(spark):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.minPartitionNum": "3",
    }
    with pytest.raises(KeyError), scoped_settings(spark, settings):
        raise KeyError
    assert [spark.conf.get(key, None) for key in settings] == ["8", None]
