"""Streams that stop, find new files and go on from their checkpoint give what one batch over all lines gives."""

import pytest
from pyspark.sql import functions as F

from fleetlake.models import SHIPPED_MODELS
from fleetlake.operators.activity import dedupe_vehicle_events, has_vehicle_id
from fleetlake.operators.feed import operating_period_table, vehicle_table
from fleetlake.plans.zone import Zone
from fleetlake.sources.tables import feed_lines
from fleetlake.streaming import jobs
from fleetlake.streaming.sources import parquet_line_stream


@pytest.fixture(scope="module")
def lines(spark, data_dir):
    return feed_lines(spark, f"{data_dir}/sf0.001").cache()


def restarted(spark, lines, folder, job):
    """Run ``job`` on a stream of some files, then again after more have arrived; returns the last result's rows."""
    for arrival in range(2):
        half = lines.filter(F.pmod(F.xxhash64("object_key"), F.lit(2)) == arrival)
        half.repartition(3).write.mode("append").parquet(f"{folder}/arrivals")
        found = job(parquet_line_stream(spark, f"{folder}/arrivals", 1))
    return sorted(map(str, found.collect()))


def test_fleet_counts(spark, lines, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "FAN_IN", 2)  # six batches, so results are combined at two levels
    found = restarted(spark, lines, tmp_path, lambda s: jobs.stream_fleet_counts_5min(s, f"{tmp_path}/state", f"{tmp_path}/log"))
    whole = (vehicle_table(lines).groupBy(F.window("at", "5 minutes").start.alias("window_start"), "organization_id")
             .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(F.when(has_vehicle_id(), F.col("data_id"))).alias("vehicles")))
    assert found == sorted(map(str, whole.collect()))
    assert sorted(jobs.batch_results(spark, f"{tmp_path}/state/counts")) == [(0, 3), (4, 5)]


def test_a_replayed_batch_is_not_added_again(spark, tmp_path):
    batch = spark.createDataFrame([("a", 1)], "organization_id string, rows long").withColumn("window_start", F.lit(None).cast("timestamp"))
    for batch_id in (0, 0, 1, 1):
        jobs.add_batch(f"{tmp_path}/counts", jobs.WINDOW_COUNT_SCHEMA, jobs._add_up, batch, batch_id)
    assert jobs.read_results(spark, f"{tmp_path}/counts", jobs.WINDOW_COUNT_SCHEMA, jobs._add_up).first().rows == 2


def test_distinct_events(spark, lines, tmp_path):
    found = restarted(spark, lines, tmp_path, lambda s: jobs.stream_dedupe_events(s, f"{tmp_path}/out", f"{tmp_path}/log"))
    assert found == sorted(map(str, dedupe_vehicle_events(vehicle_table(lines)).drop("copies").collect()))


def test_table_loads(spark, lines, tmp_path):
    zone = Zone(spark, f"{tmp_path}/tables")
    found = restarted(spark, lines, tmp_path, lambda s: jobs.stream_load_tables(s, zone, f"{tmp_path}/log"))
    expected = [t.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"),
                      F.countDistinct("day", "minute").alias("partitions")).first()
                for name, t in (("vehicle", vehicle_table(lines)), ("operating_period", operating_period_table(lines)))]
    assert found == sorted(map(str, expected))


def test_state_is_saved_as_changes(spark, lines, tmp_path):
    restarted(spark, lines, tmp_path, lambda s: jobs.stream_dedupe_events(s, f"{tmp_path}/out", f"{tmp_path}/log"))
    assert any((tmp_path / "log" / "state").rglob("*.changelog"))


def test_streams_parse_only_lines_that_can_hold_their_events(spark):
    # Made-up lines: a plain one, one with an escaped letter, an array, and one of another table.
    event = '{"on": "%s", "event": "update", "at": "2024-03-01T10:15:00Z", "organization_id": "a", "data": {"id": "v"}}'
    bodies = [event % "vehicle", event % "vehicl\\u0065", f"[{event % 'operating_period'}, {event % 'vehicle'}]", event % "operating_period"]
    lines = spark.createDataFrame([("f", i, b) for i, b in enumerate(bodies)], "object_key string, line_no long, body string")
    rows = jobs._model_rows(lines, SHIPPED_MODELS[0])
    assert rows.count() == 3
    assert "Contains(body" in rows._jdf.queryExecution().optimizedPlan().toString()
