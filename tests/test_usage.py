"""Trips equal a plain walk along made-up tracks; forecasts are held against the day that followed."""

import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from fleetlake.operators import stops, usage
from fleetlake.operators.feed import vehicle_table
from fleetlake.plans import reports
from fleetlake.session import checkpointer
from fleetlake.sources.tables import feed_lines


def km(a, b):
    p, q = math.radians(a[1]), math.radians(b[1])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(h))


def plain_trips(track):
    runs = []
    for i, p in enumerate(track):
        if runs and km(track[runs[-1][0]], p) <= 0.1:
            runs[-1][1] = i
        else:
            runs.append([i, i])
    halts = [(a, b) for a, b in runs if track[b][0] - track[a][0] >= timedelta(minutes=10)]
    return [(track[b][0], track[c][0], *track[a][1:], *track[c][1:], sum(km(track[i], track[i + 1]) for i in range(b, c)))
            for (a, b), (c, _) in zip(halts, halts[1:])]


def test_trips_equal_a_plain_walk(spark):
    rng, tracks = random.Random(8), {}
    for v in range(4):
        at, lat, lng, track = datetime(2024, 3, 1, 20), 48.0, 11.0 + v, []
        for _ in range(300):
            moving = rng.random() < 0.4
            at += timedelta(minutes=rng.choice([0, 1, 7, 45, 600 if v == 0 else 30]))
            lat, lng = (lat + rng.uniform(-0.01, 0.01), lng + rng.uniform(-0.01, 0.01)) if moving else (lat, lng + rng.uniform(-1e-5, 1e-5))
            track.append((at, lat, lng))
        tracks[f"v{v}"] = sorted(set(track))
    rows = [(v, *p) for v, track in tracks.items() for p in track]
    points = spark.createDataFrame(rows, "data_id string, location_at timestamp, location_lat double, location_lng double").cache()
    found = sorted(tuple(r) for r in usage.vehicle_trips(points, stops.dwell_stops(points)).collect())
    want = sorted((v, *t) for v, track in tracks.items() for t in plain_trips(track))
    assert len(want) > 20 and [r[:3] for r in found] == [r[:3] for r in want]
    assert [x for r in found for x in r[3:]] == pytest.approx([x for r in want for x in r[3:]])


def test_forecast_is_as_good_as_the_plain_mean(spark, data_dir):
    folder, start = f"{data_dir}/sf0.01", F.lit("2019-06-07").cast("timestamp")
    vehicles = vehicle_table(feed_lines(spark, folder)).cache()
    forecast = reports.forecast_hourly_activity(spark, folder)
    after = usage.hourly_activity(vehicles, start + F.expr("INTERVAL 1 DAY")).filter(F.col("hour") >= start)
    plain = usage.daily_pattern(usage.hourly_activity(vehicles, start), F.to_date(start), 6, 1.0).withColumnRenamed("forecast", "mean")
    both = (forecast.join(after, ["organization_id", "hour"], "left").withColumn("h", F.hour("hour"))
            .join(plain, ["organization_id", "h"], "left").na.fill(0))
    n, orgs, error, mean_error = both.agg(F.count("*"), F.countDistinct("organization_id"), F.avg(F.abs(F.col("forecast") - F.col("active"))),
                                          F.avg(F.abs(F.col("mean") - F.col("active")))).first()
    assert n == 24 * orgs > 0 and error <= 1.05 * mean_error
    earlier = usage.forecast_hourly_activity(vehicles.filter(F.col("at") < start), "2019-06-07")
    assert sorted(earlier.collect()) == sorted(forecast.collect())


def test_silences_read_the_reports_once(spark, tmp_path):
    spark.sql("""SELECT 'a' organization_id, 'v' data_id, 'update' event, timestamp'2019-06-01 00:00:00' + make_dt_interval(0, 6 * id) location_at
                 FROM range(3)""").write.parquet(f"{tmp_path}/vehicles")
    current = spark.sql("""SELECT 'a' organization_id, 'p' data_id, timestamp'2019-06-01 00:00:00' operation_start,
                           timestamp'2019-06-02 00:00:00' operating_finish""")
    found = usage.period_update_gaps(spark.read.parquet(f"{tmp_path}/vehicles"), current, checkpoint=checkpointer(spark))
    assert not any("/vehicles/" in f for f in found.inputFiles()) and [(r.vehicles, r.longest_hours) for r in found.collect()] == [(1, 6.0)]
