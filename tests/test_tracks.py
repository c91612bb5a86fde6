"""Track, proximity and quantile operators against brute-force versions."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from fleetlake.operators import quantiles, stops
from fleetlake.operators.feed import vehicle_table
from fleetlake.plans import reports
from fleetlake.session import checkpointer
from fleetlake.sources.tables import feed_lines


def _cut(spark):
    from fleetlake.session import shared_folder
    shared_folder(spark)
    return lambda df: df.checkpoint(eager=True)


def test_dwell_run_across_days(spark):
    # Made-up track: parked across midnight for three days, then driving away.
    base = pd.Timestamp("2024-01-01 22:00:00")
    rows = [("car", (base + pd.Timedelta(hours=6 * k)).to_pydatetime(), 48.0 + 1e-5 * k, 11.0) for k in range(12)]
    rows += [("car", (base + pd.Timedelta(hours=80)).to_pydatetime(), 48.5, 11.5)]
    pts = spark.createDataFrame(rows, "data_id string, location_at timestamp, location_lat double, location_lng double")
    got = [(r.points, r.stop_start) for r in stops.dwell_stops(pts, checkpoint=_cut(spark)).collect()]
    assert got == [(12, base.to_pydatetime())]


def test_long_stop_needs_no_round_per_week(spark):
    # Made-up track: seven months in one spot with a jitter of some metres, a short move, and another long stop.
    base = pd.Timestamp("2024-01-01 08:00:00")
    rows = [("car", (base + pd.Timedelta(days=k)).to_pydatetime(), (48.0 if k < 210 else 48.2) + 1e-5 * (k % 7), 11.0) for k in range(300)]
    pts = spark.createDataFrame(rows, "data_id string, location_at timestamp, location_lat double, location_lng double")
    cuts = []
    found = stops.dwell_stops(pts, checkpoint=lambda df: cuts.append(1) or df.checkpoint()).collect()
    assert sorted((r.points, r.stop_start) for r in found) == [(90, rows[210][1]), (210, rows[0][1])]
    assert len(cuts) <= 7  # three tables at first, then two a round


def test_exact_quantiles_with_a_hot_group(spark):
    rng = random.Random(7)
    rows = [("hot", rng.uniform(-50, 5000)) for _ in range(3000)]
    rows += [(f"g{k % 17}", float(rng.randint(0, 40))) for k in range(1500)]
    rows += [("tiny", 5.5)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.n, r.p50, r.p90, r.p99) for r in quantiles.exact_quantiles(df, ["g"], "v").collect()}
    pdf = pd.DataFrame(rows, columns=["g", "v"])
    for g, part in pdf.groupby("g"):
        vals = np.sort(part["v"].to_numpy())
        n = len(vals)
        want = tuple(vals[math.ceil(q * n / 100) - 1] for q in (50, 90, 99))
        assert got[g] == (n, *want)


def test_approximations_within_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    lags = reports.location_lags(spark, folder).toPandas()
    for r in reports.approx_location_lag_quantiles(spark, folder).collect():
        vals = np.sort(lags.loc[lags.organization_id == r.organization_id, "lag"].to_numpy())
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = np.flatnonzero(vals == v) + 1
            assert ranks.size and min(abs(ranks - q * n)) <= 0.01 * n + 1
    v = vehicle_table(feed_lines(spark, folder)).filter(~F.col("data_id").rlike(r"^\s*$"))
    true = {(r.organization_id, r.event_date): r.n for r in
            v.groupBy("organization_id", F.to_date("at").alias("event_date"))
            .agg(F.countDistinct("data_id").alias("n")).collect()}
    est = {(r.organization_id, r.event_date): r.vehicles_est
           for r in reports.approx_distinct_vehicles_daily(spark, folder).collect()}
    assert est.keys() == true.keys()
    for k, n in true.items():
        assert est[k] == n if n < 20 else abs(est[k] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_cells_bounds(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    heat = reports.geo_grid_heatmap(spark, folder).groupBy("cell_y", "cell_x").agg(F.sum("reports").alias("n")).toPandas()
    total = heat["n"].sum()
    got = {(r.cell_y, r.cell_x): r.reports_est for r in reports.approx_heavy_grid_cells(spark, folder).collect()}
    for r in heat.itertuples():
        if r.n > 0.01 * total:
            assert (r.cell_y, r.cell_x) in got
        if r.n <= 0.005 * total:
            assert (r.cell_y, r.cell_x) not in got
        if (r.cell_y, r.cell_x) in got:
            assert abs(got[(r.cell_y, r.cell_x)] - r.n) <= 0.001 * total


def test_small_kept_tables_are_broadcast(spark):
    few = checkpointer(spark)(spark.range(10 ** 7).filter("id < 5"))
    joined = spark.range(10 ** 7).join(few, "id")
    assert "BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString() and joined.count() == 5
