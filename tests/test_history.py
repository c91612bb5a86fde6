"""Stored tables equal one full build, whatever loads brought their rows and in whatever order."""

import json
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetlake.models import OPERATING_PERIOD_MODEL, SHIPPED_MODELS, VEHICLE_MODEL
from fleetlake.operators import activity, periods
from fleetlake.plans import history
from fleetlake.plans.tables import every_file_for
from fleetlake.plans.zone import Zone, load_pending
from tests.test_corrections import lines_of


def made_up_files(seed):
    """Events of few vehicles and periods that often change hands, ties and repeats included, in random files."""
    rng = random.Random(seed)
    files = {f"{i}.json": [] for i in range(3)}
    for i in range(150):
        on = rng.choice(["vehicle", "vehicle", "operating_period"])
        data = {"id": rng.choice(["a", "b", "c", "d", " "]), "finish": f"2024-03-09T0{rng.randrange(9)}:00:00Z"}
        day, hour = divmod(i if rng.random() < 0.8 else rng.randrange(150), 24)
        event = {"on": on, "event": "update", "at": f"2024-03-0{day + 1}T{hour:02}:00:00Z", "data": data,
                 "organization_id": "x" if rng.random() < 0.6 else rng.choice("yz")}
        files[f"{i // 50 if rng.random() < 0.7 else rng.randrange(3)}.json"] += [json.dumps(event)] * rng.choice([1, 1, 2])
    return files


def rows(df):
    return Counter(map(tuple, df.collect()))


def check(zone):
    stored = history.update_org_history(zone)
    assert rows(stored.drop("last_seen")) == rows(activity.vehicle_org_history(zone.table(VEHICLE_MODEL)))
    current = history.update_current_periods(zone)
    assert rows(current) == rows(periods.merge_current_periods(None, zone.table(OPERATING_PERIOD_MODEL)))
    assert rows(zone.spark.table(f"{zone.database}.vehicle_org_history")) == rows(stored)


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 0, 1]])
def test_loads_in_any_order(spark, order):
    zone, lines = Zone.fresh(spark), lines_of(spark, made_up_files(order[0]))
    for i in order:
        load_pending(zone, lines, SHIPPED_MODELS, every_file_for(lines.filter(F.col("object_key") == f"{i}.json"), SHIPPED_MODELS))
        check(zone)
    kept = zone.snapshot()
    history.update_org_history(zone)
    assert zone.snapshot() == kept  # nothing new, nothing written


def test_late_rows_split_join_and_extend_runs(spark):
    table = lambda text: spark.createDataFrame([("v", int(w[1:]), w[0]) for w in text.split()], "data_id string, at int, organization_id string").withColumn(
        "at", F.timestamp_seconds("at"))
    for first, late in [("a1 a5", "b3"), ("a1 b3 a5", "a2"), ("a1 b3", "a7"), ("a1 b5 a9", "b2 b12 a5"), ("b5", "a5 c5"), ("a1 a3 b3 b9", "a3 b3"), ("a1 a5 c5", "b3")]:
        every = table(f"{first} {late}")
        merged = activity.merge_organization_runs(activity.organization_runs(table(first)), table(late), every)
        assert rows(merged) == rows(activity.organization_runs(every).select(merged.columns)), (first, late)


def test_runs_shuffle_the_rows_once(spark):
    rows = spark.createDataFrame([], "data_id string, at timestamp, organization_id string")
    plan = activity.organization_runs(rows)._jdf.queryExecution().executedPlan().toString()
    dealt_by = re.findall(r"hashpartitioning\(([^)]*), \d+\)", plan)
    assert len(dealt_by) == 2 and not any(" at#" in keys for keys in dealt_by)
