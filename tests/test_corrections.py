"""Corrected files, undone runs, erased organizations and replaced dates, over a small made-up feed."""

import json
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetlake.models import SHIPPED_MODELS, VEHICLE_MODEL
from fleetlake.plans.tables import every_file_for
from fleetlake.plans.zone import Zone, load_pending


def event(vehicle, org="a", day=1, on="vehicle"):
    # A made-up event of a car-sharing fleet.
    return json.dumps({"on": on, "event": "update", "at": f"2024-03-0{day}T10:15:00Z", "organization_id": org, "data": {"id": vehicle}})


FILES = {
    "one.json": [event("v1"), event("v2", "b"), "", event("v1")],
    "two.json": [event("v3", " A "), event("v4", "b", 2), f"[{event('v5', 'A', 2)}, {event('v6', 'b', 2)},{event('p', 'b', 2, 'operating_period')}]"],
    "three.json": ['{"organization_id": "A", "on"', '{"on": "veh', event("v7", "b", 3), f"[{event('v8')}]"],
}


def lines_of(spark, files):
    rows = [(key, n, body) for key, bodies in files.items() for n, body in enumerate(bodies, 1)]
    return spark.createDataFrame(rows, "object_key string, line_no long, body string")


def load(zone, files, keys=None):
    lines = lines_of(zone.spark, files)
    load_pending(zone, lines, SHIPPED_MODELS, every_file_for(lines.filter(F.col("object_key").isin(*(keys or files))), SHIPPED_MODELS))
    return zone.snapshot().log[-1]


def vehicles(zone):
    return Counter(r.data_id for r in zone.table(VEHICLE_MODEL).collect())


ALL = Counter({"v1": 2, "v2": 1, "v3": 1, "v4": 1, "v5": 1, "v6": 1, "v7": 1, "v8": 1})


def test_loads_parse_for_each_table_only_its_lines(spark, monkeypatch):
    plans, write = {}, Zone.write

    def seen(zone, model, rows, *args):
        plans[model.name] = rows._jdf.queryExecution().optimizedPlan().toString()
        write(zone, model, rows, *args)

    monkeypatch.setattr(Zone, "write", seen)
    # Made-up events; one names its table with an escaped letter.
    escaped = event("v2").replace('"vehicle"', '"v\\u0065hicle"')
    zone = Zone.fresh(spark)
    load(zone, {"one.json": [event("v1"), escaped, f"[{event('v3')}, {event('p', on='operating_period')}]"]})
    assert vehicles(zone) == Counter(["v1", "v2", "v3"]) and zone.table(SHIPPED_MODELS[1]).count() == 1
    for name, plan in plans.items():
        assert re.search(rf"Contains\(body#\d+, {name}\)", plan) and "InMemoryRelation" not in plan
