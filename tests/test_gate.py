"""Damaged files are held back as a whole, and released or corrected ones load once."""

from collections import Counter

import pytest

from fleetlake.models import SHIPPED_MODELS
from fleetlake.plans import gate
from fleetlake.plans.tables import every_file_for
from fleetlake.plans.zone import Zone, load_pending
from tests.test_corrections import event, lines_of, vehicles

# Made-up files: exactly 2 of 100 units unusable, 3 of 100, nothing at all, and a good one.
FILES = {
    "edge.json": [event("e")] * 98 + ['{"on": "vehicle"}', '{"on": "veh'],
    "bad.json": [event("b")] * 97 + ['{"on": "vehicle"}'] * 2 + ["junk"],
    "blank.json": ["", " "],
    "good.json": [event("g"), event("p", on="operating_period"), '{"on": "depot"}'],
}


def test_files_are_held_released_and_corrected(spark):
    zone, lines = Zone.fresh(spark), lines_of(spark, FILES)
    run = lambda files=lines: {r.object_key: r[1:] for r in gate.load_with_gate(zone, files, SHIPPED_MODELS).collect()}
    assert run() == {"edge.json": (100, 2, False, 98, 0), "bad.json": (100, 3, True, 0, 0),
                     "blank.json": (0, 0, False, 0, 0), "good.json": (3, 0, False, 1, 1)}
    passed = Counter({"e": 98, "g": 1})
    assert vehicles(zone) == passed
    held = zone.held().collect()
    assert [(r.object_key, r.units, r.lost) for r in held] == [("bad.json", 100, 3)] and "3 of 100" in held[0].reason

    assert run() == {"bad.json": (100, 3, True, 0, 0)}  # only what is in no table is judged again
    load_pending(zone, lines, SHIPPED_MODELS, every_file_for(lines.filter("object_key = 'bad.json'"), SHIPPED_MODELS))
    assert vehicles(zone) == passed  # other loads respect the hold

    release = lambda: Counter({r.table_name: r.rows_added for r in
                               gate.release_files(zone, lines, SHIPPED_MODELS, ["bad.json", "good.json"]).collect()})
    assert release() == Counter({"vehicle": 97, "operating_period": 0})
    assert not release() and not run()
    assert vehicles(zone) == passed + Counter({"b": 97}) and zone.held().isEmpty()


def test_corrected_delivery_of_a_held_file_loads(spark):
    zone = Zone.fresh(spark)
    gate.load_with_gate(zone, lines_of(spark, {"a.json": ["junk"], "b.json": ["junk"]}), SHIPPED_MODELS)
    gate.load_with_gate(zone, lines_of(spark, {"a.json": [event("a")]}), SHIPPED_MODELS)
    assert vehicles(zone) == Counter({"a": 1})
    assert [r.object_key for r in zone.held().collect()] == ["b.json"]


@pytest.mark.parametrize("share, held", [("0", True), ("0.03", False), ("1", False)])
def test_share_is_a_setting(spark, share, held):
    lines = lines_of(spark, {"bad.json": FILES["bad.json"]})
    assert gate.judge_files(lines, SHIPPED_MODELS, share).first().held is held
