"""Periods and organization histories against brute force on small made-up rows."""

import random
from datetime import datetime, timedelta
from itertools import groupby

from fleetlake.operators import activity, periods

START = datetime(2019, 5, 30)
PERIODS = "organization_id string, data_id string, operation_start timestamp, operating_finish timestamp, at timestamp, event string"
UPDATES = "organization_id string, data_id string, event string, location_at timestamp"


def made_up(seed=3):
    """Periods from minutes to decades, some aligned to whole hours, and updates, some at their edges."""
    rng = random.Random(seed)
    moment = lambda: START + timedelta(minutes=rng.choice([60, 1440, 7]) * rng.randrange(60))
    rows = []
    for i in range(60):
        start = moment()
        finish = rng.choice([moment(), start + timedelta(minutes=rng.randrange(200)), datetime(2099, 1, 1)])
        rows.append((rng.choice("ab"), None if i == 0 else f"p{i}", start, finish, START, "create"))
    ends = [t for r in rows for t in r[2:4]]
    updates = [(rng.choice("abc"), rng.choice(["v1", "v2", " "]), "update", rng.choice([rng.choice(ends), moment()]))
               for _ in range(400)]
    return rows, updates


def test_updates_and_overlaps_match_brute_force(spark):
    rows, updates = made_up()
    valid = {r[:4] for r in rows if r[3] > r[2]}
    table, ups = spark.createDataFrame(rows, PERIODS), spark.createDataFrame(updates, UPDATES)

    inside = lambda r: [u for u in updates if u[0] == r[0] and r[2] <= u[3] < r[3]]
    expected = {r: (len(inside(r)), len({u[1] for u in inside(r)} - {" "})) for r in valid}
    found = periods.updates_per_operating_period(ups, table).collect()
    assert len(found) == len(valid) and {tuple(r)[:4]: tuple(r)[4:] for r in found} == expected

    named = [r for r in valid if r[1]]
    pairs = sorted((a[0], a[1], b[1], max(a[2], b[2]), min(a[3], b[3])) for a in named for b in named
                   if a[0] == b[0] and a[1] < b[1] and a[2] < b[3] and b[2] < a[3])
    current = periods.current_operating_periods(table)
    assert sorted(map(tuple, periods.overlapping_operating_periods(current).collect())) == pairs

    stretches = [tuple(r) for r in periods.covered_stretches(current).collect()]
    for org in {r[0] for r in named}:
        own = sorted(r[1:] for r in stretches if r[0] == org)
        assert all(a[1] <= b[0] for a, b in zip(own, own[1:]))
        times = sorted({t for r in named if r[0] == org for t in r[2:4]})
        for t in times:  # whether it is covered changes only at these times
            assert any(a <= t < b for a, b in own) == any(r[0] == org and r[2] <= t < r[3] for r in named)

    days = {}
    for u in updates:
        held = any(r[0] == u[0] and r[2] <= u[3] < r[3] for r in named)
        days.setdefault((u[0], u[3].date()), [0, 0])[not held] += 1
    found = periods.updates_outside_periods(ups, current).collect()
    assert {(r.organization_id, r.event_date): [r.inside, r.outside] for r in found} == days


def most_rows(df):
    """The most rows that any step of an executed plan made."""
    def walk(node):
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return walk(node.executedPlan())
        if kind.endswith("QueryStageExec"):
            return walk(node.plan())
        made = node.metrics().get("numOutputRows")
        below = [walk(node.children().apply(i)) for i in range(node.children().size())]
        return max([made.get().value() if made.isDefined() else 0, *below])
    return walk(df._jdf.queryExecution().executedPlan())


def test_busy_organizations_are_counted_without_matching_each_vehicle_with_each_period(spark):
    minutes = lambda n: f"timestamp'2019-06-01 00:00:00' + make_dt_interval(0, 0, {n})"
    ups = spark.range(1000).selectExpr("'a' organization_id", "'v' || id data_id", "'update' event", f"{minutes('500 + id % 100')} location_at")
    table = spark.range(1000).selectExpr("'a' organization_id", "'p' || id data_id", f"{minutes('id % 400')} operation_start",
                                         f"{minutes('700 + id')} operating_finish")
    found = periods.updates_per_operating_period(ups, table)
    assert [r[4:] for r in found.collect()] == [(1000, 1000)] * 1000
    assert most_rows(found) < 50_000


def test_current_periods_do_not_depend_on_batches(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["a", "b"]), f"p{rng.randrange(6)}", START, rng.choice([None, START]),
             START + timedelta(days=rng.randrange(3)), rng.choice(["create", "update"])) for _ in range(80)]
    whole = sorted(map(str, periods.merge_current_periods(None, spark.createDataFrame(rows, PERIODS)).collect()))
    rng.shuffle(rows)
    state = None
    for batch in (rows[:10], rows[10:50], rows[50:]):
        state = periods.merge_current_periods(state, spark.createDataFrame(batch, PERIODS))
    assert sorted(map(str, state.collect())) == whole


def test_organization_history_matches_a_sequential_walk(spark):
    rng = random.Random(7)
    rows = [(f"v{rng.randrange(3)}", START + timedelta(hours=8 * rng.randrange(40)), rng.choice("aaab")) for _ in range(200)]
    expected = []
    for vehicle, own in groupby(sorted(rows), key=lambda r: r[0]):
        runs = [list(run) for _, run in groupby(own, key=lambda r: r[2])]
        ends = [run[0][1] for run in runs[1:]] + [None]
        expected += [(vehicle, run[0][2], run[0][1], end, len(run)) for run, end in zip(runs, ends)]
    found = activity.vehicle_org_history(spark.createDataFrame(rows, "data_id string, at timestamp, organization_id string"))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))
