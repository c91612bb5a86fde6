"""Golden rows for routing, casting and null policies, plus model validation."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlake.models import VEHICLE_MODEL, ColumnSpec, TableModel, model_problems, models_to_table
from fleetlake.operators.feed import envelopes, operating_period_table, vehicle_table
from fleetlake.operators.quality import load_quality_counts, quarantine_malformed_lines
from fleetlake.operators.transform import build_table
from fleetlake.functions import casts

# Made-up feed lines for the test: each exercises one routing, cast or policy rule.
EDGE_LINES = [
    '{"on":"vehicle","event":"register","at":"2024-03-05T08:00:00Z","organization_id":"org-a","data":{"id":"v1"}}',
    '{"on":"vehicle","event":"update","at":"2024-03-05T08:17:10.250Z","organization_id":"org-a",'
    '"data":{"id":"v1","location":{"lat":48.25,"lng":11.5,"at":"2024-03-05T08:17:09Z"}}}',
    '{"on":"vehicle","event":"update","at":"2024-03-05T08:17:10.250Z","organization_id":"org-a",'
    '"data":{"id":"v1","location":{"lat":48.25,"lng":11.5,"at":"2024-03-05T08:17:09Z"}}}',
    '{"on":"vehicle","event":"deregister","at":"2024-04-05T21:17:00Z","organization_id":"org-a","data":{"id":"v1"},"extra":1}',
    '{"on":"vehicle","event":"update","at":"2024-03-05T01:30:00+02:00","organization_id":"org-b",'
    '"data":{"id":"","location":{"lat":"north","lng":11.75,"at":"soon"}}}',
    '{"on":"vehicle","event":"","at":"2024-03-05T09:05:00Z","organization_id":"","data":null}',
    '{"on":"vehicle","event":"update","organization_id":"org-a","data":{"id":"v2"}}',
    '{"on":"vehicle","event":"update","at":"not-a-time","organization_id":"org-a","data":{"id":"v2"}}',
    '{"on":"vehicle","at":"2024-03-05T09:06:00Z","organization_id":"org-a","data":{"id":"v2"}}',
    '{"on":"vehicle","event":"update","at":"2024-03-05T09:07:00Z","organization_id":null,"data":{"id":"v2"}}',
    '{"on":"operating_period","event":"create","at":"2024-03-05T07:45:00Z","organization_id":"org-a",'
    '"data":{"id":"p1","start":"2024-03-05T08:00:00Z","finish":"2024-03-05T12:00:00Z"}}',
    '{"on":"operating_period","event":"create","at":"2024-03-05T07:46:00Z","organization_id":"org-b",'
    '"data":{"id":"p2","start":"2024-03-05T09:00:00Z","finish":""}}',
    '{"on":"Vehicle","event":"update","at":"2024-03-05T09:08:00Z","organization_id":"org-a","data":{"id":"v3"}}',
    '{"on":"depot","event":"create","at":"2024-03-05T09:09:00Z","organization_id":"org-a","data":{"id":"d1"}}',
    '{"event":"update","at":"2024-03-05T09:10:00Z","organization_id":"org-a","data":{"id":"v4"}}',
    '{"on":"vehicle" broken',
    '   ',
    '[{"on":"vehicle","event":"update","at":"2024-03-05T09:11:00Z","organization_id":"org-c","data":"plain"},'
    '{"on":"depot","event":"create","at":"2024-03-05T09:12:00Z","organization_id":"org-c","data":{"id":"d2"}}]',
    '{"on":"vehicle","event":"update","at":"2024-03-05T09:13:00Z","organization_id":"org-c","data":{"id"',
    '42',
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [("file-a.json", i + 1, body) for i, body in enumerate(EDGE_LINES)]
    return spark.createDataFrame(rows, "object_key string, line_no bigint, body string")


def ts(text):
    return dt.datetime.fromisoformat(text)


def test_vehicle_rows(lines):
    rows = vehicle_table(lines).orderBy("at", "event").collect()
    got = [(r.at, r.event, r.data_id, r.location_at, r.location_lat, r.location_lng, r.organization_id, r.day, r.minute)
           for r in rows]
    assert got == sorted([
        (ts("2024-03-05 08:00:00"), "register", "v1", None, None, None, "org-a", 5, 0),
        (ts("2024-03-05 08:17:10.250"), "update", "v1", ts("2024-03-05 08:17:09"), 48.25, 11.5, "org-a", 5, 17),
        (ts("2024-03-05 08:17:10.250"), "update", "v1", ts("2024-03-05 08:17:09"), 48.25, 11.5, "org-a", 5, 17),
        (ts("2024-04-05 21:17:00"), "deregister", "v1", None, None, None, "org-a", 5, 17),
        (ts("2024-03-04 23:30:00"), "update", " ", None, None, 11.75, "org-b", 4, 30),
        (ts("2024-03-05 09:05:00"), "", None, None, None, None, "", 5, 5),
        (ts("2024-03-05 09:11:00"), "update", None, None, None, None, "org-c", 5, 11),
    ], key=lambda r: (r[0], r[1]))


def test_period_rows(lines):
    rows = operating_period_table(lines).orderBy("at").collect()
    assert [(r.data_id, r.operation_start, r.operating_finish, r.day, r.minute) for r in rows] == [
        ("p1", ts("2024-03-05 08:00:00"), ts("2024-03-05 12:00:00"), 5, 45),
        ("p2", ts("2024-03-05 09:00:00"), None, 5, 46),
    ]


def test_line_accounting_laws(lines):
    (r,) = load_quality_counts(lines).collect()
    assert (r.lines, r.blank, r.malformed, r.envelopes) == (20, 1, 3, 17)
    assert (r.vehicle_rows, r.operating_period_rows, r.dropped, r.unrouted) == (7, 2, 4, 4)
    assert r.envelopes == r.vehicle_rows + r.operating_period_rows + r.dropped + r.unrouted


def test_malformed_lines_are_quarantined_unchanged(lines):
    bad = sorted(r.line_no for r in quarantine_malformed_lines(lines).collect())
    assert bad == [16, 19, 20]


def test_third_entity_by_configuration(lines):
    depot = TableModel("depot", (
        ColumnSpec(1, "at", "at", "TimeStampType", "drop"),
        ColumnSpec(2, "data.id", "data_id", "StringType", "replace", " "),
        ColumnSpec(3, "on", "on", "StringType", "drop"),
    ), "at")
    rows = build_table(envelopes(lines, [depot]), depot).orderBy("at").collect()
    assert [r.data_id for r in rows] == ["d1", "d2"]


def test_passthrough_keeps_every_routed_envelope(lines):
    model = TableModel("vehicle", (), "at")
    rows = build_table(envelopes(lines, [VEHICLE_MODEL]), model).collect()
    assert len(rows) == 11
    assert sum(r.day is None for r in rows) == 2


@pytest.mark.parametrize("text, kind, expected", [
    ("12", "IntegerType", 12), (" 12 ", "IntegerType", 12), ("", "IntegerType", None),
    ("1.9", "IntegerType", None), ("3000000000", "IntegerType", None),
    ("yes", "BooleanType", True), ("0", "BooleanType", False), ("on", "BooleanType", None),
    ("2019-06-01T18:17:10Z", "DateType", dt.date(2019, 6, 1)), ("2019-06", "DateType", dt.date(2019, 6, 1)),
    ("2019-02-30", "DateType", None), ("1e3", "DoubleType", 1000.0), ("52,5", "DoubleType", None),
    ("2019-06-01T01:30:00+02:00", "TimeStampType", ts("2019-05-31 23:30:00")),
    ("junk", "TimeStampType", None), ("1559347200", "TimeStampType", None),
])
def test_casts(spark, text, kind, expected):
    (r,) = spark.createDataFrame([(text,)], "s string").select(casts.cast_to(kind, F.col("s")).alias("v")).collect()
    assert r.v == expected


def test_model_validation(spark):
    bad = TableModel("broken", (
        ColumnSpec(1, "at", "at", "TimeStampType", "drop"),
        ColumnSpec(3, "x", "day", "LongType", "keep"),
        ColumnSpec(4, "y", "at", "StringType", "replace"),
    ), "missing")
    rows = {r.table_name: (r.valid, r.problems) for r in
            model_problems(models_to_table(spark, [VEHICLE_MODEL, bad])).collect()}
    assert rows["vehicle"] == (True, [])
    assert rows["broken"] == (False, sorted(["bad_partition_source", "bad_positions", "duplicate_column",
                                              "missing_replacement", "reserved_column", "unknown_policy",
                                              "unknown_type"]))
    assert bad.problems() == rows["broken"][1]
