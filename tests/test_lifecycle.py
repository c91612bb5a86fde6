"""Sinks, loads and schema discovery: round trips, reruns and brute-force comparisons."""

import hashlib
import json
import os
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fleetlake.models import SHIPPED_MODELS, VEHICLE_MODEL, read_schema
from fleetlake.operators.feed import model_table, vehicle_table
from fleetlake.plans import checks, tables
from fleetlake.plans.zone import Zone
from fleetlake.sources.envelopes import explode_envelopes, quote_numbers
from fleetlake.sources.tables import feed_lines, raw_zone_lines, read_table


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.mark.parametrize("fmt", ["parquet", "orc", "json", "csv"])
def test_export_round_trip(spark, folder, fmt):
    want = multiset(vehicle_table(feed_lines(spark, folder)))
    got = tables.export_table_formats(spark, folder, fmt)
    assert got.schema == VEHICLE_MODEL.output_schema()
    assert multiset(got) == want
    assert multiset(spark.sql("SELECT * FROM fleet.vehicle_table")) == want


def test_append_twice_doubles_rows(spark, folder):
    zone = Zone.fresh(spark)
    lines = feed_lines(spark, folder)
    tables.build_tables(zone, lines, [VEHICLE_MODEL])
    once = zone.table(VEHICLE_MODEL).count()
    tables.build_tables(zone, lines, [VEHICLE_MODEL])
    assert zone.table(VEHICLE_MODEL).count() == 2 * once > 0


def test_type_change_is_refused():
    changed = VEHICLE_MODEL.with_column(VEHICLE_MODEL.column("location_lat").__class__(
        9, "data.location.lat", "location_lat", "StringType"))
    with pytest.raises(ValueError):
        tables.check_compatible(VEHICLE_MODEL, changed)


def test_compaction_keeps_every_row(spark, folder):
    out = tables.compact_partitions(spark, folder).collect()
    v = vehicle_table(feed_lines(spark, folder))
    want = {(r.day, r.minute): r["count"] for r in v.groupBy("day", "minute").count().collect()}
    got = {(r.day, r.minute): r.rows for r in out if r.table_name == "vehicle_table"}
    assert got == want
    assert all(r.files >= 1 for r in out)


def test_raw_zone_files_give_the_same_lines(spark, folder):
    root = tempfile.mkdtemp(prefix="rawzone-", dir="/tmp")
    lines = read_table(spark, folder, "feed_lines").toPandas().sort_values(["object_key", "line_no"])
    for key, g in lines.groupby("object_key"):
        path = os.path.join(root, key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("\n".join(g["body"]) + "\n")
    got = multiset(raw_zone_lines(spark, root))
    want = Counter(zip(lines["object_key"], lines["line_no"], lines["body"]))
    assert got == want


def _kind(v):
    if v is None:
        return None
    if isinstance(v, dict):
        return "object"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "number"
    return "string"


def _envelopes(bodies):
    for body in bodies:
        if not body.strip():
            continue
        try:
            value = json.loads(body)
        except ValueError:
            continue
        if isinstance(value, dict):
            yield value
        elif isinstance(value, list) and all(isinstance(e, dict) for e in value):
            yield from value


def _walk(obj, prefix, sink):
    for k, v in obj.items():
        path = f"{prefix}.{k}" if prefix else k
        sink(path, v)
        if isinstance(v, dict):
            _walk(v, path, sink)


def test_inferred_schema_matches_a_python_walk(spark, folder):
    bodies = [r.body for r in feed_lines(spark, folder).collect()]
    kinds = defaultdict(set)
    for env in _envelopes(bodies):
        _walk(env, "", lambda p, v: kinds[p].add(_kind(v)))

    def dtype(ks):
        ks = ks - {None}
        if ks and ks <= {"object"}:
            return "struct"
        if ks and ks <= {"boolean"}:
            return "boolean"
        if ks and ks <= {"integer"}:
            return "bigint"
        if ks and ks <= {"integer", "number"}:
            return "double"
        return "string"
    typed = {p: dtype(k) for p, k in kinds.items()}
    want = {p: t for p, t in typed.items()
            if all(typed.get(".".join(p.split(".")[:i])) == "struct" for i in range(1, len(p.split("."))))}
    got = {r.path: r.data_type for r in checks.infer_feed_schema(spark, folder).collect()}
    assert got == want


def test_schema_drift_matches_a_python_walk(spark, folder):
    bodies = [r.body for r in feed_lines(spark, folder).collect()]
    model_paths = {r.source_path for r in read_table(spark, folder, "table_models").collect()}
    counts = Counter()

    def leaf(path, value):
        if value is not None and not isinstance(value, dict):
            counts[path] += 1
    for env in _envelopes(bodies):
        _walk(env, "", leaf)
    want = {p: n for p, n in counts.items()
            if p not in model_paths and not any(m.startswith(p + ".") for m in model_paths)}
    got = {r.path: r.envelopes for r in checks.schema_drift_report(spark, folder).collect()}
    assert got == want and len(got) > 0


def literal(value):
    """A JSON leaf as text; numbers were read as text already."""
    return {True: "true", False: "false"}.get(value, value) if isinstance(value, bool) else value


def _keep(value, shape):
    """``value`` with the fields of ``shape`` only, null where it should be an object and is not."""
    if not isinstance(shape, dict):
        return json.dumps(value, ensure_ascii=False, separators=(",", ":")) if isinstance(value, (dict, list)) else literal(value)
    return tuple(_keep(value.get(k), s) for k, s in shape.items()) if isinstance(value, dict) else None


def test_passthrough_keeps_every_field_and_digit(spark, folder):
    place = dict.fromkeys(["lat", "lng", "at"])
    shape = dict.fromkeys(["on", "event", "at", "organization_id"]) | {
        "data": {"id": None, "location": place} | dict.fromkeys(["battery", "charging", "licensed_on", "start", "finish"]),
        "meta": {"fw": None, "gw": None}, "extra": None, "note": None}
    rows = tables.passthrough_model(spark, folder)
    assert rows.columns == [*shape, "day", "minute"]
    want = Counter()
    for r in feed_lines(spark, folder).collect():
        try:
            value = json.loads(r.body, parse_float=str, parse_int=str)
        except ValueError:
            continue
        events = value if isinstance(value, list) else [value]
        if all(isinstance(e, dict) for e in events):
            want.update(_keep(e, shape) for e in events if e.get("on") == "vehicle")
    plain = lambda v: tuple(map(plain, v)) if isinstance(v, tuple) else v
    assert Counter(plain(tuple(r)) for r in rows.drop("day", "minute").collect()) == want


def test_numbers_keep_their_digits(spark):
    # Made-up lines: digits in strings, escapes, long texts, and numbers that are not JSON.
    note = r'\u00e9 \" 1.50 ' * 20_000
    bodies = ['{"a": 48.10, "b": -1E+5, "c": "x 12", "d": [1.0, 2]}', '{"a": 01}', '{"a": 1.}', '{"a": "1', '{"a": 7.50, "n": "%s"}' % note,
              "{" + ", ".join(f'"k{i}": {i}.0' for i in range(20_000)) + "}"]
    rows = spark.createDataFrame([("f", i, b) for i, b in enumerate(bodies)], "object_key string, line_no int, body string")
    found = {r.line_no: r[1:] for r in explode_envelopes(quote_numbers(rows), read_schema(["a", "b", "c", "d", "k7"]), ("line_no",))
             .drop("element").collect()}
    assert found == {0: ("48.10", "-1E+5", "x 12", '["1.0","2"]', None), 4: ("7.50", None, None, None, None),
                     5: (None, None, None, None, "7.0")}


def test_folder_of_json_files_gives_both_tables(spark, folder, tmp_path):
    for key, lines in read_table(spark, folder, "feed_lines").toPandas().groupby("object_key"):
        path = tmp_path / "raw" / key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(lines["body"]), encoding="utf-8")
    found = tables.transform_json_folder(spark, f"{tmp_path}/raw", SHIPPED_MODELS, f"{tmp_path}/out", database="folder")
    for model in SHIPPED_MODELS:
        columns = [*model.column_names, "day", "minute"]
        expected = multiset(model_table(feed_lines(spark, folder), model).select(columns))
        assert multiset(found.filter(F.col("table_name") == model.name).select(columns)) == expected
        assert multiset(spark.table(f"folder.{model.table_name}").select(columns)) == expected
