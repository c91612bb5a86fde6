"""Answers for text that Spark's own casts and JSON parser read too generously; all lines are made up."""

from datetime import date

from pyspark.sql import functions as F

from fleetlake.functions.casts import cast_date, cast_double, parse_timestamp
from fleetlake.operators.graph import connected_components
from fleetlake.operators.quality import infer_feed_schema, schema_drift_report
from fleetlake.sources.envelopes import classify_lines


def answers(spark, cast, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", cast(F.col("t")).alias("v")).collect()
    return [r.v for r in sorted(rows)]


def test_casts(spark):
    assert answers(spark, cast_date, ["2018-03-01", "2018-03-01T10:00:00Z", "2018-03", "2018", "2018-3-1", "2018-03-01 junk",
                                      "2018-02-30", "x", None]) == [date(2018, 3, 1)] * 3 + [date(2018, 1, 1)] + [None] * 5
    assert answers(spark, cast_double, ["48.1", " -2e3 ", ".5", "48.1d", "1f", "north", ""]) == [48.1, -2000.0, 0.5] + [None] * 4
    found = answers(spark, parse_timestamp, ["2019-06-01T10:15:30.123Z", "2019-06-01 12:15:30+02:00", "10:15:30", "T10:15", "soon"])
    assert [f and f.isoformat()[-9:-7] is not None for f in found] == [True, True, None, None, None]


def test_lines_must_be_one_whole_value(spark):
    good = ['{"on":"a"}', ' [{"on":"a"},{"on":null}] ', "{}", "[]", '{"on":"a","x":{"y":[1]}}']
    bad = ['{"on":"a"} x', '{"on":"a"}{"on":"b"}', '{"on":"a"},{"on":"b"}', '{"on":"a"}]', '[{"on":"a"}]]', "[null]",
           '[{"on":"a"},null]', '{"on":"a"', '{"on":"a","x":{"y":1}', "7", '"text"', "null", "[1]"]
    lines = spark.createDataFrame([("f", i, t) for i, t in enumerate(good + bad)], "object_key string, line_no long, body string")
    found = classify_lines(lines, spark.createDataFrame([], "on string").schema).orderBy("line_no").collect()
    assert [r.malformed for r in found] == [False] * len(good) + [True] * len(bad)


def test_fields_at_any_depth(spark):
    body = '{"on":"a","n":' + '{"n":' * 40 + "1" + "}" * 41
    found = infer_feed_schema(spark.createDataFrame([("f", 1, body)], "object_key string, line_no long, body string")).collect()
    assert max(r.path.count(".") for r in found) == 40


def test_repeated_keys_and_mixed_fields(spark):
    bodies = ['{"on":"a","m":1,"m":2,"OBJECT<":{"x y":1},"q":{"z":1},"e":[1],"u":null}', '[{"m":2.5,"q":"t","On":true},{}]']
    lines = spark.createDataFrame([("f", i, b) for i, b in enumerate(bodies)], "object_key string, line_no long, body string")
    assert dict(map(tuple, infer_feed_schema(lines).collect())) == {
        "on": "string", "On": "boolean", "m": "double", "OBJECT<": "struct", "OBJECT<.x y": "bigint", "q": "string",
        "e": "string", "u": "string"}
    read = spark.createDataFrame([("on",), ("q.z.deep",)], "source_path string")
    assert dict(map(tuple, schema_drift_report(lines, read).collect())) == {"m": 2, "OBJECT<.x y": 1, "e": 1, "On": 1}
    assert infer_feed_schema(lines.limit(0)).count() == schema_drift_report(lines.limit(0), read).count() == 0


def test_long_chains_are_one_component(spark):
    edges = spark.range(300).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    found = connected_components(edges, checkpoint=lambda df: df.checkpoint()).collect()
    assert len(found) == 301 and {r.label for r in found} == {0}
