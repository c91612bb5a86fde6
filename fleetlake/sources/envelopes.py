"""Parse raw-zone lines into event envelopes.

A raw-zone line is normally one JSON object (an envelope).  Lines may also be
blank, malformed (truncated, a bare scalar), or hold a JSON array of envelopes.
One ``from_json`` call with an ``array<struct>`` schema handles all shapes: a
single object is returned as a one-element array, an array of objects as is,
and anything else (broken text, scalars, arrays holding non-objects) as null.
It runs inside the JVM, so parsing stays in Spark's vectorised row pipeline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Strict JSON: single-quoted strings are not JSON and make a line malformed.
JSON_OPTIONS = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}

#: Columns of a raw-zone line.
LINE_COLUMNS = ("object_key", "line_no", "body")


def is_blank(body: Column) -> Column:
    """True for an empty line or one holding only white space."""
    return F.coalesce(body.rlike(r"^\s*$"), F.lit(True))


def is_json_document(body: Column) -> Column:
    """True when the whole line is one complete JSON value and nothing else.

    ``from_json`` alone accepts a line cut short inside a nested object and text
    after a complete one.  Set between the brackets of an array, with a zero after
    it, a single complete value makes an array of exactly two elements.
    """
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), body, F.lit(",0]"))) == 2, F.lit(False))


#: From where the last match ended: strings and anything else up to a number, then the number.
NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)'


def quote_numbers(lines: DataFrame) -> DataFrame:
    """Lines whose JSON numbers are strings, so that they are read with the digits they have.

    The JSON reader prints numbers anew (48.10 becomes 48.1).  Malformed lines stay malformed.
    """
    return lines.withColumn("body", F.regexp_replace("body", NUMBER, '$1"$2"'))


def may_hold(body: Column, text: str) -> Column:
    """False only for lines of which no JSON string can be ``text``, told without parsing them.

    A string stands in a line as it is, unless a backslash escapes some of its characters.
    """
    return F.contains(body, F.lit(text)) | F.contains(body, F.lit("\\"))


def parse_envelopes(body: Column, schema: T.StructType) -> Column:
    """The envelopes on a line as ``array<schema>``, null when not valid JSON objects."""
    parsed = F.from_json(body, T.ArrayType(schema), JSON_OPTIONS)
    objects = F.when(~F.exists(parsed, lambda e: e.isNull()), parsed)  # [null] holds no object
    return F.when(is_json_document(body), F.when(body.rlike(r"^\s*\["), objects).otherwise(parsed))


def classify_lines(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Add ``blank``, ``malformed`` and ``envelopes`` to each line.

    A line is malformed when it is not blank and is neither a JSON object nor an
    array whose elements are all objects.
    """
    blank = is_blank(F.col("body"))
    parsed = F.when(~blank, parse_envelopes(F.col("body"), schema))
    return (lines
            .withColumn("blank", blank)
            .withColumn("envelopes", parsed)
            .withColumn("malformed", ~F.col("blank") & F.col("envelopes").isNull()))


def explode_envelopes(lines: DataFrame, schema: T.StructType,
                      keep: tuple[str, ...] = ("object_key", "line_no")) -> DataFrame:
    """One row per envelope: the ``keep`` columns, ``element`` and the envelope fields.

    ``element`` is the 0-based index of the envelope within its line.  Blank and
    malformed lines yield no rows.
    """
    body = F.col("body")
    parsed = parse_envelopes(body, schema)
    exploded = lines.select(*keep, F.posexplode(parsed).alias("element", "env"))
    return exploded.select(*keep, "element", "env.*")


def envelope_path(path: str) -> Column:
    """Column for a dotted envelope path, null when any parent is null."""
    return F.col("`" + "`.`".join(path.split(".")) + "`") if path else F.lit(None)
