"""Column casts used by table models.

Every cast turns text that does not parse into null instead of failing the job
(``try_cast``), so one bad value drops or blanks one field, never a whole run.
The session must run in UTC: timestamps without an offset are read as UTC and
offsets are converted to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def matching(c: Column, pattern: str) -> Column:
    """``c`` as text where it matches ``pattern``, spaces around it aside; null elsewhere."""
    text = c.cast("string")
    return F.when(text.rlike(rf"^\s*(?:{pattern})\s*$"), text)


def parse_timestamp(c: Column) -> Column:
    """ISO-8601 text to a timestamp: fraction kept, offset converted, space allowed for ``T``.

    A time without a date is null: Spark would add the day on which the job runs.
    """
    return matching(c, r"\d{4}-\d{2}-\d{2}(?:[T ].*)?").try_cast("timestamp")


def cast_double(c: Column) -> Column:
    """A number or numeric text to double; other text gives null."""
    return matching(c, r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?").try_cast("double")


def cast_integer(c: Column) -> Column:
    """Integer text (surrounding spaces trimmed) to a 32-bit int.

    Text with a fraction and values outside the 32-bit range give null.
    """
    return c.try_cast("int")


def cast_boolean(c: Column) -> Column:
    """Truth words and digits to boolean, trimmed and in any case.

    true: t, true, y, yes, 1.  false: f, false, n, no, 0.  Anything else: null.
    """
    return c.try_cast("boolean")


def cast_date(c: Column) -> Column:
    """``YYYY-MM-DD`` (time part ignored), ``YYYY-MM`` or ``YYYY`` to a date; impossible dates give null."""
    return matching(c, r"\d{4}(?:-\d{2}(?:-\d{2}(?:[T ]\d{2}:.*)?)?)?").try_cast("date")


def cast_string(c: Column) -> Column:
    """Text unchanged."""
    return c.cast("string")


CASTS = {
    "TimeStampType": parse_timestamp,
    "StringType": cast_string,
    "DoubleType": cast_double,
    "IntegerType": cast_integer,
    "BooleanType": cast_boolean,
    "DateType": cast_date,
}


def cast_to(data_type: str, c: Column) -> Column:
    """Apply the cast a model names with ``data_type``."""
    return CASTS[data_type](c)


def derive_day(ts: Column) -> Column:
    """Day of month (1-31) of a timestamp, in the session time zone (UTC)."""
    return F.dayofmonth(ts)


def derive_minute(ts: Column) -> Column:
    """Minute of hour (0-59) of a timestamp, in the session time zone (UTC)."""
    return F.minute(ts)


def is_blank_text(c: Column) -> Column:
    """True when text is null or only white space."""
    return c.isNull() | c.rlike(r"^\s*$")
