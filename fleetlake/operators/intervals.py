"""Matching points in time with the intervals that hold them, by whole calendar units.

An interval [start, finish) is the union of the whole years inside it, the whole months
beside those, then days and hours, and a rest in its first and last hour.  A point lies
in one year, month, day and hour.  So an equi-join on (unit, bucket) finds each pair of
a point and an interval exactly once: a long interval costs a few dozen buckets however
many points it holds, and points can be counted per unit before the join.  Only points
in an interval's first and last hour are compared one by one.  Times are in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNITS = ("year", "month", "day", "hour")
#: The unit of single points, kept in the bucket of their hour.
MOMENT = "moment"


def _step(unit: str) -> Column:
    return F.expr(f"INTERVAL 1 {unit}")


def _ceiling(unit: str, t: Column) -> Column:
    floor = F.date_trunc(unit, t)
    return F.when(floor == t, floor).otherwise(floor + _step(unit))


def _bucket(unit: str, start: Column) -> Column:
    return F.struct(F.lit(unit).alias("unit"), start.alias("bucket"))


def _buckets(unit: str, start: Column, end: Column) -> Column:
    """The units from ``start`` up to ``end``; none when ``start`` is not before ``end``."""
    starts = F.when(start < end, F.sequence(start, end - _step(unit), _step(unit)))
    return F.transform(F.coalesce(starts, F.array().cast("array<timestamp>")), lambda b: _bucket(unit, b))


def point_buckets(t: Column) -> Column:
    """The (unit, bucket) pairs under which intervals find the point ``t``."""
    return F.array(*[_bucket(unit, F.date_trunc(unit, t)) for unit in UNITS], _bucket(MOMENT, F.date_trunc("hour", t)))


def interval_buckets(start: Column, finish: Column) -> Column:
    """The (unit, bucket) pairs that make up [start, finish)."""
    parts, larger = [], None
    for unit in UNITS:
        first, end = _ceiling(unit, start), F.date_trunc(unit, finish)
        if larger is None:
            parts.append(_buckets(unit, first, end))
        else:
            some = larger[0] < larger[1]
            parts.append(_buckets(unit, first, F.when(some, larger[0]).otherwise(end)))
            parts.append(_buckets(unit, F.when(some, larger[1]).otherwise(end), end))
        larger = first, end
    edges = F.array_distinct(F.array(F.date_trunc("hour", start), F.date_trunc("hour", finish)))
    return F.concat(*parts, F.transform(edges, lambda b: _bucket(MOMENT, b)))


def holds(unit: Column, t: Column, start: Column, finish: Column) -> Column:
    """Whether a point and an interval that share a bucket match there; ``t`` is read for single points only."""
    beside_whole_hours = (t < _ceiling("hour", start)) | (t >= F.date_trunc("hour", finish))
    return (unit != MOMENT) | ((start <= t) & (t < finish) & beside_whole_hours)
