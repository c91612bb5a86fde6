"""Dwell stops: greedy runs of positions that stay near the run's first position.

A run starts at a position (its anchor); each following position joins the run
while it lies within ``radius_km`` of the anchor, otherwise it starts a new
run.  The rule is sequential, so each (vehicle, week) chunk is walked in order
inside one task with numpy, starting from the anchor that was open at the end
of the vehicle's previous chunk.  That incoming anchor is not known until the
previous chunk is done, so chunks are first walked as if nothing came before,
and then only the chunks whose incoming anchor turned out different are walked
again, round after round, until no incoming anchor changes.  An anchor is handed
on at once through all following chunks that lie wholly within reach of it, so a
vehicle that stands still for months settles as fast as any other; each round
touches only the changed chunks.  A task holds one vehicle-week at a time,
whatever the size of the whole track.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.geo import haversine_km, haversine_km_np

RUN_SCHEMA = ("data_id string, chunk date, in_time timestamp, in_lat double, in_lng double, "
              "anchor_time timestamp, anchor_lat double, anchor_lng double, last_time timestamp, "
              "points bigint, is_last boolean")

_ANCHOR_COLS = ("in_time", "in_lat", "in_lng")


def run_starts(lat, lng, bounds, incoming, radius_km: float) -> tuple[np.ndarray, np.ndarray]:
    """Where greedy runs start in chunks of points sorted by time, latitude, longitude.

    Chunk k holds the points from ``bounds[k]`` to ``bounds[k + 1]``; ``incoming[k]`` is the
    (lat, lng) of the anchor open at the end of the previous chunk, or None.  Returns the index
    of each run's first point and whether the run goes on from an incoming anchor.

    A driving vehicle leaves nearly every position at once.  Where each point is far from the
    one before it is known for all points together; only runs of several points are followed.
    """
    n = len(lat)
    joined = np.r_[~(haversine_km_np(lat[:-1], lng[:-1], lat[1:], lng[1:]) > radius_km), False]
    joined[bounds[1:] - 1] = False
    joins = np.r_[np.flatnonzero(joined), n]  # points that the next one stays near
    opens, goes_on = np.ones(n, bool), np.zeros(n, bool)

    def leaves(a_lat: float, a_lng: float, at: int, end: int) -> int:
        """The first point from ``at`` on that is out of reach of an anchor."""
        step = 64
        while at < end:
            to = min(end, at + step)
            far = np.flatnonzero(haversine_km_np(a_lat, a_lng, lat[at:to], lng[at:to]) > radius_km)
            if far.size:
                return at + int(far[0])
            at, step = to, step * 2
        return end

    for start, end, anchor in zip(bounds[:-1], bounds[1:], incoming):
        at = start
        if anchor is not None:
            at = leaves(*anchor, start, end)
            goes_on[start] = at > start
            opens[start + 1:at] = False
        k = np.searchsorted(joins, at)
        while joins[k] < end:
            first = joins[k]
            at = leaves(lat[first], lng[first], first + 2, end)
            opens[first + 1:at] = False
            k += np.searchsorted(joins[k:k + at - first + 1], at)
    firsts = np.flatnonzero(opens)
    return firsts, goes_on[firsts]


_OUT_COLS = [c.split()[0] for c in RUN_SCHEMA.split(", ")]


def _walk_frame(pdf: pd.DataFrame, radius_km: float) -> pd.DataFrame:
    """Walk every complete (vehicle, chunk) group of a sorted frame."""
    ids, chunks = pdf["data_id"].to_numpy(), pdf["chunk"].to_numpy()
    lat, lng = (pdf[c].to_numpy(dtype=float) for c in ("location_lat", "location_lng"))
    starts = np.flatnonzero(np.r_[True, (ids[1:] != ids[:-1]) | (chunks[1:] != chunks[:-1])])
    bounds = np.r_[starts, len(pdf)]
    handed = pdf.iloc[starts]
    incoming = [None if none else (a_lat, a_lng)
                for none, a_lat, a_lng in zip(handed["in_time"].isna(), handed["in_lat"], handed["in_lng"])]
    firsts, goes_on = run_starts(lat, lng, bounds, incoming, radius_km)
    ends = np.r_[firsts[1:], len(pdf)]
    runs = pdf.iloc[firsts].reset_index(drop=True)
    for anchor, own, given in (("anchor_time", "location_at", "in_time"), ("anchor_lat", "location_lat", "in_lat"),
                               ("anchor_lng", "location_lng", "in_lng")):
        runs[anchor] = runs[own].where(~goes_on, runs[given])
    runs["last_time"] = pdf["location_at"].iloc[ends - 1].array
    runs["points"] = ends - firsts
    runs["is_last"] = np.isin(ends, bounds)
    return runs[_OUT_COLS]


def _walk_partition(batches, radius_km: float):
    """Walk a partition sorted by (vehicle, chunk, position order), batch by batch.

    A group cut by a batch boundary is carried into the next batch, so memory
    holds one batch plus one group.
    """
    carry = None
    for pdf in batches:
        if carry is not None and len(carry):
            pdf = pd.concat([carry, pdf], ignore_index=True)
        if pdf.empty:
            continue
        ids, chunks = pdf["data_id"].to_numpy(), pdf["chunk"].to_numpy()
        last = len(pdf) - 1
        cut = last
        while cut > 0 and ids[cut - 1] == ids[last] and chunks[cut - 1] == chunks[last]:
            cut -= 1
        carry = pdf.iloc[cut:].reset_index(drop=True)
        if cut > 0:
            yield _walk_frame(pdf.iloc[:cut].reset_index(drop=True), radius_km)
    if carry is not None and len(carry):
        yield _walk_frame(carry, radius_km)


def _walk(points: DataFrame, incoming: DataFrame | None, radius_km: float) -> DataFrame:
    if incoming is None:
        pts = points.select("*", *[F.lit(None).cast(t).alias(c) for c, t in
                                   zip(_ANCHOR_COLS, ("timestamp", "double", "double"))])
    else:
        pts = points.join(incoming, ["data_id", "chunk"])
    # Partition on a hash of the chunk key, which no join output already
    # satisfies: a plain repartition on the key columns can be dropped as
    # redundant after the join and then lost when adaptive execution turns
    # that join into a broadcast, scattering a chunk over many partitions.
    ordered = (pts.repartition(F.xxhash64("data_id", "chunk"))
               .sortWithinPartitions("data_id", "chunk", "location_at", "location_lat", "location_lng"))
    return ordered.mapInPandas(lambda it: _walk_partition(it, radius_km), RUN_SCHEMA)


def _incoming_anchors(runs: DataFrame, extents: DataFrame, radius_km: float) -> DataFrame:
    """The anchor each chunk was walked with and the one it is handed: data_id, chunk, used, expected.

    An anchor passes a chunk unchanged if the whole extent of the chunk is within reach, which
    its corners tell.  Folds one row per chunk of a vehicle.
    """
    def anchor(prefix: str) -> Column:
        return F.when(F.col(f"{prefix}_time").isNotNull(),
                      F.struct(*[F.col(f"{prefix}_{c}").alias(c) for c in ("time", "lat", "lng")]))

    def step(state: Column, c: Column) -> Column:
        a = state.anchor
        reach = [haversine_km(a.lat, a.lng, c[lat], c[lng]) <= radius_km for lat in ("south", "north") for lng in ("west", "east")]
        stays = a.isNotNull() & ~c.used.eqNullSafe(a) & reach[0] & reach[1] & reach[2] & reach[3]
        seen = F.struct(c.chunk.alias("chunk"), c.used.alias("used"), a.alias("expected"))
        return F.struct(F.when(stays, a).otherwise(c.out).alias("anchor"), F.concat(state.seen, F.array(seen)).alias("seen"))

    kind = "struct<time:timestamp,lat:double,lng:double>"
    start = F.struct(F.lit(None).cast(kind).alias("anchor"),
                     F.array().cast(f"array<struct<chunk:date,used:{kind},expected:{kind}>>").alias("seen"))
    chunk = F.struct("chunk", anchor("in").alias("used"), anchor("anchor").alias("out"), "south", "north", "west", "east")
    return (runs.filter("is_last").join(extents, ["data_id", "chunk"])
            .groupBy("data_id").agg(F.array_sort(F.collect_list(chunk)).alias("chunks"))
            .select("data_id", F.inline(F.aggregate("chunks", start, step).seen)))


def dwell_runs(points: DataFrame, radius_km: float = 0.1, checkpoint=None,
               chunk_unit: str = "week") -> DataFrame:
    """Greedy runs of every track: one row per (vehicle, anchor) with last time and points.

    Chunks are calendar ``chunk_unit`` periods (UTC) of one vehicle: long
    enough that few runs span several of them, short enough that one chunk is a bounded amount of data.  ``checkpoint`` is
    applied to each round's run table to cut lineage (pass a function such as
    ``lambda df: df.checkpoint()``).
    """
    pts = points.select("data_id", "location_at", "location_lat", "location_lng",
                        F.to_date(F.date_trunc(chunk_unit, "location_at")).alias("chunk"))
    cut = checkpoint or (lambda df: df)
    runs = cut(_walk(pts, None, radius_km))
    extents = cut(pts.groupBy("data_id", "chunk").agg(
        F.min("location_lat").alias("south"), F.max("location_lat").alias("north"),
        F.min("location_lng").alias("west"), F.max("location_lng").alias("east")))
    while True:
        changed = (_incoming_anchors(runs, extents, radius_km).filter(~F.col("used").eqNullSafe(F.col("expected")))
                   .select("data_id", "chunk", *[F.col(f"expected.{c[3:]}").alias(c) for c in _ANCHOR_COLS]))
        changed = cut(changed)
        if changed.isEmpty():
            break
        redone = _walk(pts, changed, radius_km)
        kept = runs.join(changed.select("data_id", "chunk"), ["data_id", "chunk"], "left_anti")
        runs = cut(kept.unionByName(redone))
    return (runs.groupBy("data_id", "anchor_time", "anchor_lat", "anchor_lng")
            .agg(F.max("last_time").alias("last_time"), F.sum("points").alias("points")))


def dwell_stops(points: DataFrame, radius_km: float = 0.1, min_minutes: float = 10.0,
                checkpoint=None) -> DataFrame:
    """Runs lasting at least ``min_minutes`` from first to last position."""
    runs = dwell_runs(points, radius_km, checkpoint)
    dur = (F.unix_micros("last_time") - F.unix_micros("anchor_time")) / 1e6
    return (runs.filter(dur >= min_minutes * 60)
            .select("data_id", F.col("anchor_time").alias("stop_start"), F.col("last_time").alias("stop_end"),
                    F.col("anchor_lat").alias("lat"), F.col("anchor_lng").alias("lng"),
                    F.col("points").cast("bigint").alias("points")))
