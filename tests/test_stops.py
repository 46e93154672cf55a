"""Stops against a plain walk over each object's usable instants."""

import math

import pandas as pd
from pyspark.sql import functions as F

from trackjoin.functions.geometry import EARTH_RADIUS_M
from trackjoin.operators.sequences import usable_instants
from trackjoin.operators.trips import _calm_parts, whole_groups
from trackjoin.plans import batch, tables


def metres(a, b):
    (x1, y1), (x2, y2) = ((math.radians(p[1]), math.radians(p[2])) for p in (a, b))
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(h))


def test_stops(spark, sf0001):
    tracks = {}
    for r in usable_instants(tables.fixes(spark, sf0001)).select("id", F.unix_micros("ts"), "lon", "lat").collect():
        tracks.setdefault(r[0], []).append(tuple(r[1:]))
    want = {}
    for key, track in tracks.items():
        track.sort()
        i = 0
        while i < len(track):
            j = i
            while j + 1 < len(track) and metres(track[i], track[j + 1]) <= 100:
                j += 1
            if track[j][0] - track[i][0] >= 300e6:
                part = track[i : j + 1]
                want[key, track[i][0]] = (track[j][0], len(part), *(sum(p[k] for p in part) / len(part) for k in (1, 2)))
                i = j
            i += 1
    rows = batch.vehicle_stops(spark, sf0001).select(
        "id", F.unix_micros("start_ts"), F.unix_micros("end_ts"), "instants", "lon", "lat"
    ).collect()
    assert want and len(rows) == len(want)
    for r in rows:
        end, n, lon, lat = want[r[0], r[1]]
        assert (r[2], r[3]) == (end, n) and math.isclose(r[4], lon) and math.isclose(r[5], lat)


def test_drives_are_cut_into_short_parts(spark):
    """Two rests of ten minutes with an hour's drive between them, one instant a second."""
    drive = "case when s < 600 then 0 when s < 4200 then s - 600 else 3600 end"
    rows = spark.sql(
        f"select 1L as id, 0L as run, s * 1000000 as at, 10 + 1e-4 * ({drive}) as lon, 50D as lat from (select id as s from range(4800))"
    )
    parts = [tuple(r) for r in _calm_parts(rows, 100.0, 300.0).groupBy("part").agg(F.min("at") / 1e6, F.max("at") / 1e6).collect()]
    first, second = sorted(parts, key=lambda r: r[1])
    assert first[1] == 0 and 600 <= first[2] < 1000 and 3800 < second[1] <= 4200 and second[2] == 4799


def test_a_group_may_span_frames_and_a_frame_many_groups():
    frames = [pd.DataFrame({"id": ids, "at": at}) for ids, at in (([1, 1, 2], [0, 1, 2]), ([2, 2], [3, 4]), ([2, 3], [5, 6]), ([], []))]
    found = [(g["id"].tolist(), g["at"].tolist()) for g in whole_groups(iter(frames), ["id"])]
    assert found == [([1, 1], [0, 1]), ([2, 2, 2, 2], [2, 3, 4, 5]), ([3], [6])]
