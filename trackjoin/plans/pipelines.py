"""End-to-end pipelines: trajectory files in, matched or located fixes out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackjoin.operators.spatial import ZoneIndex, join_within, zone_index
from trackjoin.operators.temporal import during
from trackjoin.operators.tracks import join_fixes, order, repartition
from trackjoin.sources.delimited import read_fixes
from trackjoin.sources.point_text import points_xy, read_points
from trackjoin.sources.shapefile import read_polygons


def match_tracks(
    spark: SparkSession,
    a_path: str,
    b_path: str,
    out_path: str,
    a_sep: str = ",",
    b_sep: str = "\t",
    a_axis: str = "lonlat",
    b_axis: str = "latlon",
    partitions: tuple[int | None, int | None] = (None, None),
    broadcast: bool = False,
) -> DataFrame:
    """Read two headed fix files, pair fixes on (id, ts), write and return the pairs.

    A is read with ``a_axis`` coordinate order and B with ``b_axis``; each can
    be spread over its own number of partitions first. The result has distinct
    column names (``id, ts, right_id, lon, lat``) so it can be written as a
    table; it is written to ``out_path`` and read back.
    """
    a = repartition(read_fixes(spark, a_path, sep=a_sep, axis_order=a_axis), partitions[0])
    b = repartition(read_fixes(spark, b_path, sep=b_sep, axis_order=b_axis), partitions[1])
    join_fixes(a, b, broadcast=broadcast).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def locate_tracks(
    lines: DataFrame,
    zones: DataFrame,
    quarantine_path: str | None = None,
    start: str | None = None,
    end: str | None = None,
    ordered: bool = True,
    index: ZoneIndex | None = None,
) -> DataFrame:
    """Parse lon-first point text, find containing zones, optionally restrict time.

    Malformed lines go to ``quarantine_path`` (path, line number, text) when
    given. With ``start`` and ``end`` the bounds are validated before any data
    is read. Returns ``id`` (text), ``ts``, ``zone_id``, ``metadata``, globally
    ordered by id then ts when ``ordered``.
    """
    if (start is None) != (end is None):
        raise ValueError("give both interval bounds or neither")
    points, rejects = points_xy(lines, "lonlat", text_id=True)
    if start is not None:
        points = during(points, start, end)
    if quarantine_path is not None:
        rejects.write.mode("overwrite").parquet(quarantine_path)
    idx = index or zone_index(zones, keep=("metadata",))
    flat = points.select("id", "ts", F.col("point.x").alias("x"), F.col("point.y").alias("y"))
    out = join_within(flat, idx, "x", "y").select("id", "ts", "zone_id", "metadata")
    return order(out, ["id", "ts"]) if ordered else out


SORTS = {"id": ["id", "ts"], "ts": ["ts", "id"], "id_ts": ["id", "ts"]}


def locate_point_files(
    spark: SparkSession,
    points_path: str,
    zones_path: str,
    quarantine_path: str,
    sep: str = ",",
    regex: bool = False,
    axis_order: str = "latlon",
    text_id: bool = False,
    partitions: tuple[int | None, int | None] = (None, None),
    sort: str = "id_ts",
) -> DataFrame:
    """Point-text files and a folder of shapefiles in, each object's zones over time out.

    Returns ``id, ts, zone_id, name, region``, one row per (fix, zone that
    contains it), globally ordered by ``sort``: ``id``, ``ts`` or ``id_ts``. Ties
    are broken by the other key, so a busy id or instant can be sorted by
    several tasks. ``partitions`` spreads the points and the polygons. Malformed
    lines go to a table at ``quarantine_path`` with their file and line number.
    """
    if sort not in SORTS:
        raise ValueError(f"sort must be one of {sorted(SORTS)}, got {sort!r}")
    points, rejects = read_points(spark, points_path, sep, regex, axis_order, text_id, partitions[0])
    attribute = F.col("attributes")
    zones = repartition(read_polygons(spark, zones_path), partitions[1]).select(
        attribute["zone_id"].cast("bigint").alias("zone_id"),
        "rings",
        attribute["name"].alias("name"),
        attribute["region"].alias("region"),
    )
    rejects.write.parquet(quarantine_path)
    located = join_within(points, zone_index(zones, keep=("name", "region")))
    return order(located.select("id", "ts", "zone_id", "name", "region"), [*SORTS[sort], "zone_id"])
