"""Point-in-zone joins at scale.

Spark has no spatial join, and a bare containment condition plans as a nested
loop over every (fix, zone) pair. Instead, zones are indexed on a uniform grid:

* each zone is placed on the grid *level* whose cells are the smallest that
  still cover its bounding box with at most ``max_cells`` cells, so a huge zone
  never explodes into millions of cells;
* each (level, cell) row carries the array of candidate zones touching it, with
  only the edges at the cell's height, or none where the zone covers the cell;
* each fix looks up its one cell per level with an equi-join, so it meets only
  nearby zones, and keeps exactly one row;
* the exact even-odd test then filters the candidate array in the JVM.

Because a fix keeps one row whatever its number of zones, the same result
serves inner joins (explode), counts (size), "in no zone" (empty) and zone-set
comparisons without any regrouping shuffle.

The cell table is broadcast only when its estimated size, computed from the
zone layer before planning, is below ``broadcast_bytes``; beyond that the
lookup is a shuffled join on the cell key, where adaptive execution splits
cells made hot by clustered fixes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackjoin.functions.geometry import band_of, cell_of, contains
from trackjoin.session import checkpoint_root

# Cell sizes of the grid levels, relative to the one for a median zone. A zone goes
# to the finest level where its box spans at most max_cells cells. Only levels
# in use cost a lookup, so the few below the median are far apart: they
# separate tiny zones crowded in one place.
LEVEL_SCALES = [16.0**k for k in (-3, -2, -1)] + [4.0**k for k in range(16)]
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024


@dataclass
class ZoneIndex:
    """Grid index of a zone layer, ready for :func:`locate`."""

    cells: DataFrame
    levels: list[tuple[int, float]]
    broadcast: bool
    keep: tuple[str, ...]
    estimated_bytes: int

    def candidates_for(self, level: int) -> DataFrame:
        part = self.cells.where(F.col("level") == level).select("cx", "cy", "cands")
        return F.broadcast(part) if self.broadcast else part


def zone_edge_rows(zones: DataFrame, id_col: str = "zone_id", rings_col: str = "rings") -> DataFrame:
    """One row per edge of every ring: ``zone_id, x1, y1, x2, y2``.

    Consecutive vertices form edges, an unclosed ring gets its closing edge,
    and zero-length edges (repeated vertices) are dropped.
    """
    rings = zones.select(
        F.col(id_col).alias("zone_id"), F.explode(F.col(rings_col)).alias("ring")
    ).where(F.size("ring") >= 2)
    n = F.size("ring")
    inner = rings.select(
        "zone_id",
        F.explode(F.arrays_zip(F.slice("ring", 1, n - 1), F.slice("ring", 2, n - 1))).alias("e"),
    ).select(
        "zone_id",
        F.col("e")["0"]["x"].alias("x1"),
        F.col("e")["0"]["y"].alias("y1"),
        F.col("e")["1"]["x"].alias("x2"),
        F.col("e")["1"]["y"].alias("y2"),
    )
    last, first = F.get("ring", n - 1), F.get("ring", 0)
    closing = rings.where((last["x"] != first["x"]) | (last["y"] != first["y"])).select(
        "zone_id",
        last["x"].alias("x1"),
        last["y"].alias("y1"),
        first["x"].alias("x2"),
        first["y"].alias("y2"),
    )
    return inner.unionByName(closing).where((F.col("x1") != F.col("x2")) | (F.col("y1") != F.col("y2")))


def prepare_zones(
    zones: DataFrame,
    id_col: str = "zone_id",
    rings_col: str = "rings",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Zones in the form the containment test needs.

    Columns: ``zone_id``, the kept columns, the bounding box ``xmin, ymin,
    xmax, ymax``, ``nbands`` and ``bands`` (edges bucketed into horizontal
    bands, see :func:`trackjoin.functions.geometry.banded_edges`). Edges are
    exploded from the rings and gathered back per zone in one shuffle; a
    zone's edges are never more than the zone itself already holds.
    """
    edges = zone_edge_rows(zones, id_col, rings_col)
    per_zone = edges.groupBy("zone_id").agg(
        F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("edges"),
        F.least(F.min("x1"), F.min("x2")).alias("xmin"),
        F.least(F.min("y1"), F.min("y2")).alias("ymin"),
        F.greatest(F.max("x1"), F.max("x2")).alias("xmax"),
        F.greatest(F.max("y1"), F.max("y2")).alias("ymax"),
        F.least(F.greatest(F.ceil(F.count("*") / 2).cast("int"), F.lit(1)), F.lit(64)).alias("nbands"),
    )
    height = (F.col("ymax") - F.col("ymin")) / F.col("nbands")
    ymin, nbands = F.col("ymin"), F.col("nbands")

    def in_band(b: Column):
        return lambda e: (band_of(F.least(e["y1"], e["y2"]), ymin, height, nbands) <= b) & (
            band_of(F.greatest(e["y1"], e["y2"]), ymin, height, nbands) >= b
        )

    geo = per_zone.select(
        "zone_id",
        "xmin",
        "ymin",
        "xmax",
        "ymax",
        "nbands",
        F.transform(F.sequence(F.lit(0), nbands - 1), lambda b: F.filter("edges", in_band(b))).alias("bands"),
    )
    if keep:
        attrs = zones.select(F.col(id_col).alias("zone_id"), *[F.col(k) for k in keep])
        geo = geo.join(attrs, "zone_id")
    return geo.select("zone_id", *keep, "xmin", "ymin", "xmax", "ymax", "nbands", "bands")


def _by_zone_id(left: Column, right: Column) -> Column:
    a, b = left["zone_id"], right["zone_id"]
    return F.when(a < b, -1).when(a > b, 1).otherwise(0)


_INDEXES: dict[tuple, ZoneIndex] = {}
_GEOMETRY: dict[tuple, DataFrame] = {}


def _layer_key(zones: DataFrame, params: tuple) -> tuple | None:
    """Identity of a zone layer: its plan, files and their modification times."""
    spark = zones.sparkSession
    try:
        files = sorted(zones.inputFiles())
    except Exception:
        return None
    if not files:
        return None
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    stamps = []
    for f in files:
        path = jvm.org.apache.hadoop.fs.Path(f)
        status = path.getFileSystem(conf).getFileStatus(path)
        stamps.append((f, status.getLen(), status.getModificationTime()))
    return (id(spark), zones.semanticHash(), tuple(stamps), params)


def zone_index(zones: DataFrame, **params) -> ZoneIndex:
    """:func:`build_zone_index`, reused within a session for an unchanged layer.

    A zone layer is typically joined by many jobs; its index (a few small jobs
    to build) is kept per session and rebuilt when the layer's files change.
    Only a broadcastable cell table is kept in memory.
    """
    key = _layer_key(zones, tuple(sorted((k, tuple(v) if isinstance(v, list) else v) for k, v in params.items())))
    if key is not None and key in _INDEXES:
        return _INDEXES[key]
    geo_key = None
    if key is not None:
        geo_key = key[:3] + ((params.get("id_col", "zone_id"), params.get("rings_col", "rings")),)
        if geo_key not in _GEOMETRY:
            _GEOMETRY[geo_key] = _prepared_geometry(
                zones, params.get("id_col", "zone_id"), params.get("rings_col", "rings")
            )
        params = {**params, "geometry": _GEOMETRY[geo_key]}
    index = build_zone_index(zones, **params)
    if key is not None:
        if index.broadcast:
            index.cells = index.cells.cache()
        _INDEXES[key] = index
    return index


def _prepared_geometry(zones: DataFrame, id_col: str, rings_col: str) -> DataFrame:
    """Prepared zone geometry, checkpointed: the statistics jobs and the cell
    table all read it, and the checkpoint cuts its lineage."""
    checkpoint_root(zones.sparkSession)
    return prepare_zones(zones, id_col, rings_col).checkpoint()


def build_zone_index(
    zones: DataFrame,
    id_col: str = "zone_id",
    rings_col: str = "rings",
    keep: Sequence[str] = (),
    cell_size: float | None = None,
    cell_fraction: float = 0.5,
    max_cells: int = 16,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    geometry: DataFrame | None = None,
) -> ZoneIndex:
    """Index a zone layer on a multi-level grid.

    Runs small jobs over the zone layer (never over the fixes): a checkpoint of
    the prepared zones, the median zone extent (times ``cell_fraction`` it is
    the cell size for a median zone unless ``cell_size`` is given),
    and the per-level
    cell counts and byte estimate that decide broadcasting. ``geometry`` may
    pass the checkpointed geometry of the same layer from an earlier build.
    """
    keep = tuple(keep)
    prepared = geometry if geometry is not None else _prepared_geometry(zones, id_col, rings_col)
    if keep:
        attrs = zones.select(F.col(id_col).alias("zone_id"), *[F.col(k) for k in keep])
        prepared = prepared.join(attrs, "zone_id")
    if cell_size is None:
        extent = F.greatest(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin"))
        row = prepared.where(extent > 0).agg(F.percentile_approx(extent, 0.5).alias("m")).first()
        median = row["m"] if row is not None else None
        cell_size = (median * cell_fraction) if median else 1.0
    base = float(cell_size)

    def ncells(size: Column) -> Column:
        nx = F.floor(F.col("xmax") / size) - F.floor(F.col("xmin") / size) + 1
        ny = F.floor(F.col("ymax") / size) - F.floor(F.col("ymin") / size) + 1
        return nx * ny

    sizes = [base * scale for scale in LEVEL_SCALES]
    levels = F.array(*[F.struct(F.lit(k).alias("level"), F.lit(s).alias("size")) for k, s in enumerate(sizes)])
    fits = F.filter(levels, lambda at: ncells(at["size"]) <= max_cells)
    leveled = prepared.withColumn("at", F.coalesce(F.get(fits, 0), F.get(levels, len(sizes) - 1)))
    leveled = leveled.select(*prepared.columns, "at.level", "at.size")

    payload = F.lit(0)
    if keep:
        payload = F.length(F.to_json(F.struct(*[F.col(k) for k in keep])))
    edge_bytes = F.aggregate(F.col("bands"), F.lit(0), lambda acc, b: acc + F.size(b)) * 32
    est = ncells(F.col("size")) * (F.lit(64) + edge_bytes + payload)
    stats = leveled.groupBy("level").agg(F.sum(est).alias("bytes")).collect()
    levels = sorted((int(r["level"]), sizes[r["level"]]) for r in stats)
    total = int(sum(r["bytes"] or 0 for r in stats))

    box = ["xmin", "ymin", "xmax", "ymax", "nbands"]
    size = F.col("size")
    placed = leveled.select(
        *[c for c in leveled.columns],
        F.explode(F.sequence(F.floor(F.col("xmin") / size), F.floor(F.col("xmax") / size))).alias("cx"),
        F.sequence(F.floor(F.col("ymin") / size), F.floor(F.col("ymax") / size)).alias("ys"),
    ).withColumn("cy", F.explode("ys"))
    # The cell with a margin for rounding, and the bands of the zone that it meets.
    margin = size * 1e-6
    left, right = F.col("cx") * size - margin, (F.col("cx") + 1) * size + margin
    low, high = F.col("cy") * size - margin, (F.col("cy") + 1) * size + margin
    height = (F.col("ymax") - F.col("ymin")) / F.col("nbands")
    first, last = (band_of(y, F.col("ymin"), height, F.col("nbands")) for y in (low, high))
    meets = F.exists(
        F.flatten("near"),
        lambda e: (F.least(e["x1"], e["x2"]) <= right)
        & (F.greatest(e["x1"], e["x2"]) >= left)
        & (F.least(e["y1"], e["y2"]) <= high)
        & (F.greatest(e["y1"], e["y2"]) >= low),
    )
    # A cell that no edge meets lies wholly inside or outside; its centre tells which.
    zone = F.struct(*box, F.col("near").alias("bands"))
    centre = contains(zone, (F.col("cx") + 0.5) * size, (F.col("cy") + 0.5) * size, F.col("first"))
    entry = F.struct(
        "zone_id", *keep, *box, "first", "whole", F.when(~F.col("whole"), F.col("near")).alias("bands")
    )
    cells = (
        placed.withColumn("first", first)
        .withColumn("near", F.slice("bands", F.col("first") + 1, last - F.col("first") + 1))
        .withColumn("edged", meets)
        .withColumn("whole", ~F.col("edged") & centre)
        .where(F.col("edged") | F.col("whole"))
        .groupBy("level", "cx", "cy")
        .agg(F.array_sort(F.collect_list(entry), _by_zone_id).alias("cands"))
    )
    return ZoneIndex(cells, levels, total <= broadcast_bytes, keep, total)


def locate(
    points: DataFrame,
    index: ZoneIndex,
    x: Column | str = "lon",
    y: Column | str = "lat",
    out: str = "zones",
) -> DataFrame:
    """Add ``out``: the ascending array of zones containing (x, y).

    Each element is ``struct<zone_id, *index.keep>``. Every input row is kept,
    with an empty array when no zone contains it, so the row count and the
    partitioning of ``points`` are unchanged on the broadcast path.
    """
    px = F.col(x) if isinstance(x, str) else x
    py = F.col(y) if isinstance(y, str) else y
    df = points.withColumn("__px", px.cast("double")).withColumn("__py", py.cast("double"))
    fields = ["zone_id", *index.keep]
    zone_type = index.cells.schema["cands"].dataType.elementType
    hit_type = T.ArrayType(T.StructType([zone_type[f] for f in fields]))
    empty = F.array().cast(hit_type)

    def inside(z: Column) -> Column:
        return z["whole"] | contains(z, F.col("__px"), F.col("__py"), z["first"])

    found_cols = []
    for level, size in index.levels:
        cx, cy, cc, found = f"__cx{level}", f"__cy{level}", f"__c{level}", f"__f{level}"
        df = df.withColumn(cx, cell_of(F.col("__px"), size)).withColumn(
            cy, cell_of(F.col("__py"), size)
        )
        right = index.candidates_for(level).select(
            F.col("cx").alias(f"__rx{level}"),
            F.col("cy").alias(f"__ry{level}"),
            F.col("cands").alias(cc),
        )
        df = df.join(
            right,
            (F.col(cx) == F.col(f"__rx{level}")) & (F.col(cy) == F.col(f"__ry{level}")),
            "left",
        )
        # The exact test follows each lookup, so a row carries only the zones
        # found (and their kept columns) into the next one, never their edges.
        picked = F.transform(F.filter(F.col(cc), inside), lambda z: F.struct(*[z[f].alias(f) for f in fields]))
        df = df.withColumn(found, F.coalesce(picked, empty)).drop(cx, cy, cc, f"__rx{level}", f"__ry{level}")
        found_cols.append(found)
    parts = [F.col(c) for c in found_cols]
    if not parts:
        found = empty
    elif len(parts) == 1:
        found = parts[0]
    else:
        found = F.array_sort(F.concat(*parts), _by_zone_id)
    # Emit the result through a one-row generator so that a filter on it
    # (say, "in no zone") cannot be pushed below and re-run the test.
    keep_cols = [c for c in df.columns if c not in ("__px", "__py", *found_cols)]
    return df.select(*keep_cols, F.inline(F.array(F.struct(found.alias(out)))))


def zone_ids(col: str = "zones") -> Column:
    """Ascending zone ids of a located row's zone array."""
    return F.transform(F.col(col), lambda z: z["zone_id"])


def join_within(
    points: DataFrame,
    index: ZoneIndex,
    x: Column | str = "lon",
    y: Column | str = "lat",
) -> DataFrame:
    """Inner spatial join: one row per (point row, containing zone).

    Adds ``zone_id`` and the index's kept zone columns; a point inside no zone
    yields no row, one inside k zones yields k rows.
    """
    located = locate(points, index, x, y, out="__zones")
    fields = ["zone_id", *index.keep]
    return located.select(
        *[c for c in points.columns], F.explode("__zones").alias("__z")
    ).select(*points.columns, *[F.col("__z")[f].alias(f) for f in fields])
