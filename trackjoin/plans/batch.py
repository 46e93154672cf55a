"""Batch jobs over a data folder, one function per question.

Every function takes ``(spark, folder)`` plus keyword parameters with
defaults, reads whole tables from ``folder`` and returns a DataFrame.
Jobs that write tables put them under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackjoin.operators import asof, companions, copresence, fusion, layout, nearest, occupancy, overlaps, passages, quality, routes, sequences, similarity, trips, visits
from trackjoin.operators import zones as zone_ops
from trackjoin.operators.spatial import join_within, locate, zone_ids, zone_index
from trackjoin.operators.store import (
    create_store,
    merge_into_store,
    read_store,
    rows_per_day,
    write_by_day,
    write_split,
)
from trackjoin.operators.temporal import during, join_time_range, typed_intervals
from trackjoin.operators.tracks import (
    identify_unlabelled,
    join_fixes,
    join_fixes_checked,
    partition_count,
    rows_per_partition,
    join_fixes_with_positions,
    match_offsets as _match_offsets,
    match_rate,
    match_within_tolerance as _match_within_tolerance,
    order,
    repartition,
    unmatched,
)
from trackjoin.functions.timeparse import parse_bound
from trackjoin.plans import pipelines, tables
from trackjoin.session import checkpoint_root, work_path
from trackjoin.sources.point_text import ingest_point_lines as _ingest, join_point_pairs as _pairs, store_points

DEFAULT_START = "2024-03-10 00:00:00"
DEFAULT_END = "2024-03-20 00:00:00"


def _index(spark: SparkSession, folder: str, keep=()):
    return zone_index(tables.zones(spark, folder), keep=tuple(keep))


# ---------------------------------------------------------------- time ranges


def fixes_in_time_range(
    spark: SparkSession, folder: str, start: str = "2024/03/10 00:00:00", end: str = "2024/03/20 00:00:00"
) -> DataFrame:
    """Id and time of every fix inside [start, end]; bounds checked before the scan."""
    parse_bound(start), parse_bound(end)
    return during(tables.fixes(spark, folder), start, end).select("id", "ts")


def time_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Typed interval bounds as UTC timestamps, with a ``usable`` flag."""
    return typed_intervals(tables.intervals(spark, folder)).select(
        "interval_id", "time_start", "time_end", "usable"
    )


def join_time_range_all(spark: SparkSession, folder: str) -> DataFrame:
    """Every (fix, usable interval) with the fix time inside the interval."""
    iv = typed_intervals(tables.intervals(spark, folder)).where("usable")
    hits = join_time_range(tables.fixes(spark, folder).select("id", "ts"), iv.select("interval_id", "time_start", "time_end"))
    return hits.select("interval_id", "id", "ts")


def interval_fix_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per usable interval: fixes inside it and distinct objects among them."""
    return zone_ops.interval_fix_counts(
        tables.fixes(spark, folder), typed_intervals(tables.intervals(spark, folder))
    )


# ------------------------------------------------------------- spatial joins


def join_within_all(spark: SparkSession, folder: str) -> DataFrame:
    """Every (fix, containing zone) with the zone's attributes."""
    idx = _index(spark, folder, keep=["metadata"])
    return join_within(tables.fixes(spark, folder, cpu_heavy=True), idx).select("id", "ts", "zone_id", "metadata")


def join_within_interval(
    spark: SparkSession, folder: str, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """The spatial join restricted to fixes inside [start, end]."""
    parse_bound(start), parse_bound(end)
    idx = _index(spark, folder, keep=["metadata"])
    inside = during(tables.fixes(spark, folder, cpu_heavy=True), start, end)
    return join_within(inside, idx).select("id", "ts", "zone_id", "metadata")


def _located(spark: SparkSession, folder: str, keep=()) -> DataFrame:
    idx = _index(spark, folder, keep=keep)
    return join_within(tables.fixes(spark, folder, cpu_heavy=True), idx)


def located_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """The spatial join globally ordered by object id (nulls first).

    Time and zone break ties: the order among one id's rows is free, and the
    extra keys let the range partitioner split a busy id over many tasks.
    """
    return order(_located(spark, folder).select("id", "ts", "zone_id"), ["id", "ts", "zone_id"])


def located_by_time(spark: SparkSession, folder: str) -> DataFrame:
    """The spatial join globally ordered by time (nulls first); id and zone
    break ties so no single instant forms one range partition."""
    return order(_located(spark, folder).select("id", "ts", "zone_id"), ["ts", "id", "zone_id"])


def located_by_id_time(spark: SparkSession, folder: str) -> DataFrame:
    """The spatial join ordered by id then time: each object's visits in sequence.

    The zone breaks ties, so rows without a time are not one range partition.
    """
    out = _located(spark, folder, keep=["metadata"]).select("id", "ts", "zone_id", "metadata")
    return order(out, ["id", "ts", "zone_id"])


def first_located_rows(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Top-k preview of the spatial join by id, ts, zone id."""
    out = _located(spark, folder).where(F.col("id").isNotNull() & F.col("ts").isNotNull())
    return order(out.select("id", "ts", "zone_id"), ["id", "ts", "zone_id"], limit=k)


def label_neighborhood(spark: SparkSession, folder: str) -> DataFrame:
    """Each (fix, containing zone) with the zone's trimmed name."""
    return zone_ops.label_neighborhood(tables.fixes(spark, folder, cpu_heavy=True), _index(spark, folder, keep=["metadata"]))


def fix_zone_membership(spark: SparkSession, folder: str) -> DataFrame:
    """Every fix with the number of zones containing it."""
    return zone_ops.zone_membership(tables.fixes(spark, folder, cpu_heavy=True), _index(spark, folder))


def fixes_outside_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Fixes with a finite position inside no zone."""
    return zone_ops.outside_zones(tables.fixes(spark, folder, cpu_heavy=True), _index(spark, folder))


def overlapping_zone_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """Fixes inside two or more zones, with the zone ids."""
    return zone_ops.overlapping(tables.fixes(spark, folder, cpu_heavy=True), _index(spark, folder))


def locate_fixes_b(spark: SparkSession, folder: str) -> DataFrame:
    """Spatial join of the second trajectory source with all zones."""
    return join_within(tables.fixes_b(spark, folder, cpu_heavy=True), _index(spark, folder)).select("id", "ts", "zone_id")


def zone_fix_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per zone: fixes inside and distinct objects."""
    z = tables.zones(spark, folder)
    return zone_ops.zone_fix_counts(tables.fixes(spark, folder, cpu_heavy=True), z, zone_index(z))


def zone_visits_per_vehicle(spark: SparkSession, folder: str) -> DataFrame:
    """Per (object, zone): fixes inside and first and last time there."""
    return zone_ops.zone_visits_per_vehicle(tables.fixes(spark, folder, cpu_heavy=True), _index(spark, folder))


def hourly_zone_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per (zone, UTC hour): fixes and distinct objects."""
    return zone_ops.hourly_zone_counts(tables.fixes(spark, folder, cpu_heavy=True), _index(spark, folder))


def zone_distinct_vehicles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per zone: approximate distinct objects inside (HyperLogLog++)."""
    return zone_ops.zone_distinct_vehicles_approx(tables.fixes(spark, folder, cpu_heavy=True), _index(spark, folder))


def busiest_zones_per_interval(spark: SparkSession, folder: str, top: int = 3) -> DataFrame:
    """Per usable interval: the three zones with most fixes during it."""
    return zone_ops.busiest_zones_per_interval(
        tables.fixes(spark, folder, cpu_heavy=True),
        typed_intervals(tables.intervals(spark, folder)),
        _index(spark, folder),
        top=top,
    )


def zone_layer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per zone: ring and vertex counts, box, cleaned name, closedness."""
    return zone_ops.zone_layer_summary(tables.zones(spark, folder))


def nearest_zone(spark: SparkSession, folder: str) -> DataFrame:
    """The closest zone of every fix in no zone, and how far away it is."""
    return nearest.nearest_zone(
        tables.fixes(spark, folder, cpu_heavy=True), tables.zones(spark, folder), _index(spark, folder)
    )


def overlapping_zones(spark: SparkSession, folder: str, min_area: float = 1e-9) -> DataFrame:
    """Pairs of zones that cover common ground, with its size."""
    return overlaps.overlapping_zones(tables.zones(spark, folder), min_area)


def zone_peak_occupancy(spark: SparkSession, folder: str, max_gap: float = 300.0) -> DataFrame:
    """Per zone, the most objects inside at the same moment, and when that was first so."""
    ends = occupancy.stay_ends(tables.fixes(spark, folder, cpu_heavy=True), _index(spark, folder), max_gap)
    return occupancy.peak_occupancy(ends)


# ---------------------------------------------------------- zone sequences


def zone_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Per object, each time it enters a zone."""
    return visits.zone_entries(tables.fixes(spark, folder, cpu_heavy=True), _index(spark, folder))


def zone_dwells(spark: SparkSession, folder: str) -> DataFrame:
    """Per object, each unbroken stay in a zone."""
    return visits.zone_dwells(tables.fixes(spark, folder, cpu_heavy=True), _index(spark, folder))


def zone_pair_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per object, the time between leaving one zone and entering the next."""
    return visits.zone_gaps(tables.fixes(spark, folder, cpu_heavy=True), _index(spark, folder))


def frequent_zone_routes(spark: SparkSession, folder: str, max_gap: float = 300.0, min_vehicles: int = 2) -> DataFrame:
    """Routes, as zones entered one after another, that several objects travelled."""
    steps = routes.entry_steps(tables.fixes(spark, folder, cpu_heavy=True), _index(spark, folder), max_gap)
    return routes.frequent_routes(steps, min_vehicles)


def zone_transition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of zone-to-zone moves between consecutive instants."""
    return visits.zone_transitions(tables.fixes(spark, folder, cpu_heavy=True), _index(spark, folder))


def co_present_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of objects in the same zone at the same instant, and how often."""
    return copresence.co_present(tables.fixes(spark, folder, cpu_heavy=True), _index(spark, folder))


def convoy_groups(spark: SparkSession, folder: str, min_meetings: int = 3) -> DataFrame:
    """Groups of objects linked by repeated meetings in zones."""
    checkpoint_root(spark)
    return copresence.convoy_groups(tables.fixes(spark, folder, cpu_heavy=True), _index(spark, folder), min_meetings)


# ------------------------------------------------------ trajectory matching


def match_tracks_in_interval(
    spark: SparkSession, folder: str, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """A-B pairs on (id, ts) whose time lies in [start, end]."""
    parse_bound(start), parse_bound(end)
    a = during(tables.fixes(spark, folder), start, end)
    b = during(tables.fixes_b(spark, folder), start, end)
    return join_fixes(a, b)


def join_fixes_broadcast(spark: SparkSession, folder: str) -> DataFrame:
    """A-B pairs on (id, ts), with B broadcast when its counted size allows."""
    return join_fixes_checked(tables.fixes(spark, folder), tables.fixes_b(spark, folder))


def partition_report(spark: SparkSession, folder: str, n: int = 16) -> DataFrame:
    """Partitions of each trajectory table as read and after spreading it over
    ``n`` partitions without a key: ``table, stage, partitions, partition, rows``."""
    out = None
    for name in ("fixes", "fixes_b"):
        raw = tables.table(spark, folder, name).select(*tables.FIX_COLUMNS)
        for stage, df in (("as_read", raw), ("spread", repartition(raw, n))):
            part = rows_per_partition(df).select(
                F.lit(name).alias("table"),
                F.lit(stage).alias("stage"),
                F.lit(partition_count(df)).alias("partitions"),
                "partition",
                "rows",
            )
            out = part if out is None else out.unionByName(part)
    return out


def match_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Ground distance between the two positions of every A-B pair."""
    return _match_offsets(tables.fixes(spark, folder), tables.fixes_b(spark, folder))


def unmatched_fixes_a(spark: SparkSession, folder: str) -> DataFrame:
    """Fixes of A with no B fix at the same id and instant."""
    return unmatched(tables.fixes(spark, folder), tables.fixes_b(spark, folder))


def unmatched_fixes_b(spark: SparkSession, folder: str) -> DataFrame:
    """Fixes of B with no A fix at the same id and instant."""
    return unmatched(tables.fixes_b(spark, folder), tables.fixes(spark, folder))


def match_rate_per_vehicle(spark: SparkSession, folder: str) -> DataFrame:
    """Per A object: rows, rows with a same-instant B fix, and the ratio."""
    return match_rate(tables.fixes(spark, folder), tables.fixes_b(spark, folder))


def position_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Every A fix with where B last saw the object by then."""
    return asof.position_as_of(tables.fixes(spark, folder), tables.fixes_b(spark, folder))


def fused_tracks(spark: SparkSession, folder: str, max_offset: int = 5) -> DataFrame:
    """One track per object from A and B, with the clock errors of B removed."""
    return fusion.fused_tracks(tables.fixes(spark, folder), tables.fixes_b(spark, folder), max_offset)


def nearest_objects(spark: SparkSession, folder: str, k: int = 3, max_age: float = 300.0) -> DataFrame:
    """The closest other objects of every object at each of its instants."""
    return companions.nearest_objects(tables.fixes(spark, folder), k, max_age)


def identify_unlabelled_fixes(
    spark: SparkSession, folder: str, max_seconds: float = 1.0, max_metres: float = 50.0
) -> DataFrame:
    """Objects of A seen at the place and time of each B fix without an id."""
    return identify_unlabelled(tables.fixes(spark, folder), tables.fixes_b(spark, folder), max_seconds, max_metres)


def match_within_tolerance(spark: SparkSession, folder: str, tolerance: float = 1.0) -> DataFrame:
    """A-B pairs of one object whose times differ by at most ``tolerance`` seconds."""
    return _match_within_tolerance(tables.fixes(spark, folder), tables.fixes_b(spark, folder), tolerance)


def colocated_pairs_in_zone(spark: SparkSession, folder: str) -> DataFrame:
    """A-B pairs on (id, ts) with each zone containing B's position."""
    pairs = join_fixes_with_positions(tables.fixes(spark, folder, cpu_heavy=True), tables.fixes_b(spark, folder, cpu_heavy=True))
    return join_within(pairs.select("id", "ts", "b_lon", "b_lat"), _index(spark, folder), "b_lon", "b_lat").select(
        "id", "ts", "zone_id"
    )


def zone_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """A-B pairs whose two positions lie in different sets of zones."""
    idx = _index(spark, folder)
    pairs = join_fixes_with_positions(tables.fixes(spark, folder, cpu_heavy=True), tables.fixes_b(spark, folder, cpu_heavy=True))
    both = locate(locate(pairs, idx, "a_lon", "a_lat", out="__a"), idx, "b_lon", "b_lat", out="__b")
    return both.select(
        "id", "ts", zone_ids("__a").alias("a_zones"), zone_ids("__b").alias("b_zones")
    ).where(F.col("a_zones") != F.col("b_zones"))


# ------------------------------------------------------ per-object summaries


def vehicle_extent(spark: SparkSession, folder: str) -> DataFrame:
    return quality.vehicle_extent(tables.fixes(spark, folder))


def trajectory_paths(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.trajectory_paths(tables.fixes(spark, folder))


def vehicle_trips(spark: SparkSession, folder: str, max_gap: float = 300.0) -> DataFrame:
    """Each object's trips between silences, with the zones where they start and end."""
    return trips.trips(tables.fixes(spark, folder), _index(spark, folder), max_gap)


def similar_tracks(
    spark: SparkSession, folder: str, max_gap: float = 300.0, min_instants: int = 10, max_metres: float = 200.0
) -> DataFrame:
    """Journeys of A and B that followed the same route, whatever their ids and times."""
    a, b = tables.fixes(spark, folder), tables.fixes_b(spark, folder)
    return similarity.similar_tracks(a, b, max_gap, min_instants, max_metres)


def vehicle_stops(
    spark: SparkSession, folder: str, max_metres: float = 100.0, min_seconds: float = 300.0
) -> DataFrame:
    """Where and when each object stayed in one place."""
    return trips.stops(tables.fixes(spark, folder), max_metres, min_seconds)


def tracking_gaps(spark: SparkSession, folder: str, threshold: float = 300.0) -> DataFrame:
    return sequences.tracking_gaps(tables.fixes(spark, folder), threshold)


def passed_zones(spark: SparkSession, folder: str, max_gap: float = 300.0) -> DataFrame:
    """Zones that objects crossed between two fixes without a fix inside."""
    return passages.passed_zones(tables.fixes(spark, folder, cpu_heavy=True), _index(spark, folder), max_gap)


def implausible_jumps(spark: SparkSession, folder: str, max_speed: float = 70.0) -> DataFrame:
    return sequences.implausible_jumps(tables.fixes(spark, folder), max_speed)


def daily_distance(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.daily_distance(tables.fixes(spark, folder))


def sampling_period_approx(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.sampling_period(tables.fixes(spark, folder))


def latest_position_per_vehicle(spark: SparkSession, folder: str) -> DataFrame:
    return quality.latest_position(tables.fixes(spark, folder))


def fixes_per_vehicle_quantiles_approx(spark: SparkSession, folder: str, probabilities=(0.5, 0.9, 0.99)) -> DataFrame:
    return quality.count_quantiles(tables.fixes(spark, folder), probabilities)


def conflicting_fixes(spark: SparkSession, folder: str) -> DataFrame:
    return quality.conflicting(tables.fixes(spark, folder))


def dedupe_fixes(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dedupe(tables.fixes(spark, folder))


def validate_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """Every fix tagged with the first rule it breaks; clean and quarantine
    tables are written under the checkpoint folder."""
    base = work_path(spark, "validate_fixes")
    tagged = quality.validate(tables.fixes(spark, folder))
    write_split(tagged, "reason", f"{base}/clean", f"{base}/quarantine")
    clean = spark.read.parquet(f"{base}/clean").withColumn("reason", F.lit(None).cast("string"))
    return clean.unionByName(spark.read.parquet(f"{base}/quarantine"))


def repartition_fixes(spark: SparkSession, folder: str, n: int | None = 16) -> DataFrame:
    """The fix table spread over exactly ``n`` partitions."""
    return repartition(tables.table(spark, folder, "fixes").select(*tables.FIX_COLUMNS), n)


# ----------------------------------------------------------- writing tables


def write_fixes_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Write fixes partitioned by UTC day; rows per written partition."""
    path = work_path(spark, "fixes_by_day")
    write_by_day(tables.fixes(spark, folder), path)
    return rows_per_day(spark, path)


def fixes_in_box(
    spark: SparkSession,
    folder: str,
    west: float = 116.3,
    south: float = 39.85,
    east: float = 116.4,
    north: float = 39.95,
    start: str = DEFAULT_START,
    end: str = "2024-03-12 00:00:00",
) -> DataFrame:
    """Store all fixes by place and time, then read those of one window from few files."""
    parse_bound(start), parse_bound(end)
    path = work_path(spark, "fixes_by_place")
    layout.write_by_place(tables.fixes(spark, folder), path)
    return layout.read_box(spark, path, west, south, east, north, start, end)


def upsert_track_store(spark: SparkSession, folder: str) -> DataFrame:
    """Store built from A, with B merged in by (id, ts); merged twice to show
    the merge is idempotent."""
    base = work_path(spark, "track_store")
    create_store(tables.fixes(spark, folder), f"{base}/store", "a")
    b = tables.fixes_b(spark, folder)
    merge_into_store(spark, b, f"{base}/store", "b")
    merge_into_store(spark, b, f"{base}/store", "b")
    return read_store(spark, f"{base}/store")


# -------------------------------------------------------------- point text


def ingest_point_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed fixes from raw point text; malformed lines go to a quarantine table."""
    base = work_path(spark, "point_lines")
    good, bad = _ingest(tables.point_lines(spark, folder))
    good.write.mode("overwrite").parquet(f"{base}/fixes")
    bad.write.mode("overwrite").parquet(f"{base}/quarantine")
    return spark.read.parquet(f"{base}/fixes")


def point_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw line that does not parse under its file's layout."""
    return _ingest(tables.point_lines(spark, folder))[1]


def _scan_points(spark: SparkSession, folder: str, layout: str, text_id: bool) -> DataFrame:
    return store_points(tables.point_lines(spark, folder), work_path(spark, f"{layout}_points"), layout, text_id)[0]


def scan_points_xy(spark: SparkSession, folder: str) -> DataFrame:
    """Lon-first point text as text id, time and point; malformed lines are
    stored beside them with their path and line number."""
    return _scan_points(spark, folder, "lonlat", text_id=True)


def scan_points_yx(spark: SparkSession, folder: str) -> DataFrame:
    """Lat-first point text as integer id, time and point (axes swapped);
    malformed lines are set aside as in :func:`scan_points_xy`."""
    return _scan_points(spark, folder, "latlon", text_id=False)


def join_point_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Lon-first and lat-first point fixes sharing id text and time text."""
    return _pairs(tables.point_lines(spark, folder))


def locate_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Lon-first point text located in zones, ordered by id then time."""
    return pipelines.locate_tracks(
        tables.point_lines(spark, folder),
        tables.zones(spark, folder),
        quarantine_path=work_path(spark, "locate_tracks_rejects"),
    )


def locate_tracks_in_interval(
    spark: SparkSession, folder: str, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """As :func:`locate_tracks`, restricted to [start, end], unordered."""
    parse_bound(start), parse_bound(end)
    return pipelines.locate_tracks(
        tables.point_lines(spark, folder),
        tables.zones(spark, folder),
        quarantine_path=work_path(spark, "locate_tracks_rejects"),
        start=start,
        end=end,
        ordered=False,
    )


# ------------------------------------------------------- single operations


def cached_zones(spark: SparkSession, folder: str) -> DataFrame:
    """The zone layer projected to id, rings and attributes, cached for reuse."""
    return tables.zones(spark, folder).select("zone_id", "rings", "metadata").cache()
