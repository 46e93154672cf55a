"""Each job equals its reference SQL, run in DuckDB over the same tables."""

import pytest

from tests.compare import assert_close_rows, assert_same_rows, duck, duck_rows, spark_rows
from trackjoin.plans import batch
from trackjoin.plans import reference_sql as R

CASES = {
    "fixes_in_time_range": (batch.fixes_in_time_range, R.FIXES_IN_DEFAULT_RANGE),
    "time_interval": (batch.time_interval, R.TYPED_INTERVALS),
    "join_time_range": (batch.join_time_range_all, R.FIXES_IN_INTERVALS),
    "interval_fix_counts": (batch.interval_fix_counts, R.FIX_COUNTS_PER_INTERVAL),
    "join_within": (batch.join_within_all, R.FIXES_IN_ZONES),
    "join_within_interval": (batch.join_within_interval, R.FIXES_IN_ZONES_DEFAULT_RANGE),
    "located_by_id": (batch.located_by_id, R.FIX_ZONE_IDS),
    "located_by_time": (batch.located_by_time, R.FIX_ZONE_IDS),
    "located_by_id_time": (batch.located_by_id_time, R.FIXES_IN_ZONES),
    "cached_zones": (batch.cached_zones, "SELECT zone_id, rings, metadata FROM zones"),
    "first_located_rows": (batch.first_located_rows, R.FIRST_LOCATED_ROWS),
    "label_neighborhood": (batch.label_neighborhood, R.FIX_ZONE_NAMES),
    "fix_zone_membership": (batch.fix_zone_membership, R.ZONES_PER_FIX),
    "fixes_outside_zones": (batch.fixes_outside_zones, R.FIXES_IN_NO_ZONE),
    "overlapping_zone_fixes": (batch.overlapping_zone_fixes, R.FIXES_IN_SEVERAL_ZONES),
    "locate_fixes_b": (batch.locate_fixes_b, R.FIXES_B_IN_ZONES),
    "zone_fix_counts": (batch.zone_fix_counts, R.FIX_COUNTS_PER_ZONE),
    "zone_visits_per_vehicle": (batch.zone_visits_per_vehicle, R.ZONE_VISITS_PER_VEHICLE),
    "hourly_zone_counts": (batch.hourly_zone_counts, R.HOURLY_ZONE_COUNTS),
    "busiest_zones_per_interval": (batch.busiest_zones_per_interval, R.BUSIEST_ZONES_PER_INTERVAL),
    "zone_layer_summary": (batch.zone_layer_summary, R.ZONE_LAYER_SUMMARY),
    "zone_entries": (batch.zone_entries, R.ZONE_ENTRIES),
    "zone_dwells": (batch.zone_dwells, R.ZONE_DWELLS),
    "zone_transition_counts": (batch.zone_transition_counts, R.ZONE_TRANSITION_COUNTS),
    "co_present_vehicles": (batch.co_present_vehicles, R.CO_PRESENT_VEHICLES),
    "colocated_pairs_in_zone": (batch.colocated_pairs_in_zone, R.COLOCATED_PAIRS_IN_ZONE),
    "zone_disagreement": (batch.zone_disagreement, R.ZONE_DISAGREEMENT),
    "match_tracks_in_interval": (batch.match_tracks_in_interval, R.PAIRS_IN_DEFAULT_RANGE),
    "match_offsets": (batch.match_offsets, R.PAIR_OFFSETS),
    "join_fixes_broadcast": (batch.join_fixes_broadcast, R.PAIRS_ON_ID_AND_TIME),
    "unmatched_fixes_a": (batch.unmatched_fixes_a, R.UNMATCHED_A),
    "unmatched_fixes_b": (batch.unmatched_fixes_b, R.UNMATCHED_B),
    "match_rate_per_vehicle": (batch.match_rate_per_vehicle, R.MATCH_RATE),
    "match_within_tolerance": (batch.match_within_tolerance, R.PAIRS_WITHIN_ONE_SECOND),
    "identify_unlabelled_fixes": (batch.identify_unlabelled_fixes, R.OBJECTS_NEAR_UNLABELLED_FIXES),
    "vehicle_trips": (batch.vehicle_trips, R.TRIPS_BETWEEN_SILENCES),
    "vehicle_extent": (batch.vehicle_extent, R.VEHICLE_EXTENT),
    "tracking_gaps": (batch.tracking_gaps, R.TRACKING_GAPS),
    "implausible_jumps": (batch.implausible_jumps, R.IMPLAUSIBLE_JUMPS),
    "daily_distance": (batch.daily_distance, R.DAILY_DISTANCE),
    "trajectory_paths": (batch.trajectory_paths, R.TRAJECTORY_PATHS),
    "conflicting_fixes": (batch.conflicting_fixes, R.CONFLICTING_FIXES),
    "dedupe_fixes": (batch.dedupe_fixes, R.DISTINCT_FIXES),
    "validate_fixes": (batch.validate_fixes, R.VALIDATED_FIXES),
    "repartition_fixes": (batch.repartition_fixes, R.ALL_FIXES),
    "write_fixes_by_day": (batch.write_fixes_by_day, R.ROWS_PER_DAY),
    "ingest_point_lines": (batch.ingest_point_lines, R.POINT_LINES_TYPED),
    "point_line_rejects": (batch.point_line_rejects, R.POINT_LINES_REJECTED),
    "scan_points_xy": (batch.scan_points_xy, R.POINTS_LONLAT),
    "scan_points_yx": (batch.scan_points_yx, R.POINTS_LATLON),
    "join_point_pairs": (batch.join_point_pairs, R.POINT_TEXT_PAIRS),
    "locate_tracks": (batch.locate_tracks, R.LONLAT_POINTS_IN_ZONES),
    "locate_tracks_in_interval": (batch.locate_tracks_in_interval, R.LONLAT_POINTS_IN_ZONES_DEFAULT_RANGE),
}


# Distances go through different trigonometric code paths; compare them with
# a relative tolerance instead of digit by digit.
DISTANCE_JOBS = {"match_offsets", "implausible_jumps", "daily_distance", "identify_unlabelled_fixes", "vehicle_trips"}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, sf001, name):
    job, sql = CASES[name]
    if name in DISTANCE_JOBS:
        got = spark_rows(job(spark, sf001), 17)
        want = duck_rows(duck(sf001), sql, 17)
        assert_close_rows(got, want)
        return
    got = spark_rows(job(spark, sf001))
    want = duck_rows(duck(sf001), sql)
    assert_same_rows(got, want)
