"""Jobs whose rows are not fully fixed, checked against brute force in DuckDB."""

import math
from collections import defaultdict

from tests.compare import duck
from trackjoin.operators.copresence import connected_components
from trackjoin.plans import batch


def test_track_store_keys_and_winner(spark, sf001):
    got = batch.upsert_track_store(spark, sf001).collect()
    con = duck(sf001)
    keys, in_b = con.execute("""
        SELECT count(*), count(*) FILTER (WHERE in_b) FROM (
          SELECT id, ts, bool_or(src = 'b') AS in_b
          FROM (SELECT id, ts, 'a' AS src FROM fixes UNION ALL SELECT id, ts, 'b' FROM fixes_b)
          WHERE id IS NOT NULL AND ts IS NOT NULL GROUP BY id, ts)""").fetchall()[0]
    assert len(got) == keys
    assert len({(r["id"], r["ts"]) for r in got}) == keys
    assert sum(1 for r in got if r["source"] == "b") == in_b
    b_pos = defaultdict(list)
    for i, t, lon, lat in con.execute(
        "SELECT id, epoch_us(ts), lon, lat FROM fixes_b WHERE id IS NOT NULL AND ts IS NOT NULL"
    ).fetchall():
        b_pos[(i, t)].append((lon, lat))

    def same(u, v):
        return u == v or (u is not None and v is not None and u != u and v != v)

    for r in got:
        if r["source"] == "b":
            cands = b_pos[(r["id"], round(r["ts"].timestamp() * 1_000_000))]
            assert any(same(lo, r["lon"]) and same(la, r["lat"]) for lo, la in cands)


def test_latest_position_is_a_row_at_last_time(spark, sf001):
    got = {r["id"]: r for r in batch.latest_position_per_vehicle(spark, sf001).collect()}
    con = duck(sf001)
    last = dict(con.execute(
        "SELECT id, epoch_us(max(ts)) FROM fixes WHERE id IS NOT NULL AND ts IS NOT NULL GROUP BY id").fetchall())
    assert set(got) == set(last)
    for i, r in got.items():
        assert round(r["last_ts"].timestamp() * 1_000_000) == last[i]


def test_quantiles_within_rank_bound(spark, sf001):
    counts = sorted(c for (c,) in duck(sf001).execute(
        "SELECT count(*) FROM fixes WHERE id IS NOT NULL GROUP BY id").fetchall())
    n = len(counts)
    for r in batch.fixes_per_vehicle_quantiles_approx(spark, sf001).collect():
        ranks = [i + 1 for i, c in enumerate(counts) if c == r["value"]]
        assert ranks and min(abs(k - r["p"] * n) for k in ranks) <= 0.01 * n + 1


def test_distinct_estimate_within_bound(spark, sf001):
    exact = {r["zone_id"]: r["vehicles"] for r in batch.zone_fix_counts(spark, sf001).collect() if r["fixes"] > 0}
    est = {r["zone_id"]: r["vehicles_est"] for r in batch.zone_distinct_vehicles_approx(spark, sf001).collect()}
    assert set(est) == set(exact)
    for z, e in est.items():
        assert abs(e - exact[z]) <= 0.05 * exact[z] + 1


def test_sampling_period_median_rank(spark, sf001):
    rows = duck(sf001).execute("""
        WITH i AS (SELECT DISTINCT id, ts FROM fixes WHERE id IS NOT NULL AND ts IS NOT NULL)
        SELECT id, (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY id ORDER BY ts))) / 1e6 AS g FROM i""").fetchall()
    gaps = defaultdict(list)
    for i, g in rows:
        if g is not None:
            gaps[i].append(g)
    got = {r["id"]: r for r in batch.sampling_period_approx(spark, sf001).collect()}
    assert set(got) == set(gaps)
    for i, r in got.items():
        gs = sorted(gaps[i])
        assert r["gaps"] == len(gs)
        ranks = [k + 1 for k, g in enumerate(gs) if math.isclose(g, r["median_gap"], abs_tol=1e-9)]
        assert ranks and min(abs(k - 0.5 * len(gs)) for k in ranks) <= 0.01 * len(gs) + 1


def test_components_against_union_find(spark):
    edges = [(1, 2), (2, 3), (10, 11), (4, 5), (5, 6), (6, 4), (20, 3), (7, 7)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r["id"]: r["group_id"] for r in connected_components(df).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    want = {v: find(v) for a, b in edges if a != b for v in (a, b)}
    assert got == want


def test_convoys_are_components_of_frequent_meetings(spark, sf001):
    meet = batch.co_present_vehicles(spark, sf001).groupBy("id_a", "id_b").sum("instants").collect()
    links = [(r[0], r[1]) for r in meet if r[2] >= 3]
    got = {r["id"]: (r["group_id"], r["group_size"]) for r in batch.convoy_groups(spark, sf001).collect()}
    members = {v for e in links for v in e}
    assert set(got) == members
    for a, b in links:
        assert got[a][0] == got[b][0]
