"""Globally ordered jobs deliver rows in the stated order."""

import datetime as dt

from trackjoin.plans import batch

LOW = dt.datetime(1900, 1, 1)


def key_id(r):
    return (r["id"] is not None, r["id"] or 0)


def key_ts(r):
    return (r["ts"] is not None, r["ts"] or LOW)


def test_orders(spark, sf001):
    by_id = batch.located_by_id(spark, sf001).collect()
    assert [key_id(r) for r in by_id] == sorted(key_id(r) for r in by_id)
    by_time = batch.located_by_time(spark, sf001).collect()
    assert [key_ts(r) for r in by_time] == sorted(key_ts(r) for r in by_time)
    assert any(r["ts"].year == 1980 for r in by_time if r["ts"] is not None)
    both = batch.located_by_id_time(spark, sf001).collect()
    keys = [(key_id(r), key_ts(r)) for r in both]
    assert keys == sorted(keys)
    text = batch.locate_tracks(spark, sf001).collect()
    tkeys = [(r["id"], r["ts"]) for r in text]
    assert tkeys == sorted(tkeys)
    top = batch.first_located_rows(spark, sf001).collect()
    assert len(top) == 20 and [tuple(r) for r in top] == sorted(tuple(r) for r in top)
