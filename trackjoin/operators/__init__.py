"""DataFrame operators: zone joins, interval joins, trajectory pairing,
per-object sequences, zone analytics, data quality and table writers."""
