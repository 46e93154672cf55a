"""trackjoin: GPS trajectory joins on Spark.

Loads vehicle fixes (object id, instant, position) from delimited text, raw
point-text lines and Parquet, loads polygon layers from shapefile folders, and
answers questions about them with plain Spark DataFrame plans:

* which fixes of two trajectory sources share an object and an instant,
* which polygons (zones) contain each fix,
* which fixes fall inside user-typed time intervals,
* per-object sequences: entries, dwells, transitions, gaps, jumps, distance.

Every operator is a function from DataFrames to a DataFrame, so plans compose
and Catalyst optimises them end to end.
"""

__version__ = "0.1.0"
