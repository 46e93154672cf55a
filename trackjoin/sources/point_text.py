"""Raw point text: one fix per line, layout chosen by the file's folder.

:func:`read_points` reads files of any delimiter and coordinate order. Tables
of lines keep each line's file path: lines under ``lonlat/`` hold
``id;timestamp;x;y``, those under ``latlon/`` hold ``id,timestamp,y,x``. Lines
are parsed with column expressions only, so parsing runs inside generated code
and malformed lines are kept aside with their path and line number instead of
failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackjoin.functions.geometry import make_point
from trackjoin.functions.text import drop_final_cr, field, parse_decimal, parse_int_id, split_fields, strip_blanks
from trackjoin.functions.timeparse import parse_timestamp
from trackjoin.operators.tracks import repartition

# Layout of each top-level folder: delimiter and whether x (longitude) comes first.
LAYOUTS = {"lonlat": (";", True), "latlon": (",", False)}


def layout_of(path: Column) -> Column:
    """The first segment of a relative file path."""
    return F.split(path, "/", 2)[0]


def parse_fields(lines: DataFrame, parts: Column, x_first: Column) -> DataFrame:
    """Parse split lines; ``parts`` holds a line's fields, ``x_first`` their axis order.

    Adds ``id_text`` (field 1 trimmed), ``id`` (that text as a 64-bit integer,
    null if it is not one), ``ts_text`` (field 2 trimmed), ``ts``, ``lon``,
    ``lat``, and two flags: ``parsed`` (at least four fields, a valid time and
    two finite coordinates) and ``well_formed`` (``parsed`` and an integer id).
    Fields after the fourth are ignored. Nothing is dropped.
    """
    df = lines.withColumn("__parts", parts)
    p = F.col("__parts")
    a, b = parse_decimal(field(p, 2)), parse_decimal(field(p, 3))
    fields = F.struct(
        strip_blanks(field(p, 0)).alias("id_text"),
        parse_int_id(field(p, 0)).alias("id"),
        strip_blanks(field(p, 1)).alias("ts_text"),
        parse_timestamp(field(p, 1)).alias("ts"),
        F.when(x_first, a).otherwise(b).alias("lon"),
        F.when(x_first, b).otherwise(a).alias("lat"),
        F.coalesce(F.size(p) >= 4, F.lit(False)).alias("__enough"),
    )
    # A one-row generator keeps the parsed fields computed once: filters on
    # them cannot be pushed below it and re-run the parsing.
    df = df.select(*lines.columns, F.inline(F.array(fields)))
    parsed = (
        F.col("__enough")
        & F.col("ts").isNotNull()
        & F.col("lon").isNotNull()
        & F.col("lat").isNotNull()
    )
    return df.withColumn("parsed", parsed).withColumn(
        "well_formed", parsed & F.col("id").isNotNull()
    ).drop("__enough")


def parse_point_lines(
    lines: DataFrame,
    path: str = "path",
    line: str = "line",
    layouts: dict[str, tuple[str, bool]] | None = None,
) -> DataFrame:
    """Parse each line by the layout named by its path's first segment.

    Adds the columns of :func:`parse_fields`.
    """
    layouts = layouts or LAYOUTS
    text = drop_final_cr(F.col(line))
    kind = layout_of(F.col(path))
    parts, x_first = F.lit(None), F.lit(None)
    for name, (sep, first) in layouts.items():
        parts = F.when(kind == name, split_fields(text, sep)).otherwise(parts)
        x_first = F.when(kind == name, F.lit(first)).otherwise(x_first)
    return parse_fields(lines, parts, x_first)


def ingest_point_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into typed fixes and a quarantine of malformed lines.

    Returns ``(fixes, rejects)``: fixes are ``path, line_no, id, ts, lon, lat``;
    rejects are ``path, line_no, line`` as stored. Together they hold every line.
    """
    parsed = parse_point_lines(lines)
    good = parsed.where("well_formed").select("path", "line_no", "id", "ts", "lon", "lat")
    bad = parsed.where(~F.col("well_formed")).select("path", "line_no", "line")
    return good, bad


def _tagged_points(lines: DataFrame, layout: str, text_id: bool) -> DataFrame:
    """Every line of one layout as a point fix, ``accepted`` or not."""
    parsed = parse_point_lines(lines.where(layout_of(F.col("path")) == layout))
    return parsed.select(
        "path",
        "line_no",
        F.col("id_text" if text_id else "id").alias("id"),
        "ts",
        make_point("lon", "lat").alias("point"),
        "line",
        F.coalesce(F.col("parsed" if text_id else "well_formed"), F.lit(False)).alias("accepted"),
    )


_POINT, _REJECT = ["path", "line_no", "id", "ts", "point"], ["path", "line_no", "line"]


def points_xy(lines: DataFrame, layout: str = "lonlat", text_id: bool = True) -> tuple[DataFrame, DataFrame]:
    """Point fixes from one layout's lines: ``path, line_no, id, ts, point``.

    With ``text_id`` the id is field 1 trimmed, kept as text, and any id is
    accepted; otherwise it must be a 64-bit integer. Returns (points, rejects).
    """
    tagged = _tagged_points(lines, layout, text_id)
    return tagged.where("accepted").select(*_POINT), tagged.where("not accepted").select(*_REJECT)


def store_points(lines: DataFrame, path: str, layout: str = "lonlat", text_id: bool = True) -> tuple[DataFrame, DataFrame]:
    """As :func:`points_xy`, with both results stored under ``path`` by parsing each line once."""
    tagged = _tagged_points(lines, layout, text_id)
    tagged = tagged.withColumn("line", F.when(~F.col("accepted"), F.col("line")))
    kinds = tagged.drop("accepted").schema
    tagged.withColumn("accepted", F.col("accepted").cast("int")).write.partitionBy("accepted").parquet(path)
    stored = lines.sparkSession.read.schema(kinds.add("accepted", "integer")).parquet(path)
    return stored.where("accepted = 1").select(*_POINT), stored.where("accepted = 0").select(*_REJECT)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path``, nested folders included.

    Columns: ``line`` (only a line feed ends one), ``path`` (the full file
    path), and ``split`` and ``row``, from which :func:`number_lines` derives line
    numbers. A missing path raises an error.
    """
    return (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", True)
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("value").alias("line"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("row"),
        )
    )


def number_lines(some: DataFrame, every: DataFrame) -> DataFrame:
    """``some`` of the lines in ``every`` with ``line_no``, counted from 1 in each file.

    A large file is read in splits by several tasks; counting the lines of each
    split first tells where the numbers of the next one start.
    """
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (
        every.groupBy("path", "split")
        .agg(F.min("row").alias("__first"), F.count(F.lit(1)).alias("__n"))
        .select("path", "split", "__first", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    )
    number = F.col("__before") + F.col("row") - F.col("__first") + 1
    return some.join(splits, ["path", "split"]).withColumn("line_no", number).drop(
        "split", "row", "__first", "__before"
    )


def read_points(
    spark: SparkSession,
    path: str,
    sep: str,
    regex: bool = False,
    axis_order: str = "lonlat",
    text_id: bool = False,
    partitions: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Fixes from headerless text files: fields are id, time and two coordinates.

    ``sep`` is literal text, or a regular expression with ``regex``;
    ``axis_order`` is ``lonlat`` or ``latlon``. Ids are 64-bit integers, or any
    text with ``text_id``. ``partitions`` spreads the lines before parsing.
    Returns ``(points, rejects)``: ``id, ts, lon, lat`` and the malformed lines
    as ``path, line_no, line``. Together they hold every line.
    """
    if axis_order not in ("lonlat", "latlon"):
        raise ValueError(f"axis_order must be 'lonlat' or 'latlon', got {axis_order!r}")
    lines = read_lines(spark, path)
    parts = split_fields(drop_final_cr(F.col("line")), sep, regex)
    parsed = parse_fields(repartition(lines, partitions), parts, F.lit(axis_order == "lonlat"))
    ok, name = ("parsed", "id_text") if text_id else ("well_formed", "id")
    points = parsed.where(ok).select(F.col(name).alias("id"), "ts", "lon", "lat")
    rejects = number_lines(parsed.where(~F.col(ok)).select(*lines.columns), lines)
    return points, rejects.select("path", "line_no", "line")


def join_point_pairs(lines: DataFrame) -> DataFrame:
    """Pair lon-first and lat-first fixes sharing id text and raw time text.

    The first side is the lon-first files, the second the lat-first files; the
    same instant written in another style does not match. Returns
    ``id, point, right_id, right_point``; m x n rows for repeated keys.
    """
    parsed = parse_point_lines(lines).where("parsed")
    kind = layout_of(F.col("path"))
    a = parsed.where(kind == "lonlat").select(
        F.col("id_text").alias("id"), F.col("ts_text").alias("__at"), make_point("lon", "lat").alias("point")
    )
    b = parsed.where(kind == "latlon").select(
        F.col("id_text").alias("right_id"), F.col("ts_text").alias("__bt"),
        make_point("lon", "lat").alias("right_point"),
    )
    return a.join(b, (F.col("id") == F.col("right_id")) & (F.col("__at") == F.col("__bt"))).select(
        "id", "point", "right_id", "right_point"
    )
