"""Delimited fix readers: positional schema, header switch, axis order, bad fields."""

import datetime as dt

from trackjoin.sources.delimited import read_fixes, read_table

UTC = dt.timezone.utc


def write(path, text):
    path.write_text(text)
    return str(path)


def test_positional_schema_and_bad_fields(spark, tmp_path):
    p = write(tmp_path / "a.csv", "tid,date,long,lat\n1,2024-03-01 00:00:00,116.5,39.9\nx,2024/03/01 00:00:00,NaN,\n")
    rows = read_fixes(spark, p).collect()
    assert rows[0]["id"] == 1 and rows[0]["ts"] == dt.datetime(2024, 3, 1) and rows[0]["lon"] == 116.5
    # A field that does not parse is null in that column only.
    assert rows[1]["id"] is None and rows[1]["ts"] is None and rows[1]["lat"] is None
    assert rows[1]["lon"] != rows[1]["lon"]


def test_header_switch_keeps_first_fix(spark, tmp_path):
    p = write(tmp_path / "b.csv", "1,2024-03-01 00:00:00,116.5,39.9\n2,2024-03-01 00:00:01,116.6,39.8\n")
    assert read_fixes(spark, p).count() == 1
    assert read_fixes(spark, p, header=False).count() == 2


def test_lat_first_tab_file(spark, tmp_path):
    p = write(tmp_path / "c.tsv", "ID\tTIMESTAMP\tLAT\tLONG\n7\t2024-03-01 00:00:00.250\t39.9\t116.5\n")
    r = read_fixes(spark, p, sep="\t", axis_order="latlon").first()
    assert (r["lon"], r["lat"]) == (116.5, 39.9)
    assert r["ts"] == dt.datetime(2024, 3, 1, 0, 0, 0, 250000)


def test_wrong_delimiter_gives_null_rows(spark, tmp_path):
    p = write(tmp_path / "d.csv", "tid;date;long;lat\n1;2024-03-01 00:00:00;116.5;39.9\n")
    r = read_fixes(spark, p).first()
    assert (r["id"], r["ts"], r["lon"], r["lat"]) == (None, None, None, None)


def test_inferred_types(spark, tmp_path):
    p = write(tmp_path / "e.csv", "NUM,DATE\n5000000000,2024-03-01 00:00:00\n7,2024-03-02 00:00:00\n")
    assert read_table(spark, p).schema.simpleString() == "struct<NUM:bigint,DATE:timestamp>"
