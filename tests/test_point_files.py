"""Point-text files: delimiters, coordinate order, ids, and malformed lines."""

import datetime as dt

import pytest

from trackjoin.sources.point_text import number_lines, read_lines, read_points


def test_delimiter_axis_and_rejects(spark, tmp_path):
    (tmp_path / "day").mkdir()
    (tmp_path / "day" / "a.txt").write_bytes(
        b"id | time | lat | lon\n7 | 2024-03-01 00:00:00 | 39.9 | 116.5 | 12\r\n\nx9|2024/03/01 00:00:01|39.8|116.4\n"
    )
    for sep, regex in (("|", False), (" *[|] *", True)):
        points, rejects = read_points(spark, str(tmp_path), sep, regex, "latlon")
        assert [tuple(r) for r in points.collect()] == [(7, dt.datetime(2024, 3, 1), 116.5, 39.9)]
        assert sorted((r["path"][-9:], r["line_no"], r["line"]) for r in rejects.collect()) == [
            ("day/a.txt", 1, "id | time | lat | lon"),
            ("day/a.txt", 3, ""),
            ("day/a.txt", 4, "x9|2024/03/01 00:00:01|39.8|116.4"),
        ]
    points, rejects = read_points(spark, str(tmp_path), "|", axis_order="latlon", text_id=True, partitions=3)
    assert sorted(r["id"] for r in points.collect()) == ["7", "x9"] and rejects.count() == 2


def test_line_numbers_go_on_across_splits(spark, tmp_path):
    for name in ("a", "b"):
        (tmp_path / f"{name}.txt").write_text("".join(f"{n}\n" for n in range(1, 5001)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_lines(spark, str(tmp_path))
        assert lines.rdd.getNumPartitions() > 8
        numbered = number_lines(lines.where("line % 7 = 0"), lines)
        assert numbered.where("line_no = line").count() == numbered.count() == 2 * (5000 // 7)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_missing_path_and_bad_order(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_points(spark, str(tmp_path / "absent"), ",")
    with pytest.raises(ValueError):
        read_points(spark, str(tmp_path), ",", axis_order="yx")
