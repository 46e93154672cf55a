"""The shapefile source on files assembled by hand from the format description."""

import struct

import pytest

from trackjoin.sources.shapefile import read_polygons


def header(shape_type, words):
    return (struct.pack(">7i", 9994, 0, 0, 0, 0, 0, words) + struct.pack("<2i", 1000, shape_type)
            + struct.pack("<8d", 0, 0, 0, 0, 0, 0, 0, 0))


def polygon(rings, shape_type=5):
    pts = [p for r in rings for p in r]
    starts, k = [], 0
    for r in rings:
        starts.append(k)
        k += len(r)
    body = struct.pack("<i", shape_type) + struct.pack("<4d", 0, 0, 1, 1)
    body += struct.pack("<2i", len(rings), len(pts)) + struct.pack(f"<{len(starts)}i", *starts)
    return body + b"".join(struct.pack("<2d", x, y) for x, y in pts)


def write_set(base, contents, attrs=None, deleted=(), shx=True, width=12):
    records, index, offset = [], [], 50
    for n, c in enumerate(contents, start=1):
        records.append(struct.pack(">2i", n, len(c) // 2) + c)
        index.append(struct.pack(">2i", offset, len(c) // 2))
        offset += 4 + len(c) // 2
    with open(base + ".shp", "wb") as fh:
        fh.write(header(5, offset) + b"".join(records))
    if shx:
        with open(base + ".shx", "wb") as fh:
            fh.write(header(5, 50 + 4 * len(index)) + b"".join(index))
    if attrs is not None:
        out = struct.pack("<BBBBIHH20x", 3, 124, 1, 1, len(attrs), 32 + 32 + 1, 1 + width)
        out += b"name".ljust(11, b"\x00") + b"C" + b"\x00" * 4 + bytes([width % 256, width // 256]) + b"\x00" * 14 + b"\x0d"
        for i, a in enumerate(attrs):
            out += (b"*" if i in deleted else b" ") + a.encode("utf-8").ljust(width)
        with open(base + ".dbf", "wb") as fh:
            fh.write(out + b"\x1a")


SQUARE = [(0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 0.0), (0.0, 0.0)]
HOLE = [(0.2, 0.2), (0.8, 0.2), (0.8, 0.8), (0.2, 0.8), (0.2, 0.2)]


def test_pairing_survives_null_and_deleted(spark, tmp_path):
    contents = [polygon([SQUARE]), struct.pack("<i", 0), polygon([SQUARE, HOLE]), polygon([SQUARE], 15), polygon([SQUARE])]
    write_set(str(tmp_path / "parks"), contents, ["Öst  ", "null shape", "gone", "Zed", ""], deleted={2})
    write_set(str(tmp_path / "plain"), [polygon([SQUARE])], attrs=None, shx=False)
    rows = read_polygons(spark, str(tmp_path), records_per_task=2).collect()
    got = {(r["layer"], r["record"]): r for r in rows}
    assert set(got) == {("parks", 1), ("parks", 4), ("parks", 5), ("plain", 1)}
    assert got[("parks", 1)]["attributes"] == {"name": "Öst"}
    assert got[("parks", 4)]["attributes"] == {"name": "Zed"}
    assert got[("parks", 5)]["attributes"] == {"name": None}
    assert got[("plain", 1)]["attributes"] == {}
    assert [(p["x"], p["y"]) for p in got[("parks", 1)]["rings"][0]] == SQUARE


def test_text_wider_than_a_byte(spark, tmp_path):
    write_set(str(tmp_path / "wide"), [polygon([SQUARE])] * 2, ["ö" * 300, "b"], width=700)
    assert [r["attributes"]["name"] for r in read_polygons(spark, str(tmp_path)).collect()] == ["ö" * 300, "b"]


def test_splits_into_record_ranges(spark, tmp_path):
    write_set(str(tmp_path / "many"), [polygon([SQUARE])] * 10, [f"z{i}" for i in range(10)])
    df = read_polygons(spark, str(tmp_path), records_per_task=3)
    assert df.rdd.getNumPartitions() == 4
    assert sorted(r["record"] for r in df.collect()) == list(range(1, 11))


def test_layer_in_parts_by_address(spark, tmp_path):
    for part in ("a b", "c%20d"):
        (tmp_path / part).mkdir()
        write_set(str(tmp_path / part / "parks"), [polygon([SQUARE])], [part])
    for address in (f"file:{tmp_path}", f"file://{tmp_path}"):
        rows = read_polygons(spark, address).collect()
        assert sorted((r["layer"], r["attributes"]["name"]) for r in rows) == [("parks", "a b"), ("parks", "c%20d")]


def test_rejects_other_shape_types(spark, tmp_path):
    point = struct.pack("<i2d", 1, 0.5, 0.5)
    write_set(str(tmp_path / "points"), [point], ["p"])
    with pytest.raises(Exception, match="not a polygon"):
        read_polygons(spark, str(tmp_path)).collect()


def test_missing_folder(spark, tmp_path):
    with pytest.raises(Exception):
        read_polygons(spark, str(tmp_path / "absent")).collect()
