"""Polygon layers from folders of shapefiles, read by a partitioned Spark data source.

A shapefile set is ``name.shp`` (geometry), ``name.shx`` (record offsets),
``name.dbf`` (attributes, paired with shapes by record position) and an
optional ``name.cpg`` naming the text encoding. Layout per the ESRI Shapefile
Technical Description (1998): a 100-byte header, then records with an 8-byte
big-endian header and little-endian content.

Planning lists the folder, subfolders included, on the driver and cuts each file
into record ranges using the size of its ``.shx``, so one large file is read by
many tasks; each task seeks straight to its records. Null shapes and deleted
attribute rows are skipped without shifting the pairing. Polygon types 5, 15 and
25 are read (Z and M values are ignored); any other shape type is an error.

The folder is a path that every executor mounts, or an address that Arrow opens
(``file:/``, ``hdfs://``, ``s3://``, ``gs://``).
"""

from __future__ import annotations

import os
import struct
import sys
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = (
    "layer string, record bigint, "
    "rings array<array<struct<x:double,y:double>>>, attributes map<string,string>"
)
POLYGON_TYPES = {5, 15, 25}
NULL_SHAPE = 0
HEADER_BYTES = 100


class ShapefileError(ValueError):
    """A file that is not a readable polygon shapefile."""


@dataclass
class RecordRange(InputPartition):
    """Records ``first`` to ``stop`` (all, without an index) of one shapefile set."""

    files: dict[str, str]
    first: int
    stop: int | None
    encoding: str


def storage_of(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address, and the path within it."""
    if folder.startswith("file:"):
        folder = "/" + folder[len("file:") :].lstrip("/")
    return fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), os.path.abspath(folder))


def _shapefile_sets(folder: str) -> list[dict[str, fs.FileInfo]]:
    """The files of every set below ``folder``, by lower-case extension."""
    storage, path = storage_of(folder)
    if storage.get_file_info(path).type != fs.FileType.Directory:
        raise FileNotFoundError(f"no shapefile folder at {folder}")
    sets: dict[str, dict[str, fs.FileInfo]] = {}
    for info in storage.get_file_info(fs.FileSelector(path, recursive=True)):
        if info.is_file:
            base, extension = os.path.splitext(info.path)
            sets.setdefault(base, {})[extension.lower()] = info
    return [files for _, files in sorted(sets.items()) if ".shp" in files]


def _check_header(buf: bytes, path: str) -> int:
    if len(buf) < HEADER_BYTES or struct.unpack(">i", buf[0:4])[0] != 9994:
        raise ShapefileError(f"{path} is not a shapefile")
    return struct.unpack("<i", buf[32:36])[0]


def _decode_polygon(content: bytes, path: str, number: int) -> list[list[tuple[float, float]]] | None:
    if len(content) < 4:
        raise ShapefileError(f"{path}: record {number} is truncated")
    shape_type = struct.unpack("<i", content[0:4])[0]
    if shape_type == NULL_SHAPE:
        return None
    if shape_type not in POLYGON_TYPES:
        raise ShapefileError(f"{path}: record {number} has shape type {shape_type}, not a polygon")
    if len(content) < 44:
        raise ShapefileError(f"{path}: record {number} is truncated")
    nparts, npoints = struct.unpack("<ii", content[36:44])
    need = 44 + 4 * nparts + 16 * npoints
    if nparts < 0 or npoints < 0 or len(content) < need:
        raise ShapefileError(f"{path}: record {number} is truncated")
    starts = list(struct.unpack(f"<{nparts}i", content[44 : 44 + 4 * nparts]))
    coords = struct.unpack(f"<{2 * npoints}d", content[44 + 4 * nparts : need])
    bounds = starts + [npoints]
    rings = []
    for k in range(nparts):
        lo, hi = bounds[k], bounds[k + 1]
        rings.append([(coords[2 * i], coords[2 * i + 1]) for i in range(lo, hi)])
    return rings


class _Dbf:
    """Random access to the rows of a dBASE table."""

    def __init__(self, storage: fs.FileSystem, path: str, encoding: str):
        self.fh = storage.open_input_file(path)
        head = self.fh.read(32)
        if len(head) < 32:
            raise ShapefileError(f"{path} is not a dBASE file")
        self.rows, self.header_len, self.row_len = struct.unpack("<IHH", head[4:12])
        self.encoding = encoding
        self.fields = []
        offset = 1
        while True:
            desc = self.fh.read(32)
            if not desc or desc[0] == 0x0D:
                break
            name = desc[:11].split(b"\x00", 1)[0].decode("ascii", "replace").strip()
            kind = chr(desc[11])
            # Text fields may be wider than a byte tells; the next one continues it.
            width = desc[16] + (256 * desc[17] if kind == "C" else 0)
            self.fields.append((name, kind, offset, width))
            offset += width

    def row(self, i: int) -> dict[str, str | None] | None:
        """Attributes of row ``i`` (0-based); None when the row is deleted."""
        if i >= self.rows:
            return {}
        self.fh.seek(self.header_len + i * self.row_len)
        raw = self.fh.read(self.row_len)
        if len(raw) < self.row_len or raw[0:1] == b"*":
            return None
        out: dict[str, str | None] = {}
        for name, kind, offset, width in self.fields:
            text = raw[offset : offset + width].decode(self.encoding, "replace")
            text = text.strip() if kind in "NFLD" else text.rstrip(" \x00")
            out[name] = text if text != "" else None
        return out

    def close(self) -> None:
        self.fh.close()


class ShapefileReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.folder = options.get("path")
        self.per_task = int(options.get("recordsPerTask", "20000"))
        self.encoding = options.get("encoding", "utf-8")

    def partitions(self):
        storage, _ = storage_of(self.folder)
        parts = []
        for found in _shapefile_sets(self.folder):
            files = {extension: info.path for extension, info in found.items()}
            encoding = self.encoding
            if ".cpg" in files:
                with storage.open_input_file(files[".cpg"]) as cpg:
                    encoding = cpg.read().decode("ascii", "ignore").strip() or encoding
            if ".shx" not in files:
                parts.append(RecordRange(files, 0, None, encoding))
                continue
            records = max((found[".shx"].size - HEADER_BYTES) // 8, 0)
            for first in range(0, max(records, 1), self.per_task):
                parts.append(RecordRange(files, first, min(first + self.per_task, records), encoding))
        return parts

    def read(self, partition: RecordRange):
        storage, _ = storage_of(self.folder)
        files = partition.files
        path = files[".shp"]
        layer = os.path.splitext(os.path.basename(path))[0]
        dbf = _Dbf(storage, files[".dbf"], partition.encoding) if ".dbf" in files else None
        try:
            with storage.open_input_file(path) as shp:
                _check_header(shp.read(HEADER_BYTES), path)
                for i, content in self._records(storage, shp, partition):
                    rings = _decode_polygon(content, path, i + 1)
                    if rings is None:
                        continue
                    attrs = dbf.row(i) if dbf is not None else {}
                    if attrs is None:
                        continue
                    yield (layer, i + 1, [[{"x": x, "y": y} for x, y in r] for r in rings], attrs)
        finally:
            if dbf is not None:
                dbf.close()

    @staticmethod
    def _records(storage: fs.FileSystem, shp, partition: RecordRange):
        if partition.stop is None:
            # No index: walk the whole file in one task.
            i = 0
            while True:
                head = shp.read(8)
                if len(head) < 8:
                    return
                _, words = struct.unpack(">ii", head)
                content = shp.read(2 * words)
                yield i, content
                i += 1
        with storage.open_input_file(partition.files[".shx"]) as shx:
            shx.seek(HEADER_BYTES + 8 * partition.first)
            index = shx.read(8 * (partition.stop - partition.first))
        for k in range(len(index) // 8):
            offset, words = struct.unpack(">ii", index[8 * k : 8 * k + 8])
            shp.seek(2 * offset + 8)
            yield partition.first + k, shp.read(2 * words)


class ShapefileDataSource(DataSource):
    """``spark.read.format("shapefile").load(folder)``: one row per polygon record."""

    @classmethod
    def name(cls) -> str:
        return "shapefile"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema):
        return ShapefileReader(self.options)


def register(spark: SparkSession) -> None:
    """Make the ``shapefile`` format available in this session.

    The module is pickled by value so executors need not have this package
    installed.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(ShapefileDataSource)


def read_polygons(
    spark: SparkSession,
    folder: str,
    records_per_task: int = 20000,
    encoding: str = "utf-8",
    cache: bool = False,
) -> DataFrame:
    """Read every shapefile set below ``folder``: layer, record, rings, attributes.

    Sets of one name in different subfolders belong to one layer; ``record``
    counts within its file.

    With ``cache`` the decoded layer is kept in executor memory for reuse by
    several joins; the caller unpersists it.
    """
    register(spark)
    df = (
        spark.read.format("shapefile")
        .option("recordsPerTask", str(records_per_task))
        .option("encoding", encoding)
        .load(folder)
    )
    return df.cache() if cache else df
