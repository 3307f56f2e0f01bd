"""Array stores as folders of chunk files, in the Zarr format, version 2.

A store holds one folder for each array: variables with the dimensions member,
time, lat and lon, and one array of coordinates for each of these.  A chunk's
file is named by its place along the dimensions, such as ``0.3.12.7``; chunks
without a file hold only fill values.

Reading a range of days lists a variable's folder and opens only the files
whose chunks the range touches, spread over all tasks by Spark.  It works on
any file system that Spark reads.  Writing needs a folder that all executors
have mounted.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canicula.functions import CUBE_FILL_VALUE
from canicula.functions.columns import noleap_day_to_timestamp
from canicula.session import ship_code

DIMENSIONS = ("member_id", "time", "lat", "lon")
# How to unpack each compressor's chunks; gzip differs from zlib in its header only.
UNPACK = {None: bytes, "zlib": zlib.decompress, "gzip": lambda packed: zlib.decompress(packed, 31)}


def _json(spark: SparkSession, path: str) -> dict:
    """A small metadata file.  Spark's own readers pass over names with a leading dot."""
    jvm = spark.sparkContext._jvm
    name = jvm.org.apache.hadoop.fs.Path(path)
    stream = name.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(name)
    try:
        return json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _array(spark: SparkSession, path: str) -> dict:
    """An array's description; fails on forms that are not read here."""
    meta = _json(spark, f"{path}/.zarray")
    packed = (meta.get("compressor") or {}).get("id")
    if packed not in UNPACK or meta.get("filters") or meta.get("order", "C") != "C" or meta.get("dimension_separator", ".") != ".":
        raise ValueError(f"array {path} is stored in a form that is not supported: {meta}")
    return meta


def _values(meta: dict, content: bytes) -> np.ndarray:
    raw = UNPACK[(meta.get("compressor") or {}).get("id")](content)
    return np.frombuffer(raw, np.dtype(meta["dtype"])).reshape(meta["chunks"])


def read_coordinates(spark: SparkSession, store: str) -> dict[str, np.ndarray]:
    """The coordinates of each dimension: one number for each place on the grid."""
    found = {}
    for name in DIMENSIONS:
        meta = _array(spark, f"{store}/{name}")
        parts = spark.read.format("binaryFile").load(f"{store}/{name}").select("path", "content").collect()
        parts.sort(key=lambda r: int(r.path.rsplit("/", 1)[1]))
        found[name] = np.concatenate([_values(meta, r.content) for r in parts]).astype(float)[:meta["shape"][0]]
    return found


def read_days(spark: SparkSession, store: str, variable: str, start: int = 0, end: int | None = None) -> DataFrame:
    """``member_id, time, lat, lon, value`` of one variable for time positions
    ``start`` up to but excluding ``end``; fill values and NaN are left out."""
    ship_code()
    meta, axes = _array(spark, f"{store}/{variable}"), read_coordinates(spark, store)
    since = re.match(r"days since (\d+)-0?1-0?1", _json(spark, f"{store}/time/.zattrs")["units"])
    if not since:
        raise ValueError(f"time of {store} does not count days from a 1 January")
    end = min(meta["shape"][1], meta["shape"][1] if end is None else int(end))
    size, fill = meta["chunks"], meta.get("fill_value")
    touched = ",".join(str(t) for t in range(int(start) // size[1], -(-end // size[1])))
    files = spark.read.format("binaryFile").option("pathGlobFilter", f"*.{{{touched}}}.*.*").load(f"{store}/{variable}")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                first = [int(n) * s for n, s in zip(path.rsplit("/", 1)[1].split("."), size)]
                chunk = _values(meta, content.as_py())
                there = ~np.isnan(chunk) if fill is None else ~np.isnan(chunk) & (chunk != fill)
                places = [p + f for p, f in zip(np.nonzero(there), first)]
                inside = (places[1] >= start) & (places[1] < end)
                for place, name in zip(places, DIMENSIONS):
                    inside &= place < len(axes[name])
                columns = [pa.array(axes[name][place[inside]]) for place, name in zip(places, DIMENSIONS)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(chunk[there][inside].astype(float))], names=[*DIMENSIONS, "value"])

    found = files.select("path", "content").mapInArrow(rows, "member_id double, time double, lat double, lon double, value double")
    return found.select(F.col("member_id").cast("int").alias("member_id"), noleap_day_to_timestamp(F.col("time"), int(since[1])).alias("time"),
                        "lat", "lon", "value")


def _write(path: str, content: bytes) -> None:
    """Write a file whole or not at all, so that a task can be repeated."""
    part = f"{path}.{uuid.uuid4().hex}"
    with open(part, "wb") as f:
        f.write(content)
    os.replace(part, path)


def write_store(chunks: DataFrame, axes: DataFrame, path: str, chunk_shape: tuple[int, ...] = (1, 512, 8, 8)) -> None:
    """Write a table of chunks (``var_name, chunk_m, chunk_t, chunk_y, chunk_x,
    values``) and its axes (``axis, position, value, units``) as a store.

    ``path`` is a new folder that the driver and all executors have mounted.
    Every chunk becomes a file of its own, written by the task that holds it.
    """
    ship_code()
    os.makedirs(path)
    grid = {}
    for r in axes.orderBy("axis", "position").collect():  # one row for each place on the grid
        grid.setdefault(r.axis, ([], r.units))[0].append(r.value)

    def describe(name: str, shape: list[int], size: list[int], attributes: dict) -> None:
        os.makedirs(f"{path}/{name}")
        _write(f"{path}/{name}/.zarray", json.dumps({
            "zarr_format": 2, "shape": shape, "chunks": size, "dtype": "<f8", "compressor": None, "fill_value": CUBE_FILL_VALUE,
            "order": "C", "filters": None}).encode())
        _write(f"{path}/{name}/.zattrs", json.dumps(attributes).encode())

    _write(f"{path}/.zgroup", b'{"zarr_format": 2}')
    for name in DIMENSIONS:
        values, units = grid[name]
        describe(name, [len(values)], [len(values)], {"_ARRAY_DIMENSIONS": [name], "units": units})
        _write(f"{path}/{name}/0", np.array(values, "<f8").tobytes())
    for (name,) in chunks.select("var_name").distinct().collect():
        describe(name, [len(grid[d][0]) for d in DIMENSIONS], list(chunk_shape), {"_ARRAY_DIMENSIONS": list(DIMENSIONS)})

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = zip(*[batch.column(c).to_pylist() for c in ("var_name", "chunk_m", "chunk_t", "chunk_y", "chunk_x")])
            for (name, *place), values in zip(places, batch.column("values")):
                _write(f"{path}/{name}/{'.'.join(map(str, place))}", values.values.to_numpy(zero_copy_only=False).astype("<f8").tobytes())
            yield pa.RecordBatch.from_arrays([pa.array([len(batch)], pa.int64())], names=["written"])

    chunks.select("var_name", "chunk_m", "chunk_t", "chunk_y", "chunk_x", "values").mapInArrow(save, "written long").agg(F.sum("written")).collect()
