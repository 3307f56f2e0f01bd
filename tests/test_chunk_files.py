"""Array stores as chunk files, against the same chunks in a table."""

import json
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from canicula.plans.cube import cube_rows
from canicula.sources import chunk_files
from canicula.sources.tables import read_table
from tests.compare import spark_rows
from tests.conftest import data_root


def test_a_range_of_days_opens_only_its_chunks(spark, tmp_path):
    folder, store = f"{data_root()}/sf0.1", str(tmp_path / "array")
    chunks, axes = read_table(spark, folder, "cube_chunks"), read_table(spark, folder, "cube_axes")
    chunk_files.write_store(chunks, axes, store)
    whole = chunk_files.read_days(spark, store, "TREFHTMX")
    assert whole.count() == cube_rows(chunks, axes, "TREFHTMX").count()

    outside = chunks.where("var_name = 'TREFHTMX' AND chunk_t = 2").first()
    with open(f"{store}/TREFHTMX/{outside.chunk_m}.2.{outside.chunk_y}.{outside.chunk_x}", "wb") as f:
        f.write(b"damaged for the test")
    found = chunk_files.read_days(spark, store, "TREFHTMX", 365, 1000)
    expected = cube_rows(chunks, axes, "TREFHTMX", 365, 1000).select("member_id", "time", "lat", "lon", "value")
    assert found.exceptAll(expected).isEmpty() and found.count() == expected.count() > 0
    assert len(found.inputFiles()) == chunks.where("var_name = 'TREFHTMX' AND chunk_t <= 1").count()
    with pytest.raises(Exception, match="buffer size"):
        chunk_files.read_days(spark, store, "TREFHTMX", 1030).count()


def test_stores_of_other_writers(spark, tmp_path):
    """Single precision, compressed, chunks of two members, no fill value, axes in two chunks."""
    def put(name, meta, **files):
        (tmp_path / name).mkdir()
        (tmp_path / name / ".zarray").write_text(json.dumps({"zarr_format": 2, "order": "C", "filters": None} | meta))
        for file, content in files.items():
            (tmp_path / name / file.replace("_", ".").strip(".")).write_bytes(content)

    for name, values, dtype in (("member_id", [5, 7, 9], ">i4"), ("time", [58, 59], ">i4"), ("lat", [1.5, 2.5], "<f8"), ("lon", [0.25], "<f8")):
        half = -(-len(values) // 2)
        pieces = [np.resize(values[k:k + half], half).astype(dtype).tobytes() for k in range(0, len(values), half)]
        put(name, {"shape": [len(values)], "chunks": [half], "dtype": dtype, "compressor": None}, **{f"_{k}": p for k, p in enumerate(pieces)})
    (tmp_path / "time" / ".zattrs").write_text('{"units": "days since 1990-01-01 00:00:00"}')
    data = np.arange(8, dtype="<f4").reshape(2, 2, 2, 1)
    data[0, 0, 0] = np.nan
    put("T", {"shape": [3, 2, 2, 1], "chunks": [2, 2, 2, 1], "dtype": "<f4", "compressor": {"id": "zlib", "level": 1}, "fill_value": None},
        _1_0_0_0=zlib.compress(data.tobytes()), _0_0_0_0=zlib.compress(data.tobytes()))
    _, rows = spark_rows(chunk_files.read_days(spark, str(tmp_path), "T", 1).withColumn("time", F.col("time").cast("string")))
    assert rows == sorted([(m, "1990-03-01 00:00:00", lat, 0.25, v) for m, v0 in ((5, 2), (7, 6), (9, 2)) for lat, v in ((1.5, v0), (2.5, v0 + 1))],
                          key=lambda r: tuple(map(str, r)))
