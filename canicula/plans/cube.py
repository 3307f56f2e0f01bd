"""The chunked four-dimensional array store: (member, time, lat, lon).

Each stored chunk is one row holding a flat array of values in row-major
(time, lat, lon) order for one member.  Flattening is a ``posexplode`` of
the chunk array plus index arithmetic; positions map to coordinates through
the small axis table (a fixed number of rows per axis), broadcast to the
exploding tasks.  Chunk filters on variable and time range run before the
explode and reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canicula.functions import CUBE_FILL_VALUE
from canicula.functions.columns import noleap_day_to_timestamp
from canicula.operators.components import linked_groups
from canicula.operators.events import Percentiles, detect
from canicula.plans.extremes import event_days
from canicula.plans.summaries import cell_metrics
from canicula.sources.sinks import new_run_path
from canicula.sources.tables import read_table

# Chunk shape (member, time, lat, lon) of the store.
CHUNK_T, CHUNK_Y, CHUNK_X = 512, 8, 8


def axis(axes: DataFrame, name: str, out: str) -> DataFrame:
    return F.broadcast(axes.where(F.col("axis") == name)
                       .select(F.col("position").alias(f"{out}_pos"), F.col("value").alias(out)))


def cube_rows(chunks: DataFrame, axes: DataFrame, var_name: str | None = None,
              time_start: int | None = None, time_end: int | None = None) -> DataFrame:
    """Long rows ``var_name, member_id, time, lat, lon, value`` of the store.

    Elements outside the time axis (padding of the last time chunk), fill
    values and NaN are dropped.  ``time_start``/``time_end`` select time
    positions, end excluded; chunks holding none of them are skipped before
    they are exploded.
    """
    if var_name is not None:
        chunks = chunks.where(F.col("var_name") == var_name)
    if time_start is not None:
        chunks = chunks.where(F.col("chunk_t") >= int(time_start) // CHUNK_T)
    if time_end is not None:
        chunks = chunks.where(F.col("chunk_t") <= (int(time_end) - 1) // CHUNK_T)
    per = CHUNK_Y * CHUNK_X
    el = chunks.select("var_name", "chunk_m", "chunk_t", "chunk_y", "chunk_x",
                       F.posexplode("values").alias("k", "value"))
    el = el.where(F.col("value").isNotNull() & ~F.isnan("value") & (F.col("value") != F.lit(CUBE_FILL_VALUE)))
    el = el.select(
        "var_name", "value",
        F.col("chunk_m").alias("m_pos"),
        (F.col("chunk_t") * CHUNK_T + F.floor(F.col("k") / per)).cast("int").alias("t_pos"),
        (F.col("chunk_y") * CHUNK_Y + F.floor(F.col("k") / CHUNK_X) % CHUNK_Y).cast("int").alias("y_pos"),
        (F.col("chunk_x") * CHUNK_X + F.col("k") % CHUNK_X).cast("int").alias("x_pos"))
    if time_start is not None:
        el = el.where(F.col("t_pos") >= int(time_start))
    if time_end is not None:
        el = el.where(F.col("t_pos") < int(time_end))
    out = (el.join(axis(axes, "member_id", "member_value"), F.col("m_pos") == F.col("member_value_pos"))
             .join(axis(axes, "time", "time_value"), F.col("t_pos") == F.col("time_value_pos"))
             .join(axis(axes, "lat", "lat"), F.col("y_pos") == F.col("lat_pos"))
             .join(axis(axes, "lon", "lon"), F.col("x_pos") == F.col("lon_pos")))
    return out.select("var_name", F.col("member_value").cast("int").alias("member_id"),
                      noleap_day_to_timestamp(F.col("time_value")).alias("time"),
                      "lat", "lon", "value")


def cube_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the whole array store into long rows."""
    return cube_rows(read_table(spark, data_dir, "cube_chunks"), read_table(spark, data_dir, "cube_axes"))


def cube_time_slice(spark: SparkSession, data_dir: str, var_name: str = "TREFHTMX",
                    start: int = 500, end: int = 1500) -> DataFrame:
    """One variable for time positions ``start`` up to but excluding ``end``."""
    rows = cube_rows(read_table(spark, data_dir, "cube_chunks"), read_table(spark, data_dir, "cube_axes"),
                     var_name=var_name, time_start=start, time_end=end)
    return rows.select("member_id", "time", "lat", "lon", "value")


def cube_extremes(spark: SparkSession, data_dir: str, p: float = 0.98, min_duration: int = 3) -> DataFrame:
    """Heat-wave days of every member and cell of the array store, each series
    against its own exact percentile, on Gregorian dates."""
    rows = cube_rows(read_table(spark, data_dir, "cube_chunks"), read_table(spark, data_dir, "cube_axes"),
                     var_name="TREFHTMX")
    daily = rows.select("member_id", "lat", "lon", "time", F.to_date("time").alias("date"), "value")
    det = detect(daily, ["member_id", "lat", "lon"], Percentiles((p,)), min_duration=min_duration)
    ev = event_days(det)
    return ev.select("member_id", "lat", "lon", "time_list", "climate_index", "quant", "frequence",
                     "mean_climate_index", "group_id", "single_event_dur", "total_duration")


def heat_wave_footprints(spark: SparkSession, data_dir: str, p: float = 0.9, min_duration: int = 3) -> DataFrame:
    """Whole heat waves in space and time, with their extent, length and strength.

    An event of one cell belongs together with an event of a neighbouring cell
    if they share a day, and so on along any chain.  Neighbours are one
    position apart on one axis; the longitudes close to a ring.
    """
    axes = read_table(spark, data_dir, "cube_axes")
    rows = cube_rows(read_table(spark, data_dir, "cube_chunks"), axes, var_name="TREFHTMX")
    daily = rows.select("member_id", "lat", "lon", "time", F.to_date("time").alias("date"), "value")
    keys = ["member_id", "lat", "lon"]
    events = detect(daily, keys, Percentiles((p,)), min_duration=min_duration).events_with_ids(order=keys)
    days = events.join(axis(axes, "lat", "lat"), "lat").join(axis(axes, "lon", "lon"), "lon") \
        .select(*keys, "date", "value", "lat_pos", "lon_pos", F.col("group_id").alias("event")).checkpoint()

    ring = axes.where("axis = 'lon'").agg(F.max("position") + 1).first()[0] or 1
    beside = F.array(F.struct((F.col("lat_pos") + 1).alias("lat_pos"), F.col("lon_pos")),
                     F.struct(F.col("lat_pos"), F.pmod(F.col("lon_pos") + 1, F.lit(ring)).alias("lon_pos")))
    here = days.select("member_id", "date", F.col("event").alias("a"), F.inline(beside).alias("lat_pos", "lon_pos"))
    there = days.select("member_id", "date", F.col("event").alias("b"), "lat_pos", "lon_pos")
    links = here.join(there, ["member_id", "date", "lat_pos", "lon_pos"]).select("a", "b")

    waves = days.join(linked_groups(links), F.col("event") == F.col("node"), "left") \
        .withColumn("wave", F.coalesce("group", "event")) \
        .withColumn("on_date", F.count(F.lit(1)).over(Window.partitionBy("wave", "date")))  # no more than the grid has cells
    start = F.min(F.struct("date", "lat", "lon"))
    return waves.groupBy("member_id", "wave").agg(
        start.alias("start"), F.max("date").alias("end_date"), F.count_distinct("lat", "lon").alias("cells"),
        F.count(F.lit(1)).alias("cell_days"), F.max("on_date").alias("max_cells"),
        F.avg("value").alias("mean_value"), F.max("value").alias("max_value")).select(
        "member_id", F.col("start.date").alias("start_date"), F.col("start.lat").alias("start_lat"),
        F.col("start.lon").alias("start_lon"), "end_date", "cells", "cell_days", "max_cells", "mean_value", "max_value")


# Half the distance between neighbouring positions of the grid, in degrees.
HALF_LAT, HALF_LON = 90 / 383, 0.3125
LEAST_OVERLAP = 1e-9  # degrees; less is rounding


def box_shares(axes: DataFrame, name: str, half: float, origin: float, step: float) -> DataFrame:
    """Where the grid's cells and the boxes of a coarser grid overlap along one
    axis: ``name``, the box's lower edge, and the overlap's ``low`` and ``high``."""
    low, high = F.col(name) - half, F.col(name) + half
    if name == "lat":
        low, high = F.greatest(low, F.lit(-90.0)), F.least(high, F.lit(90.0))
    box = F.sequence(F.floor((low - origin) / step), F.floor((high - origin) / step))
    edge = F.col("box") * step + origin
    return axes.where(F.col("axis") == name).select(F.col("value").alias(name)).distinct() \
        .select(name, F.explode(box).alias("box")) \
        .select(name, edge.alias(f"box_{name}"), F.greatest(low, edge).alias("low"), F.least(high, edge + step).alias("high")) \
        .where(F.col("high") - F.col("low") > LEAST_OVERLAP)


def regrid(rows: DataFrame, axes: DataFrame, step: float = 2.5) -> DataFrame:
    """Daily fields on a grid of ``step`` by ``step`` degrees, counted from the
    south pole and the zero meridian.

    A box's value is the mean of the cells that overlap it, weighted by the
    area they share; ``coverage`` is the share of the box that cells with a
    value cover.  ``step`` has to divide 180.  The overlaps are worked out once
    for each position of the grid, not for each value.
    """
    if 180 / step % 1:
        raise ValueError(f"boxes of {step} degrees do not fill the globe")
    heights = box_shares(axes, "lat", HALF_LAT, -90.0, step) \
        .select("lat", "box_lat", (F.sin(F.radians("high")) - F.sin(F.radians("low"))).alias("height"))
    widths = box_shares(axes, "lon", HALF_LON, 0.0, step) \
        .select("lon", F.pmod("box_lon", F.lit(360.0)).alias("box_lon"), F.radians(F.col("high") - F.col("low")).alias("width"))
    shared = rows.join(F.broadcast(heights), "lat").join(F.broadcast(widths), "lon").withColumn("area", F.col("height") * F.col("width"))
    boxes = shared.groupBy("var_name", "member_id", "time", "box_lat", "box_lon").agg(
        F.sum(F.col("value") * F.col("area")).alias("weighted"), F.sum("area").alias("area"), F.min("value").alias("least"), F.max("value").alias("most"))
    whole = (F.sin(F.radians(F.col("box_lat") + step)) - F.sin(F.radians("box_lat"))) * F.radians(F.lit(float(step)))
    # Rounding must not carry a mean beyond the values it is taken from.
    mean = F.greatest("least", F.least("most", F.col("weighted") / F.col("area")))
    return boxes.select("var_name", "member_id", "time", "box_lat", "box_lon", mean.alias("mean_value"), (F.col("area") / whole).alias("coverage"))


def regrid_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """All daily fields of the array store on a 2.5-degree grid, to compare the
    ensemble with models that are coarser."""
    return regrid(cube_to_rows(spark, data_dir), read_table(spark, data_dir, "cube_axes"))


METRICS = ("frequency", "total_duration", "intensity")


def on_grid(metrics: DataFrame, axes: DataFrame) -> DataFrame:
    """Metrics with their positions on the grid, null where an axis lacks the
    exact value.  A value that an axis holds twice has its first position."""
    for name in ("member_id", "lat", "lon"):
        places = axes.where(F.col("axis") == name).groupBy(F.col("value").alias(f"{name}_at")).agg(F.min("position").alias(f"{name}_pos"))
        metrics = metrics.join(F.broadcast(places), F.col(name).cast("double") == F.col(f"{name}_at"), "left").drop(f"{name}_at")
    return metrics


def metric_chunks(placed: DataFrame, names: tuple[str, ...] = METRICS) -> DataFrame:
    """Chunks of the array store from metrics with grid positions: one row for
    each metric, member and block of cells that holds any value."""
    y, x = F.col("lat_pos"), F.col("lon_pos")
    cells = placed.select(
        F.col("member_id_pos").cast("int").alias("chunk_m"), F.floor(y / CHUNK_Y).cast("int").alias("chunk_y"), F.floor(x / CHUNK_X).cast("int").alias("chunk_x"),
        (y % CHUNK_Y * CHUNK_X + x % CHUNK_X).cast("int").alias("place"), *[F.col(n).cast("double").alias(n) for n in names])
    keys = ["chunk_m", "chunk_y", "chunk_x"]
    # A chunk has at most CHUNK_Y * CHUNK_X cells.
    blocks = cells.groupBy(*keys).agg(*[F.map_from_entries(F.collect_list(F.struct("place", n))).alias(n) for n in names])
    named = F.explode(F.array(*[F.struct(F.lit(n).alias("var_name"), F.col(n).alias("cells")) for n in names]))
    every = F.sequence(F.lit(0), F.lit(CHUNK_Y * CHUNK_X - 1))
    return blocks.select(*keys, named.alias("m")).select(
        "m.var_name", *keys, F.transform(every, lambda k: F.coalesce(F.col("m.cells")[k], F.lit(CUBE_FILL_VALUE))).alias("values"))


def metrics_to_cube(spark: SparkSession, data_dir: str, left_out_path: str | None = None) -> DataFrame:
    """Every member's heat-wave metrics as chunks on the full grid, the form from
    which maps are drawn.

    Metrics without a position on the grid are written to ``left_out_path``, by
    default a new folder under the output root.
    """
    placed = on_grid(cell_metrics(spark, data_dir), read_table(spark, data_dir, "cube_axes")).checkpoint()
    known = F.col("member_id_pos").isNotNull() & F.col("lat_pos").isNotNull() & F.col("lon_pos").isNotNull()
    placed.where(~known).write.parquet(left_out_path or new_run_path(spark, "metrics-off-grid"))
    return metric_chunks(placed.where(known))
