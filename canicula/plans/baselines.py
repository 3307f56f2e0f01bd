"""Thresholds beyond one series and one period: pooled over the whole ensemble,
for moving baseline periods, and repaired from an older archive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canicula.functions import period_label
from canicula.operators.ranks import pool_percentiles
from canicula.plans.thresholds import both_variables
from canicula.sources.observations import SERIES, SERIES_KEYS, gathered, with_series
from canicula.sources.sinks import Workspace
from canicula.sources.tables import read_observations, read_table

K = list(SERIES_KEYS)
PROBABILITIES = (0.9, 0.95, 0.98, 0.99)


def pooled_thresholds(spark: SparkSession, data_dir: str, probabilities: Sequence[float] = PROBABILITIES) -> DataFrame:
    """The absolute temperature and precipitation that match a percentile of
    the whole ensemble: all members, cells and days in one pool, wet days only
    for precipitation.  For runs that judge all cells by one fixed value."""
    pools = both_variables(spark, data_dir).select("event_kind", "value").checkpoint(eager=True)
    rows = pool_percentiles(pools, "event_kind", probabilities)
    return spark.createDataFrame([(kind, p, n, float(q)) for kind, p, n, q in rows], "event_kind STRING, percentile DOUBLE, n BIGINT, quant DOUBLE")


# Size of a year's sketch: thresholds of five merged years lie within about 0.3 % of their rank.
SKETCH_SIZE = 1024


def store_yearly_summaries(daily: DataFrame, workspace: Workspace, name: str = "yearly_summaries",
                           buckets: int | None = None) -> DataFrame:
    """One row per variable, member, cell and year: the number of values and a
    quantile sketch of them, which merges with those of other years.

    Stored in buckets by series, as daily values are gathered, so that neither
    writing nor merging moves a sketch.  ``buckets`` should grow with the table;
    it defaults to the session's shuffle partitions.
    """
    table = f"`{workspace.database}`.`{name}`"
    count = buckets or int(workspace.spark.conf.get("spark.sql.shuffle.partitions"))
    days = daily if SERIES in daily.columns else with_series(daily)
    days.groupBy(*gathered(days, ["event_kind", *K]), F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch")) \
        .write.bucketBy(count, SERIES).saveAsTable(table)
    return workspace.spark.table(table)


def thresholds_from_summaries(summaries: DataFrame, periods: Sequence[tuple[int, int]],
                              probabilities: Sequence[float] = PROBABILITIES) -> DataFrame:
    """Approximate thresholds of every period of years (first and last), from
    yearly summaries alone."""
    inside = F.array_compact(F.array(*[F.when(F.col("year").between(a, b), F.lit(period_label(a, 1, b, 12))) for a, b in periods]))
    years = [y for a, b in periods for y in (a, b)]
    merged = summaries.where(F.col("year").between(min(years), max(years))) \
        .withColumn("percentile_period", F.explode(inside)) \
        .groupBy(*gathered(summaries, ["event_kind", *K]), "percentile_period").agg(
            F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    levels = F.array(*[F.lit(float(p)) for p in probabilities])
    quants = F.arrays_zip(levels.alias("percentile"), F.kll_sketch_get_quantile_double("sketch", levels).alias("quant"))
    return merged.select("event_kind", *K, "percentile_period", "n", F.inline(quants).alias("percentile", "quant")) \
        .select("event_kind", *K, "percentile_period", "percentile", "n", "quant")


def moving_baseline_thresholds(spark: SparkSession, data_dir: str, first: int = 2006, last: int = 2015, years: int = 5,
                               workspace: Workspace | None = None) -> DataFrame:
    """Thresholds of every run of ``years`` years between ``first`` and
    ``last``.  The raw data is read once, for the yearly summaries."""
    summaries = store_yearly_summaries(both_variables(spark, data_dir), workspace or Workspace.fresh(spark))
    return thresholds_from_summaries(summaries, [(y, y + years - 1) for y in range(first, last - years + 2)])


TOLERANCE = 0.001   # degrees between an archived coordinate and the cell it means
BUCKET = 0.01       # degrees; not less than twice the tolerance


def nearest_cells(points: DataFrame, cells: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """For each ``lat`` and ``lon`` of ``points`` the cell that differs by at
    most ``tolerance`` degrees in both: ``cell_lat, cell_lon``.

    Cells meet points in buckets of a fine grid.  A point looks into the
    buckets that its surroundings reach, four at most, so this is a plain equi-join.
    """
    def reached(c: str):
        return F.array_distinct(F.array(F.floor((F.col(c) - tolerance) / BUCKET), F.floor((F.col(c) + tolerance) / BUCKET)))

    asked = points.select("lat", "lon").distinct() \
        .withColumn("_y", F.explode(reached("lat"))).withColumn("_x", F.explode(reached("lon")))
    held = cells.select(F.floor(F.col("lat") / BUCKET).alias("_y"), F.floor(F.col("lon") / BUCKET).alias("_x"),
                        F.col("lat").alias("cell_lat"), F.col("lon").alias("cell_lon"))
    off = [F.abs(F.col(c) - F.col(f"cell_{c}")) for c in ("lat", "lon")]
    return asked.join(held, ["_y", "_x"]).where((off[0] <= tolerance) & (off[1] <= tolerance)) \
        .groupBy("lat", "lon").agg(F.min(F.struct((off[0] + off[1]).alias("off"), "cell_lat", "cell_lon")).alias("c")) \
        .select("lat", "lon", "c.cell_lat", "c.cell_lon")


def repair_archive(archive: DataFrame, cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Usable rows of a threshold archive, one for each key, and the rows set
    aside with a ``reason``.

    Coordinates move onto the observed cell they mean, and probabilities lose
    their float noise.  Copies count once; a key with different thresholds is
    set aside whole.
    """
    columns = archive.columns
    key = [c for c in columns if c != "quant"]
    moved = archive.join(nearest_cells(archive, cells), ["lat", "lon"], "left") \
        .withColumn("reason", F.when(F.col("cell_lat").isNull(), "no observed cell")
                    .when(F.col("quant").isNull() | F.isnan("quant"), "no threshold"))
    usable = moved.where(F.col("reason").isNull()).withColumns(
        {"lat": F.col("cell_lat"), "lon": F.col("cell_lon"), "percentile": F.round("percentile", 2)}).select(*columns)
    # Copies combine before they move; a key's different thresholds are few.
    quants = usable.groupBy(*key, "quant").agg(F.count(F.lit(1)).alias("_rows")) \
        .groupBy(*key).agg(F.collect_list(F.struct("quant", "_rows")).alias("_q"))
    repaired = quants.where(F.size("_q") == 1).withColumn("quant", F.col("_q")[0]["quant"]).select(*columns)
    doubtful = quants.where(F.size("_q") > 1).select(*key, F.inline("_q")) \
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_rows")))).select(*columns, F.lit("different thresholds").alias("reason"))
    return repaired, moved.where(F.col("reason").isNotNull()).select(*columns, "reason").unionByName(doubtful)


def repair_threshold_archive(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Make archived thresholds usable for baseline comparisons.

    Writes the workspace tables ``threshold_archive`` and
    ``threshold_archive_set_aside``; returns the first.
    """
    ws = workspace or Workspace.fresh(spark)
    cells = read_observations(spark, data_dir, "trefhtmx").select("lat", "lon").distinct()
    repaired, aside = repair_archive(read_table(spark, data_dir, "threshold_archive"), cells)
    aside.write.mode("overwrite").saveAsTable(f"`{ws.database}`.`threshold_archive_set_aside`")
    repaired.write.mode("overwrite").saveAsTable(f"`{ws.database}`.`threshold_archive`")
    return spark.table(f"`{ws.database}`.`threshold_archive`")
