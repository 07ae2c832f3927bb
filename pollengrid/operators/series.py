"""Per-grid-point forecast analytics: species lookup, activity, peaks, bands,
ranking and time series.

Everything here is computed once per grid point, never once per request: requests
join the per-point results afterwards. The forecast is hash-partitioned by grid point
once, and the de-duplication, the per-species aggregate and the per-point ranking all
reuse that partitioning, so the forecast is shuffled a single time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollengrid.functions.time import local_time, valid_time
from pollengrid.functions.values import clip_floor, log_bound, nan_to_null, severity_band

CELL = ["latitude", "longitude"]
CELL_SPECIES = ["latitude", "longitude", "constituent_type"]
ACTIVE_FLOOR = 1.0
ACTIVE_MIN_HOURS = 10


def with_species(df: DataFrame, dim: DataFrame, col: str = "constituent_type") -> DataFrame:
    """Add display_name, low, medium, high and known. An unknown key keeps itself as
    its display name and gets null thresholds. The dimension is the fixed species
    list, so it is broadcast."""
    d = dim.withColumnRenamed("display_name", "_dn")
    return (
        df.join(F.broadcast(d), col, "left")
        .withColumn("known", F.col("_dn").isNotNull())
        .withColumn("display_name", F.coalesce(F.col("_dn"), F.col(col)))
        .drop("_dn")
    )


def species_lookup(forecast: DataFrame, dim: DataFrame) -> DataFrame:
    """One row per distinct species key of the forecast with its display name,
    thresholds and whether the key is known."""
    keys = forecast.select("constituent_type").distinct()
    return with_species(keys, dim).select(
        "constituent_type", "display_name", "low", "medium", "high", "known"
    )


def cell_samples(forecast: DataFrame) -> DataFrame:
    """Distinct forecast rows (an exact stored repeat counts once), hash-partitioned
    by grid point for the per-point work that follows."""
    return forecast.repartition(*CELL).dropDuplicates()


def species_activity(samples: DataFrame, floor: float = ACTIVE_FLOOR,
                     min_hours: int = ACTIVE_MIN_HOURS) -> DataFrame:
    """Per grid point and species: hours_above (samples strictly above `floor`; null
    and NaN never count) and active (hours_above >= min_hours, over the whole
    horizon, not necessarily consecutive). Expects distinct samples."""
    v = nan_to_null(F.col("constituent_value"))
    return samples.groupBy(*CELL_SPECIES).agg(
        F.count_if(v > F.lit(floor)).cast("long").alias("hours_above")
    ).withColumn("active", F.col("hours_above") >= F.lit(min_hours))


def species_summary(samples: DataFrame, dim: DataFrame, floor: float = ACTIVE_FLOOR,
                    min_hours: int = ACTIVE_MIN_HOURS) -> DataFrame:
    """Per grid point and species: hours_above, active, peak (maximum of the values
    raised to `floor`, nulls ignored), display name, thresholds, band of the peak,
    log-scale chart bound and rank (active first, then display name in code-point
    order). Expects distinct samples."""
    v = nan_to_null(F.col("constituent_value"))
    agg = samples.groupBy(*CELL_SPECIES).agg(
        F.count_if(v > F.lit(floor)).cast("long").alias("hours_above"),
        F.max(clip_floor(v, floor)).alias("peak"),
    )
    named = with_species(agg, dim)
    w = Window.partitionBy(*CELL).orderBy(
        F.col("active").desc(), F.col("display_name").asc(), F.col("constituent_type").asc()
    )
    return (
        named.withColumn("active", F.col("hours_above") >= F.lit(min_hours))
        .withColumn("band", severity_band(F.col("peak"), F.col("low"), F.col("medium"), F.col("high")))
        .withColumn("log_bound", log_bound(F.col("peak"), F.col("high")))
        .withColumn("rank", F.row_number().over(w))
    )


def species_peak(forecast: DataFrame, dim: DataFrame, floor: float = ACTIVE_FLOOR) -> DataFrame:
    """Per grid point and species: the floor-clipped peak and the chart bound. A
    maximum needs no de-duplication, so the aggregate combines map-side."""
    agg = forecast.groupBy(*CELL_SPECIES).agg(
        F.max(clip_floor(F.col("constituent_value"), floor)).alias("peak")
    )
    return with_species(agg, dim).select(
        *CELL_SPECIES, "peak", log_bound(F.col("peak"), F.col("high")).alias("log_bound")
    )


def cell_activity_map(summary: DataFrame) -> DataFrame:
    """Per grid point: number of active species and the rank-1 species with its peak
    and band. Runs on the summary's grid-point partitioning, without a shuffle."""
    lead = F.struct("constituent_type", "display_name", "peak", "band")
    agg = summary.groupBy(*CELL).agg(
        F.count_if(F.col("active")).cast("long").alias("active_species"),
        F.min_by(lead, F.col("rank")).alias("_lead"),
    )
    return agg.select(
        *CELL,
        "active_species",
        F.col("_lead.constituent_type").alias("leading_type"),
        F.col("_lead.display_name").alias("leading_name"),
        F.col("_lead.peak").alias("leading_peak"),
        F.col("_lead.band").alias("leading_band"),
    )


def series_collect(samples: DataFrame) -> DataFrame:
    """Per grid point and species, its distinct samples as an array of
    (valid_time, value) ordered by time, then value with nulls first. A series is one
    run's horizon, so each array is small and bounded."""
    pt = F.struct(
        valid_time(F.col("start_date"), F.col("forecast_time")).alias("valid_time"),
        nan_to_null(F.col("constituent_value")).alias("value"),
    )
    return samples.groupBy(*CELL_SPECIES).agg(F.sort_array(F.collect_list(pt)).alias("points"))


def forecast_bands(forecast: DataFrame, dim: DataFrame) -> DataFrame:
    """Rows per species and severity band of each stored value (null band for a
    missing value or an unknown species)."""
    named = with_species(forecast, dim)
    band = severity_band(F.col("constituent_value"), F.col("low"), F.col("medium"), F.col("high"))
    return named.groupBy("constituent_type", band.alias("band")).agg(
        F.count(F.lit(1)).cast("long").alias("rows")
    )


def time_range(samples: DataFrame) -> DataFrame:
    """Per grid point, the first and last valid time of its samples."""
    vt = valid_time(F.col("start_date"), F.col("forecast_time"))
    return samples.groupBy(*CELL).agg(F.min(vt).alias("first_time"), F.max(vt).alias("last_time"))


def ordered_samples(samples: DataFrame) -> DataFrame:
    """Distinct samples with valid_time, clipped value and `ord`, their position in
    the grid point's series ordered by valid time (UTC), species, then value with
    nulls first. The order depends only on the grid point, so it is computed once per
    point and shared by every request for that point."""
    vt = valid_time(F.col("start_date"), F.col("forecast_time"))
    val = clip_floor(F.col("constituent_value"))
    w = Window.partitionBy(*CELL).orderBy(
        F.col("valid_time").asc(), F.col("constituent_type").asc(), F.col("value").asc_nulls_first()
    )
    return (
        samples.withColumn("valid_time", vt)
        .withColumn("value", val)
        .withColumn("ord", F.row_number().over(w))
    )


def zone_times(zones: DataFrame, times: DataFrame, zone_col: str = "timezone") -> DataFrame:
    """Local wall time of every instant of `times` in every zone of `zones` (null, empty or
    unknown zones give the UTC time). Both are dimensions of distinct rows; the result is their
    product by definition."""
    return zones.select(zone_col).crossJoin(times.select("valid_time")).select(
        zone_col, "valid_time", local_time(F.col("valid_time"), F.col(zone_col)).alias("local_time")
    )
