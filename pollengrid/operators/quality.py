"""Validation of forecast runs before they are served."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_SPECIES = 6
MIN_ROWS = 1000
MAX_SPECIES_LENGTH = 50

FORECAST_NOT_NULL = [
    "start_date",
    "load_timestamp",
    "constituent_type",
    "latitude",
    "longitude",
    "constituent_value",
    "forecast_time",
]


def species_count(df: DataFrame, col: str = "constituent_type") -> DataFrame:
    """Exact number of distinct species (case-sensitive text) and of rows."""
    return df.agg(
        F.count_distinct(F.col(col)).cast("long").alias("species"),
        F.count(F.lit(1)).cast("long").alias("rows"),
    )


def quality_gate(df: DataFrame, min_species: int = MIN_SPECIES, min_rows: int = MIN_ROWS,
                 col: str = "constituent_type") -> DataFrame:
    """One row: rows, species, passed and reason ('species' first, then 'rows')."""
    c = species_count(df, col)
    species_ok = F.col("species") >= F.lit(min_species)
    rows_ok = F.col("rows") >= F.lit(min_rows)
    return c.select(
        "rows",
        "species",
        (species_ok & rows_ok).alias("passed"),
        F.when(~species_ok, F.lit("species")).when(~rows_ok, F.lit("rows")).alias("reason"),
    )


def constraint_violations(df: DataFrame, not_null=FORECAST_NOT_NULL,
                          max_species_length: int = MAX_SPECIES_LENGTH) -> DataFrame:
    """One row per declared rule of the serving table, with the number of rows that
    break it (repeats counted); all rules are counted in a single pass."""
    rules = [(f"null_{c}", F.col(c).isNull()) for c in not_null]
    rules.append(("nan_constituent_value", F.isnan(F.col("constituent_value"))))
    rules.append(
        ("long_constituent_type", F.length(F.col("constituent_type")) > F.lit(max_species_length))
    )
    counts = df.agg(*[F.count_if(cond).cast("long").alias(name) for name, cond in rules])
    stacked = F.explode(
        F.array(*[F.struct(F.lit(name).alias("rule"), F.col(name).alias("violations")) for name, _ in rules])
    )
    return counts.select(stacked.alias("r")).select("r.rule", "r.violations")


def staged_run_verdict(df: DataFrame, min_species: int = MIN_SPECIES, min_rows: int = MIN_ROWS,
                       max_species_length: int = MAX_SPECIES_LENGTH) -> DataFrame:
    """The publication verdict of a conformed run in one aggregate: the count gate
    (species first, then rows) and then the constraints (a null or NaN value, a
    species name that is too long, a null key column). Coordinates that do not fit
    decimal(9,6) already failed while conforming."""
    key_cols = [c for c in FORECAST_NOT_NULL if c != "constituent_value"]
    null_key = F.lit(False)
    for c in key_cols:
        null_key = null_key | F.col(c).isNull()
    agg = df.agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_distinct("constituent_type").cast("long").alias("species"),
        F.count_if(F.col("constituent_value").isNull() | F.isnan("constituent_value")).alias("null_values"),
        F.count_if(F.length("constituent_type") > F.lit(max_species_length)).alias("long_species"),
        F.count_if(null_key).alias("null_keys"),
    )
    reason = (
        F.when(F.col("species") < min_species, F.lit("species"))
        .when(F.col("rows") < min_rows, F.lit("rows"))
        .when(F.col("null_values") > 0, F.lit("null_value"))
        .when(F.col("long_species") > 0, F.lit("long_constituent_type"))
        .when(F.col("null_keys") > 0, F.lit("null_key"))
    )
    return agg.select("rows", "species", reason.isNull().alias("passed"), reason.alias("reason"))
