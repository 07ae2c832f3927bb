"""Value cleaning and classification of concentrations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pollengrid.model import FALLBACK_HIGH


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.col(x)


def nan_to_null(v) -> Column:
    """NaN is a missing reading, not a number: turn it into null."""
    return F.nanvl(_c(v), F.lit(None).cast("double"))


def is_missing(v) -> Column:
    """True for a null or NaN reading."""
    return _c(v).isNull() | F.isnan(_c(v))


def clip_floor(v, floor: float = 1.0) -> Column:
    """Raise values below `floor` to `floor`; null and NaN become null."""
    x = nan_to_null(v)
    return F.when(x < F.lit(floor), F.lit(float(floor))).otherwise(x)


def severity_band(v, low, medium, high) -> Column:
    """Low / Medium / High / Very High with inclusive upper edges; null for a missing
    value or a species without thresholds."""
    x = nan_to_null(v)
    lo, me, hi = _c(low), _c(medium), _c(high)
    return (
        F.when(x.isNull() | lo.isNull() | me.isNull() | hi.isNull(), F.lit(None).cast("string"))
        .when(x <= lo, F.lit("Low"))
        .when(x <= me, F.lit("Medium"))
        .when(x <= hi, F.lit("High"))
        .otherwise(F.lit("Very High"))
    )


def log_bound(peak, high) -> Column:
    """Upper bound of the log-scale chart: max(ceil(log10(5 * high)), ceil(log10(peak))),
    with 200 as `high` for a species without thresholds; a null peak leaves the first
    term alone."""
    floor_term = F.ceil(F.log10(F.lit(5.0) * F.coalesce(_c(high), F.lit(FALLBACK_HIGH)).cast("double")))
    peak_term = F.when(_c(peak) > 0, F.ceil(F.log10(_c(peak))))
    return F.greatest(floor_term, peak_term).cast("int")
