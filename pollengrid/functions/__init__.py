"""Column functions: every one is a native Spark expression, so it stays inside
whole-stage code generation and needs no Python on the executors."""

from pollengrid.functions.geo import haversine_km, min_distance_outside_km
from pollengrid.functions.text import (
    clean_query,
    name_key,
    or_default,
    prefix_match,
    suggestion_label,
    time_label,
)
from pollengrid.functions.time import (
    local_time,
    local_time_known,
    reference_time,
    utc_offset_hours,
    utc_offset_label,
    valid_time,
    zone_or_utc,
)
from pollengrid.functions.values import (
    clip_floor,
    is_missing,
    log_bound,
    nan_to_null,
    severity_band,
)

__all__ = [
    "clean_query",
    "clip_floor",
    "haversine_km",
    "is_missing",
    "local_time",
    "local_time_known",
    "log_bound",
    "min_distance_outside_km",
    "name_key",
    "nan_to_null",
    "or_default",
    "prefix_match",
    "reference_time",
    "severity_band",
    "suggestion_label",
    "time_label",
    "utc_offset_hours",
    "utc_offset_label",
    "valid_time",
    "zone_or_utc",
]
