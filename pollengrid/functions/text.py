"""Text handling for place names and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.col(x)


def clean_query(q) -> Column:
    """Request text with white space trimmed at both ends (tabs and newlines too)."""
    return F.regexp_replace(_c(q), r"^\s+|\s+$", "")


def name_key(name) -> Column:
    """Case-folded lookup key of a name; accents are kept."""
    return F.lower(_c(name))


def prefix_match(col, q, min_len: int = 2) -> Column:
    """Case-insensitive literal prefix test; text shorter than `min_len` matches
    nothing, and % and _ are ordinary characters."""
    qq = _c(q)
    return (F.length(qq) >= min_len) & F.startswith(F.lower(_c(col)), F.lower(qq))


def or_default(col, default) -> Column:
    """The value, or `default` when it is null or empty."""
    d = default if isinstance(default, Column) else F.lit(default)
    return F.coalesce(F.nullif(_c(col), F.lit("")), d)


def suggestion_label(name, country_code) -> Column:
    """'<name>, <country_code>' as the suggestion list shows it."""
    return F.concat(_c(name), F.lit(", "), _c(country_code))


def time_label(name, offset_label) -> Column:
    """'<name> Local Time (<offset>)', the axis label of a local-time chart."""
    return F.concat(_c(name), F.lit(" Local Time ("), _c(offset_label), F.lit(")"))
