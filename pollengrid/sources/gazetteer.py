"""The gazetteer: a headerless, tab-separated file with 19 fields per line.

Lines are parsed with Spark expressions only. Each line gets a typed row and, when it
cannot be used, the first rule it breaks:

* field_count: not exactly 19 tab-separated fields;
* bad_number: a numeric field that is not a plain number of its type;
* null_required: an empty id, name, ASCII name, coordinate or country;
* too_long: a name over 200 characters, a country code that is not 2 characters,
  an admin1 code over 20 or a zone over 40;
* duplicate_id (decided across lines): another, different line has the same id.

Quoting is not a thing in this format: a double quote is an ordinary character.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pollengrid.model import GAZETTEER_FIELDS, GAZETTEER_REQUIRED

N_FIELDS = len(GAZETTEER_FIELDS)

# Plain decimal numbers; no exponents, no NaN or infinity, no thousands separators.
_INT_PATTERN = r"^[+-]?[0-9]+$"
_REAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Text limits of the serving schema.
_MAX_LENGTHS = {"name": 200, "asciiname": 200, "admin1_code": 20, "timezone": 40}

_NUMERIC = [n for n, t in GAZETTEER_FIELDS if not isinstance(t, T.StringType)]

REASONS = ["field_count", "bad_number", "null_required", "too_long", "duplicate_id"]


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Split and type every line, keeping all input columns plus the 19 typed
    columns and `reason` (null for a line that passes the per-line rules).

    The work is staged as successive projections (split once, then the raw fields,
    then the typed values, then the verdict) so that each line is split a single time
    and every generated expression stays small enough for whole-stage code generation.
    """
    keep = lines.columns
    split = lines.withColumn("_parts", F.split(F.col(line_col), "\t", -1))
    raw = split.select(
        *keep,
        F.size("_parts").alias("_nf"),
        *[
            F.nullif(F.try_element_at(F.col("_parts"), F.lit(i + 1)), F.lit("")).alias(f"_r_{name}")
            for i, (name, _) in enumerate(GAZETTEER_FIELDS)
        ],
    )
    typed_cols, bad_number = [], F.lit(False)
    for name, dtype in GAZETTEER_FIELDS:
        r = F.col(f"_r_{name}")
        if isinstance(dtype, T.StringType):
            typed_cols.append(r.alias(name))
            continue
        pattern = _REAL_PATTERN if isinstance(dtype, T.DoubleType) else _INT_PATTERN
        typed_cols.append(F.when(F.regexp_like(r, F.lit(pattern)), r.try_cast(dtype)).alias(name))
    typed = raw.select(*keep, "_nf", *[F.col(f"_r_{n}") for n, _ in GAZETTEER_FIELDS if n in _NUMERIC], *typed_cols)
    for name in _NUMERIC:
        bad_number = bad_number | (F.col(f"_r_{name}").isNotNull() & F.col(name).isNull())
    null_required = F.lit(False)
    for name in GAZETTEER_REQUIRED:
        null_required = null_required | F.col(name).isNull()
    too_long = F.length(F.col("country_code")) != 2
    for name, limit in _MAX_LENGTHS.items():
        too_long = too_long | (F.coalesce(F.length(F.col(name)), F.lit(0)) > limit)
    reason = (
        F.when(F.col("_nf") != N_FIELDS, F.lit("field_count"))
        .when(bad_number, F.lit("bad_number"))
        .when(null_required, F.lit("null_required"))
        .when(too_long, F.lit("too_long"))
    )
    good = F.col("_nf") == N_FIELDS
    names = [n for n, _ in GAZETTEER_FIELDS]
    row = F.struct(*[F.col(c) for c in keep], *[F.when(good, F.col(n)).alias(n) for n in names], reason.alias("reason"))
    # Emitting the parsed row through a generator stops later filters on its fields
    # (such as reason IS NULL) from being pushed beneath the parse and re-expanded
    # into every field expression, which would split each line dozens of times.
    return typed.select(F.inline(F.array(row)))


def scan_lines(lines: DataFrame) -> DataFrame:
    """Typed rows of the lines that pass every per-line rule; repeated lines stay."""
    names = ["line_no"] + [n for n, _ in GAZETTEER_FIELDS]
    return parse_lines(lines).filter(F.col("reason").isNull()).select(*names)


def per_line_rejects(lines: DataFrame) -> DataFrame:
    """(line_no, reason) of lines that break a per-line rule."""
    return parse_lines(lines).filter(F.col("reason").isNotNull()).select("line_no", "reason")


def conflicting_ids(parsed_lines: DataFrame) -> DataFrame:
    """Ids that appear on two or more different lines, among lines that parse.

    Computed as min(line) != max(line) per id, a plain aggregate with map-side
    combining, so a hot id costs no more than any other."""
    return (
        parsed_lines.groupBy("geonameid")
        .agg(F.min("line").alias("_lo"), F.max("line").alias("_hi"))
        .filter(F.col("_lo") != F.col("_hi"))
        .select("geonameid")
    )


def quarantine(lines: DataFrame) -> DataFrame:
    """Every rejected line with the first rule it breaks; identical repeats of a good
    line are not rejected."""
    parsed = parse_lines(lines)
    rejected = parsed.filter(F.col("reason").isNotNull()).select("line_no", "reason")
    ok = parsed.filter(F.col("reason").isNull()).select("line_no", "line", "geonameid")
    dup = ok.join(conflicting_ids(ok), "geonameid", "left_semi").select(
        "line_no", F.lit("duplicate_id").alias("reason")
    )
    return rejected.unionByName(dup)


def unique_places(scanned_with_line: DataFrame) -> DataFrame:
    """One row per id among parsed lines: identical lines count once and ids that
    carry different lines are dropped. One aggregate over the id does both."""
    names = [n for n, _ in GAZETTEER_FIELDS if n != "geonameid"]
    row = F.struct(*[F.col(n) for n in names])
    agg = scanned_with_line.groupBy("geonameid").agg(
        F.min("line").alias("_lo"),
        F.max("line").alias("_hi"),
        F.min_by(row, F.col("line_no")).alias("_row"),
    )
    return agg.filter(F.col("_lo") == F.col("_hi")).select(
        "geonameid", *[F.col("_row")[n].alias(n) for n in names]
    )


def read_gazetteer_text(spark, path: str) -> DataFrame:
    """Read a gazetteer text file (or folder) as (line_no, line). Line numbers are
    assigned in file order by Spark's text source, so the file is read in one pass."""
    text = spark.read.text(path)
    return (
        text.withColumn("_id", F.monotonically_increasing_id())
        .select(F.col("_id").alias("line_no"), F.col("value").alias("line"))
    )
