"""URL filters: rules for hosts and paths, and a learned verdict for all other URLs.

The learned part is a logistic regression on hashed character n-grams of host and path, fitted on a
small labelled table. Scoring is one expression of built-in functions, without joins or shuffles.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollengrid.llm.storage import stored

BUCKETS = 8192
SIZES = (3, 4, 5)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _buckets(host: Column, path: Column) -> Column:
    """Hashed n-grams of `host` and `path`, each bucket once. All digits count as one."""

    def hashed(mark: str, text: Column, size: int) -> Column:
        starts = F.when(F.length(text) >= size, F.sequence(F.lit(1), F.length(text) - size + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.pmod(F.xxhash64(F.lit(mark), F.substring(text, i, F.lit(size))), F.lit(BUCKETS)).cast("int"))

    parts = (("host", F.concat(F.lit("."), host, F.lit("."))), ("path", F.translate(path, "123456789", "0" * 9)))
    return F.array_distinct(F.concat(*(hashed(mark, text, size) for mark, text in parts for size in SIZES)))


def train_url_model(labelled: DataFrame) -> tuple[float, list[float]]:
    """Intercept and bucket weights from a small table with url and blocked (0 or 1). Rows with a null in
    either are passed over; without any others the model allows every URL."""
    rows = labelled.where("url IS NOT NULL AND blocked IS NOT NULL").select(F.col("blocked").cast("double").alias("label"), _buckets(host_of(F.col("url")), path_of(F.col("url"))).alias("on"))
    rows = stored(rows, "labelled-urls")
    if rows.isEmpty():
        return float("-inf"), [0.0] * BUCKETS
    present = F.transform(F.sequence(F.lit(0), F.lit(BUCKETS - 1)), lambda k: F.array_contains("on", k).cast("double"))
    model = LogisticRegression(regParam=0.01, standardization=False, maxIter=50).fit(rows.select("label", array_to_vector(present).alias("features")))
    return model.intercept, model.coefficients.toArray().tolist()


def filter_urls(pages: DataFrame, rules: list[tuple[str, str]], labelled: DataFrame) -> DataFrame:
    """(page_id, host, path, rule, verdict, score) for each row of `pages` (columns page_id and url).

    `rules` are (verdict, rule) such as ("block", "example.com/ads/"). A rule fits its host and all
    subdomains where the path starts with the rule's; the longest one that fits decides. Elsewhere
    rule is null and the model decides: block from a probability of 0.5 on. score is the model's probability in
    any case. A null URL, or one without `://`, has an empty host and path."""
    intercept, weights = train_url_model(labelled)
    fits = []
    for verdict, rule in rules:
        name, slash, path = rule.partition("/")
        on_host = (F.col("host") == name) | F.endswith("host", F.lit("." + name))
        fits.append(F.when(on_host & F.startswith("path", F.lit(slash + path)), F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    # One literal, folded when the plan is made.
    table = F.split(F.lit(",".join(map(repr, weights))), ",").cast("array<double>")
    total = F.aggregate(_buckets(F.col("host"), F.col("path")), F.lit(intercept), lambda sum_, k: sum_ + F.get(table, k))
    judged = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = judged.withColumn("by_rule", F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<length:int,rule:string,verdict:string>"))
    judged = judged.withColumn("score", 1 / (1 + F.exp(-total)))
    learned = F.when(F.col("score") >= 0.5, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "by_rule.rule", F.coalesce("by_rule.verdict", learned).alias("verdict"), "score")
