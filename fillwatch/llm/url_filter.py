"""Allow or block URLs by rules and, where no rule fits, by a classifier of their character n-grams.

Everything runs as Spark SQL functions and Spark ML on the JVM.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"


def _split(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both empty without a ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return lower, F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """``page_id, host, path`` of ``pages(page_id, url)``."""
    host, path = _split(F.coalesce("url", F.lit("")))
    return pages.select("page_id", host.alias("host"), path.alias("path"))


def _grams(sizes: tuple[int, ...]) -> Column:
    """The character n-grams of the host, its ends marked, and of the path."""
    text = F.concat(F.lit("^"), "host", F.lit("$"), "path")
    parts = [
        F.when(F.length(text) >= n, F.transform(F.sequence(F.lit(1), F.length(text) - (n - 1)), lambda i, n=n: F.substring(text, i, F.lit(n))))
        .otherwise(F.array().cast("array<string>"))
        for n in sizes
    ]
    return F.concat(*parts)


def fit_url_classifier(labelled: DataFrame, sizes: tuple[int, ...] = (3, 4, 5), buckets: int = 1 << 14, penalty: float = 0.01) -> PipelineModel:
    """Logistic regression on hashed n-grams of ``labelled(url, blocked)``, a table of at most some thousand URLs.

    Rows without a URL or label are passed over.
    """
    known = labelled.where("url is not null and blocked is not null").select(F.monotonically_increasing_id().alias("page_id"), "url", "blocked")
    host, path = _split(F.col("url"))
    rows = known.select(host.alias("host"), path.alias("path"), F.col("blocked").cast("double").alias("label")).select(_grams(sizes).alias("grams"), "label")
    hashed = HashingTF(inputCol="grams", outputCol="features", numFeatures=buckets, binary=True)
    return Pipeline(stages=[hashed, LogisticRegression(regParam=penalty, maxIter=50)]).fit(rows)


def _fitting_rule(rules: list[tuple[str, str]]) -> Column:
    """The longest rule whose host is the URL's or a parent domain of it and whose path starts the URL's."""
    found = F.lit(None).cast("string")
    for rule, _ in sorted(rules, key=lambda r: len(r[0])):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(slash + path)
        found = F.when(fits, rule).otherwise(found)
    return found


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], classifier: PipelineModel, sizes: tuple[int, ...] = (3, 4, 5), threshold: float = 0.5) -> DataFrame:
    """A verdict for every row of ``pages(page_id, url)``.

    ``rules`` pairs a ``host/path`` with ``allow`` or ``block``; the longest
    that fits decides and is named in ``rule``.  Other URLs, null ones
    included, are blocked where the classifier gives them a probability of at
    least ``threshold``, which ``score`` shows.  Repeated rows are judged each.
    """
    split = with_host_and_path(pages).withColumn("rule", _fitting_rule(rules)).withColumn("grams", _grams(sizes))
    scored = classifier.transform(split).withColumn("score", vector_to_array("probability")[1])
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules:
        by_rule = F.when(F.col("rule") == rule, verdict).otherwise(by_rule)
    learned = F.when(F.col("score") >= threshold, BLOCK).otherwise(ALLOW)
    return scored.select("page_id", "host", "path", "rule", F.coalesce(by_rule, learned).alias("verdict"), "score")
