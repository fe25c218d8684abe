"""Which web addresses to allow or block, by rules and else by a classifier.

Rules name a host, with all its subdomains, and the beginning of a path. Where none fits, a
logistic regression on hashed character n-grams of host and path decides. It learns from a small
table of labelled addresses. Its weights then stand in the query as an array, so addresses are
judged by SQL functions alone.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LABELLED_URLS = Path(__file__).with_name("labelled_urls.csv")
ALLOW, BLOCK = "allow", "block"
BUCKETS = 1 << 13
# Lengths of the character n-grams; the ends of host and path count as characters.
GRAM_SIZES = (3, 4, 5)
REGULARIZATION = 0.003
MAX_PASSES = 50
BLOCK_FROM = 0.5


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A to Z only) and path of an address; both empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    # letters beyond A to Z keep their case
    host = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def grams(text: Column) -> Column:
    """The different character n-grams of a text with its ends marked; all numbers are alike."""
    def of_size(letters: Column, size: int) -> Column:
        starts = F.when(F.size(letters) >= size, F.sequence(F.lit(0), F.size(letters) - size)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda at: F.concat(*[F.get(letters, at + i) for i in range(size)]))

    letters = F.array(F.split(F.concat(F.lit("^"), F.regexp_replace(text, "[0-9]+", "0"), F.lit("$")), ""))
    # within the function, the text is split once and not again for every n-gram
    return F.array_distinct(F.flatten(F.transform(letters, lambda held: F.concat(*[of_size(held, size) for size in GRAM_SIZES]))))


def features(host: Column, path: Column) -> Column:
    """The buckets of the n-grams, those of host and path hashed apart."""
    def bucket(place: str):
        return lambda gram: F.pmod(F.xxhash64(F.lit(place), gram), F.lit(BUCKETS)).cast("int")

    return F.array_distinct(F.concat(F.transform(grams(host), bucket("host")), F.transform(grams(path), bucket("path"))))


def read_labelled_urls(spark: SparkSession) -> DataFrame:
    """The table that comes with the library: ``url`` and ``label``, 1 for addresses to block."""
    lines = [line.split(",", 1) for line in LABELLED_URLS.read_text(encoding="utf-8").splitlines()[1:]]
    return spark.createDataFrame([(url, int(label)) for label, url in lines], "url string, label int").coalesce(1)


def fit_urls(labelled: DataFrame) -> tuple[list[float], float]:
    """Weights per bucket and the intercept of a logistic regression; rows with nulls are passed over."""
    rows = labelled.dropna(subset=["url", "label"]).select(
        F.transform(features(*host_and_path(F.col("url"))), lambda b: b.cast("string")).alias("buckets"), F.col("label").cast("double"))
    counted = CountVectorizerModel.from_vocabulary([str(b) for b in range(BUCKETS)], "buckets", "features").transform(rows)
    model = LogisticRegression(regParam=REGULARIZATION, maxIter=MAX_PASSES, standardization=False).fit(counted)
    return model.coefficients.toArray().tolist(), float(model.intercept)


def block_probability(host: Column, path: Column, model: tuple[list[float], float]) -> Column:
    """How likely an address is one to block."""
    weights, intercept = model
    # one literal that Spark splits once, when it plans the query
    held = F.split(F.lit(" ".join(map(repr, weights))), " ").cast("array<double>")
    odds = F.aggregate(features(host, path), F.lit(intercept), lambda total, bucket: total + F.get(held, bucket))
    return 1 / (1 + F.exp(-odds))


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits an address and its verdict, both null where none does.

    A rule is a verdict and a text like ``example.com/en/``. It fits the host and its subdomains if
    the path starts with the rule's. Of equally long rules, the first in code-point order counts.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: (len(r[1]), [-ord(c) for c in r[1]])):
        own_host, _, own_path = text.partition("/")
        fits = ((host == own_host) | F.endswith(host, F.lit(f".{own_host}"))) & F.startswith(path, F.lit(f"/{own_path}"))
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(decision)).otherwise(verdict)
    return rule, verdict


def filter_urls(spark: SparkSession, pages: DataFrame, rules: list[tuple[str, str]], labelled: DataFrame | None = None,
                id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: its id, ``host``, ``path``, the ``rule`` that decided and the ``verdict``.

    ``verdict`` is allow or block, and ``score`` is what the classifier says, asked only where no
    rule fits. ``labelled`` replaces the library's own table of labelled addresses. A null address,
    or one without ``://``, has an empty host and path and is judged like any other. Repeated rows
    stay, and an empty table gives no rows.
    """
    model = fit_urls(read_labelled_urls(spark) if labelled is None else labelled)
    parts = pages.select(F.col(id_col), *[c.alias(name) for name, c in zip(("host", "path"), host_and_path(F.col(url_col)), strict=True)])
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    judged = parts.select("*", rule.alias("rule"), verdict.alias("decided"))
    scored = judged.select("*", F.when(F.col("rule").isNull(), block_probability(F.col("host"), F.col("path"), model)).alias("score"))
    learned = F.when(F.col("score") >= BLOCK_FROM, BLOCK).otherwise(ALLOW)
    return scored.select(id_col, "host", "path", "rule", F.coalesce("decided", learned).alias("verdict"), "score")
