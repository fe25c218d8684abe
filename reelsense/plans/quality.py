"""Warehouse checks: reconciliation counts, existence, class domain, constraints, gate.

Every check returns a ``CheckResult``: a one-row ``summary`` DataFrame
``(check_name, expected, actual, passed)`` and, where the check has them, the offending
rows as a lazy DataFrame. Only verdicts reach the driver (``verdict``); offending rows
stay distributed until someone asks for them. ``enforce`` stops a strict run.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.operators.joins import missing_values, not_in
from reelsense.schemas import REFERENCES, WAREHOUSE_TABLES, TableSpec

SUMMARY_SCHEMA = "check_name string, expected bigint, actual bigint, passed boolean"
GATING_CHECKS = ("check_reviews_in_film_fact", "check_cast_in_cast_fact")


class CheckFailed(AssertionError):
    """Raised in strict mode when a check does not pass."""


@dataclass
class CheckResult:
    name: str
    summary: DataFrame
    offending: DataFrame | None = None

    def verdict(self) -> bool:
        return bool(self.summary.select("passed").first()[0])


def enforce(results: list[CheckResult]) -> None:
    """Raise ``CheckFailed`` naming every check that did not pass."""
    failed = [r.name for r in results if not r.verdict()]
    if failed:
        raise CheckFailed("checks failed: " + ", ".join(failed))


def _summary(spark: SparkSession, name: str, expected: Column, actual: Column) -> DataFrame:
    # expected and actual are scalar subqueries; the summary is one computed row.
    return spark.range(1).select(
        F.lit(name).alias("check_name"), expected.cast("bigint").alias("expected"),
        actual.cast("bigint").alias("actual"), (expected == actual).alias("passed"))


def _count(df: DataFrame, col: str | None = None) -> Column:
    agg = F.count(F.lit(1)) if col is None else F.count(F.col(col))
    return df.select(agg).scalar()


# -------------------------------------------------------------------- pipeline gates

def check_no_missing_ids(expected_ids: DataFrame, actual_ids: DataFrame,
                         name: str = "check_no_missing_ids") -> CheckResult:
    """Every distinct row of ``expected_ids`` is a row of ``actual_ids``; extra rows are
    allowed and NULL equals NULL. Both sides may come from any query (``spark.sql``, a
    table, a JDBC read) and must have the same columns. ``offending`` lists missing rows.
    """
    spark = expected_ids.sparkSession
    ref = expected_ids.distinct()
    missing = missing_values(ref, actual_ids)
    expected = _count(ref)
    return CheckResult(name, _summary(spark, name, expected, expected - _count(missing)), missing)


def check_reviews_in_film_fact(dim_reviews: DataFrame, fact_film: DataFrame) -> CheckResult:
    """Every distinct review id of ``dim_reviews`` occurs in the film fact (NULL = NULL)."""
    return check_no_missing_ids(dim_reviews.select("review_id"), fact_film.select("review_id"),
                                "check_reviews_in_film_fact")


def check_cast_in_cast_fact(dim_cast: DataFrame, dim_reviews: DataFrame,
                            fact_cast: DataFrame) -> CheckResult:
    """Every person credited in a reviewed film occurs in the cast fact (NULL = NULL)."""
    spark = dim_cast.sparkSession
    reviewed = dim_reviews.select("film_id").where(F.col("film_id").isNotNull()).distinct()
    ref = dim_cast.join(reviewed, "film_id", "left_semi").select("cast_id").distinct()
    missing = missing_values(ref, fact_cast.select("cast_id"))
    expected = _count(ref)
    summary = _summary(spark, "check_cast_in_cast_fact", expected, expected - _count(missing))
    return CheckResult("check_cast_in_cast_fact", summary, missing)


def missing_review_ids(dim_reviews: DataFrame, fact_film: DataFrame) -> DataFrame:
    """Distinct review ids of ``dim_reviews`` absent from the film fact."""
    return missing_values(dim_reviews.select("review_id"), fact_film.select("review_id"))


def film_review_coverage(movies: DataFrame, dim_films: DataFrame, dim_reviews: DataFrame) -> DataFrame:
    """Per film id of the reviews, how many review ids the film fact has and lacks.

    A film is ``dated`` if it has a row in ``dim_films``, ``undated`` if only staged rows
    without a release date name it, else ``unknown``; reviews without a film id form one row.
    """
    dated = dim_films.select("film_id").distinct().withColumn("dated", F.lit(True))
    staged = movies.select(F.col("id").cast("string").alias("film_id")).distinct().withColumn("staged", F.lit(True))
    pairs = dim_reviews.select("film_id", "review_id").distinct().join(dated, "film_id", "left")
    covered = pairs.where("dated").select("review_id").distinct().withColumn("covered", F.lit(True))
    counts = (pairs.join(covered, "review_id", "left").groupBy("film_id", "dated")
              .agg(F.count("covered").alias("with_dated_film"),
                   F.count(F.when(F.col("covered").isNull(), F.lit(1))).alias("without_dated_film")))
    status = F.when(F.col("dated"), "dated").when(F.col("staged"), "undated").otherwise("unknown")
    return counts.join(staged, "film_id", "left").select("film_id", status.alias("film_status"), "with_dated_film", "without_dated_film")


# -------------------------------------------------------------------- reconciliation

def check_date_count(movies: DataFrame, dim_dates: DataFrame) -> CheckResult:
    dates = movies.select("release_date").where(F.col("release_date").isNotNull()).distinct()
    summary = _summary(movies.sparkSession, "check_date_count", _count(dates),
                       _count(dim_dates, "date_id"))
    return CheckResult("check_date_count", summary, missing_values(
        dates.select(F.col("release_date").alias("date_id")), dim_dates.select("date_id")))


def check_film_count(movies: DataFrame, dim_films: DataFrame) -> CheckResult:
    """Dated staged films with a non-null ``id_imdb`` against ``dim_films`` rows."""
    dated = movies.where(F.col("release_date").isNotNull())
    expected = _count(dated, "id_imdb")
    summary = _summary(movies.sparkSession, "check_film_count", expected,
                       _count(dim_films, "film_id"))
    return CheckResult("check_film_count", summary, dated.where(F.col("id_imdb").isNull()))


def check_review_count(reviews: DataFrame, dim_reviews: DataFrame) -> CheckResult:
    summary = _summary(reviews.sparkSession, "check_review_count", _count(reviews, "id"),
                       _count(dim_reviews, "review_id"))
    return CheckResult("check_review_count", summary, reviews.where(F.col("id").isNull()))


def check_cast_count(credits: DataFrame, people: DataFrame, movies: DataFrame,
                     dim_cast: DataFrame) -> CheckResult:
    """The filtered credit x person x dated-film join against ``dim_cast`` rows."""
    from reelsense.plans.warehouse import acting_credits
    combos = acting_credits(credits, people, movies)
    summary = _summary(credits.sparkSession, "check_cast_count", _count(combos, "nconst"),
                       _count(dim_cast, "cast_id"))
    expected = combos.groupBy(F.col("nconst").alias("cast_id")).agg(F.count(F.lit(1)).alias("expected"))
    actual = dim_cast.groupBy("cast_id").agg(F.count(F.lit(1)).alias("actual"))
    offending = _unequal(expected, actual, "cast_id")
    return CheckResult("check_cast_count", summary, offending)


def _unequal(expected: DataFrame, actual: DataFrame, key: str) -> DataFrame:
    """Keys whose ``expected`` and ``actual`` counts differ, a missing count being 0."""
    both = expected.join(actual, key, "full").fillna(0, ["expected", "actual"])
    return both.where(F.col("expected") != F.col("actual"))


def _pairs(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``expected`` per ``key`` of ``left``: its (left row, right row) pairs with equal film_id."""
    lc = left.where(F.col("film_id").isNotNull()).groupBy("film_id", F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("a"))
    rc = right.where(F.col("film_id").isNotNull()).groupBy("film_id").agg(F.count(F.lit(1)).alias("b"))
    return lc.join(rc, "film_id").groupBy(F.col("_key").alias(key)).agg(F.sum(F.col("a") * F.col("b")).alias("expected"))


def _fact_count(name: str, dimension: DataFrame, dim_reviews: DataFrame, fact: DataFrame, key: str) -> CheckResult:
    """Rows of a fact against the pairs it should hold; offending are the keys where they differ."""
    expected = _pairs(dimension, dim_reviews, key)
    actual = fact.groupBy(key).agg(F.count(F.lit(1)).alias("actual"))
    total = expected.select(F.coalesce(F.sum("expected"), F.lit(0))).scalar()
    return CheckResult(name, _summary(dimension.sparkSession, name, total, _count(fact)), _unequal(expected, actual, key))


def check_film_fact_count(dim_films: DataFrame, dim_reviews: DataFrame, fact_film: DataFrame) -> CheckResult:
    return _fact_count("check_film_fact_count", dim_films, dim_reviews, fact_film, "film_id")


def check_cast_fact_count(dim_cast: DataFrame, dim_reviews: DataFrame, fact_cast: DataFrame) -> CheckResult:
    return _fact_count("check_cast_fact_count", dim_cast, dim_reviews, fact_cast, "cast_id")


# --------------------------------------------------------------------------- existence

def _pair_rows(left: DataFrame, dim_reviews: DataFrame) -> DataFrame:
    return left.join(dim_reviews.select("film_id", "review_id"), "film_id")


def _existence(name: str, spark: SparkSession, offending_weight: DataFrame,
               offending_rows: DataFrame) -> CheckResult:
    actual = offending_weight.select(F.coalesce(F.sum("weight"), F.lit(0))).scalar()
    return CheckResult(name, _summary(spark, name, F.lit(0), actual), offending_rows)


def check_films_in_facts(dim_films: DataFrame, dim_reviews: DataFrame,
                         fact_film: DataFrame) -> CheckResult:
    """Film x review pairs whose film_id is NOT IN the film fact (SQL semantics)."""
    per_film = dim_reviews.groupBy("film_id").agg(F.count(F.lit(1)).alias("r"))
    films_out = not_in(dim_films, "film_id", fact_film, "film_id")
    weight = films_out.join(per_film, "film_id").select(F.col("r").alias("weight"))
    return _existence("check_films_in_facts", dim_films.sparkSession, weight,
                      _pair_rows(films_out, dim_reviews))


def check_reviews_in_facts(dim_reviews: DataFrame, fact_film: DataFrame) -> CheckResult:
    """``dim_reviews`` rows whose review_id is NOT IN the film fact (SQL semantics)."""
    out = not_in(dim_reviews, "review_id", fact_film, "review_id")
    return _existence("check_reviews_in_facts", dim_reviews.sparkSession,
                      out.select(F.lit(1).alias("weight")), out)


def check_cast_in_facts(dim_cast: DataFrame, dim_reviews: DataFrame,
                        fact_cast: DataFrame) -> CheckResult:
    """Cast x review pairs whose cast_id is NOT IN the cast fact (SQL semantics)."""
    per_film = dim_reviews.groupBy("film_id").agg(F.count(F.lit(1)).alias("r"))
    cast_out = not_in(dim_cast, "cast_id", fact_cast, "cast_id")
    weight = cast_out.join(per_film, "film_id").select(F.col("r").alias("weight"))
    return _existence("check_cast_in_facts", dim_cast.sparkSession, weight,
                      _pair_rows(cast_out, dim_reviews))


# ------------------------------------------------------------------------ class domain

def sentiment_classes(fact_film: DataFrame, fact_cast: DataFrame) -> DataFrame:
    """Distinct union of the classes in both facts (a NULL class is one row)."""
    col = "review_sentiment_class"
    return fact_film.select(col).union(fact_cast.select(col)).distinct()


def check_class_domain(classes: DataFrame) -> DataFrame:
    """One row: the distinct non-null classes ascending, and whether the set is {-1, 1}."""
    c = F.col("review_sentiment_class")
    agg = classes.agg(F.sort_array(F.collect_set(c)).alias("classes"),
                      F.count_if(c.isNull()).alias("_nulls"))
    expected = F.array(F.lit(-1), F.lit(1)).cast("array<int>")
    return agg.select(F.lit("check_class_domain").alias("check_name"),
                      F.col("classes").cast("array<int>"),
                      ((F.col("classes").cast("array<int>") == expected) & (F.col("_nulls") == 0))
                      .alias("passed"))


# ------------------------------------------------------------------------- constraints

def _constraint_rows(name: str, df: DataFrame, spec: TableSpec) -> tuple[DataFrame, dict]:
    aggs, rules, offending = [], [], {}
    for col in spec.not_null:
        aggs.append(F.count_if(F.col(col).isNull()).alias(f"nn_{col}"))
        rules.append((col, "not_null", None, f"nn_{col}"))
        offending[(col, "not_null")] = df.where(F.col(col).isNull())
    for col, limit in spec.max_bytes.items():
        too_long = F.octet_length(F.col(col)) > limit
        aggs.append(F.count_if(too_long).alias(f"mb_{col}"))
        rules.append((col, "max_bytes", limit, f"mb_{col}"))
        offending[(col, "max_bytes")] = df.where(too_long)
    # One pass over the table computes every not-null and length count.
    counts = df.agg(*aggs)
    stack = ", ".join(f"'{c}', '{r}', {('CAST(NULL AS INT)' if lim is None else lim)}, `{a}`"
                      for c, r, lim, a in rules)
    long = counts.selectExpr(
        f"stack({len(rules)}, {stack}) as (column_name, rule, limit_bytes, violations)")
    key_cols = [F.col(c) for c in spec.key]
    dup = df.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("k")).where(F.col("k") > 1)
    key_row = dup.agg(F.coalesce(F.sum("k"), F.lit(0)).alias("violations")).select(
        F.lit(",".join(spec.key)).alias("column_name"), F.lit("unique_key").alias("rule"),
        F.lit(None).cast("int").alias("limit_bytes"), "violations")
    offending[(",".join(spec.key), "unique_key")] = df.join(dup.drop("k"), spec.key, "left_semi")
    out = long.unionByName(key_row).select(
        F.lit(name).alias("table_name"), "column_name", "rule",
        F.col("limit_bytes").cast("int"), F.col("violations").cast("bigint"),
        (F.col("violations") == 0).alias("passed"))
    return out, offending


@dataclass
class ConstraintReport:
    summary: DataFrame
    offending: dict

    def strict_failures(self) -> DataFrame:
        """Rule rows that fail a strict run: not-null and length violations (keys only report)."""
        return self.summary.where(~F.col("passed") & (F.col("rule") != "unique_key"))


def check_constraints(tables: dict[str, DataFrame]) -> ConstraintReport:
    """Declared NOT NULL, byte-length and key rules of the warehouse tables, one row per rule."""
    parts, offending = [], {}
    for name, df in tables.items():
        rows, off = _constraint_rows(name, df, WAREHOUSE_TABLES[name])
        parts.append(rows)
        offending.update({(name, *k): v for k, v in off.items()})
    return ConstraintReport(reduce(DataFrame.unionByName, parts), offending)


@dataclass
class ReferenceReport:
    """One row per declared reference, and the rows that point at nothing by (table, column)."""

    summary: DataFrame
    offending: dict[tuple[str, str], DataFrame]


def check_references(tables: dict[str, DataFrame]) -> ReferenceReport:
    """Rows whose non-null value occurs nowhere in the table that their column refers to.

    Rows are counted per value before the values are compared, so a fact is shuffled once as a
    few counts per value and task.
    """
    parts, offending = [], {}
    for name, column, target in REFERENCES:
        held = tables[target].select(column).distinct()
        values = tables[name].where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        violations = values.join(held, column, "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations"))
        parts.append(violations.select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"),
                                       F.lit(target).alias("references_table"), "violations", (F.col("violations") == 0).alias("passed")))
        offending[name, column] = tables[name].where(F.col(column).isNotNull()).join(held, column, "left_anti")
    return ReferenceReport(reduce(DataFrame.unionByName, parts), offending)


# -------------------------------------------------------------------------------- gate

def quality_gate(results: list[CheckResult], class_domain: DataFrame,
                 constraints: ConstraintReport) -> DataFrame:
    """One row per check: (check_name, passed, gating).

    The report may be published only when every gating check passes (``gate_open``).
    """
    spark = class_domain.sparkSession
    rows = [r.summary.select("check_name", "passed") for r in results]
    rows.append(class_domain.select("check_name", "passed"))
    strict_ok = constraints.strict_failures().select(F.count(F.lit(1))).scalar() == 0
    rows.append(spark.range(1).select(F.lit("check_constraints").alias("check_name"),
                                      strict_ok.alias("passed")))
    out = reduce(DataFrame.unionByName, rows)
    return out.select("check_name", "passed",
                      F.col("check_name").isin(*GATING_CHECKS).alias("gating"))


def gate_open(gate: DataFrame) -> bool:
    """True when every gating check passed."""
    blocked = gate.where(F.col("gating") & ~F.coalesce(F.col("passed"), F.lit(False))).count()
    return blocked == 0
