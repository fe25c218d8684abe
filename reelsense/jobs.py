"""Runnable jobs: each takes a session and a source folder and returns a DataFrame.

The folder holds the raw sources as ``<name>.parquet`` (see ``reelsense.sources.tables``).
Warehouse and report jobs use the stand-in review classes (``standin_review_class``), so
their results are fixed by the inputs; ``warehouse_refresh`` and the classification jobs
use the trained classifier instead.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.functions.scalars import standin_review_class
from reelsense.plans import classifier as C
from reelsense.plans import external as E
from reelsense.plans import profile as P
from reelsense.plans import refresh as R
from reelsense.plans import sequence as Q
from reelsense.plans import quality, reports, upkeep, warehouse
from reelsense.plans import vocabulary as V
from reelsense.schemas import STAGING_BYTE_LIMITS
from reelsense.session import files_under, run_dir, shared_dir
from reelsense.sources import raw
from reelsense.sources.tables import (RAW_TABLES, Staged, read_table, staged_sources,
                                     training_corpus)
from reelsense.sources.versions import TableStore, write_table


def _standin_warehouse(staged: Staged) -> warehouse.Warehouse:
    return warehouse.build_warehouse(staged.movies, staged.reviews, staged.credits,
                                     staged.people, standin_review_class)


def _scored(wh: warehouse.Warehouse) -> DataFrame:
    return warehouse.scored_reviews(wh.dim_reviews, standin_review_class)


def _written(spark: SparkSession, folder: str, name: str, table: DataFrame) -> DataFrame:
    """Write a new version of a job's table and read it back.

    Tables lie under the shared folder, apart for each source folder. Results of earlier runs
    stay readable, and a failed run leaves the last version in place.
    """
    sources = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:12]
    return write_table(table, f"{shared_dir(spark)}/reelsense/tables-{sources}/{name}")


# ------------------------------------------------------------------------------ staging

def load_movies_staging(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, folder, "staging_movies", staged_sources(spark, folder).movies)


def load_reviews_staging(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, folder, "staging_reviews", staged_sources(spark, folder).reviews)


def load_credits_staging(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, folder, "staging_credits", staged_sources(spark, folder).credits)


def load_people_staging(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, folder, "staging_people", staged_sources(spark, folder).people)


# ---------------------------------------------------------------------------- warehouse

def build_dim_dates(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, folder, "dim_dates", warehouse.dim_dates(staged_sources(spark, folder).movies))


def build_dim_films(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, folder, "dim_films", warehouse.dim_films(staged_sources(spark, folder).movies))


def build_dim_cast(spark: SparkSession, folder: str) -> DataFrame:
    s = staged_sources(spark, folder)
    return _written(spark, folder, "dim_cast", warehouse.dim_cast(s.credits, s.people, s.movies))


def build_dim_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, folder, "dim_reviews", warehouse.dim_reviews(staged_sources(spark, folder).reviews))


def build_fact_film_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, folder, "fact_film", _standin_warehouse(staged_sources(spark, folder)).fact_film)


def build_fact_cast_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, folder, "fact_cast", _standin_warehouse(staged_sources(spark, folder)).fact_cast)


def preload_film_fact(spark: SparkSession, folder: str) -> DataFrame:
    s = staged_sources(spark, folder)
    films, revs = warehouse.dim_films(s.movies), warehouse.dim_reviews(s.reviews)
    return _written(spark, folder, "fact_film_preloaded", warehouse.fact_film_reviews(films, revs, None))


def preload_cast_fact(spark: SparkSession, folder: str) -> DataFrame:
    s = staged_sources(spark, folder)
    films, revs = warehouse.dim_films(s.movies), warehouse.dim_reviews(s.reviews)
    cast = warehouse.dim_cast(s.credits, s.people, s.movies)
    return _written(spark, folder, "fact_cast_preloaded", warehouse.fact_cast_reviews(cast, films, revs, None))


def apply_review_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded film fact updated with one stand-in class per distinct review id."""
    seeded = preload_film_fact(spark, folder)
    revs = warehouse.dim_reviews(staged_sources(spark, folder).reviews)
    updates = warehouse.require_unique_keys(warehouse.standin_scores(revs))
    return _written(spark, folder, "fact_film_updated", warehouse.apply_review_classes(seeded, updates))


# ------------------------------------------------------------------------------ reports

def _film_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    wh = _standin_warehouse(staged_sources(spark, folder))
    return reports.film_sentiment(wh.dim_films, _scored(wh))


def _cast_sentiment(spark: SparkSession, folder: str, weighted: bool) -> DataFrame:
    wh = _standin_warehouse(staged_sources(spark, folder))
    return reports.cast_sentiment(wh.dim_cast, wh.dim_films, _scored(wh), weighted)


def film_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    return _film_sentiment(spark, folder)


def film_sentiment_normalized(spark: SparkSession, folder: str) -> DataFrame:
    return reports.normalize_sentiment(_film_sentiment(spark, folder))


def cast_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    return _cast_sentiment(spark, folder, weighted=True)


def cast_sentiment_unweighted(spark: SparkSession, folder: str) -> DataFrame:
    return _cast_sentiment(spark, folder, weighted=False)


def cast_sentiment_normalized(spark: SparkSession, folder: str) -> DataFrame:
    return reports.normalize_sentiment(_cast_sentiment(spark, folder, weighted=True))


def year_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    wh = _standin_warehouse(staged_sources(spark, folder))
    return reports.year_sentiment(wh.dim_films, _scored(wh))


def cast_sentiment_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """The yearly trend of each person's credit-weighted sentiment."""
    wh = _standin_warehouse(staged_sources(spark, folder))
    return reports.cast_sentiment_by_year(wh.dim_cast, wh.dim_films, _scored(wh))


def sentiment_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Review sentiment from the grand total down to single release days."""
    wh = _standin_warehouse(staged_sources(spark, folder))
    return reports.sentiment_rollup(wh.dim_films, _scored(wh))


def votes_and_sentiment_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Whether films that get good votes also get good reviews, per release year."""
    return reports.votes_and_sentiment_by_year(staged_sources(spark, folder).movies, year_sentiment(spark, folder))


def genre_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Which genres reviewers like best."""
    s = staged_sources(spark, folder)
    return reports.genre_sentiment(s.movies, _scored(_standin_warehouse(s)))


def year_sentiment_wide(spark: SparkSession, folder: str) -> DataFrame:
    return reports.year_sentiment_wide(year_sentiment(spark, folder))


def describe_film_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    return reports.describe_sentiment(_film_sentiment(spark, folder))


def film_sentiment_quartiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_quartiles(_film_sentiment(spark, folder))


def sentiment_density(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sentiment_density(_film_sentiment(spark, folder))


def top_films(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_films(film_sentiment_normalized(spark, folder))


def worst_films(spark: SparkSession, folder: str) -> DataFrame:
    return reports.worst_films(film_sentiment_normalized(spark, folder))


def top_cast(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_cast(cast_sentiment_normalized(spark, folder))


def top_cast_films(spark: SparkSession, folder: str) -> DataFrame:
    """The films whose reviews earned the ten best cast names their scores."""
    wh = _standin_warehouse(staged_sources(spark, folder))
    shared_dir(spark)
    return reports.top_cast_films(top_cast(spark, folder).checkpoint(), wh.dim_cast, wh.dim_films, _scored(wh))


def best_film(spark: SparkSession, folder: str) -> DataFrame:
    return reports.best_film(film_sentiment_normalized(spark, folder))


def sentiment_report(spark: SparkSession, folder: str) -> DataFrame:
    """All report sections, from a written and checked warehouse.

    The report is also published as datasets of its own, but only if the gating checks pass.
    """
    run, checked, verdicts = _checked_build(spark, folder)
    report = R.build_report(spark, checked)
    if quality.gate_open(verdicts):
        R.publish_report(spark, checked, f"{run}/report", dt.datetime.now(dt.timezone.utc), report=report)
    return report.sections


# ------------------------------------------------------------------------------- checks

def _standin_build(spark: SparkSession, folder: str) -> tuple[Staged, warehouse.Warehouse]:
    """The written warehouse of the folder's sources, built once for as long as they stay the same."""
    files = [files_under(spark, f"{folder.rstrip('/')}/{name}.parquet") for name in RAW_TABLES[:4]]
    key = hashlib.sha256(repr(files).encode()).hexdigest()[:12]
    staged, store = staged_sources(spark, folder), TableStore(spark, f"{shared_dir(spark)}/reelsense/standin-warehouse-{key}")
    if store.version == 0:
        warehouse.write_warehouse(_standin_warehouse(staged), store)
        store.publish()
    return staged, warehouse.read_warehouse(store)


def missing_review_ids(spark: SparkSession, folder: str) -> DataFrame:
    _, wh = _standin_build(spark, folder)
    return quality.missing_review_ids(wh.dim_reviews, wh.fact_film)


def film_review_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Which films hold the reviews that the film fact lacks."""
    s, wh = _standin_build(spark, folder)
    return quality.film_review_coverage(s.movies, wh.dim_films, wh.dim_reviews)


def sentiment_classes(spark: SparkSession, folder: str) -> DataFrame:
    _, wh = _standin_build(spark, folder)
    return quality.sentiment_classes(wh.fact_film, wh.fact_cast)


def check_reviews_in_film_fact(spark: SparkSession, folder: str) -> DataFrame:
    _, wh = _standin_build(spark, folder)
    return quality.check_reviews_in_film_fact(wh.dim_reviews, wh.fact_film).summary


def check_cast_in_cast_fact(spark: SparkSession, folder: str) -> DataFrame:
    _, wh = _standin_build(spark, folder)
    return quality.check_cast_in_cast_fact(wh.dim_cast, wh.dim_reviews, wh.fact_cast).summary


def check_date_count(spark: SparkSession, folder: str) -> DataFrame:
    s, wh = _standin_build(spark, folder)
    return quality.check_date_count(s.movies, wh.dim_dates).summary


def check_film_count(spark: SparkSession, folder: str) -> DataFrame:
    s, wh = _standin_build(spark, folder)
    return quality.check_film_count(s.movies, wh.dim_films).summary


def check_review_count(spark: SparkSession, folder: str) -> DataFrame:
    s, wh = _standin_build(spark, folder)
    return quality.check_review_count(s.reviews, wh.dim_reviews).summary


def check_cast_count(spark: SparkSession, folder: str) -> DataFrame:
    s, wh = _standin_build(spark, folder)
    return quality.check_cast_count(s.credits, s.people, s.movies, wh.dim_cast).summary


def check_film_fact_count(spark: SparkSession, folder: str) -> DataFrame:
    _, wh = _standin_build(spark, folder)
    return quality.check_film_fact_count(wh.dim_films, wh.dim_reviews, wh.fact_film).summary


def check_cast_fact_count(spark: SparkSession, folder: str) -> DataFrame:
    _, wh = _standin_build(spark, folder)
    return quality.check_cast_fact_count(wh.dim_cast, wh.dim_reviews, wh.fact_cast).summary


def check_films_in_facts(spark: SparkSession, folder: str) -> DataFrame:
    _, wh = _standin_build(spark, folder)
    return quality.check_films_in_facts(wh.dim_films, wh.dim_reviews, wh.fact_film).summary


def check_reviews_in_facts(spark: SparkSession, folder: str) -> DataFrame:
    _, wh = _standin_build(spark, folder)
    return quality.check_reviews_in_facts(wh.dim_reviews, wh.fact_film).summary


def check_cast_in_facts(spark: SparkSession, folder: str) -> DataFrame:
    _, wh = _standin_build(spark, folder)
    return quality.check_cast_in_facts(wh.dim_cast, wh.dim_reviews, wh.fact_cast).summary


def check_class_domain(spark: SparkSession, folder: str) -> DataFrame:
    _, wh = _standin_build(spark, folder)
    return quality.check_class_domain(quality.sentiment_classes(wh.fact_film, wh.fact_cast))


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    _, wh = _standin_build(spark, folder)
    return quality.check_constraints(wh.tables()).summary


def check_references(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per declared reference that point at nothing."""
    return quality.check_references(_standin_build(spark, folder)[1].tables()).summary


def _checked_build(spark: SparkSession, folder: str) -> tuple[str, warehouse.Warehouse, DataFrame]:
    """A run folder, the written warehouse and the verdicts of all checks on it."""
    run, (staged, wh) = run_dir(spark, "checked-warehouse"), _standin_build(spark, folder)
    store = TableStore(spark, f"{run}/tables")
    verdicts = R.run_checks(staged, wh, store)
    store.publish()
    return run, wh, verdicts


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Every check over one written build; the verdicts stay with the run."""
    return _checked_build(spark, folder)[2]


# ------------------------------------------------------------------- text and classifier

def load_training_corpus(spark: SparkSession, folder: str) -> DataFrame:
    return training_corpus(spark, folder)


def label_examples(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """The first ``n`` rows (by row_no) of each label: one distributed top-n per label."""
    corpus = training_corpus(spark, folder)
    parts = [corpus.where(F.col("sentiment") == label).orderBy("row_no").limit(n)
             for label in (0, 1)]
    return parts[0].unionByName(parts[1]).select("sentiment", "row_no", "text")


def tokenize_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return V.tokenized(read_table(spark, folder, "reviews"), "id", "content")


def fit_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, folder, "vocabulary", V.fit_vocabulary(training_corpus(spark, folder)))


def encode_reviews(spark: SparkSession, folder: str) -> DataFrame:
    vocab = V.fit_vocabulary(training_corpus(spark, folder))
    toks = V.tokenized(read_table(spark, folder, "reviews"), "id", "content")
    return V.encode(toks, "tokens", vocab, V.DEFAULT_VOCAB_SIZE).select("id", "ids")


def pad_sequences(spark: SparkSession, folder: str) -> DataFrame:
    return V.padded(encode_reviews(spark, folder), "ids").select("id", "padded")


def training_examples(spark: SparkSession, folder: str) -> DataFrame:
    corpus = training_corpus(spark, folder)
    return C.training_examples(corpus, V.fit_vocabulary(corpus))


def train_valid_split(spark: SparkSession, folder: str) -> DataFrame:
    return C.train_valid_split(training_corpus(spark, folder)).select("row_no", "split")


_examples: dict[str, tuple] = {}


def _training_parts(spark: SparkSession, folder: str, max_length: int = V.DEFAULT_MAX_LENGTH):
    """Vocabulary and the train / valid examples of the folder's corpus, built once.

    The padded examples are checkpointed to the shared folder: every training pass and
    every evaluation reads them instead of re-tokenizing the corpus, and a lost executor
    recomputes nothing upstream of the checkpoint.
    """
    key = _source_key(spark, folder, max_length)
    if key not in _examples:
        shared_dir(spark)
        split = C.train_valid_split(training_corpus(spark, folder))
        vocab = V.fit_vocabulary(split.where(F.col("split") == "train")).checkpoint()
        examples = C.training_examples(split, vocab, max_length=max_length, key_cols=["row_no", "split"]).checkpoint()
        train = examples.where(F.col("split") == "train").drop("split")
        valid = examples.where(F.col("split") == "valid").drop("split")
        _examples[key] = (vocab, train, valid)
    return _examples[key]


def train_classifier(spark: SparkSession, folder: str) -> DataFrame:
    clf = trained_classifier(spark, folder)
    _, train, _ = _training_parts(spark, folder)
    return C.predict(clf.model, train).select(
        "row_no", F.col("label").cast("int").alias("label"), "probability_negative", "prediction")


def evaluate_classifier(spark: SparkSession, folder: str) -> DataFrame:
    clf = trained_classifier(spark, folder)
    _, train, valid = _training_parts(spark, folder)
    return C.evaluate(clf.model, {"train": train, "valid": valid})


def training_history(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy and loss on both parts after each training pass, from one refit per pass.

    The curve is kept as a table beside the model that it describes.
    """
    trained_classifier(spark, folder)
    _, train, valid = _training_parts(spark, folder)
    return write_table(C.training_history(train, valid), f"{_trained[_source_key(spark, folder)]}/history")


def classifier_training(spark: SparkSession, folder: str, out: str | None = None,
                        max_length: int = V.DEFAULT_MAX_LENGTH) -> DataFrame:
    """Train on the training part, evaluate on both parts, save model with vocabulary.

    Returns the evaluation; the model folder is ``out`` or a new folder under the
    session's shared folder.
    """
    vocab, train, valid = _training_parts(spark, folder, max_length)
    clf = C.SavedClassifier(C.fit_classifier(train), vocab, max_length, V.DEFAULT_VOCAB_SIZE)
    path = out or run_dir(spark, "classifier")
    C.save_classifier(clf, path)
    _trained[_source_key(spark, folder, max_length)] = path
    return C.evaluate(C.load_classifier(spark, path).model, {"train": train, "valid": valid})


def sequence_classifier_training(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Train a classifier that reads words in their order, save it and evaluate the saved one."""
    vocab, *examples = _training_parts(spark, folder)
    parts = {name: Q.with_counts(part) for name, part in zip(("train", "valid"), examples)}
    path = out or run_dir(spark, "sequence-classifier")
    C.save_classifier(C.SavedClassifier(Q.fit_sequence_classifier(parts["train"]), vocab, V.DEFAULT_MAX_LENGTH, V.DEFAULT_VOCAB_SIZE), path)
    model = C.load_classifier(spark, path).model
    effects = [Q.order_effect(model, part).select(F.lit(name).alias("split"), "order_effect") for name, part in parts.items()]
    return C.evaluate(Q.from_counts(model), parts).join(reduce(DataFrame.unionByName, effects), "split")


def cross_validate_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of the classifier on the whole corpus, each text judged by a model that never saw it."""
    shared_dir(spark)
    return C.cross_validate(training_corpus(spark, folder))


_trained: dict[str, str] = {}


def _source_key(spark: SparkSession, folder: str, max_length: int = V.DEFAULT_MAX_LENGTH) -> str:
    """Names the application, the sequence length and the corpus files as they are now, so changed files are read anew."""
    files = files_under(spark, f"{folder.rstrip('/')}/training_reviews.parquet")
    return f"{spark.sparkContext.applicationId}:{max_length}:{files}"


def trained_classifier(spark: SparkSession, folder: str, max_length: int = V.DEFAULT_MAX_LENGTH) -> C.SavedClassifier:
    """The classifier trained on ``folder``'s corpus in this application, training it once."""
    key = _source_key(spark, folder, max_length)
    if key not in _trained:
        classifier_training(spark, folder, max_length=max_length)
    return C.load_classifier(spark, _trained[key])


def review_classification(spark: SparkSession, folder: str) -> DataFrame:
    clf = trained_classifier(spark, folder)
    return C.classify_reviews(clf, read_table(spark, folder, "reviews"))


# -------------------------------------------------------------------- sources and files

def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_tables({name: read_table(spark, folder, name) for name in RAW_TABLES})


def check_staging_lengths(spark: SparkSession, folder: str) -> DataFrame:
    s = staged_sources(spark, folder)
    tables = {"movies": s.movies, "reviews": s.reviews, "credits": s.credits, "people": s.people}
    parts = [P.staging_lengths(name, tables[name], limits)[0]
             for name, limits in STAGING_BYTE_LIMITS.items()]
    return reduce(DataFrame.unionByName, parts)


def preview_source_rows(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return raw.preview_rows(staged_sources(spark, folder).credits, n)


def fetch_source_files(spark: SparkSession, folder: str, dest: str | None = None,
                       force: bool = False) -> DataFrame:
    """Copy the folder's raw source files to ``dest`` (default: a new run folder)."""
    dest, base = dest or run_dir(spark, "sources"), folder.rstrip("/")
    files = []
    for name in RAW_TABLES:
        for url, _, _ in files_under(spark, f"{base}/{name}.parquet"):
            files.append((url, f"{dest}/{name}.parquet{url.partition(f'/{name}.parquet')[2]}"))
    manifest = spark.createDataFrame(files, "url string, dest string")
    # the report is written, since reading it again must not copy again
    return write_table(raw.fetch_files(manifest, force), run_dir(spark, "copy-report"))


# ------------------------------------------------------------------ scoring and refresh

def score_with_external_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score the latest version of every review with an exported sequence model.

    The classifier trained on the folder's corpus is exported as a bag-of-ids ``.npz``
    file and loaded back as an external model, scoring padded id sequences in batches.
    """
    clf = trained_classifier(spark, folder)
    lr = clf.model.stages[-1]
    path = f"{run_dir(spark, 'external')}/model.npz"
    E.export_bag_of_ids(lr.coefficients.toArray(), float(lr.intercept), path)
    latest = C.latest_versions(read_table(spark, folder, "reviews"))
    enc = V.encode_texts(latest, "content", clf.vocab, clf.vocab_size, clf.max_length, out="_ids")
    seqs = enc.select(F.col("id").alias("review_id"),
                      V.pad_sequence(F.col("_ids"), clf.max_length).alias("padded"))
    scored = E.score_sequences(seqs, "padded", E.bag_of_ids_model(path), clf.max_length)
    return scored.select("review_id", "probability_positive", "probability_negative",
                         "review_sentiment_class")


def warehouse_refresh(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """The whole job on the folder's sources; returns the written film fact."""
    clf = trained_classifier(spark, folder)
    raw_tables = {name: read_table(spark, folder, name)
                  for name in ("movies", "reviews", "credits", "people")}
    result = R.refresh(spark, raw_tables, clf, run or run_dir(spark, "warehouse"))
    return result.warehouse.fact_film


def classifier_rollout(spark: SparkSession, folder: str, short: int = 30) -> DataFrame:
    """How every title's sentiment changes when a classifier of long texts replaces one of ``short`` texts.

    The warehouse is first built with the old classes and then brought to the new ones.
    """
    raw_tables = {name: read_table(spark, folder, name) for name in ("movies", "reviews", "credits", "people")}
    kept = run_dir(spark, "kept-warehouse")
    upkeep.take_in(spark, raw_tables, trained_classifier(spark, folder, short), kept)
    return upkeep.roll_out(spark, raw_tables["reviews"], trained_classifier(spark, folder), kept)


__all__ = [n for n, v in list(globals().items())
           if callable(v) and not n.startswith("_") and getattr(v, "__module__", None) == __name__
           and n != "trained_classifier"]
