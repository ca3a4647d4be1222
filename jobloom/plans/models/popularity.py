"""Posting popularity: gradient-boosted trees that predict a posting's applications per 100 views.

View and bookmark counts are features, and views are also the label's denominator. The scores therefore rank
postings that already have traffic; the evaluation metrics say little about cold-start performance.
"""

import logging
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.errors import InputError, validate_choice
from jobloom.functions.times import utc_now
from jobloom.operators.ranking import top_overall
from jobloom.operators.tasks import run_concurrently
from jobloom.plans.behavior.features import count_events_per_posting
from jobloom.plans.market.feed import get_latest_postings, trait
from jobloom.plans.market.trends import WON_PER_SALARY_UNIT
from jobloom.session import materialize, resolve_output_dir
from jobloom.sources import files
from jobloom.sources.inputs import read_input
from jobloom.sources.outputs import create_small_dataframe, write_report
from jobloom.sources.schemas import BEHAVIOR_EVENTS
from jobloom.sources.stored import StoredTable

log = logging.getLogger(__name__)

# Fill values for missing attributes: other category, any career type, small or medium company, Seoul.
CATEGORICAL_DEFAULTS = {
    "job_category": "기타",
    "career_type": "무관",
    "company_size": "중소기업",
    "region": "서울",
}
NUMERIC_FEATURES = ("salary_mid", "skill_count", "view_count", "bookmark_count")
LABEL = "apply_rate"

SEED = 42
TREE_SETTINGS = {"maxIter": 30, "maxDepth": 4, "stepSize": 0.1, "seed": SEED}
TEST_PERCENT = 20

# Minimum score for each grade; lower scores get LOWEST_GRADE.
GRADE_FLOORS = {"A": 15, "B": 8, "C": 3}
LOWEST_GRADE = "D"

POPULARITY_TABLE = "job_popularity"


def build_training_table(postings: DataFrame, events: DataFrame) -> DataFrame:
    """Build one row per posting with its attributes, event counts and apply rate in percent, filling nulls."""
    salary_mid = (
        (trait("salary_min").cast("double") + trait("salary_max"))
        / 2
        / WON_PER_SALARY_UNIT
    )
    attributes = get_latest_postings(
        postings,
        F.coalesce("position.job_category.mid", "position.job_category.large").alias(
            "job_category"
        ),
        trait("career_type"),
        trait("company_size"),
        trait("region"),
        salary_mid.alias("salary_mid"),
        F.array_size("skills").alias("skill_count"),
    )
    return (
        attributes.join(count_events_per_posting(events), "job_id", "left")
        .fillna(CATEGORICAL_DEFAULTS)
        .fillna(0)
    )


def train_test_split_column() -> Column:
    """Assign ``train`` or ``test`` by hashing ``job_id``, so the split is stable across repartitioning and retries."""
    bucket = F.pmod(F.xxhash64("job_id", F.lit(SEED)), F.lit(100))
    return F.when(bucket < TEST_PERCENT, "test").otherwise("train")


def fit_model(table: DataFrame) -> PipelineModel:
    """Fit the preprocessor and regressor on the training split of materialized ``build_training_table`` output.

    Categories are indexed by frequency, and scaling makes the trees treat those indexes as continuous features.
    Each value seen in training gets its own index; unseen values share the next one.
    """
    is_train = train_test_split_column() == "train"
    total_count, train_count = table.agg(F.count("*"), F.count_if(is_train)).first()
    if not total_count:
        raise InputError("There are no postings to train on")
    # With only one or two postings, the hash-based training split may be empty.
    train_set = table.filter(is_train) if train_count else table

    index_columns = [f"{name}_index" for name in CATEGORICAL_DEFAULTS]
    stages = [
        StringIndexer(
            inputCols=list(CATEGORICAL_DEFAULTS),
            outputCols=index_columns,
            handleInvalid="keep",
        ),
        VectorAssembler(inputCols=[*index_columns, *NUMERIC_FEATURES], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
    ]
    preprocessor = Pipeline(stages=stages).fit(train_set)
    examples = materialize(preprocessor.transform(train_set).select("features", LABEL))
    return PipelineModel(
        [
            *preprocessor.stages,
            GBTRegressor(labelCol=LABEL, **TREE_SETTINGS).fit(examples),
        ]
    )


def grade(score: Column) -> Column:
    """Map a popularity score to a letter grade."""
    grade_cases = [
        F.when(score >= min_score, letter) for letter, min_score in GRADE_FLOORS.items()
    ]
    return F.coalesce(*grade_cases, F.lit(LOWEST_GRADE))


def score_postings(model: PipelineModel, table: DataFrame) -> DataFrame:
    """Add ``popularity_score`` and ``popularity_grade`` to the output of ``build_training_table``."""
    scores = model.transform(table).select(
        *table.columns, F.round("prediction", 2).alias("popularity_score")
    )
    graded = scores.withColumn("popularity_grade", grade(F.col("popularity_score")))
    return graded.withColumnRenamed(LABEL, "actual_apply_rate")


def evaluate_by_split(predictions: DataFrame) -> DataFrame:
    """Compute RMSE, MAE and R² for each split, along with the label's mean and standard deviation."""
    error = F.col("prediction") - F.col(LABEL)
    metrics = predictions.groupBy(train_test_split_column().alias("split")).agg(
        F.count("*").alias("posting_count"),
        F.avg(LABEL).alias("label_mean"),
        F.stddev_pop(LABEL).alias("label_stddev"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
    )
    return metrics.withColumn("r2", 1 - F.try_divide("rmse", "label_stddev") ** 2)


def _model_path(out_dir: str) -> str:
    return f"{out_dir}/models/job_popularity"


def save_and_evaluate(
    model: PipelineModel, table: DataFrame, out_dir: str
) -> DataFrame:
    """Overwrite the saved model and its metrics report, and return the report."""
    _, metrics = run_concurrently(
        table.sparkSession,
        lambda: model.write().overwrite().save(_model_path(out_dir)),
        lambda: write_report(
            evaluate_by_split(model.transform(table)), out_dir, "popularity_metrics"
        ),
    )
    return metrics


def _load_model(spark: SparkSession, out_dir: str) -> PipelineModel:
    """Load the model saved under ``out_dir`` by a previous training run."""
    if not files.exists(spark, f"{_model_path(out_dir)}/metadata"):
        raise InputError(
            f"No saved popularity model in {_model_path(out_dir)}; train one first"
        )
    return PipelineModel.load(_model_path(out_dir))


def store_scores(model: PipelineModel, table: DataFrame, out_dir: str) -> DataFrame:
    """Score every posting, and overwrite the popularity table and its JSON copy."""
    scores = score_postings(model, table).withColumn("analyzed_at", utc_now())
    stored = StoredTable(table.sparkSession, out_dir, POPULARITY_TABLE).replace(scores)
    write_report(stored, out_dir, "job_popularity_scores")
    return stored


def train_and_score(table: DataFrame, out_dir: str) -> DataFrame:
    """Run the full nightly pipeline on ``build_training_table`` output: train, evaluate, save, score and store."""
    table = materialize(table)
    model = fit_model(table)
    save_task, score_task = (
        partial(step, model, table, out_dir)
        for step in (save_and_evaluate, store_scores)
    )
    _, scores = run_concurrently(table.sparkSession, save_task, score_task)
    return scores


def scores_by_category(scores: DataFrame) -> DataFrame:
    """Compute the posting count, mean score and grade distribution per job category."""
    letters = (*GRADE_FLOORS, LOWEST_GRADE)
    return scores.groupBy("job_category").agg(
        F.count("*").alias("posting_count"),
        F.avg("popularity_score").alias("avg_score"),
        *(
            F.count_if(F.col("popularity_grade") == letter).alias(
                f"grade_{letter.lower()}"
            )
            for letter in letters
        ),
    )


def scores_by_grade(scores: DataFrame) -> DataFrame:
    """Compute the posting count and mean score per grade."""
    return scores.groupBy("popularity_grade").agg(
        F.count("*").alias("posting_count"),
        F.avg("popularity_score").alias("avg_score"),
    )


def get_top_postings(scores: DataFrame, postings: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` postings by score, looking up title and company in the feed for only those postings."""
    top_scores = materialize(
        top_overall(scores, [F.desc("popularity_score"), "job_id"], limit)
    )
    revisions = postings.join(
        F.broadcast(top_scores.select("job_id")), "job_id", "left_semi"
    )
    details = get_latest_postings(
        revisions,
        F.col("position.title").alias("title"),
        F.col("company.name").alias("company"),
    )
    return details.join(F.broadcast(top_scores), "job_id").select(
        "rank",
        "job_id",
        "title",
        "company",
        "job_category",
        "career_type",
        "popularity_score",
        "popularity_grade",
    )


def popularity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the popularity model's training table. Event counts default to 0 if the event log is missing."""
    postings = read_input(spark, data_dir, "postings")
    try:
        events = read_input(spark, data_dir, "behavior_events")
    except InputError as error:
        log.warning("%s; going on with zero counts", error)
        events = create_small_dataframe(spark, [], BEHAVIOR_EVENTS)
    return build_training_table(postings, events)


def job_popularity_train(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, step: str = "all"
) -> DataFrame:
    """Train, evaluate and save the popularity model, then score and grade every posting.

    ``step`` can limit the run to ``train`` (returns the metrics), ``predict`` (uses the saved model) or
    ``validate`` (returns summary statistics for the training table).
    """
    validate_choice("step", step, ("all", "train", "predict", "validate"))
    out_dir = resolve_output_dir(spark, out_dir)
    if step == "predict":
        return job_popularity_predict(spark, data_dir, out_dir)
    table = popularity_features(spark, data_dir)
    if step == "validate":
        return table.select(*NUMERIC_FEATURES, LABEL).describe()
    if step == "train":
        table = materialize(table)
        return save_and_evaluate(fit_model(table), table, out_dir)
    posting_columns = [
        "job_id",
        "job_category",
        "region",
        "career_type",
        "salary_mid",
        "skill_count",
    ]
    return train_and_score(table, out_dir).select(
        *posting_columns, "actual_apply_rate", "popularity_score", "popularity_grade"
    )


def job_popularity_predict(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score and grade all postings with the model saved under ``out_dir``; raise ``InputError`` if there is none.

    An ad hoc run without ``out_dir`` has no saved model, so one is trained first.
    """
    if out_dir is None:
        out_dir = resolve_output_dir(spark, None)
        job_popularity_train(spark, data_dir, out_dir, step="train")
    stored = store_scores(
        _load_model(spark, out_dir), popularity_features(spark, data_dir), out_dir
    )
    return stored.select(
        "job_id", "view_count", "bookmark_count", "popularity_score", "popularity_grade"
    )


def popularity_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the model on the training and holdout splits without saving anything."""
    table = materialize(popularity_features(spark, data_dir))
    if table.isEmpty():
        return evaluate_by_split(table.withColumn("prediction", F.col(LABEL)))
    return evaluate_by_split(fit_model(table).transform(table))


def _load_or_compute_scores(
    spark: SparkSession, data_dir: str, out_dir: str
) -> DataFrame:
    table = StoredTable(spark, out_dir, POPULARITY_TABLE)
    return (
        table.read()
        if table.exists()
        else train_and_score(popularity_features(spark, data_dir), out_dir)
    )


def popularity_dashboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarize stored scores by job category and write a per-grade report. Train first if the table is missing."""
    out_dir = resolve_output_dir(spark, out_dir)
    scores = _load_or_compute_scores(spark, data_dir, out_dir)
    write_report(scores_by_grade(scores), out_dir, "popularity_grades")
    return scores_by_category(scores)


def popularity_top_postings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, limit: int = 10
) -> DataFrame:
    """Return the top postings by stored popularity score. Train first if the table is missing."""
    scores = _load_or_compute_scores(
        spark, data_dir, resolve_output_dir(spark, out_dir)
    )
    return get_top_postings(scores, read_input(spark, data_dir, "postings"), limit)
