"""User segmentation: k-means clusters of behaviour features, labelled by their distinguishing metrics."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobloom.errors import validate_choice
from jobloom.functions.times import utc_now
from jobloom.operators.kmeans import run_lloyd_kmeans
from jobloom.operators.positions import with_positions
from jobloom.plans.behavior.features import USER_FEATURES, build_user_features
from jobloom.session import materialize, resolve_output_dir
from jobloom.sources.inputs import find_input, read_input
from jobloom.sources.outputs import write_report
from jobloom.sources.stored import StoredTable

CLUSTERS = 4
MAX_ITERATIONS = 20
SEED = 42

# Segment names: active applicants, users who prefer AI recommendations, browsing users and passive users.
EAGER = "적극_지원형"
AI_FANS = "AI_선호형"
BROWSERS = "탐색형"
PASSIVE = "소극형"

SEGMENT_TABLE = "user_segments"
_PROFILED_FEATURES = ("apply_rate", "bookmark_rate", "ai_view_ratio", "view_count")


def assign_clusters(features: DataFrame, k: int = CLUSTERS) -> DataFrame:
    """Add a ``cluster_id`` to materialized user ``features`` using seeded k-means on their standardized values."""
    if k == 1 or features.isEmpty():
        return features.withColumn("cluster_id", F.lit(0))
    stages = [
        VectorAssembler(inputCols=list(USER_FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        # The block solver fails when there are fewer distinct users than clusters.
        KMeans(
            predictionCol="cluster_id",
            k=k,
            maxIter=MAX_ITERATIONS,
            seed=SEED,
            solver="row",
        ),
    ]
    return (
        Pipeline(stages=stages)
        .fit(features)
        .transform(features)
        .drop("raw", "features")
    )


def summarize_user_groups(users: DataFrame, group: str) -> DataFrame:
    """Compute the user count and mean behaviour features per ``group``."""
    means = [F.avg(name).alias(f"avg_{name}") for name in _PROFILED_FEATURES]
    return users.groupBy(group).agg(F.count("*").alias("user_count"), *means)


def with_segment_names(clusters: DataFrame) -> DataFrame:
    """Label each cluster from ``summarize_user_groups`` by the first metric on which it ranks highest.

    The unpartitioned window holds at most k rows.
    """
    global_window = Window.partitionBy()

    def has_highest(metric: str) -> Column:
        top_cluster_id = F.max_by(
            "cluster_id", F.struct(metric, -F.col("cluster_id"))
        ).over(global_window)
        return F.col("cluster_id") == top_cluster_id

    has_low_apply_rate = F.col("avg_apply_rate") < F.avg("avg_apply_rate").over(
        global_window
    )
    segment_name = (
        F.when(has_highest("avg_apply_rate"), EAGER)
        .when(has_highest("avg_ai_view_ratio"), AI_FANS)
        .when(has_highest("avg_view_count") & has_low_apply_rate, BROWSERS)
        .otherwise(PASSIVE)
    )
    return clusters.withColumn("segment_name", segment_name)


def store_segments(events: DataFrame, out_dir: str, k: int = CLUSTERS) -> DataFrame:
    """Segment the users in ``events`` and overwrite the segment table, its JSON copy and the cluster report."""
    users = assign_clusters(materialize(build_user_features(events)), k)
    clusters = write_report(
        with_segment_names(summarize_user_groups(users, "cluster_id")),
        out_dir,
        "cluster_profiles",
    )
    # Safe to broadcast: the report has one row per cluster, so at most k rows.
    segmented_users = users.join(
        F.broadcast(clusters.select("cluster_id", "segment_name")), "cluster_id"
    )
    segments = segmented_users.select(
        "user_id",
        "cluster_id",
        "segment_name",
        *USER_FEATURES,
        utc_now().alias("analyzed_at"),
    )
    stored = StoredTable(events.sparkSession, out_dir, SEGMENT_TABLE).replace(segments)
    write_report(stored, out_dir, SEGMENT_TABLE)
    return stored


def assign_deterministic_clusters(features: DataFrame, k: int = CLUSTERS) -> DataFrame:
    """Return each user's ``cluster_id`` and ``distance`` using k-means initialized from apply-rate quantile buckets."""
    ranked = with_positions(
        features.withColumn("everyone", F.lit(True)),
        "everyone",
        ["apply_rate", "user_id"],
    )
    bucket = F.expr(f"int({k} * (position - 1) div total)").alias("cluster_id")
    initial_assignments = materialize(ranked.select("user_id", bucket, *USER_FEATURES))
    return run_lloyd_kmeans(initial_assignments, USER_FEATURES, MAX_ITERATIONS).select(
        "user_id", "cluster_id", "distance"
    )


def user_segmentation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = CLUSTERS,
    step: str = "all",
) -> DataFrame:
    """Cluster users by behaviour, label the segments and overwrite the segment table.

    The ``validate`` step only counts events and distinct users per event type.
    """
    validate_choice("step", step, ("all", "validate"))
    events = find_input(spark, data_dir, "behavior_events").read_required()
    if step == "validate":
        aggregations = [
            F.count("*").alias("events"),
            F.count_distinct("user_id").alias("users"),
        ]
        return events.groupBy("event_type").agg(*aggregations)
    return store_segments(events, resolve_output_dir(spark, out_dir), k).drop(
        "analyzed_at"
    )


def segment_dashboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the user count and feature means per stored segment. Run segmentation first if the table is missing."""
    out_dir = resolve_output_dir(spark, out_dir)
    table = StoredTable(spark, out_dir, SEGMENT_TABLE)
    if not table.exists():
        user_segmentation(spark, data_dir, out_dir)
    return summarize_user_groups(table.read(), "segment_name")


def user_segments_reproducible(
    spark: SparkSession, data_dir: str, k: int = CLUSTERS
) -> DataFrame:
    """Cluster users deterministically, regardless of how the data is partitioned."""
    return assign_deterministic_clusters(
        build_user_features(read_input(spark, data_dir, "behavior_events")), k
    )
