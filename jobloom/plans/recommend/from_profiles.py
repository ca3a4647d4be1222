"""Recommendations based on users' preference survey answers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.functions.ids import stable_id
from jobloom.functions.text import is_non_empty
from jobloom.operators.joins import lookup_join
from jobloom.operators.merge import replace_groups
from jobloom.operators.neighbours import nearest, nearest_approx
from jobloom.operators.ranking import first_per_group, top_per_group
from jobloom.operators.substring import explode_fields, substring_join
from jobloom.plans.catalog.columns import newest_first, select_usable_vectors
from jobloom.plans.people.profiles import ANSWERS, answers_text, merge_profiles
from jobloom.plans.recommend.from_resumes import with_posting_details
from jobloom.session import materialize, resolve_output_dir
from jobloom.sources.inputs import read_input
from jobloom.sources.stored import StoredTable

RECOMMENDATIONS = 10
SURVEY_TABLE = "survey_recommendations"
GENERAL_TABLE = "general_recommendations"

# The reason shown with a recommendation: "survey-based similarity", with the cosine similarity as a percentage.
REASON_FORMAT = "설문 기반 유사도 %.1f%%"

# Preference columns: vector search requires exact matches; the fallback requires a substring match on any one.
EXACT_WISHES = ("location", "career_type")
_LOOSE_WISHES = ("job_type", "location", "career_type")


def get_user_vectors(submissions: DataFrame) -> DataFrame:
    """Return each user's latest submitted embedding if it is valid, never falling back to an older one."""
    with_embedding = submissions.filter(F.col("embedding").isNotNull())
    latest = first_per_group(
        with_embedding, ["user_id"], [F.desc("submitted_at"), F.desc("submission_id")]
    )
    return select_usable_vectors(latest, "user_id")


def _to_user_recommendations(neighbours: DataFrame) -> DataFrame:
    return neighbours.select(
        F.col("query_id").alias("user_id"),
        F.col("id").alias("job_id"),
        "rank",
        F.col("score").alias("match_score"),
    )


def store_survey_recommendations(
    neighbours: DataFrame, surveys: DataFrame, out_dir: str
) -> DataFrame:
    """Overwrite the table with each user's nearest postings and display reasons, unless ``surveys`` is empty."""
    table = StoredTable(neighbours.sparkSession, out_dir, SURVEY_TABLE)
    recommendations = neighbours.select(
        stable_id("rec", "query_id", "id").alias("id"),
        F.col("query_id").alias("user_id"),
        neighbours["id"].alias("job_id"),
        "rank",
        F.col("score").alias("match_score"),
        F.format_string(REASON_FORMAT, F.col("cosine") * 100).alias("reason"),
    )
    if surveys.isEmpty():
        return table.read() if table.exists() else recommendations
    return table.replace(recommendations)


def find_newest_partial_matches(
    profiles: DataFrame, catalog: DataFrame, k: int
) -> DataFrame:
    """Return the ``k`` newest postings containing any of a profile's preferences, or the newest overall if it has none.

    A user's top ``k`` are a subset of the top ``k`` per preference, which are a subset of the top ``k`` per column
    value. Both limits are applied first, so each user is joined to at most ``k`` postings per preference.
    """
    exploded_fields = explode_fields(
        "value", {name: F.lower(name) for name in _LOOSE_WISHES} | {"all": F.lit("")}
    )
    has_no_preferences = ~is_non_empty(F.concat_ws("", *_LOOSE_WISHES))
    preferences = profiles.select(
        "user_id", has_no_preferences.alias("wishless"), exploded_fields
    )
    preferences = preferences.filter(
        F.when(F.col("field") == "all", F.col("wishless")).otherwise(
            is_non_empty("value")
        )
    )
    preferences = materialize(
        preferences.select("user_id", "field", F.col("value").alias("needle"))
    )

    catalog_values = catalog.select("id", "created_at", exploded_fields)
    top_per_value = top_per_group(catalog_values, ["field", "value"], newest_first(), k)
    matches = substring_join(
        top_per_value.select(
            "id", "created_at", "field", F.array("value").alias("texts")
        ),
        preferences,
    )
    join_keys = ["field", "needle"]
    top_per_preference = (
        top_per_group(matches, join_keys, newest_first(), k)
        .groupBy(*join_keys)
        .agg(F.collect_list(F.struct("id", "created_at")).alias("postings"))
    )
    candidates = (
        lookup_join(preferences, top_per_preference, join_keys)
        .groupBy("user_id")
        .agg(F.array_distinct(F.flatten(F.collect_list("postings"))).alias("postings"))
    )
    top_per_user = top_per_group(
        candidates.select("user_id", F.inline("postings")),
        ["user_id"],
        newest_first(),
        k,
    )
    return top_per_user.select("user_id", F.col("id").alias("job_id"), "rank")


def with_partial_match_fallback(
    neighbours: DataFrame, profiles: DataFrame, catalog: DataFrame, k: int
) -> DataFrame:
    """Return each user's ``neighbours``, or partial matches if there are none, labeled with the ``method`` used."""
    vector_matches = materialize(
        _to_user_recommendations(neighbours).drop("match_score")
    )
    unmatched_profiles = profiles.join(
        vector_matches.filter(F.col("rank") == 1), "user_id", "left_anti"
    )
    fallback = find_newest_partial_matches(unmatched_profiles, catalog, k).withColumn(
        "method", F.lit("fallback")
    )
    return vector_matches.withColumn("method", F.lit("vector")).unionByName(fallback)


def store_general_recommendations(
    recommendations: DataFrame, refreshed: DataFrame, out_dir: str
) -> DataFrame:
    """Replace the stored recommendations for the ``refreshed`` users and return the full table."""
    table = StoredTable(recommendations.sparkSession, out_dir, GENERAL_TABLE)
    return table.merge(
        recommendations,
        replace_groups,
        ["user_id"],
        refreshed.select("user_id").distinct(),
    )


def general_recommendations(
    submissions: DataFrame, catalog: DataFrame, k: int = RECOMMENDATIONS
) -> DataFrame:
    """Return the nearest postings in each user's region and career type, or partial matches if there are none."""
    profiles = merge_profiles(submissions, (*ANSWERS, "embedding")).withColumn(
        "location", F.col("region")
    )
    profiles = materialize(profiles)
    query_vectors = select_usable_vectors(
        profiles.filter(answers_text().isNotNull()), "user_id", *EXACT_WISHES
    )
    neighbours = nearest(
        query_vectors,
        select_usable_vectors(catalog, "id", *EXACT_WISHES),
        k,
        EXACT_WISHES,
    )
    return with_partial_match_fallback(neighbours, profiles, catalog, k)


def survey_recommendations_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = RECOMMENDATIONS,
) -> DataFrame:
    """Overwrite the table with the ``k`` postings nearest to each user's survey, unless there are no surveys."""
    submissions = read_input(spark, data_dir, "survey_submissions")
    neighbours = nearest(
        get_user_vectors(submissions),
        select_usable_vectors(read_input(spark, data_dir, "job_catalog"), "id"),
        k,
    )
    return store_survey_recommendations(
        neighbours, submissions, resolve_output_dir(spark, out_dir)
    )


def survey_recommendations_approx(
    spark: SparkSession, data_dir: str, k: int = RECOMMENDATIONS, recall: float = 0.95
) -> DataFrame:
    """Return ``k`` postings per surveyed user using approximate nearest neighbour search with a target ``recall``."""
    user_vectors = get_user_vectors(read_input(spark, data_dir, "survey_submissions"))
    return _to_user_recommendations(
        nearest_approx(
            user_vectors,
            select_usable_vectors(read_input(spark, data_dir, "job_catalog"), "id"),
            k,
            recall,
        )
    )


def general_recommendations_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = RECOMMENDATIONS,
) -> DataFrame:
    """Replace the stored recommendations for every surveyed user, leaving other users unchanged."""
    submissions = read_input(spark, data_dir, "survey_submissions")
    recommendations = general_recommendations(
        submissions, read_input(spark, data_dir, "job_catalog"), k
    )
    return store_general_recommendations(
        recommendations, submissions, resolve_output_dir(spark, out_dir)
    )


def general_recommendation_details(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return stored general recommendations with posting details, excluding postings no longer in the catalog.

    The recommendations are computed first if the table does not exist.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    table = StoredTable(spark, out_dir, GENERAL_TABLE)
    recommendations = (
        table.read()
        if table.exists()
        else general_recommendations_refresh(spark, data_dir, out_dir)
    )
    return with_posting_details(
        recommendations, read_input(spark, data_dir, "job_catalog"), "inner"
    )
