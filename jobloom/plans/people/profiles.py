"""User profiles merged from survey submissions. A null keeps the previous answer; an empty string overwrites it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.functions.text import cleaned, concat_non_empty
from jobloom.operators.merge import insert_absent, upsert_non_null
from jobloom.session import resolve_output_dir
from jobloom.sources.inputs import read_input
from jobloom.sources.stored import StoredTable

ANSWERS = ("job_type", "region", "occupation", "career_type", "education")

# Field order in the profile text, and the default text for a profile with no answers.
_TEXT_ORDER = ("job_type", "occupation", "career_type", "education", "region")
DEFAULT_PROFILE_TEXT = "IT 개발"


def merge_profiles(
    submissions: DataFrame, fields: tuple[str, ...] = ANSWERS
) -> DataFrame:
    """Return each user's latest non-null value per field, first and last submission times, and submission count."""
    sort_key = F.struct("submitted_at", "submission_id")
    return submissions.groupBy("user_id").agg(
        *(
            F.max_by(name, F.when(F.col(name).isNotNull(), sort_key)).alias(name)
            for name in fields
        ),
        F.min("submitted_at").alias("created_at"),
        F.max("submitted_at").alias("updated_at"),
        F.count("*").alias("submission_count"),
    )


def answers_text() -> Column:
    """Concatenate a profile's answers into one line, or return null if all are blank."""
    return cleaned(concat_non_empty(" ", *_TEXT_ORDER))


def profile_text() -> Column:
    """Build the embedding input text for a profile."""
    return F.coalesce(answers_text(), F.lit(DEFAULT_PROFILE_TEXT))


def register_users(rows: DataFrame, out_dir: str) -> None:
    """Insert new users from ``rows`` into the users table, each with their earliest ``created_at``."""
    users = rows.groupBy("user_id").agg(F.min("created_at").alias("created_at"))
    StoredTable(rows.sparkSession, out_dir, "users").merge(
        users, insert_absent, ["user_id"]
    )


def survey_profile_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert survey submissions into the stored profiles, keeping previous values for unanswered fields.

    Submissions are stored by ID, and the affected profiles are rebuilt from that history. This makes the merge
    idempotent: replayed, overlapping or out-of-order batches produce the same result.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    submissions = read_input(spark, data_dir, "survey_submissions").drop("embedding")
    history = StoredTable(spark, out_dir, "survey_history").merge(
        submissions, insert_absent, ["submission_id"]
    )
    table = StoredTable(spark, out_dir, "survey_profiles")
    profiles = merge_profiles(history)
    if table.exists():
        updates = profiles.join(submissions.select("user_id").distinct(), "user_id")
        update_cols = [name for name in profiles.columns if name != "user_id"]
        profiles = upsert_non_null(
            table.read().drop("profile_text"), updates, ["user_id"], update_cols
        )
    stored_profiles = table.replace(profiles.withColumn("profile_text", profile_text()))
    register_users(stored_profiles, out_dir)
    return stored_profiles
