"""Parse, store and query uploaded documents and their grading model responses."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.functions.ids import stable_id
from jobloom.functions.json_values import (
    as_lenient_number,
    as_number,
    as_string,
    get_path,
    get_objects,
    or_default,
    extract_object_text,
)
from jobloom.operators.merge import replace_groups
from jobloom.operators.parsing import with_pushdown_barrier, with_parsed_json
from jobloom.operators.positions import with_positions
from jobloom.operators.tasks import run_concurrently
from jobloom.plans.people.profiles import register_users
from jobloom.session import materialize, resolve_output_dir
from jobloom.sources.inputs import read_input
from jobloom.sources.stored import StoredTable

RESUME = "resume"

# Fields of score and feedback entries, as key -> (parser, default used when the model omits the key).
_SCORE_KEYS = {
    "category": (as_string, ""),
    "score": (as_number, 0.0),
    "max_score": (as_number, 100.0),
}
_FEEDBACK_KEYS = {
    "feedback_type": (as_string, "overall"),
    "section": (as_string, None),
    "content": (as_string, ""),
}


def _parse_entries(json_array: Column, field_specs: dict) -> Column:
    def parse_entry(entry: Column) -> Column:
        return F.struct(
            *(
                or_default(get_path(entry, key), *spec).alias(key)
                for key, spec in field_specs.items()
            )
        )

    return F.transform(get_objects(json_array), parse_entry)


def with_grading(documents: DataFrame) -> DataFrame:
    """Add ``parsed``, ``total_score``, ``ai_summary``, ``scores`` and ``feedbacks`` from each ``model_reply``.

    If the total score cannot be parsed, the whole reply is invalid: its raw text becomes the summary, with no entries.
    """
    reply = F.col("_reply")
    total_score = F.col("total_score")
    replies = with_parsed_json(documents, "_reply", extract_object_text("model_reply"))
    parsed_score = F.when(
        reply.isNotNull(),
        or_default(get_path(reply, "total_score"), as_lenient_number, 0.0),
    )
    is_parsed = total_score.isNotNull()
    summary = or_default(get_path(reply, "ai_summary"), as_string, "")
    return (
        with_pushdown_barrier(replies, total_score=parsed_score)
        .withColumns(
            {
                "parsed": is_parsed,
                "ai_summary": F.when(is_parsed, summary).otherwise(
                    F.col("model_reply")
                ),
                "scores": _parse_entries(
                    F.when(is_parsed, get_path(reply, "scores")), _SCORE_KEYS
                ),
                "feedbacks": _parse_entries(
                    F.when(is_parsed, get_path(reply, "feedbacks")), _FEEDBACK_KEYS
                ),
            }
        )
        .drop("_reply")
    )


def get_latest_documents(documents: DataFrame, *columns: str) -> DataFrame:
    """Return the latest document per user and type, with ``columns`` and the group's ``document_count``."""
    latest = F.max_by(
        F.struct("document_id", "created_at", *columns),
        F.struct("created_at", "document_id"),
    )
    aggregated = documents.groupBy("user_id", "doc_type").agg(
        latest.alias("newest"), F.count("*").alias("document_count")
    )
    return aggregated.select("user_id", "doc_type", "newest.*", "document_count")


def get_latest_resumes(documents: DataFrame, *columns: str) -> DataFrame:
    """Return ``user_id``, ``document_id`` and ``columns`` for each user's latest resume."""
    latest_resumes = get_latest_documents(
        documents.filter(F.col("doc_type") == RESUME), *columns
    )
    return latest_resumes.select("user_id", "document_id", *columns)


def get_resume_texts(documents: DataFrame) -> DataFrame:
    """Return the full text of each user's latest resume as ``resume_text``."""
    return get_latest_resumes(documents, "original_text").withColumnRenamed(
        "original_text", "resume_text"
    )


def build_document_histories(documents: DataFrame) -> DataFrame:
    """Return every document with its ``total_score`` and its ``position`` in the user's history, newest first."""
    graded = with_grading(documents).select(
        "user_id", "document_id", "doc_type", "title", "total_score", "created_at"
    )
    newest_first = [F.desc("created_at"), F.desc("document_id")]
    return with_positions(graded, "user_id", newest_first).withColumnRenamed(
        "total", "document_count"
    )


def _explode_child_rows(graded: DataFrame, array_col: str) -> DataFrame:
    exploded = graded.select(
        "document_id", "user_id", F.posexplode(array_col).alias("place", "entry")
    )
    entry_no = (F.col("place") + 1).alias("entry_no")
    entry_id = stable_id(array_col, "document_id", "place").alias("id")
    return exploded.select(entry_id, "document_id", "user_id", entry_no, "entry.*")


def store_gradings(documents: DataFrame, out_dir: str) -> DataFrame:
    """Store graded ``documents`` with their scores and feedback, replacing existing rows by ``document_id``."""
    spark = documents.sparkSession
    graded = materialize(with_grading(documents.drop("embedding")).drop("model_reply"))
    tables = {
        "document_scores": _explode_child_rows(graded, "scores"),
        "document_feedbacks": _explode_child_rows(graded, "feedbacks"),
        "documents": graded.drop("scores", "feedbacks"),
    }
    merge_tasks = [
        partial(
            StoredTable(spark, out_dir, name).merge,
            df,
            replace_groups,
            ["document_id"],
            graded,
        )
        for name, df in tables.items()
    ]
    run_concurrently(spark, partial(register_users, graded, out_dir), *merge_tasks)
    count_cols = [
        F.size("scores").alias("score_count"),
        F.size("feedbacks").alias("feedback_count"),
    ]
    return graded.select(
        "document_id",
        "user_id",
        "doc_type",
        "parsed",
        "total_score",
        "ai_summary",
        *count_cols
    )


def document_analysis_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the grading replies into a document table with child tables for scores and feedback."""
    return store_gradings(
        read_input(spark, data_dir, "user_documents"),
        resolve_output_dir(spark, out_dir),
    )


def latest_document_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest document per user and type, with nested scores and feedback."""
    latest = with_grading(
        get_latest_documents(
            read_input(spark, data_dir, "user_documents"), "model_reply"
        )
    )
    return latest.select(
        "user_id",
        "doc_type",
        "document_id",
        "created_at",
        "document_count",
        "scores",
        "feedbacks",
    )


def document_history(
    spark: SparkSession, data_dir: str, doc_type: str | None = None
) -> DataFrame:
    """Return each user's documents and scores, numbered newest first and optionally filtered by ``doc_type``."""
    documents = read_input(spark, data_dir, "user_documents")
    return build_document_histories(
        documents.filter(F.col("doc_type") == doc_type) if doc_type else documents
    )
