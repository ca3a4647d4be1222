"""Resume-based recommendations: vector search retrieves candidates and a matching model scores them."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobloom.functions.json_values import (
    as_lenient_number,
    get_path,
    or_default,
    extract_object_text,
    get_string,
)
from jobloom.operators.joins import lookup_join
from jobloom.operators.merge import replace_groups
from jobloom.operators.neighbours import nearest
from jobloom.operators.parsing import with_pushdown_barrier, with_parsed_json
from jobloom.operators.ranking import (
    first_per_group,
    collect_ranked_list,
    top_overall,
    top_per_group,
)
from jobloom.plans.catalog.columns import newest_first, select_usable_vectors
from jobloom.plans.people.documents import get_latest_resumes
from jobloom.session import materialize, resolve_output_dir
from jobloom.sources.inputs import read_input, read_inputs
from jobloom.sources.outputs import write_report
from jobloom.sources.stored import StoredTable

BEST_MATCHES = 5
CANDIDATES = 3 * BEST_MATCHES
MATCH_TABLE = "ai_recommendations"

SHOWN_COLUMNS = (
    "title",
    "company",
    "location",
    "job_type",
    "career_type",
    "salary",
    "deadline",
)


def retrieve_resume_candidates(
    documents: DataFrame, catalog: DataFrame, k: int = CANDIDATES
) -> DataFrame:
    """Return the ``k`` postings nearest to each user's latest resume, or the ``k`` newest if there are none."""
    resumes = materialize(get_latest_resumes(documents, "embedding"))
    return with_newest_fallback(
        nearest(
            select_usable_vectors(resumes, "user_id"),
            select_usable_vectors(catalog, "id"),
            k,
        ),
        resumes,
        catalog,
        k,
    )


def with_newest_fallback(
    neighbours: DataFrame, resumes: DataFrame, catalog: DataFrame, k: int
) -> DataFrame:
    """Return the user's ``neighbours`` for each resume, or the ``k`` newest postings if there are none."""
    neighbours_by_user = neighbours.groupBy(F.col("query_id").alias("user_id")).agg(
        collect_ranked_list("id", "score").alias("nearest")
    )
    newest_postings = top_overall(
        catalog.select("id", "created_at"), newest_first(), k
    ).agg(collect_ranked_list("id", F.lit(None).cast("double").alias("score")))
    method = (
        F.when(F.col("nearest").isNull(), "newest").otherwise("vector").alias("method")
    )
    candidate_lists = resumes.join(neighbours_by_user, "user_id", "left").select(
        "user_id",
        "document_id",
        method,
        F.coalesce("nearest", newest_postings.scalar()).alias("candidates"),
    )
    return candidate_lists.select("*", F.inline("candidates")).select(
        "user_id", "document_id", F.col("id").alias("job_id"), "rank", "score", "method"
    )


def with_match_scores(replies: DataFrame) -> DataFrame:
    """Add ``match_score``, ``reason`` and ``readable`` from each ``model_reply``. Unparseable replies score 0."""
    reply = F.col("_reply")
    score = F.col("match_score")
    parsed_replies = with_parsed_json(
        replies, "_reply", extract_object_text("model_reply")
    )
    parsed_score = F.when(
        reply.isNotNull(),
        or_default(get_path(reply, "match_score"), as_lenient_number, 0.0),
    )
    return (
        with_pushdown_barrier(parsed_replies, match_score=parsed_score)
        .withColumns(
            {
                "readable": score.isNotNull(),
                "match_score": F.coalesce(score, F.lit(0.0)),
                "reason": F.coalesce(
                    F.when(score.isNotNull(), get_string(reply, "reason")), F.lit("")
                ),
            }
        )
        .drop("_reply")
    )


def select_best_matches(scored_replies: DataFrame, k: int = BEST_MATCHES) -> DataFrame:
    """Return the top ``k`` postings from each user's latest request, keeping only the latest reply per posting.

    Sorting by request time first and filtering out older requests afterwards lets the top-``k`` limit apply before
    the shuffle, regardless of how many replies a user has.
    """
    deduplicated = first_per_group(
        scored_replies,
        ["user_id", "job_id"],
        [F.desc("requested_at"), F.desc("reply_id")],
    )
    sort_order = [
        F.desc("requested_at"),
        F.desc("match_score"),
        "candidate_no",
        "job_id",
    ]
    top_matches = top_per_group(deduplicated, ["user_id"], sort_order, k)
    with_latest_request = top_matches.withColumn(
        "latest", F.max("requested_at").over(Window.partitionBy("user_id"))
    )
    return with_latest_request.filter(F.col("requested_at") == F.col("latest")).select(
        "user_id", "job_id", "rank", "match_score", "reason"
    )


def store_best_matches(
    scored_replies: DataFrame, out_dir: str, k: int = BEST_MATCHES
) -> DataFrame:
    """Replace stored recommendations for the users in ``scored_replies`` with the ``select_best_matches`` result."""
    table = StoredTable(scored_replies.sparkSession, out_dir, MATCH_TABLE)
    return table.merge(
        select_best_matches(scored_replies, k),
        replace_groups,
        ["user_id"],
        scored_replies.select("user_id").distinct(),
    )


def with_posting_details(
    recommendations: DataFrame, catalog: DataFrame, how: str = "left"
) -> DataFrame:
    """Join the catalog's ``SHOWN_COLUMNS`` on ``job_id``. Unmatched IDs get nulls, or are dropped by an inner join."""
    details = catalog.select(F.col("id").alias("job_id"), *SHOWN_COLUMNS)
    return lookup_join(recommendations, details, ["job_id"], how).select(
        *recommendations.columns, *SHOWN_COLUMNS
    )


def resume_candidate_retrieval(
    spark: SparkSession, data_dir: str, k: int = CANDIDATES
) -> DataFrame:
    """Retrieve candidate postings for each user's latest resume, to be scored by the matching model."""
    documents, catalog = read_inputs(spark, data_dir, "user_documents", "job_catalog")
    return retrieve_resume_candidates(documents, catalog, k)


def ai_recommendations_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = BEST_MATCHES,
) -> DataFrame:
    """Refresh each user's top postings from the matching model's replies, leaving users without replies unchanged."""
    out_dir = resolve_output_dir(spark, out_dir)
    scored_replies = with_match_scores(read_input(spark, data_dir, "match_replies"))
    scored_replies = materialize(
        scored_replies.withColumn(
            "model_reply", F.when(~F.col("readable"), F.col("model_reply"))
        )
    )
    malformed_replies = scored_replies.filter(~F.col("readable")).select(
        "reply_id", "user_id", "job_id", "model_reply"
    )
    write_report(malformed_replies, out_dir, "unreadable_match_replies")
    return with_posting_details(
        store_best_matches(scored_replies, out_dir, k),
        read_input(spark, data_dir, "job_catalog"),
    )
