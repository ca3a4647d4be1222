"""Jobs that prompt an LLM for each row and parse its replies.

Rows that already have a reply are not sent again. With a ``model``, new replies are written to the same tables as
recorded replies. Without one, unanswered rows are returned as pending, with the ``messages`` that would be sent,
ready for an external batch service.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobloom.functions.text import filled, is_non_empty
from jobloom.functions.times import utc_now
from jobloom.operators.joins import lookup_join
from jobloom.operators.prompting import message, with_replies
from jobloom.operators.ranking import collect_ranked_list
from jobloom.plans.catalog.columns import TEXT_COLUMNS
from jobloom.plans.crawl.openings import (
    OPENING_FIELDS,
    store_openings,
    with_opening_fields,
)
from jobloom.plans.crawl.pages import with_visible_text
from jobloom.plans.people.documents import (
    get_resume_texts,
    store_gradings,
    with_grading,
)
from jobloom.plans.people.profiles import ANSWERS, merge_profiles
from jobloom.plans.recommend.from_resumes import (
    retrieve_resume_candidates,
    store_best_matches,
    with_match_scores,
)
from jobloom.plans.search.chat import build_chat_contexts, get_recent_turns
from jobloom.session import materialize, resolve_output_dir
from jobloom.sources.chat_model import ChatModel
from jobloom.sources.inputs import read_input, read_inputs
from jobloom.sources.stored import StoredTable

GRADING_TASK = (
    "Grade the application document below as a recruiting consultant would. Answer in Korean with one JSON object: "
    '"total_score" (0 to 100), "ai_summary", "scores" (a list of objects with "category", "score" and "max_score", '
    'covering spelling, structure, fit for the job, described results and keywords) and "feedbacks" (a list of '
    'objects with "feedback_type", which is overall, section or keyword, "section" and "content").'
)
MATCHING_TASK = (
    "Judge how well the applicant below fits the posting. Answer with one JSON object: "
    '"match_score" (0 to 100) and "reason" (two or three sentences in Korean).'
)
EXTRACTION_TASK = (
    f"Read the job page below. Answer with one JSON object that has the keys {', '.join(OPENING_FIELDS)}. "
    "Each value is a short string in the page's language, or null if the page does not say. "
    "Write the deadline as YYYY-MM-DD and separate skills with commas."
)
ADVICE_TASK = (
    "You advise job seekers on a job board. Answer in the language of the question, rely on the postings below "
    "if there are any, and say so when they do not hold the answer."
)

EXTRACTING_TEMPERATURE = 0.0
JUDGING_TEMPERATURE = 0.2
CHATTING_TEMPERATURE = 0.4


def _format_prompt_section(heading: str, *column_names: str) -> Column:
    """Format a heading and one ``name: value`` line per non-empty column, or return null if all are empty."""
    lines = F.concat_ws(
        "\n", *(F.concat(F.lit(f"{name}: "), filled(name)) for name in column_names)
    )
    return F.concat(F.lit(f"[{heading}]\n"), filled(lines))


def _with_messages(rows: DataFrame, task: str, *sections: Column) -> DataFrame:
    user_message = message("user", F.concat_ws("\n\n", *sections))
    return rows.withColumn("messages", F.array(message("system", task), user_message))


def build_grading_requests(documents: DataFrame, submissions: DataFrame) -> DataFrame:
    """Add grading prompt ``messages`` to each document, with the user's survey answers as context."""
    profiles = merge_profiles(submissions).select(
        "user_id", _format_prompt_section("applicant", *ANSWERS).alias("applicant")
    )
    with_profile = lookup_join(documents, profiles, ["user_id"], "left")
    return _with_messages(
        with_profile,
        GRADING_TASK,
        F.col("applicant"),
        _format_prompt_section("document", "doc_type", "original_text"),
    )


def build_matching_requests(documents: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build match-scoring prompt ``messages`` for each resume-posting pair from ``retrieve_resume_candidates``."""
    postings = catalog.select(
        F.col("id").alias("job_id"),
        _format_prompt_section("posting", *TEXT_COLUMNS).alias("posting"),
    )
    pairs = lookup_join(
        materialize(retrieve_resume_candidates(documents, catalog)),
        postings,
        ["job_id"],
    )
    pairs = pairs.join(get_resume_texts(documents), ["user_id", "document_id"])
    return _with_messages(
        pairs,
        MATCHING_TASK,
        _format_prompt_section("applicant", "resume_text"),
        F.col("posting"),
    )


def _build_chat_histories(conversations: DataFrame, questions: DataFrame) -> DataFrame:
    """Collect each conversation's message ``history`` from the most recent turns before its ``question``."""
    question_turns = questions.select(
        "conv_id", F.col("question.turn").alias("asked_at")
    )
    prior_turns = lookup_join(conversations, question_turns, ["conv_id"]).filter(
        F.col("turn") < F.col("asked_at")
    )
    recent_turns = (
        get_recent_turns(prior_turns)
        .dropna(subset="text")
        .withColumnRenamed("message_no", "rank")
    )
    ordered_messages = collect_ranked_list(
        F.struct("role", F.col("text").alias("content")).alias("message")
    )
    return recent_turns.groupBy("conv_id").agg(
        ordered_messages["message"].alias("history")
    )


def build_chat_requests(conversations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build prompt ``messages`` for each conversation's latest question, with retrieved postings and chat history."""
    user_turns = conversations.filter(
        (F.col("role") == "user") & is_non_empty("text") & F.col("turn").isNotNull()
    )
    questions = materialize(
        user_turns.groupBy("conv_id").agg(
            F.max(F.struct("turn", "text")).alias("question")
        )
    )
    histories = _build_chat_histories(conversations, questions)
    queries = questions.select(
        F.col("conv_id").alias("query_id"), F.col("question.text").alias("query_text")
    )
    contexts = build_chat_contexts(queries, catalog).withColumnRenamed(
        "query_id", "conv_id"
    )
    messages = F.concat(
        F.array(
            message(
                "system", F.concat_ws("\n\n", F.lit(ADVICE_TASK), filled("context"))
            )
        ),
        F.coalesce("history", F.array()),
        F.array(message("user", F.col("question.text"))),
    )
    joined = questions.join(contexts, "conv_id").join(histories, "conv_id", "left")
    return joined.select(
        "conv_id", "question.turn", "source_ids", messages.alias("messages")
    )


def _with_null_reply(requests: DataFrame) -> DataFrame:
    return requests.withColumn("model_reply", F.lit(None).cast("string"))


def _build_complete_requests(scored: DataFrame) -> DataFrame:
    """Format each user's scored candidates as one request. Users with a failed call are deferred to the next run."""
    is_complete = F.bool_and(F.col("model_reply").isNotNull()).over(
        Window.partitionBy("user_id")
    )
    request_columns = {
        "requested_at": utc_now(),
        "reply_id": F.col("rank"),
        "candidate_no": F.col("rank"),
    }
    return (
        scored.withColumn("complete", is_complete)
        .filter("complete")
        .withColumns(request_columns)
    )


def document_model_grading(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: ChatModel | None = None,
) -> DataFrame:
    """Grade each uploaded document with an LLM, using the user's survey answers as context."""
    out_dir = resolve_output_dir(spark, out_dir)
    documents = read_input(spark, data_dir, "user_documents").drop("embedding")
    requests = build_grading_requests(
        documents, read_input(spark, data_dir, "survey_submissions")
    )
    replies = with_replies(requests, model, JUDGING_TEMPERATURE, out_dir)
    if model:
        store_gradings(replies.select(*documents.columns), out_dir)
    grading_columns = ["parsed", "total_score", "ai_summary", "scores", "feedbacks"]
    gradings = with_grading(replies).select(
        "document_id", "user_id", "messages", "reply_status", *grading_columns
    )
    return StoredTable(spark, out_dir, "document_gradings").replace(gradings)


def candidate_model_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: ChatModel | None = None,
) -> DataFrame:
    """Use an LLM to score each candidate posting against the user's latest resume and explain the score.

    Candidates without a reply fall back to cosine similarity as a percentage; ``scored_by`` records which was used.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    requests = build_matching_requests(
        *read_inputs(spark, data_dir, "user_documents", "job_catalog")
    )
    scored = with_match_scores(
        with_replies(_with_null_reply(requests), model, JUDGING_TEMPERATURE, out_dir)
    )
    if model:
        store_best_matches(_build_complete_requests(scored), out_dir)
    has_reply = F.col("model_reply").isNotNull()
    candidate_scores = scored.select(
        "user_id",
        "document_id",
        "job_id",
        F.col("rank").alias("candidate_no"),
        "messages",
        "reply_status",
        F.when(has_reply, "model")
        .when(F.col("score").isNotNull(), "cosine")
        .alias("scored_by"),
        F.when(has_reply, F.col("match_score"))
        .otherwise(F.round(F.col("score") * 100, 4))
        .alias("match_score"),
        "reason",
    )
    return StoredTable(spark, out_dir, "candidate_scores").replace(candidate_scores)


def page_field_extraction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: ChatModel | None = None,
) -> DataFrame:
    """Extract title, category, region, skills and deadline from each job page's text with an LLM."""
    out_dir = resolve_output_dir(spark, out_dir)
    pages = read_input(spark, data_dir, "career_pages")
    requests = _with_messages(with_visible_text(pages), EXTRACTION_TASK, F.col("text"))
    requests = requests.select("page_id", "url", "messages", "model_reply")
    replies = with_replies(requests, model, EXTRACTING_TEMPERATURE, out_dir)
    if model:
        pages_with_replies = pages.join(
            replies.select("page_id", F.col("model_reply").alias("reply")),
            "page_id",
            "left",
        )
        store_openings(
            pages_with_replies.withColumn(
                "model_reply", F.coalesce("model_reply", "reply")
            ),
            out_dir,
        )
    return StoredTable(spark, out_dir, "page_fields").replace(
        with_opening_fields(replies).drop("model_reply")
    )


def chat_model_answers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: ChatModel | None = None,
) -> DataFrame:
    """Answer each conversation's latest question with an LLM, using retrieved postings as context."""
    out_dir = resolve_output_dir(spark, out_dir)
    requests = build_chat_requests(
        *read_inputs(spark, data_dir, "conversations", "job_catalog")
    )
    answers = with_replies(
        _with_null_reply(requests), model, CHATTING_TEMPERATURE, out_dir
    )
    return StoredTable(spark, out_dir, "chat_answers").replace(answers)
