"""Prompt inputs for the chat assistant: retrieved postings and recent conversation history."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobloom.functions.text import is_non_empty, words
from jobloom.operators.joins import prefiltered_lookup_join, lookup_join
from jobloom.operators.ranking import collect_ranked_list, top_per_group
from jobloom.operators.substring import substring_join
from jobloom.session import materialize
from jobloom.sources.inputs import read_input, read_inputs

QUESTION_WORDS = 5
CONTEXT_POSTINGS = 3
HISTORY_TURNS = 6
SPEAKING_ROLES = ("user", "assistant")

_MATCHED_COLUMNS = ("title", "description", "job_type", "company")

# Context block format for a posting. Each line is (label, column, max length, null placeholder).
_BLOCK_HEADING = "[공고 %d]\n"
_BLOCK_LINES = (
    ("ID", "id", None, "None"),
    ("제목", "title", None, "None"),
    ("회사", "company", None, "None"),
    ("위치", "location", None, "None"),
    ("직무", "job_type", None, "None"),
    ("경력", "career_type", None, "None"),
    ("학력", "education", None, "None"),
    ("급여", "salary", None, "None"),
    ("자격요건", "requirements", 600, ""),
    ("우대사항", "preferred", 300, ""),
    ("복리후생", "benefits", 300, ""),
    ("채용절차", "process", None, ""),
    ("마감일", "deadline", None, "None"),
)
_BLOCK_SEPARATOR = "\n---\n"


def _format_posting_lines() -> Column:
    def format_line(
        label: str, col_name: str, max_length: int | None, null_text: str
    ) -> Column:
        value = F.substring(col_name, 1, max_length) if max_length else F.col(col_name)
        return F.concat(
            F.lit(f"{label}: "), F.coalesce(value, F.lit(null_text)), F.lit("\n")
        )

    return F.concat(*(format_line(*spec) for spec in _BLOCK_LINES))


def build_chat_contexts(
    queries: DataFrame, catalog: DataFrame, max_words: int | None = None
) -> DataFrame:
    """For each question, return the ``source_ids`` and ``context`` of postings that contain any of its words.

    If ``max_words`` is set, only that many leading words are used. A question's lowest matching ids are always among
    the lowest ids of its words, so matches are pruned to the top few per word before joining to the questions.
    """
    questions = queries.filter(is_non_empty("query_text"))
    tokens = words(F.lower("query_text"))
    tokens = F.array_distinct(F.slice(tokens, 1, max_words) if max_words else tokens)
    field = F.lit("posting").alias("field")
    # A question with no tokens searches for the empty string, which matches every posting.
    needles = questions.select(
        "query_id", field, F.explode_outer(tokens).alias("needle")
    ).fillna({"needle": ""})
    # Tokens contain no whitespace, so a match cannot span two of the concatenated columns.
    texts = F.array(F.lower(F.concat_ws("\n", *_MATCHED_COLUMNS))).alias("texts")
    matches = substring_join(catalog.select("id", field, texts), needles)
    top_matches = top_per_group(matches, ["needle"], ["id"], CONTEXT_POSTINGS)
    top_ids = top_matches.groupBy("needle").agg(F.collect_list("id").alias("ids"))
    candidates = (
        lookup_join(needles, top_ids, ["needle"])
        .select("query_id", F.explode("ids").alias("id"))
        .distinct()
    )
    sources = materialize(
        top_per_group(candidates, ["query_id"], ["id"], CONTEXT_POSTINGS)
    )

    formatted = prefiltered_lookup_join(
        sources, catalog.select("id", _format_posting_lines().alias("lines")), ["id"]
    )
    block = F.concat(F.format_string(_BLOCK_HEADING, "rank"), "lines").alias("block")
    per_question = formatted.groupBy("query_id").agg(
        collect_ranked_list("id", block).alias("sources")
    )
    return questions.join(per_question, "query_id", "left").select(
        "query_id",
        F.coalesce("sources.id", F.array()).alias("source_ids"),
        F.concat_ws(_BLOCK_SEPARATOR, "sources.block").alias("context"),
    )


def get_recent_turns(
    conversations: DataFrame, max_turns: int = HISTORY_TURNS
) -> DataFrame:
    """Return the user and assistant messages in the last ``max_turns`` turns of each conversation, oldest first.

    The limit is applied before the role filter, so system messages count towards it.
    """
    recent = top_per_group(
        conversations,
        ["conv_id"],
        [F.desc("turn"), F.desc("role"), F.desc("text")],
        max_turns,
    )
    messages = recent.filter(F.col("role").isin(*SPEAKING_ROLES))
    message_no = F.row_number().over(
        Window.partitionBy("conv_id").orderBy(F.desc("rank"))
    )
    return messages.select(
        "conv_id", message_no.alias("message_no"), "turn", "role", "text"
    )


def chat_context_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve up to three postings for each chat question and build the assistant's context from them."""
    return build_chat_contexts(
        *read_inputs(spark, data_dir, "search_queries", "job_catalog"), QUESTION_WORDS
    )


def chat_history_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each conversation to the recent turns included in the assistant's prompt."""
    return get_recent_turns(read_input(spark, data_dir, "conversations"))
