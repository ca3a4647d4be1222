"""Keep text embeddings in sync with the catalog, and run text-based search and recommendations.

None of these jobs reads an ``embedding`` column, so they also cover newly imported postings.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.functions.text import concat_non_empty
from jobloom.operators.neighbours import nearest_approx, search_distinct_vectors
from jobloom.plans.catalog.loading import upload_postings
from jobloom.plans.inference.text_space import TextSpace
from jobloom.plans.people.documents import get_resume_texts
from jobloom.plans.people.profiles import ANSWERS, merge_profiles, profile_text
from jobloom.plans.recommend import from_profiles
from jobloom.plans.recommend.from_profiles import (
    EXACT_WISHES,
    RECOMMENDATIONS,
    SURVEY_TABLE,
)
from jobloom.plans.recommend.from_resumes import CANDIDATES, with_newest_fallback
from jobloom.plans.recommend.related import (
    RELATED_POSTINGS,
    RELATION_TABLE,
    store_relations,
)
from jobloom.plans.search.listing import EXACT_FILTERS
from jobloom.plans.search.ranked import (
    RANKED_HITS,
    VECTOR_HITS,
    to_search_hits,
    search_with_keyword_fallback,
)
from jobloom.session import materialize, resolve_output_dir
from jobloom.sources.inputs import (
    find_input,
    read_current_catalog,
    read_input,
    read_inputs,
    read_upload_feed,
)
from jobloom.sources.outputs import write_summary
from jobloom.sources.stored import StoredTable

POSTING = "posting"
SURVEY = "survey"
RESUME = "resume"

# Occupation is the strongest signal of user preference, so it appears this many times in the query text.
OCCUPATION_REPEATS = 4


def _select_with_kind(
    kind: str, rows: DataFrame, id_column: str, *columns: Column | str
) -> DataFrame:
    return rows.select(
        F.lit(kind).alias("kind"), F.col(id_column).alias("id"), *columns
    )


def _to_query_texts(queries: DataFrame) -> DataFrame:
    return queries.withColumnsRenamed({"query_id": "id", "query_text": "text"})


def _compute_table_stats(name: str, rows: DataFrame, score: str) -> DataFrame:
    return rows.agg(
        F.lit(name).alias("table_name"),
        F.count_if(F.col("rank") == 1).alias("list_count"),
        F.count("*").alias("row_count"),
        F.round(F.avg(score), 6).alias("mean_score"),
    )


def posting_model_embedding(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sentence_model: str | None = None,
    relearn: bool = False,
) -> DataFrame:
    """Store an embedding for every posting, profile and latest resume, using the model directory ``sentence_model``.

    Without a model, fall back to an encoder fitted on the catalog. The ``encoder`` column records which was used.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    catalog = read_input(spark, data_dir, "job_catalog")
    submissions, documents = read_inputs(
        spark, data_dir, "survey_submissions", "user_documents"
    )
    space = TextSpace(catalog, out_dir, sentence_model, relearn)
    surveys = _select_with_kind(
        SURVEY, merge_profiles(submissions), "user_id", profile_text().alias("text")
    )
    resumes = _select_with_kind(
        RESUME,
        get_resume_texts(documents),
        "document_id",
        F.col("resume_text").alias("text"),
    )
    postings = _select_with_kind(
        POSTING, space.posting_vectors(catalog), "id", "encoder", "vector"
    )
    vectors = postings.unionByName(space.embed(surveys.union(resumes)))
    return StoredTable(spark, out_dir, "text_embeddings").replace(vectors)


def catalog_vector_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sentence_model: str | None = None,
) -> DataFrame:
    """Upsert the feed into the catalog, then embed only the postings whose text is new or has changed.

    Return each posting's old and new vector, and write the embedding coverage counts to the summary.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    old_catalog = read_current_catalog(spark, data_dir, out_dir)
    space = TextSpace(old_catalog, out_dir, sentence_model)
    old_vectors = space.posting_vectors(old_catalog).select(
        "id", F.col("vector").alias("old_vector")
    )
    new_catalog = upload_postings(read_upload_feed(spark, data_dir), data_dir, out_dir)
    new_vectors = space.posting_vectors(new_catalog, "title", "action")
    coverage = (
        new_vectors.agg(
            F.count("*").alias("postings"), F.count("vector").alias("with_vector")
        )
        .first()
        .asDict()
    )
    write_summary(
        spark, out_dir, "catalog_vector_refresh", coverage | {"encoder": space.encoder}
    )
    return new_vectors.join(old_vectors, "id", "left").select(
        "id", "title", "action", "old_vector", "vector"
    )


def text_similarity_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sentence_model: str | None = None,
    related: int = RELATED_POSTINGS,
    recommended: int = RECOMMENDATIONS,
    recall: float = 0.9,
) -> DataFrame:
    """Embed the texts, then replace the posting relations and the survey recommendations using those vectors.

    ``recall`` is the target recall of the approximate nearest neighbour searches; 1 makes them exact.
    Return summary statistics for both tables.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    find_input(spark, data_dir, "job_catalog").read_required()
    vectors = posting_model_embedding(spark, data_dir, out_dir, sentence_model).filter(
        F.col("vector").isNotNull()
    )
    postings, users = (
        vectors.filter(F.col("kind") == kind) for kind in (POSTING, SURVEY)
    )
    relations = store_relations(
        nearest_approx(postings, postings, related, recall, exclude_self=True), out_dir
    )
    # Search once per distinct vector: surveys are a few choices from fixed lists, so most vectors are duplicates.
    neighbours = search_distinct_vectors(
        users, lambda queries: nearest_approx(queries, postings, recommended, recall)
    )
    recommendations = from_profiles.store_survey_recommendations(
        neighbours, users, out_dir
    )
    return _compute_table_stats(RELATION_TABLE, relations, "similarity_score").union(
        _compute_table_stats(SURVEY_TABLE, recommendations, "match_score")
    )


def text_vector_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sentence_model: str | None = None,
    k: int = VECTOR_HITS,
) -> DataFrame:
    """Embed each query, apply exact-match filters, and rank the stored posting vectors by cosine similarity."""
    queries, catalog = read_inputs(spark, data_dir, "search_queries", "job_catalog")
    space = TextSpace(catalog, resolve_output_dir(spark, out_dir), sentence_model)
    return to_search_hits(
        space.search(_to_query_texts(queries), catalog, k, EXACT_FILTERS)
    )


def text_hybrid_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sentence_model: str | None = None,
    k: int = RANKED_HITS,
) -> DataFrame:
    """Search the stored posting vectors by query text, falling back to keyword search for queries with no hits.

    Posting vectors exclude company names, so company name queries are the usual reason for the fallback.
    """
    queries, catalog = read_inputs(spark, data_dir, "search_queries", "job_catalog")
    space = TextSpace(catalog, resolve_output_dir(spark, out_dir), sentence_model)
    return search_with_keyword_fallback(
        to_search_hits(space.search(_to_query_texts(queries), catalog, k)),
        queries,
        catalog,
        k,
    )


def survey_text_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sentence_model: str | None = None,
    k: int = RECOMMENDATIONS,
) -> DataFrame:
    """Recommend postings from the text of each user's survey answers, falling back to the newest partial matches.

    Overwrite the stored general recommendations of the surveyed users, leaving other users' rows unchanged.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    submissions, catalog = read_inputs(
        spark, data_dir, "survey_submissions", "job_catalog"
    )
    profiles = materialize(
        merge_profiles(submissions).withColumn("location", F.col("region"))
    )
    query_text = concat_non_empty(
        " ", *ANSWERS, *["occupation"] * (OCCUPATION_REPEATS - 1)
    )
    queries = profiles.withColumns({"id": F.col("user_id"), "text": query_text})
    hits = TextSpace(catalog, out_dir, sentence_model).search(
        queries, catalog, k, EXACT_WISHES
    )
    recommendations = from_profiles.with_partial_match_fallback(
        hits, profiles, catalog, k
    )
    return from_profiles.store_general_recommendations(
        recommendations, profiles, out_dir
    )


def resume_text_candidates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sentence_model: str | None = None,
    k: int = CANDIDATES,
) -> DataFrame:
    """Find candidate postings from the full text of each user's latest resume, falling back to the newest postings."""
    documents, catalog = read_inputs(spark, data_dir, "user_documents", "job_catalog")
    resumes = materialize(get_resume_texts(documents))
    queries = resumes.select(
        F.col("user_id").alias("id"), F.col("resume_text").alias("text")
    )
    hits = TextSpace(
        catalog, resolve_output_dir(spark, out_dir), sentence_model
    ).search(queries, catalog, k)
    return with_newest_fallback(hits, resumes, catalog, k)
