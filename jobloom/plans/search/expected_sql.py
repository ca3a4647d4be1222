"""Brute-force DuckDB reference queries that give the expected output of the search jobs in tests."""

from jobloom.functions.expected_sql import cosine, terms, is_valid_embedding, words


def _pagination_sql(queries: str, catalog: str, join_condition: str) -> str:
    return f"""
    WITH q AS MATERIALIZED (
        SELECT *, if(page_size BETWEEN 1 AND 100, page_size, 20) AS size, greatest(page_no, 1)::BIGINT AS page
        FROM ({queries})),
    c AS MATERIALIZED ({catalog}),
    hits AS (
        SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY created_at DESC, id) AS hit_no, id, title
        FROM q JOIN c ON {join_condition})
    SELECT q.query_id, hit_no, id AS job_id, title, (SELECT count(*) FROM hits WHERE query_id = q.query_id) AS total
    FROM q LEFT JOIN hits ON hits.query_id = q.query_id AND hit_no > (page - 1) * size AND hit_no <= page * size
    """


def _optional_filters_sql(**conditions: str) -> str:
    return " AND ".join(
        f"(coalesce(q.{name}, '') = '' OR {condition})"
        for name, condition in conditions.items()
    )


def _contains_sql(name: str, *columns: str) -> str:
    return " OR ".join(
        f"contains(lower(c.{column}), lower(q.{name}))" for column in columns
    )


_EQUAL_FILTERS = {
    name: f"c.{name} = q.{name}" for name in ("location", "job_type", "career_type")
}

POSTING_LIST_SEARCH_SQL = _pagination_sql(
    "FROM search_queries",
    "FROM job_catalog",
    _optional_filters_sql(
        query_text=_contains_sql("query_text", "title", "company", "description"),
        **{
            name: _contains_sql(name, name)
            for name in ("location", "job_type", "career_type", "education")
        },
    ),
)

KEYWORD_SEARCH_NEWEST_SQL = _pagination_sql(
    f"SELECT *, {terms('query_text')} AS terms FROM search_queries",
    "SELECT *, "
    + terms("concat_ws(' ', title, description, requirements)")
    + " AS terms FROM job_catalog",
    _optional_filters_sql(
        query_text="list_has_any(q.terms, c.terms) OR q.query_text = c.company",
        **_EQUAL_FILTERS,
    ),
)

_SEARCH_TEXT = """
concat_ws(' ', title, job_type, occupation, career_type, location, description, requirements, preferred)
"""
_RANK = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, job_id)::INTEGER"

KEYWORD_SEARCH_RELEVANCE_SQL = f"""
WITH tokens AS (
    SELECT id, 'title' AS field, 3 AS boost, unnest({terms("title")}) AS term FROM job_catalog
    UNION ALL SELECT id, 'company', 2, company FROM job_catalog WHERE company <> ''
    UNION ALL SELECT id, 'description', 1, unnest({terms("description")}) FROM job_catalog
    UNION ALL SELECT id, 'requirements', 1, unnest({terms("requirements")}) FROM job_catalog
    UNION ALL SELECT id, 'search_text', 1, unnest({terms(_SEARCH_TEXT)}) FROM job_catalog),
counts AS (
    SELECT id, field, boost, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY id, field) AS len,
           count(*) OVER (PARTITION BY field, term) AS df
    FROM tokens GROUP BY id, field, boost, term),
fields AS (SELECT field, count(DISTINCT id) AS n, count(*) / count(DISTINCT id) AS mean_len FROM tokens GROUP BY field),
asked AS (
    SELECT query_id, false AS whole, unnest({terms("query_text")}) AS term FROM search_queries
    UNION ALL SELECT query_id, true, query_text FROM search_queries),
field_scores AS (
    SELECT query_id, id AS job_id,
           boost * sum(ln(1 + (n - df + 0.5) / (df + 0.5))
                       * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * len / mean_len))) AS value
    FROM counts JOIN fields USING (field) JOIN asked USING (term)
    WHERE whole = (field = 'company') GROUP BY query_id, id, field, boost)
SELECT query_id, job_id, {_RANK} AS rank, score
FROM (SELECT query_id, job_id, round(max(value), 6) AS score FROM field_scores GROUP BY ALL) QUALIFY rank <= 5
"""


def _vector_hits_sql(k: int, join_condition: str) -> str:
    return f"""
    WITH q AS MATERIALIZED (FROM search_queries WHERE {is_valid_embedding("embedding")}),
    c AS MATERIALIZED (FROM job_catalog WHERE {is_valid_embedding("embedding")})
    SELECT query_id, job_id, {_RANK} AS rank, score
    FROM (SELECT query_id, id AS job_id, round({cosine("q.embedding", "c.embedding")}, 6) AS score
          FROM q JOIN c ON {join_condition})
    QUALIFY rank <= {k}
    """


VECTOR_SEARCH_FILTERED_SQL = _vector_hits_sql(
    10, _optional_filters_sql(**_EQUAL_FILTERS)
)

_MODES = f"""
keyword AS MATERIALIZED ({KEYWORD_SEARCH_RELEVANCE_SQL}),
neural AS MATERIALIZED ({_vector_hits_sql(5, "true")}),
hybrid AS (
    SELECT query_id, job_id, rank, 'neural' AS method FROM neural
    UNION ALL
    SELECT query_id, job_id, rank, 'keyword' FROM keyword WHERE query_id NOT IN (SELECT query_id FROM neural))
"""

HYBRID_SEARCH_FALLBACK_SQL = f"WITH {_MODES} FROM hybrid"


def _recall_sql(k: int) -> str:
    return f"len(list_filter(gold_ranks, lambda place: place <= {k})) / least(gold_count, {k})"


def _ndcg_sql(k: int) -> str:
    dcg_template = (
        "coalesce(list_sum(list_transform({}, lambda place: 1 / log2(place + 1))), 0)"
    )
    actual = f"list_filter(gold_ranks, lambda place: place <= {k})"
    ideal = f"generate_series(1, least(gold_count, {k}))"
    return f"{dcg_template.format(actual)} / {dcg_template.format(ideal)}"


METRICS_PER_QUERY = f"""
WITH {_MODES},
hits AS (
    SELECT 'keyword' AS mode, query_id, job_id, rank FROM keyword
    UNION ALL SELECT 'neural', query_id, job_id, rank FROM neural
    UNION ALL SELECT 'hybrid', query_id, job_id, rank FROM hybrid),
judged AS (
    SELECT mode, query_id, category, (SELECT count(*) FROM job_catalog AS c WHERE c.job_type = category) AS gold_count,
           (SELECT coalesce(list(rank), []) FROM hits JOIN job_catalog AS c ON id = job_id
            WHERE hits.mode = modes.mode AND hits.query_id = q.query_id AND c.job_type = category) AS gold_ranks
    FROM search_queries AS q, unnest(['keyword', 'neural', 'hybrid']) AS modes(mode))
SELECT mode, query_id, category, {_recall_sql(1)} AS recall_1, {_recall_sql(3)} AS recall_3, {_recall_sql(5)} AS recall_5,
       coalesce(1 / list_min(gold_ranks), 0) AS mrr, {_ndcg_sql(3)} AS ndcg_3, {_ndcg_sql(5)} AS ndcg_5
FROM judged WHERE gold_count > 0
"""

SEARCH_QUALITY_EVALUATION_SQL = f"""
SELECT mode, category, count(*) AS query_count, avg(recall_1) AS recall_1, avg(recall_3) AS recall_3,
       avg(recall_5) AS recall_5, avg(mrr) AS mrr, avg(ndcg_3) AS ndcg_3, avg(ndcg_5) AS ndcg_5
FROM ({METRICS_PER_QUERY}) GROUP BY GROUPING SETS ((mode, category), (mode))
"""

_BLOCK = r"""
concat('[공고 ', place, E']\nID: ', id, E'\n제목: ', coalesce(title, 'None'), E'\n회사: ', coalesce(company, 'None'),
       E'\n위치: ', coalesce(location, 'None'), E'\n직무: ', coalesce(job_type, 'None'),
       E'\n경력: ', coalesce(career_type, 'None'), E'\n학력: ', coalesce(education, 'None'),
       E'\n급여: ', coalesce(salary, 'None'), E'\n자격요건: ', left(requirements, 600),
       E'\n우대사항: ', left(preferred, 300), E'\n복리후생: ', left(benefits, 300), E'\n채용절차: ', process,
       E'\n마감일: ', coalesce(deadline, 'None'), E'\n')
"""

_HAS_WORD = " OR ".join(
    f"contains(lower({name}), word)"
    for name in ("title", "description", "job_type", "company")
)

CHAT_CONTEXT_RETRIEVAL_SQL = rf"""
WITH questions AS (
    SELECT query_id, {words("lower(query_text)")}[1:5] AS asked FROM search_queries WHERE query_text <> ''),
matches AS (
    SELECT query_id, id FROM (SELECT query_id, unnest(asked) AS word FROM questions) JOIN job_catalog ON {_HAS_WORD}
    UNION SELECT query_id, id FROM questions JOIN job_catalog ON len(asked) = 0),
sources AS (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY id) AS place
    FROM matches JOIN job_catalog USING (id) QUALIFY place <= 3)
SELECT query_id, coalesce(list(id ORDER BY id) FILTER (id IS NOT NULL), []) AS source_ids,
       coalesce(string_agg({_BLOCK}, E'\n---\n' ORDER BY id) FILTER (id IS NOT NULL), '') AS context
FROM questions LEFT JOIN sources USING (query_id) GROUP BY query_id
"""

CHAT_HISTORY_WINDOW_SQL = """
SELECT conv_id, row_number() OVER (PARTITION BY conv_id ORDER BY place)::INTEGER AS message_no, turn, role, text
FROM (SELECT *, count(*) OVER (PARTITION BY conv_id) AS turns,
             row_number() OVER (PARTITION BY conv_id
                                ORDER BY turn NULLS FIRST, role NULLS FIRST, text NULLS FIRST) AS place
      FROM conversations)
WHERE place > turns - 6 AND role IN ('user', 'assistant')
"""
