"""Paginated posting search, sorted newest first, with total hit counts.

Blocking avoids a cross join of requests and postings. Each distinct search defines blocking keys called anchors:
(``field``, ``needle``) pairs, at least one of which a matching posting must have. Postings are scanned once to
extract their anchors. An equi-join on the anchor and the ``scope`` (all of the search's exact filters) generates
candidates, which are filtered by the remaining predicates. Matches are then counted per catalog slice, and only
the slices that overlap a requested page are joined again and sorted.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.functions.text import filled, terms
from jobloom.operators.joins import fits_broadcast, lookup_join, adaptive_lookup_join
from jobloom.operators.positions import numbered, compute_slice_spans, with_slice_ids
from jobloom.operators.scopes import asked_scope, matching_scopes
from jobloom.operators.substring import explode_fields, substring_join
from jobloom.plans.catalog.columns import newest_first
from jobloom.session import materialize
from jobloom.sources.inputs import read_inputs

DEFAULT_PAGE_SIZE = 20
MAX_PAGE_SIZE = 100

# Filters in anchor priority order, most selective first.
EXACT_FILTERS = ("location", "job_type", "career_type")
SUBSTRING_FILTERS = (*EXACT_FILTERS, "education")

_ANCHOR = ["field", "needle"]


def _anchor(field: str, needle: Column) -> Column:
    return F.struct(F.lit(field).alias("field"), needle.alias("needle"))


def _first_set_anchor(parameters: tuple[str, ...]) -> Column:
    """Return the anchor for the first non-null search parameter, or the match-all anchor if none is set."""
    search = F.col("search")
    anchors = [
        F.when(search[name].isNotNull(), _anchor(name, search[name]))
        for name in parameters
    ]
    return F.coalesce(*anchors, _anchor("all", F.lit("")))


def _contains_all(filters: tuple[str, ...]) -> Column:
    search = F.col("search")
    return reduce(
        Column.__and__,
        (search[name].isNull() | F.contains(name, search[name]) for name in filters),
    )


def _build_page_requests(
    queries: DataFrame, parameters: dict[str, Column]
) -> DataFrame:
    size = F.when(
        F.col("page_size").between(1, MAX_PAGE_SIZE), F.col("page_size")
    ).otherwise(DEFAULT_PAGE_SIZE)
    last_hit = F.greatest("page_no", F.lit(1)).cast("long") * size
    search = F.struct(*(value.alias(name) for name, value in parameters.items()))
    search_id = F.unhex(F.md5(F.to_json(search))).alias("search_id")
    page_bounds = [(last_hit - size + 1).alias("first_hit"), last_hit.alias("last_hit")]
    return queries.select("query_id", search_id, search.alias("search"), *page_bounds)


def _paginate_matches(
    requests: DataFrame, searches: DataFrame, postings: DataFrame, predicate: Column
) -> DataFrame:
    """Return each request's page and total by joining anchored ``searches`` to postings' ``anchors`` and ``scopes``.

    An empty page yields one row with null hit columns so that the total is still reported.
    """
    can_broadcast = fits_broadcast(searches)
    join_keys = [*_ANCHOR, "scope"]

    def find_matches(df: DataFrame) -> DataFrame:
        keyed = df.select("*", F.inline("anchors")).withColumn(
            "scope", F.explode("scopes")
        )
        candidates = (
            keyed.join(F.broadcast(searches), join_keys)
            if can_broadcast
            else lookup_join(keyed, searches, join_keys)
        )
        return candidates.filter(predicate).select(
            "search_id", "slice", "created_at", "id", "title"
        )

    sliced_postings = with_slice_ids(materialize(postings), newest_first())
    spans = materialize(compute_slice_spans(find_matches(sliced_postings), "search_id"))

    pages = requests.select(
        F.col("search_id").alias("paged_id"), "first_hit", "last_hit"
    ).distinct()
    overlaps = (F.col("first_hit") <= F.col("span_last")) & (
        F.col("last_hit") >= F.col("span_first")
    )
    page_spans = materialize(
        spans.join(
            pages, (F.col("search_id") == F.col("paged_id")) & overlaps, "left_semi"
        )
    )
    # Safe to broadcast: there are at most a few dozen slices per partition.
    pruned_postings = sliced_postings.join(
        F.broadcast(page_spans.select("slice").distinct()), "slice", "left_semi"
    )
    hits = numbered(
        find_matches(pruned_postings), page_spans, "search_id", newest_first()
    ).select(
        "search_id",
        F.col("position").alias("hit_no"),
        F.col("id").alias("job_id"),
        "title",
    )

    totals = spans.filter(F.col("span_first") == 1).select("search_id", "total")
    hit_numbers = F.when(
        F.col("first_hit") <= F.col("total"),
        F.sequence("first_hit", F.least("last_hit", "total")),
    )
    page_rows = requests.join(totals, "search_id", "left").withColumn(
        "hit_no", F.explode_outer(hit_numbers)
    )
    return page_rows.join(hits, ["search_id", "hit_no"], "left").select(
        "query_id",
        "hit_no",
        "job_id",
        "title",
        F.coalesce("total", F.lit(0)).alias("total"),
    )


def search_substring_pages(queries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return pages of postings that contain every non-empty parameter as a literal, case-insensitive substring.

    ``query_text`` is matched against title, company and description; each filter against the column of the same name.
    """
    parameters = ("query_text", *SUBSTRING_FILTERS)
    requests = _build_page_requests(
        queries, {name: F.lower(filled(name)) for name in parameters}
    )
    searches = requests.select("search_id", "search").distinct()
    anchored = materialize(
        searches.select("*", F.inline(F.array(_first_set_anchor(parameters))))
    )

    texts = {
        "query_text": F.array(*map(F.lower, ("title", "company", "description"))),
        **{name: F.array(name) for name in SUBSTRING_FILTERS},
        "all": F.array(F.lit("")),
    }
    lowercased = catalog.withColumns(
        {name: F.lower(name) for name in SUBSTRING_FILTERS}
    )
    documents = lowercased.select(
        "id", "created_at", "title", *SUBSTRING_FILTERS, explode_fields("texts", texts)
    )
    matches = (
        substring_join(documents, anchored)
        .withColumn("anchors", F.array(F.struct(*_ANCHOR)))
        .drop(*_ANCHOR)
    )
    searches = anchored.withColumn("scope", F.lit("all"))
    postings = matches.withColumn("scopes", F.lit(["all"]))
    return _paginate_matches(
        requests, searches, postings, _contains_all(SUBSTRING_FILTERS)
    )


def search_keyword_pages(queries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return pages of postings that pass the exact filters and match ``query_text`` by term or full company name.

    A posting that matches several search terms produces one candidate per term. Only the candidate for the first
    matching term is kept, which avoids shuffling all matches to deduplicate them. A search without query text is
    anchored on its scope, and each posting keeps only the terms and scopes used by at least one search.
    """

    def tokenize(text: Column, company: Column) -> Column:
        # Terms never contain "=", so the prefixed company name cannot collide with one.
        return F.array_union(
            terms(text), F.array(F.concat(F.lit("="), F.coalesce(company, F.lit(""))))
        )

    requests = _build_page_requests(
        queries, {name: filled(name) for name in ("query_text", *EXACT_FILTERS)}
    )
    searches = requests.select("search_id", "search.*").distinct()
    text = F.col("query_text")
    searches = searches.select(
        "search_id", text, asked_scope(EXACT_FILTERS).alias("scope")
    )
    scope_anchor = F.lit("scope").alias("field"), F.col("scope").alias("needle")
    by_word = searches.filter(text.isNotNull()).select(
        "*", F.posexplode(tokenize(text, text)).alias("place", "needle")
    )
    by_word = by_word.withColumns(
        {
            "field": F.lit("word"),
            "earlier": F.slice(tokenize(text, text), 1, F.col("place")),
        }
    )
    by_filter = searches.filter(text.isNull()).select("*", *scope_anchor)
    anchored = materialize(
        by_word.unionByName(by_filter, allowMissingColumns=True).drop(
            "place", "query_text"
        )
    )

    needles = {
        "word": tokenize(
            F.concat_ws(" ", "title", "description", "requirements"), F.col("company")
        ),
        "scope": matching_scopes(EXACT_FILTERS),
    }
    posting_cols = ["id", "created_at", "title"]
    posting_anchors = catalog.select(*posting_cols, explode_fields("needles", needles))
    posting_anchors = posting_anchors.select(
        *posting_cols, "field", F.explode("needles").alias("needle")
    )
    search_anchors = (
        anchored.select(*_ANCHOR).union(anchored.select(*scope_anchor)).distinct()
    )
    matched_anchors = adaptive_lookup_join(
        posting_anchors, search_anchors, _ANCHOR, "left_semi"
    )
    per_posting = matched_anchors.groupBy(*posting_cols).agg(
        F.collect_list(F.when(F.col("field") == "word", F.col("needle"))).alias(
            "words"
        ),
        F.collect_list(F.when(F.col("field") == "scope", F.col("needle"))).alias(
            "scopes"
        ),
        F.collect_list(F.struct(*_ANCHOR)).alias("anchors"),
    )
    is_first_match = ~F.coalesce(F.arrays_overlap("earlier", "words"), F.lit(False))
    return _paginate_matches(requests, anchored, per_posting, is_first_match)


def posting_list_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """List postings with optional substring filters, returning paginated results (newest first) and totals."""
    return search_substring_pages(
        *read_inputs(spark, data_dir, "search_queries", "job_catalog")
    )


def keyword_search_newest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run keyword searches with exact filters, returning paginated results (newest first) and totals."""
    return search_keyword_pages(
        *read_inputs(spark, data_dir, "search_queries", "job_catalog")
    )
