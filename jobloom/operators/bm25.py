"""Best-field BM25 ranking (Robertson and Zaragoza, "The Probabilistic Relevance Framework", 2009)."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.operators.joins import fits_broadcast, lookup_join
from jobloom.operators.ranking import collect_ranked_list, top_per_group
from jobloom.session import materialize

K1 = 1.2
B = 0.75

# Scores within this tolerance may tie after rounding.
_ROUNDING_TOLERANCE = 2e-6

Join = Callable[..., DataFrame]


class Field(NamedTuple):
    """A search field, with its boost and the term columns it consists of."""

    name: str
    boost: float
    parts: tuple[str, ...]


def _broadcast_join(
    rows: DataFrame, small: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    return rows.join(F.broadcast(small), keys, how)


def _term_frequencies(
    documents: DataFrame, vocabulary: DataFrame, fields: Sequence[Field], join: Join
) -> DataFrame:
    """Compute the term frequency ``tf_<field>`` and field length ``len_<field>`` per document and query term.

    Every document also gets one row with a null term, used to compute field statistics without tokenizing the
    texts again. Terms that appear in no query are filtered out before the shuffle.
    """
    cols = list(dict.fromkeys(col for field in fields for col in field.parts))
    lengths = {f"len_{field.name}": sum(map(F.size, field.parts)) for field in fields}
    term_arrays = F.array(*cols, F.array(F.lit(None).cast("string")))
    tokens = (
        documents.withColumns(lengths)
        .select("id", *lengths, F.posexplode(term_arrays).alias("part", "terms"))
        .select("id", *lengths, "part", F.explode("terms").alias("term"))
    )
    matched = join(tokens, vocabulary, ["term"], "left").filter(
        F.col("term").isNull() | F.col("asked")
    )
    return matched.groupBy("id", *lengths, "term").agg(
        *(
            F.count_if(F.col("part").isin(*map(cols.index, field.parts))).alias(
                f"tf_{field.name}"
            )
            for field in fields
        )
    )


def _field_weight(field: Field, n_docs: int, mean_length: float | None) -> Column:
    tf, doc_freq, length = (
        F.col(f"{stat}_{field.name}") for stat in ("tf", "df", "len")
    )
    idf = F.log(1 + (n_docs - doc_freq + 0.5) / (doc_freq + 0.5))
    weight = idf * (K1 + 1) * tf / (tf + K1 * (1 - B + B * length / mean_length))
    return F.when(tf > 0, weight * field.boost).otherwise(0.0)


def _term_weights(
    documents: DataFrame, terms: DataFrame, fields: Sequence[Field], join: Join
) -> DataFrame:
    """Compute the per-field BM25 ``weights`` of each document and query ``term``, for one occurrence in a query."""
    vocabulary = terms.select("term", F.lit(True).alias("asked")).distinct()
    term_freqs = materialize(_term_frequencies(documents, vocabulary, fields, join))
    nonzero_lengths = [F.nullif(f"len_{field.name}", F.lit(0)) for field in fields]
    field_stats = term_freqs.filter(F.col("term").isNull()).agg(
        *(F.struct(F.count(length), F.avg(length)) for length in nonzero_lengths)
    )
    weights = [
        _field_weight(field, *stats)
        for field, stats in zip(fields, field_stats.first())
    ]
    doc_freqs = term_freqs.groupBy("term").agg(
        *(
            F.count_if(F.col(f"tf_{field.name}") > 0).alias(f"df_{field.name}")
            for field in fields
        )
    )
    return join(term_freqs, doc_freqs, ["term"]).select(
        "id", "term", F.array(*weights).alias("weights")
    )


def _essential_terms(
    query_terms: DataFrame, postings: DataFrame, k: int, join: Join
) -> DataFrame:
    """Return one row per distinct query and essential ``term``, using MaxScore pruning.

    The k-th highest score for any single term is a lower bound on the query's top-k scores. The lowest-scoring terms,
    whose combined upper bounds fall below it, generate no candidates and only add to the scores of other terms'
    candidates. Each row has the query's ``terms``, by descending upper bound, and its own term's index in ``place``.
    """
    top_k = top_per_group(
        postings.select("term", F.array_max("weights").alias("top")),
        ["term"],
        [F.desc("top")],
        k,
    )
    kth = F.max(F.when(F.col("rank") == k, F.col("top")).otherwise(0.0))
    term_bounds = join(
        query_terms,
        top_k.groupBy("term").agg(F.max("top").alias("top"), kth.alias("kth")),
        ["term"],
    )
    upper_bound = F.col("top") * F.col("repeats")
    lower_bound = F.col("kth") * F.col("repeats")
    sorted_terms = F.sort_array(
        F.collect_list(F.struct(upper_bound.alias("most"), "term", "repeats")),
        asc=False,
    )
    queries = term_bounds.groupBy("search").agg(
        sorted_terms.alias("terms"), F.max(lower_bound).alias("floor")
    )
    ranked_terms = queries.select(
        "*", F.posexplode("terms.term").alias("place", "term")
    )
    max_score = F.aggregate(
        F.slice("terms.most", F.col("place") + 1, F.size("terms")),
        F.lit(0.0),
        lambda a, b: a + b,
    )
    return ranked_terms.filter(max_score >= F.col("floor") - _ROUNDING_TOLERANCE).drop(
        "floor"
    )


def best_field_bm25(
    documents: DataFrame, queries: DataFrame, fields: Sequence[Field], k: int
) -> DataFrame:
    """Return the top ``k`` documents for each query as ``query_id``, ``id``, ``score`` and ``rank``.

    ``documents`` has ``id`` and an array of terms for each part of a field; ``queries`` has ``query_id`` and
    ``terms``, where every occurrence of a term counts. Each field is scored with its own statistics, computed over
    the documents where it is non-empty. A document's score is its highest boosted field score, rounded to 6 decimals.
    Queries with the same terms are deduplicated before scoring. The query side of each join is broadcast if its
    measured size is small enough; otherwise frequent terms are salted.
    """
    hashed = materialize(
        queries.select(
            "query_id", "terms", F.md5(F.to_json(F.sort_array("terms"))).alias("search")
        )
    )
    occurrences = hashed.dropDuplicates(["search"]).select(
        "search", F.explode("terms").alias("term")
    )
    query_terms = occurrences.groupBy("search", "term").agg(
        F.count("*").alias("repeats")
    )
    join = (
        _broadcast_join
        if fits_broadcast(hashed.select("terms", F.explode("terms")))
        else lookup_join
    )

    postings = _term_weights(
        documents, hashed.select(F.explode("terms").alias("term")), fields, join
    )
    # Each document joins to many queries, so coalescing partitions by size would leave cores idle.
    n_partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    weights_by_term = F.map_from_entries(
        F.collect_list(F.struct("term", "weights"))
    ).alias("bag")
    doc_vectors = (
        postings.repartition(n_partitions, "id").groupBy("id").agg(weights_by_term)
    )
    doc_terms = doc_vectors.withColumn("term", F.explode(F.map_keys("bag")))
    # Deduplicate candidates: keep a document that matches several essential terms only for the first one.
    candidates = join(
        doc_terms, _essential_terms(query_terms, postings, k, join), ["term"]
    ).filter(
        ~F.arrays_overlap(F.slice("terms.term", 1, F.col("place")), F.map_keys("bag"))
    )

    def add_term(scores: Column, entry: Column) -> Column:
        updated = F.zip_with(
            scores,
            F.try_element_at("bag", entry.term),
            lambda acc, x: acc + x * entry.repeats,
        )
        return F.coalesce(updated, scores)

    score = F.round(
        F.array_max(F.aggregate("terms", F.lit([0.0] * len(fields)), add_term)), 6
    ).alias("score")
    top_k = top_per_group(
        candidates.select("search", "id", score), ["search"], [F.desc("score"), "id"], k
    )
    hits = top_k.groupBy("search").agg(collect_ranked_list("id", "score").alias("hits"))
    return lookup_join(hashed.select("query_id", "search"), hits, ["search"]).select(
        "query_id", F.inline("hits")
    )
