"""Exact and approximate nearest-neighbour search by cosine similarity.

Both inputs must have a unique ``id`` and a valid ``vector``. The result has ``query_id``, ``id``, the ``cosine`` in
double precision, the ``score`` (the cosine rounded to 6 decimals) and ``rank``; ties go to the smaller id.

Exact search chooses its plan from the measured input sizes:

* a small query set is broadcast, and the corpus is scanned without a shuffle;
* otherwise the distinct queries are scored against the corpus in tiles of bounded size;
* where both sides are large, the corpus is partitioned into clusters of cells. A query first searches its assigned
  cluster, and its k-th score is then used to prune clusters in which no cell can hold a better hit.

Within a task, an additional bound prunes most pairs of vectors that belong to different topics.

Approximate search restricts each query to its nearest leaves in a two-level partition. A query is shuffled once
per region containing those leaves, regardless of the number of leaves.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.operators.cells import Cells
from jobloom.operators.cosine import NO_FLOOR, score_with_broadcast, score_in_tiles
from jobloom.operators.joins import lookup_join, adaptive_lookup_join
from jobloom.operators.leaves import Leaves, region_of
from jobloom.operators.ranking import (
    first_per_group,
    collect_ranked_list,
    top_per_group,
)
from jobloom.operators.scopes import asked_scope, matching_scopes
from jobloom.operators.tiles import count_rows_by_key, repartition_for_replication
from jobloom.session import materialize

BROADCAST_QUERIES = 4_096
CROWDED_SCOPE_ROWS = 50_000
# Cell count as a multiple of sqrt(corpus size). Small cells give tight bounds, but a query is replicated for every
# probe, so nearby cells are probed together.
EXACT_CELLS_PER_ROOT = 1 / 3
CELLS_PER_CLUSTER = 8

# Keeps the broadcast bounds between all pairs of cells within 4 MB.
_MAX_EXACT_CELLS = 512
_MAX_CROWDED_SCOPES = 256
_CALIBRATION_QUERIES = 1_024
# Fraction of the allowed recall loss that may come from regions a query does not probe.
_LOSS_TO_REGIONS = 0.25


def _with_scope_keys(
    queries: DataFrame, corpus: DataFrame, filters: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Turn optional equality filters into an equi-join key by replicating each corpus row per subset of filters."""
    return (
        queries.select("id", "vector", asked_scope(filters).alias("scope")),
        corpus.select(
            "id", "vector", F.explode(matching_scopes(filters)).alias("scope")
        ),
    )


def _fingerprint(*columns: Column | str) -> Column:
    """Return a 128-bit hash of ``columns``, so that sorts do not have to compare whole vectors."""
    return F.concat_ws(
        " ", *(F.hex(F.xxhash64(F.lit(seed), *columns)) for seed in (1, 2))
    )


def _limit_duplicate_vectors(corpus: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` smallest ids per vector and scope. Ties are broken by id, so no other duplicate can be a hit."""
    keyed = corpus.withColumn("key", _fingerprint("vector", "scope"))
    # Shuffle only keys and ids to find the cutoff id of each large group.
    top_ids = top_per_group(keyed.select("key", "id"), ["key"], ["id"], k)
    cutoffs = materialize(
        top_ids.filter(F.col("rank") == k).select("key", F.col("id").alias("last_id"))
    )
    with_cutoffs = adaptive_lookup_join(keyed, cutoffs, ["key"], "left")
    return materialize(
        with_cutoffs.filter("last_id is null or id <= last_id").select(*corpus.columns)
    )


def _rank_hits(hits: DataFrame, k: int, exclude_self: bool = False) -> DataFrame:
    eligible_hits = (
        hits.filter(F.col("query_id") != F.col("id")) if exclude_self else hits
    )
    return top_per_group(eligible_hits, ["query_id"], [F.desc("score"), "id"], k)


def _merge_tile_hits(tile_hits: DataFrame, k: int) -> DataFrame:
    """Rank hits across tiles. Each tile has at most ``k`` per query, so a sort before the shuffle would prune little."""
    return _rank_hits(tile_hits.repartition("query_id"), k)


def _search_cells(
    queries: DataFrame, indexed_corpus: DataFrame, cells: Cells, k: int
) -> DataFrame:
    """Search each query's assigned cluster, then any other cluster with a cell that its k-th score cannot prune."""
    keys = ["scope", "cluster"]
    cluster_by_cell = cells.clusters(CELLS_PER_CLUSTER)
    indexed_corpus = indexed_corpus.withColumn(
        "cluster", cluster_by_cell[F.col("cell")]
    )
    assigned_queries = materialize(
        cells.with_home(queries).select(
            *queries.columns, cluster_by_cell[F.col("cell")].alias("cluster")
        )
    )
    initial_hits = materialize(
        _merge_tile_hits(score_in_tiles(assigned_queries, indexed_corpus, keys, k), k)
    )
    min_scores = initial_hits.filter(F.col("rank") == k).select(
        F.col("query_id").alias("id"), F.col("score").alias("floor")
    )
    radii = dict(indexed_corpus.groupBy("cell").agg(F.max("angle")).collect())
    # Repartition by id first so that the join does not shuffle the vectors again.
    repartitioned = repartition_for_replication(
        assigned_queries, assigned_queries.count() * len(radii) / CELLS_PER_CLUSTER
    )
    with_min_scores = repartitioned.join(min_scores, "id", "left").fillna(
        {"floor": NO_FLOOR}
    )
    with_candidates = with_min_scores.withColumn(
        "visits", cells.visits(radii, len(radii), cells.borders(indexed_corpus))
    )
    other_clusters = F.array_except(
        F.transform("visits", lambda cell: cluster_by_cell[cell]), F.array("cluster")
    )
    routed_queries = materialize(with_candidates.withColumn("visits", other_clusters))
    probes = routed_queries.withColumn("cluster", F.explode("visits"))
    return initial_hits.drop("rank").unionByName(
        score_in_tiles(probes, indexed_corpus, keys, k)
    )


def _search_partitioned(queries: DataFrame, corpus: DataFrame, k: int) -> DataFrame:
    """Search with cell pruning in scopes where both sides are large, and with plain tiles in all other scopes."""
    sizes = count_rows_by_key(queries, corpus, ["scope"]).filter(
        F.least("left_rows", "right_rows") > CROWDED_SCOPE_ROWS
    )
    large_scopes = sizes.orderBy(F.desc("right_rows"), "scope").take(
        _MAX_CROWDED_SCOPES
    )
    if not large_scopes:
        return score_in_tiles(queries, corpus, ["scope"], k)
    is_large = F.col("scope").isin([row.scope for row in large_scopes])
    largest = large_scopes[0]
    num_cells = min(
        _MAX_EXACT_CELLS, round(math.sqrt(largest.right_rows) * EXACT_CELLS_PER_ROOT)
    )
    cells = Cells.fit(
        corpus.filter(F.col("scope") == largest.scope), largest.right_rows, num_cells
    )
    indexed_corpus = materialize(cells.with_home(corpus.filter(is_large)))
    cell_hits = _search_cells(queries.filter(is_large), indexed_corpus, cells, k)
    return cell_hits.unionByName(
        score_in_tiles(
            queries.filter(~is_large), corpus.filter(~is_large), ["scope"], k
        )
    )


def _estimate_probe_counts(
    recall: float,
    queries: DataFrame,
    indexed_corpus: DataFrame,
    leaves: Leaves,
    k: int,
    exclude_self: bool,
) -> tuple[int, int]:
    """Estimate from a sample of queries how many regions and leaves to probe to reach the target ``recall``.

    The sample has a fixed size, so it and its ``k`` hits per query can be broadcast.
    """
    sample = (
        queries.orderBy(F.xxhash64("id"), "id").limit(_CALIBRATION_QUERIES).toArrow()
    )
    ground_truth = _rank_hits(
        score_with_broadcast(sample, indexed_corpus, k + exclude_self), k, exclude_self
    )
    sample_df = queries.sparkSession.createDataFrame(sample)
    hit_leaves = indexed_corpus.select("id", "leaf").join(
        F.broadcast(ground_truth), "id"
    )
    hit_leaves = materialize(hit_leaves.select(F.col("query_id").alias("id"), "leaf"))

    def compute_probe_quantile(
        query_df: DataFrame, num_probes: Column, quantile: float
    ) -> float:
        probe_counts = (
            hit_leaves.join(F.broadcast(query_df), "id")
            .select(num_probes.cast("double"))
            .toArrow()
            .column(0)
        )
        return (
            np.quantile(probe_counts, quantile, method="higher")
            if len(probe_counts)
            else 1
        )

    region_rank = leaves.regions.probes_to_reach("vector", region_of("leaf"))
    num_regions = int(
        compute_probe_quantile(
            sample_df, region_rank, 1 - (1 - recall) * _LOSS_TO_REGIONS
        )
    )
    max_leaves = 8
    num_leaves = math.inf
    while num_leaves > max_leaves:
        max_leaves *= 4
        leaf_rank = F.coalesce(
            F.nullif(F.array_position("leaves", F.col("leaf")), F.lit(0)),
            F.lit(math.inf),
        )
        num_leaves = compute_probe_quantile(
            leaves.with_nearest(sample_df, num_regions, max_leaves), leaf_rank, recall
        )
    return num_regions, int(num_leaves)


def nearest(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    filters: Sequence[str] = (),
    exclude_self: bool = False,
) -> DataFrame:
    """Return the exact ``k`` nearest corpus rows for each query.

    ``filters`` names columns that must be equal on both sides unless the query's value is null or empty.
    With ``exclude_self``, a query never matches the row with its own id.
    """
    queries, corpus = _with_scope_keys(queries, corpus, filters)
    collected_queries = queries.limit(BROADCAST_QUERIES + 1).toArrow()
    fetch_k = k + exclude_self
    if len(collected_queries) <= BROADCAST_QUERIES:
        return _rank_hits(
            score_with_broadcast(collected_queries, corpus, fetch_k), k, exclude_self
        )

    def search(distinct_queries: DataFrame) -> DataFrame:
        return _merge_tile_hits(
            _search_partitioned(
                materialize(distinct_queries),
                _limit_duplicate_vectors(corpus, fetch_k),
                fetch_k,
            ),
            fetch_k,
        )

    return _rank_hits(
        search_distinct_vectors(queries, search, ["scope"]).drop("rank"),
        k,
        exclude_self,
    )


def nearest_approx(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    recall: float = 0.95,
    exclude_self: bool = False,
) -> DataFrame:
    """Return approximate nearest neighbours at about the target ``recall``, with exact scores, at lower cost.

    The number of leaves to probe is calibrated by running an exact search on a sample of queries. The smallest
    number that reaches the target recall on that sample is used for all queries.
    """
    if recall >= 1:
        return nearest(queries, corpus, k, exclude_self=exclude_self)
    queries, corpus = _with_scope_keys(queries, corpus, ())
    corpus = _limit_duplicate_vectors(corpus, k + exclude_self)
    corpus_rows = corpus.count()
    if not corpus_rows:
        return nearest(queries, corpus, k)
    queries = materialize(queries)
    leaves = Leaves.fit(corpus, corpus_rows)
    indexed_corpus = materialize(
        leaves.with_nearest(corpus, 1, 1).withColumn("leaf", F.col("leaves")[0])
    )
    num_regions, num_leaves = _estimate_probe_counts(
        recall, queries, indexed_corpus, leaves, k, exclude_self
    )
    routed_queries = materialize(leaves.with_nearest(queries, num_regions, num_leaves))
    probes = (
        routed_queries.withColumn(
            "bundle", F.explode(F.array_distinct(F.transform("leaves", region_of)))
        )
        .withColumn(
            "bundled",
            F.filter("leaves", lambda leaf: region_of(leaf) == F.col("bundle")),
        )
        .withColumn("leaf", F.explode("bundled"))
    )
    hits = score_in_tiles(
        probes,
        indexed_corpus.withColumn("bundle", region_of("leaf")),
        ["leaf"],
        k + exclude_self,
    )
    return _rank_hits(hits, k, exclude_self)


def search_distinct_vectors(
    queries: DataFrame,
    search: Callable[[DataFrame], DataFrame],
    filters: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate ``queries`` by vector and filters, run ``search`` on them, and join the hits back to every query."""
    key = _fingerprint("vector", asked_scope(filters)).alias("key")
    keyed = materialize(queries.select("id", "vector", *filters, key))
    distinct_queries = first_per_group(keyed, ["key"], ["id"]).select(
        F.col("key").alias("id"), "vector", *filters
    )
    hits = collect_ranked_list("id", "score", "cosine").alias("hits")
    hits_by_key = (
        search(distinct_queries).groupBy(F.col("query_id").alias("key")).agg(hits)
    )
    query_keys = keyed.select(F.col("id").alias("query_id"), "key")
    return lookup_join(query_keys, hits_by_key, ["key"]).select(
        "query_id", F.inline("hits")
    )
