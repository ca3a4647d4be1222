"""Evaluate search quality on labelled queries. A posting is relevant if its job type equals the query's category."""

import math
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.errors import InputError, validate_choice
from jobloom.functions.numeric import total
from jobloom.operators.joins import prefiltered_lookup_join
from jobloom.operators.statistics import bootstrap_interval, sign_test_p_value
from jobloom.operators.tasks import run_concurrently
from jobloom.plans.search.ranked import (
    HYBRID,
    KEYWORD,
    NEURAL,
    RANKED_HITS,
    find_keyword_hits,
    search_by_vector,
    union_with_keyword_fallback,
)
from jobloom.session import materialize, resolve_output_dir
from jobloom.sources.inputs import read_inputs
from jobloom.sources.outputs import create_small_dataframe, write_report

MODES = (KEYWORD, NEURAL, HYBRID)

# Metrics in the evaluation report, as column name -> (metric kind, cutoff k).
REPORTED_METRICS = {
    "recall_1": ("recall", 1),
    "recall_3": ("recall", 3),
    "recall_5": ("recall", 5),
    "mrr": ("mrr", RANKED_HITS),
    "ndcg_3": ("ndcg", 3),
    "ndcg_5": ("ndcg", 5),
}
LISTED_HITS = 3

SIGNIFICANCE_LEVEL = 0.05
RESAMPLES = 10_000
BOOTSTRAP_SEED = 42

_COMPARISON_SCHEMA = """
    query_count bigint, keyword_mean double, neural_mean double, wins bigint, losses bigint, ties bigint,
    p_value double, ci_low double, ci_high double, significant boolean
"""


def metric_at_k(kind: str, k: int) -> Column:
    """Aggregate one query's hits into a ranking metric. Requires ``rank``, ``relevant`` and ``gold_count`` columns."""
    validate_choice("metric", kind, ("recall", "ndcg", "mrr"))
    rank = F.col("rank")
    max_relevant = F.least(F.max("gold_count"), F.lit(k))
    relevant_at_k = F.col("relevant") & (rank <= k)
    if kind == "recall":
        return F.count_if(relevant_at_k) / max_relevant
    if kind == "mrr":
        return F.coalesce(1 / F.min(F.when(relevant_at_k, rank)), F.lit(0.0))
    ideal_dcgs = F.lit(
        list(accumulate(1 / math.log2(position + 1) for position in range(1, k + 1)))
    )
    # Sum the gains as decimals so that identical rankings get identical scores regardless of row order.
    dcg = total(
        F.when(relevant_at_k, 1 / F.log2(rank + 1)).cast("decimal(20, 18)")
    ).cast("double")
    return dcg / F.element_at(ideal_dcgs, max_relevant.cast("int"))


def search_by_mode(
    queries: DataFrame, catalog: DataFrame, modes: tuple[str, ...], depth: int
) -> DataFrame:
    """Return the unfiltered hits for each search ``mode``. A search shared by two modes runs only once."""
    searches = {
        KEYWORD: lambda: materialize(find_keyword_hits(queries, catalog, depth)),
        NEURAL: lambda: materialize(search_by_vector(queries, catalog, depth)),
    }
    required = {
        mode: search
        for mode, search in searches.items()
        if mode in modes or HYBRID in modes
    }
    hits = dict(
        zip(required, run_concurrently(queries.sparkSession, *required.values()))
    )
    if HYBRID in modes:
        hits[HYBRID] = union_with_keyword_fallback(hits[NEURAL], hits[KEYWORD])
    mode_dfs = [
        hits[mode].select(F.lit(mode).alias("mode"), "query_id", "job_id", "rank")
        for mode in modes
    ]
    return reduce(DataFrame.union, mode_dfs)


def compute_query_metrics(
    queries: DataFrame,
    catalog: DataFrame,
    hits: DataFrame,
    modes: tuple[str, ...],
    metrics: dict[str, tuple[str, int]],
) -> DataFrame:
    """Compute ``metrics`` and top hits per mode for every query with a relevant posting, even if it has no hits."""
    gold_counts = catalog.groupBy(F.col("job_type").alias("category")).agg(
        F.count("*").alias("gold_count")
    )
    mode_col = F.explode(F.lit(list(modes))).alias("mode")
    eval_queries = queries.join(gold_counts, "category").select(
        "query_id", "category", "gold_count", mode_col
    )
    hits_with_type = prefiltered_lookup_join(
        hits, catalog.select(F.col("id").alias("job_id"), "job_type"), ["job_id"]
    )
    eval_hits = eval_queries.join(hits_with_type, ["mode", "query_id"], "left")
    eval_hits = eval_hits.withColumn(
        "relevant", F.col("job_type").eqNullSafe(F.col("category"))
    )
    top_hit = F.when(
        F.col("rank") <= LISTED_HITS, F.struct("rank", "job_id", "relevant")
    )
    return eval_hits.groupBy("mode", "query_id", "category").agg(
        *(metric_at_k(*metric).alias(name) for name, metric in metrics.items()),
        F.sort_array(F.collect_list(top_hit)).alias("top_hits"),
    )


def compare_modes(
    keyword_df: DataFrame, neural_df: DataFrame, seed: int = BOOTSTRAP_SEED
) -> DataFrame:
    """Run a paired significance test on two search modes, each with one ``value`` per ``query_id``.

    The difference is significant only if the sign test rejects the null and the bootstrap interval excludes zero.
    """
    pairs = keyword_df.select("query_id", F.col("value").alias(KEYWORD)).join(
        neural_df.select("query_id", F.col("value").alias(NEURAL)), "query_id", "full"
    )
    gain = F.col("gain")
    pairs = materialize(pairs.withColumn("gain", F.col(NEURAL) - F.col(KEYWORD)))
    outcomes = [F.count_if(condition) for condition in (gain > 0, gain < 0, gain == 0)]
    query_count, *means, wins, losses, ties = pairs.agg(
        F.count("*"), F.avg(KEYWORD), F.avg(NEURAL), *outcomes
    ).first()
    if wins + losses + ties != query_count:
        raise InputError(
            f"{query_count - wins - losses - ties} queries were evaluated in only one of the two modes"
        )
    p_value = sign_test_p_value(wins, losses)
    ci_low, ci_high = bootstrap_interval(pairs, "gain", RESAMPLES, seed)
    significant = p_value < SIGNIFICANCE_LEVEL and (ci_low > 0 or ci_high < 0)
    result = (
        query_count,
        *means,
        wins,
        losses,
        ties,
        p_value,
        ci_low,
        ci_high,
        significant,
    )
    return create_small_dataframe(keyword_df.sparkSession, [result], _COMPARISON_SCHEMA)


def _evaluate(
    spark: SparkSession, data_dir: str, modes: tuple[str, ...], metrics: dict
) -> DataFrame:
    queries, catalog = read_inputs(spark, data_dir, "search_queries", "job_catalog")
    hits = search_by_mode(
        queries, catalog, modes, depth=max(k for _, k in metrics.values())
    )
    return materialize(compute_query_metrics(queries, catalog, hits, modes, metrics))


def search_quality_evaluation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, mode: str = "all"
) -> DataFrame:
    """Write recall, MRR and nDCG per query, per category and overall, for one search ``mode`` or all modes."""
    validate_choice("mode", mode, ("all", *MODES))
    out_dir = resolve_output_dir(spark, out_dir)
    per_query = _evaluate(
        spark, data_dir, MODES if mode == "all" else (mode,), REPORTED_METRICS
    )
    write_report(per_query, out_dir, "search_quality_per_query")
    means = per_query.groupingSets(
        [["mode", "category"], ["mode"]], "mode", "category"
    ).agg(
        F.count("*").alias("query_count"),
        *(F.avg(name).alias(name) for name in REPORTED_METRICS),
    )
    return write_report(means, out_dir, "search_quality")


def search_significance_test(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    metric: str = "recall",
    k: int = 3,
) -> DataFrame:
    """Write a significance report comparing vector and keyword search on ``metric`` (recall, ndcg or mrr) at ``k``."""
    per_query = _evaluate(spark, data_dir, (KEYWORD, NEURAL), {"value": (metric, k)})
    keyword_df, neural_df = (
        per_query.filter(F.col("mode") == mode) for mode in (KEYWORD, NEURAL)
    )
    return write_report(
        compare_modes(keyword_df, neural_df),
        resolve_output_dir(spark, out_dir),
        "search_significance",
    )
