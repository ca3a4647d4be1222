"""Exact percentiles and paired significance tests."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.operators.positions import numbered, compute_slice_spans, with_slice_ids
from jobloom.session import materialize

_BOOTSTRAP_BUCKETS = 64
_RESAMPLES_PER_BATCH = 500


def nearest_rank_percentiles(
    df: DataFrame, key: str, value_col: str, id_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute ``p<percentile>`` columns per ``key``: the value at ascending rank ``ceil(percentile * n / 100)``.

    Spark's exact percentile collects all distinct values of a group in one task; this sorts only the slices
    that contain a target rank.
    """

    def target_rank(percentile: int) -> Column:
        return F.expr(f"(total * {percentile} + 99) div 100")

    sliced = with_slice_ids(df.select(key, value_col, id_col), [key, value_col, id_col])
    contains_rank = F.array(
        *(
            target_rank(p).between(F.col("span_first"), F.col("span_last"))
            for p in percentiles
        )
    )
    spans = compute_slice_spans(sliced, key).filter(
        F.array_contains(contains_rank, True)
    )
    return (
        numbered(sliced, spans, key, [value_col])
        .groupBy(key)
        .agg(
            *(
                F.max(
                    F.when(F.col("position") == target_rank(p), F.col(value_col))
                ).alias(f"p{p}")
                for p in percentiles
            )
        )
    )


def sign_test_p_value(wins: int, losses: int) -> float:
    """Return the exact two-sided sign test p-value, under the null that wins and losses are equally likely."""
    trials, k = wins + losses, min(wins, losses)
    if trials - 2 * k <= 1:
        return 1.0
    log_binomial_coeff = (
        math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1)
    )
    pmf = math.exp(log_binomial_coeff - trials * math.log(2))
    tail_prob = 0.0
    while tail_prob + pmf > tail_prob:
        tail_prob += pmf
        pmf *= k / (trials - k + 1)
        k -= 1
    return min(1.0, 2 * tail_prob)


def bootstrap_means(
    df: DataFrame, value_col: str, resamples: int, seed: int
) -> DataFrame:
    """Return the ``mean`` of ``value_col`` for each of ``resamples`` full-size samples drawn with replacement.

    Sampling n rows is one multinomial draw over the distinct values, so the cost scales with their cardinality
    rather than n. The draw is split first across a fixed number of hash buckets, and then within each
    bucket by its task. The result depends on the seed but not on how the input is partitioned.
    """
    bucket = F.pmod(F.xxhash64(value_col), F.lit(_BOOTSTRAP_BUCKETS)).alias("bucket")
    histogram = materialize(df.groupBy(bucket, value_col).count())
    sizes = dict(sorted(histogram.groupBy("bucket").agg(F.sum("count")).collect())) or {
        0: 1
    }
    row_count = sum(sizes.values())
    draws = np.random.default_rng(seed).multinomial(
        row_count, np.array(list(sizes.values())) / row_count, resamples
    )
    draws_by_bucket = df.sparkSession.sparkContext.broadcast(dict(zip(sizes, draws.T)))

    def compute_partial_sums(table: pa.Table) -> pa.Table:
        table = table.sort_by(value_col)
        bucket_id = table["bucket"][0].as_py()
        counts = table["count"].to_numpy()
        rng = np.random.default_rng([seed, bucket_id + 1])
        draw_batches = np.array_split(
            draws_by_bucket.value[bucket_id],
            math.ceil(resamples / _RESAMPLES_PER_BATCH),
        )
        sums = [
            rng.multinomial(batch, counts / counts.sum()) @ table[value_col].to_numpy()
            for batch in draw_batches
        ]
        return pa.table({"resample": np.arange(resamples), "sum": np.concatenate(sums)})

    partial_sums = histogram.groupBy("bucket").applyInArrow(
        compute_partial_sums, "resample long, sum double"
    )
    # Sum as decimals so that the result does not depend on the order in which buckets arrive.
    exact_sum = F.sum(F.col("sum").cast("decimal(28, 12)"))
    return partial_sums.groupBy("resample").agg(
        (F.round(exact_sum, 9).cast("double") / row_count).alias("mean")
    )


def bootstrap_interval(
    df: DataFrame, value_col: str, resamples: int, seed: int
) -> tuple[float | None, float | None]:
    """Return the 95% bootstrap percentile interval for the mean of ``value_col``, or ``(None, None)`` if empty."""
    means = bootstrap_means(df, value_col, resamples, seed)
    bounds = (
        F.expr(f"percentile_disc({quantile}) WITHIN GROUP (ORDER BY mean)")
        for quantile in (0.025, 0.975)
    )
    return tuple(means.agg(*bounds).first())
