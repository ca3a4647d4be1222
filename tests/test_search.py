import math

import numpy as np
import pytest

from jobloom.errors import InputError
from jobloom.plans.search import evaluation
from jobloom.plans.search.expected_sql import METRICS_PER_QUERY
from jobloom.sources.outputs import create_small_dataframe
from tests.compare import run_sql
from tests.tables import read_lines


@pytest.mark.parametrize(
    "relevant, gold_count, recall, mrr, ndcg",
    [
        ([True, True, True], 10, 1, 1, 1),
        ([False, True], 1, 1, 0.5, 1 / math.log2(3)),
        ([True, False, False, True], 2, 0.5, 1, 1 / (1 + 1 / math.log2(3))),
        ([False], 3, 0, 0, 0),
    ],
)
def test_recall_mrr_and_ndcg_at_3(spark, relevant, gold_count, recall, mrr, ndcg):
    rows = [
        (rank, is_relevant, gold_count) for rank, is_relevant in enumerate(relevant, 1)
    ]
    hits = create_small_dataframe(
        spark, rows, "rank int, relevant boolean, gold_count long"
    )
    metrics = hits.agg(
        *(evaluation.metric_at_k(metric, 3) for metric in ("recall", "mrr", "ndcg"))
    ).first()
    assert tuple(metrics) == pytest.approx((recall, mrr, ndcg))


@pytest.mark.parametrize("metric, k", [("recall", 3), ("ndcg", 5)])
def test_significance_matches_reference_implementation(
    spark, sample_dir, out_dir, metric, k
):
    metrics = run_sql(METRICS_PER_QUERY, sample_dir).to_pandas()
    per_query = metrics.pivot(index="query_id", columns="mode", values=f"{metric}_{k}")
    deltas = (per_query["neural"] - per_query["keyword"]).to_numpy().round(12)
    wins = int((deltas > 0).sum())
    losses = int((deltas < 0).sum())
    tail_prob = sum(
        math.comb(wins + losses, successes)
        for successes in range(min(wins, losses) + 1)
    ) / 2 ** (wins + losses)
    ci_low, ci_high = np.percentile(
        np.random.default_rng(0).choice(deltas, (20_000, len(deltas))).mean(axis=1),
        [2.5, 97.5],
    )

    result = evaluation.search_significance_test(
        spark, sample_dir, out_dir, metric, k
    ).first()
    means = per_query[["keyword", "neural"]].mean()
    assert result[:7] == pytest.approx(
        (
            len(deltas),
            *means,
            wins,
            losses,
            len(deltas) - wins - losses,
            min(1, 2 * tail_prob),
        )
    )
    assert (result.ci_low, result.ci_high) == pytest.approx(
        (ci_low, ci_high), abs=0.005
    )
    assert result.significant == (2 * tail_prob < 0.05 and not ci_low <= 0 <= ci_high)
    assert read_lines(f"{out_dir}/reports/search_significance") == [result.asDict()]


def test_compare_modes_requires_matching_query_sets(spark):
    scores_df = spark.range(4).selectExpr("id AS query_id", "0.5D AS value")
    with pytest.raises(InputError, match="1 queries were evaluated in only one"):
        evaluation.compare_modes(scores_df, scores_df.where("query_id > 0"))
    assert tuple(evaluation.compare_modes(scores_df, scores_df).first()) == (
        4,
        0.5,
        0.5,
        0,
        0,
        4,
        1.0,
        0.0,
        0.0,
        False,
    )


def test_single_mode_evaluation_writes_top_hits_per_query(spark, odd_dir, out_dir):
    evaluation.search_quality_evaluation(spark, odd_dir, out_dir, mode="neural")
    per_query = read_lines(f"{out_dir}/reports/search_quality_per_query")
    assert {row["mode"] for row in per_query} == {"neural"}
    assert {tuple(hit["rank"] for hit in row["top_hits"]) for row in per_query} == {
        (),
        (1, 2, 3),
    }
