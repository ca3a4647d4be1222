import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobloom.errors import InputError, TasksFailed
from jobloom.operators import merge
from jobloom.operators.copies import deduplicate_within_batches
from jobloom.operators.joins import fits_broadcast, lookup_join
from jobloom.operators.positions import numbered, compute_slice_spans, with_slice_ids
from jobloom.operators.statistics import (
    bootstrap_interval,
    nearest_rank_percentiles,
    sign_test_p_value,
)
from jobloom.operators.substring import substring_join
from jobloom.operators.tasks import raise_on_failures, run_tasks
from jobloom.sources.outputs import create_small_dataframe
from tests.compare import collect_sorted_rows


@pytest.fixture
def stored(spark):
    return create_small_dataframe(
        spark,
        [(key, "old", "old") for key in (None, 1, 2)],
        "key int, a string, b string",
    )


@pytest.fixture
def fresh(spark):
    return create_small_dataframe(
        spark,
        [(None, "new", "new"), (2, None, "new"), (3, "new", None)],
        "key int, a string, b string",
    )


def test_upsert_updates_only_specified_columns(stored, fresh):
    merged = merge.upsert(stored, fresh, ["key"], ["a"])
    assert collect_sorted_rows(merged) == [
        (None, "new", "old", "updated"),
        (1, "old", "old", "kept"),
        (2, None, "old", "updated"),
        (3, "new", None, "inserted"),
    ]
    first_result = merged.drop("action")
    assert collect_sorted_rows(
        merge.upsert(first_result, fresh, ["key"], ["a"]).drop("action")
    ) == collect_sorted_rows(first_result)


def test_upsert_non_null_does_not_overwrite_with_nulls(stored, fresh):
    merged = merge.upsert_non_null(stored, fresh, ["key"], ["a", "b"])
    assert collect_sorted_rows(merged) == [
        (None, "new", "new"),
        (1, "old", "old"),
        (2, "old", "new"),
        (3, "new", None),
    ]


def test_insert_absent_never_overwrites(stored, fresh):
    assert collect_sorted_rows(merge.insert_absent(stored, fresh, ["key"])) == [
        *collect_sorted_rows(stored),
        (3, "new", None),
    ]


def test_replace_groups_can_delete_a_group(stored, fresh):
    assert collect_sorted_rows(merge.replace_groups(stored, fresh, ["key"]), "a") == [
        (None,),
        ("new",),
        ("new",),
        ("old",),
    ]
    assert collect_sorted_rows(
        merge.replace_groups(stored, fresh, ["key"], refreshed=stored)
    ) == collect_sorted_rows(fresh)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(spark, nothing_fits, how):
    facts = spark.range(6000, numPartitions=8).selectExpr(
        "CASE id % 3 WHEN 0 THEN 2 WHEN 1 THEN id END AS key"
    )
    dimension = spark.range(0, 6000, 2).selectExpr("id AS key", "-id AS value")
    assert collect_sorted_rows(
        lookup_join(facts, dimension, ["key"], how)
    ) == collect_sorted_rows(facts.join(dimension, "key", how))


def test_lookup_join_distributes_duplicate_rows_across_partitions(spark, nothing_fits):
    facts = spark.range(16_000, numPartitions=16).selectExpr("id * 0 AS key")
    joined = lookup_join(facts, spark.range(10).toDF("key"), ["key"])
    rows_per_partition = Counter(
        collect_sorted_rows(joined.select(F.spark_partition_id()))
    )
    assert rows_per_partition.total() == 16_000
    assert max(rows_per_partition.values()) <= 8_000


def test_lookup_join_splits_hot_key_from_single_input_partition(spark, nothing_fits):
    facts = spark.range(16_000, numPartitions=1).selectExpr(
        "id * 0 AS key", "id AS `a.b`"
    )
    joined = lookup_join(facts, spark.range(10).toDF("key"), ["key"])
    rows_per_partition = Counter(
        collect_sorted_rows(joined.select(F.spark_partition_id()))
    )
    assert rows_per_partition.total() == 16_000
    assert max(rows_per_partition.values()) <= 8_000


def test_lookup_join_splits_all_keys_when_many_are_hot(spark, nothing_fits):
    facts = spark.range(3_000_000, numPartitions=8).selectExpr("id % 1500 AS key", "id")
    joined = lookup_join(facts, spark.range(1500).toDF("key"), ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    key_stats = joined.groupBy("key").agg(F.count("*"), F.count_distinct("task") > 1)
    assert collect_sorted_rows(key_stats) == [(key, 2000, True) for key in range(1500)]


@pytest.mark.parametrize(
    "value",
    [
        "{}",
        "binary({})",
        "array({}, NULL)",
        "array(struct(id, {}))",
        "map(id, {})",
        "cast({} AS variant)",
    ],
)
def test_broadcast_size_check_includes_variable_length_and_nested_values(
    spark, monkeypatch, value
):
    monkeypatch.setattr("jobloom.operators.joins.BROADCAST_BYTES", 5_000)
    small_df, large_df = (
        spark.range(10).selectExpr(
            "id", "id", "NULL", value.format(f"repeat('é', {n})")
        )
        for n in (1, 300)
    )
    assert (
        fits_broadcast(small_df)
        and fits_broadcast(large_df.limit(0))
        and not fits_broadcast(large_df)
    )


def test_deduplicate_within_batches_keeps_one_row_per_key_per_batch(spark):
    df = spark.range(3000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, NULL, id) AS key", "id"
    )
    deduplicated = collect_sorted_rows(deduplicate_within_batches(df, ["key"]))
    assert deduplicated == [
        (None, 0),
        (None, 1002),
        (None, 2001),
        *collect_sorted_rows(df.dropna()),
    ]


def test_row_numbers_match_window_function_across_slices(spark, many_partitions):
    df = spark.range(5000).selectExpr(
        "id", "if(id % 2 = 0, NULL, id % 5) AS key", "id % 3 AS tie"
    )
    order_by = [F.desc("tie"), "id"]
    sliced_df = with_slice_ids(df, order_by)
    assert sliced_df.select("slice").distinct().count() == 4 * 3
    expected = df.selectExpr(
        "id",
        "row_number() OVER (PARTITION BY key ORDER BY tie DESC, id)",
        "count(*) OVER (PARTITION BY key)",
    )
    positions = numbered(
        sliced_df, compute_slice_spans(sliced_df, "key"), "key", order_by
    )
    assert collect_sorted_rows(
        positions, "id", "position", "total"
    ) == collect_sorted_rows(expected)


def test_nearest_rank_percentiles_are_never_interpolated(spark, many_partitions):
    df = spark.range(1, 11).selectExpr("id", "'all' AS key", "double(id) AS value")
    assert collect_sorted_rows(
        nearest_rank_percentiles(df, "key", "value", "id", (50, 95))
    ) == [("all", 5.0, 10.0)]


@pytest.mark.parametrize(
    "wins, losses", [(0, 0), (5, 5), (10, 0), (9, 1), (2, 8), (19, 16), (700, 800)]
)
def test_sign_test_matches_exact_two_sided_binomial_p_value(wins, losses):
    outcome_counts = [
        math.comb(wins + losses, successes) for successes in range(wins + losses + 1)
    ]
    tail_count = sum(count for count in outcome_counts if count <= outcome_counts[wins])
    assert sign_test_p_value(wins, losses) == pytest.approx(
        tail_count / sum(outcome_counts)
    )


def test_bootstrap_matches_numpy_resampling_and_is_deterministic(spark):
    rng = np.random.default_rng(1)
    values = np.r_[rng.exponential(size=100), np.zeros(100)]
    df = create_small_dataframe(spark, zip(values), "value double")
    expected = np.percentile(
        rng.choice(values, (20_000, len(values))).mean(axis=1), [2.5, 97.5]
    )
    interval = bootstrap_interval(df, "value", 10_000, seed=7)
    assert interval == pytest.approx(expected, abs=0.01)
    assert bootstrap_interval(df.repartition(7), "value", 10_000, seed=7) == interval
    assert bootstrap_interval(df.limit(0), "value", 10_000, seed=7) == (None, None)


@pytest.mark.parametrize("large", [False, True])
def test_substring_join_matches_brute_force(spark, request, large):
    if large:
        request.getfixturevalue("nothing_fits")
    rng = random.Random(3)

    def make_random_text(max_length):
        return (
            "".join(rng.choices("ab%가😀\0", k=rng.randint(0, max_length)))
            if rng.random() < 0.9
            else None
        )

    haystacks = [
        (row_id, rng.choice("xyz"), [make_random_text(12), make_random_text(12)])
        for row_id in range(600)
    ]
    needles = [(rng.choice("xy"), make_random_text(4)) for _ in range(600)]
    matches = substring_join(
        create_small_dataframe(
            spark, haystacks, "id int, field string, texts array<string>"
        ),
        create_small_dataframe(spark, needles, "field string, needle string"),
    )
    assert collect_sorted_rows(matches) == sorted(
        (row_id, field, needle)
        for row_id, field, texts in haystacks
        for needle_field, needle in set(needles)
        if field == needle_field
        and needle is not None
        and any(text is not None and needle in text for text in texts)
    )


def test_tasks_are_retried_except_on_input_error(spark):
    failures = [OSError("flaky"), OSError("flaky")]

    def flaky_task():
        if failures:
            raise failures.pop()
        return "done"

    def invalid_input_task():
        raise InputError("empty")

    outcomes = run_tasks(
        spark,
        {"broken": lambda: 1 / 0, "unfit": invalid_input_task, "flaky": flaky_task},
        retries=2,
    )
    assert [(outcome.status, outcome.attempts) for outcome in outcomes.values()] == [
        ("failed", 3),
        ("failed", 1),
        ("ok", 3),
    ]
    with pytest.raises(TasksFailed, match="broken failed.*unfit failed"):
        raise_on_failures(outcomes)
