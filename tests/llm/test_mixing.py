import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobloom.llm import mixing
from jobloom.llm.jobs import source_mix, plan_source_mix
from jobloom.llm.words import word_count
from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, documents, prose


def brute_force_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    targets = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(targets.values())
        shares = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        if not (
            capped_sources := [
                name for name, share in shares.items() if share > 3 * sizes[name]
            ]
        ):
            return targets | shares
        for name in capped_sources:
            targets[name] = 3 * sizes[name]
            del weights[name]


def assert_valid_mixture(rows):
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in rows:
        sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["size"] * row["copies"]
        max_doc_sizes[row["source"]] = max(max_doc_sizes[row["source"]], row["size"])
    targets = brute_force_targets(sizes)
    for row in rows:
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        assert (
            row["copies"] <= 3
            and abs(row["copies"] - row["target"] / max(1, row["source_size"])) < 1
        )
    assert all(
        abs(sampled_sizes[name] - targets[name]) <= max_doc_sizes[name] / 2 + 0.01
        for name in sizes
    )


def mix_documents(docs):
    return plan_source_mix(docs, word_count(F.col("text")))


def test_pivotal_step_preserves_total_mass_and_expected_values():
    n_trials = 20_000
    capacity = np.array([1000, 5000, 200, 3000, 900])
    initial_mass = np.array([300, 1500, 150, 300, 800])
    nodes = np.repeat(np.arange(n_trials), 5)
    mass = mixing._pivotal_step(
        nodes,
        np.arange(5 * n_trials),
        np.tile(initial_mass, n_trials),
        np.tile(capacity, n_trials),
    ).reshape(-1, 5)
    assert (mass.sum(axis=1) == initial_mass.sum()).all()
    assert (((mass > 0) & (mass < capacity)).sum(axis=1) <= 1).all()
    assert mass.mean(axis=0) / capacity == pytest.approx(
        initial_mass / capacity, abs=0.01
    )


def test_tree_sampling_of_skewed_source_is_independent_of_partitioning(
    spark, monkeypatch, nothing_fits
):
    monkeypatch.setattr(mixing, "NODE_ROWS", 8)
    rng = random.Random(1)
    sources = rng.choices(
        ["hot", "A", "é", "￿", "😀", "", None], [50, 1, 20, 1, 10, 10, 8], k=600
    )
    docs = documents(
        spark, ["w " * rng.randint(0, 50) for _ in sources], sources=sources
    )
    rows = collect_by_doc_id(mix_documents(docs))
    assert len(rows) == 600 and any(
        row["target"] == 3 * row["source_size"] for row in rows
    )
    assert_valid_mixture(rows)
    assert (
        collect_by_doc_id(mix_documents(docs.orderBy(F.desc("doc_id")).repartition(5)))
        == rows
    )


def test_handles_edge_case_and_duplicate_rows(spark, monkeypatch):
    monkeypatch.setattr(mixing, "NODE_ROWS", 16)
    texts = [*EDGE_CASE_TEXTS, prose(1, 90), *["the same row"] * 60]
    sources = ["blank"] * 3 + ["odd"] * (len(EDGE_CASE_TEXTS) - 2) + ["same"] * 60
    mix_plan = mix_documents(
        documents(spark, texts, ids=[None] * len(texts), sources=sources)
    )
    rows = collect_by_doc_id(mix_plan)
    assert Counter(row["text"] for row in rows) == Counter(texts)
    assert {row["mass"] for row in rows} == {row["a.b"] for row in rows} == {"mine"}
    assert_valid_mixture(rows)
    assert mixing.explode_copies(mix_plan).count() == sum(row["copies"] for row in rows)


def test_all_sources_are_capped_when_budget_exceeds_limits(spark):
    sources = spark.createDataFrame(
        [(10, 1.0), (30, 9.0), (7, None)], "source_size long, weight double"
    )
    assert collect_sorted_rows(mixing.with_targets(sources, share=9.0), "target") == [
        (0.0,),
        (30.0,),
        (90.0,),
    ]


def test_sample_data_mixture_is_valid(spark, sample_dir):
    rows = collect_by_doc_id(source_mix(spark, sample_dir))
    assert all(row["taken"] == row["size"] * row["copies"] for row in rows)
    assert_valid_mixture(rows)


def test_empty_table(spark):
    assert mix_documents(documents(spark, [])).collect() == []
