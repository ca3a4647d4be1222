import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from jobloom.llm.components import connected_components, spanning_edges
from jobloom.llm.jobs import read_table, simhash_groups
from jobloom.llm.simhash import (
    SegmentRing,
    drop_near_duplicates,
    find_fingerprint_edges,
    find_near_duplicate_groups,
)
from jobloom.llm.words import WORD
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    get_executed_plan,
    prose,
)


def fingerprint(text):
    words = re.findall(
        WORD, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.uint64(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def label_connected_components(n_nodes, edges):
    labels = list(range(n_nodes))
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def brute_force_groups(fingerprints, max_distance=4):
    fingerprints = np.array(fingerprints, np.uint64)
    return label_connected_components(
        len(fingerprints),
        np.argwhere(
            np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
        ).tolist(),
    )


def random_bit_mask(rng, n_bits, bit_positions=range(64)):
    return sum(1 << bit for bit in rng.sample(bit_positions, n_bits))


@pytest.mark.parametrize("limit", [0, 1, 3, 4, 6])
def test_every_near_duplicate_pair_shares_a_key_and_passes_chain_filter(limit):
    rng = random.Random(limit)
    ring = SegmentRing(limit)
    bit_diffs = np.uint64([random_bit_mask(rng, limit) for _ in range(2000)]).view(
        np.int64
    )
    for key_length in range(1, min(ring.size, 4) + 1):
        matched = np.zeros(len(bit_diffs), bool)
        for start, mask in ring.keys(key_length):
            candidates = ring.within_budget(bit_diffs, np.full(len(bit_diffs), start))
            matched[candidates[bit_diffs[candidates] & mask == 0]] = True
        assert matched.all()


def test_prunes_over_budget_chain_before_full_hamming_distance_check():
    two_bits_in_second_segment = np.int64([0b11 << 13, 0b11 << 13])
    assert SegmentRing(4).within_budget(
        two_bits_in_second_segment, np.array([0, 2])
    ).tolist() == [1]


def test_key_length_increases_with_corpus_size():
    assert [
        SegmentRing(4).key_length(corpus_size) for corpus_size in (10**3, 10**9, 10**11)
    ] == [2, 3, 4]


@pytest.mark.parametrize("block_rows, crowded_rows", [(32, 1024), (32, 8), (4096, 8)])
def test_skewed_buckets_preserve_connectivity(
    spark, monkeypatch, nothing_fits, block_rows, crowded_rows
):
    monkeypatch.setattr("jobloom.llm.simhash.BLOCK_ROWS", block_rows)
    monkeypatch.setattr("jobloom.llm.simhash.CROWDED_ROWS", crowded_rows)
    rng = random.Random(1)
    base_fingerprint = rng.getrandbits(64)
    similar_fingerprints = {
        base_fingerprint ^ random_bit_mask(rng, rng.randint(2, 9), range(30, 64))
        for _ in range(900)
    }
    fingerprints = np.uint64(
        sorted(similar_fingerprints | {rng.getrandbits(64) for _ in range(900)})
    )
    edges = collect_sorted_rows(
        find_fingerprint_edges(
            spark.createDataFrame(
                pa.table({"fingerprint": fingerprints.view(np.int64)})
            ),
            4,
        )
    )
    index_by_fingerprint = {
        value: index for index, value in enumerate(fingerprints.view(np.int64).tolist())
    }
    assert label_connected_components(
        len(fingerprints),
        [(index_by_fingerprint[a], index_by_fingerprint[b]) for a, b in edges],
    ) == brute_force_groups(fingerprints)


def test_edge_count_is_linear_for_large_near_duplicate_group(spark):
    rng = random.Random(2)
    fingerprints = np.uint64(
        sorted({0, *(random_bit_mask(rng, 4) for _ in range(50_000))})
    ).view(np.int64)
    edges = find_fingerprint_edges(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints})), 4
    ).toArrow()
    assert len(edges) < len(SegmentRing(4).keys(2)) * len(fingerprints)
    members, roots = spanning_edges(np.stack([edges["a"], edges["b"]]))
    assert len(members) == len(fingerprints) - 1 and set(roots) == {fingerprints.min()}


def test_long_path_and_star_graph_form_two_components(spark):
    edges = [(n, n + 1) for n in range(150)] + [(1000, n) for n in range(900, 1100)]
    components = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert len(components) == 351
    assert len({(node < 900, component) for node, component in components.items()}) == 2
    assert components[0] != components[900]


def test_edge_case_rows_match_brute_force(spark):
    long_text = prose(1, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text.upper() + " tail",
        "two words",
        "a b c d",
        "a b c d e",
    ]
    fingerprints = list(map(fingerprint, texts))
    rows = collect_by_doc_id(find_near_duplicate_groups(documents(spark, texts)))
    assert [row["fingerprint"] % 2**64 for row in rows] == fingerprints
    assert [row["component_id"] for row in rows] == brute_force_groups(fingerprints)


def test_sample_data_matches_brute_force(spark, sample_dir):
    fingerprints = [
        fingerprint(row["text"])
        for row in collect_by_doc_id(read_table(spark, sample_dir, "documents"))
    ]
    expected = zip(
        range(len(fingerprints)),
        (f"{value:016x}" for value in fingerprints),
        brute_force_groups(fingerprints),
    )
    assert collect_sorted_rows(simhash_groups(spark, sample_dir)) == list(expected)


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    first, second, third = (prose(seed, 3000) for seed in range(3))
    docs_df = documents(
        spark,
        [first + " x", first, first, first, second, third, third],
        [9, 5, 5, None, 5, None, None],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "text", "doc_id") == sorted(
        [(first, 5), (second, 5), (third, None)]
    )
    assert [
        row[0]
        for row in collect_sorted_rows(
            find_near_duplicate_groups(docs_df), "component_id"
        )
    ] == [None, None, 5, 5, 5, 5, 5]


def test_keeps_distinct_documents_on_row_hash_collision(spark, monkeypatch):
    original_xxhash64 = F.xxhash64
    monkeypatch.setattr(
        F, "xxhash64", lambda *columns: original_xxhash64(*columns).bitwiseAND(3)
    )
    docs_df = documents(spark, [prose(seed, 200) for seed in range(12)])
    assert collect_sorted_rows(drop_near_duplicates(docs_df), "doc_id") == [
        (n,) for n in range(12)
    ]


def test_deduplication_shuffles_documents_and_representatives_once_each(
    spark, nothing_fits
):
    plan = get_executed_plan(
        drop_near_duplicates(
            documents(spark, [prose(seed, 50) for seed in range(3)]).repartition(3)
        )
    )
    assert (
        plan.count("Exchange hashpartitioning(row#") == 2
        and "hashpartitioning(cast" not in plan
    )


def test_empty_table(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
