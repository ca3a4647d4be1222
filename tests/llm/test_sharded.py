from collections import Counter

import numpy as np
import pytest

from jobloom.llm import sharded
from jobloom.llm.sharded import PART, PartTable, look_up, build_packed_row, sum_by_key


def write_part_table(spark, parts, path):
    rows = [build_packed_row(arrays, part=part) for part, arrays in parts.items()]
    return PartTable.write(spark.createDataFrame(rows, PART), path)


@pytest.mark.parametrize("n_shards", [1, 1 << 12, 1 << 13, 1 << 24, 1 << 30])
def test_hop_plan_bounds_fan_out_and_intermediate_partition_load(n_shards):
    *intermediate_hops, final_hop = hops = sharded._plan_hops(n_shards, n_shards)
    assert np.diff([0, *(hop.bits for hop in hops)]).max() <= sharded.HOP_BITS
    assert (
        all(hop.n_parts >= n_shards for hop in intermediate_hops)
        and final_hop.n_parts == n_shards
    )


def test_three_hop_sums_and_lookups_match_counter(spark, out_dir, monkeypatch):
    monkeypatch.setattr(sharded, "HOP_BITS", 1)
    rng = np.random.default_rng(0)
    sizes = {0: 500, 1: 0, 7: 1, 1 << 24: 3000, 1 << 40: 800}
    source_keys, query_keys = (
        {part: rng.zipf(1.3, (2, size)) for part, size in sizes.items()}
        for _ in range(2)
    )
    source = write_part_table(spark, source_keys, f"{out_dir}/source")
    queries = write_part_table(spark, query_keys, f"{out_dir}/askers")
    expected = Counter(
        key for columns in source_keys.values() for key in zip(*columns.tolist())
    )

    shards = sum_by_key(
        spark,
        source,
        lambda n: [*source.load(n), np.ones(sizes[n], int)],
        2,
        8,
        f"{out_dir}/sums",
    )
    sums = [
        row
        for shard in range(8)
        for row in zip(*(column.tolist() for column in shards.load(shard)))
    ]
    assert sorted(sums) == sorted((*key, count) for key, count in expected.items())

    lookup_results = look_up(
        spark, queries, queries.load, shards, 1, f"{out_dir}/answers"
    )
    for part, columns in query_keys.items():
        assert lookup_results.load(part)[0].tolist() == [
            expected[key] for key in zip(*columns.tolist())
        ]
