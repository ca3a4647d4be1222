import itertools
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from jobloom.llm.batches import chunk_by_bytes, rebatch_by_key
from jobloom.llm.hashing import sort_hashes
from jobloom.llm.words import WORD, split_words


@settings(deadline=None)
@given(st.lists(st.text("ab \n\x0b\x1cé ", max_size=8), max_size=6))
def test_split_words_matches_regex(texts):
    words = split_words(pa.array(["cut off", *texts])[1:])
    actual = [
        words.strings[start:stop].to_pylist()
        for start, stop in itertools.pairwise(words.offsets)
    ]
    assert actual == [re.findall(WORD, text) for text in texts]


@settings(deadline=None)
@given(st.lists(st.integers(0, 5), max_size=30), st.integers(1, 7))
def test_rebatch_by_key_preserves_rows_without_splitting_keys(keys, batch_size):
    table = pa.table({"key": pa.array(sorted(keys), pa.int64())})
    batch_keys = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(table.to_batches(batch_size), "key")
    ]
    assert sum(batch_keys, []) == sorted(keys)
    assert all(left[-1] != right[0] for left, right in itertools.pairwise(batch_keys))


def test_chunk_by_bytes_preserves_oversized_texts():
    texts = ["aaaa", "", "b" * 100, "cc", "dd"]
    chunks = [chunk.to_pylist() for chunk in chunk_by_bytes([pa.array(texts)], 10)]
    assert chunks == [texts[:3], texts[3:]]


@settings(deadline=None)
@given(st.lists(st.integers(0, 90) | st.integers(2**64 - 9, 2**64 - 1), max_size=40))
def test_sort_hashes_orders_values_differing_only_in_low_bits(values):
    sorted_hashes, indices = sort_hashes(np.array(values, np.uint64))
    assert sorted_hashes.tolist() == [values[i] for i in indices] == sorted(values)
    assert sorted(indices) == list(range(len(values)))
