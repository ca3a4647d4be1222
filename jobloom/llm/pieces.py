"""Cached tokenization that encodes each distinct piece of text once.

The pre-tokenization pattern of byte-level tokenizers never matches across the boundary before a space that is
followed by a non-whitespace character. Texts can be split at these boundaries and the pieces encoded independently.
Most pieces in a corpus are duplicates.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from jobloom.llm.batches import strings_to_buffers, to_list_array, buffers_to_strings

CHUNK_BYTES = 2 << 20
CACHE_BYTES = 32 << 20

# Leading bytes of UTF-8 characters that may be whitespace.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def find_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where a space precedes a non-whitespace character in the same string."""
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[:-2] = (data[:-1] == 0x20) & ~_MAY_BE_SPACE[data[1:]]
    split_mask[offsets - 1] = False
    return split_mask


class PieceEncoder:
    """Encodes texts as lists of token ids, calling ``encode`` only for pieces that are not cached."""

    def __init__(self, encode: Callable[[pa.Array], pa.ListArray]):
        self._encode = encode
        self._pieces = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = strings_to_buffers(texts)
        split_mask = find_split_points(data, offsets)
        split_mask[offsets] = True
        piece_offsets = np.flatnonzero(split_mask)
        pieces = pc.dictionary_encode(buffers_to_strings(data, piece_offsets))
        ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        return to_list_array(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(piece_offsets, offsets)]
        )

    def _ids_of(self, unique_pieces: pa.Array) -> pa.ListArray:
        input_indices = pc.index_in(self._pieces, unique_pieces)
        cache_indices = np.full(len(unique_pieces), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = np.flatnonzero(
            input_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        ids = (
            pa.concat_arrays([self._ids, self._encode(unique_pieces.take(misses))])
            if len(misses)
            else self._ids
        )
        if self._pieces.nbytes + self._ids.nbytes < CACHE_BYTES:
            self._pieces, self._ids = (
                pa.concat_arrays([self._pieces, unique_pieces.take(misses)]),
                ids,
            )
        return ids.take(cache_indices)
