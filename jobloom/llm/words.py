"""Word splitting and counting, with ASCII whitespace as the delimiter."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from jobloom.llm.batches import strings_to_buffers, buffers_to_strings

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Return the number of words in ``text``, or 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


class Words(NamedTuple):
    """A flat, ordered array of the words in a batch of texts, with the start offset of each text."""

    strings: pa.LargeStringArray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return the indices and the dictionary of distinct words."""
        encoded = pc.dictionary_encode(self.strings)
        return encoded.indices.to_numpy(), encoded.dictionary


def split_words(texts: pa.Array) -> Words:
    """Split each text into words. ``texts`` must not contain nulls."""
    data, text_offsets = strings_to_buffers(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_boundary = np.concatenate([[True], ~in_word])
    is_boundary[text_offsets] = True
    is_start = in_word & is_boundary[:-1]
    word_bytes = data[in_word]
    word_offsets = np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
    return Words(
        buffers_to_strings(word_bytes, word_offsets),
        np.searchsorted(np.flatnonzero(is_start), text_offsets),
    )
