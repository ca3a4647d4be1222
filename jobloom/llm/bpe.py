"""Byte-level BPE implemented in recursive SQL, run by an embedded DuckDB inside each Spark partition.

Each word is represented as (position, token) rows. Every iteration joins the rows to the merge table and merges each
word's leftmost lowest-rank pair, until no merges remain. The ids match tiktoken's output for the same ranks.
"""

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.llm.batches import (
    strings_to_buffers,
    chunk_by_bytes,
    to_list_array,
    lengths_to_offsets,
    slices_by_size,
)
from jobloom.llm.columns import named, or_empty, with_struct_fields
from jobloom.llm.pieces import CHUNK_BYTES, PieceEncoder

# Pre-tokenization regex used with the byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# One merge per iteration is quadratic in word length, so longer words are encoded in sliding windows.
WINDOW_BYTES = 256
_WINDOWS_AT_ONCE = 512
_ROWS_PER_QUERY = 1 << 17

_MERGE_TABLE_SQL = """
CREATE TABLE merges AS
SELECT head.token, tail.token AS next_token, whole.token AS rank
FROM (SELECT token, hex, unnest(range(2, length(hex), 2)) AS cut FROM vocabulary) whole
JOIN vocabulary head ON head.hex = whole.hex[:cut]
JOIN vocabulary tail ON tail.hex = whole.hex[cut + 1:]
"""

# A pair's rank is the id of its merged token. A merge drops the pair's first row and writes that token to the second.
_CONTRACT_SQL = """
WITH RECURSIVE tokens AS (
    SELECT word, position, token, next_token, false AS settled FROM letters
    UNION ALL (
        WITH pairs AS MATERIALIZED (FROM tokens LEFT JOIN merges USING (token, next_token) WHERE NOT settled),
        best AS (SELECT word, min((rank::BIGINT << 32) | position) AS pair FROM pairs GROUP BY word),
        chosen AS (SELECT word, (pair >> 32)::INTEGER AS merged, (pair & 2147483647)::INTEGER AS place FROM best)
        SELECT word,
               if(position > place, position - 1, position),
               if(position = place + 1, merged, token),
               if(position = place - 1, merged, next_token),
               place IS NULL
        FROM pairs JOIN chosen USING (word)
        WHERE position IS DISTINCT FROM place
    )
)
SELECT word, position, token FROM tokens WHERE settled
"""

_DECODE_SQL = """
SELECT text, unhex(string_agg(hex, '' ORDER BY position)) AS decoded, count(hex) = count(*) AS complete
FROM encoded LEFT JOIN vocabulary USING (token)
GROUP BY text
"""


@dataclass(frozen=True)
class Ranks:
    """A byte-level vocabulary: tokens and their ranks, which also serve as token ids."""

    tokens: pa.Array
    ids: np.ndarray

    @classmethod
    def read(cls, path: str) -> "Ranks":
        """Read a rank file with one base64 token and its rank per line. The file is only needed on the driver."""
        entries = [
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        ]
        tokens = [base64.b64decode(token) for token, _ in entries]
        if len({token for token in tokens if len(token) == 1}) < 256:
            raise ValueError(f"{path} lacks a token for some byte")
        return cls(
            pa.array(tokens, pa.large_binary()),
            np.array([int(rank) for _, rank in entries], np.int32),
        )


class SqlTokenizer:
    """Encodes and decodes Arrow arrays using a dedicated in-memory database."""

    def __init__(self, ranks: Ranks):
        self._ranks = ranks
        self._split = regex.compile(SPLIT_PATTERN).findall
        single_bytes = pa.array(
            [bytes([byte]) for byte in range(256)], pa.large_binary()
        )
        self._byte_ids = ranks.ids[pc.index_in(single_bytes, ranks.tokens).to_numpy()]
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        entries = pa.table(
            {
                "token": ranks.ids,
                "hex": [token.hex() for token in ranks.tokens.to_pylist()],
            }
        )
        self._database.from_arrow(entries).create("vocabulary")
        self._database.execute(_MERGE_TABLE_SQL)
        self.encode = PieceEncoder(self._encode_pieces)

    def __enter__(self) -> "SqlTokenizer":
        return self

    def __exit__(self, *_) -> None:
        self._database.close()
        del self.encode

    def _query(self, sql: str, name: str, **columns: np.ndarray | pa.Array) -> pa.Table:
        self._database.register(name, pa.table(columns))
        return self._database.sql(sql).to_arrow_table()

    def _contract(self, words: pa.Array) -> pa.ListArray:
        data, offsets = strings_to_buffers(words)
        word = np.repeat(np.arange(len(words), dtype=np.int32), np.diff(offsets))
        position = (np.arange(len(data)) - offsets[word]).astype(np.int32)
        token = self._byte_ids[data]
        next_token = np.roll(token, -1)
        next_token[offsets[1:] - 1] = -1
        rows = self._query(
            _CONTRACT_SQL,
            "letters",
            word=word,
            position=position,
            token=token,
            next_token=next_token,
        )
        word, position, token = (column.to_numpy() for column in rows.columns)
        offsets = lengths_to_offsets(np.bincount(word))
        ids = np.empty(len(token), np.int32)
        ids[offsets[word] + position] = token
        return to_list_array(ids, offsets)

    def _contract_long(self, word: bytes) -> list[int]:
        """Encode a long word in overlapping windows, splicing them where both have the same token at the same offset.

        The result is exact: a token sequence is a word's encoding if every adjacent pair is also adjacent in some
        encoding. A window with no splice point is retried from a token boundary, then at double width if that fails.
        """
        token_sizes = np.zeros(self._ranks.ids.max() + 1, np.int64)
        token_sizes[self._ranks.ids] = pc.binary_length(self._ranks.tokens).to_numpy()
        by_offset: dict[int, int] = {}
        width, end, max_end = WINDOW_BYTES, 0, 0
        while end < len(word):
            first_start = next(
                (start for start in reversed(by_offset) if start <= end - width // 2), 0
            )
            starts = range(
                first_start, max(first_start + 1, len(word) - width // 2), width // 2
            )[:_WINDOWS_AT_ONCE]
            windows = pa.array(
                [word[start : start + width] for start in starts]
            ).dictionary_encode()
            for start, ids in zip(
                starts,
                self._contract(windows.dictionary).take(windows.indices).to_pylist(),
            ):
                tokens = list(
                    zip((start + lengths_to_offsets(token_sizes[ids])).tolist(), ids)
                )
                splice = next(
                    (
                        i
                        for i, (pos, tok) in enumerate(tokens)
                        if not pos or by_offset.get(pos) == tok
                    ),
                    None,
                )
                if splice is None:
                    break
                while by_offset and next(reversed(by_offset)) > tokens[splice][0]:
                    by_offset.popitem()
                by_offset.update(tokens[splice:])
                end = start + width
            width, max_end = WINDOW_BYTES if end > max_end else 2 * width, max(
                end, max_end
            )
        return list(by_offset.values())

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        sizes = pc.binary_length(words).to_numpy()
        vocab_indices = pc.index_in(words, self._ranks.tokens).fill_null(-1).to_numpy()
        in_vocab = np.flatnonzero(vocab_indices >= 0)
        short = np.flatnonzero((vocab_indices < 0) & (sizes <= WINDOW_BYTES))
        long = np.flatnonzero((vocab_indices < 0) & (sizes > WINDOW_BYTES))
        encoded = [
            to_list_array(
                self._ranks.ids[vocab_indices[in_vocab]], np.arange(len(in_vocab) + 1)
            ),
            *(
                self._contract(words.take(short[batch]))
                for batch in slices_by_size(sizes[short], _ROWS_PER_QUERY)
            ),
            pa.array(
                [self._contract_long(word) for word in words.take(long).to_pylist()],
                pa.list_(pa.int32()),
            ),
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.concatenate([in_vocab, short, long]))
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        word_lists = pa.array(
            list(map(self._split, pieces.to_pylist())), pa.list_(pa.large_string())
        )
        words = word_lists.values.cast(pa.large_binary()).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return to_list_array(
            ids.values, ids.offsets.to_numpy()[word_lists.offsets.to_numpy()]
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if it contains a null or out-of-vocabulary id."""
        tokens = ids.flatten()
        offsets = lengths_to_offsets(pc.list_value_length(ids).to_numpy())
        chunks_by_text: list[list[bytes | None]] = [[] for _ in range(len(ids))]
        for start in range(0, len(tokens), _ROWS_PER_QUERY):
            token = tokens.slice(start, _ROWS_PER_QUERY)
            text = np.repeat(
                np.arange(len(ids), dtype=np.int32),
                np.diff(offsets.clip(start, start + len(token))),
            )
            position = np.arange(len(token), dtype=np.int32)
            for row in self._query(
                _DECODE_SQL, "encoded", text=text, position=position, token=token
            ).to_pylist():
                chunks_by_text[row["text"]].append(
                    row["decoded"] if row["complete"] else None
                )
        return pa.array(
            [None if None in chunks else b"".join(chunks) for chunks in chunks_by_text],
            pa.binary(),
        )


def encode(
    docs: DataFrame, ranks: Ranks, text: str = "text", round_trip: bool = False
) -> DataFrame:
    """Add an ``ids`` column with the token ids of each full text. Special-token strings are treated as plain text.

    With ``round_trip``, the same task also decodes the ids into a ``decoded`` column. Null text is treated as empty
    and yields no ids. No shuffle is needed and duplicate rows are preserved. The new columns replace input columns
    with the same names; all others pass through.
    """

    def encode_texts(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with SqlTokenizer(ranks) as tokenizer:
            for ids in map(tokenizer.encode, chunk_by_bytes(texts, CHUNK_BYTES)):
                fields = (
                    {"ids": ids, "decoded": tokenizer.decode(ids)}
                    if round_trip
                    else {"ids": ids}
                )
                yield pa.record_batch(fields).to_struct_array()

    schema = "ids array<int>, decoded binary" if round_trip else "ids array<int>"
    return with_struct_fields(docs, F.arrow_udf(encode_texts, schema)(or_empty(text)))


def decode(rows: DataFrame, ranks: Ranks, ids: str = "ids") -> DataFrame:
    """Decode token ids into a binary ``decoded`` column. The bytes may not be valid UTF-8.

    A null list is treated as empty. A list containing a null or unknown id decodes to null.
    """

    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with SqlTokenizer(ranks) as tokenizer:
            yield from map(tokenizer.decode, batches)

    token_ids = F.coalesce(named(ids), F.array()).try_cast("array<int>")
    return rows.withColumn("decoded", F.arrow_udf(decode_ids, "binary")(token_ids))
