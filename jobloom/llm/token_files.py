"""Store token ids in Arrow IPC stream files as fixed-length sequences for zero-copy access during training.

Documents are concatenated in id order, each followed by an end-of-document (EOD) token, and split into sequences.
Documents never span files, and only the last sequence of a file is padded. Every batch except a file's last has the
same number of rows. The columns are:

* ``input_ids``: a fixed-size list of unsigned token ids, 16 bits wide if the vocabulary allows it;
* ``attention_mask``: a fixed-size list of booleans, false on padding;
* ``end_mask``: a fixed-size list of booleans, true on each EOD token, whose id may also occur in ordinary text;
* ``doc_ids``: the ids of the documents that end in the sequence.

The ``manifest`` Parquet table next to the files lists each committed file with its token offset in the corpus.
"""

import itertools
import json
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from jobloom.llm.batches import (
    strings_to_buffers,
    chunk_by_bytes,
    to_list_array,
    lengths_to_offsets,
    buffers_to_strings,
)
from jobloom.llm.columns import named, or_empty
from jobloom.llm.pieces import CHUNK_BYTES, PieceEncoder, find_split_points
from jobloom.llm.storage import attempt_file, repartition_per_row, open_file, stored
from jobloom.sources.files import qualify_path

_PIECES_PER_CALL = 256
_FILES_SCHEMA = "shard int, part int, file string, n_docs long, n_tokens long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"


@dataclass(frozen=True)
class TokenFileLayout:
    """Layout settings for token files. Files roll over at the first document boundary after ``file_tokens``."""

    end_id: int = 0
    sequence_length: int = 2048
    batch_sequences: int = 256
    file_tokens: int = 1 << 26


class TokenSequence(NamedTuple):
    """One row of a token file. The first three fields are zero-copy views of the file's buffers."""

    input_ids: np.ndarray
    attention_mask: pa.BooleanArray
    end_mask: pa.BooleanArray
    doc_ids: list[int | None]


class TokenFile:
    """Random-access reader for the sequences in one file. Opening a memory-mapped file reads only batch headers."""

    def __init__(self, uri: str):
        with open_file(uri, memory_map=True) as source:
            self._batches = list(pa.ipc.open_stream(source))
        self._length = sum(map(len, self._batches))

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: int) -> TokenSequence:
        batch_idx, row = divmod(range(self._length)[index], len(self._batches[0]))
        ids, attention_mask, end_mask, doc_ids = (
            column[row].values for column in self._batches[batch_idx].columns
        )
        return TokenSequence(
            ids.to_numpy(zero_copy_only=True),
            attention_mask,
            end_mask,
            doc_ids.to_pylist(),
        )

    def documents(self) -> Iterator[tuple[int | None, np.ndarray]]:
        """Yield each document's id and token ids, including the EOD token."""
        pending: list[np.ndarray] = []
        for batch in self._batches:
            end_offsets = np.flatnonzero(batch["end_mask"].flatten()) + 1
            *segments, remainder = np.split(
                batch["input_ids"].flatten().to_numpy(), end_offsets
            )
            for doc_id, ids in zip(
                batch["doc_ids"].flatten().to_pylist(), segments, strict=True
            ):
                yield doc_id, np.concatenate([*pending, ids]) if pending else ids
                pending = []
            pending.append(remainder)


class TokenCorpus:
    """Random-access reader for the sequences in all files under ``folder``, in corpus order. Does not require Spark.

    Files are opened lazily and kept in an LRU cache of size ``open_files``. The cache is excluded from pickling, so
    a data loader sends only the file list to its workers.
    """

    def __init__(self, folder: str, open_files: int = 64):
        manifest = pq.read_table(f"{folder}/manifest").sort_by("start")
        self._uris = manifest["file"].to_pylist()
        self._starts = lengths_to_offsets(manifest["n_sequences"].to_numpy())
        self._open_files = open_files
        self._opened: dict[int, TokenFile] = {}

    def __getstate__(self) -> dict:
        return vars(self) | {"_opened": {}}

    def __len__(self) -> int:
        return int(self._starts[-1])

    def __getitem__(self, index: int) -> TokenSequence:
        index = range(len(self))[index]
        file_idx = int(self._starts.searchsorted(index, "right")) - 1
        file = self._opened[file_idx] = self._opened.pop(file_idx, None) or TokenFile(
            self._uris[file_idx]
        )
        if len(self._opened) > self._open_files:
            del self._opened[next(iter(self._opened))]
        return file[index - self._starts[file_idx]]


class _SequenceWriter:
    """Packs documents into fixed-length sequences and writes them in batches to one Arrow stream."""

    def __init__(self, sink: pa.NativeFile, layout: TokenFileLayout, id_type: np.dtype):
        self._layout, self._id_type = layout, id_type
        self.n_docs = self.n_tokens = 0
        self._start_batch()
        self._stream = pa.ipc.new_stream(sink, self._batch().schema)

    def _start_batch(self) -> None:
        layout = self._layout
        self._ids = np.full(
            layout.batch_sequences * layout.sequence_length,
            layout.end_id,
            self._id_type,
        )
        self._filled, self._ends, self._doc_ids = 0, [], []

    def _batch(self) -> pa.RecordBatch:
        seq_len = self._layout.sequence_length
        padded_len = -(-self._filled // seq_len) * seq_len
        attention_mask, end_mask = np.zeros((2, padded_len), bool)
        attention_mask[: self._filled] = end_mask[self._ends] = True
        flat_columns = {
            "input_ids": self._ids[:padded_len],
            "attention_mask": attention_mask,
            "end_mask": end_mask,
        }
        columns = {
            name: pa.FixedSizeListArray.from_arrays(values, seq_len)
            for name, values in flat_columns.items()
        }
        doc_offsets = np.searchsorted(self._ends, np.arange(0, padded_len + 1, seq_len))
        return pa.record_batch(
            columns
            | {
                "doc_ids": to_list_array(
                    pa.array(self._doc_ids, pa.int64()), doc_offsets
                )
            }
        )

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        self.n_docs, self.n_tokens = self.n_docs + 1, self.n_tokens + len(token_ids) + 1
        while len(token_ids) >= (free_slots := len(self._ids) - self._filled):
            self._ids[self._filled :], token_ids = (
                token_ids[:free_slots],
                token_ids[free_slots:],
            )
            self._filled += free_slots
            self._stream.write_batch(self._batch())
            self._start_batch()
        end = self._filled + len(token_ids)
        self._ids[self._filled : end] = token_ids
        self._ends.append(end)
        self._doc_ids.append(doc_id)
        self._filled = end + 1

    def close(self) -> None:
        self._stream.write_batch(self._batch())
        self._stream.close()


def _build_text_encoder(tokenizer_json: str) -> Callable[[pa.Array], pa.ListArray]:
    """Build an encoder for text arrays. With a plain byte-level tokenizer, each distinct piece is encoded only once."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    config = json.loads(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts: pa.Array) -> pa.ListArray:
        # Encode one text at a time so the tokenizer does not spawn threads that compete with Spark tasks.
        encoded = [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return pa.array(encoded, pa.list_(pa.int32()))

    pre_tok = config["pre_tokenizer"] or {}
    is_byte_level = (
        pre_tok.get("type") == "ByteLevel"
        and pre_tok.get("use_regex")
        and not pre_tok["add_prefix_space"]
    )
    if (
        not is_byte_level
        or config["normalizer"]
        or not all(token["special"] for token in config["added_tokens"])
    ):
        return encode_texts
    vocabulary = tokenizer.get_vocab()
    bytes_per_id = np.zeros(max(vocabulary.values()) + 1, np.int64)
    bytes_per_id[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode_pieces(pieces: pa.Array) -> pa.ListArray:
        data, offsets = strings_to_buffers(pieces)
        is_chunk_start = ~find_split_points(data, offsets)[offsets]
        is_chunk_start[::_PIECES_PER_CALL] = True
        ids = encode_texts(buffers_to_strings(data, offsets[is_chunk_start])).values
        return to_list_array(
            ids,
            np.searchsorted(lengths_to_offsets(bytes_per_id[ids.to_numpy()]), offsets),
        )

    return PieceEncoder(encode_pieces)


def _encode_documents(
    batches: Iterable[pa.RecordBatch], tokenizer_json: str
) -> Iterator[tuple[int | None, np.ndarray]]:
    encode = None
    for batch in batches:
        encode = encode or _build_text_encoder(tokenizer_json)
        token_lists = itertools.chain.from_iterable(
            map(encode, chunk_by_bytes([batch["text"]], CHUNK_BYTES))
        )
        yield from zip(
            batch["doc_id"].to_pylist(),
            (ids.values.to_numpy() for ids in token_lists),
            strict=True,
        )


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    folder: str,
    n_shards: int,
    layout: TokenFileLayout = TokenFileLayout(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents without truncation, write token files under the new ``folder``, and return the manifest.

    Documents are range-partitioned by id into ``n_shards`` partitions in one shuffle and tokenized by the write tasks.
    The manifest has ``file``, ``n_docs``, ``n_tokens``, ``n_sequences`` and ``start``, the total number of tokens in
    all preceding files.

    Null text is treated as empty and produces only the EOD token. Null ids sort last. Rows with duplicate ids are all
    written, ordered by a hash of their text. Empty input produces no token files. Other columns are not read.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    max_token_id = max(
        layout.end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
    )
    id_type = np.dtype(np.uint16 if max_token_id < 1 << 16 else np.uint32)
    data_uri = qualify_path(docs.sparkSession, f"{folder}/data")

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = _encode_documents(batches, tokenizer_json)
        for part, first_document in enumerate(documents):
            with attempt_file(data_uri, ".arrows") as (uri, sink):
                writer = _SequenceWriter(sink, layout, id_type)
                writer.add(*first_document)
                while writer.n_tokens < layout.file_tokens and (
                    document := next(documents, None)
                ):
                    writer.add(*document)
                writer.close()
            file_key = {
                "shard": np.int32([TaskContext.get().partitionId()]),
                "part": np.int32([part]),
            }
            yield pa.record_batch(
                file_key
                | {
                    "file": [uri],
                    "n_docs": [writer.n_docs],
                    "n_tokens": [writer.n_tokens],
                }
            )

    # Including the source partition id lets range partitioning split large groups of identical rows, reducing skew.
    tiebreaker = F.struct(F.xxhash64(or_empty(text_col)), F.spark_partition_id()).alias(
        "tie"
    )
    order = F.asc_nulls_last("doc_id"), "tie"
    df = docs.select(
        named(id_col).cast("long").alias("doc_id"),
        or_empty(text_col).alias("text"),
        tiebreaker,
    )
    files = (
        df.repartitionByRange(n_shards, *order)
        .sortWithinPartitions(*order)
        .mapInArrow(write_shard, _FILES_SCHEMA)
    )
    start = F.sum("n_tokens").over(Window.orderBy("shard", "part")) - F.col("n_tokens")
    n_sequences = F.ceil(F.col("n_tokens") / layout.sequence_length)
    manifest = files.select(
        "file",
        "n_docs",
        "n_tokens",
        n_sequences.alias("n_sequences"),
        start.alias("start"),
    )
    return stored(manifest, f"{folder}/manifest")


def index_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all token files under ``folder``, one task per file, and return one row per document.

    Each row has ``start`` (the token offset in the corpus), ``n_tokens`` (including the EOD token) and ``ids_crc32``
    (the checksum of those ids as little-endian 32-bit integers). Reading fails if a file does not match the manifest.
    """

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            documents = TokenFile(entry["file"]).documents()
            rows = [
                (doc_id, len(ids), zlib.crc32(ids.astype("<u4")))
                for doc_id, ids in documents
            ]
            if (len(rows), sum(row[1] for row in rows)) != (
                entry["n_docs"],
                entry["n_tokens"],
            ):
                raise ValueError(
                    f"{entry['file']} does not hold the documents that the manifest lists"
                )
            doc_ids, lengths, checksums = (
                pa.array(column, pa.int64()) for column in zip(*rows)
            )
            starts = entry["start"] + lengths_to_offsets(lengths.to_numpy())[:-1]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": starts,
                    "n_tokens": lengths,
                    "ids_crc32": checksums,
                }
            )

    return repartition_per_row(spark.read.parquet(f"{folder}/manifest")).mapInArrow(
        read_files, _DOCUMENTS_SCHEMA
    )
