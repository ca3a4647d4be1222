"""A Katz backoff language model, built from counts over all training texts and stored in partitioned tables.

An observed n-gram has probability ``kept(count) / total``, where ``kept`` is the Good-Turing discounted count and
``total`` is the count of its context. An unseen n-gram backs off to the lower-order context with the weight
``(1 - sum of observed probabilities) / (1 - sum of their lower-order probabilities)``, so that each context's
probabilities sum to one. The mass discounted from unigrams is the probability of an out-of-vocabulary word.

Tokens are the ASCII-lowercased words plus one end token. Contexts are padded with a start token. The model directory
contains ``vocabulary`` (word hash, count, id), ``counts_<n>`` (n ids, count), ``backoff_<n>`` (n - 1 ids, the two
sums for the backoff weight) and ``figures`` (model statistics).
"""

import json
from collections.abc import Iterator, Mapping
from contextlib import ExitStack
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.llm.batches import chunk_by_bytes, lengths_to_offsets
from jobloom.llm.columns import named, or_empty
from jobloom.llm.sharded import (
    PART,
    Arrays,
    PartTable,
    look_up,
    build_packed_row,
    sum_by_key,
)
from jobloom.llm.storage import scratch_path, stored
from jobloom.llm.words import split_words
from jobloom.sources import files

BLOCK_BYTES = 12 << 20
SHARD_TOKENS = 2_000_000

# Discounted counts are fixed-point multiples of 1 / _SCALE, so their sums are exact in any order.
_SCALE = 1 << 16
# Added to every total so that a context with no discounted counts can still back off.
_RESERVE = _SCALE // 16
_START_ID = 1
_BLOCKS_PER_TASK = 1 << 24
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


def good_turing(count_of_counts: Mapping[int, int], max_discounted: int) -> list[int]:
    """Return the scaled Good-Turing discounted values for counts 0, 1, .... Higher counts are not discounted.

    Katz's formula requires a smoothly decreasing count-of-counts distribution. Otherwise the discount cutoff is
    lowered; if no cutoff works, every count from 1 to ``max_discounted`` gets an absolute discount of 0.5.
    """
    for cutoff in range(max_discounted, 1, -1):
        n = [count_of_counts.get(count, 0) for count in range(cutoff + 2)]
        if all(n[1:]) and (correction := (cutoff + 1) * n[cutoff + 1] / n[1]) < 1:
            exact = [
                ((r + 1) * n[r + 1] / n[r] - r * correction) / (1 - correction)
                for r in range(1, cutoff + 1)
            ]
            discounted = [round(value * _SCALE) for value in exact]
            if all(
                0 < value <= count * _SCALE for count, value in enumerate(discounted, 1)
            ):
                return [0, *discounted]
    return [
        0,
        *(count * _SCALE - _SCALE // 2 for count in range(1, max_discounted + 1)),
    ]


@dataclass(frozen=True)
class ModelStats:
    """Metadata stored with the model tables. ``discounted`` holds the ``good_turing`` result for each n-gram order."""

    n_docs: int
    n_tokens: int
    n_words: int
    n_shards: int
    discounted: list[list[int]]
    unknown_mass: int

    @property
    def order(self) -> int:
        return len(self.discounted)

    def kept(self, length: int, counts: np.ndarray) -> np.ndarray:
        discounts = [
            count * _SCALE - discounted
            for count, discounted in enumerate(self.discounted[length - 1])
        ]
        counts = counts.astype(np.int64, copy=False)
        return counts * _SCALE - np.take([*discounts, 0], counts, mode="clip")


def _build_word_blocks(texts: DataFrame, path: str) -> PartTable:
    """Tokenize texts into blocks of indices into a block-local vocabulary, its word hashes, and document metadata."""

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() * _BLOCKS_PER_TASK
        for batch in batches:
            remaining_ids = batch["doc_id"]
            for chunk in chunk_by_bytes([batch["text"]], BLOCK_BYTES):
                doc_ids = remaining_ids[: len(chunk)]
                remaining_ids = remaining_ids[len(chunk) :]
                words = split_words(pc.ascii_lower(chunk))
                word_indices, distinct_words = words.numbered()
                # The empty string represents the end token.
                word_bytes = [
                    b"",
                    *distinct_words.cast(pa.large_binary()).to_numpy(
                        zero_copy_only=False
                    ),
                ]
                hashes = np.fromiter(
                    map(xxhash.xxh3_64_intdigest, word_bytes),
                    np.uint64,
                    len(word_bytes),
                )
                tokens = np.insert(word_indices + 1, words.offsets[1:], 0)
                docs = (
                    words.counts + 1,
                    doc_ids.fill_null(0).to_numpy().view(np.uint64),
                    np.uint8(doc_ids.is_null()),
                )
                row = build_packed_row(
                    [tokens, hashes, *docs],
                    n_docs=len(chunk),
                    n_tokens=len(tokens),
                    part=part,
                )
                yield pa.RecordBatch.from_pylist([row])
                part += 1

    return PartTable.write(
        texts.mapInArrow(tokenize_batches, f"n_docs long, n_tokens long, {PART}"), path
    )


def _count_words(
    spark: SparkSession, blocks: PartTable, n_shards: int, path: str
) -> PartTable:
    def count_block_words(part: int) -> Arrays:
        tokens, hashes, *_ = blocks.load(part)
        return hashes, np.bincount(tokens)

    def assign_ids(shard: int, columns: Arrays) -> Arrays:
        """Assign smaller ids to more frequent words to improve compression."""
        ranks = np.argsort(np.argsort(-columns[1], kind="stable"))
        return *columns, _START_ID + 1 + shard + n_shards * ranks

    return sum_by_key(spark, blocks, count_block_words, 1, n_shards, path, assign_ids)


def _counts_by_id(spark: SparkSession, vocabulary: PartTable, path: str) -> PartTable:
    def load_id_counts(shard: int) -> Arrays:
        _, counts, ids = vocabulary.load(shard)
        return ids, counts

    return sum_by_key(spark, vocabulary, load_id_counts, 1, vocabulary.n_parts, path)


def _encode_blocks(
    spark: SparkSession, blocks: PartTable, vocabulary: PartTable, path: str
) -> PartTable:
    """Map block-local token indices to vocabulary ids. Out-of-vocabulary words map to 0."""

    def remap_tokens(part: int, values: Arrays) -> Arrays:
        tokens, _, *docs = blocks.load(part)
        return values[0][tokens], *docs

    return look_up(
        spark,
        blocks,
        lambda part: blocks.load(part)[1:2],
        vocabulary,
        1,
        path,
        remap_tokens,
    )


def _lag_tokens(values: np.ndarray, lengths: np.ndarray, default: int) -> np.ndarray:
    """Return the previous token's value for each token, or ``default`` at the start of a document."""
    shifted = np.roll(values, 1)
    shifted[lengths_to_offsets(lengths)[:-1]] = default
    return shifted


def _extract_ngrams(block: Arrays, length: int) -> list[np.ndarray]:
    """Return the n-gram ending at each token of a block, as columns of ids."""
    columns = [block[0]]
    while len(columns) < length:
        columns.insert(0, _lag_tokens(columns[0], block[1], _START_ID))
    return columns


def _count_ngrams(
    spark: SparkSession, blocks: PartTable, length: int, n_shards: int, path: str
) -> PartTable:
    def emit_ngrams(part: int) -> Arrays:
        ngrams = _extract_ngrams(blocks.load(part), length)
        return *ngrams, np.ones(len(ngrams[0]), np.uint8)

    return sum_by_key(spark, blocks, emit_ngrams, length, n_shards, path)


def _count_of_counts(
    spark: SparkSession, counts: PartTable, max_count: int
) -> dict[int, int]:
    """Return the number of n-grams with each count, capping counts at ``max_count``."""

    def bin_counts(shard: int) -> Iterator[pa.RecordBatch]:
        histogram = np.bincount(
            np.minimum(counts.load(shard)[-1].astype(np.int64), max_count)
        )
        yield pa.record_batch({"count": np.arange(len(histogram)), "grams": histogram})

    return dict(
        counts.map_parts(spark, bin_counts, "count long, grams long")
        .groupBy("count")
        .sum("grams")
        .collect()
    )


def _sum_contexts(
    spark: SparkSession,
    stats: ModelStats,
    length: int,
    counts: PartTable,
    lower_counts: PartTable,
    path: str,
) -> None:
    """Write the summed discounted counts of each context's n-grams and of their (n - 1)-gram suffixes."""
    with scratch_path(spark) as temp_path:
        suffix_counts = look_up(
            spark,
            counts,
            lambda shard: counts.load(shard)[1:-1],
            lower_counts,
            1,
            temp_path,
        )

        def discount_counts(shard: int) -> Arrays:
            *context, _, count = counts.load(shard)
            return (
                *context,
                stats.kept(length, count),
                stats.kept(length - 1, suffix_counts.load(shard)[0]),
            )

        sum_by_key(spark, counts, discount_counts, length - 1, stats.n_shards, path)


class _OrderStats(NamedTuple):
    """Per-token n-gram count, scaled context total and probability for one n-gram order."""

    counts: np.ndarray
    totals: np.ndarray
    probabilities: np.ndarray


@dataclass(frozen=True)
class _NgramStats:
    """Counts and backoff sums looked up for the tokens in ``blocks``, keyed by n-gram order."""

    figures: ModelStats
    blocks: PartTable
    counts: dict[int, PartTable]
    backoff: dict[int, PartTable]

    def grams(self, part: int, length: int) -> Arrays:
        return _extract_ngrams(self.blocks.load(part), length)

    def backing_off(self, part: int, length: int) -> Arrays:
        """Return the observed contexts of unseen n-grams. Only these need a backoff weight other than one."""
        block = self.blocks.load(part)
        context_seen = _lag_tokens(
            self.counts[length - 1].load(part)[0] > 0, block[1], self.figures.n_docs > 0
        )
        backoff_idx = np.flatnonzero(
            context_seen & (self.counts[length].load(part)[0] == 0)
        )
        return [
            column.take(backoff_idx) for column in _extract_ngrams(block, length)[:-1]
        ]

    def _level(self, part: int, lengths: np.ndarray, length: int) -> _OrderStats:
        """Compute Katz probabilities recursively. A token's context is the (n - 1)-gram that precedes it."""
        stats = self.figures
        counts = self.counts[length].load(part)[0].astype(np.int64)
        if length == 1:
            totals = np.broadcast_to(stats.n_tokens * _SCALE + _RESERVE, len(counts))
            probabilities = stats.unknown_mass / totals
        else:
            lower = self._level(part, lengths, length - 1)
            totals = (
                _lag_tokens(lower.counts, lengths, stats.n_docs) * _SCALE + _RESERVE
            )
            backoff_idx = np.flatnonzero((counts == 0) & (totals > _RESERVE))
            seen_mass, lower_seen_mass = (
                column.astype(np.int64) for column in self.backoff[length].load(part)
            )
            total = totals[backoff_idx]
            lower_total = lower.totals[backoff_idx]
            probabilities = lower.probabilities
            probabilities[backoff_idx] *= ((total - seen_mass) / total) / (
                (lower_total - lower_seen_mass) / lower_total
            )
        return _OrderStats(
            counts,
            totals,
            np.where(counts > 0, stats.kept(length, counts) / totals, probabilities),
        )

    def scores(self, part: int) -> Iterator[pa.RecordBatch]:
        _, lengths, doc_ids, null_mask = self.blocks.load(part)
        starts = lengths_to_offsets(lengths)[:-1]
        counts = self.counts[1].load(part)[0]
        score = np.add.reduceat(
            np.log10(self._level(part, lengths, self.figures.order).probabilities),
            starts,
        )
        laplace_probs = (counts + 1.0) / (
            self.figures.n_tokens + self.figures.n_words + 1
        )
        columns = {
            "doc_id": pa.array(doc_ids.astype(np.int64), mask=null_mask > 0),
            "n_tokens": lengths.astype(np.int64),
            "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
            "base_score": np.add.reduceat(np.log10(laplace_probs), starts),
            "score": score,
        }
        yield pa.record_batch(columns)


class KatzModel:
    """A Katz backoff model stored in ``model_dir``."""

    def __init__(self, spark: SparkSession, model_dir: str):
        self.spark, self.folder = spark, model_dir
        self.figures = ModelStats(
            **json.loads(spark.read.text(f"{model_dir}/figures").first()[0])
        )

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        model_dir: str,
        order: int = 3,
        max_discounted: int = 5,
        text: str = "text",
    ) -> "KatzModel":
        """Count all n-grams in ``docs`` up to ``order``, without pruning, and write the model to a new ``model_dir``.

        Null text is treated as empty (a single end token), and duplicate rows are each counted. If ``docs`` is empty,
        every token is out of vocabulary and has probability one.
        """
        spark = docs.sparkSession
        texts = docs.select(
            F.lit(None).cast("long").alias("doc_id"), or_empty(text).alias("text")
        )
        with scratch_path(spark) as id_path:
            with scratch_path(spark) as word_path:
                word_blocks = _build_word_blocks(texts, word_path)
                block_sizes = spark.read.schema("n_docs long, n_tokens long").parquet(
                    word_path
                )
                n_docs, n_tokens = (
                    block_sizes.agg(F.sum("n_docs"), F.sum("n_tokens"))
                    .fillna(0)
                    .first()
                )
                n_shards = (
                    1
                    << max(
                        n_tokens // SHARD_TOKENS,
                        spark.sparkContext.defaultParallelism - 1,
                    ).bit_length()
                )
                vocabulary = _count_words(
                    spark, word_blocks, n_shards, f"{model_dir}/vocabulary"
                )
                blocks = _encode_blocks(spark, word_blocks, vocabulary, id_path)
            counts = [
                _counts_by_id(spark, vocabulary, f"{model_dir}/counts_1"),
                *(
                    _count_ngrams(spark, blocks, n, n_shards, f"{model_dir}/counts_{n}")
                    for n in range(2, order + 1)
                ),
            ]

        histograms = [
            _count_of_counts(spark, table, max_discounted + 2) for table in counts
        ]
        discounted = [
            good_turing(histogram, max_discounted) for histogram in histograms
        ]
        oov_mass = sum(
            histograms[0].get(r, 0) * (r * _SCALE - adjusted)
            for r, adjusted in enumerate(discounted[0])
        )
        stats = ModelStats(
            n_docs,
            n_tokens,
            sum(histograms[0].values()),
            n_shards,
            discounted,
            oov_mass + _RESERVE,
        )
        for n in range(2, order + 1):
            _sum_contexts(
                spark,
                stats,
                n,
                counts[n - 1],
                counts[n - 2],
                f"{model_dir}/backoff_{n}",
            )
        files.write_text(spark, f"{model_dir}/figures", json.dumps(asdict(stats)))
        return cls(spark, model_dir)

    def _table(self, name: str) -> PartTable:
        return PartTable.open(
            self.spark, f"{self.folder}/{name}", self.figures.n_shards
        )

    def score(
        self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` and ``score`` (the full text's log10 probability) for each row.

        ``base_score`` is a baseline score from a Laplace-smoothed unigram model. Null text is treated as empty and
        scored on its end token alone. Null ids and duplicate rows are preserved. Other columns are not read.
        """
        spark = self.spark
        texts = docs.select(
            named(doc_id).cast("long").alias("doc_id"), or_empty(text).alias("text")
        )
        with ExitStack() as stack:

            def make_temp_path() -> str:
                return stack.enter_context(scratch_path(spark))

            with scratch_path(spark) as word_path:
                blocks = _encode_blocks(
                    spark,
                    _build_word_blocks(texts, word_path),
                    self._table("vocabulary"),
                    make_temp_path(),
                )
            ngram_stats = _NgramStats(self.figures, blocks, {}, {})
            for n in range(self.figures.order, 0, -1):
                get_ngrams, table = partial(ngram_stats.grams, length=n), self._table(
                    f"counts_{n}"
                )
                ngram_stats.counts[n] = look_up(
                    spark, blocks, get_ngrams, table, 1, make_temp_path()
                )
            for n in range(2, self.figures.order + 1):
                get_contexts, table = partial(
                    ngram_stats.backing_off, length=n
                ), self._table(f"backoff_{n}")
                ngram_stats.backoff[n] = look_up(
                    spark, blocks, get_contexts, table, 2, make_temp_path()
                )
            return stored(blocks.map_parts(spark, ngram_stats.scores, _SCORES_SCHEMA))
