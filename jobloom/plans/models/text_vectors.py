"""Text embeddings trained on the catalog alone, for use when no pretrained sentence model is available.

Each text is a TF-IDF weighted bag of terms projected onto the catalog's top singular vectors: latent semantic
analysis, computed by subspace iteration (Halko, Martinsson and Tropp, "Finding Structure with Randomness", 2011). Terms
are hashed into a fixed number of buckets, which map to a fixed number of slots, so the model size is independent of
the vocabulary size. Out-of-vocabulary terms use a separate set of reserved dimensions.
"""

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.functions.text import concat_non_empty, terms, trim_whitespace
from jobloom.session import materialize, resolve_output_dir
from jobloom.sources.inputs import read_input
from jobloom.sources.stored import StoredTable

DIMENSIONS = 384
LEARNED_DIMENSIONS = 320
TERM_BUCKETS = 1 << 20
# The most frequent buckets each get a dedicated slot; all others share the remaining slots.
SLOTS, OWN_SLOTS = 16_384, 12_288

# Embedding input for a posting: these columns in full, followed by the two truncated columns.
_WHOLE_COLUMNS = (
    "title",
    "job_type",
    "occupation",
    "career_type",
    "education",
    "location",
)
_SHORTENED_COLUMNS = {"description": 300, "requirements": 200}

TERM_TABLE = "posting_vector_terms"

_PASSES = 2
_TEXTS_PER_STEP = 256
_TERMS_PER_STEP = 16_384
# Small weight for known terms in the out-of-vocabulary dimensions, so any text with a term has a nonzero vector.
_TRACE = 1e-3


def embed_text() -> Column:
    """Build the embedding input text for a catalog row."""
    truncated_cols = [
        F.substring(name, 1, length) for name, length in _SHORTENED_COLUMNS.items()
    ]
    return trim_whitespace(concat_non_empty(" ", *_WHOLE_COLUMNS, *truncated_cols))


def _term_buckets(text: Column | str) -> Column:
    # Uppercasing first also normalizes equivalent spellings such as "ß" and "SS".
    return F.transform(
        terms(F.upper(text)), lambda term: F.pmod(F.hash(term), F.lit(TERM_BUCKETS))
    )


class _Model(NamedTuple):
    """The IDF weight (``rarity``) and slot (-1 if unseen) of each bucket, and the learned projection of each slot.

    Broadcast as a plain tuple because executors may not be able to import this class.
    """

    rarity: np.ndarray
    slots: np.ndarray
    basis: np.ndarray

    @classmethod
    def of(
        cls,
        n_texts: int,
        buckets: np.ndarray,
        texts_with: np.ndarray,
        basis: np.ndarray,
    ) -> "_Model":
        """Build a model from ``buckets`` sorted by descending document frequency (``texts_with``)."""
        doc_freq = np.zeros(TERM_BUCKETS)
        slots = np.full(TERM_BUCKETS, -1, np.int16)
        rank = np.arange(len(buckets))
        doc_freq[buckets] = texts_with
        slots[buckets] = np.where(
            rank < SLOTS, rank, OWN_SLOTS + rank % (SLOTS - OWN_SLOTS)
        )
        return cls(np.float32(1 + np.log((1 + n_texts) / (1 + doc_freq))), slots, basis)

    def weigh(self, texts: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, bucket and TF-IDF weight of each distinct term in each text."""
        rows = np.repeat(np.arange(len(texts)), texts.value_lengths())
        flat_indices, counts = np.unique(
            rows * TERM_BUCKETS + texts.flatten().to_numpy(), return_counts=True
        )
        rows, buckets = np.divmod(flat_indices, TERM_BUCKETS)
        return rows, buckets, np.float32(1 + np.log(counts)) * self.rarity[buckets]

    def vectors(self, texts: pa.ListArray) -> pa.Array:
        rows, buckets, weights = self.weigh(texts)
        slots = self.slots[buckets]
        vectors = np.zeros((len(texts), DIMENSIONS), np.float32)
        in_vocab = slots >= 0
        in_vocab_rows, starts = np.unique(rows[in_vocab], return_index=True)
        # Sum per text instead of using a matrix product, so identical texts get bit-identical vectors in any batch.
        vectors[in_vocab_rows, :LEARNED_DIMENSIONS] = np.add.reduceat(
            weights[in_vocab, None] * self.basis[slots[in_vocab]], starts
        )
        oov_dimension = LEARNED_DIMENSIONS + buckets % (DIMENSIONS - LEARNED_DIMENSIONS)
        np.add.at(
            vectors,
            (rows, oov_dimension),
            np.where(in_vocab, _TRACE * weights, weights),
        )
        is_empty = texts.value_lengths().to_numpy() == 0
        normalized = vectors[~is_empty] / np.linalg.norm(
            vectors[~is_empty], axis=1, keepdims=True
        )
        offsets = np.r_[0, np.cumsum(~is_empty) * DIMENSIONS].astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, normalized.ravel(), mask=pa.array(is_empty)
        )


def _iter_text_batches(texts: pa.Array) -> Iterator[pa.Array]:
    return (
        texts.slice(start, _TEXTS_PER_STEP)
        for start in range(0, len(texts), _TEXTS_PER_STEP)
    )


def _batch_by_term_count(texts: pa.ListArray) -> list[pa.ListArray]:
    """Split ``texts`` into batches with a bounded term count or a single text, since each term copies a basis row."""
    if len(texts) == 1 or len(texts.flatten()) <= _TERMS_PER_STEP:
        return [texts]
    return _batch_by_term_count(texts[: len(texts) // 2]) + _batch_by_term_count(
        texts[len(texts) // 2 :]
    )


def _refine_basis(texts: DataFrame, model: _Model) -> np.ndarray:
    """Run one subspace iteration over all texts, computing partial sums per partition and merging them by block."""
    broadcast_model = texts.sparkSession.sparkContext.broadcast(tuple(model))

    def compute_partial_product(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_model = _Model(*broadcast_model.value)
        product = np.zeros_like(local_model.basis)
        for chunk in (
            chunk for batch in batches for chunk in _iter_text_batches(batch["buckets"])
        ):
            rows, buckets, weights = local_model.weigh(chunk)
            tfidf = np.zeros((len(chunk), len(product)), np.float32)
            np.add.at(
                tfidf,
                (rows, local_model.slots[buckets]),
                weights / np.sqrt(np.bincount(rows, weights**2))[rows],
            )
            product += tfidf.T @ (tfidf @ local_model.basis)
        for block_id, block in enumerate(
            np.array_split(product, -(-len(product) // _TEXTS_PER_STEP))
        ):
            yield pa.record_batch({"block": [block_id], "sums": [block.ravel()]})

    def sum_partial_products(partials: pa.Table) -> pa.Table:
        sums = (
            pc.list_flatten(partials["sums"])
            .to_numpy()
            .reshape(len(partials), -1)
            .sum(axis=0, dtype=np.float64)
        )
        return pa.table({"block": partials["block"][:1], "sums": [sums]})

    blocks = texts.mapInArrow(
        compute_partial_product, "block long, sums array<float>"
    ).groupBy("block")
    block_sums = (
        blocks.applyInArrow(sum_partial_products, "block long, sums array<double>")
        .toArrow()
        .sort_by("block")
    )
    # Regularize with the previous basis so the new one is well defined when there are fewer texts than dimensions.
    product = (
        pc.list_flatten(block_sums["sums"]).to_numpy().reshape(model.basis.shape)
        + 1e-4 * model.basis
    )
    orthonormal_basis = np.linalg.qr(np.float32(product)).Q
    return np.pad(
        orthonormal_basis,
        ((0, 0), (0, LEARNED_DIMENSIONS - orthonormal_basis.shape[1])),
    )


class TermEncoder:
    """Encodes text using the model saved by ``learn``. ``digest`` identifies the embedding space."""

    name = "catalog_terms"

    def __init__(self, model_df: DataFrame):
        row = model_df.toArrow()
        buckets, texts_with, basis = (
            row[name][0].values.to_numpy()
            for name in ("buckets", "texts_with", "basis")
        )
        model = _Model.of(
            row["n_texts"][0].as_py(),
            buckets,
            texts_with,
            basis.reshape(-1, LEARNED_DIMENSIONS),
        )
        self.digest = hashlib.sha256(
            b"".join(array.tobytes() for array in model)
        ).hexdigest()
        self._model = model_df.sparkSession.sparkContext.broadcast(tuple(model))

    @classmethod
    def learn(
        cls, corpus: DataFrame, text: Column | str, table: StoredTable
    ) -> "TermEncoder":
        """Fit an encoder on ``corpus`` and save it to ``table``. Reload it with ``TermEncoder(table.read())``."""
        texts = materialize(corpus.select(_term_buckets(text).alias("buckets")))
        bucket_counts = (
            texts.select(F.explode(F.array_distinct("buckets")).alias("bucket"))
            .groupBy("bucket")
            .count()
        )
        sorted_counts = bucket_counts.toArrow().sort_by(
            [("count", "descending"), ("bucket", "ascending")]
        )
        n_texts, (buckets, texts_with) = texts.count(), (
            column.to_numpy() for column in sorted_counts.columns
        )
        basis = np.random.default_rng(0).standard_normal(
            (min(len(buckets), SLOTS), LEARNED_DIMENSIONS), np.float32
        )
        for _ in range(_PASSES if len(buckets) else 0):
            basis = _refine_basis(texts, _Model.of(n_texts, buckets, texts_with, basis))
        row = {
            "n_texts": [n_texts],
            "buckets": [buckets],
            "texts_with": [texts_with],
            "basis": [basis.ravel()],
        }
        return cls(table.replace(corpus.sparkSession.createDataFrame(pa.table(row))))

    def encode(self, text: Column | str) -> Column:
        """Return the L2-normalized embedding of ``text``, or null if it contains no letters or digits."""
        broadcast_model = self._model

        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            chunks = (
                chunk
                for batch in batches
                for texts in _iter_text_batches(batch)
                for chunk in _batch_by_term_count(texts)
            )
            return map(_Model(*broadcast_model.value).vectors, chunks)

        return F.arrow_udf(encode_batches, "array<float>")(_term_buckets(text))


def posting_text_vectors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a text encoder on the catalog, then save the model and a normalized embedding for each posting."""
    out_dir = resolve_output_dir(spark, out_dir)
    texts = read_input(spark, data_dir, "job_catalog").select(
        "id", embed_text().alias("embed_text")
    )
    encoder = TermEncoder.learn(
        texts, "embed_text", StoredTable(spark, out_dir, TERM_TABLE)
    )
    vectors = texts.withColumn("vector", encoder.encode("embed_text"))
    return StoredTable(spark, out_dir, "posting_vectors").replace(vectors)
