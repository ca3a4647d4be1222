"""Near-duplicate document detection using SimHash with pigeonring filtering.

For a Hamming distance threshold t, the 64 bits form a ring of t + 1 segments. If two fingerprints differ in at most
t bits, there is a start segment from which every chain of n consecutive segments has at most n * t / (t + 1)
differing bits, which rounds down to n - 1. The first segments of a chain provide the join keys, and the remaining
segments prune candidate pairs that share a key before their full distance is computed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.llm.batches import chunk_by_bytes, run_bounds, rebatch_by_key
from jobloom.llm.columns import named, or_empty
from jobloom.llm.components import connected_components, relabel, spanning_edges
from jobloom.llm.storage import stored
from jobloom.operators.joins import lookup_join, adaptive_lookup_join
from jobloom.operators.ranking import first_per_group
from jobloom.session import materialize

MAX_BUCKET_ROWS = 256
CROWDED_ROWS = 1_024
BLOCK_ROWS = 32_768

_SAMPLE_ONE_IN = 16
_MAX_BUFFERED_EDGES = 1 << 20
_PAIR_BATCH_SIZE = 1 << 16
_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class SimHash:
    """SimHash over shingles of ``shingle_words`` words. Fingerprints match within Hamming distance ``max_distance``."""

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42

    def of_text(self, text: bytes) -> int:
        """Return the fingerprint as a signed integer: the bits set in more than half of the shingles' XXH64 hashes."""
        normalised = b" ".join(text.lower().split())
        if not normalised:
            return 0
        bounds = [
            -1,
            *np.flatnonzero(np.frombuffer(normalised, np.uint8) == 0x20).tolist(),
            len(normalised),
        ]
        digest, seed = xxhash.xxh64_digest, self.seed
        spans = zip(bounds, bounds[self.shingle_words :] or bounds[-1:])
        hashes = np.frombuffer(
            b"".join(
                [digest(normalised[bound + 1 : end], seed) for bound, end in spans]
            ),
            np.uint8,
        )
        bits = np.unpackbits(hashes).reshape(-1, 64)
        return int.from_bytes(
            np.packbits(bits.sum(axis=0, dtype=np.int32) > len(bits) // 2),
            "big",
            signed=True,
        )

    def fingerprint(self, text: Column) -> Column:
        """Apply ``of_text`` to a text column, which must not contain nulls."""

        def compute_fingerprints(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for chunk in chunk_by_bytes(texts, _CHUNK_BYTES):
                yield pa.array(map(self.of_text, chunk.to_pylist()), pa.int64())

        return F.arrow_udf(compute_fingerprints, "long")(text.cast("binary"))


def _bit_mask(bits: np.ndarray) -> int:
    return int(np.bitwise_or.reduce(np.int64(1) << bits))


class SegmentRing:
    """Pigeonring segment chains for a given Hamming distance threshold."""

    def __init__(self, max_distance: int):
        self.size = max_distance + 1
        segments = np.array_split(np.arange(64), self.size)
        self._chains = [
            segments[start:] + segments[:start] for start in range(self.size)
        ]
        self._prefixes = np.bitwise_or.accumulate(
            [list(map(_bit_mask, chain)) for chain in self._chains], axis=1
        )

    def keys(self, length: int) -> list[tuple[int, int]]:
        """Return (start, mask) pairs. Fingerprints with a viable chain of ``length`` match on a mask for its start.

        The first n segments have at most n - 1 differing bits, so one of n parts of their unmasked bits has none.
        """
        keys = [(start, 0, np.arange(0)) for start in range(self.size)]
        for segment_index in range(length):
            pools = [
                (start, mask, np.append(unmasked, self._chains[start][segment_index]))
                for start, mask, unmasked in keys
            ]
            keys = [
                (start, mask | _bit_mask(part), np.setdiff1d(pool, part))
                for start, mask, pool in pools
                for part in np.array_split(pool, segment_index + 1)
            ]
        return [(start, mask) for start, mask, _ in keys]

    def key_length(self, n_fingerprints: int) -> int:
        """Return the shortest chain length, starting at two, that keeps buckets of unrelated fingerprints small."""
        length = min(2, self.size)
        while (
            length < self.size
            and n_fingerprints / 2 ** (32 * (length + 1) / self.size) > MAX_BUCKET_ROWS
        ):
            length += 1
        return length

    def within_budget(
        self, differences: np.ndarray, starts: np.ndarray | int
    ) -> np.ndarray:
        """Return the indices of the XOR differences within every chain's bit budget. The last chain is the full ring."""
        indices = None
        for budget in range(min(1, self.size - 1), self.size):
            chain_bits = differences & self._prefixes[starts, budget]
            passing = np.flatnonzero(
                np.bitwise_count(chain_bits.view(np.uint64)) <= budget
            )
            differences = differences[passing]
            starts = starts[passing] if np.ndim(starts) else starts
            indices = passing if indices is None else indices[passing]
        return indices


def _find_edges_in_large_tile(
    fingerprints: np.ndarray, start: int, ring: SegmentRing
) -> Iterator[np.ndarray]:
    """Yield each component's edges by breadth-first search, comparing its members only with unvisited fingerprints.

    Fingerprints closest to the bitwise majority are visited first. They match most of a dense near-duplicate cluster
    in one step, which avoids pairwise comparisons within the cluster.
    """
    bits = np.unpackbits(fingerprints.view(np.uint8)).reshape(-1, 64)
    unvisited = fingerprints[
        np.argsort((bits != (bits.mean(axis=0) > 0.5)).sum(axis=1), kind="stable")
    ]
    frontier = fingerprints[:0]
    while len(unvisited):
        if not len(frontier):
            frontier, unvisited = unvisited[:1], unvisited[1:]
            continue
        batch = frontier[: max(1, _PAIR_BATCH_SIZE // len(unvisited))]
        matches = ring.within_budget((batch[:, None] ^ unvisited).ravel(), start)
        frontier = frontier[len(batch) :]
        if len(matches):
            neighbours, first_match = np.unique(
                matches % len(unvisited), return_index=True
            )
            yield np.stack(
                [batch[matches[first_match] // len(unvisited)], unvisited[neighbours]]
            )
            frontier = np.append(frontier, unvisited[neighbours])
            unvisited = np.delete(unvisited, neighbours)


def _find_edges_in_tiles(table: pa.Table, ring: SegmentRing) -> np.ndarray:
    """Return spanning edges for each tile's near duplicates. All small tiles share one vectorised pairwise scan."""
    fingerprints = table["fingerprint"].to_numpy()
    starts = table["start"].to_numpy()
    bounds = run_bounds(table["tile"].to_numpy())
    rows = np.arange(len(fingerprints))
    remaining_in_tile = np.repeat(bounds[1:], np.diff(bounds)) - rows - 1
    edges = [np.empty((2, 0), np.int64)]
    n_buffered = 0
    for tile in np.flatnonzero(np.diff(bounds) > CROWDED_ROWS):
        tile_slice = slice(bounds[tile], bounds[tile + 1])
        edges.extend(
            _find_edges_in_large_tile(
                fingerprints[tile_slice], starts[tile_slice.start], ring
            )
        )
        remaining_in_tile[tile_slice] = 0
    for step in range(1, remaining_in_tile.max() + 1):
        rows = rows[remaining_in_tile[rows] >= step]
        matches = rows[
            ring.within_budget(
                fingerprints[rows] ^ fingerprints[rows + step], starts[rows]
            )
        ]
        edges.append(np.stack([fingerprints[matches], fingerprints[matches + step]]))
        if (n_buffered := n_buffered + len(matches)) > _MAX_BUFFERED_EDGES:
            edges = [spanning_edges(np.hstack(edges))]
            n_buffered = 0
    return spanning_edges(np.hstack(edges))


def find_fingerprint_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must be distinct and already stored. Buckets too large for one task are split into blocks, and
    each pair of blocks is compared in its own tile. Sampling only determines the number of blocks. Candidate pairs
    are never materialized as rows: a task emits at most one edge per fingerprint.
    """
    ring = SegmentRing(max_distance)
    fingerprint = F.col("fingerprint")
    keys = [
        F.struct(
            F.lit(start).alias("start"),
            F.xxhash64(F.lit(key_index), fingerprint.bitwiseAND(mask)).alias("bucket"),
        )
        for key_index, (start, mask) in enumerate(
            ring.keys(ring.key_length(fingerprints.count()))
        )
    ]
    keyed = fingerprints.select(fingerprint, F.inline(F.array(*keys)))
    sampled = keyed.filter(
        F.pmod(F.hash(fingerprint), F.lit(_SAMPLE_ONE_IN)) == 0
    ).groupBy("bucket")
    skewed_buckets = sampled.agg(
        F.ceil(F.count("*") * _SAMPLE_ONE_IN / BLOCK_ROWS).alias("blocks")
    ).filter("blocks > 2")
    with_blocks = adaptive_lookup_join(
        keyed, materialize(skewed_buckets), ["bucket"], "left"
    ).fillna(2, "blocks")

    block = F.pmod(F.xxhash64(fingerprint), "blocks")
    other_block = F.col("other")
    paired = with_blocks.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    ).filter(block != other_block)
    tile = F.xxhash64(
        "bucket", F.least(block, other_block), F.greatest(block, other_block)
    )
    tiled = paired.select(tile.alias("tile"), fingerprint, "start")

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "tile"):
            yield pa.record_batch(list(_find_edges_in_tiles(table, ring)), ["a", "b"])

    return (
        tiled.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(find_edges, "a long, b long")
    )


def _row_key(doc_id: str, text: str) -> Column:
    """Build a key that sorts by id, nulls last. The text hash is only a tiebreaker, as hashes collide in large corpora."""
    sort_fields = named(doc_id).isNull().alias("last"), named(doc_id).alias("doc_id")
    return F.struct(*sort_fields, F.xxhash64(or_empty(text)).alias("text"))


def _cluster_fingerprints(
    docs: DataFrame, simhash: SimHash, doc_id: str, text: str
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint, and the ``component`` and ``first`` row key of each distinct fingerprint."""
    fingerprint = simhash.fingerprint(or_empty(text)).alias("fingerprint")
    fingerprints = stored(docs.select(_row_key(doc_id, text).alias("row"), fingerprint))
    distinct = stored(
        fingerprints.groupBy("fingerprint").agg(F.min("row").alias("first"))
    )
    components = connected_components(
        find_fingerprint_edges(distinct, simhash.max_distance)
    )
    members = relabel(
        distinct.withColumn("component", F.col("fingerprint")), "component", components
    )
    return fingerprints.select("row.doc_id", "fingerprint"), members


def find_near_duplicate_groups(
    docs: DataFrame,
    simhash: SimHash = SimHash(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Text is ASCII-lowercased before comparison, and a text shorter than one shingle is treated as a single shingle.
    Null and blank texts get fingerprint 0, which is matched like any other. Duplicate rows and ids are preserved, each
    grouped by its own text. ``component_id`` is null if all ids in the group are null. Other columns are ignored.
    """
    fingerprints, members = _cluster_fingerprints(docs, simhash, doc_id, text)
    members = stored(members)
    component_ids = members.groupBy("component").agg(
        F.min("first.doc_id").alias("component_id")
    )
    labels = lookup_join(members, component_ids, ["component"]).select(
        "fingerprint", "component_id"
    )
    return lookup_join(fingerprints, labels, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    simhash: SimHash = SimHash(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one full row per group from ``find_near_duplicate_groups``: the one with the smallest id."""
    members = _cluster_fingerprints(docs, simhash, doc_id, text)[1]
    canonical_keys = (
        members.groupBy("component").agg(F.min("first").alias("row")).select("row")
    )
    tiebreaker = (
        F.struct(*(named(name) for name in docs.columns if name != text))
        .cast("string")
        .alias("rest")
    )
    # Stored keys have nullable fields. Cast up front, since a cast in the join would shuffle the documents again.
    row_key = (
        _row_key(doc_id, text).cast(canonical_keys.schema["row"].dataType).alias("row")
    )
    keyed = docs.select(
        F.struct(*map(named, docs.columns)).alias("doc"), row_key, tiebreaker
    )
    return (
        first_per_group(keyed, ["row"], ["rest"])
        .join(canonical_keys, "row", "left_semi")
        .select("doc.*")
    )
