"""Sharded aggregation and lookup by key for tables with one entry per token.

Stored as Spark rows, a corpus's n-grams take many times the space of its text. Instead, each task holds them in
integer arrays, deduplicates the keys and sends one compressed row to each shard. Shards are hash ranges of the
full key and a task sends each key only once, so even very frequent words or phrases cannot cause skew.
Keys with equal 64-bit hashes are treated as equal.

With very many shards, each row would hold only a key or two. Keys are then shuffled in multiple hops: a task sends
them to a few wide shard ranges, where relays merge the keys from many tasks and forward them to narrower ranges.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from itertools import chain, groupby, islice, starmap
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.llm.batches import lengths_to_offsets, run_bounds
from jobloom.llm.hashing import hash_rows, sort_hashes
from jobloom.llm.storage import scratch_path
from jobloom.sources.files import qualify_path

Arrays = Sequence[np.ndarray]
Loader = Callable[[int], Arrays]
Finisher = Callable[[int, Arrays], Arrays]

PART = "part long, arrays array<binary>"
# Maximum number of shard id bits resolved per hop.
HOP_BITS = 12

_PACKET = f"sender long, {PART}"
_PARTS_PER_TASK = 6
_REPLIES_PER_BATCH = 64
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers one byte plane at a time, so the compressed size is close to their entropy."""
    downcast = np.ascontiguousarray(
        values, np.min_scalar_type(values.max(initial=0)).newbyteorder("<")
    )
    planes = downcast.view(np.uint8).reshape(-1, downcast.itemsize).T.copy()
    settings = zstandard.ZstdCompressionParameters.from_level(
        1, min_match=7, hash_log=8
    )
    stream = zstandard.ZstdCompressor(compression_params=settings).compressobj(
        planes.size
    )
    blocks = [
        stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([bytes([downcast.itemsize]), *blocks, stream.flush()])


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    return np.stack(planes, axis=1).view(f"<u{packed[0]}").ravel()


def build_packed_row(arrays: Iterable[np.ndarray], **fields: int) -> dict:
    """Build a row from the integer ``fields`` followed by the compressed ``arrays``."""
    return fields | {"arrays": list(map(_pack, arrays))}


def _iter_packets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, int, Arrays]]:
    for batch in batches:
        for part, sender, arrays in zip(
            batch["part"].to_pylist(), batch["sender"].to_pylist(), batch["arrays"]
        ):
            yield part, sender, list(map(_unpack, arrays.as_py()))


def _concat_packets(packets: Iterable[tuple[int, int, Arrays]]) -> Arrays:
    return [
        np.concatenate(chunks) for chunks in zip(*(arrays for *_, arrays in packets))
    ]


def _num_tasks(spark: SparkSession, n_parts: int) -> int:
    """Return the task count. Partitions are sized for memory and take under a second, so a task processes several."""
    return max(
        min(n_parts, 2 * spark.sparkContext.defaultParallelism),
        n_parts // _PARTS_PER_TASK,
    )


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a query's shuffle files when it finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_FREE_SHUFFLES, previous_value)


@dataclass(frozen=True)
class PartTable:
    """A Parquet table partitioned by ``part``, with one row of arrays per partition. Tasks load partitions directly."""

    path: str
    uri: str
    n_parts: int

    @classmethod
    def write(
        cls, rows: DataFrame, path: str, n_parts: int | None = None
    ) -> "PartTable":
        spark = rows.sparkSession
        with _shuffle_cleanup(spark):
            rows.write.option("parquet.enable.dictionary", False).parquet(
                path, partitionBy="part", compression="none"
            )
        return cls.open(spark, path, n_parts)

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, n_parts: int | None = None
    ) -> "PartTable":
        return cls(
            path,
            qualify_path(spark, path),
            n_parts or max(1, spark.read.schema(PART).parquet(path).count()),
        )

    def load(self, part: int) -> Arrays:
        """Load a partition's arrays, or return an empty list if it was never written."""
        file_system, root = pyarrow.fs.FileSystem.from_uri(self.uri)
        file_infos = file_system.get_file_info(
            pyarrow.fs.FileSelector(f"{root}/part={part}", allow_not_found=True)
        )
        for path in (
            entry.path for entry in file_infos if entry.extension == "parquet"
        ):
            with pq.ParquetFile(path, filesystem=file_system) as file:
                return list(
                    map(
                        _unpack,
                        file.read(["arrays"], use_threads=False)["arrays"][0].as_py(),
                    )
                )
        return []

    def map_parts(
        self,
        spark: SparkSession,
        work: Callable[[int], Iterable[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Call ``work`` with each partition id and return the resulting rows."""

        def process_parts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in batch["part"].to_pylist():
                    yield from work(part)

        parts = spark.read.schema(PART).parquet(self.path).select("part")
        return parts.coalesce(_num_tasks(spark, self.n_parts)).mapInArrow(
            process_parts, schema
        )


def _shard_bits(n_shards: int) -> int:
    return (n_shards - 1).bit_length()


class _Hop(NamedTuple):
    """A shuffle that routes keys by the top ``bits`` of their hash. Each range is salted by sender into ``lanes`` partitions."""

    bits: int
    lanes: int = 1

    @property
    def n_parts(self) -> int:
        return self.lanes << self.bits


def _plan_hops(n_senders: int, n_shards: int) -> list[_Hop]:
    """Plan the hops to the shards. Each uses as many relays as senders, so a relay holds no more data than a sender."""
    bits = _shard_bits(n_shards)
    n_hops = math.ceil(bits / HOP_BITS)
    prefix_lengths = (bits * hop // n_hops for hop in range(1, n_hops))
    return [
        *(
            _Hop(prefix_bits, math.ceil(n_senders / 2**prefix_bits))
            for prefix_bits in prefix_lengths
        ),
        _Hop(bits),
    ]


def _key_hashes(keys: Arrays, n_shards: int) -> np.ndarray:
    """Hash keys. The top bits select the shard; the next eight hold the first id's low byte so it compresses when sorted."""
    hashes = hash_rows(keys)
    shift = 56 - _shard_bits(n_shards)
    hashes &= ~np.uint64(0xFF << shift)
    hashes |= np.left_shift(keys[0].astype(np.uint8), shift, dtype=np.uint64)
    return hashes


class _DistinctKeys:
    """The distinct rows of the given key columns, sorted by hash."""

    def __init__(self, keys: Arrays, n_shards: int):
        self._all_keys, self._n_shards = keys, n_shards
        self._hashes, self._order = sort_hashes(_key_hashes(keys, n_shards))
        self._bounds = run_bounds(self._hashes)

    def keys(self) -> Arrays:
        first_indices = self._order.take(self._bounds[:-1])
        return [column.take(first_indices) for column in self._all_keys]

    def sum(self, values: np.ndarray) -> np.ndarray:
        """Sum the values of the original rows by distinct key."""
        return np.diff(
            np.cumsum(values.take(self._order), dtype=np.int64).take(
                self._bounds[1:] - 1
            ),
            prepend=0,
        )

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Scatter the value of each distinct key back to its original rows."""
        row_values = np.empty(len(self._order), values.dtype)
        row_values[self._order] = np.repeat(values, np.diff(self._bounds))
        return row_values

    def packets(
        self, sender: int, hop: _Hop, values: Arrays = (), signed: bool = False
    ) -> Iterator[pa.RecordBatch]:
        """Split keys and values into packets by hash range. Always emit at least one, so every sender gets a response.

        If ``signed`` is set, append the sender id and key count to each packet so they survive concatenation.
        """
        ranges = self._hashes.take(self._bounds[:-1]) >> (64 - hop.bits)
        lane = int(hash_rows([np.array([sender])])[0]) % hop.lanes
        bounds = run_bounds(ranges).tolist()
        columns = [*self.keys(), *values]
        rows = []
        for start, stop in zip(bounds, bounds[1:] or bounds):
            part = (int(ranges[start]) if stop else 0) * hop.lanes + lane
            trailer = np.array([[sender], [stop - start]]) if signed else ()
            arrays = chain((column[start:stop] for column in columns), trailer)
            rows.append(build_packed_row(arrays, sender=sender, part=part))
        yield pa.RecordBatch.from_pylist(rows)


def _identity(part: int, arrays: Arrays) -> Arrays:
    return arrays


def _gather(packets: DataFrame, n_parts: int, finish: Finisher, path: str) -> PartTable:
    """Concatenate each partition's packets in sender order, apply ``finish`` and write the result."""

    def merge_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, received in groupby(_iter_packets(batches), itemgetter(0)):
            yield pa.RecordBatch.from_pylist(
                [build_packed_row(finish(part, _concat_packets(received)), part=part)]
            )

    repartitioned = packets.repartition(
        _num_tasks(packets.sparkSession, n_parts), "part"
    )
    ordered = repartitioned.sortWithinPartitions("part", "sender")
    return PartTable.write(ordered.mapInArrow(merge_packets, PART), path, n_parts)


def sum_by_key(
    spark: SparkSession,
    source: PartTable,
    entries: Loader,
    width: int,
    n_shards: int,
    path: str,
    finish: Finisher = _identity,
) -> PartTable:
    """Sum the values of all ``entries`` by key and write the result as a sharded table.

    For each partition of ``source``, ``entries`` returns ``width`` key columns followed by the value columns.
    ``n_shards`` must be a power of two.
    """

    def aggregate_hop(
        senders: PartTable,
        load: Loader,
        hop: _Hop,
        output_path: str,
        finisher: Finisher,
    ) -> PartTable:
        def pre_aggregate(part: int) -> Iterator[pa.RecordBatch]:
            columns = load(part)
            distinct = _DistinctKeys(columns[:width], n_shards)
            return distinct.packets(part, hop, list(map(distinct.sum, columns[width:])))

        def merge_sums(part: int, columns: Arrays) -> Arrays:
            distinct = _DistinctKeys(columns[:width], n_shards)
            return finisher(
                part, [*distinct.keys(), *map(distinct.sum, columns[width:])]
            )

        return _gather(
            senders.map_parts(spark, pre_aggregate, _PACKET),
            hop.n_parts,
            merge_sums,
            output_path,
        )

    *relay_hops, final_hop = _plan_hops(source.n_parts, n_shards)
    with ExitStack() as stack:
        for relay_hop in relay_hops:
            source = aggregate_hop(
                source,
                entries,
                relay_hop,
                stack.enter_context(scratch_path(spark)),
                _identity,
            )
            entries = source.load
        return aggregate_hop(source, entries, final_hop, path, finish)


def _lookup_in_shards(
    requests: DataFrame, n_requesters: int, shards: PartTable, n_values: int
) -> DataFrame:
    def query_shard(
        shard: int, packets: Iterable[tuple[int, int, Arrays]]
    ) -> Iterator[dict]:
        columns, shard_hashes = shards.load(shard), None
        for _, requester, keys in packets:
            values = np.zeros((n_values, len(keys[0])), np.uint8)
            if columns and len(columns[0]):
                shard_hashes = (
                    _key_hashes(columns[: len(keys)], shards.n_parts)
                    if shard_hashes is None
                    else shard_hashes
                )
                request_hashes = _key_hashes(keys, shards.n_parts)
                indices = shard_hashes.searchsorted(request_hashes)
                found = shard_hashes.take(indices, mode="clip") == request_hashes
                values = [
                    column.take(indices, mode="clip") * found
                    for column in columns[-n_values:]
                ]
            yield build_packed_row(values, sender=shard, part=requester)

    def handle_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            starmap(query_shard, groupby(_iter_packets(batches), itemgetter(0)))
        )
        while batch_rows := list(islice(rows, _REPLIES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows)

    # When requesters far outnumber shards, salt by sender so that several tasks serve each shard.
    n_salts = max(1, n_requesters // shards.n_parts)
    salt = F.pmod(F.xxhash64("sender"), F.lit(n_salts))
    repartitioned = requests.repartition(
        _num_tasks(requests.sparkSession, n_salts * shards.n_parts), "part", salt
    )
    return repartitioned.sortWithinPartitions("part").mapInArrow(
        handle_requests, _PACKET
    )


def _split_relay_responses(
    spark: SparkSession, relays: PartTable, answers: PartTable
) -> DataFrame:
    """Split each relay's combined ``answers`` into one response per requester."""

    def split_response(relay: int) -> Iterator[pa.RecordBatch]:
        *_, requesters, lengths = relays.load(relay)
        chunks = zip(
            *(
                np.split(column, lengths_to_offsets(lengths)[1:-1])
                for column in answers.load(relay)
            )
        )
        rows = [
            build_packed_row(values, sender=relay, part=requester)
            for requester, values in zip(requesters.tolist(), chunks)
        ]
        yield pa.RecordBatch.from_pylist(rows)

    return relays.map_parts(spark, split_response, _PACKET)


def look_up(
    spark: SparkSession,
    source: PartTable,
    keys: Loader,
    shards: PartTable,
    n_values: int,
    path: str,
    finish: Finisher = _identity,
) -> PartTable:
    """Look up each ``source`` partition's ``keys`` in ``shards`` and write the last ``n_values`` columns (0 if missing).

    Keys are shuffled to the shards and only values are returned along the same route. Shard data is never shuffled.
    """

    def run_lookup(
        requesters: PartTable,
        load: Loader,
        route: list[_Hop],
        output_path: str,
        finisher: Finisher,
    ) -> PartTable:
        hop, *remaining_hops = route

        def build_requests(part: int) -> Iterator[pa.RecordBatch]:
            return _DistinctKeys(load(part), shards.n_parts).packets(
                part, hop, signed=bool(remaining_hops)
            )

        def restore_row_order(part: int, values: Arrays) -> Arrays:
            return finisher(
                part,
                list(map(_DistinctKeys(load(part), shards.n_parts).spread, values)),
            )

        requests = requesters.map_parts(spark, build_requests, _PACKET)
        if not remaining_hops:
            responses = _lookup_in_shards(
                requests, requesters.n_parts, shards, n_values
            )
            return _gather(
                responses, requesters.n_parts, restore_row_order, output_path
            )
        with scratch_path(spark) as relay_path, scratch_path(spark) as response_path:
            relays = _gather(requests, hop.n_parts, _identity, relay_path)
            relay_responses = run_lookup(
                relays,
                lambda relay: relays.load(relay)[:-2],
                remaining_hops,
                response_path,
                _identity,
            )
            return _gather(
                _split_relay_responses(spark, relays, relay_responses),
                requesters.n_parts,
                restore_row_order,
                output_path,
            )

    return run_lookup(
        source, keys, _plan_hops(source.n_parts, shards.n_parts), path, finish
    )
