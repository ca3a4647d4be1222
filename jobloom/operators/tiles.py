"""Block nested-loop join of large groups, using tiles of bounded size."""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from jobloom.functions.numeric import total
from jobloom.operators.joins import fits_broadcast, lookup_join
from jobloom.session import materialize

MIN_TILE_EDGE = 8_192
MAX_TILE_EDGE = 32_768
# Rows replicated to more tiles than this are repartitioned first, so that no single task writes all the copies.
COPIES_IN_PLACE = 16

_TILES_PER_CORE = 4
_MAX_TASKS_PER_CORE = 32
_COPIES_PER_TASK = 1_000_000
_CHUNK_BYTES = 8 * 1024 * 1024
_EDGES_PER_LONG_PART = 4

TileSearch = Callable[[pa.Table, pa.Table], Iterator[pa.RecordBatch]]


def count_rows_by_key(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Return the counts ``left_rows`` and ``right_rows`` for every join key present on both sides."""
    left_counts = left.groupBy(*keys).agg(F.count("*").alias("left_rows"))
    return left_counts.join(
        right.groupBy(*keys).agg(F.count("*").alias("right_rows")), keys
    )


def repartition_for_replication(df: DataFrame, output_rows: float) -> DataFrame:
    """Repartition by ``id`` into enough tasks to write ``output_rows`` rows in total, however small the input is."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(
        _MAX_TASKS_PER_CORE * num_cores,
        max(num_cores, math.ceil(output_rows / _COPIES_PER_TASK)),
    )
    return df.repartition(num_tasks, "id")


def _part_counts(
    left_rows: Column, right_rows: Column, edge: float
) -> tuple[Column, Column]:
    """Return the left (``_columns``) and right (``_rows``) block counts for tiles of up to ``4 * edge**2`` pairs.

    Each right block emits its own matches for every left row, so right blocks are large. Each left block needs
    another copy of the right side, so left blocks may be just as large.
    """
    num_right_blocks = F.ceil(right_rows / min(MAX_TILE_EDGE, 2 * edge))
    right_block_rows = right_rows / num_right_blocks
    left_block_rows = F.least(
        F.lit(MAX_TILE_EDGE), F.greatest(right_block_rows, edge**2 / right_block_rows)
    )
    return F.ceil(left_rows / left_block_rows).alias(
        "_columns"
    ), num_right_blocks.alias("_rows")


def _long_part_counts(left_rows: Column, right_rows: Column) -> tuple[Column, Column]:
    """Like ``_part_counts``, for searches that compare few pairs per tile, where replication dominates the cost."""
    num_left_blocks = F.ceil(left_rows / (_EDGES_PER_LONG_PART * MAX_TILE_EDGE))
    return num_left_blocks.alias("_columns"), F.ceil(right_rows / MAX_TILE_EDGE).alias(
        "_rows"
    )


def _hash_bucket(num_buckets_col: str) -> Column:
    return F.pmod(F.xxhash64("id"), F.col(num_buckets_col))


def _explode_buckets(num_buckets_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(num_buckets_col) - 1))


def _assign_round_robin(tiles: DataFrame, keys: list[str], num_tasks: int) -> DataFrame:
    """Assign each key's tiles to consecutive tasks. Hashing would give some tasks several tiles and others none."""
    tile_index = F.hash(*keys).cast("long") + F.col("_x") * F.col("_rows") + F.col("_y")
    return tiles.repartitionById(
        num_tasks, F.pmod(tile_index, F.lit(num_tasks)).cast("int")
    ).drop("_rows")


def _iter_key_runs(
    batches: Iterable[pa.RecordBatch], keys: list[str]
) -> Iterator[tuple[list, pa.RecordBatch]]:
    """Yield the key values and rows of each run of consecutive rows with equal ``keys`` within a batch."""
    for batch in filter(len, batches):
        key_changed = np.any(
            [pc.not_equal(batch[name][1:], batch[name][:-1]) for name in keys], axis=0
        )
        for start, end in pairwise([0, *np.flatnonzero(key_changed) + 1, len(batch)]):
            yield [batch[name][start].as_py() for name in keys], batch.slice(
                start, end - start
            )


def _pieces(batches: Iterable[pa.RecordBatch], max_rows: int) -> Iterator[pa.Table]:
    chunk = []
    chunk_bytes = 0
    remaining_rows = max_rows
    for batch in batches:
        while len(batch):
            head = batch[:remaining_rows]
            batch = batch[remaining_rows:]
            chunk.append(head)
            chunk_bytes = chunk_bytes + head.nbytes
            remaining_rows = remaining_rows - len(head)
            if chunk_bytes >= _CHUNK_BYTES or not remaining_rows:
                yield pa.Table.from_batches(chunk)
                chunk = []
                chunk_bytes = 0
                remaining_rows = max_rows
    if chunk:
        yield pa.Table.from_batches(chunk)


def _columns_of(side: str, batch: pa.RecordBatch) -> pa.RecordBatch:
    names = [name for name in batch.column_names if name.startswith(f"_{side}_")]
    return batch.select(names).rename_columns(
        [name.removeprefix(f"_{side}_") for name in names]
    )


def _fill_null_arrays(df: DataFrame) -> DataFrame:
    """Replace null arrays with empty ones. Spark's Arrow writer rescans a run of null arrays for every row."""
    array_cols = (
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    )
    return df.withColumns({name: F.coalesce(name, F.array()) for name in array_cols})


def search_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    search: TileSearch,
    schema: str,
    probe_col: str | None = None,
) -> DataFrame:
    """Apply ``search(left_rows, right_rows)`` per tile, covering each left-right pair with equal keys exactly once.

    For each key, both sides are split by the hash of their distinct ``id`` values into blocks of at most about
    ``MAX_TILE_EDGE`` rows. A tile pairs one left block with one right block. A task buffers the right block, streams
    the left block in chunks and emits only the matches, so pairs are never materialized as rows.

    ``probe_col`` names a right column of which ``search`` probes only a few values per left row. If it is set, the
    right rows are sorted by it and the left blocks are larger.
    """
    num_cores = left.sparkSession.sparkContext.defaultParallelism
    key_counts = materialize(count_rows_by_key(left, right, keys))
    left_rows = F.col("left_rows").cast("double")
    right_rows = F.col("right_rows")
    aggregates = [
        total(left_rows * right_rows),
        total(left_rows + right_rows),
        F.max(left_rows),
        F.max(right_rows),
    ]
    num_pairs, num_rows, max_left, max_right = (
        key_counts.agg(*aggregates).fillna(0).first()
    )
    edge = min(
        MAX_TILE_EDGE,
        max(MIN_TILE_EDGE, math.sqrt(num_pairs / (_TILES_PER_CORE * num_cores))),
    )
    # Adaptive query execution would size tasks by bytes, but a tile's cost is the product of its two row counts.
    num_tasks = min(
        _MAX_TASKS_PER_CORE * num_cores,
        1 + int(2 * num_pairs / edge**2 + num_rows / MAX_TILE_EDGE),
    )
    block_counts = (
        _long_part_counts(left_rows, right_rows)
        if probe_col
        else _part_counts(left_rows, right_rows, edge)
    )
    grid = key_counts.select(*keys, *block_counts)
    can_broadcast_grid = fits_broadcast(grid)

    def assign_tiles(
        side: str, df: DataFrame, tile_x: Column, tile_y: Column, max_other_rows: float
    ) -> DataFrame:
        joined = (
            df.join(F.broadcast(grid), keys)
            if can_broadcast_grid
            else lookup_join(df, grid, keys)
        )
        if max_other_rows > edge * COPIES_IN_PLACE:
            joined = repartition_for_replication(joined, num_pairs / edge)
        cols = (
            F.col(name).alias(f"_{side}_{name}")
            for name in df.columns
            if name not in keys
        )
        return joined.select(
            *keys,
            tile_x.alias("_x"),
            tile_y.alias("_y"),
            "_rows",
            F.lit(side).alias("_side"),
            *cols,
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_tile, right_batches = None, []
        for (*current_tile, side), runs in groupby(
            _iter_key_runs(batches, [*tile_keys, "_side"]), itemgetter(0)
        ):
            side_batches = (_columns_of(side, batch) for _, batch in runs)
            if side == "right":
                # Release the previous block before reading the next one.
                buffered_tile, right_batches = current_tile, []
                right_batches.extend(side_batches)
            elif current_tile == buffered_tile:
                pairs_per_row = 1 if probe_col else sum(map(len, right_batches))
                for chunk in _pieces(side_batches, math.ceil(edge**2 / pairs_per_row)):
                    yield from search(chunk, pa.Table.from_batches(right_batches))

    tile_keys = [*keys, "_x", "_y"]
    tiles = assign_tiles(
        "left", left, _hash_bucket("_columns"), _explode_buckets("_rows"), max_right
    ).unionByName(
        assign_tiles(
            "right",
            right,
            _explode_buckets("_columns"),
            _hash_bucket("_rows"),
            max_left,
        ),
        allowMissingColumns=True,
    )
    order = [
        *tile_keys,
        F.desc("_side"),
        *([f"_right_{probe_col}"] if probe_col else []),
    ]
    sorted_tiles = _assign_round_robin(tiles, keys, num_tasks).sortWithinPartitions(
        *order
    )
    return _fill_null_arrays(sorted_tiles).mapInArrow(search_partition, schema)
