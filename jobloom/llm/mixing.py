"""Resample sources to target mixture weights using pivotal sampling (dependent rounding).

Every document in a source has the same expected copy count, which is usually fractional. Pairs of fractional parts
exchange size-weighted probability mass at random so that one of them becomes 0 or 1. Each exchange preserves both
expectations and the total word count, so a source deviates from its target only by the final remaining fraction.
Rounding is organised as a tree reduction: each node rounds a bounded number of documents and passes its one
unresolved fraction to its parent. Large documents go first, so the remainder tends to belong to a small document.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.llm.batches import run_bounds, rebatch_by_key
from jobloom.llm.columns import named
from jobloom.llm.hashing import hash_rows
from jobloom.llm.storage import stored
from jobloom.operators.joins import adaptive_lookup_join
from jobloom.operators.positions import with_positions
from jobloom.session import materialize

NODE_ROWS = 1024

# Mass is stored as a fixed-point integer so that transfers are exact.
_MASS_PER_WORD = 1 << 20


def compute_source_sizes(
    docs: DataFrame, size: Column, source: str = "source"
) -> DataFrame:
    """Aggregate ``n_docs`` and ``source_size`` per ``source``. Null sources form their own group."""
    aggregates = F.count("*").alias("n_docs"), F.sum(F.coalesce(size, F.lit(0))).cast(
        "long"
    ).alias("source_size")
    return docs.groupBy(named(source).alias("source")).agg(*aggregates)


def with_cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add a ``weight`` column, assigning ``weights`` round-robin to sources in code-point order, nulls last."""
    ordered = with_positions(
        sources.withColumn("everyone", F.lit(0)),
        "everyone",
        [F.asc_nulls_last("source")],
    )
    weight = F.lit(list(map(float, weights)))[
        ((F.col("position") - 1) % len(weights)).cast("int")
    ]
    return ordered.select(*sources.columns, weight.alias("weight"))


def with_targets(
    sources: DataFrame, share: float = 1.0, max_epochs: int = 3
) -> DataFrame:
    """Add a ``target`` size per source, allocating ``share`` times the total size in proportion to ``weight``.

    Targets are capped at ``max_epochs`` times the source size, and the excess is redistributed by weight among the
    uncapped sources. Null and negative weights are treated as 0.
    """
    sources = materialize(sources)
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * max_epochs
    scale, n_capped = 0.0, -1
    while True:
        is_capped = weight * scale > cap
        sums = (
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        )
        count, total_size, capped_size, uncapped_weight = sources.agg(
            F.count_if(is_capped), *sums
        ).first()
        if count <= n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(weight * scale, cap.cast("double"))
            )
        scale = (share * total_size - (capped_size or 0)) / uncapped_weight
        n_capped = count


def _pivotal_step(
    nodes: np.ndarray, draws: np.ndarray, mass: np.ndarray, capacity: np.ndarray
) -> np.ndarray:
    """Return the masses after pairing each row with its node's pivot, the prior row with ``0 < mass < capacity``."""
    bounds = run_bounds(nodes)
    positions = np.arange(len(nodes)) - np.repeat(bounds[:-1], np.diff(bounds))
    uniforms = (hash_rows([nodes, draws, positions]) / 2.0**64).tolist()
    nodes = nodes.tolist()
    mass = mass.tolist()
    capacity = capacity.tolist()
    pivot = 0
    for row in range(1, len(nodes)):
        if (
            nodes[pivot] == nodes[row]
            and 0 < mass[pivot] < capacity[pivot]
            and 0 < mass[row] < capacity[row]
        ):
            gain = min(capacity[pivot] - mass[pivot], mass[row])
            loss = min(mass[pivot], capacity[row] - mass[row])
            delta = gain if uniforms[row] * (gain + loss) < loss else -loss
            mass[pivot], mass[row] = mass[pivot] + delta, mass[row] - delta
        if nodes[pivot] != nodes[row] or not 0 < mass[pivot] < capacity[pivot]:
            pivot = row
    return np.array(mass)


def _sample_within_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in rebatch_by_key(batches, "group"):
        group, draw, mass, size, copies, n_nodes = (
            table[name].to_numpy()
            for name in ("group", "draw", "mass", "size", "copies", "n_nodes")
        )
        capacity = size * _MASS_PER_WORD
        mass = _pivotal_step(group, draw, mass, capacity)
        at_root = n_nodes == 1
        rounded_up = (mass > 0) & np.where(
            at_root, 2 * mass >= capacity, mass == capacity
        )
        for name, values in (
            ("copies", copies + rounded_up),
            ("mass", np.where(rounded_up | at_root, 0, mass)),
        ):
            table = table.set_column(
                table.column_names.index(name), name, pa.array(values)
            )
        yield from table.to_batches()


def _sample_tree_level(rows: DataFrame) -> DataFrame:
    parents = rows.withColumn("n_nodes", F.ceil(F.col("n_nodes") / NODE_ROWS))
    assigned = parents.withColumn(
        "group", F.xxhash64("source", "n_nodes", F.pmod("group", "n_nodes"))
    )
    ordered = assigned.repartition("group").sortWithinPartitions(
        "group", F.desc("size"), "draw"
    )
    return stored(ordered.mapInArrow(_sample_within_nodes, ordered.schema.toNullable()))


def with_copy_counts(
    docs: DataFrame,
    targets: DataFrame,
    size: Column,
    seed: int = 0,
    doc_id: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Add each document's ``size`` and ``copies``, along with its source's ``source_size`` and ``target``.

    ``copies`` is ``target / source_size``, rounded up or down. The fraction remaining at the root is rounded to the
    nearest integer, so a source deviates from its target by at most half a document. The result depends only on
    ``seed``, ids and sizes. It is independent of row order and, provided ids are unique, of partitioning.

    Null sizes are treated as 0, and such documents are always rounded down. Null ids and duplicate rows are treated
    as regular documents. Sources missing from ``targets`` get no copies. New columns overwrite any of the same name.
    """
    size = F.coalesce(size, F.lit(0)).cast("long")
    rows = docs.select(
        F.struct(*map(named, docs.columns)).alias("row"),
        F.struct(named(source).alias("name")).alias("source"),
        size.alias("size"),
        F.xxhash64(F.lit(seed), named(doc_id)).alias("draw"),
    )
    target_cols = (
        F.struct(F.col("source").alias("name")).alias("source"),
        "source_size",
        "target",
        "n_docs",
    )
    targets = materialize(targets.select(*target_cols))
    skewed_keys = materialize(
        rows.groupBy("draw").count().filter(F.col("count") > NODE_ROWS)
    )
    rows = adaptive_lookup_join(
        adaptive_lookup_join(rows, targets, ["source"], "left"),
        skewed_keys,
        ["draw"],
        "left",
    )

    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    draw = F.xxhash64("draw", "size")
    initial_state = {
        "copies": F.floor(rate),
        "mass": F.round((rate - F.floor(rate)) * F.col("size") * _MASS_PER_WORD).cast(
            "long"
        ),
        "draw": draw,
        "group": F.xxhash64(
            draw, F.when(F.col("count").isNotNull(), F.spark_partition_id())
        ),
        "n_nodes": F.coalesce("n_docs", F.lit(1)),
    }
    levels = [
        _sample_tree_level(rows.withColumns(initial_state).drop("count", "n_docs"))
    ]
    while not (unresolved := levels[-1].filter(F.col("mass") > 0)).isEmpty():
        levels.append(_sample_tree_level(unresolved))
    resolved = reduce(DataFrame.union, levels).filter(F.col("mass") == 0)

    added_cols = ("size", "source_size", "target", "copies")
    input_cols = (
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_cols
    )
    return resolved.select(*input_cols, *added_cols)


def explode_copies(docs: DataFrame) -> DataFrame:
    """Build the mixture by repeating each row ``copies`` times, with a zero-based index in the ``copy`` column."""
    sampled = docs.filter(F.col("copies") > 0)
    return sampled.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )
