"""Exact row numbers within groups of any size.

A window function would sort a whole group in one task. Instead, rows are split into consecutive slices of the
sort order and counted per group and slice. A row's position is its row number within its slice plus the
counts of the preceding slices. Callers that need only some positions (a page, a percentile) filter the spans
first, so that only the slices containing them are sorted.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobloom.operators.joins import choose_join_strategy
from jobloom.operators.ranking import Order
from jobloom.session import materialize

_FIRST_SLICE_ROWS = 256
# monotonically_increasing_id stores the row index within a partition in this many low bits.
_ROW_BITS = 33


def with_slice_ids(df: DataFrame, order: Order) -> DataFrame:
    """Add a ``slice`` id that is non-decreasing in ``order``. End the order with an id column to break ties.

    Each range partition is split into slices of doubling size, so the first positions, which are requested most
    often, fall in slices of a few hundred rows.
    """
    partition_id = F.spark_partition_id().cast("long")
    row_in_partition = F.monotonically_increasing_id() - F.shiftleft(
        partition_id, _ROW_BITS
    )
    slice_id = partition_id * _ROW_BITS + F.floor(
        F.log2(1 + row_in_partition / _FIRST_SLICE_ROWS)
    )
    return materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("slice", slice_id)
    )


def compute_slice_spans(df: DataFrame, key: str) -> DataFrame:
    """Return the position range (``span_first`` to ``span_last``) and group ``total`` for each group and slice."""
    group_window = Window.partitionBy(key)
    running_count = F.sum("count").over(group_window.orderBy("slice"))
    return (
        df.groupBy(key, "slice")
        .count()
        .select(
            key,
            "slice",
            (running_count - F.col("count") + 1).alias("span_first"),
            running_count.alias("span_last"),
            F.sum("count").over(group_window).alias("total"),
        )
    )


def numbered(df: DataFrame, spans: DataFrame, key: str, order: Order) -> DataFrame:
    """Return the rows in ``spans`` with their 1-based ``position`` in the group and the group's ``total``."""
    span_key = F.struct(key, "slice").alias("_span")
    offsets = materialize(spans.select(span_key, "span_first", "total"))
    position = (
        F.col("span_first")
        - 1
        + F.row_number().over(Window.partitionBy("_span").orderBy(*order))
    )
    joined = df.select("*", span_key).join(
        offsets.hint(choose_join_strategy(offsets)), "_span"
    )
    return joined.select(*df.columns, position.alias("position"), "total")


def with_positions(df: DataFrame, key: str, order: Order) -> DataFrame:
    """Add each row's 1-based ``position`` in its group and the group's ``total``."""
    sliced = with_slice_ids(materialize(df), [key, *order])
    return numbered(sliced, compute_slice_spans(sliced, key), key, order).drop("slice")
