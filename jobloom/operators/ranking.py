"""Top-N selection, per group or over a whole DataFrame."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Order = Sequence[Column | str]


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, limit: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Because the limit is a constant, Spark also applies it before the shuffle: a hot key sends at most
    ``limit`` rows from each map task. This holds up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col(rank_col) <= limit)


def first_per_group(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order``. Null keys are treated as equal."""
    return top_per_group(df, keys, order, 1, "_rank").drop("_rank")


def top_overall(df: DataFrame, order: Order, limit: int) -> DataFrame:
    """Return the first ``limit`` rows with a leading ``rank`` column. Only those rows are ranked in a single task."""
    top_rows = df.orderBy(*order).limit(limit)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "*"
    )


def collect_ranked_list(*columns: Column | str) -> Column:
    """Aggregate rows already limited to the top N into an array of structs sorted by ``rank``."""
    return F.sort_array(F.collect_list(F.struct("rank", *columns)))
