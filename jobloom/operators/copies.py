"""Map-side deduplication of streaming rows before the shuffle."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_within_batches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep only the first row per key within each Arrow batch; null keys compare as equal.

    Unlike batch ``distinct``, streaming deduplication does no partial aggregation before its shuffle, so a client
    that keeps resending one event would overload a single task. This step limits that event to one row per batch.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch).append_column(
                "_row", pa.array(np.arange(len(batch)))
            )
            first_rows = indexed.group_by(list(keys), use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].combine_chunks())

    return df.mapInArrow(deduplicate, df.schema)
