"""Persistent table of view counts per posting."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.errors import InputError
from jobloom.sources import files
from jobloom.sources.outputs import create_small_dataframe
from jobloom.sources.stored import StoredTable

BATCHES_PER_TOTAL = 120

_SCHEMA = "id string, added_views bigint"


def _sum_view_counts(*counts: DataFrame) -> DataFrame:
    return (
        reduce(DataFrame.union, counts)
        .groupBy("id")
        .agg(F.sum("added_views").alias("added_views"))
    )


class ViewTable:
    """The ``added_views`` per posting ``id``, stored as a snapshot of totals plus per-batch deltas.

    Each batch writes only its own delta, so its cost does not grow with the catalog. Deltas are compacted into a
    new snapshot every ``BATCHES_PER_TOTAL`` batches, starting with the first.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self._totals = StoredTable(spark, out_dir, "view_counters")

    def read(self) -> DataFrame:
        return _sum_view_counts(*self._parts())

    def add(self, views: DataFrame, query_id: str, batch_id: int) -> None:
        """Count one batch of ``views`` by ``job_id``. Writes are keyed by batch ID, so retries are idempotent."""
        snapshot_query_id, _, snapshot_batch_id = self._totals.tag().rpartition("_")
        if snapshot_query_id and snapshot_query_id != query_id:
            raise InputError(
                f"{self._totals.path} was counted under another checkpoint; views could be added twice"
            )
        if snapshot_query_id and batch_id <= int(snapshot_batch_id):
            return
        increments = views.select(
            F.col("job_id").alias("id"), F.lit(1).cast("long").alias("added_views")
        )
        if snapshot_query_id and batch_id % BATCHES_PER_TOTAL:
            _sum_view_counts(increments).write.mode("overwrite").parquet(
                f"{self._batches_since_totals()}/{batch_id}"
            )
        else:
            self._totals.replace(
                _sum_view_counts(increments, *self._parts()),
                tag=f"{query_id}_{batch_id}",
            )

    def _batches_since_totals(self) -> str:
        """Return the directory of per-batch deltas.

        It is nested in the totals snapshot and hidden from its readers, so the deltas expire with the snapshot.
        """
        return f"{self._totals.path}/{self._totals.snapshot()}/_batches"

    def _parts(self) -> list[DataFrame]:
        if not self._totals.exists():
            return [create_small_dataframe(self.spark, [], _SCHEMA)]
        markers = files.glob(self.spark, f"{self._batches_since_totals()}/*/_SUCCESS")
        delta_dirs = [marker.removesuffix("/_SUCCESS") for marker in markers]
        return [
            self._totals.read(),
            *(
                [self.spark.read.schema(_SCHEMA).parquet(*delta_dirs)]
                if delta_dirs
                else []
            ),
        ]
