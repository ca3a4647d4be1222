"""Persistent table of event counts per window."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.functions.times import utc_now
from jobloom.operators.merge import upsert
from jobloom.operators.ranking import first_per_group
from jobloom.sources.stored import PartitionedTable

WINDOW_KEY = ["window_start", "event_type", "is_ai_recommended"]
WINDOW_COLUMNS = (
    "window_start",
    "window_end",
    "event_type",
    "is_ai_recommended",
    "event_count",
)

_SCHEMA = """
    window_start timestamp, window_end timestamp, event_type string, is_ai_recommended boolean,
    event_count bigint, loaded_at timestamp_ntz
"""


def _build_hour_column() -> Column:
    return F.floor(F.unix_seconds("window_start") / 3600).alias("hour")


def _with_loaded_at(counts: DataFrame) -> DataFrame:
    return counts.select(*WINDOW_COLUMNS, utc_now().alias("loaded_at"))


class WindowTable:
    """Event counts keyed by ``WINDOW_KEY``. Writes are atomic and rewrite only the affected hourly partitions.

    Key matching is null-safe for ``event_type`` and ``is_ai_recommended``.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self._hours = PartitionedTable(
            spark, f"{out_dir}/realtime_event_stats", _SCHEMA, "hour"
        )

    def read(self) -> DataFrame:
        """Return all stored rows with their load timestamps."""
        return self._hours.read()

    def append(self, counts: DataFrame) -> None:
        """Append rows without checking for duplicate keys, as in a bulk import."""
        self._hours.write(
            _with_loaded_at(counts).select("*", _build_hour_column()), append=True
        )

    def upsert(self, counts: DataFrame) -> None:
        """Insert new keys and overwrite the counts of existing ones. ``counts`` is evaluated twice."""
        # Safe to collect: the result grows with the number of hours, not the number of rows.
        if hours := [
            hour for (hour,) in counts.select(_build_hour_column()).distinct().collect()
        ]:
            merged = upsert(
                self._hours.read(hours),
                _with_loaded_at(counts),
                WINDOW_KEY,
                ["event_count", "loaded_at"],
            )
            self._replace_hours(merged.drop("action"))

    def drop_older_duplicates(self) -> None:
        """Keep only the most recently loaded row per key, since ``upsert`` expects unique keys.

        Only partitions that were appended to can contain duplicates.
        """
        if hours := self._hours.appended():
            latest_first = [F.desc("loaded_at"), F.desc("event_count")]
            self._replace_hours(
                first_per_group(self._hours.read(hours), WINDOW_KEY, latest_first)
            )

    def _replace_hours(self, rows: DataFrame) -> None:
        num_partitions = rows.sparkSession.sparkContext.defaultParallelism
        self._hours.write(
            rows.select("*", _build_hour_column()).repartition(num_partitions, "hour")
        )
