"""Idempotent strategies for merging incoming rows into stored rows. Key comparisons are null-safe."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _with_join_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the struct join key ``_key``. Structs compare null fields as equal, so joining on it is null-safe."""
    return df.withColumn("_key", F.struct(*keys))


def _merge_rows(
    stored: DataFrame,
    fresh: DataFrame,
    keys: Sequence[str],
    on_match: Callable[[str, Column, Column], Column],
) -> DataFrame:
    old, new = F.col("_old"), F.col("_new")
    joined = (
        _with_join_key(stored, keys)
        .select("_key", F.struct(*stored.columns).alias("_old"))
        .join(
            _with_join_key(fresh, keys).select(
                "_key", F.struct(*stored.columns).alias("_new")
            ),
            "_key",
            "full",
        )
    )

    def choose_by_action(inserted, kept, updated) -> Column:
        return (
            F.when(old.isNull(), inserted).when(new.isNull(), kept).otherwise(updated)
        )

    return joined.select(
        *(
            choose_by_action(
                new[name], old[name], on_match(name, old[name], new[name])
            ).alias(name)
            for name in stored.columns
        ),
        choose_by_action("inserted", "kept", "updated").alias("action"),
    )


def upsert(
    stored: DataFrame, fresh: DataFrame, keys: Sequence[str], updated: Sequence[str]
) -> DataFrame:
    """Insert new keys, and for existing keys overwrite only the ``updated`` columns, even with null.

    Keys must be unique on both sides. The added ``action`` column is inserted, updated or kept.
    """
    return _merge_rows(
        stored, fresh, keys, lambda name, old, new: new if name in updated else old
    )


def upsert_non_null(
    stored: DataFrame, fresh: DataFrame, keys: Sequence[str], updated: Sequence[str]
) -> DataFrame:
    """Insert new keys, and for existing keys overwrite the ``updated`` columns where the new value is not null."""
    merged = _merge_rows(
        stored,
        fresh,
        keys,
        lambda name, old, new: F.coalesce(new, old) if name in updated else old,
    )
    return merged.drop("action")


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key does not occur in ``other``."""
    return (
        _with_join_key(df, keys)
        .join(_with_join_key(other, keys).select("_key"), "_key", "left_anti")
        .drop("_key")
    )


def insert_absent(
    stored: DataFrame, fresh: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Insert the ``fresh`` rows whose key is not in ``stored``. Existing rows are never updated."""
    return stored.unionByName(anti_join(fresh, stored, keys))


def replace_groups(
    stored: DataFrame,
    fresh: DataFrame,
    keys: Sequence[str],
    refreshed: DataFrame | None = None,
) -> DataFrame:
    """Replace all stored rows for the refreshed keys with the ``fresh`` rows, leaving other keys unchanged.

    The refreshed keys default to those in ``fresh``. List them in ``refreshed`` if some no longer have any rows.
    """
    return anti_join(
        stored, fresh if refreshed is None else refreshed, keys
    ).unionByName(fresh)
