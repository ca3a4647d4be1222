"""Skew-resistant joins that stay balanced when one key holds a large share of the rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from jobloom.session import materialize

BROADCAST_BYTES = 32 * 1024 * 1024
ROWS_PER_SALT = 20_000

_SAMPLE_FRACTION = 0.01
_MAX_INLINE_HOT_KEYS = 1_000
_MAX_BROADCAST_HOT_KEYS = 1_000_000
_ROW_OVERHEAD_BYTES = 32
_SLOT_BYTES = 8


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column | int:
    """Estimate a value's size in a row: its fixed-width slot plus any variable-length data."""
    if isinstance(
        data_type,
        NumericType | BooleanType | DateType | TimestampType | TimestampNTZType,
    ):
        return _SLOT_BYTES
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            _SLOT_BYTES,
        )
    if isinstance(data_type, ArrayType):
        variable_bytes = F.aggregate(
            value,
            F.lit(0).cast("long"),
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
    else:
        variable_bytes = F.octet_length(value.cast("string")).cast("long")
    return F.coalesce(variable_bytes, F.lit(0)) + _SLOT_BYTES


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` to estimate whether it is small enough to broadcast. It should be materialized or cheap to compute."""
    df = df.toDF(*(f"_{index}" for index in range(len(df.columns))))
    sizes = (
        _estimate_value_bytes(F.col(field.name), field.dataType) for field in df.schema
    )
    return (
        df.agg(F.sum(F.lit(sum(sizes, _ROW_OVERHEAD_BYTES)))).first()[0] or 0
    ) <= BROADCAST_BYTES


def choose_join_strategy(df: DataFrame) -> str:
    """Return the join hint for ``df`` or any subset of it: broadcast if it is small enough, otherwise sort-merge."""
    return "broadcast" if fits_broadcast(df) else "merge"


def _find_hot_keys(facts: DataFrame, key_hash: Column) -> DataFrame | None:
    """Find keys with more than ``ROWS_PER_SALT`` rows, estimated from a sample. Return None if there are none.

    The result holds the key hash (``_hot``) and its number of salts (``_salts``). It can always be broadcast, since
    every key in it accounts for at least a millionth of all hot rows.
    """
    sampled = facts.sample(_SAMPLE_FRACTION, seed=0).groupBy(key_hash.alias("_hot"))
    hot_keys = sampled.agg(
        F.ceil(F.count("*") / _SAMPLE_FRACTION / ROWS_PER_SALT).alias("_salts")
    ).filter("_salts > 1")
    top_keys = hot_keys.orderBy(F.desc("_salts")).take(_MAX_INLINE_HOT_KEYS + 1)
    if len(top_keys) > _MAX_INLINE_HOT_KEYS:
        hot_keys = materialize(hot_keys)
        return hot_keys.filter(
            F.col("_salts") * _MAX_BROADCAST_HOT_KEYS
            >= hot_keys.agg(F.sum("_salts")).first()[0]
        )
    values_sql = ", ".join(f"({key}L, {num_salts}L)" for key, num_salts in top_keys)
    return (
        facts.sparkSession.sql(f"VALUES {values_sql} AS hot(_hot, _salts)")
        if top_keys
        else None
    )


def lookup_join(
    facts: DataFrame, dimension: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``facts`` to a ``dimension`` with one row per key.

    A first pass finds the hot keys, whose dimension rows are replicated per salt. Their fact rows are salted by a hash
    of the string and integer columns, which are deterministic across task retries, and of the source partition id,
    which also spreads identical rows. The result matches a plain join regardless of which hot keys are detected.
    ``how`` is inner, left, left_semi or left_anti.
    """
    key_hash = F.xxhash64(*keys)
    hot_keys = _find_hot_keys(facts, key_hash)
    if hot_keys is None:
        return facts.join(dimension, keys, how)

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(F.broadcast(hot_keys), key_hash == F.col("_hot"), "left")
        return joined.withColumn("_salt", salt).drop("_hot", "_salts")

    salt_columns = (
        field.name
        for field in facts.schema
        if isinstance(field.dataType, StringType | IntegralType)
    )
    row_hash = F.xxhash64(
        F.spark_partition_id(),
        *("`" + name.replace("`", "``") + "`" for name in salt_columns),
    )
    salted_facts = with_salt(
        facts,
        F.when(F.col("_salts").isNotNull(), F.pmod(row_hash, "_salts")).otherwise(0),
    )
    replicated_dimension = with_salt(
        dimension, F.explode(F.sequence(F.lit(0), F.coalesce("_salts", F.lit(1)) - 1))
    )
    return salted_facts.join(replicated_dimension, [*keys, "_salt"], how).drop("_salt")


def adaptive_lookup_join(
    facts: DataFrame, dimension: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join a materialized, usually small ``dimension``: broadcast it if it fits, otherwise use ``lookup_join``."""
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), keys, how)
    return lookup_join(facts, dimension, keys, how)


def prefiltered_lookup_join(
    facts: DataFrame, dimension: DataFrame, keys: list[str]
) -> DataFrame:
    """Inner-join materialized, usually small ``facts`` to a ``dimension``.

    Broadcast the facts if they fit, to avoid shuffling the dimension. Otherwise use ``lookup_join``.
    """
    if fits_broadcast(facts):
        return F.broadcast(facts).join(dimension, keys)
    return lookup_join(facts, dimension, keys)
