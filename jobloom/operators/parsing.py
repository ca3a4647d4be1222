"""Parsing JSON columns exactly once per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive ``columns`` behind a predicate pushdown barrier so that later filters do not recompute them.

    Catalyst pushes a filter through a projection by inlining the projected expression, once per reference.
    It does not push one through a generator, and this generator emits exactly one row.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(values)))


def with_parsed_json(rows: DataFrame, name: str, text: Column) -> DataFrame:
    """Parse ``text`` into the variant column ``name``, which is null unless ``text`` is one strictly valid JSON value.

    Spark's parser stops after the first value and ignores trailing content. The text is therefore wrapped in an
    array with its own hash as a sentinel, which parses as the second element only if there is no trailing content.
    """
    # JSON allows duplicate keys (the last value wins). Spark supports this only through a session setting.
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel = F.xxhash64("_text")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), "_text", F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    is_valid = F.try_variant_get("_sealed", "$[1]", "long") == sentinel
    value = F.when(is_valid, F.try_variant_get("_sealed", "$[0]", "variant"))
    parsed = rows.withColumn("_text", text).withColumn("_sealed", wrapped)
    return with_pushdown_barrier(parsed, **{name: value}).drop("_text", "_sealed")
