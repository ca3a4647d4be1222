"""A cache that persists expensive results, such as model outputs, across runs."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.operators.joins import lookup_join
from jobloom.session import materialize
from jobloom.sources import files


def with_cached_columns(
    df: DataFrame,
    argument: Column,
    compute: Callable[[DataFrame], DataFrame],
    version: str,
    path: str,
    chunk_size_per_core: int,
) -> DataFrame:
    """Add the columns that ``compute`` derives from each row's ``argument``. A null argument gives null columns.

    ``compute`` receives a ``key`` and ``argument`` for each distinct argument missing from the Parquet cache at
    ``path`` for this ``version``, and returns the ``key`` with its results. Any key it omits is retried on the
    next run. Results are committed in chunks, so a failed run loses only the chunk in progress.
    """
    spark = df.sparkSession
    has_argument = F.col("argument").isNotNull()
    cache_key = F.when(
        has_argument, F.sha2(F.to_json(F.struct(F.lit(version), "argument")), 256)
    )
    keyed = materialize(
        df.withColumn("argument", argument).withColumn("key", cache_key)
    )
    cache_misses = (
        keyed.filter(has_argument).select("key", "argument").dropDuplicates(["key"])
    )
    if files.exists(spark, path):
        cache_misses = cache_misses.join(
            spark.read.schema("key string").parquet(path), "key", "left_anti"
        )
    cache_misses = materialize(cache_misses)
    num_cores = spark.sparkContext.defaultParallelism
    num_chunks = max(
        1, math.ceil(cache_misses.count() / (num_cores * chunk_size_per_core))
    )
    for chunk_id in range(num_chunks):
        chunk = cache_misses.filter(
            F.pmod(F.xxhash64("key"), F.lit(num_chunks)) == chunk_id
        )
        # Rows are small but slow to process, so use one partition per core; sizing by bytes would leave most idle.
        results = compute(chunk.repartition(num_cores, "key"))
        results.write.mode("append").parquet(path)
    return lookup_join(
        keyed, spark.read.schema(results.schema).parquet(path), ["key"], "left"
    ).drop("key", "argument")
