"""Safe arithmetic that returns null instead of failing on division by zero or non-finite values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INFINITY = float("inf")


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator * 100``, or null if either is null or the denominator is 0."""
    return F.try_divide(numerator, denominator) * 100


def rounded_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return a percentage rounded half up to one decimal place, as shown in reports."""
    return F.round(percent(numerator, denominator), 1)


def total(values: Column | str) -> Column:
    """Sum ``values``, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(values), F.lit(0))


def finite_or_null(value: Column) -> Column:
    """Return ``value``, or null if it is infinite or NaN (which Spark orders above infinity)."""
    return F.when(F.abs(value) < INFINITY, value)


def is_valid_embedding(embedding: Column | str, dim: int) -> Column:
    """Return whether an embedding is a non-zero vector of ``dim`` finite values."""
    max_abs = F.greatest(F.abs(F.array_max(embedding)), F.abs(F.array_min(embedding)))
    # When the value is not found, array_contains returns null if and only if the array contains a null.
    has_no_nulls = F.array_contains(
        embedding, F.lit(INFINITY).cast("float")
    ).isNotNull()
    is_valid = (
        (F.size(embedding) == dim) & has_no_nulls & (max_abs > 0) & (max_abs < INFINITY)
    )
    return F.coalesce(is_valid, F.lit(False))
