"""Expression helpers for array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. In array functions Spark would re-evaluate it on each use."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum, minimum or maximum of an integer array, starting from 0.

    Uses a Hillis-Steele scan, doubling the stride on each pass. Appending to an array in a fold would be quadratic.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(array: Column) -> Column:
        exponents = F.sequence(
            F.lit(0), F.floor(F.log2(F.greatest(F.size(array), F.lit(1))))
        )
        return F.aggregate(
            F.transform(exponents, lambda n: F.pow(F.lit(2), n).cast("int")),
            array,
            scan_step,
        )

    return let(values, scan)
