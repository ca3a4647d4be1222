import operator
import time
from itertools import accumulate

from pyspark.sql import functions as F

from jobloom.functions.arrays import prefix_scan
from jobloom.functions.markup import visible_text


def test_prefix_scan_computes_running_sum_and_min_across_array_lengths(spark):
    arrays = [[(-1) ** n * n for n in range(2, 2 + length)] for length in range(20)]
    numbers = F.col("numbers")
    df = spark.createDataFrame(zip(arrays), "numbers array<int>")
    actual = df.select(
        prefix_scan(numbers, operator.add), prefix_scan(numbers, F.least)
    ).collect()
    assert actual == [
        (list(accumulate(values)), list(accumulate(values, min, initial=0))[1:])
        for values in arrays
    ]


def test_visible_text_handles_many_boilerplate_elements_within_time_limit(spark):
    html = F.repeat(F.lit(f"<header>menu</header><p>{'word ' * 20}</p>"), 80_000)
    start = time.monotonic()
    assert (
        spark.range(1).select(F.length(visible_text(html))).first()[0]
        == 100 * 80_000 - 1
    )
    assert time.monotonic() - start < 60
