"""Join texts to the substrings (needles) they contain, without a cross join.

A text that contains a needle also contains each of its n-grams. Every needle is indexed by one of them, an equi-join
on the n-grams of the texts generates candidates, and ``contains`` verifies them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.operators.joins import fits_broadcast, lookup_join
from jobloom.session import materialize

NGRAM_SIZE = 4


def explode_fields(value_col: str, values: dict[str, Column]) -> Column:
    """Explode ``values`` into one row per entry, with its name in ``field`` and its value in ``value_col``."""
    entries = [
        F.struct(F.lit(name).alias("field"), value.alias(value_col))
        for name, value in values.items()
    ]
    return F.inline(F.array(*entries))


def _char_ngrams(text: Column | str, size: int) -> Column:
    return (
        F.regexp_extract_all(text, F.lit(rf"(?s)(?=(.{{{size}}}))."))
        if size
        else F.array(F.lit(""))
    )


def _with_anchor_ngram(needles: DataFrame) -> DataFrame:
    """Add an anchor ``gram`` to each distinct needle, chosen by hash to avoid skew from shared prefixes."""
    num_ngrams = F.greatest(F.length("needle") - NGRAM_SIZE + 1, F.lit(1))
    anchor = F.substring("needle", F.pmod(F.hash("needle"), num_ngrams) + 1, NGRAM_SIZE)
    return materialize(
        needles.select("field", "needle").dropna().distinct().withColumn("gram", anchor)
    )


def substring_join(haystacks: DataFrame, needles: DataFrame) -> DataFrame:
    """Return one row per haystack and distinct ``needle`` of the same ``field`` found in any of its ``texts``.

    ``haystacks`` has one row per ``id`` and ``field``, with the array ``texts`` and any other columns; the result has
    ``needle`` in place of ``texts``. Matching is literal, and null texts never match. Needles are broadcast if their
    measured size allows; otherwise only ids are shuffled with the n-grams, and common n-grams are salted.
    """
    anchored, haystacks = _with_anchor_ngram(needles), haystacks.withColumn(
        "texts", F.array_compact("texts")
    )
    # For each field, generate only the few n-gram sizes that its needles use.
    ngram_sizes = (
        anchored.groupBy(F.length("gram")).agg(F.collect_set("field")).collect()
    )

    def extract_ngrams(text: Column) -> Column:
        arrays = (
            F.when(F.col("field").isin(fields), _char_ngrams(text, size))
            for size, fields in ngram_sizes
        )
        return F.flatten(F.array_compact(F.array(*arrays).cast("array<array<string>>")))

    ngrams = haystacks.withColumn(
        "gram",
        F.explode(F.array_distinct(F.flatten(F.transform("texts", extract_ngrams)))),
    )
    if fits_broadcast(anchored):
        candidates = ngrams.join(F.broadcast(anchored), ["field", "gram"])
    else:
        ngram_matches = lookup_join(
            ngrams.select("id", "field", "gram"), anchored, ["field", "gram"]
        )
        candidates = haystacks.join(ngram_matches, ["id", "field"])
    matches = candidates.filter(
        F.exists("texts", lambda text: text.contains(F.col("needle")))
    )
    return matches.select(
        *(name for name in haystacks.columns if name != "texts"), "needle"
    )
