"""Finding and masking personal data. Texts are handled by built-in functions, inside their rows, with no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.functions.arrays import let
from jobloom.llm.columns import named, or_empty, with_struct_fields
from jobloom.llm.pii.labelers import ENTITY_TYPES, candidates
from jobloom.llm.pii.model import SpanClassifier
from jobloom.llm.pii.spans import (
    BASE_ENTITY_TYPES,
    find_base_spans,
    redact_spans,
    drop_nested_spans,
    span,
)

THRESHOLD = 0.6


def _detect_spans(text: Column, classifier: SpanClassifier, threshold: float) -> Column:
    def by_kind(entry: Column) -> Column:
        return F.struct(
            F.array_position(F.lit(list(ENTITY_TYPES)), entry.kind).alias("place"),
            entry.alias("span"),
        )

    def with_added(base: Column) -> Column:
        accepted = F.filter(
            candidates(text),
            lambda candidate: classifier.probability(candidate) >= threshold,
        )
        outer = drop_nested_spans(
            F.concat(
                base,
                F.transform(
                    accepted, lambda candidate: span(candidate.kind, candidate)
                ),
            )
        )
        added = F.filter(outer, lambda entry: ~entry.kind.isin(*BASE_ENTITY_TYPES))
        return F.concat(base, F.sort_array(F.transform(added, by_kind)).span)

    return let(find_base_spans(text), with_added)


def detect_pii(
    docs: DataFrame,
    classifier: SpanClassifier | None = None,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start`` and ``end`` of all personal data in each whole text, by kind and start.

    Every email address, IP address, card number and international phone number that fits its pattern and check is a
    span. After them come the candidates that the classifier accepts, unless one of those spans already holds them.
    Without a ``classifier``, one is first fitted on ``docs``.

    A null text counts as empty and has no spans. Repeated rows all come back. The new column replaces an input column
    of that name; all others pass through.
    """
    spans = _detect_spans(
        or_empty(text), classifier or SpanClassifier.fit(docs, text), threshold
    )
    return with_struct_fields(docs, F.struct(spans.alias("spans")))


def mask_pii(
    docs: DataFrame,
    classifier: SpanClassifier | None = None,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """``docs`` with every span that ``find_personal_data`` finds replaced by its kind. A null text stays null."""
    spans = _detect_spans(
        or_empty(text), classifier or SpanClassifier.fit(docs, text), threshold
    )
    return docs.withColumn(
        text, let(spans, lambda found: redact_spans(named(text), found))
    )
