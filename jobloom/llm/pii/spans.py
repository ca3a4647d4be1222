"""Text spans as array columns: regex matching, rule-based entity detection and redaction.

Offsets are zero-based, counted in code points and end-exclusive. Patterns use possessive quantifiers and match only
from the start of a run, so very long runs of letters or digits cause neither quadratic time nor stack overflows.
"""

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobloom.functions.arrays import let, prefix_scan

CONTEXT_CHARS = 40

_UTF32_BOM = b"\x00\x00\xfe\xff"


def matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches with ``start``, ``end``, ``value`` and left context ``before``."""

    def locate_matches(values: Column) -> Column:
        def build_matches(gaps: Column) -> Column:
            def build_match(end: Column, i: Column) -> Column:
                start = end - F.length(values[i])
                context = F.right(gaps[i], F.lit(CONTEXT_CHARS))
                offsets = start.alias("start"), end.alias("end")
                return F.struct(
                    *offsets, values[i].alias("value"), context.alias("before")
                )

            segment_lengths = F.transform(
                values, lambda value, i: F.length(gaps[i]) + F.length(value)
            )
            return F.transform(prefix_scan(segment_lengths, operator.add), build_match)

        return let(F.when(F.size(values) > 0, F.split(text, pattern)), build_matches)

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def span(kind: Column, match: Column) -> Column:
    return F.struct(
        kind.alias("kind"), match.start.alias("start"), match.end.alias("end")
    )


def extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def is_card(value: Column) -> Column:
    """Return whether ``value`` has 13 to 19 digits that pass the Luhn check."""

    def luhn_term(digit: Column, i: Column) -> Column:
        return (
            F.when(i % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    checksum = F.aggregate(
        F.transform(F.split(F.reverse(extract_digits(value)), ""), luhn_term),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.when(
        F.length(extract_digits(value)).between(13, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_valid_ipv4(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike(r"^0*+(?:1?[0-9]?[0-9]|2[0-4][0-9]|25[0-5])?$"),
    )


class BaseEntityType(NamedTuple):
    """A rule-based entity type. Texts with no ``hints`` character are skipped; matches failing ``valid`` are dropped."""

    pattern: str
    hints: str
    valid: Callable[[Column], Column]


BASE_ENTITY_TYPES = {
    "email": BaseEntityType(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda value: F.lit(True),
    ),
    "ip": BaseEntityType(
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", "0123456789", _is_valid_ipv4
    ),
    "card": BaseEntityType(r"[0-9](?:[\x20-]?+[0-9])++", "0123456789", is_card),
    "phone": BaseEntityType(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        "+",
        lambda value: F.length(extract_digits(value)).between(9, 15),
    ),
}


def find_base_spans(text: Column) -> Column:
    """Return the ``kind``, ``start`` and ``end`` of each valid match, in ``BASE_ENTITY_TYPES`` order, then by start."""

    def find_entity_spans(name: str, entity: BaseEntityType) -> Column:
        has_hint = F.exists(F.lit(list(entity.hints)), lambda hint: text.contains(hint))
        raw_matches = let(
            F.when(has_hint, text).otherwise(""),
            lambda content: matches(content, entity.pattern),
        )
        valid_matches = F.filter(raw_matches, lambda match: entity.valid(match.value))
        return F.transform(valid_matches, lambda match: span(F.lit(name), match))

    return F.concat(
        *(find_entity_spans(name, entity) for name, entity in BASE_ENTITY_TYPES.items())
    )


def drop_nested_spans(spans: Column) -> Column:
    """Drop spans contained in another span and sort by start. For identical ranges, keep the first in the array."""

    def with_sort_key(entry: Column, i: Column) -> Column:
        return F.struct(
            entry.start.alias("start"),
            (-entry.end).alias("longest"),
            i.alias("i"),
            entry.alias("span"),
        )

    def keep_outermost(sorted_spans: Column) -> Column:
        def filter_by_max_end(max_ends: Column) -> Column:
            return F.filter(
                sorted_spans,
                lambda entry, i: entry.end
                > F.coalesce(F.get(max_ends, i - 1), F.lit(0)),
            )

        return let(prefix_scan(sorted_spans.end, F.greatest), filter_by_max_end)

    return let(F.sort_array(F.transform(spans, with_sort_key)).span, keep_outermost)


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with an entity type placeholder such as ``<EMAIL>``. Spans may overlap."""

    def replace_spans(outermost: Column, utf32_bytes: Column) -> Column:
        def extract_gap(i: Column, stop: Column) -> Column:
            """Return the text from the end of span ``i - 1`` to ``stop``. UTF-32 allows slicing without a scan."""
            start = F.coalesce(F.get(outermost, i - 1).end, F.lit(0))
            gap_bytes = F.substring(
                utf32_bytes, 4 * start + 1, 4 * F.greatest(stop - start, F.lit(0))
            )
            return F.decode(F.concat(F.lit(_UTF32_BOM), gap_bytes), "UTF-32")

        def mask_span(entry: Column, i: Column) -> Column:
            return F.concat(
                extract_gap(i, entry.start), F.lit("<"), F.upper(entry.kind), F.lit(">")
            )

        return F.concat(
            F.array_join(F.transform(outermost, mask_span), ""),
            extract_gap(F.size(outermost), F.length(text)),
        )

    inputs = F.struct(
        drop_nested_spans(spans).alias("spans"), F.encode(text, "UTF-32").alias("wide")
    )
    return F.when(
        F.size(spans) > 0,
        let(inputs, lambda args: replace_spans(args.spans, args.wide)),
    ).otherwise(text)
