"""String expressions shared by all jobs. "Non-empty" excludes null and "" but includes whitespace-only strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with the Unicode White_Space property.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def filled(text: Column | str) -> Column:
    """Convert an empty string to null."""
    return F.nullif(text, F.lit(""))


def is_non_empty(text: Column | str) -> Column:
    """Return true if ``text`` is neither null nor empty, otherwise false."""
    return F.coalesce(F.octet_length(text) > 0, F.lit(False))


def cleaned(text: Column | str) -> Column:
    """Trim ``text``, returning null if the result is empty."""
    return filled(trim_whitespace(text))


def first_non_empty(*texts: Column | str) -> Column:
    """Return the first of ``texts`` that is neither null nor empty."""
    return F.coalesce(*map(filled, texts))


def concat_non_empty(separator: str, *texts: Column | str) -> Column:
    """Join the non-empty ``texts`` with ``separator``, returning an empty string if there are none."""
    return F.concat_ws(separator, *map(filled, texts))


def array_join_non_empty(values: Column, separator: str) -> Column:
    """Join the non-empty elements of an array with ``separator``, returning null for a null array."""
    return F.array_join(F.array_remove(values, ""), separator)


def array_distinct_non_empty(values: Column | str) -> Column:
    """Return the distinct non-empty elements of an array, or an empty array for null input."""
    empty_values = F.array(F.lit(""), F.lit(None))
    return F.array_except(F.coalesce(values, empty_values), empty_values)


def bullet_list(values: Column) -> Column:
    """Format each non-empty element as a ``- item`` line, returning null if there are none."""
    return F.concat(F.lit("- "), filled(array_join_non_empty(values, "\n- ")))


def words(text: Column | str) -> Column:
    """Split ``text`` into words on Unicode whitespace."""
    return F.regexp_extract_all(text, F.lit(r"\P{IsWhite_Space}+"), 0)


def terms(text: Column | str) -> Column:
    """Tokenise ``text`` into lowercase alphanumeric search terms, returning an empty array for null input.

    Tokenisation comes first because lowercasing can add combining marks that would split a token.
    """
    tokens = F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(r"[\p{L}\p{N}]+"), 0
    )
    return F.array_remove(F.split(F.lower(F.array_join(tokens, " ")), " "), "")


def date_prefix(text: Column | str) -> Column:
    """Return the date part (first ten characters) of a timestamp string, without time zone conversion."""
    return F.substring(text, 1, 10)
