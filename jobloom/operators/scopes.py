"""Encode optional equality filters as an equi-join key.

A request's scope is the set of filters it specifies. A row belongs to one scope for each subset of its own values, so
a row and a request share a scope if and only if the row satisfies all of the request's filters.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobloom.functions.text import filled


def asked_scope(filters: Sequence[str]) -> Column:
    """Serialize a request's ``filters`` columns into a JSON scope key, omitting null and empty values."""
    values = F.struct(*(filled(name).alias(name) for name in filters))
    return F.to_json(values, {"ignoreNullFields": "true"}) if filters else F.lit("{}")


def matching_scopes(filters: Sequence[str]) -> Column:
    """Return the distinct scope keys for all subsets of a row's ``filters`` columns."""
    subsets = (
        subset
        for size in range(len(filters) + 1)
        for subset in combinations(filters, size)
    )
    return F.array_distinct(F.array(*map(asked_scope, subsets)))
