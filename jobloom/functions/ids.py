"""Deterministic, content-based IDs that are stable across reruns and task retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefixes of placeholder IDs left over from feed templates.
PLACEHOLDER_PREFIXES = ("UUID", "xxx")


def stable_id(namespace: str, *parts: Column | str) -> Column:
    """Return the MD5 hash of ``namespace::part::part``, formatted as a UUID."""
    digest = F.md5(F.concat_ws("::", F.lit(namespace), *parts))
    return F.regexp_replace(digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")


def is_placeholder(identifier: Column, entity: str) -> Column:
    """Return whether an ID is null, has no dash, or is a template placeholder such as ``job_001``."""
    prefixes = "|".join((f"{entity}_", *PLACEHOLDER_PREFIXES))
    return (
        identifier.isNull()
        | ~identifier.contains("-")
        | identifier.rlike(f"^(?:{prefixes})")
    )
