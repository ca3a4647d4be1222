"""Job board event types and expressions to filter and count them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values of event_type. Matching is exact, so a misspelt value is treated as a different type.
VIEW = "job_detail_view"
BOOKMARK = "bookmark"
APPLY = "apply_click"
SEARCH = "search"
RECOMMENDATION_SHOWN = "recommendation_shown"


def is_event_type(*event_types: str) -> Column:
    """Return whether the row's ``event_type`` is one of ``event_types``."""
    return F.col("event_type").isin(*event_types)


def count_events(event_type: str) -> Column:
    """Count the rows in a group that have the given event type."""
    return F.count_if(is_event_type(event_type))
