"""Data quality checks for the event log. They report violations and let the caller decide whether to fail."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.functions.events import APPLY, BOOKMARK, VIEW, count_events, is_event_type
from jobloom.functions.numeric import total
from jobloom.functions.text import is_non_empty
from jobloom.operators.joins import adaptive_lookup_join
from jobloom.session import materialize
from jobloom.sources.inputs import read_input

# Expected bookmarks per view and applies per bookmark, by recommendation flag, and the drift tolerance for each.
EXPECTED_RATES = {True: (0.20, 0.35), False: (0.12, 0.20)}
BOOKMARK_TOLERANCE = 0.03
APPLY_TOLERANCE = 0.05


def _filter_follow_up_events(events: DataFrame, with_view: bool) -> DataFrame:
    """Return the bookmarks and applies with a matching view, or those without one if ``with_view`` is false.

    Only ids are shuffled to find the orphan keys. There are few, so the events can be filtered without a shuffle.
    """
    keyed_events = events.filter(is_event_type(VIEW, BOOKMARK, APPLY)).withColumn(
        "key", F.coalesce("view_id", F.lit(""))
    )
    per_key = keyed_events.groupBy("key").agg(
        F.bool_or(is_event_type(VIEW) & is_non_empty("key")).alias("viewed")
    )
    orphan_keys = materialize(per_key.filter(~F.col("viewed")).select("key"))
    join_type = "left_anti" if with_view else "left_semi"
    follow_up_events = adaptive_lookup_join(
        keyed_events.filter(~is_event_type(VIEW)), orphan_keys, ["key"], join_type
    )
    return follow_up_events.select(
        "event_id", "view_id", "event_type", "user_id", "job_id", "timestamp"
    )


def find_orphan_events(events: DataFrame) -> DataFrame:
    """Return the bookmarks and applies that have no matching view, with a ``reason`` column."""
    reason = F.when(is_non_empty("view_id"), "no_view").otherwise("no_view_id")
    return _filter_follow_up_events(events, with_view=False).withColumn(
        "reason", reason
    )


def count_view_id_violations(events: DataFrame) -> DataFrame:
    """Count the violations of each of the four ``view_id`` invariants."""
    per_view_id = events.groupBy("view_id").agg(
        F.count("*").alias("rows"),
        count_events(VIEW).alias("views"),
        count_events(BOOKMARK).alias("bookmarks"),
        count_events(APPLY).alias("applies"),
    )
    has_view_id = is_non_empty("view_id")
    views = F.col("views")
    applies = F.col("applies")
    checks = per_view_id.agg(
        total(F.when(~has_view_id, F.col("rows"))).alias("view_id_present"),
        total(F.when(has_view_id & (views > 1), views - 1)).alias("one_view_per_id"),
        total(F.when(has_view_id & (views == 0), F.col("bookmarks") + applies)).alias(
            "no_orphans"
        ),
        F.count_if(has_view_id & (applies > 1)).alias("one_apply_per_view"),
    )
    return checks.unpivot([], checks.columns, "check_name", "violations").withColumn(
        "passed", F.col("violations") == 0
    )


def check_rate_drift(
    events: DataFrame, expected_rates: dict[bool, tuple[float, float]] = EXPECTED_RATES
) -> DataFrame:
    """Check that bookmark and apply rates per recommendation flag are within tolerance of ``expected_rates``."""

    def build_drift_check(is_recommended: bool) -> Column:
        views, bookmarks, applies = (
            F.count_if(
                is_event_type(event_type)
                & (F.col("is_ai_recommended") == is_recommended)
            )
            for event_type in (VIEW, BOOKMARK, APPLY)
        )
        bookmark_rate = F.try_divide(bookmarks, views)
        apply_rate = F.try_divide(applies, bookmarks)
        bookmark_drift = F.abs(bookmark_rate - expected_rates[is_recommended][0])
        apply_drift = F.abs(apply_rate - expected_rates[is_recommended][1])
        return F.struct(
            F.lit(is_recommended).alias("is_ai_recommended"),
            views.alias("views"),
            bookmarks.alias("bookmarks"),
            applies.alias("applies"),
            bookmark_rate.alias("bookmark_rate"),
            apply_rate.alias("apply_given_bookmark"),
            F.coalesce(bookmark_drift < BOOKMARK_TOLERANCE, F.lit(False)).alias(
                "bookmark_ok"
            ),
            F.coalesce(apply_drift < APPLY_TOLERANCE, F.lit(True)).alias("apply_ok"),
        )

    return events.agg(
        F.array(*map(build_drift_check, expected_rates)).alias("verdicts")
    ).select(F.inline("verdicts"))


def compute_join_fanout(events: DataFrame) -> DataFrame:
    """Compute the fan-out of joining views to applies, both on view id and on user and posting.

    Row counts are derived without running the joins: a key with v views and a applies would yield ``v * a`` rows.
    """

    def compute_join_stats(
        join_name: str, join_keys: list[str], apply_count: Column
    ) -> DataFrame:
        has_join_keys = F.concat(*join_keys).isNotNull()
        per_key = (
            events.filter(is_event_type(VIEW, APPLY))
            .groupBy(*join_keys)
            .agg(
                count_events(VIEW).alias("key_views"),
                F.when(has_join_keys, apply_count).otherwise(0).alias("matches"),
            )
        )
        return per_key.agg(
            F.lit(join_name).alias("pairing"),
            total("key_views").alias("views"),
            total(F.col("key_views") * F.greatest("matches", F.lit(1))).alias(
                "paired_rows"
            ),
            total(F.when(F.col("matches") > 0, F.col("key_views"))).alias(
                "converted_views"
            ),
        )

    view_id_stats = compute_join_stats(
        "view_id", ["view_id"], F.least(count_events(APPLY), F.lit(1))
    )
    return view_id_stats.unionByName(
        compute_join_stats("user_job", ["user_id", "job_id"], count_events(APPLY))
    ).withColumns(
        {
            "fanout": F.try_divide("paired_rows", "views"),
            "conversion_rate": F.try_divide("converted_views", "views"),
        }
    )


def orphan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bookmarks and applies that have no matching view."""
    return find_orphan_events(read_input(spark, data_dir, "behavior_events"))


def events_with_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bookmarks and applies that have a matching view."""
    return _filter_follow_up_events(
        read_input(spark, data_dir, "behavior_events"), with_view=True
    )


def event_invariant_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the ``view_id`` invariants that the conversion reports rely on."""
    return count_view_id_violations(read_input(spark, data_dir, "behavior_events"))


def conversion_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that bookmark and apply rates are within tolerance of their expected values."""
    return check_rate_drift(read_input(spark, data_dir, "behavior_events"))


def attribution_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much joining on user and posting would inflate conversion compared with joining on view id."""
    return compute_join_fanout(read_input(spark, data_dir, "behavior_events"))
