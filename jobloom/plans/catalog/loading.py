"""Load postings into the stored catalog from the import folder or from uploaded feed files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.errors import InputError
from jobloom.functions.numeric import total
from jobloom.functions.times import utc_now
from jobloom.operators.joins import choose_join_strategy
from jobloom.operators.merge import upsert
from jobloom.operators.ranking import first_per_group
from jobloom.operators.tasks import run_concurrently
from jobloom.plans.catalog.columns import FEED_SOURCE
from jobloom.plans.catalog.indexing import load_index
from jobloom.plans.catalog.normalize import normalize_feed
from jobloom.plans.catalog.records import (
    BROKEN,
    compute_file_stats,
    is_kind,
    parse_line_records,
    normalize_records,
)
from jobloom.session import materialize, resolve_output_dir
from jobloom.sources.index import FolderIndex, IndexSink
from jobloom.sources.inputs import (
    read_current_catalog,
    read_import_lines,
    read_input,
    read_upload_feed,
)
from jobloom.sources.outputs import write_report, write_summary
from jobloom.sources.stored import StoredTable

log = logging.getLogger(__name__)

# The only columns that an upsert may update on an existing posting.
REFRESHED_COLUMNS = ("title", "company", "description", "requirements", "updated_at")


def upsert_catalog(postings: DataFrame, data_dir: str, out_dir: str) -> DataFrame:
    """Upsert normalized ``postings`` (unique by id) and return the changed rows with the ``action`` taken on each.

    The initial load writes the full catalog. Later loads write only the changed rows.
    """
    spark, now = postings.sparkSession, utc_now()
    table = StoredTable(spark, out_dir, "job_catalog")
    existing = read_current_catalog(spark, data_dir, out_dir)
    incoming = postings.withColumns(
        {
            "created_at": now,
            "updated_at": now,
            "embedding": F.lit(None).cast("array<float>"),
        }
    )
    incoming = materialize(incoming)
    incoming_ids = incoming.select("id").hint(
        choose_join_strategy(incoming.select("id"))
    )
    changed = materialize(
        upsert(
            existing.join(incoming_ids, "id", "left_semi"),
            incoming,
            ["id"],
            REFRESHED_COLUMNS,
        )
    )
    if table.exists():
        table.update(changed.drop("action"), "id")
    else:
        table.replace(
            changed.drop("action").unionByName(
                existing.join(incoming_ids, "id", "left_anti")
            )
        )
    return changed


def _read_catalog_with_actions(changed: DataFrame, out_dir: str) -> DataFrame:
    """Read the stored catalog and add each posting's ``action`` from ``changed``, defaulting to ``kept``."""
    catalog = read_input(changed.sparkSession, out_dir, "job_catalog")
    return catalog.join(changed.select("id", "action"), "id", "left").fillna(
        {"action": "kept"}
    )


def _index_feed_postings(changed: DataFrame, index: IndexSink, out_dir: str) -> str:
    """Index this load's feed postings. The catalog is already written, so failures are reported, not raised."""
    try:
        load_index(changed.filter(F.col("source") == FEED_SOURCE), index, out_dir)
    except Exception:
        log.exception(
            "The import is stored, but indexing failed; run search_index_load to catch up"
        )
        return "failed"
    return "ok"


def _compute_import_stats(records: DataFrame) -> dict[str, int]:
    stats = compute_file_stats(records, F.col("posting.title")).agg(
        F.count("*").alias("files"),
        total(F.col("dummy_records") + F.col("scraper_records")).alias("parsed"),
        total("skipped_records").alias("skipped"),
        total("broken_lines").alias("broken_lines"),
    )
    return stats.first().asDict()


def posting_import(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    index: IndexSink | None = None,
) -> DataFrame:
    """Import the folder of feed and crawler files into the catalog, and index the feed postings.

    Malformed lines are written to a report and records without a title are skipped. Records are deduplicated
    by id, keeping the last one in file name and line order.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    records = materialize(
        normalize_records(parse_line_records(read_import_lines(spark, data_dir)))
    )
    valid_records = records.filter(F.col("posting.title").isNotNull())
    latest_first = [F.desc("file_name"), F.desc("line_id"), F.desc("record_no")]
    latest = first_per_group(valid_records, ["posting.id"], latest_first).select(
        "posting.*"
    )
    malformed_lines = records.filter(is_kind(BROKEN)).select("file_name", "line")
    changed, stats, _ = run_concurrently(
        spark,
        lambda: upsert_catalog(latest, data_dir, out_dir),
        lambda: _compute_import_stats(records),
        lambda: write_report(malformed_lines, out_dir, "broken_import_lines"),
    )
    stats["imported"] = changed.count()
    stats["indexing"] = _index_feed_postings(
        changed, index or FolderIndex.under(spark, out_dir), out_dir
    )
    write_summary(spark, out_dir, "posting_import", stats)
    return _read_catalog_with_actions(changed, out_dir).select(
        "id", "title", "company", "source", "action"
    )


def upload_postings(feed: DataFrame, data_dir: str, out_dir: str) -> DataFrame:
    """Upsert nested ``feed`` postings and return the full catalog with each posting's ``action``."""
    spark = feed.sparkSession
    postings = materialize(normalize_feed(feed))
    row_count, valid_count = postings.agg(F.count("*"), F.count("title")).first()
    write_summary(
        spark,
        out_dir,
        "posting_upload",
        {"uploaded": valid_count, "skipped": row_count - valid_count},
    )
    if not valid_count:
        raise InputError(
            f"No posting with a title to upload from {data_dir}; {row_count} skipped"
        )
    latest = first_per_group(
        postings.filter(F.col("title").isNotNull()), ["id"], [F.desc("feed_seq")]
    )
    return _read_catalog_with_actions(
        upsert_catalog(latest, data_dir, out_dir), out_dir
    )


def posting_upload(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert uploaded feed postings into the catalog, skipping untitled rows and keeping the latest revision per id."""
    catalog = upload_postings(
        read_upload_feed(spark, data_dir), data_dir, resolve_output_dir(spark, out_dir)
    )
    return catalog.select(
        "id", "title", "company", "location", "description", "view_count", "action"
    )
