"""Bulk load the search index and diagnose failures from the server's responses."""

import time
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobloom.functions.numeric import total
from jobloom.functions.times import format_iso_seconds, utc_now
from jobloom.operators.tasks import run_concurrently
from jobloom.plans.catalog.columns import FEED_SOURCE, TEXT_COLUMNS, search_text
from jobloom.session import resolve_output_dir
from jobloom.sources.index import Document, FolderIndex, IndexSink, bulk_entry
from jobloom.sources.inputs import read_input, read_inputs
from jobloom.sources.outputs import append_json, write_report, write_summary

# Size limits per bulk request, and the HTTP statuses that indicate a transient failure.
MAX_BATCH_DOCUMENTS = 2_000
MAX_BATCH_BYTES = 10 * 1024 * 1024
RETRYABLE_STATUSES = (429, 502, 503, 504)
FIRST_PAUSE_SECONDS = 2.0


def _is_successful() -> Column:
    return F.coalesce(F.col("status").between(200, 299), F.lit(False))


def _is_retryable() -> Column:
    return F.coalesce(F.col("status").isin(*RETRYABLE_STATUSES), F.lit(False))


def _failure_reason() -> Column:
    return F.coalesce("error_type", F.lit("unknown")).alias("reason")


def build_search_documents(catalog: DataFrame) -> DataFrame:
    """Return ``id``, ``search_text``, ``created_text`` and the JSON ``document`` for each catalog row."""
    timestamp_columns = [
        format_iso_seconds(name).alias(name) for name in ("created_at", "updated_at")
    ]
    fields = catalog.select(
        "id",
        *TEXT_COLUMNS,
        "source",
        "url",
        "view_count",
        *timestamp_columns,
        search_text(),
    )
    document = F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).cast("binary")
    return fields.select(
        "id",
        "search_text",
        F.col("created_at").alias("created_text"),
        document.alias("document"),
    )


def iter_batch_bounds(
    sizes: Iterable[int], max_documents: int, max_bytes: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(start, length)`` for consecutive batches within both limits. An oversized document gets its own batch."""
    start = length = batch_bytes = 0
    for size in sizes:
        if length and (length == max_documents or batch_bytes + size > max_bytes):
            yield start, length
            start, length, batch_bytes = start + length, 0, 0
        length = length + 1
        batch_bytes = batch_bytes + size
    if length:
        yield start, length


def _to_documents(batch: pa.RecordBatch) -> list[Document]:
    return list(map(Document, batch["id"].to_pylist(), batch["document"].to_pylist()))


def _send_batch(
    sink: IndexSink, batch_id: str, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Send a batch, retry transient failures once, and replace ``document`` with ``batch_id`` and ``answers``."""
    documents = _to_documents(batch)
    responses = [[response] for response in sink.send(batch_id, documents)]
    retry_indices = [
        i
        for i, [response] in enumerate(responses)
        if response.status in RETRYABLE_STATUSES
    ]
    if retry_indices:
        time.sleep(FIRST_PAUSE_SECONDS)
        for i, response in zip(
            retry_indices,
            sink.send(f"{batch_id}-retry", [documents[i] for i in retry_indices]),
        ):
            responses[i].append(response)
    response_type = pa.struct({"status": pa.int32(), "error_type": pa.string()})
    batch_with_id = batch.drop_columns(["document"]).append_column(
        "batch_id", pa.repeat(batch_id, len(batch))
    )
    return batch_with_id.append_column(
        "answers", pa.array(responses, pa.list_(response_type))
    )


def send_documents(
    documents: DataFrame,
    sink: IndexSink,
    max_documents: int = MAX_BATCH_DOCUMENTS,
    max_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Send ``build_search_documents`` output from the executors; add ``doc_bytes``, ``batch_id`` and ``answers``.

    Every evaluation of the result sends the documents, so materialize it once. Task retries also resend them, which
    is safe because writes are keyed by id and therefore idempotent.
    """
    added_columns_ddl = "doc_bytes long, batch_id string, answers array<struct<status: int, error_type: string>>"
    schema = StructType(
        [*documents.drop("document").schema, *StructType.fromDDL(added_columns_ddl)]
    )

    def send_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for batch_index, record_batch in enumerate(record_batches):
            sizes = [
                len(bulk_entry(document)) for document in _to_documents(record_batch)
            ]
            batch_with_sizes = record_batch.append_column(
                "doc_bytes", pa.array(sizes, pa.int64())
            )
            for start, length in iter_batch_bounds(sizes, max_documents, max_bytes):
                yield _send_batch(
                    sink,
                    f"{partition_id}-{batch_index}-{start}",
                    batch_with_sizes.slice(start, length),
                )

    return documents.mapInArrow(send_partition, schema)


def explode_responses(sent_documents: DataFrame) -> DataFrame:
    """Explode ``send_documents`` output into one row per response, matching the ``index_responses`` input schema."""
    now = utc_now()
    return sent_documents.select(
        "id", F.posexplode("answers").alias("place", "answer")
    ).select(
        F.xxhash64("id", "place", now).alias("response_id"),
        now.cast("date").alias("run_date"),
        F.col("id").alias("job_id"),
        (F.col("place") + 1).alias("attempt"),
        "answer.*",
        now.alias("logged_at"),
    )


def load_index(catalog: DataFrame, sink: IndexSink, out_dir: str) -> DataFrame:
    """Index ``catalog`` rows, log the responses, report failures by reason, and return each document's outcome."""
    spark = catalog.sparkSession
    observation = Observation()
    sent_documents = send_documents(build_search_documents(catalog), sink)
    with_last_response = sent_documents.withColumn(
        "last", F.element_at("answers", -1)
    ).select(*sent_documents.columns, "last.*")
    observed_df = with_last_response.observe(
        observation,
        F.count_if(_is_successful()).alias("loaded"),
        F.count_if(~_is_successful()).alias("failed"),
    )
    # Stage as Parquet so that column pruning lets the two reports skip the text columns.
    observed_df.write.parquet(staging_path := resolve_output_dir(spark, None))
    outcomes = spark.read.schema(with_last_response.schema).parquet(staging_path)
    failures = (
        outcomes.filter(~_is_successful())
        .groupBy(_failure_reason(), _is_retryable().alias("retryable"))
        .count()
    )
    run_concurrently(
        spark,
        lambda: append_json(explode_responses(outcomes), f"{out_dir}/index_responses"),
        lambda: write_report(failures, out_dir, "index_load_failures"),
    )
    write_summary(spark, out_dir, "search_index_load", observation.get)
    return outcomes


def summarize_failures(responses: DataFrame) -> DataFrame:
    """Count first-attempt failures, and how many succeeded on retry, by run date, reason and retryability."""
    document_keys = ["run_date", "job_id"]
    first_attempt_failures = responses.filter(
        (F.col("attempt") == 1) & ~_is_successful()
    )
    failures = first_attempt_failures.groupBy(
        *document_keys, _failure_reason(), _is_retryable().alias("retryable")
    ).count()
    successful_retries = responses.filter((F.col("attempt") > 1) & _is_successful())
    recoveries = successful_retries.select(
        *document_keys, F.lit(True).alias("recovered")
    ).distinct()
    return (
        failures.join(recoveries, document_keys, "left")
        .groupBy("run_date", "reason", "retryable")
        .agg(
            F.sum("count").alias("failure_count"),
            total(F.when(F.col("recovered"), F.col("count"))).alias("recovered_count"),
        )
    )


def find_index_drift(catalog: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the ids that are ``missing`` from the index, ``stale``, or ``orphan`` (indexed but not expected)."""
    expected = catalog.filter(F.col("source") == FEED_SOURCE).select(
        F.col("id").alias("job_id"), "updated_at"
    )
    successes = responses.filter(
        F.col("status").between(200, 299) & F.col("job_id").isNotNull()
    )
    indexed = successes.groupBy("job_id").agg(F.max("logged_at").alias("indexed_at"))
    updated_at = F.col("updated_at")
    indexed_at = F.col("indexed_at")
    drift_type = (
        F.when(indexed_at.isNull(), "missing")
        .when(updated_at.isNull(), "orphan")
        .when(updated_at > indexed_at, "stale")
    )
    drifted = expected.join(indexed, "job_id", "full").filter(drift_type.isNotNull())
    return drifted.select("job_id", drift_type.alias("problem"), updated_at, indexed_at)


def search_index_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    index: IndexSink | None = None,
) -> DataFrame:
    """Load all feed postings in the catalog into the search index, which defaults to a folder under ``out_dir``."""
    out_dir = resolve_output_dir(spark, out_dir)
    feed_postings = read_input(spark, data_dir, "job_catalog").filter(
        F.col("source") == FEED_SOURCE
    )
    outcomes = load_index(
        feed_postings, index or FolderIndex.under(spark, out_dir), out_dir
    )
    return outcomes.select("id", "search_text", "created_text", "batch_id", "doc_bytes")


def index_failure_triage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count indexing failures and retry recoveries by reason, and write a report of the permanently failed ids."""
    responses = read_input(spark, data_dir, "index_responses")
    permanent_failures = responses.filter(~_is_successful() & ~_is_retryable()).select(
        "run_date", "job_id", "status", _failure_reason()
    )
    write_report(
        permanent_failures.distinct(),
        resolve_output_dir(spark, out_dir),
        "permanent_index_failures",
    )
    return summarize_failures(responses)


def index_catalog_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the search index with the catalog to find drift caused by failed loads."""
    return find_index_drift(
        *read_inputs(spark, data_dir, "job_catalog", "index_responses")
    )
