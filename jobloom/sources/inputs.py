"""Locate and read the input datasets in a data directory.

An input called ``name`` resolves to the first of these that exists:

* the stored table ``tables/name``, which is how one job's output becomes the next job's input;
* Parquet in ``name.parquet``;
* JSON Lines in ``name.jsonl`` or in the directory ``name``.

The event log and the posting feed also include their daily JSON Lines files, and the event log includes the ingest
job's output directory. Any of these additional sources that exist are unioned into the input.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from jobloom.errors import InputError
from jobloom.functions.json_values import (
    as_boolean,
    as_int,
    as_number,
    as_string,
    is_object,
    get_path,
)
from jobloom.operators.parsing import with_parsed_json
from jobloom.session import resolve_output_dir
from jobloom.sources import files
from jobloom.sources.schemas import CLIENT_FIELD_NAMES, INPUT_SCHEMAS, POSTINGS
from jobloom.sources.stored import StoredTable

EVENT_LOG = "behavior_events"

# Naming convention for the daily JSON Lines files of the event log and the posting feed.
DAILY_FILE_PREFIXES = {EVENT_LOG: "user-events-", "postings": "dummy-jobs-"}
DAILY_FILE_SUFFIX = ".jsonl"

# The directory of ingested events, and the values of its partition column ``outcome``.
INGESTED_LOG = "event_log"
STORED, QUARANTINED = "stored", "quarantined"

TABLE = "table"
PARQUET = "parquet"
JSON = "json"
INGESTED = "ingested"

_STRICT_READERS = {
    "string": as_string,
    "boolean": as_boolean,
    "double": as_number,
    "integer": as_int,
}


class Source(NamedTuple):
    """A set of files of one ``kind``. ``both_spellings`` also accepts the web client's field names as aliases."""

    kind: str
    path: str
    both_spellings: bool = False


class SharedInput(NamedTuple):
    rows: DataFrame
    row_count: int
    broken_lines: int


def _read_json_lines(reader, path: str, schema: StructType) -> DataFrame:
    # Spark disallows queries that reference only the corrupt-record column, so pair it with an always-null column.
    read_schema = (
        StructType(list(schema)).add("_line", "string").add("_nothing", "string")
    )
    df = reader.json(path, read_schema, columnNameOfCorruptRecord="_line")
    # The corrupt-record column also captures valid JSON objects that only have a type mismatch.
    corrupt_record = F.coalesce("_line", "_nothing")
    return df.withColumn(
        "_broken",
        corrupt_record.isNotNull() & F.json_object_keys(corrupt_record).isNull(),
    )


def _read_ingested_lines(reader, path: str, schema: StructType) -> DataFrame:
    """Read ingested events. They come from clients, so values of the wrong type become null rather than being cast."""
    lines = reader.load(path, "text", "value string, outcome string, log_date string")
    line = F.col("_line")
    parsers = {
        field.name: _STRICT_READERS[field.dataType.typeName()] for field in schema
    }
    fields = [
        parse(get_path(line, name)).alias(name) for name, parse in parsers.items()
    ]
    parsed_df = with_parsed_json(
        lines.filter(F.col("outcome") == STORED), "_line", F.col("value")
    )
    return parsed_df.select(
        *fields, (~is_object(line).eqNullSafe(True)).alias("_broken")
    )


@dataclass(frozen=True)
class Input:
    """An input dataset with a declared schema, backed by one or more sources."""

    spark: SparkSession
    name: str
    sources: tuple[Source, ...]

    def __str__(self) -> str:
        return ", ".join(source.path for source in self.sources)

    def _load(self, reader, source: Source) -> DataFrame:
        """Load the declared columns, plus a ``_broken`` flag for lines that are not JSON objects."""
        schema = StructType.fromDDL(INPUT_SCHEMAS[self.name])
        columns = {name: F.col(name) for name in schema.names}
        for client_field, name in (
            CLIENT_FIELD_NAMES.items() if source.both_spellings else ()
        ):
            schema.add(client_field, schema[name].dataType)
            columns[name] = F.coalesce(name, client_field).alias(name)
        if source.kind in (JSON, INGESTED):
            df = (_read_json_lines if source.kind == JSON else _read_ingested_lines)(
                reader, source.path, schema
            )
            return df.select(*columns.values(), "_broken")
        if source.kind == TABLE:
            df = StoredTable(self.spark, source.path, self.name).read(
                reader.schema(schema)
            )
        else:
            df = reader.schema(schema).parquet(source.path)
        return df.select(*columns.values(), F.lit(False).alias("_broken"))

    def _all_lines(self) -> DataFrame:
        return reduce(
            DataFrame.union,
            (self._load(self.spark.read, source) for source in self.sources),
        )

    def read(self) -> DataFrame:
        """Read the input with exactly the declared columns, dropping lines that are not JSON objects."""
        return _drop_corrupt_records(self._all_lines())

    def read_required(self) -> DataFrame:
        """Like ``read``, but raise ``InputError`` if the input is empty."""
        df = self.read()
        if df.isEmpty():
            raise InputError(f"{self.name} has no rows: {self}")
        return df

    def read_stream(self, batch_bytes: int | None = None) -> DataFrame:
        """Stream the input, including files added later, in micro-batches of about ``batch_bytes``."""

        def stream_source(source: Source) -> DataFrame:
            if not files.exists(self.spark, f"{source.path}/*"):
                # The file source requires a directory or a glob; braces turn a single file name into a glob.
                parent_dir, _, file_name = source.path.rpartition("/")
                source = source._replace(path=f"{parent_dir}/{{{file_name}}}")
            rate_limit = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
            return self._load(self.spark.readStream.options(**rate_limit), source)

        return _drop_corrupt_records(
            reduce(DataFrame.union, map(stream_source, self.sources))
        )

    @contextmanager
    def shared(
        self, transform: Callable[[DataFrame], DataFrame]
    ) -> Iterator[SharedInput]:
        """Yield the transformed input and its counts for reuse. Parquet is read in place; JSON is parsed once.

        Parsed rows are staged as Parquet on shared storage rather than cached, so each consumer benefits from
        column pruning and the data survives executor loss. Most of a log's bytes are random ids, which
        Zstandard compresses by half and the default codec does not compress at all.
        """
        if all(source.kind in (TABLE, PARQUET) for source in self.sources):
            df = transform(self.read())
            yield SharedInput(df, df.count(), 0)
            return
        observation = Observation()
        is_corrupt = F.col("_broken")
        metrics = F.count_if(~is_corrupt).alias("row_count"), F.count_if(
            is_corrupt
        ).alias("broken_lines")
        df = transform(
            _drop_corrupt_records(self._all_lines().observe(observation, *metrics))
        )
        staging_dir = files.NewFolder(self.spark, resolve_output_dir(self.spark, None))
        try:
            df.write.mode("append").parquet(staging_dir.path, compression="zstd")
            yield SharedInput(
                self.spark.read.schema(df.schema).parquet(staging_dir.path),
                **observation.get,
            )
        finally:
            staging_dir.discard()

    def has_field(self, field: str) -> bool:
        """Return whether any file contains ``field``. The declared schema would mask a missing field as nulls."""

        def source_has_field(source: Source) -> bool:
            if source.kind == TABLE:
                return (
                    field
                    in StoredTable(self.spark, source.path, self.name).read().columns
                )
            if source.kind == PARQUET:
                return field in self.spark.read.parquet(source.path).columns
            lines = self.spark.read.text(source.path).filter(
                F.col("value").contains(field)
            )
            return not lines.filter(
                F.array_contains(F.json_object_keys("value"), field)
            ).isEmpty()

        return any(map(source_has_field, self.sources))


def _drop_corrupt_records(df: DataFrame) -> DataFrame:
    return df.filter(~F.col("_broken")).drop("_broken")


def find_sources(spark: SparkSession, data_dir: str, name: str) -> tuple[Source, ...]:
    """Return all sources of an input, or an empty tuple if there are none."""
    base_path = f"{data_dir}/{name}"
    is_event_log = name == EVENT_LOG
    sources = []
    if StoredTable(spark, data_dir, name).exists():
        sources.append(Source(TABLE, data_dir))
    elif files.exists(spark, f"{base_path}.parquet"):
        sources.append(Source(PARQUET, f"{base_path}.parquet"))
    elif files.exists(spark, f"{base_path}.jsonl"):
        sources.append(Source(JSON, f"{base_path}.jsonl", is_event_log))
    elif files.exists(spark, f"{base_path}/[!_.]*"):
        sources.append(Source(JSON, base_path, is_event_log))
    if name in DAILY_FILE_PREFIXES and files.exists(
        spark, get_daily_file_pattern(data_dir, name)
    ):
        sources.append(
            Source(JSON, get_daily_file_pattern(data_dir, name), is_event_log)
        )
    return (
        *sources,
        *(find_ingested_log_sources(spark, data_dir) if is_event_log else ()),
    )


def find_ingested_log_sources(spark: SparkSession, base_dir: str) -> tuple[Source, ...]:
    """Return the sources for events that the ingest job has stored under ``base_dir``, if any."""
    path = f"{base_dir}/{INGESTED_LOG}"
    return (
        (Source(INGESTED, path, both_spellings=True),)
        if files.exists(spark, f"{path}/outcome={STORED}")
        else ()
    )


def find_input(spark: SparkSession, data_dir: str, name: str) -> Input:
    """Locate an input, raising ``InputError`` if it has no sources."""
    sources = find_sources(spark, data_dir, name)
    if not sources:
        raise InputError(f"No file of {name} in {data_dir}")
    return Input(spark, name, sources)


def get_daily_file_pattern(data_dir: str, name: str) -> str:
    """Return the glob pattern for the daily files of the event log or the posting feed."""
    return f"{data_dir}/{DAILY_FILE_PREFIXES[name]}*{DAILY_FILE_SUFFIX}"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input with its declared schema."""
    return find_input(spark, data_dir, name).read()


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several inputs."""
    return [read_input(spark, data_dir, name) for name in names]


def read_current_catalog(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Read the catalog stored under ``out_dir``, falling back to ``data_dir`` before the initial load."""
    is_stored = StoredTable(spark, out_dir, "job_catalog").exists()
    return read_input(spark, out_dir if is_stored else data_dir, "job_catalog")


def _url_decode(name: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name)


def read_import_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw import lines as ``file_name``, ``line`` and a ``line_id`` that orders the lines within each file.

    Reads the JSON Lines files in ``data_dir/import``, falling back to the input ``posting_lines`` if that directory
    is missing. A large file may be delivered as part files in a ``file_name=<name>`` subdirectory.
    """
    if not files.exists(spark, f"{data_dir}/import"):
        return read_input(spark, data_dir, "posting_lines")
    lines = spark.read.text(
        f"{data_dir}/import",
        lineSep="\n",
        pathGlobFilter="{*.jsonl,part-*}",
        recursiveFileLookup=True,
    )
    # The subdirectory name is URL-encoded twice: once as a partition value and again as part of the URI.
    subdir = _url_decode(
        _url_decode(
            F.regexp_substr(
                "_metadata.file_path", F.lit("(?<=/file_name=)[^/]*(?=/[^/]*$)")
            )
        )
    )
    name = F.coalesce(
        F.replace(subdir, F.lit("__HIVE_DEFAULT_PARTITION__")),
        _url_decode(F.col("_metadata.file_name")),
    )
    line_id = F.struct(
        "_metadata.file_name",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    return lines.select(
        line_id.alias("line_id"), name.alias("file_name"), F.col("value").alias("line")
    )


def read_upload_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the postings to upload from the JSON files in ``data_dir/upload``, or from the feed if it is missing.

    Each file contains an array of postings, either at the top level or under ``jobs``. A malformed file yields
    one all-null row, so it is counted as skipped. ``feed_seq`` becomes a struct that adds the file name and the
    position within the file, so postings without a sequence number can still be ordered.
    """
    if not files.exists(spark, f"{data_dir}/upload"):
        return read_input(spark, data_dir, "postings")
    schema = StructType.fromDDL(POSTINGS)
    read_schema = StructType(list(schema)).add("jobs", ArrayType(schema))
    documents = spark.read.schema(read_schema).json(
        f"{data_dir}/upload", multiLine=True
    )
    indexed = documents.select(
        "*", "_metadata.file_name", F.monotonically_increasing_id().alias("row")
    )
    exploded = indexed.select(
        "file_name",
        "row",
        F.posexplode(F.coalesce("jobs", F.array(F.struct(*schema.names)))),
    )
    posting = F.col("col").withField(
        "feed_seq", F.struct("col.feed_seq", "file_name", "row", "pos")
    )
    return exploded.select(posting.alias("posting")).select("posting.*")
