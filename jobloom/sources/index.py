"""Sinks for search documents. A sink is called inside Spark tasks, one batch at a time."""

import json
import time
import urllib.error
import urllib.parse
import urllib.request
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.errors import OptionError
from jobloom.operators.ranking import first_per_group
from jobloom.sources import files


class Document(NamedTuple):
    id: str
    body: bytes


def bulk_entry(document: Document) -> bytes:
    """Serialize a document for a bulk request: an action line followed by the document body."""
    return b"%s\n%s\n" % (
        json.dumps({"index": {"_id": document.id}}).encode(),
        document.body,
    )


class Answer(NamedTuple):
    status: int
    error_type: str | None = None


class IndexSink(Protocol):
    def send(self, batch_id: str, documents: list[Document]) -> list[Answer]:
        """Upsert the documents by id and return one response per document, in order."""


@dataclass(frozen=True)
class FolderIndex:
    """A search index backed by a shared directory: one JSON Lines file per batch, with last-write-wins per id.

    Requires a fully qualified URI, because tasks would resolve a bare path to the executor's local disk.
    """

    uri: str

    @classmethod
    def under(cls, spark: SparkSession, out_dir: str) -> "FolderIndex":
        return cls(files.qualify_path(spark, f"{out_dir}/search_index"))

    def send(self, batch_id: str, documents: list[Document]) -> list[Answer]:
        file_system, index_dir = pyarrow.fs.FileSystem.from_uri(self.uri)
        file_system.create_dir(index_dir)
        file_name = f"{time.time_ns():020d}-{batch_id}.jsonl"
        # Spark ignores files that start with an underscore, so readers never see a partially written batch.
        with file_system.open_output_stream(f"{index_dir}/_{file_name}") as stream:
            stream.write(b"".join(document.body + b"\n" for document in documents))
        file_system.move(f"{index_dir}/_{file_name}", f"{index_dir}/{file_name}")
        return [Answer(200)] * len(documents)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the latest ``document`` for each ``id``."""
        lines = spark.read.text(urllib.parse.unquote(self.uri)).select(
            F.get_json_object("value", "$.id").alias("id"),
            F.col("value").alias("document"),
            "_metadata.file_name",
        )
        return first_per_group(lines, ["id"], [F.desc("file_name")]).drop("file_name")


@dataclass(frozen=True)
class BulkHttpIndex:
    """A sink for the index at ``url`` on a search server that supports the ``_bulk`` API."""

    url: str
    timeout_seconds: float = 120.0

    def send(self, batch_id: str, documents: list[Document]) -> list[Answer]:
        body = b"".join(map(bulk_entry, documents))
        headers = {"Content-Type": "application/x-ndjson", "X-Opaque-Id": batch_id}
        try:
            request = urllib.request.Request(f"{self.url}/_bulk", body, headers)
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                items = [item["index"] for item in json.load(response)["items"]]
        except urllib.error.HTTPError as error:
            return [Answer(error.code, f"http_{error.code}")] * len(documents)
        return [
            Answer(item["status"], (item.get("error") or {}).get("type"))
            for item in items
        ]


def index_at(location: str) -> IndexSink:
    """Return the sink for an ``http(s)`` index URL or a directory URI."""
    scheme = urllib.parse.urlparse(location).scheme
    if not scheme:
        raise OptionError(f"{location!r} has no scheme such as https:// or hdfs://")
    return (
        BulkHttpIndex(location)
        if scheme in ("http", "https")
        else FolderIndex(location)
    )
