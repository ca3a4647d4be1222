"""Helpers for tables and files in storage shared by all executors."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from jobloom.session import resolve_output_dir
from jobloom.sources.files import NewFolder


def stored(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``df`` as a new Parquet table. Unlike a checkpoint, it is compressed and supports column pruning."""
    path = path or resolve_output_dir(df.sparkSession, None)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_path(spark: SparkSession) -> Iterator[str]:
    """Yield a path for a temporary table, in a new directory that is deleted on exit."""
    temp_dir = NewFolder(spark, resolve_output_dir(spark, None))
    try:
        yield f"{temp_dir.path}/table"
    finally:
        temp_dir.discard()


def repartition_per_row(df: DataFrame) -> DataFrame:
    """Repartition a materialized file list into as many partitions as rows, since each row is expensive to process."""
    return df.repartition(max(1, df.count()))


@contextmanager
def attempt_file(folder_uri: str, suffix: str) -> Iterator[tuple[str, pa.NativeFile]]:
    """Create a file for the current task attempt and yield its URI and output stream.

    File names are unique per attempt, so a retry never collides with a partial file left by a lost executor. A file
    is considered committed only if its URI appears in the output table that Spark commits for the tasks.
    """
    file_system, folder = pyarrow.fs.FileSystem.from_uri(folder_uri)
    file_system.create_dir(folder)
    name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{suffix}"
    with file_system.open_output_stream(
        f"{folder}/{name}", compression=None, buffer_size=1 << 20
    ) as sink:
        yield f"{folder_uri}/{name}", sink


def open_file(uri: str, memory_map: bool = False) -> pa.NativeFile:
    """Open a file for random access. ``memory_map`` is ignored unless the file system is locally mounted."""
    file_system, path = pyarrow.fs.FileSystem.from_uri(uri)
    if memory_map and isinstance(file_system, pyarrow.fs.LocalFileSystem):
        return pa.memory_map(path)
    return file_system.open_input_file(path)
