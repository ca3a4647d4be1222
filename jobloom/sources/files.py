"""File operations built on the Hadoop FileSystem API, so they work on any URI that Spark can read."""

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, using Spark's default scheme and host if it has none."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match ``pattern``."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches ``pattern``."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def get_total_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size of all files at or under the paths that match ``pattern``."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    matches = file_system.globStatus(hadoop_path) or ()
    return sum(
        file_system.getContentSummary(status.getPath()).getLength()
        for status in matches
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to a path that does not exist yet."""
    file_system, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


class NewFolder:
    """A directory newly created by this process. Only directories created this way can be deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._file_system, self._located = _get_filesystem_and_path(spark, path)
        if self._file_system.exists(self._located):
            raise FileExistsError(path)
        self._file_system.mkdirs(self._located)

    def discard(self) -> None:
        self._file_system.delete(self._located, True)
