"""Writers for reports and run summaries."""

import json
import logging
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobloom.sources import files

log = logging.getLogger(__name__)

# Write null fields and keep microsecond precision in timestamps.
_JSON_OPTIONS = {
    "ignoreNullFields": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def append_json(df: DataFrame, path: str) -> None:
    """Append ``df`` to a JSON Lines directory."""
    df.write.save(path, "json", "append", **_JSON_OPTIONS)


def write_json(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` as JSON Lines and return the written data."""
    df.write.save(path, "json", "overwrite", **_JSON_OPTIONS)
    return df.sparkSession.read.schema(df.schema).json(path)


def write_report(df: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Overwrite the JSON report ``out_dir/reports/name`` and return it."""
    return write_json(df, f"{out_dir}/reports/{name}")


def write_summary(spark: SparkSession, out_dir: str, job: str, metrics: dict) -> None:
    """Log a run's metrics and write them to ``out_dir/summaries/job.json`` for downstream tasks."""
    text = json.dumps(metrics, ensure_ascii=False, default=str)
    log.info("%s: %s", job, text)
    files.write_text(spark, f"{out_dir}/summaries/{job}.json", text + "\n")


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows. Using Arrow keeps Python workers out of the plan."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
