"""Import and export tables for the job board and dashboard database. All row I/O runs on the executors."""

import importlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from jobloom.errors import validate_choice
from jobloom.functions.times import timestamp_to_ntz
from jobloom.sources.schemas import INPUT_SCHEMAS
from jobloom.sources.stored import StoredTable

MAX_CONNECTIONS = 16
ROWS_PER_CALL = 5_000

# DB-API driver module for each URL scheme.
_CLIENT_MODULES = {"postgresql": "psycopg", "sqlite": "sqlite3"}


@dataclass(frozen=True)
class Database:
    """A database that tasks access through its DB-API driver, because Spark's JDBC writer cannot upsert."""

    module: str
    address: str

    @classmethod
    def at(cls, url: str) -> "Database":
        """Create an instance from ``postgresql://user@host/name`` or, for local runs, ``sqlite:///path/to/file``."""
        scheme = url.partition("://")[0]
        validate_choice("the kind of database", scheme, _CLIENT_MODULES)
        return cls(_CLIENT_MODULES[scheme], url.removeprefix("sqlite://"))

    def upsert(self, rows: DataFrame, table: str, keys: Sequence[str]) -> None:
        """Upsert ``rows``, which must be unique on ``keys``, into an existing ``table``. Key matching is null-safe.

        Each batch is a single idempotent transaction. Timestamps are written in UTC without a time zone.
        """

        def upsert_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            client = importlib.import_module(self.module)
            placeholder = "?" if client.paramstyle == "qmark" else "%s"
            for batch in batches:
                with closing(client.connect(self.address)) as connection:
                    for statement, values in _build_upsert_statements(
                        batch, table, keys, placeholder
                    ).items():
                        connection.cursor().executemany(statement, values)
                    connection.commit()
            return iter(())

        ts_cols = [
            field.name
            for field in rows.schema
            if isinstance(field.dataType, TimestampType)
        ]
        rows = rows.withColumns(
            {name: timestamp_to_ntz(name) for name in ts_cols}
        ).repartition(MAX_CONNECTIONS, *keys)
        rows.mapInArrow(upsert_partition, rows.schema).write.format("noop").mode(
            "append"
        ).save()


def _build_upsert_statements(
    batch: pa.RecordBatch, table: str, keys: Sequence[str], placeholder: str
) -> dict[str, list[list]]:
    """Map the DELETE statements, then the INSERT, to their parameters. Explicit ``IS NULL`` keeps indexes usable."""
    records = batch.to_pylist()
    statements = defaultdict(list)
    for record in records:
        conditions = [
            f"{key} IS NULL" if record[key] is None else f"{key} = {placeholder}"
            for key in keys
        ]
        values = [record[key] for key in keys if record[key] is not None]
        statements[f"DELETE FROM {table} WHERE {' AND '.join(conditions)}"].append(
            values
        )
    insert = f"INSERT INTO {table} ({', '.join(batch.schema.names)}) VALUES ({', '.join([placeholder] * batch.num_columns)})"
    return statements | {insert: [list(record.values()) for record in records]}


def build_uuid_range_predicates(column: str) -> list[str]:
    """Build predicates that evenly partition a table on a UUID text column. Non-UUID values also match exactly one."""
    bounds = "123456789abcdef"
    inner_ranges = [
        f"{column} >= '{low}' AND {column} < '{high}'" for low, high in pairwise(bounds)
    ]
    return [
        f"{column} < '{bounds[0]}' OR {column} IS NULL",
        *inner_ranges,
        f"{column} >= '{bounds[-1]}'",
    ]


def conform_to_schema(rows: DataFrame, name: str) -> DataFrame:
    """Cast ``rows`` to the schema of input ``name``. Missing columns become null, and JSON-encoded arrays are parsed."""

    def conform_column(field: StructField) -> Column:
        if field.name not in rows.columns:
            return F.lit(None).cast(field.dataType)
        if isinstance(field.dataType, ArrayType) and isinstance(
            rows.schema[field.name].dataType, StringType
        ):
            return F.from_json(field.name, field.dataType)
        return F.col(field.name).cast(field.dataType)

    return rows.select(
        *(
            conform_column(field).alias(field.name)
            for field in StructType.fromDDL(INPUT_SCHEMAS[name])
        )
    )


def table_import(
    spark: SparkSession, out_dir: str, table: str, url: str, name: str, key: str = "id"
) -> DataFrame:
    """Import ``table`` from the database at JDBC ``url`` as the input ``name``, such as job_catalog.

    The table is read in parallel, range-partitioned on its UUID column ``key``.
    """
    validate_choice("name", name, INPUT_SCHEMAS)
    options = {"fetchsize": str(ROWS_PER_CALL), "preferTimestampNTZ": "true"}
    df = spark.read.jdbc(
        url, table, predicates=build_uuid_range_predicates(key), properties=options
    )
    return StoredTable(spark, out_dir, name).replace(conform_to_schema(df, name))


def table_export(spark: SparkSession, out_dir: str, table: str, url: str) -> DataFrame:
    """Export a stored table, such as user_segments, to the database at JDBC ``url``.

    The target table is truncated rather than dropped, which preserves its indexes and grants.
    """
    df = StoredTable(spark, out_dir, table).read()
    options = {
        "truncate": True,
        "numPartitions": MAX_CONNECTIONS,
        "batchsize": ROWS_PER_CALL,
    }
    df.write.save(format="jdbc", mode="overwrite", url=url, dbtable=table, **options)
    return df
