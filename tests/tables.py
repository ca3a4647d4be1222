"""Helpers for building small input tables. Columns omitted from a row default to null."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobloom.sources.schemas import INPUT_SCHEMAS

VIEW = "job_detail_view"
BOOKMARK = "bookmark"
APPLY = "apply_click"


def at(seconds: float = 0) -> datetime:
    """Return a naive UTC datetime ``seconds`` after 2026-03-08 00:00, a few hours before DST starts in New York."""
    return datetime(2026, 3, 8) + timedelta(seconds=seconds)


def make_embedding(*values: float) -> list[float]:
    """Build an embedding by zero-padding the given values to 64 dimensions."""
    return [*values] + [0.0] * (64 - len(values))


def event(event_type: str, view_id: str | None, **fields) -> dict:
    base_fields = {
        "event_id": f"{event_type}-{view_id}",
        "event_type": event_type,
        "view_id": view_id,
    }
    return (
        base_fields
        | {"user_id": "u1", "job_id": "a-1", "timestamp": at().isoformat()}
        | fields
    )


def message(
    message_id: int, sent: float, received: float | None = None, **fields
) -> dict:
    """Build a well-formed message row. ``sent`` and ``received`` are offsets in seconds from ``at()``."""
    base_fields = {
        "event_id": f"e{message_id}",
        "timestamp": at(sent).isoformat(),
        "session_id": "s",
        "user_id": "u",
    }
    payload = json.dumps(base_fields | {"event_type": VIEW} | fields)
    return {
        "message_id": message_id,
        "received_at": at(sent if received is None else received),
        "payload": payload,
    }


def catalog_row(job_id: str, created: float = 0, **fields) -> dict:
    return {
        "id": job_id,
        "created_at": at(created),
        "updated_at": at(created),
        "view_count": 0,
    } | fields


def numbered(id_column: str, rows: list[dict]) -> list[dict]:
    return [row | {id_column: row_number} for row_number, row in enumerate(rows, 1)]


def write_tables(data_dir: Path | str, **tables: list[dict]) -> str:
    """Append one Parquet file to each named table under ``data_dir``."""
    for table_name, rows in tables.items():
        table_dir = Path(data_dir, f"{table_name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[table_name]))
        )
        pq.write_table(
            table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_lines(path: Path, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(json.dumps(row, ensure_ascii=False) + "\n" for row in rows),
        encoding="utf-8",
    )


def read_lines(out_dir: str) -> list[dict]:
    """Recursively read JSON Lines records from the Spark part files under ``out_dir``, in path order."""
    part_files = sorted(Path(out_dir).rglob("part-*"))
    return [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_bytes().splitlines()
    ]


def read_summary(out_dir: str, job_name: str) -> dict:
    return json.loads(
        Path(out_dir, "summaries", f"{job_name}.json").read_text(encoding="utf-8")
    )
