"""Tests for loading the catalog and the search index. The malformed input files are synthetic."""

import json
import re
from collections import Counter, defaultdict

import pytest

from jobloom.errors import InputError
from jobloom.plans.catalog import indexing
from jobloom.plans.catalog.loading import posting_import, posting_upload
from jobloom.plans.catalog.upkeep import posting_id_repair
from jobloom.sources.index import Answer, Document, FolderIndex, bulk_entry
from jobloom.sources.inputs import read_input
from jobloom.sources.stored import StoredTable
from tests.compare import collect_sorted_rows
from tests.tables import (
    at,
    catalog_row,
    numbered,
    read_lines,
    read_rows,
    read_summary,
    write_lines,
    write_tables,
)

STORED_ROW = catalog_row(
    "a-1",
    title="old",
    company="old",
    location="old",
    description="old",
    source="dummy",
    view_count=7,
)


def read_stored_catalog(spark, out_dir) -> dict:
    return {
        row["id"]: row
        for row in StoredTable(spark, out_dir, "job_catalog")
        .read()
        .toArrow()
        .to_pylist()
    }


def make_stub_index(statuses: dict[str, list[int]]):
    """Build a stub index that returns each ID's status codes in order and raises once they are exhausted."""

    class StubIndex:
        def send(self, batch_id, documents):
            batch_statuses = [statuses[document.id].pop(0) for document in documents]
            return [
                Answer(status, None if status == 200 else f"error_{status}")
                for status in batch_statuses
            ]

    return StubIndex()


@pytest.fixture
def import_dir(spark, tmp_path):
    revisions = [
        {"job_id": "a-1", "position": {"title": f"revision {i}"}} for i in range(300)
    ]
    flat_posting = {
        "id": "b-2",
        "position": "Plain",
        "detail": " text ",
        "skills": ["Go"],
        "recruitment_process": "call",
    }
    write_lines(
        tmp_path / "import/dummy-jobs-2.jsonl",
        [*revisions, [flat_posting, {"id": "untitled"}]],
    )
    write_lines(
        tmp_path / "import/dummy-jobs-1.jsonl",
        [{"job_id": "a-1", "position": "earlier file"}] * 400,
    )
    crawled_jsonl = '{"job_title": "cut\n\n{"job_title": "Crawled", "salary": "much"}\n'
    (tmp_path / "import/scraper-1.jsonl").write_text(crawled_jsonl)
    return write_tables(tmp_path, job_catalog=[STORED_ROW])


def test_import_upserts_postings_from_directory(spark, import_dir, out_dir):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        posting_import(spark, import_dir, out_dir)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    catalog = read_stored_catalog(spark, out_dir)
    updated, flat, [crawled] = catalog.pop("a-1"), catalog.pop("b-2"), catalog.values()
    assert [updated[name] for name in ("title", "company", "description")] == [
        "revision 299",
        None,
        None,
    ]
    assert [updated[name] for name in ("location", "view_count", "created_at")] == [
        "old",
        7,
        at(),
    ]
    assert updated["updated_at"] == flat["created_at"] != at()
    assert [flat[name] for name in ("description", "requirements", "process")] == [
        "text",
        "기술스택: Go",
        "call",
    ]
    assert [crawled[name] for name in ("source", "salary", "url")] == [
        "scraper",
        "much",
        "",
    ]
    expected_summary = {
        "files": 3,
        "parsed": 702,
        "imported": 3,
        "skipped": 1,
        "broken_lines": 1,
        "indexing": "ok",
    }
    assert read_summary(out_dir, "posting_import") == expected_summary
    assert [
        row["line"] for row in read_lines(f"{out_dir}/reports/broken_import_lines")
    ] == ['{"job_title": "cut']
    assert collect_sorted_rows(FolderIndex.under(spark, out_dir).read(spark), "id") == [
        ("a-1",),
        ("b-2",),
    ]


def test_import_commits_despite_index_failure_and_rerun_adds_no_rows(
    spark, import_dir, out_dir
):
    first_run_rows = collect_sorted_rows(
        posting_import(spark, import_dir, out_dir, index=make_stub_index({})),
        "id",
        "title",
    )
    assert read_summary(out_dir, "posting_import")["indexing"] == "failed"
    rerun_df = posting_import(spark, import_dir, out_dir)
    assert collect_sorted_rows(rerun_df, "id", "title", "action") == [
        (*row, "updated") for row in first_run_rows
    ]


def test_upload_accepts_json_arrays_and_objects(spark, tmp_path, out_dir):
    data_dir = write_tables(tmp_path, job_catalog=[STORED_ROW])
    (tmp_path / "upload").mkdir()
    (tmp_path / "upload/broken.json").write_text('{"jobs": [')
    with pytest.raises(InputError, match="1 skipped"):
        posting_upload(spark, data_dir, out_dir)
    revisions = [
        {"job_id": "a-1", "position": {"title": title}} for title in ("z", "last")
    ]
    new_posting = {"job_id": "b-2", "position": {"title": "new"}}
    (tmp_path / "upload/list.json").write_text(
        json.dumps([revisions[0], new_posting, {}])
    )
    (tmp_path / "upload/object.json").write_text(
        json.dumps({"jobs": revisions}, indent=2)
    )
    for expected_action in ("inserted", "updated"):
        uploaded_rows = collect_sorted_rows(
            posting_upload(spark, data_dir, out_dir), "id", "title", "action"
        )
        assert uploaded_rows == [
            ("a-1", "last", "updated"),
            ("b-2", "new", expected_action),
        ]
    assert read_summary(out_dir, "posting_upload") == {"uploaded": 4, "skipped": 2}
    assert read_stored_catalog(spark, out_dir)["b-2"]["source"] == "dummy"


def test_id_repair_replaces_only_placeholder_ids(spark, make_data, out_dir):
    path_unsafe_position = {"job_category": {"mid": "앱/웹" * 99}}
    valid_row = {
        "job_id": "a-1",
        "company": {"id": "c-1", "name": "Acme"},
        "position": path_unsafe_position,
    }
    placeholder_row = {
        "job_id": "job_0-1",
        "company": {"id": "company_0-1", "name": "Acme"},
        "skills": ["Go", None],
    }
    data_dir = make_data(
        postings=numbered(
            "feed_seq", [valid_row, valid_row, placeholder_row, placeholder_row, {}]
        )
    )
    repaired_rows = collect_sorted_rows(posting_id_repair(spark, data_dir, out_dir))
    assert repaired_rows == collect_sorted_rows(
        posting_id_repair(spark, data_dir, out_dir)
    )
    assert repaired_rows[:2] == [
        (feed_seq, "a-1", "a-1", "c-1", False, False) for feed_seq in (1, 2)
    ]
    generated_ids = {value for row in repaired_rows[2:] for value in row[2:4]}
    assert len(generated_ids) == 6
    assert all(
        re.fullmatch(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", value)
        for value in generated_ids
    )

    output_df = read_input(spark, f"{out_dir}/repaired", "postings")
    source_df = read_input(spark, data_dir, "postings")
    assert collect_sorted_rows(
        output_df.select("feed_seq", "job_id", "company.id")
    ) == [(row[0], *row[2:4]) for row in repaired_rows]
    unchanged_columns = ["feed_seq", "company.name", "position", "skills"]
    assert collect_sorted_rows(
        output_df.select(*unchanged_columns)
    ) == collect_sorted_rows(source_df.select(*unchanged_columns))


def test_batches_respect_document_and_byte_limits():
    assert list(indexing.iter_batch_bounds([1, 1, 1, 1, 9, 50, 5, 5], 3, 10)) == [
        (0, 3),
        (3, 2),
        (5, 1),
        (6, 2),
    ]
    assert list(indexing.iter_batch_bounds([], 3, 10)) == []


def test_sends_all_documents_within_batch_limits(spark, sample_dir, out_dir):
    documents_df = indexing.build_search_documents(
        read_input(spark, sample_dir, "job_catalog")
    )
    index = FolderIndex.under(spark, f"{out_dir}/with space")
    send_results = indexing.send_documents(
        documents_df.repartition(3), index, max_documents=8, max_bytes=11_000
    ).toArrow()
    sizes_by_batch = defaultdict(list)
    for batch_id, size in collect_sorted_rows(send_results, "batch_id", "doc_bytes"):
        sizes_by_batch[batch_id].append(size)
    assert all(
        len(sizes) == 1 or (len(sizes) <= 8 and sum(sizes) <= 11_000)
        for sizes in sizes_by_batch.values()
    )
    indexed_sizes = [
        (doc_id, len(bulk_entry(Document(doc_id, body.encode()))))
        for doc_id, body in collect_sorted_rows(index.read(spark))
    ]
    assert indexed_sizes == collect_sorted_rows(send_results, "id", "doc_bytes")
    assert len(indexed_sizes) == len(read_rows(sample_dir, "job_catalog"))


def test_index_reload_overwrites_documents(spark, make_data, out_dir):
    for title in ("first", " second"):
        rows = [
            catalog_row(
                "a", 9000.9, title=title, job_type="", preferred="p\n", source="dummy"
            ),
            catalog_row("b"),
        ]
        loaded_df = indexing.search_index_load(
            spark, make_data(job_catalog=rows), out_dir
        )
    assert collect_sorted_rows(loaded_df, "id", "search_text", "created_text") == [
        ("a", "second p", "2026-03-08T02:30:00")
    ]
    [(_, document)] = collect_sorted_rows(FolderIndex.under(spark, out_dir).read(spark))
    assert (
        json.loads(document).items()
        >= {"title": " second", "search_text": "second p", "company": None}.items()
    )


def test_index_load_retries_only_transient_failures_once(spark, make_data, out_dir):
    statuses = {
        "fine": [200],
        "recovers": [429, 200],
        "stays busy": [503, 504],
        "malformed": [400],
    }
    catalog = [catalog_row(job_id, source="dummy") for job_id in statuses]
    indexing.search_index_load(
        spark, make_data(job_catalog=catalog), out_dir, make_stub_index(statuses)
    )
    assert read_summary(out_dir, "search_index_load") == {"loaded": 2, "failed": 2}
    failures = Counter(
        tuple(row.values())
        for row in read_lines(f"{out_dir}/reports/index_load_failures")
    )
    assert failures == Counter([("error_504", True, 1), ("error_400", False, 1)])


def test_index_load_saves_responses_for_triage_and_reconciliation(spark, make_data):
    statuses = {"fine": [200], "recovers": [429, 200], "malformed": [400]}
    data_dir = make_data(
        job_catalog=[catalog_row(job_id, source="dummy") for job_id in statuses]
    )
    indexing.search_index_load(spark, data_dir, data_dir, make_stub_index(statuses))
    triage_df = indexing.index_failure_triage(spark, data_dir, data_dir).drop(
        "run_date"
    )
    assert collect_sorted_rows(triage_df) == [
        ("error_400", False, 1, 0),
        ("error_429", True, 1, 1),
    ]
    drift_df = indexing.index_catalog_reconciliation(spark, data_dir)
    assert collect_sorted_rows(drift_df, "job_id", "problem") == [
        ("malformed", "missing")
    ]
