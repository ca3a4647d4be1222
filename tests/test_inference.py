"""Tests for jobs that call external models, using stubs. Documents, chat turns and replies are synthetic."""

import json
import re
from pathlib import Path
from uuid import uuid4

import numpy as np
import pytest

from jobloom.plans.inference import prompts
from jobloom.plans.inference.embeddings import (
    posting_model_embedding,
    text_similarity_run,
    text_vector_search,
)
from jobloom.sources.stored import StoredTable
from tests.compare import collect_sorted_rows
from tests.tables import (
    at,
    catalog_row,
    make_embedding,
    numbered,
    read_rows,
    write_tables,
)

LONG_TEXT = "go " * 5_000 + "rust"


def stand_in(reply_fn, calls_dir: Path):
    """Return a stub model that applies ``reply_fn`` to the last message and creates a file in ``calls_dir`` per call."""
    calls_dir.mkdir(exist_ok=True)

    class StubModel:
        name = "stand-in"

        def reply(self, messages, temperature):
            (calls_dir / uuid4().hex).touch()
            return reply_fn(messages[-1]["content"])

    return StubModel()


def document(document_id: str, user_id: str, text: str, **fields) -> dict:
    return dict(
        document_id=document_id,
        user_id=user_id,
        doc_type="resume",
        created_at=at(),
        original_text=text,
        **fields,
    )


def test_grading_deduplicates_prompts_and_retries_only_failures(
    spark, make_data, out_dir, tmp_path
):
    documents = [
        document("a", "surveyed", LONG_TEXT),
        document("b", "surveyed", LONG_TEXT),
        document("c", "unknown", "short"),
        document("d", "unknown", "graded", model_reply='{"total_score": 1}'),
    ]
    surveys = [
        {
            "submission_id": 1,
            "user_id": "surveyed",
            "submitted_at": at(),
            "region": "north",
        }
    ]
    data_dir = make_data(user_documents=documents, survey_submissions=surveys)
    calls_dir = tmp_path / "calls"

    def fail_without_context(prompt):
        if "region: north" not in prompt or not prompt.endswith(LONG_TEXT):
            raise ConnectionError
        return 'Here: {"total_score": 80}'

    def grade(model):
        graded_df = prompts.document_model_grading(spark, data_dir, out_dir, model)
        return [
            row[1:]
            for row in collect_sorted_rows(
                graded_df, "document_id", "reply_status", "total_score"
            )
        ]

    assert grade(None) == [("pending", None)] * 3 + [("recorded", 1)]
    assert grade(stand_in(fail_without_context, calls_dir)) == [
        ("answered", 80)
    ] * 2 + [("failed", None), ("recorded", 1)]
    assert len(list(calls_dir.iterdir())) == 1 + 3
    assert grade(stand_in(lambda _: "{}", calls_dir)) == [("answered", 80)] * 2 + [
        ("answered", 0),
        ("recorded", 1),
    ]
    assert len(list(calls_dir.iterdir())) == 1 + 3 + 1
    stored_df = StoredTable(spark, out_dir, "documents").read()
    assert collect_sorted_rows(stored_df, "document_id", "total_score") == [
        ("a", 80),
        ("b", 80),
        ("c", 0),
        ("d", 1),
    ]


def test_malformed_response_fails_only_its_row(
    spark, make_data, out_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("jobloom.operators.prompting.REPLIES_PER_CORE_AND_COMMIT", 1)
    texts = [
        "no choices",
        "no content",
        *map(str, range(2 * spark.sparkContext.defaultParallelism)),
    ]
    data_dir = make_data(
        user_documents=[document(text, "u", text) for text in texts],
        survey_submissions=[],
    )

    def simulate_malformed_reply(prompt):
        return (
            {}["choices"]
            if prompt.endswith("no choices")
            else None if prompt.endswith("no content") else "{}"
        )

    graded_df = prompts.document_model_grading(
        spark, data_dir, out_dir, stand_in(simulate_malformed_reply, tmp_path / "calls")
    )
    assert collect_sorted_rows(
        graded_df.filter("reply_status != 'answered'"), "document_id"
    ) == [("no choices",), ("no content",)]
    write_ids = {
        path.name.split("-", 2)[2]
        for path in Path(out_dir, "model_replies").glob("part-*")
    }
    assert len(write_ids) == 3


def test_prompts_include_full_resumes_postings_and_questions(spark, make_data):
    grading_reply = '{"total_score": 1, "ai_summary": "short"}'
    data_dir = make_data(
        job_catalog=[catalog_row("a", description="We write compilers")],
        user_documents=[document("d", "u", LONG_TEXT, model_reply=grading_reply)],
        conversations=[
            {"conv_id": 1, "turn": 0, "role": "user", "text": "uh " * 9 + "compilers"}
        ],
    )
    [((_, (_, prompt)),)] = collect_sorted_rows(
        prompts.candidate_model_scoring(spark, data_dir), "messages"
    )
    assert LONG_TEXT in prompt and "We write compilers" in prompt
    assert collect_sorted_rows(
        prompts.chat_model_answers(spark, data_dir), "source_ids"
    ) == [(["a"],)]


def test_candidate_scoring_uses_model_with_cosine_fallback(spark, make_data, tmp_path):
    catalog = [
        catalog_row("a", title="10", embedding=make_embedding(1)),
        catalog_row("b", title="90", embedding=make_embedding(3, 4)),
    ]
    data_dir = make_data(
        job_catalog=catalog,
        user_documents=[document("d", "u", "my resume", embedding=make_embedding(1))],
    )

    def score_by_title(prompt):
        title = re.search(r"title: (\d+)", prompt)[1]
        resume = re.search("my .*", prompt)[0]
        return json.dumps({"match_score": title, "reason": resume})

    columns = ["job_id", "scored_by", "match_score", "reason"]
    model_scores_df = prompts.candidate_model_scoring(
        spark, data_dir, model=stand_in(score_by_title, tmp_path / "calls")
    )
    assert collect_sorted_rows(model_scores_df, *columns) == [
        ("a", "model", 10, "my resume"),
        ("b", "model", 90, "my resume"),
    ]
    cosine_scores_df = prompts.candidate_model_scoring(spark, data_dir)
    assert collect_sorted_rows(cosine_scores_df, *columns) == [
        ("a", "cosine", 100, ""),
        ("b", "cosine", 60, ""),
    ]


def test_recommendations_are_stored_only_when_all_calls_for_user_succeed(
    spark, make_data, out_dir, tmp_path
):
    catalog = [catalog_row(f"job {score}", title=str(score)) for score in range(7)]
    data_dir = make_data(
        job_catalog=catalog,
        user_documents=[
            document(user_id, user_id, user_id) for user_id in ("easy", "hard")
        ],
    )

    def score_by_title(prompt):
        if "hard" in prompt and prompt.endswith("3"):
            raise TimeoutError
        return json.dumps({"match_score": int(prompt[-1])})

    prompts.candidate_model_scoring(
        spark, data_dir, out_dir, stand_in(score_by_title, tmp_path / "calls")
    )
    stored_rows = collect_sorted_rows(
        StoredTable(spark, out_dir, "ai_recommendations").read(),
        "user_id",
        "rank",
        "job_id",
    )
    assert stored_rows == [("easy", rank, f"job {7 - rank}") for rank in range(1, 6)]


def test_extraction_uses_all_visible_text_and_stores_postings(
    spark, make_data, out_dir, tmp_path
):
    base_page = {
        "page_kind": "detail",
        "company_id": 1,
        "url": "opening",
        "fetched_at": at(),
    }
    pages = [
        base_page | {"html": html}
        for html in (f"<p>{LONG_TEXT}</p><nav>menu</nav>", "<br>", None)
    ]
    model = stand_in(
        lambda prompt: json.dumps({"job_title": prompt.split()[-1]}), tmp_path / "calls"
    )
    extracted_df = prompts.page_field_extraction(
        spark, make_data(career_pages=numbered("page_id", pages)), out_dir, model
    )
    assert collect_sorted_rows(extracted_df, "page_id", "parsed", "job_title") == [
        (1, True, "rust")
    ]
    stored_df = StoredTable(spark, out_dir, "scraped_postings").read()
    assert collect_sorted_rows(stored_df, "company_url", "job_title") == [
        ("opening", "rust")
    ]


def test_chat_prompt_contains_postings_then_history_then_question(
    spark, odd_dir, tmp_path
):
    answers_df = prompts.chat_model_answers(
        spark, odd_dir, model=stand_in(str.upper, tmp_path / "calls")
    )
    [(source_ids, (system_message, *turns), reply)] = collect_sorted_rows(
        answers_df, "source_ids", "messages", "model_reply"
    )
    assert (source_ids, reply) == (["a-1", "b-2"], "GO JOBS?")
    assert system_message[0] == "system" and "ID: b-2" in system_message[1]
    assert turns == [
        ("user", "first"),
        ("user", "again"),
        ("user", "again"),
        ("user", "go jobs?"),
    ]


def _encode_protobuf_field(field_number: int, content: bytes | int) -> bytes:
    """Encode a single protobuf field as a varint or length-delimited bytes."""

    def encode_varint(value: int) -> bytes:
        return (
            bytes([value])
            if value < 128
            else bytes([value & 127 | 128]) + encode_varint(value >> 7)
        )

    if isinstance(content, int):
        return encode_varint(field_number << 3) + encode_varint(content)
    return encode_varint(field_number << 3 | 2) + encode_varint(len(content)) + content


def build_lookup_model(embedding_table: np.ndarray) -> bytes:
    """Build a minimal ONNX sentence model: one Gather node that looks up each token ID in ``embedding_table``."""
    node = (
        _encode_protobuf_field(1, b"table")
        + _encode_protobuf_field(1, b"input_ids")
        + _encode_protobuf_field(2, b"tokens")
        + _encode_protobuf_field(4, b"Gather")
    )
    shape = b"".join(_encode_protobuf_field(1, size) for size in embedding_table.shape)
    weights = (
        shape
        + _encode_protobuf_field(2, 1)
        + _encode_protobuf_field(8, b"table")
        + _encode_protobuf_field(9, embedding_table.astype("<f4").tobytes())
    )
    int64_input = _encode_protobuf_field(1, b"input_ids") + _encode_protobuf_field(
        2, _encode_protobuf_field(1, _encode_protobuf_field(1, 7))
    )
    float_output = _encode_protobuf_field(1, b"tokens") + _encode_protobuf_field(
        2, _encode_protobuf_field(1, _encode_protobuf_field(1, 1))
    )
    graph_io = _encode_protobuf_field(11, int64_input) + _encode_protobuf_field(
        12, float_output
    )
    graph = (
        _encode_protobuf_field(1, node)
        + _encode_protobuf_field(2, b"lookup")
        + _encode_protobuf_field(5, weights)
        + graph_io
    )
    return (
        _encode_protobuf_field(1, 8)
        + _encode_protobuf_field(7, graph)
        + _encode_protobuf_field(8, _encode_protobuf_field(2, 13))
    )


@pytest.fixture
def texts_dir(make_data):
    return make_data(
        job_catalog=[
            catalog_row("go", title="go"),
            catalog_row("rust", title="rust"),
            catalog_row("blank"),
        ],
        survey_submissions=[
            {
                "submission_id": 1,
                "user_id": "u",
                "submitted_at": at(),
                "job_type": "rust",
            }
        ],
        user_documents=[document("d", "u", "go " * 300 + "rust " * 400)],
    )


@pytest.fixture
def sentence_model(tmp_path):
    pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel(
            {"[PAD]": 0, "[CLS]": 1, "go": 2, "rust": 3}, "[PAD]"
        )
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.post_processor = tokenizers.processors.TemplateProcessing(
        "[CLS] $A", special_tokens=[("[CLS]", 1)]
    )
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "model.onnx").write_bytes(
        build_lookup_model(np.array([[9, 9], [0, 0], [1, 0], [0, 1]]))
    )
    return str(tmp_path)


def test_sentence_model_embeds_long_texts_without_truncation(
    spark, texts_dir, sentence_model
):
    vectors = dict(
        collect_sorted_rows(
            posting_model_embedding(spark, texts_dir, sentence_model=sentence_model),
            "id",
            "vector",
        )
    )
    assert vectors == {
        "go": [1, 0],
        "rust": [0, 1],
        "blank": None,
        "u": [0, 1],
        "d": pytest.approx([0.6, 0.8]),
    }


def test_embeddings_are_cached_per_text_until_model_changes(
    spark, texts_dir, out_dir, sentence_model
):
    def embed():
        vectors = dict(
            collect_sorted_rows(
                posting_model_embedding(spark, texts_dir, out_dir, sentence_model),
                "id",
                "vector",
            )
        )
        return vectors["go"], spark.read.parquet(f"{out_dir}/model_vectors").count()

    assert embed() == ([1, 0], 4)
    write_tables(
        texts_dir,
        job_catalog=[
            catalog_row("repost", title="go"),
            catalog_row("new", title="go rust"),
        ],
    )
    assert embed() == ([1, 0], 5)
    Path(sentence_model, "model.onnx").write_bytes(
        build_lookup_model(np.array([[9, 9], [0, 0], [0, 1], [1, 0]]))
    )
    assert embed() == ([0, 1], 10)


@pytest.mark.parametrize(
    "data, recall", [("sample_dir", 1), ("odd_dir", 1), ("large_sample_dir", 0.9)]
)
def test_similarity_run_stores_nearest_neighbours_of_its_embeddings(
    spark, request, out_dir, data, recall
):
    summary_df = text_similarity_run(
        spark, request.getfixturevalue(data), out_dir, recommended=3, recall=recall
    )
    embeddings_df = StoredTable(spark, out_dir, "text_embeddings").read().dropna()
    postings, users = (
        collect_sorted_rows(
            embeddings_df.filter(embeddings_df.kind == kind), "id", "vector"
        )
        for kind in ("posting", "survey")
    )

    def iter_exact_neighbours(queries, k):
        matrices = [
            np.array([vector for _, vector in rows]) for rows in (queries, postings)
        ]
        query_matrix, posting_matrix = (
            matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
            for matrix in matrices
        )
        for (query_id, _), scores in zip(
            queries, np.round(query_matrix @ posting_matrix.T, 6)
        ):
            top_hits = [
                (query_id, postings[index][0], scores[index])
                for index in np.argsort(-scores, kind="stable")[: k + 1]
            ]
            yield from [hit for hit in top_hits if hit[1] != query_id][:k]

    expected = {
        ("job_relations", "job_id", "related_job_id", "similarity_score"): {
            hit for hit in iter_exact_neighbours(postings, 5) if hit[2] > 0
        },
        ("survey_recommendations", "user_id", "job_id", "match_score"): set(
            iter_exact_neighbours(users, 3)
        ),
    }
    for (table, *columns), expected_pairs in expected.items():
        actual = collect_sorted_rows(
            StoredTable(spark, out_dir, table).read(), *columns
        )
        assert (table, len(actual)) in collect_sorted_rows(
            summary_df, "table_name", "row_count"
        )
        assert (
            set(actual) == expected_pairs
            if recall == 1
            else len(expected_pairs.intersection(actual)) >= 0.88 * len(expected_pairs)
        )


def test_all_texts_share_catalog_vector_space_without_model(spark, texts_dir):
    vectors = dict(
        collect_sorted_rows(posting_model_embedding(spark, texts_dir), "id", "vector")
    )
    assert vectors["u"] == vectors["rust"]
    assert (
        np.dot(vectors["d"], vectors["rust"])
        > np.dot(vectors["d"], vectors["go"])
        > 0.5
    )


def test_text_search_ranks_by_cosine_similarity_of_stored_vectors(
    spark, sample_dir, make_data
):
    catalog = read_rows(sample_dir, "job_catalog")
    query_text = " ".join(row["title"] for row in catalog[:3])
    data_dir = make_data(
        job_catalog=catalog,
        search_queries=[
            {"query_id": 1, "query_text": query_text},
            {"query_id": 2, "query_text": "?"},
            {"query_id": 3},
        ],
        survey_submissions=[
            {
                "submission_id": 1,
                "user_id": "asker",
                "submitted_at": at(),
                "job_type": query_text,
            }
        ],
        user_documents=[],
    )
    vectors = dict(
        collect_sorted_rows(posting_model_embedding(spark, data_dir), "id", "vector")
    )
    query_vector = vectors.pop("asker")
    expected_ids = sorted(
        vectors,
        key=lambda job_id: (-round(np.dot(query_vector, vectors[job_id]), 6), job_id),
    )[:10]
    hits = collect_sorted_rows(
        text_vector_search(spark, data_dir), "query_id", "rank", "job_id"
    )
    assert hits == [(1, rank, job_id) for rank, job_id in enumerate(expected_ids, 1)]
