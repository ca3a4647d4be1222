import random
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from jobloom.llm import bpe
from jobloom.llm.jobs import RANK_FILE, bpe_round_trip, read_table, tokenizer_path
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    get_executed_plan,
    prose,
)


def build_reference_encoder(ranks):
    merges = dict(zip(ranks.tokens.to_pylist(), ranks.ids.tolist()))
    encoding = tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def ranks():
    return bpe.Ranks.read(tokenizer_path(RANK_FILE))


@pytest.fixture(scope="module", params=[RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def encoders(request):
    ranks = bpe.Ranks.read(tokenizer_path(request.param))
    with bpe.SqlTokenizer(ranks) as tokenizer:
        yield tokenizer, build_reference_encoder(ranks)


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.text("aest'l 1.\n\t\x1c\x85  　é한😀", max_size=25), min_size=1, max_size=20
    )
)
def test_token_ids_match_tiktoken(encoders, texts):
    tokenizer, reference_encode = encoders
    ids = tokenizer.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(reference_encode, texts))
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("window, length", [(256, 20_001), (8, 333)])
def test_windowed_encoding_of_long_words_matches_tiktoken(
    encoders, monkeypatch, window, length
):
    monkeypatch.setattr(bpe, "WINDOW_BYTES", window)
    tokenizer, reference_encode = encoders
    random_words = [
        "".join(random.Random(1).choices(alphabet, k=length))
        for alphabet in ("ab", "etaoin", "-=", "0123456789")
    ]
    texts = [
        " " + "a" * length,
        "-" * length,
        " " * length + "x",
        "한글" * length,
        *random_words,
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == list(
        map(reference_encode, texts)
    )


def test_edge_case_texts_round_trip_without_shuffle(spark, ranks):
    texts = [*EDGE_CASE_TEXTS, prose(1, 100_000)]
    decoded = bpe.decode(bpe.encode(documents(spark, texts), ranks), ranks)
    assert "Exchange" not in get_executed_plan(decoded)
    reference_encode = build_reference_encoder(ranks)
    for row, text in zip(collect_by_doc_id(decoded), texts, strict=True):
        assert (row["text"], row["ids"], row["decoded"]) == (
            text,
            reference_encode(text or ""),
            (text or "").encode(),
        )


def test_decode_handles_edge_case_ids(spark, ranks):
    df = spark.createDataFrame(
        enumerate([None, [], [64, None], [64, 99_999], [127]]),
        "doc_id int, ids array<long>",
    )
    assert [row["decoded"] for row in collect_by_doc_id(bpe.decode(df, ranks))] == [
        b"",
        b"",
        None,
        None,
        b"\xc3",
    ]


def test_empty_table(spark, ranks):
    assert bpe.encode(documents(spark, []), ranks, round_trip=True).collect() == []


def test_sample_data_digests_match_reference(spark, sample_dir, ranks):
    reference_encode = build_reference_encoder(ranks)
    expected = []
    for row in collect_by_doc_id(read_table(spark, sample_dir, "documents")):
        ids = reference_encode(row["text"])
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), row["text"])
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert collect_sorted_rows(bpe_round_trip(spark, sample_dir)) == expected
