import pickle
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from jobloom.llm.jobs import (
    TOKENIZER_FILE,
    read_table,
    token_file_index,
    tokenizer_path,
)
from jobloom.llm.token_files import (
    TokenFileLayout,
    TokenCorpus,
    TokenFile,
    index_token_files,
    write_token_files,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, documents, prose

SMALL_LAYOUT = TokenFileLayout(sequence_length=16, batch_sequences=3, file_tokens=500)


def encode_with_reference_tokenizer(texts, tokenizer_file=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_file))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


def expected_index(encoded_docs):
    offsets = np.cumsum([0, *map(len, encoded_docs)]).tolist()
    return [
        (n, offsets[n], len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for n, token_ids in enumerate(encoded_docs)
    ]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_files_match_reference_tokenizer_in_doc_id_order(spark, out_dir, name):
    texts = [
        *EDGE_CASE_TEXTS,
        "! the end id is also a token !",
        prose(1, 40_000),
        *(prose(n, n) for n in range(60)),
    ]
    docs_df = documents(spark, texts[::-1], ids=list(range(len(texts)))[::-1])
    manifest_df = write_token_files(
        docs_df, tokenizer_path(name), out_dir, 3, SMALL_LAYOUT
    )
    assert manifest_df.count() > 3
    assert collect_sorted_rows(index_token_files(spark, out_dir)) == expected_index(
        encode_with_reference_tokenizer(texts, name)
    )


def test_sample_data_round_trips(spark, sample_dir):
    texts = [
        row["text"]
        for row in collect_by_doc_id(read_table(spark, sample_dir, "documents"))
    ]
    assert collect_sorted_rows(token_file_index(spark, sample_dir)) == expected_index(
        encode_with_reference_tokenizer(texts)
    )


def test_sequences_and_masks_are_zero_copy_views(spark, out_dir):
    texts = [prose(n, 20) for n in range(5)]
    (entry,) = write_token_files(
        documents(spark, texts),
        tokenizer_path(TOKENIZER_FILE),
        out_dir,
        1,
        SMALL_LAYOUT,
    ).collect()
    baseline_bytes = pa.total_allocated_bytes()
    token_file = TokenFile(entry.file)
    sequences = [token_file[index] for index in range(len(token_file))]
    assert pa.total_allocated_bytes() <= baseline_bytes

    encoded_docs = encode_with_reference_tokenizer(texts)
    token_ids, attention_mask, doc_end_mask = (
        np.concatenate([sequence[field] for sequence in sequences])
        for field in range(3)
    )
    assert len(token_file) == entry.n_sequences and {
        len(sequence.input_ids) for sequence in sequences
    } == {16}
    assert (
        token_ids[attention_mask].tolist() == sum(encoded_docs, [])
        and not attention_mask[entry.n_tokens :].any()
    )
    assert (np.flatnonzero(doc_end_mask) + 1).tolist() == np.cumsum(
        list(map(len, encoded_docs))
    ).tolist()
    assert token_file[-1].doc_ids[-1] == 4
    with pytest.raises(IndexError):
        token_file[len(token_file)]


def test_corpus_supports_random_access_across_files(spark, out_dir):
    texts = [prose(n, 40) for n in range(30)]
    assert (
        write_token_files(
            documents(spark, texts),
            tokenizer_path(TOKENIZER_FILE),
            out_dir,
            3,
            SMALL_LAYOUT,
        ).count()
        > 3
    )
    corpus = TokenCorpus(out_dir, open_files=2)
    pickled_before_reads = pickle.dumps(corpus)
    sequences_by_index = {
        index: corpus[index]
        for index in np.random.default_rng(0).permutation(len(corpus))
    }
    assert pickle.dumps(corpus) == pickled_before_reads
    for sequences in (
        map(sequences_by_index.get, range(len(corpus))),
        pickle.loads(pickled_before_reads),
    ):
        token_ids = [
            sequence.input_ids[np.array(sequence.attention_mask)]
            for sequence in sequences
        ]
        assert np.concatenate(token_ids).tolist() == sum(
            encode_with_reference_tokenizer(texts), []
        )
    assert corpus[-1].doc_ids[-1] == 29


def test_writes_duplicate_and_null_ids_and_ignores_files_not_in_manifest(
    spark, out_dir
):
    docs_df = documents(spark, ["a", "b", "b", "c"], ids=[None, 7, 7, -1])
    write_token_files(docs_df, tokenizer_path(TOKENIZER_FILE), out_dir, 4)
    Path(out_dir, "data", "000000-lost-attempt.arrows").write_bytes(b"half a file")
    index = collect_by_doc_id(index_token_files(spark, out_dir))
    assert sorted((row["start"], row["doc_id"]) for row in index) == [
        (0, -1),
        (2, 7),
        (4, 7),
        (6, None),
    ]


def test_empty_table(spark, out_dir):
    write_token_files(documents(spark, []), tokenizer_path(TOKENIZER_FILE), out_dir, 2)
    assert index_token_files(spark, out_dir).collect() == []
    assert list(TokenCorpus(out_dir)) == []
