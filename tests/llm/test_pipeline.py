"""Tests for the corpus pipeline. The documents and email address are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose


def test_pipeline_applies_all_stages(spark, out_dir):
    body = prose(0, 3000)
    texts = [
        body,
        f"Home | Shop | Help\n{body}",
        "buy now " * 50,
        prose(3, 100) + " Mail kim@example.org now.",
    ]
    texts += [prose(seed, 100) for seed in range(4, 40)]
    docs = documents(spark, texts, sources=["b", "b", "b", "a", *["b"] * 36])
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    docs.write.parquet(f"{out_dir}/documents.parquet")
    encoded = corpus_pipeline.run(spark, out_dir, out_dir)
    stage_outputs = [
        spark.read.parquet(f"{out_dir}/{name}") for name, _ in corpus_pipeline.STAGES
    ]
    cleaned, deduplicated, masked, mixed = stage_outputs[:4]

    assert all(
        df.dtypes == docs.dtypes for df in (cleaned, deduplicated, masked, mixed)
    )
    assert collect_sorted_rows(cleaned.filter("doc_id < 3"), "doc_id", "text") == [
        (0, body),
        (1, body),
    ]
    assert collect_sorted_rows(deduplicated, "doc_id") == [
        (0,),
        *((doc_id,) for doc_id in range(3, 40)),
    ]
    masked_text = texts[3].replace("kim@example.org", "<EMAIL>")
    assert collect_sorted_rows(masked.exceptAll(deduplicated), "text", "n_chars") == [
        (masked_text, len(masked_text))
    ]
    assert Counter(collect_sorted_rows(mixed, "doc_id")).most_common(1) == [((3,), 3)]
    assert collect_sorted_rows(encoded, "doc_id") == collect_sorted_rows(
        mixed, "doc_id"
    )
    assert encoded.filter("NOT round_trip_ok OR n_tokens = 0").isEmpty()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_tables(
    spark, out_dir, name, stage
):
    docs = documents(
        spark,
        EDGE_CASE_TEXTS,
        ids=[None] * len(EDGE_CASE_TEXTS),
        sources=[None] * len(EDGE_CASE_TEXTS),
    )
    expected = {"quality_rules": 0, "simhash_near_dedup": len(EDGE_CASE_TEXTS) - 3}.get(
        name, len(EDGE_CASE_TEXTS)
    )
    assert len(stage(spark, docs, out_dir).collect()) == expected
    assert stage(spark, documents(spark, []), out_dir).collect() == []
