"""Build a tokenised training mix from raw documents: clean, deduplicate, mask, mix and encode.

Each stage consumes the full output of the previous one. All stages but the last preserve the input columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.llm import bpe, mixing
from jobloom.llm.columns import named
from jobloom.llm.jobs import RANK_FILE, read_table, tokenizer_path, plan_source_mix
from jobloom.llm.pii.detect import mask_pii
from jobloom.llm.quality import clean_lines
from jobloom.llm.simhash import drop_near_duplicates
from jobloom.llm.storage import stored
from jobloom.llm.words import word_count
from jobloom.session import resolve_output_dir


def _pack_passthrough_columns(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select ``input_cols`` and pack the rest into a struct to avoid name collisions with columns an operator adds."""
    return docs.select(
        *input_cols,
        F.struct(
            *(named(name) for name in docs.columns if name not in input_cols)
        ).alias("rest"),
    )


def _restore_columns(
    docs: DataFrame, packed_df: DataFrame, **overrides: Column
) -> DataFrame:
    return packed_df.select(
        *(overrides.get(name, F.col("rest")[name]).alias(name) for name in docs.columns)
    )


def _update_char_count(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


def keep_clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that fail a quality rule and drop rejected documents, including null and empty ones."""
    valid_df = clean_lines(_pack_passthrough_columns(docs, "text")).filter("kept")
    return _update_char_count(
        _restore_columns(docs, valid_df, text=F.col("clean_text"))
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest ID in each group."""
    return drop_near_duplicates(docs)


def mask_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each PII span with its entity type. No rows are dropped, and text without PII is unchanged."""
    return _update_char_count(mask_pii(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target weight. Repeated documents keep their ID."""
    packed_df = _pack_passthrough_columns(docs, "text").select(
        "*", "rest.doc_id", "rest.source"
    )
    mixed_df = mixing.explode_copies(
        plan_source_mix(packed_df, word_count(F.col("text")))
    )
    return _restore_columns(docs, mixed_df, text=F.col("text"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ``ids`` and flag whether they decode back to it. Null text yields no tokens."""
    encoded_df = bpe.encode(
        docs, bpe.Ranks.read(tokenizer_path(RANK_FILE)), round_trip=True
    )
    round_trip_ok = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    metrics = {"n_tokens": F.size("ids").cast("long"), "round_trip_ok": round_trip_ok}
    return encoded_df.withColumns(metrics).drop("text", "decoded")


STAGES = [
    ("quality_rules", keep_clean_lines),
    ("simhash_near_dedup", keep_one_per_group),
    ("pii", mask_spans),
    ("source_mixing", mix_sources),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output as Parquet under its name."""
    output_root = resolve_output_dir(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs
