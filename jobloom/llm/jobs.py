"""Jobs that run each corpus operator on a full table in a data directory, with metrics and digests for auditing."""

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.errors import OptionError
from jobloom.llm import bpe, mixing
from jobloom.llm.katz import KatzModel
from jobloom.llm.nearest import find_nearest_neighbours
from jobloom.llm.pii.detect import detect_pii
from jobloom.llm.pii.spans import BASE_ENTITY_TYPES
from jobloom.llm.quality import clean_lines
from jobloom.llm.quotations import format_conversations, link_replies
from jobloom.llm.simhash import find_near_duplicate_groups
from jobloom.llm.storage import stored
from jobloom.llm.token_files import index_token_files, write_token_files
from jobloom.llm.warc import list_archives, read_archives, restore_pages, write_archives
from jobloom.llm.words import word_count
from jobloom.session import resolve_output_dir
from jobloom.sources import files

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"
SOURCE_WEIGHTS = (5, 2, 1)
QUERY_EVERY, NEIGHBOURS = 20, 20
FOLDS, HELD_OUT_FOLD = 7, 2
TOKEN_SHARD_BYTES = 48 << 20


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    base_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not base_dir:
        raise OptionError(
            "Name the folder of the tokenizer files, or set TOKENIZER_DIR."
        )
    return os.path.join(base_dir, filename)


def plan_source_mix(docs: DataFrame, size: Column) -> DataFrame:
    """Plan a data mix the same size as ``docs``, assigning ``SOURCE_WEIGHTS`` to the sources round-robin."""
    sources = mixing.with_cyclic_weights(
        mixing.compute_source_sizes(docs, size), SOURCE_WEIGHTS
    )
    return mixing.with_copy_counts(docs, mixing.with_targets(sources), size)


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each document line by line and report whether it passes the quality filter, with the reason."""
    return clean_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each vector whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as Arrow token files, then read them back to index each document's location."""
    tokens_dir = f"{resolve_output_dir(spark, out_dir)}/tokens"
    min_shards = math.ceil(
        files.get_total_bytes(spark, f"{data_dir}/documents.parquet")
        / TOKEN_SHARD_BYTES
    )
    n_shards = max(min_shards, spark.sparkContext.defaultParallelism)
    docs = read_table(spark, data_dir, "documents")
    write_token_files(
        docs, tokenizer_path(TOKENIZER_FILE, tokenizer_dir), tokens_dir, n_shards
    )
    return index_token_files(spark, tokens_dir)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def mail_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct threads in the ``messages`` table from quoted text and format them as chats."""
    return format_conversations(link_replies(read_table(spark, data_dir, "messages")))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as ``kind:start:end``, with counts and a digest for the base entity types."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*entity_types: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*entity_types))

    return detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_ENTITY_TYPES
        ),
        F.sha2(format_spans(filter_spans(*BASE_ENTITY_TYPES)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def page_archive_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages as Zstandard WARC archives, then read them back and return each page's record metadata."""
    archives = write_archives(
        read_table(spark, data_dir, "pages"),
        f"{resolve_output_dir(spark, out_dir)}/archives",
    )
    records = read_archives(archives, payloads=False)
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "error",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read pages from the Zstandard WARC archives in a directory's manifest, or from all archives if it has none.

    Corrupt records yield no page; use ``read_archives`` to list them.
    """
    manifest = f"{data_dir}/manifest"
    archives = (
        spark.read.parquet(manifest)
        if files.exists(spark, manifest)
        else list_archives(spark, data_dir)
    )
    return restore_pages(stored(read_archives(archives)))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    ranks = bpe.Ranks.read(tokenizer_path(RANK_FILE, tokenizer_dir))
    return bpe.encode(
        read_table(spark, data_dir, "documents"), ranks, round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources by weight and report how many words each document contributes."""
    sizes = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("size")
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    mix_plan = plan_source_mix(stored(sizes), F.col("size"))
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def katz_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a Katz trigram model on six of seven folds and score every document. A null id is never held out."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )
    docs = read_table(spark, data_dir, "documents")
    model = KatzModel.train(
        docs.filter(~held_out), f"{resolve_output_dir(spark, out_dir)}/models/katz"
    )
    train_tokens = F.lit(model.figures.n_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
