"""Batch inference with a language model, cached so that each distinct prompt is paid for only once."""

import logging
import time
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.operators.remembering import with_cached_columns
from jobloom.sources.chat_model import ChatModel

log = logging.getLogger(__name__)

MAX_ATTEMPTS = 3
FIRST_PAUSE_SECONDS = 2.0
CALLS_PER_TASK = 4
REPLIES_PER_CORE_AND_COMMIT = 500

ANSWERED = "answered"
RECORDED = "recorded"
FAILED = "failed"
PENDING = "pending"


def message(role: str, content: Column | str) -> Column:
    """Build a chat message struct. A string ``content`` is treated as a literal."""
    return F.struct(F.lit(role).alias("role"), F.lit(content).alias("content"))


def _call_model(prompts: DataFrame, model: ChatModel, temperature: float) -> DataFrame:
    """Return the ``key`` and ``reply`` of each prompt, dropping prompts for which every attempt failed."""

    def call_with_retries(messages: list[dict[str, str]]) -> str | None:
        for attempt in range(MAX_ATTEMPTS):
            time.sleep(FIRST_PAUSE_SECONDS * attempt)
            try:
                # A reply may contain an unpaired surrogate, which cannot be stored as UTF-8.
                return (
                    model.reply(messages, temperature).encode(errors="replace").decode()
                )
            except Exception as error:
                log.warning(
                    "Attempt %d to ask %s failed: %r", attempt + 1, model.name, error
                )
        return None

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(CALLS_PER_TASK) as pool:
            for batch in batches:
                replies = pa.array(
                    list(pool.map(call_with_retries, batch["argument"].to_pylist())),
                    pa.string(),
                )
                yield pa.record_batch([batch["key"], replies], ["key", "reply"])

    return prompts.mapInArrow(process_batches, "key string, reply string").dropna()


def with_replies(
    requests: DataFrame, model: ChatModel | None, temperature: float, out_dir: str
) -> DataFrame:
    """Fill each null ``model_reply`` by sending the row's ``messages`` to the model, and add ``reply_status``.

    Replies are cached under ``out_dir``, so duplicate prompts and reruns are served from the cache, and a rerun
    retries only the ``failed`` prompts. Without a model, rows that have no reply stay ``pending``.
    """
    is_recorded = F.col("model_reply").isNotNull()
    if model is None:
        return requests.withColumn(
            "reply_status", F.when(is_recorded, RECORDED).otherwise(PENDING)
        )

    compute = partial(_call_model, model=model, temperature=temperature)
    version = f"{model.name} {temperature}"
    prompt = F.when(~is_recorded, F.col("messages"))
    results = with_cached_columns(
        requests,
        prompt,
        compute,
        version,
        f"{out_dir}/model_replies",
        REPLIES_PER_CORE_AND_COMMIT,
    )
    status = (
        F.when(is_recorded, RECORDED)
        .when(F.col("reply").isNotNull(), ANSWERED)
        .otherwise(FAILED)
    )
    reply_columns = {
        "reply_status": status,
        "model_reply": F.coalesce("model_reply", "reply"),
    }
    return results.withColumns(reply_columns).drop("reply")
