"""Run a pretrained ONNX sentence embedding model inside Spark tasks. Requires onnxruntime and tokenizers."""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from jobloom.errors import InputError
from jobloom.sources import files

MAX_MODEL_BYTES = 1 << 30
WINDOW_TOKENS = 128

_WINDOWS_PER_CALL = 64


def _read_bytes(spark: SparkSession, path: str) -> bytes:
    if not files.exists(spark, path):
        raise InputError(f"The sentence model lacks {path}")
    file_df = spark.read.format("binaryFile").load(path)
    if file_df.select("length").first()[0] > MAX_MODEL_BYTES:
        raise InputError(f"{path} is too large to be sent to every executor")
    return bytes(file_df.select("content").first()[0])


def _sum_token_embeddings(session, windows: list[list[int]], pad_id: int) -> np.ndarray:
    """Return the sum of the token embeddings for each window of token ids."""
    lengths = np.array([len(window) for window in windows])
    mask = np.arange(lengths.max()) < lengths[:, None]
    ids = np.full(mask.shape, pad_id, np.int64)
    ids[mask] = np.concatenate(windows)
    inputs = {
        "input_ids": ids,
        "attention_mask": mask.astype(np.int64),
        "token_type_ids": np.zeros_like(ids),
    }
    token_embeddings = session.run(
        None, {spec.name: inputs[spec.name] for spec in session.get_inputs()}
    )[0]
    return (token_embeddings * mask[:, :, None]).sum(axis=1)


@dataclass(frozen=True)
class SentenceEncoder:
    """Computes mean-pooled, L2-normalized embeddings. Long texts are split into windows rather than truncated."""

    name: str
    digest: str
    model_and_tokenizer: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "SentenceEncoder":
        """From a folder with ``model.onnx`` and ``tokenizer.json``. The ``digest`` changes when they do."""
        contents = [
            _read_bytes(spark, f"{model_dir}/{name}")
            for name in ("model.onnx", "tokenizer.json")
        ]
        digest = "".join(hashlib.sha256(content).hexdigest() for content in contents)
        return cls(
            model_dir.rstrip("/").rpartition("/")[2],
            digest,
            spark.sparkContext.broadcast(contents),
        )

    def encode(self, text: Column | str) -> Column:
        """Return the normalized embedding of ``text``, or null if it is null or has no tokens."""
        broadcast_artifacts = self.model_and_tokenizer

        def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            import onnxruntime
            from tokenizers import Tokenizer

            options = onnxruntime.SessionOptions()
            options.intra_op_num_threads = 1
            session = onnxruntime.InferenceSession(
                broadcast_artifacts.value[0], options
            )
            tokenizer = Tokenizer.from_buffer(broadcast_artifacts.value[1])
            pad_id = (tokenizer.padding or {}).get("pad_id", 0)
            tokenizer.no_padding()
            tokenizer.no_truncation()
            max_content_tokens = WINDOW_TOKENS - tokenizer.num_special_tokens_to_add(
                False
            )

            def tokenize(full_text: str) -> list[list[int]]:
                encoding = tokenizer.encode(full_text, add_special_tokens=False)
                if not encoding.ids:
                    return []
                encoding.truncate(max_content_tokens)
                with_special_tokens = tokenizer.post_process(encoding)
                return [
                    window.ids
                    for window in (
                        with_special_tokens,
                        *with_special_tokens.overflowing,
                    )
                ]

            for batch in batches:
                windows = [
                    (row, ids)
                    for row, text in enumerate(batch.to_pylist())
                    for ids in tokenize(text or "")
                ]
                # Batch windows of similar length together to minimize padding.
                windows.sort(key=lambda window: len(window[1]))
                sums: dict[int, np.ndarray] = {}
                for start in range(0, len(windows), _WINDOWS_PER_CALL):
                    row_indices, ids = zip(*windows[start : start + _WINDOWS_PER_CALL])
                    for row, vector in zip(
                        row_indices, _sum_token_embeddings(session, ids, pad_id)
                    ):
                        sums[row] = sums.get(row, 0) + vector
                embeddings = {
                    row: vector / np.linalg.norm(vector) for row, vector in sums.items()
                }
                yield pa.array(
                    map(embeddings.get, range(len(batch))),
                    pa.list_(pa.float32()),
                    size=len(batch),
                )

        return F.arrow_udf(embed, "array<float>")(text)
