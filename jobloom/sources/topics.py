"""Message topics: a Kafka topic, written ``kafka://host:port/topic``, or a folder of text files in its place.

Kafka needs Spark's ``spark-sql-kafka`` connector on the class path. Further options of the connector follow the
topic, as in ``kafka://host:port/topic?maxOffsetsPerTrigger=100000&kafka.security.protocol=SSL``.
"""

from collections import Counter
from collections.abc import Iterator
from urllib.parse import parse_qsl

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.errors import OptionError
from jobloom.functions.times import timestamp_to_ntz

_KAFKA = "kafka://"


def build_kafka_options(topic: str, topic_option: str) -> dict[str, str]:
    """Build the connector options for a ``kafka://`` URL, with the topic name under the key ``topic_option``."""
    address, _, query_string = topic.partition("?")
    servers, _, topic_name = address.removeprefix(_KAFKA).partition("/")
    if not servers or not topic_name:
        raise OptionError(f"{address!r} is not of the form kafka://host:port/topic")
    return {"kafka.bootstrap.servers": servers, topic_option: topic_name} | dict(
        parse_qsl(query_string)
    )


def parse_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to event messages, deriving ``message_id`` from the partition and offset."""
    return records.select(
        (F.shiftleft(F.col("partition").cast("long"), 48) + F.col("offset")).alias(
            "message_id"
        ),
        timestamp_to_ntz("timestamp").alias("received_at"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("payload"),
    )


def _number_lines_per_split(splits: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Number the lines of each file split. Streaming lacks monotonically_increasing_id; tasks read splits in order."""
    line_counts: Counter[int] = Counter()
    for batch in splits:
        split_ids = batch.to_numpy()
        line_numbers = np.empty(len(batch), np.int64)
        for split_id, start, count in zip(
            *np.unique(split_ids, return_index=True, return_counts=True)
        ):
            line_numbers[start : start + count] = line_counts[split_id] + np.arange(
                count
            )
            line_counts[split_id] += count
        yield pa.array(line_numbers)


def subscribe(
    spark: SparkSession,
    topic: str,
    starting_offsets: str,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Return a stream of the topic's messages with columns ``message_id``, ``received_at`` and ``payload``.

    Without a checkpoint, a Kafka subscription begins at ``starting_offsets`` (earliest or latest). A directory is
    read in micro-batches of about ``batch_bytes``, and each line's id is derived from its file and position.
    """
    if topic.startswith(_KAFKA):
        options = {"startingOffsets": starting_offsets} | build_kafka_options(
            topic, "subscribe"
        )
        return parse_kafka_records(spark.readStream.load(format="kafka", **options))
    split_id = F.xxhash64("_metadata.file_path", "_metadata.file_block_start")
    line_number = F.arrow_udf(_number_lines_per_split, "long").asNondeterministic()(
        split_id
    )
    rate_limit = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    return (
        spark.readStream.options(**rate_limit)
        .text(topic)
        .select(
            F.xxhash64(split_id, line_number).alias("message_id"),
            timestamp_to_ntz("_metadata.file_modification_time").alias("received_at"),
            F.col("value").alias("payload"),
        )
    )


def publish(messages: DataFrame, topic: str) -> None:
    """Publish each row's single-line ``payload`` to a topic as UTF-8, directly from the executors."""
    writer = messages.select(F.col("payload").alias("value")).write.mode("append")
    if topic.startswith(_KAFKA):
        writer.format("kafka").options(**build_kafka_options(topic, "topic")).save()
    else:
        writer.text(topic)
