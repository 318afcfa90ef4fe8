"""Message-topic sinks: (topic, key, value) rows to Kafka, or to a folder standing in for it.

Spark's Kafka sink is at-least-once: a retried batch may resend rows.  Every message therefore
carries a unique key, and consumers (or the folder sink's readers) collapse resent rows by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Readers of a topic folder limit their batches by files, so each file has at most so many messages.
FILE_MESSAGES = 10_000


def publish(spark: SparkSession, messages: DataFrame, target: str, fmt: str = "parquet",
            options: dict[str, str] | None = None) -> DataFrame:
    """Publish ``messages`` (topic, key, value).

    With ``fmt='kafka'`` ``target`` is the bootstrap server list and the rows go to their topic;
    otherwise the rows are written to ``target`` partitioned by topic and returned as read back.
    """
    if fmt == "kafka":
        (messages.write.format("kafka").option("kafka.bootstrap.servers", target)
         .options(**(options or {})).save())
        return messages
    writer = messages.write.partitionBy("topic").format(fmt).option("maxRecordsPerFile", FILE_MESSAGES)
    writer.options(**(options or {})).save(target)
    return spark.read.schema(messages.schema).format(fmt).load(target).select(*messages.columns)


def latest_by_key(messages: DataFrame) -> DataFrame:
    """Collapse messages resent under the same (topic, key), keeping one copy."""
    return messages.groupBy("topic", "key").agg(F.max("value").alias("value"))
