"""Message-topic source and sink for behaviour lines.

Spark's Kafka connector yields ``key, value`` as binary plus ``topic, partition, offset,
timestamp``. :func:`feed_records` turns that shape into ``topic, partition, offset,
kafka_time, value`` with a string value, which is also the shape of an archived feed table, so
batch jobs over the archive and stream jobs over the live topic share one code path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HOT_ITEM_TOPIC = "HotItem"


def read_topic(spark: SparkSession, bootstrap: str, topic: str = HOT_ITEM_TOPIC, stream: bool = True,
               starting_offsets: str | None = None, group_id_prefix: str = HOT_ITEM_TOPIC, **options: str) -> DataFrame:
    """Subscribe to ``topic`` and return its records as :func:`feed_records` rows.

    Without ``starting_offsets`` a stream starts with new records and a batch read takes all there are. Offsets are tracked by the query checkpoint, not by a consumer group; ``group_id_prefix``
    only names the consumer. Needs the Spark Kafka connector on the classpath.
    """
    reader = spark.readStream if stream else spark.read
    reader = (reader.format("kafka").option("kafka.bootstrap.servers", bootstrap).option("subscribe", topic)
              .option("startingOffsets", starting_offsets or ("latest" if stream else "earliest"))
              .option("groupIdPrefix", group_id_prefix))
    for k, v in options.items():
        reader = reader.option(k, v)
    return feed_records(reader.load())


def feed_records(raw: DataFrame) -> DataFrame:
    """``topic, partition, offset, kafka_time, value`` from connector rows (binary value, ``timestamp``)."""
    return raw.select("topic", "partition", "offset", F.col("timestamp").alias("kafka_time"),
                      F.col("value").cast("string").alias("value"))


def topic_records(lines: DataFrame, topic: str = HOT_ITEM_TOPIC) -> DataFrame:
    """Records to publish: one keyless record per line, the value being the line unchanged."""
    return lines.select(F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"), F.col("value"))


def publish(records: DataFrame, bootstrap: str, **options: str) -> None:
    """Write ``topic, key, value`` records to Kafka; every task sends its own lines in parallel.

    Line order across tasks is not kept, as with any keyless multi-partition producer.
    """
    writer = records.write.format("kafka").option("kafka.bootstrap.servers", bootstrap)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()
