"""Message topics over Kafka.

Needs the ``spark-sql-kafka`` connector on the classpath.  The option
builders are plain functions so deployments can check them without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

STARTS = {"earliest", "latest"}


def reader_options(servers: str, topic: str, start: str = "earliest",
                   max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """Options to subscribe to ``topic`` from the earliest or latest offset."""
    if start not in STARTS:
        raise ValueError(f"start must be one of {sorted(STARTS)}")
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": start}
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def writer_options(servers: str, topic: str) -> dict[str, str]:
    return {"kafka.bootstrap.servers": servers, "topic": topic}


def read_topic(spark: SparkSession, servers: str, topic: str, start: str = "earliest",
               max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A topic as a stream of ``topic, partition, offset, timestamp, key, value``."""
    stream = (spark.readStream.format("kafka")
              .options(**reader_options(servers, topic, start, max_offsets_per_trigger)).load())
    return stream.select("topic", "partition", "offset", "timestamp", "key", "value")


def write_topic(stream: DataFrame, servers: str, topic: str, checkpoint: str,
                mode: str = "update") -> StreamingQuery:
    """Send a stream of ``key``/``value`` rows to a topic."""
    return (stream.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
                  .writeStream.format("kafka").outputMode(mode)
                  .options(**writer_options(servers, topic))
                  .option("checkpointLocation", checkpoint).start())


def publish_table(df: DataFrame, servers: str, topic: str) -> None:
    """Publish a table's ``key``/``value`` rows to a topic in one batch write."""
    (df.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
       .write.format("kafka").options(**writer_options(servers, topic)).save())
