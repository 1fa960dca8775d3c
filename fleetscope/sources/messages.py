"""Broker messages: the landed topic table, or a live topic as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.sources.tables import read_input


def read_messages(spark: SparkSession, tables_dir: str,
                  name: str = "telemetry_messages") -> DataFrame:
    """Landed broker records ``(partition, offset, broker_time, value)``."""
    return read_input(spark, tables_dir, name)


def read_message_stream(spark: SparkSession, topic: str, bootstrap_servers: str,
                        starting_offsets: str = "latest", **options: str) -> DataFrame:
    """Subscribe to a Kafka topic; columns as :func:`topic_records` gives them.

    Lost offsets do not stop the query (``failOnDataLoss=false``), as a
    telemetry feed prefers a gap to an outage.  Needs the Kafka connector
    on the class path; rate limits such as ``maxOffsetsPerTrigger`` pass
    through ``options``.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "false"))
    for key, value in options.items():
        reader = reader.option(key, value)
    return topic_records(reader.load())


def topic_records(records: DataFrame) -> DataFrame:
    """The Kafka source's columns under the names of the landed topic table."""
    return records.select("partition", "offset", F.col("timestamp").alias("broker_time"), "value")
