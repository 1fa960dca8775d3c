"""Publishing readings as unkeyed, gzip-compressed JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def publish_events(payloads: DataFrame, target: str, value_col: str = "value",
                   kafka_servers: str | None = None) -> None:
    """Publish one message per row of ``payloads[value_col]`` (JSON text).

    With ``kafka_servers`` the messages go to topic ``target`` with gzip
    compression and no key; otherwise to folder ``target`` as gzip text
    files, one message per line.  Any write error propagates.
    """
    values = payloads.select(F.col(value_col).alias("value"))
    if kafka_servers:
        (values.write.format("kafka")
         .option("kafka.bootstrap.servers", kafka_servers)
         .option("kafka.compression.type", "gzip")
         .option("topic", target)
         .save())
    else:
        values.write.mode("errorifexists").option("compression", "gzip").text(target)


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Messages published to a folder, as a ``value`` column."""
    return spark.read.text(folder)
