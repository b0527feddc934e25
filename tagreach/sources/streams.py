"""Streaming sources: folders of arriving Parquet files and message topics.

A topic is read either from a message broker (Spark's ``kafka`` source) or
from a folder of files in the broker's record layout (key, value, topic,
partition, offset, timestamp, timestampType); both give the same columns, so
the jobs downstream do not care which.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagreach.sources.tables import SCHEMAS


def file_stream(spark: SparkSession, folder: str, table: str,
                glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder`` with the declared schema of ``table``.

    New files are picked up as they arrive; the checkpoint of the query using
    the stream records which files were processed.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def table_stream(spark: SparkSession, folder: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one stored table (``<folder>/<table>.parquet``) as arriving input.

    The table may be a single file or a folder of part files.  A file source
    takes a single file only through a pattern, hence the bracket.
    """
    return file_stream(spark, f"{folder.rstrip('/')}/{table}.parque[t]", table,
                       max_files_per_trigger=max_files_per_trigger)


def topic_stream(spark: SparkSession, topics: str, bootstrap_servers: str,
                 options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to comma-separated topics on a broker (record layout columns)."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topics))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def decoded_records(records: DataFrame) -> DataFrame:
    """Drop the key and decode the value as UTF-8 text; nulls stay null."""
    return records.select("topic", "partition", "offset", "timestamp",
                          F.col("value").cast("string").alias("value"))
