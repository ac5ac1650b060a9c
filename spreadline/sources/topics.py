"""Streaming sources and sinks, backed by Parquet folders or, for messages, Kafka topics.

Kafka topics are addressed as `kafka://host:port,host:port/topic`, with any additional connector
options in the query string, and require Spark's Kafka connector on the classpath.
"""

from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lit,
    shiftleft,
    substring_index,
    unix_millis,
)
from pyspark.sql.streaming import DataStreamWriter

from spreadline import schemas
from spreadline.functions.times import without_zone
from spreadline.sources.files import Location
from spreadline.sources.folders import read_folder, write_once
from spreadline.sources.scratch import persisted


def open_folder(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files under `path`, oldest first. `path` may also be a single file."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not Location(spark, path).is_file():
        return reader.parquet(path)
    # The file source only accepts a single file if its path is a glob pattern.
    parent, _, name = path.rpartition("/")
    return reader.parquet(f"{parent or '.'}/{{{name}}}")


def publish_messages(messages_df: DataFrame, topic: str, name: str) -> None:
    """Write messages to a topic folder, with files in arrival order. Idempotent per `name`."""
    with persisted(messages_df):
        ordered_df = messages_df.repartitionByRange("arrived_at", "message_id")
        write_once(ordered_df, topic, name, in_order=True)


def kafka_options(address: str, topic_option: str) -> dict[str, str]:
    """Parse a Kafka address into connector options, with the topic under `topic_option`."""
    url = urlsplit(address)
    topic = url.path.strip("/")
    if url.scheme != "kafka" or not topic:
        raise ValueError(f"not a kafka://host:port/topic address: {address}")
    base_options = {"kafka.bootstrap.servers": url.netloc, topic_option: topic}
    return base_options | dict(parse_qsl(url.query))


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. The topic should use `LogAppendTime` timestamps."""
    return records_df.select(
        (shiftleft(col("partition").cast("long"), 48) + col("offset")).alias(
            "message_id"
        ),
        without_zone(col("timestamp")).alias("arrived_at"),
        col("value").alias("message"),
    )


def to_kafka(messages_df: DataFrame, address: str) -> DataStreamWriter:
    """Build a writer that streams messages to a Kafka topic."""
    writer = messages_df.select(col("message").alias("value")).writeStream.format(
        "kafka"
    )
    return writer.options(**kafka_options(address, "topic"))


def open_messages(
    spark: SparkSession,
    address: str,
    checkpoint: str,
    *,
    skip_backlog: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream snapshot messages from a Kafka topic or a folder.

    With `skip_backlog`, a job ignores messages that were already in the topic when it first
    started with this `checkpoint`. For folders, this is determined by file modification time.
    After a restart, the job resumes where it stopped.
    """
    if address.startswith("kafka://"):
        offset_options = {"startingOffsets": "latest" if skip_backlog else "earliest"}
        options = offset_options | kafka_options(address, "subscribe")
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    messages_df = open_folder(spark, address, schemas.MESSAGES_SCHEMA, files_per_batch)
    if skip_backlog:
        return messages_df.filter(_is_after_backlog(spark, address, checkpoint))
    return messages_df


def _is_after_backlog(spark: SparkSession, path: str, checkpoint: str) -> Column:
    """Build a predicate matching files that arrived after the job first started.

    Spark evaluates it without opening the files. File sources have no starting offset, so the
    backlog's latest files are recorded once in the checkpoint.
    """
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    backlog_end_df = (
        files_df.groupBy(unix_millis("modificationTime").alias("stamp"))
        .agg(collect_list(substring_index("path", "/", -1)).alias("names"))
        .orderBy(desc("stamp"))
        .limit(1)
    )
    write_once(backlog_end_df, checkpoint, "backlog-end")
    cutoff = read_folder(
        spark, f"{checkpoint}/backlog-end", backlog_end_df.schema
    ).first()
    if cutoff is None:
        return lit(True)
    mtime = unix_millis("_metadata.file_modification_time")
    name = col("_metadata.file_name")
    return (mtime > cutoff.stamp) | ((mtime == cutoff.stamp) & ~name.isin(cutoff.names))
