"""The raw feed: one JSON message per record of the ``Brands`` topic.

A feed table has ``kafka_partition INT, kafka_offset BIGINT, kafka_ts
TIMESTAMP, topic STRING, value STRING``; partition and offset identify a
record.  The same shape comes from a Kafka subscription (``kafka_source``) or
from files written from one (``feed_table`` / ``feed_stream``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEED_SCHEMA = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_ts", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

FEED_TOPIC = "Brands"


def feed_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored feed (Parquet) with its declared schema."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read feed Parquet files as a stream, oldest files first.

    ``path`` is a folder (new files are picked up as they land) or a single
    file, which is read through a one-file glob since a streaming file source
    needs a folder to watch.
    """
    reader = spark.readStream.schema(FEED_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_watchable(spark, path))


def _watchable(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return path[:-1] + "[" + path[-1] + "]"
    return path


def from_kafka(records: DataFrame) -> DataFrame:
    """Map Kafka source rows to the feed shape, keeping the message value as text."""
    return records.select(
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("long").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("topic"),
        F.col("value").cast("string").alias("value"),
    )


def kafka_source(spark: SparkSession, options: dict[str, str], stream: bool = True) -> DataFrame:
    """Subscribe to the feed topic; ``options`` carry the broker address and any security settings.

    Needs the Spark Kafka connector on the classpath.
    """
    opts = {"subscribe": FEED_TOPIC, "startingOffsets": "earliest", **options}
    reader = spark.readStream if stream else spark.read
    return from_kafka(reader.format("kafka").options(**opts).load())
