"""Stored tables: Parquet readers with declared schemas, and the post-table writer."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

POSTS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("brand", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("sentiment", T.StringType()),
        T.StructField("created_date", T.DateType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("retweet_count", T.LongType()),
        T.StructField("fav_count", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_location", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

CLUSTER_MEMBERS_SCHEMA = T.StructType(
    [
        T.StructField("tweet_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("brand", T.StringType()),
        T.StructField("sentiment", T.StringType()),
        T.StructField("topic", T.IntegerType()),
        T.StructField("retweet_count", T.LongType()),
        T.StructField("fav_count", T.LongType()),
        T.StructField("sentiment_score", T.DoubleType()),
    ]
)

CLUSTER_LABELS_SCHEMA = T.StructType(
    [
        T.StructField("brand", T.StringType()),
        T.StructField("sentiment", T.StringType()),
        T.StructField("topic", T.IntegerType()),
        T.StructField("topic_words", T.StringType()),
    ]
)

SCHEMAS = {
    "posts": POSTS_SCHEMA,
    "cluster_members": CLUSTER_MEMBERS_SCHEMA,
    "cluster_labels": CLUSTER_LABELS_SCHEMA,
}

POST_COLUMNS = [f.name for f in POSTS_SCHEMA.fields]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` (``<folder>/<name>.parquet``), with its declared schema when it has one."""
    path = os.path.join(folder, f"{name}.parquet")
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def stored_rows(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The rows stored at ``path``; none if nothing was written there yet."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def append_posts(posts: DataFrame, path: str, max_records_per_file: int = 1_000_000) -> None:
    """Append classified posts to the post table at ``path``, partitioned by ``created_date``.

    Ids already stored under any date are skipped, so rerunning a batch writes
    no duplicates.  The check reads the id column only, and keeps of it what
    the batch has too.
    """
    spark = posts.sparkSession
    new = posts.select(*POST_COLUMNS)
    # The batch is read twice if there is a table; a cache that the caller holds stays as it is.
    exists = path_exists(spark, path)
    held = new.persist() if exists and not new.storageLevel.useMemory else None
    if exists:
        stored = spark.read.schema(POSTS_SCHEMA).parquet(path).select("id")
        known = stored.join(new.select("id"), "id", "left_semi")
        new = new.join(known, "id", "left_anti").select(*POST_COLUMNS)
    (
        by_date(new)
        .write.mode("append")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("created_date")
        .parquet(path)
    )
    if held:
        held.unpersist()


def by_date(posts: DataFrame) -> DataFrame:
    """Bring the posts of a date together before a write by date; a date with many posts is split over tasks."""
    return posts.hint("rebalance", "created_date")


def read_posts_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a post table written by :func:`append_posts`."""
    return spark.read.schema(POSTS_SCHEMA).parquet(path).select(*POST_COLUMNS)
