"""Measures of the ingest: what arrives, how late, and what the post table lacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brandlens.operators.feed import RECORD_KEY, validate_feed


def compare_ids(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """One row for each id of the feed (``fresh``, one row per id) or the post table, found in either or both.

    ``day`` is the feed's date of the id, else its earliest stored date.  ``same_brand`` and ``same_label`` tell
    whether any stored row has the feed's value; a null label equals nothing.
    """
    new = fresh.select("id", F.col("brand").alias("new_brand"), F.col("sentiment").alias("new_label"), F.col("created_date").alias("new_day"))
    # Only rows of ids in both need the comparison, so stored rows are counted per id and value first.
    old = stored.groupBy("id", "brand", "sentiment").agg(F.min("created_date").alias("day"))
    joined = old.join(new, "id", "full_outer")
    return joined.groupBy("id").agg(
        F.max(F.col("new_day").isNotNull()).alias("in_feed"),
        F.max(F.col("day").isNotNull()).alias("in_store"),
        F.coalesce(F.max("new_day"), F.min("day")).alias("day"),
        F.coalesce(F.max(F.col("brand") == F.col("new_brand")), F.lit(False)).alias("same_brand"),
        F.coalesce(F.max(F.col("sentiment") == F.col("new_label")), F.lit(False)).alias("same_label"),
    )


def differences_by_day(compared: DataFrame) -> DataFrame:
    """Per day: ids in the feed and in the table, ids in one only, and ids in both that differ."""
    feed, store = F.col("in_feed"), F.col("in_store")
    count = lambda c: F.count_if(c).cast("long")
    return compared.groupBy(F.col("day").alias("created_date")).agg(
        count(feed).alias("n_feed"),
        count(store).alias("n_stored"),
        count(feed & ~store).alias("n_missing"),
        count(store & ~feed).alias("n_extra"),
        count(feed & store & ~F.col("same_brand")).alias("n_brand_differs"),
        count(feed & store & ~F.col("same_label")).alias("n_label_differs"),
    )


def minute_of(time: Column) -> Column:
    """The start of a time's UTC minute, whatever the session's time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(time) / 60_000_000) * 60_000_000)


def feed_throughput(feed: DataFrame) -> DataFrame:
    """Per minute of arrival: records, statuses, new statuses, and the delay of the new ones since posting.

    A status is new when it is the first delivery of its id.  Delays are in seconds.  The median and the 95th
    percentile are delays that occur: the smallest that this share of the minute's new statuses does not exceed.
    """
    checked = validate_feed(feed).select(*RECORD_KEY, "kafka_ts", "reason", "id", "created_at").dropDuplicates(RECORD_KEY)
    place = F.struct("kafka_ts", *RECORD_KEY)
    valid = F.col("reason").isNull()
    records = checked.groupBy(minute_of(F.col("kafka_ts")).alias("minute")).agg(
        F.count("*").alias("n_records"), F.count_if(valid).cast("long").alias("n_statuses")
    )
    first = checked.where(valid).groupBy("id").agg(F.min_by(F.struct("kafka_ts", "created_at"), place).alias("s"))
    delay = (F.unix_micros("s.kafka_ts") - F.unix_micros("s.created_at")) / 1e6
    new = first.select(minute_of(F.col("s.kafka_ts")).alias("minute"), delay.alias("delay"))
    new = new.withColumns(
        {
            "n": F.count("*").over(Window.partitionBy("minute")),
            "rank": F.row_number().over(Window.partitionBy("minute").orderBy("delay")),
        }
    )
    reached = lambda percent: F.min(F.when(100 * F.col("rank") >= percent * F.col("n"), F.col("delay")))
    delays = new.groupBy("minute").agg(
        F.count("*").alias("n_new"),
        reached(50).alias("median_delay"),
        reached(95).alias("p95_delay"),
        F.max("delay").alias("max_delay"),
    )
    return records.join(delays, "minute", "left").select(
        "minute", "n_records", "n_statuses", F.coalesce("n_new", F.lit(0)).alias("n_new"), "median_delay", "p95_delay", "max_delay"
    )
