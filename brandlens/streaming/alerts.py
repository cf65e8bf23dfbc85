"""Live alarms: hours in which far more negative statuses about a brand arrive than in the day before.

:func:`start_alerts` stores, for each micro-batch, the brand and id of its negative statuses by hour of arrival,
and raises an alarm once for each brand and hour.  :func:`hourly_alarms` gives the final figures of every hour.
What is stored are facts about single statuses, so a batch that is replayed after a failure changes no figure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brandlens.operators import feed as feed_ops
from brandlens.operators.classify import score_posts
from brandlens.sources.tables import stored_rows
from brandlens.streaming.ingest import TRIGGER_INTERVAL

HOUR = 3600
BASELINE_HOURS = 24
NEGATIVE_SCHEMA = "brand string, hour timestamp, id long, day date"
HOURS_SCHEMA = "hour timestamp"
ALARM_SCHEMA = "brand string, hour timestamp, n_neg long, expected double"


def hour_of(time: Column) -> Column:
    """The start of a time's UTC hour, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_micros(time) / (HOUR * 1_000_000)) * HOUR)


def negative_arrivals(feed: DataFrame, brands: list[str], lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """``hour, brand, id`` of every record; brand and id are null unless it is a negative status about a brand."""
    tagged = feed_ops.tag_brands(feed_ops.validate_feed(feed), brands)
    real = F.col("reason").isNull() & F.col("brand").isNotNull()
    tagged = tagged.withColumn("text", F.when(real, F.col("text"))).withColumn("real", real)
    scored = score_posts(tagged, lexicon, modifiers, keep=("kafka_ts", "real"))
    negative = F.col("real") & (F.col("sentiment") == "neg")
    return scored.select(
        hour_of(F.col("kafka_ts")).alias("hour"), F.when(negative, F.col("brand")).alias("brand"), F.when(negative, F.col("id")).alias("id")
    )


def alarm_rows(negative: DataFrame, first_hour: Column) -> DataFrame:
    """Per brand and hour: distinct negative statuses, their mean over the 24 hours before, and whether to raise an alarm.

    Hours without any count 0.  The mean is null in the first 24 hours from ``first_hour`` on.
    """
    counts = negative.groupBy("brand", "hour").agg(F.count_distinct("id").alias("n_neg"))
    second = F.unix_seconds("hour")
    before = Window.partitionBy("brand").orderBy(second).rangeBetween(-BASELINE_HOURS * HOUR, -1)  # one row an hour
    mean = F.coalesce(F.sum("n_neg").over(before), F.lit(0)) / BASELINE_HOURS
    known = second >= F.unix_seconds(first_hour) + BASELINE_HOURS * HOUR
    counts = counts.withColumn("expected", F.when(known, mean.cast("double")))
    alarm = F.coalesce(F.col("n_neg") > F.col("expected") + 3 * F.sqrt("expected"), F.lit(False))
    return counts.withColumn("alarm", alarm)


def _first_hour(spark: SparkSession, path: str) -> Column:
    return F.lit(stored_rows(spark, f"{path}/hours", HOURS_SCHEMA).agg(F.min("hour")).first()[0]).cast("timestamp")


def hourly_alarms(spark: SparkSession, path: str) -> DataFrame:
    """``brand, hour, n_neg, expected, alarm`` of everything stored below ``path`` so far."""
    return alarm_rows(stored_rows(spark, f"{path}/negative", NEGATIVE_SCHEMA), _first_hour(spark, path))


def read_alarms(spark: SparkSession, path: str) -> DataFrame:
    """The alarms raised so far, each once, with the figures at the time."""
    return stored_rows(spark, f"{path}/alarms", ALARM_SCHEMA)


def start_alerts(
    feed: DataFrame,
    brands: list[str],
    lexicon: DataFrame,
    modifiers: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str = TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Start watching a streaming feed; tables go below ``path``."""

    def process(batch: DataFrame, batch_id: int) -> None:
        spark, batch = batch.sparkSession, batch.distinct().persist()
        try:
            hours = batch.select("hour").distinct()
            negative = batch.where("brand is not null").withColumn("day", F.to_date("hour"))
            first, last, n = negative.agg(F.min("hour"), F.max("hour"), F.count("*")).first()
            hours.coalesce(1).write.mode("append").parquet(f"{path}/hours")
            if not n:
                return
            negative.select("brand", "hour", "id", "day").write.mode("append").partitionBy("day").parquet(f"{path}/negative")
            # Only the batch's hours can raise an alarm; the files of older days than their baseline are not read.
            recent = F.col("day") >= F.date_sub(F.to_date(F.lit(first)), 2)
            stored = stored_rows(spark, f"{path}/negative", NEGATIVE_SCHEMA).where(recent)
            found = alarm_rows(stored, _first_hour(spark, path)).where(F.col("alarm") & F.col("hour").between(first, last))
            new = found.join(read_alarms(spark, path).select("brand", "hour"), ["brand", "hour"], "left_anti")
            rows = new.select("brand", "hour", "n_neg", "expected").persist()
            if not rows.isEmpty():
                rows.coalesce(1).write.mode("append").parquet(f"{path}/alarms")
            rows.unpersist()
        finally:
            batch.unpersist()

    rows = negative_arrivals(feed, brands, lexicon, modifiers)
    writer = rows.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return writer.trigger(processingTime=trigger).start()
