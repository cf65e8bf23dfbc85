"""Streaming jobs over the stored feed, run until the feed is drained.

Each job reads ``feed_messages`` from ``folder`` as a stream with one-second
micro-batches, writes below a fresh folder of the work folder (tables and
checkpoints) and, once every available record is processed, stops and returns
the table it wrote.  Against a live topic the same ``start_*`` functions run
until stopped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from brandlens.functions.brands import brand_list
from brandlens.operators import topics as tp
from brandlens.plans.topics import TopicRun
from brandlens.plans.upkeep import compact_deliveries, compaction_report
from brandlens.session import fresh_dir
from brandlens.sources.feed import feed_stream
from brandlens.sources.store import TableStore
from brandlens.sources.tables import table
from brandlens.streaming import alerts
from brandlens.streaming import ingest as streams


def _inputs(spark: SparkSession, folder: str):
    feed = feed_stream(spark, os.path.join(folder, "feed_messages.parquet"))
    brands = brand_list(table(spark, folder, "tracked_brands"))
    return feed, brands, table(spark, folder, "lexicon"), table(spark, folder, "modifiers")


def _drain(query) -> None:
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def ingest_feed_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed into a quarantine and a log of deliveries, merge these into a post table and return it."""
    return _streamed_posts(spark, folder, None).read("posts")


def compact_stream_posts_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Stream the feed, merge its small files into the post table of ``target``; return its dates with their files."""
    return compaction_report(_streamed_posts(spark, folder, target))


def _streamed_posts(spark: SparkSession, folder: str, target: str | None) -> TableStore:
    feed, brands, lexicon, modifiers = _inputs(spark, folder)
    base = fresh_dir(spark, "ingest_stream")
    posts_path = os.path.join(base, "posts")
    _drain(
        streams.start_ingest(
            feed, brands, lexicon, modifiers, posts_path, os.path.join(base, "quarantine"),
            os.path.join(base, "checkpoint"),
        )
    )
    store = TableStore(spark, target or os.path.join(base, "tables"))
    compact_deliveries(store, streams.read_deliveries(spark, posts_path))
    return store


def stream_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Watch the streamed feed for hours with unusually many negative statuses; return every hour's figures."""
    feed, brands, lexicon, modifiers = _inputs(spark, folder)
    base = fresh_dir(spark, "alerts")
    _drain(alerts.start_alerts(feed, brands, lexicon, modifiers, base, os.path.join(base, "checkpoint")))
    return alerts.hourly_alarms(spark, base)


def stream_sentiment_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Running counts of distinct ids per brand and label over the streamed feed; return the final counts."""
    feed, brands, lexicon, modifiers = _inputs(spark, folder)
    base = fresh_dir(spark, "stream_counts")
    labels_path = os.path.join(base, "labels")
    _drain(
        streams.start_sentiment_counts(
            feed, brands, lexicon, modifiers, labels_path, os.path.join(base, "checkpoint")
        )
    )
    return streams.read_sentiment_counts(spark, labels_path)


def stream_cluster_posts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the topic models on the post table, then place streamed posts into topics."""
    base = fresh_dir(spark, "stream_clusters")
    run = TopicRun(spark, table(spark, folder, "posts"))
    models_path = os.path.join(base, "models")
    tp.save_models(run.vocab_index, run.models, models_path)
    vocab_index, models = tp.load_models(spark, models_path)
    feed, brands, lexicon, modifiers = _inputs(spark, folder)
    members_path = os.path.join(base, "members")
    _drain(
        streams.start_cluster_assignment(
            feed, brands, lexicon, modifiers, vocab_index, models, members_path, os.path.join(base, "checkpoint")
        )
    )
    return streams.read_cluster_members(spark, members_path)
