"""Structured Streaming jobs over the feed.

* :func:`start_ingest` classifies the feed and appends posts and rejected
  records to two tables; :func:`read_ingested_posts` and
  :func:`read_quarantine` read them, and ``plans.upkeep.compact_deliveries``
  merges the posts into a table with one row per status.
* :func:`start_sentiment_counts` keeps the first delivery of every status in
  checkpointed state; :func:`read_sentiment_counts` adds them up per brand and
  label.
* :func:`start_cluster_assignment` places posts into the topics of their
  group's saved model; :func:`read_cluster_members` reads them.

A status can be delivered again, with other content and in any later batch.
The streams therefore store every delivery with its place in the feed, and the
readers take the first one of each status, as batch ingest does.  A batch that
is replayed after a failure stores the same deliveries once more, which changes
nothing.  No batch reads what earlier ones stored, and the classifier is part
of the streaming plan, so it is built once, when the stream starts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brandlens.functions.text import topic_tokens
from brandlens.operators import feed as feed_ops
from brandlens.operators.classify import DELIVERY_ORDER, POST_COLUMNS, first_delivery, score_posts
from brandlens.operators.topics import GroupModel, assign_topics, shared_vocabulary, token_vectors
from brandlens.sources.tables import POSTS_SCHEMA, stored_rows

# Micro-batch interval of the ingest stream.
TRIGGER_INTERVAL = "1 second"

# What the streams store.
PLACE = "kafka_ts timestamp, kafka_partition int, kafka_offset long"
DELIVERIES_SCHEMA = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in POSTS_SCHEMA.fields]) + f", {PLACE}"
QUARANTINE_SCHEMA = f"{PLACE}, value string, reason string"
LABELS_SCHEMA = "id long, brand string, sentiment string, batch long"
MEMBERS_SCHEMA = f"id long, brand string, sentiment string, {PLACE}, topic int, has_model boolean"


def _is_post() -> Column:
    return F.col("reason").isNull()


def classified_stream(feed: DataFrame, brands: list[str], lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """Every branded status as a post, and every rejected record with its ``reason`` and raw ``value``.

    Works on each row alone, so it fits a stream as well as a table.
    """
    tagged = feed_ops.tag_brands(feed_ops.validate_feed(feed), brands)
    rejected = F.col("reason").isNotNull()
    tagged = feed_ops.keep_computed(tagged, rejected | F.col("brand").isNotNull()).withColumns(
        {"text": F.when(~rejected, F.col("text")), "value": F.when(rejected, F.col("value"))}
    )
    return score_posts(tagged, lexicon, modifiers, keep=(*DELIVERY_ORDER, "value", "reason"))


def labelled_stream(feed: DataFrame, brands: list[str], lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """``id, brand, text, sentiment`` of every branded status, with its place in the feed.

    For streams that store no other column of a post: the others are not read from the messages.
    """
    tagged = feed_ops.tag_brands(feed_ops.validate_feed(feed), brands)
    tagged = tagged.select("id", "brand", "text", "reason", *DELIVERY_ORDER)
    posts = feed_ops.keep_computed(tagged, _is_post() & F.col("brand").isNotNull())
    return score_posts(posts, lexicon, modifiers, keep=tuple(DELIVERY_ORDER), columns=["id", "brand", "text", "sentiment"])


def _start(rows: DataFrame, process, checkpoint: str, trigger: str, mode: str = "append") -> StreamingQuery:
    writer = rows.writeStream.outputMode(mode).foreachBatch(process)
    return writer.option("checkpointLocation", checkpoint).trigger(processingTime=trigger).start()


def start_ingest(
    feed: DataFrame,
    brands: list[str],
    lexicon: DataFrame,
    modifiers: DataFrame,
    posts_path: str,
    quarantine_path: str,
    checkpoint: str,
    trigger: str = TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Start the ingest stream on a streaming feed DataFrame."""

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            n_posts, n_rejected = batch.agg(F.count_if(_is_post()), F.count_if(~_is_post())).first()
            if n_posts:
                batch.filter(_is_post()).select(*POST_COLUMNS, *DELIVERY_ORDER).write.mode("append").parquet(posts_path)
            if n_rejected:
                rejected = batch.filter(~_is_post()).select(*DELIVERY_ORDER, "value", "reason")
                rejected.write.mode("append").parquet(quarantine_path)
        finally:
            batch.unpersist()

    return _start(classified_stream(feed, brands, lexicon, modifiers), process, checkpoint, trigger)


def read_deliveries(spark: SparkSession, posts_path: str) -> DataFrame:
    """Every delivery of a post that :func:`start_ingest` has stored so far, with its place in the feed."""
    return stored_rows(spark, posts_path, DELIVERIES_SCHEMA)


def read_ingested_posts(spark: SparkSession, posts_path: str) -> DataFrame:
    """The posts that :func:`start_ingest` has stored so far, one row per status id."""
    return first_delivery(read_deliveries(spark, posts_path), POST_COLUMNS[1:])


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """The records that :func:`start_ingest` has rejected so far, each once."""
    return stored_rows(spark, quarantine_path, QUARANTINE_SCHEMA).dropDuplicates(feed_ops.RECORD_KEY)


def start_sentiment_counts(
    feed: DataFrame,
    brands: list[str],
    lexicon: DataFrame,
    modifiers: DataFrame,
    labels_path: str,
    checkpoint: str,
    trigger: str = TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Start keeping the brand and label of each status, by its first delivery so far.

    The state has one small row per status.  Each batch appends the rows of the
    statuses that it touched, so its cost follows the batch, not the state.
    """
    labels = first_delivery(labelled_stream(feed, brands, lexicon, modifiers), ["brand", "sentiment"])

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(labels_path)

    return _start(labels, process, checkpoint, trigger, mode="update")


def read_sentiment_counts(spark: SparkSession, labels_path: str) -> DataFrame:
    """Distinct statuses per brand and label so far."""
    latest = F.max_by(F.struct("brand", "sentiment"), "batch").alias("_p")
    labels = stored_rows(spark, labels_path, LABELS_SCHEMA).groupBy("id").agg(latest).select("_p.*")
    return labels.groupBy("brand", "sentiment").agg(F.count(F.lit(1)).alias("n_posts"))


def start_cluster_assignment(
    feed: DataFrame,
    brands: list[str],
    lexicon: DataFrame,
    modifiers: DataFrame,
    vocab_index: DataFrame,
    models: list[GroupModel],
    members_path: str,
    checkpoint: str,
    trigger: str = TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Start placing each newly ingested post into a topic of its group's model."""
    carried = ["brand", "sentiment", "text", *DELIVERY_ORDER]
    vocabulary = shared_vocabulary(vocab_index)

    def process(batch: DataFrame, batch_id: int) -> None:
        posts = first_delivery(batch, carried)
        posts = posts.withColumn("tokens", topic_tokens(F.col("text"))).drop("text").persist()
        try:
            if posts.isEmpty():
                return
            placed = assign_topics(posts, token_vectors(posts, vocabulary), models)
            placed = placed.select("id", "topic", F.lit(True).alias("has_model"))
            # Posts of groups without a model are stored too: one may turn out to be a status's first delivery.
            posts.drop("tokens").join(placed, "id", "left").write.mode("append").parquet(members_path)
        finally:
            posts.unpersist()

    return _start(labelled_stream(feed, brands, lexicon, modifiers), process, checkpoint, trigger)


def read_cluster_members(spark: SparkSession, members_path: str) -> DataFrame:
    """``id, brand, sentiment, topic`` of every status placed so far whose group has a model."""
    first = first_delivery(stored_rows(spark, members_path, MEMBERS_SCHEMA), ["brand", "sentiment", "topic", "has_model"])
    return first.filter("has_model").drop("has_model")
