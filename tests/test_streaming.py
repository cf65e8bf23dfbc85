"""Streaming ingest: same table as the batch job, no loss or duplicates across a restart or a replay."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from brandlens.functions.brands import brand_list
from brandlens.operators.classify import classify
from brandlens.operators.feed import validate_feed
from brandlens.plans.feed import classified_feed
from brandlens.sources.feed import FEED_SCHEMA, feed_stream
from brandlens.sources.tables import append_posts, read_posts_table, table
from brandlens.streaming import ingest as streams
from tests.oracle import rows_of_spark


def _split_feed(spark, folder, out, parts=3):
    feed = table(spark, folder, "feed_messages")
    bounds = feed.agg(F.max("kafka_offset")).first()[0] + 1
    paths = []
    for i in range(parts):
        lo, hi = bounds * i // parts, bounds * (i + 1) // parts
        path = os.path.join(out, f"part-{i}")
        feed.filter((F.col("kafka_offset") >= lo) & (F.col("kafka_offset") < hi)).write.parquet(path)
        paths.append(path)
    return paths


def _data_files(path):
    return [f for f in os.listdir(path) if f.endswith(".parquet") and not f.startswith(".")]


def _run(spark, source, base, folder):
    query = streams.start_ingest(
        feed_stream(spark, source, max_files_per_trigger=1),
        brand_list(table(spark, folder, "tracked_brands")),
        table(spark, folder, "lexicon"),
        table(spark, folder, "modifiers"),
        os.path.join(base, "posts"),
        os.path.join(base, "quarantine"),
        os.path.join(base, "checkpoint"),
        trigger="1 second",
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def test_stream_restart_and_replay_match_batch(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    parts = _split_feed(spark, sf001, os.path.join(scratch, "parts"))
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    base = os.path.join(scratch, "out")
    # First run sees only the first part of the feed, then stops.
    for f in _data_files(parts[0]):
        os.link(os.path.join(parts[0], f), os.path.join(source, "a-" + f))
    _run(spark, source, base, sf001)
    # The rest of the feed lands; the job restarts from its checkpoint.
    for i, p in enumerate(parts[1:], start=1):
        for f in _data_files(p):
            os.link(os.path.join(p, f), os.path.join(source, f"{'bc'[i - 1]}-" + f))
    # Drop the last batch's commit mark, as if the job died after writing it.
    commits = os.path.join(base, "checkpoint", "commits")
    _run(spark, source, base, sf001)
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    if os.path.exists(os.path.join(commits, f".{last}.crc")):
        os.remove(os.path.join(commits, f".{last}.crc"))
    _run(spark, source, base, sf001)
    streamed = streams.read_ingested_posts(spark, os.path.join(base, "posts"))
    batch = classified_feed(spark, sf001)
    assert streamed.count() == streamed.select("id").distinct().count()
    assert rows_of_spark(streamed) == rows_of_spark(batch.select(*streamed.columns))
    quarantined = streams.read_quarantine(spark, os.path.join(base, "quarantine"))
    assert quarantined.count() == quarantined.select("kafka_partition", "kafka_offset").distinct().count() > 0


def _late_deliveries(spark, source):
    """Made-up statuses, each delivered twice with other content; the later file holds the earlier delivery of id 1."""

    def record(offset, second, status_id, text, day):
        status = {"id_str": str(status_id), "created_at": f"Wed Jan {day} 10:00:00 +0000 2024", "text": text, "user": {"id": 5}}
        return (0, offset, dt.datetime(2024, 1, 12, 0, 0, second), "Brands", json.dumps(status))

    batches = [
        [record(1, 20, 1, "I love Coke", 10), record(2, 21, 2, "Nike is great", 10)],
        [record(3, 10, 1, "I hate Pepsi", 11), record(4, 30, 2, "Nike is horrible", 11)],
    ]
    for rows in batches:
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    return spark.read.schema(FEED_SCHEMA).parquet(source)


def test_late_differing_deliveries_match_batch(spark, sf001):
    base = tempfile.mkdtemp(prefix="stream-late-")
    source = os.path.join(base, "source")
    lookups = table(spark, sf001, "lexicon"), table(spark, sf001, "modifiers")
    brands = ["Coke", "Pepsi", "Nike"]
    valid = validate_feed(_late_deliveries(spark, source)).filter("reason is null")
    want = classify(valid, brands, *lookups)
    assert {(r.id, r.brand) for r in want.collect()} == {(1, "Pepsi"), (2, "Nike")}

    def feed():
        return feed_stream(spark, source, max_files_per_trigger=1)

    def path(name):
        return os.path.join(base, name)

    started = [
        streams.start_ingest(feed(), brands, *lookups, path("posts"), path("quarantine"), path("c1")),
        streams.start_sentiment_counts(feed(), brands, *lookups, path("labels"), path("c2")),
    ]
    for query in started:
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    posts = streams.read_ingested_posts(spark, path("posts"))
    assert rows_of_spark(posts) == rows_of_spark(want.select(*posts.columns))
    counts = streams.read_sentiment_counts(spark, path("labels"))
    assert rows_of_spark(counts) == rows_of_spark(want.groupBy("brand", "sentiment").count())


def test_append_skips_ids_stored_under_another_date(spark, sf001):
    path = os.path.join(tempfile.mkdtemp(prefix="append-"), "posts")
    posts = classified_feed(spark, sf001).orderBy("id").limit(20).persist()
    append_posts(posts, path)
    append_posts(posts.withColumn("created_date", F.date_add("created_date", 1)), path)
    assert rows_of_spark(read_posts_table(spark, path)) == rows_of_spark(posts.select(*read_posts_table(spark, path).columns))


def test_running_counts_match_batch(spark, sf001):
    base = tempfile.mkdtemp(prefix="stream-counts-")
    folder = sf001
    query = streams.start_sentiment_counts(
        feed_stream(spark, os.path.join(folder, "feed_messages.parquet")),
        brand_list(table(spark, folder, "tracked_brands")),
        table(spark, folder, "lexicon"),
        table(spark, folder, "modifiers"),
        os.path.join(base, "labels"),
        os.path.join(base, "checkpoint"),
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = {(r.brand, r.sentiment): r.n_posts for r in streams.read_sentiment_counts(spark, os.path.join(base, "labels")).collect()}
    want = {
        (r.brand, r.sentiment): r["count"]
        for r in classified_feed(spark, folder).groupBy("brand", "sentiment").count().collect()
    }
    assert got == want


def test_stream_cluster_placement(spark, sf001):
    from brandlens.plans.streams import stream_cluster_posts_job

    placed = stream_cluster_posts_job(spark, sf001)
    batch = classified_feed(spark, sf001)
    rows = placed.collect()
    assert len(rows) == len({r.id for r in rows}) > 0
    assert {r.topic for r in rows} <= {0, 1, 2, None}
    by_id = {r.id: (r.brand, r.sentiment) for r in batch.collect()}
    assert all(by_id[r.id] == (r.brand, r.sentiment) for r in rows)
    groups = {(r.brand, r.sentiment) for r in rows}
    assert {r.id for r in rows} == {i for i, g in by_id.items() if g in groups}


def test_messages_are_parsed_once(spark, sf0001):
    feed, lookups = table(spark, sf0001, "feed_messages"), [table(spark, sf0001, name) for name in ("lexicon", "modifiers")]
    posts = streams.classified_stream(feed, ["Nike"], *lookups).filter("reason IS NULL")
    for rows in (posts, classified_feed(spark, sf0001)):
        assert rows._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1


def test_labels_need_no_other_column_of_a_message(spark, sf0001):
    feed, lookups = table(spark, sf0001, "feed_messages"), [table(spark, sf0001, name) for name in ("lexicon", "modifiers")]
    labelled = streams.labelled_stream(feed, ["Nike"], *lookups)
    whole = streams.classified_stream(feed, ["Nike"], *lookups).filter("reason IS NULL")
    assert rows_of_spark(labelled) == rows_of_spark(whole.select(*labelled.columns))
    plans = [rows._jdf.queryExecution().optimizedPlan().toString() for rows in (labelled, whole)]
    assert plans[0].count("from_json(") == 1
    assert ["$.location" in plan for plan in plans] == [False, True]
