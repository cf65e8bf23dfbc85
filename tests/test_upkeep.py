"""Lasting tables and the jobs that keep them, on small made-up posts and statuses."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from brandlens.functions.brands import brand_list
from brandlens.operators import audit
from brandlens.operators.feed import parse_statuses, quarantine, withdrawn_ids
from brandlens.operators.posts import brand_posts
from brandlens.operators.reports import brand_comparisons
from brandlens.plans import upkeep
from brandlens.plans.feed import classified_feed
from brandlens.plans.streams import _drain
from brandlens.sources.feed import FEED_SCHEMA, feed_stream
from brandlens.sources.store import TableStore
from brandlens.sources.tables import CLUSTER_MEMBERS_SCHEMA, POSTS_SCHEMA, table
from brandlens.streaming import alerts
from brandlens.streaming import ingest as streams
from tests.oracle import rows_of_spark

START = dt.datetime(2024, 3, 20)


def new_dir(name):
    return os.path.join(tempfile.mkdtemp(prefix="upkeep-"), name)


def status(i, text, second=0, created="Wed Mar 20 00:00:00 +0000 2024", **more):
    """A made-up status message."""
    return {"id_str": str(i), "created_at": created, "text": text, "user": {"id": 5}, **more}


def feed_of(spark, messages):
    """Feed records from ``(seconds after the start, message)``."""
    rows = [(0, n, START + dt.timedelta(seconds=s), "Brands", m if isinstance(m, str) else json.dumps(m)) for n, (s, m) in enumerate(messages)]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def post(i, text="text", brand="Nike", sentiment="pos", day=9, score=0.5):
    return (i, brand, text, sentiment, dt.date(2024, 1, day), score, 1, 2, 7, "X", dt.datetime(2024, 1, day, 8))


@pytest.fixture
def folder(spark, sf0001):
    """Tables of a small made-up brand store; the lookups are real."""
    path = new_dir("tables")
    spark.createDataFrame([post(i, day=9 + i % 3) for i in range(1, 10)] + [post(1, day=10), post(2, day=11), post(2, "other copy")], POSTS_SCHEMA).write.parquet(f"{path}/posts.parquet")
    members = [(i, 7, "Nike", "pos", 0, 1, 2, 0.5) for i in (1, 2, 3, 99)]
    spark.createDataFrame(members, CLUSTER_MEMBERS_SCHEMA).write.parquet(f"{path}/cluster_members.parquet")
    notices = [{"delete": {"status": {"id_str": i, "id": 3}}} for i in ("2", "2", "77", "x", 4, "99999999999999999999")]
    messages = [status(3, "Nike is great"), status(50, "I hate Coke"), *notices, "{oops", status(51, "no brand")]
    feed_of(spark, list(enumerate(messages))).write.parquet(f"{path}/feed_messages.parquet")
    for name in ("lexicon", "modifiers", "tracked_brands"):
        table(spark, sf0001, name).write.parquet(f"{path}/{name}.parquet")
    return path


def test_store_switches_tables_in_one_step(spark):
    root = new_dir("store")
    store = TableStore(spark, root)
    assert store.read("t") is None
    rows = spark.createDataFrame([(1, "a", None), (2, "b", "x=1/y")], "id int, text string, day string")
    store.write("t", rows, split_by="day")
    assert TableStore(spark, root).read("t") is None  # not committed yet
    store.commit()
    assert rows_of_spark(TableStore(spark, root).read("t")) == rows_of_spark(rows)
    again = TableStore(spark, root)
    before = again.read("t")
    again.write("t", rows.where("day is null").withColumn("text", F.lit("new")), split_by="day", replace=[None])
    again.write("none", rows.where("false"), split_by="day")
    assert rows_of_spark(TableStore(spark, root).read("t")) == rows_of_spark(rows)
    again.commit()
    now = TableStore(spark, root)
    assert {r.text for r in now.read("t").collect()} == {"new", "b"} and now.read("none").columns == rows.columns and now.read("none").count() == 0
    assert before.count() == 2  # readers of the old version go on


def test_store_computes_rows_twice_at_most(spark):
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    rows = spark.range(100).selectExpr("id", "id % 3 AS day").mapInArrow(count, "id long, day long")
    store = TableStore(spark, new_dir("store"))
    store.write("t", rows, split_by="day")
    assert store.read("t").count() == 100 and computed.value <= 200


def test_additions_are_merged(spark):
    store = TableStore(spark, new_dir("store"))
    for i in range(9):
        store.extend("log", spark.range(i, i + 1), fan_in=4)
        assert len(store.tables["log"][1]) < 4
    assert sorted(r.id for r in store.read("log").collect()) == list(range(9))


def test_refresh_keeps_posts_and_replaces_reports(spark, folder, monkeypatch):
    fits = iter("ab")

    def clusters(spark, posts):
        """In place of a topic fit: every post in one topic, named anew on each run."""
        members = posts.select(F.col("id").alias("tweet_id"), "user_id", "brand", "sentiment", F.lit(0).alias("topic"), "retweet_count", "fav_count", F.col("score").alias("sentiment_score"))
        return members.distinct(), members.select("brand", "sentiment", "topic", F.lit(next(fits) + "|").alias("topic_words")).distinct()

    monkeypatch.setattr(upkeep, "build_clusters", clusters)
    target = new_dir("target")
    first = {r.brand: r for r in upkeep.refresh_reports_job(spark, folder, target).collect()}
    posts = rows_of_spark(TableStore(spark, target).read("posts"))
    assert sorted(r[0] for r in posts) == [1, 2, 2, 3, 4, 5, 6, 7, 8, 9, 50]
    assert (first["Nike"].total_posts, first["Coke"].neg_count, first["Nike"].clusters[0].topics) == (10, 1, ["a"])
    second = {r.brand: r for r in upkeep.refresh_reports_job(spark, folder, target).collect()}
    assert rows_of_spark(TableStore(spark, target).read("posts")) == posts
    assert [len(r.clusters) for r in second.values()] == [1, 1] and second["Nike"].clusters[0].topics == ["b"]
    assert TableStore(spark, target).read("report_documents").count() == 2


def test_withdrawn_posts_stay_out(spark, folder, monkeypatch):
    monkeypatch.setattr(upkeep, "build_clusters", lambda spark, posts: (table(spark, folder, "cluster_members"), spark.createDataFrame([], "brand string, sentiment string, topic int, topic_words string")))
    target = new_dir("target")
    left = upkeep.apply_deletions_job(spark, folder, target)
    assert sorted(r.id for r in left.collect()) == [1, 1, 3, 4, 5, 6, 7, 8, 9]
    store = TableStore(spark, target)
    assert sorted(r.tweet_id for r in store.read("cluster_members").collect()) == [1, 3, 99]
    assert sorted(r.id for r in store.read("withdrawn").collect()) == [2, 77]
    # The feed delivers a withdrawn status again.
    feed_of(spark, [(0, status(2, "Nike again")), (1, status(60, "Nike too"))]).write.mode("overwrite").parquet(f"{folder}/feed_messages.parquet")
    upkeep.refresh_reports_job(spark, folder, target)
    assert sorted({r.id for r in TableStore(spark, target).read("posts").collect()}) == [1, 3, 4, 5, 6, 7, 8, 9, 60]
    feed_of(spark, [(0, {"delete": {"status": {"id_str": "60"}}})]).write.mode("overwrite").parquet(f"{folder}/feed_messages.parquet")
    assert sorted({r.id for r in upkeep.apply_deletions_job(spark, folder, target).collect()}) == [1, 3, 4, 5, 6, 7, 8, 9]
    assert sorted(r.id for r in TableStore(spark, target).read("withdrawn").collect()) == [2, 60, 77]


def _ingest(spark, feed_path, base, folder):
    lookups = [table(spark, folder, t) for t in ("lexicon", "modifiers")]
    brands = brand_list(table(spark, folder, "tracked_brands"))
    paths = [os.path.join(base, p) for p in ("posts", "quarantine", "checkpoint")]
    _drain(streams.start_ingest(feed_stream(spark, feed_path, max_files_per_trigger=1), brands, *lookups, *paths))
    return streams.read_deliveries(spark, paths[0])


@pytest.mark.parametrize("backwards", [False, True])
def test_compaction_equals_ingest_in_any_order(spark, sf0001, backwards):
    feed = table(spark, sf0001, "feed_messages")
    parts = [feed.where(F.pmod(F.col("kafka_offset"), F.lit(4)) == i) for i in range(4)]
    source, base, target = new_dir("source"), new_dir("out"), new_dir("target")
    for part in reversed(parts) if backwards else parts:
        part.coalesce(1).write.mode("append").parquet(source)
        deliveries = _ingest(spark, source, base, sf0001)
        upkeep.compact_deliveries(TableStore(spark, target), deliveries)
    store = TableStore(spark, target)
    assert rows_of_spark(store.read("posts")) == rows_of_spark(classified_feed(spark, sf0001).select(*store.read("posts").columns))
    report = upkeep.compaction_report(store).collect()
    assert all(r.n_files == 1 and r.n_posts <= r.n_deliveries for r in report)
    assert sum(r.n_deliveries for r in report) == deliveries.select("kafka_partition", "kafka_offset").distinct().count()
    upkeep.compact_deliveries(store, deliveries)
    assert TableStore(spark, target).number == store.number == 3


def test_streams_without_a_brand_give_empty_tables(spark, sf0001):
    source, base = new_dir("source"), new_dir("out")
    feed_of(spark, [(0, status(1, "nothing tracked"))]).coalesce(1).write.parquet(source)
    assert _ingest(spark, source, base, sf0001).count() == 0
    assert streams.read_ingested_posts(spark, f"{base}/posts").count() == streams.read_quarantine(spark, f"{base}/quarantine").count() == 0
    store = TableStore(spark, f"{base}/tables")
    upkeep.compact_deliveries(store, streams.read_deliveries(spark, f"{base}/posts"))
    assert store.read("posts").count() == upkeep.compaction_report(store).count() == 0


def test_alarms_survive_a_restart(spark, sf0001):
    hour = 3600
    # One complaint an hour for a day, one delivered twice, then five in one hour; another brand starts late.
    messages = [(h * hour, status(h, "I hate Coke")) for h in range(24)] + [(30, status(0, "I hate Coke")), (60, "{oops")]
    messages += [(24 * hour + i, status(100 + i, "I hate Coke")) for i in range(5)] + [(26 * hour, status(200, "I hate Nike")), (26 * hour, status(201, "I love Coke"))]
    source, out = new_dir("source"), new_dir("out")
    lookups = [table(spark, sf0001, t) for t in ("lexicon", "modifiers")]
    for part in (messages[:10], messages[10:27], messages[27:]):
        feed_of(spark, part).coalesce(1).write.mode("append").parquet(source)
        _drain(alerts.start_alerts(feed_stream(spark, source, 1), ["Coke", "Nike"], *lookups, out, f"{out}/checkpoint"))
    found = {(r.brand, int((r.hour - START).total_seconds()) // hour): r[2:] for r in alerts.hourly_alarms(spark, out).collect()}
    assert found == {**{("Coke", h): (1, None, False) for h in range(24)}, ("Coke", 24): (5, 1.0, True), ("Nike", 26): (1, 0.0, True)}
    assert sorted((r.brand, r.n_neg) for r in alerts.read_alarms(spark, out).collect()) == [("Coke", 5), ("Nike", 1)]


def test_audit_law_and_counts(spark):
    fresh = spark.createDataFrame([(1, "Nike", "pos", dt.date(2024, 1, 9)), (2, "Nike", "neg", dt.date(2024, 1, 9)), (3, "Coke", "neu", dt.date(2024, 1, 10))], "id long, brand string, sentiment string, created_date date")
    stored = spark.createDataFrame([post(1, day=12), post(1, brand="Coke"), post(2, brand="Pepsi", sentiment=None), post(4, day=10), post(4, day=9)], POSTS_SCHEMA)
    found = {r.created_date.day: tuple(r)[1:] for r in audit.differences_by_day(audit.compare_ids(fresh, stored)).collect()}
    assert found == {9: (2, 3, 0, 1, 1, 1), 10: (1, 0, 1, 0, 0, 0)}


def test_delays_take_first_deliveries(spark):
    messages = [(i, status(i, "x")) for i in range(1, 21)] + [(59, status(1, "again")), (61, {"limit": {}})]
    found = [tuple(r)[1:] for r in audit.feed_throughput(feed_of(spark, messages)).orderBy("minute").collect()]
    assert found == [(21, 21, 20, 10.0, 19.0, 20.0), (1, 0, 0, None, None, None)]


def test_a_repeated_key_is_valid_json(spark):
    value = '{"id_str":"1","created_at":"Wed Mar 20 00:00:00 +0000 2024","text":"t","user":{"id":4,"id":5}}'
    feed = feed_of(spark, [(0, value), (1, value + " {}")])
    assert [r.user_id for r in parse_statuses(feed).collect()] == [5]
    assert [r.reason for r in quarantine(feed).collect()] == ["malformed"] and withdrawn_ids(feed).count() == 0


def test_three_brands_make_three_pairs(spark):
    posts = [post(1, "Nike or Coke or PepsiCoke"), post(1, "Nike or Coke or PepsiCoke"), post(2, "Nike Coke", sentiment="neg", score=None), post(3, "Coke coke nike"), post(4, "Nike Coke", sentiment="NEG")]
    found = {tuple(r) for r in brand_comparisons(spark.createDataFrame(posts, POSTS_SCHEMA), ["Pepsi", "Coke", "Nike"]).collect()}
    assert found == {("Pepsi", "Coke", 1, 1, 0, 0, 0.5), ("Pepsi", "Nike", 1, 1, 0, 0, 0.5), ("Coke", "Nike", 2, 1, 0, 1, 0.5)}


def test_each_condition_can_be_left_out(spark, folder):
    posts, members = table(spark, folder, "posts"), table(spark, folder, "cluster_members")
    chosen = lambda **by: len(brand_posts(posts, members, **by).collect())
    assert [chosen(), chosen(brand="Nike"), chosen(brand="nike"), chosen(sentiment="neg"), chosen(topic=0), chosen(topic=1)] == [10, 10, 0, 0, 4, 0]
    assert [chosen(start="2024-01-10"), chosen(end="2024-01-09"), chosen(topic=0, start="2024-01-10", end="2024-01-10")] == [6, 4, 1]
