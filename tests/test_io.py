"""Round trips of the writers and readers: corpus files, published values, JDBC and report JSON."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from brandlens.operators.clusters import brand_report, brand_report_json
from brandlens.plans import clusters as cluster_jobs
from brandlens.sources.corpus import export_corpus, read_corpus_documents, read_corpus_lines
from brandlens.sources.publish import publish_values
from brandlens.sources.tables import CLUSTER_LABELS_SCHEMA, CLUSTER_MEMBERS_SCHEMA, POSTS_SCHEMA


def _post(i, text, brand="Nike", sentiment="pos", loc="X", score=0.5):
    return (i, brand, text, sentiment, dt.date(2024, 1, 9), score, 1, 2, 7, loc, dt.datetime(2024, 1, 9, 8))


def test_corpus_round_trip(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="corpus-"), "c")
    texts = spark.createDataFrame(
        [("Nike", "pos", "one line"), ("Nike", "pos", "two\nlines"), ("Coke", "neg", "café ok")],
        "brand string, sentiment string, text string",
    )
    export_corpus(texts, path, max_records_per_file=1)
    lines = sorted((r.brand, r.sentiment, r.line) for r in read_corpus_lines(spark, path).collect())
    assert lines == [("Coke", "neg", "café ok"), ("Nike", "pos", "lines"), ("Nike", "pos", "one line"), ("Nike", "pos", "two")]
    docs = read_corpus_documents(spark, path).collect()
    assert len(docs) == 3 and all(d.path.startswith("file:") for d in docs)
    assert sorted(d.text.rstrip("\n") for d in docs) == ["café ok", "one line", "two\nlines"]


def test_publish_keeps_values_byte_for_byte(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="publish-"), "p")
    # Made-up raw messages, one with a line break and non-ASCII text.
    values = ['{"text":"a\\u00e9"}', '{"text": "x"}\n', "{oops"]
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "kafka_partition int, kafka_offset long, value string")
    publish_values(df, "parquet", {"path": path})
    assert sorted(r.value for r in spark.read.parquet(path).collect()) == sorted(values)


def test_report_json_documents(spark, sf001):
    report = cluster_jobs.brand_report_job(spark, sf001)
    docs = {r.brand: json.loads(r.json) for r in brand_report_json(report).collect()}
    rows = {r.brand: r for r in report.collect()}
    assert docs.keys() == rows.keys()
    for brand, doc in docs.items():
        r = rows[brand]
        assert doc["total_num_tweets"] == r.total_posts
        assert doc["total_retweet_cnt"] == r.total_retweets
        assert [c["id"] for c in doc["clusters"]] == [c.id for c in r.clusters]
        assert "total_avg_sentiment_score" in doc


def test_report_json_keeps_null_means(spark):
    posts = spark.createDataFrame([_post(1, "t", score=None)], POSTS_SCHEMA)
    report = brand_report(
        posts, spark.createDataFrame([], CLUSTER_MEMBERS_SCHEMA), spark.createDataFrame([], CLUSTER_LABELS_SCHEMA)
    )
    doc = json.loads(brand_report_json(report).first().json)
    assert doc["total_avg_sentiment_score"] is None and doc["clusters"] == []
