"""Cluster reports against DuckDB SQL, and the numbering and sampling edge cases."""

from __future__ import annotations

import pytest

from brandlens.operators import clusters
from brandlens.plans import clusters as jobs
from brandlens.sources.tables import CLUSTER_LABELS_SCHEMA, CLUSTER_MEMBERS_SCHEMA, POSTS_SCHEMA
from tests.oracle import assert_same
from tests.test_upkeep import post

CASES = [
    (jobs.cluster_stats_job, jobs.CLUSTER_STATS_SQL),
    (jobs.cluster_samples_job, jobs.CLUSTER_SAMPLES_SQL),
    (jobs.topic_words_split_job, jobs.TOPIC_WORDS_SPLIT_SQL),
    (jobs.cluster_numbering_job, jobs.CLUSTER_NUMBERING_SQL),
    (jobs.cluster_summary_job, jobs.CLUSTER_SUMMARY_SQL),
    (jobs.topic_trend_job, jobs.TOPIC_TREND_SQL),
    (jobs.typical_posts_job, jobs.TYPICAL_POSTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_numbering_and_listing_orders(spark):
    members = spark.createDataFrame(
        [(1, 10, "Nike", s, 0, 1, 1, 0.1) for s in ("pos", "neu", "neg")], CLUSTER_MEMBERS_SCHEMA
    )
    got = {r.sentiment: (r.cluster_id, r.list_position) for r in clusters.cluster_numbering(clusters.cluster_stats(members)).collect()}
    assert got == {"neg": (1, 1), "pos": (2, 3), "neu": (3, 2)}


def test_stats_samples_and_words(spark):
    rows = [
        (5, 10, "Nike", "pos", 1, 1, None, 0.5),
        (5, 10, "Nike", "pos", 1, 1, None, 0.5),  # appended twice
        (3, 10, "Nike", "pos", 1, 2, 4, None),  # same user, second post
        (9, 11, "Nike", "pos", 1, None, 1, 0.1),
        (2, 12, "Nike", "pos", 1, 0, 0, 0.3),
        (4, 12, "Nike", "pos", None, 0, 0, 0.3),  # no topic
    ]
    members = spark.createDataFrame(rows, CLUSTER_MEMBERS_SCHEMA)
    st = clusters.cluster_stats(members).first()
    assert (st.n_posts, st.n_users, st.total_retweets, st.total_favs) == (4, 3, 3, 5)
    assert st.avg_score == pytest.approx(0.3)
    assert clusters.cluster_samples(members).first().sample_ids == [2, 3, 5]
    labels = spark.createDataFrame(
        [("Nike", "pos", 1, "a|Sugar | b|"), ("Nike", None, 1, "legacy|"), ("Nike", "neg", 0, "")],
        CLUSTER_LABELS_SCHEMA,
    )
    words = {(r.sentiment, r.topic): r.words for r in clusters.topic_words(labels).collect()}
    assert words == {("pos", 1): ["a", "Sugar ", " b"], ("neg", 0): []}
    summary = clusters.cluster_summary(members, labels.filter("sentiment = 'neg'")).first()
    assert summary.words == [] and summary.sample_ids == [2, 3, 5]


def test_typical_posts(spark):
    # Made-up posts: 1 and 2 hold the same words, 5 only one that all posts hold, 6 no word, 7 is not stored.
    texts = {1: "nike shoes laces", 2: "Laces, nike shoes", 3: "nike shoes", 4: "nike recall", 5: "nike"}
    posts = [post(i, f"{t} nike") for i, t in texts.items()] + [post(6, "no", sentiment="neg")]
    posts = spark.createDataFrame(posts, POSTS_SCHEMA)
    members = [(i, 1, "Nike", "neg" if i == 6 else "pos", int(i == 4), 0, 0, 0.5) for i in range(1, 8)]
    members += [(3, 1, "Nike", "pos", None, 0, 0, 0.5)]
    found = clusters.typical_posts(spark.createDataFrame(members * 2, CLUSTER_MEMBERS_SCHEMA), posts).collect()
    assert sorted((r.topic, r["rank"], r.id) for r in found) == [(0, 1, 2), (0, 2, 3), (1, 1, 4)]
    assert {r.id: r.text for r in found}[2] == "Laces, nike shoes nike" and [r.similarity for r in found if r.topic == 1] == [1.0]
    assert clusters.typical_posts(spark.createDataFrame([], CLUSTER_MEMBERS_SCHEMA), posts).count() == 0
