"""Reports on small made-up posts with known answers: trends, voices, the brand report and rescored texts."""

from __future__ import annotations

import datetime as dt

from brandlens.operators.classify import compare_full_texts, rescore_posts
from brandlens.operators.clusters import approx_cluster_users, brand_report
from brandlens.operators.feed import validate_feed, with_full_text
from brandlens.operators.posts import merge_posts, one_row_per_id
from brandlens.operators.trends import brand_switchers, brand_voices, trending_terms
from brandlens.plans.topics import search_topic_counts
from brandlens.sources.tables import CLUSTER_LABELS_SCHEMA, CLUSTER_MEMBERS_SCHEMA, POSTS_SCHEMA, table
from tests.test_upkeep import feed_of, post, status


def posts_of(spark, rows):
    return spark.createDataFrame(rows, POSTS_SCHEMA)


def test_terms_trend_against_the_week_before(spark):
    quiet = [post(i, "shoes shoes good", day=1 + i % 8) for i in range(8)]
    loud = [post(100 + i, "Recall, shoes", day=9) for i in range(20)] + [post(100, "Recall, shoes", day=9, score=0.1)]
    found = [tuple(r)[2:] for r in trending_terms(posts_of(spark, quiet + loud + [post(200, "recall", brand=" ", day=9)])).collect()]
    # Day 9 has 20 posts, days 2 to 8 have 7, all of which hold "shoes".
    assert found == [("recall", 20, 0, 20 / 7)]
    assert trending_terms(posts_of(spark, [])).count() == 0


def test_an_account_has_one_voice(spark):
    def by(i, user, sentiment):
        return (*post(i, sentiment=sentiment)[:8], user, "X", dt.datetime(2024, 1, 9))

    rows = [by(i, 1, "pos") for i in range(5)] + [by(10, 2, "neg"), by(11, 3, "neg"), by(12, 3, "pos"), by(13, 4, "neu"), by(14, 4, "NEG")]
    assert [tuple(r) for r in brand_voices(posts_of(spark, rows + rows[:1])).collect()] == [("Nike", 4, 1, 2, 1, 9, 5, 0.0, 4 / 9)]


def test_moves_to_a_rival(spark):
    start = dt.datetime(2024, 1, 9)

    def said(i, user, brand, sentiment, hours):
        return (*post(i, brand=brand, sentiment=sentiment)[:8], user, "X", start + dt.timedelta(hours=hours))

    rows = [
        said(1, 1, "Nike", "neg", 0), said(2, 1, "Nike", "neg", 24), said(3, 1, "Puma", "pos", 48), said(4, 1, "Puma", "pos", 50),
        said(5, 2, "Nike", "neg", 0), said(6, 2, "Puma", "pos", 336), said(7, 2, "Coke", "pos", 337), said(8, 2, "Nike", "pos", 1),
        said(9, 3, "Nike", "neg", 5), said(10, 3, "Puma", "pos", 5), said(11, 3, " ", "pos", 6), said(12, 4, "Puma", "pos", 6),
    ]
    found = brand_switchers(posts_of(spark, rows + rows[:3])).collect()
    assert [tuple(r) for r in found] == [("Nike", "Puma", 2, 3, 2 / 3, (2 + 1 + 14) / 3)]
    assert brand_switchers(posts_of(spark, [])).count() == 0


def test_brand_report_with_known_values(spark):
    posts = [post(1, score=0.5), post(1, score=0.5), post(2, sentiment="neg", score=-0.5), post(3, sentiment="odd", score=None), post(4, brand="Coke", sentiment="neu", score=0.0)]
    members = [(1, 7, "Nike", "pos", 2, 1, 2, 0.5), (1, 7, "Nike", "pos", 2, 1, 2, 0.5), (2, 8, "Nike", "neg", 0, 3, None, -0.5)]
    labels = [("Nike", "pos", 2, "shoe|lace|")]
    report = brand_report(
        posts_of(spark, posts), spark.createDataFrame(members, CLUSTER_MEMBERS_SCHEMA), spark.createDataFrame(labels, CLUSTER_LABELS_SCHEMA)
    )
    found = {r.brand: tuple(r)[1:-1] for r in report.collect()}
    assert found == {"Nike": (3, 3, 6, 0.0, 1, 0.5, 0, 0.0, 1, -0.5), "Coke": (1, 1, 2, 0.0, 0, 0.0, 1, 0.0, 0, 0.0)}
    clusters = {r.brand: [tuple(c) for c in r.clusters] for r in report.collect()}
    assert clusters == {"Nike": [(1, 1, 1, 3, 0, -0.5, [2], []), (2, 1, 1, 1, 2, 0.5, [1], ["shoe", "lace"])], "Coke": []}
    users = approx_cluster_users(spark.createDataFrame(members, CLUSTER_MEMBERS_SCHEMA)).collect()
    assert sorted(tuple(r)[:3] for r in users) == [("Nike", "neg", 0), ("Nike", "pos", 2)]


def test_one_row_per_id_and_upsert(spark):
    stored = posts_of(spark, [post(1, "b"), post(1, "a"), post(1, "a"), post(2, "kept"), post(3, "old"), post(3, "older")])
    assert sorted((r.id, r.text) for r in one_row_per_id(stored).collect()) == [(1, "a"), (2, "kept"), (3, "old")]
    merged = merge_posts(stored, posts_of(spark, [post(3, "new"), post(4, "more")]))
    assert sorted((r.id, r.text) for r in merged.collect()) == [(1, "a"), (2, "kept"), (3, "new"), (4, "more")]


def test_full_texts_and_rescoring(spark, sf0001):
    lookups = table(spark, sf0001, "lexicon"), table(spark, sf0001, "modifiers")
    messages = [
        status(1, "so …", extended_tweet={"full_text": "so I hate Nike"}),
        status(1, "so …", extended_tweet={"full_text": "later"}),
        status(2, "I love Coke", extended_tweet={"full_text": "I love Coke"}),
        status(3, "cut …", extended_tweet={"full_text": None}),
        status(4, "cut …", extended_tweet="x"),
        status(5, "whole"),
    ]
    statuses = with_full_text(validate_feed(feed_of(spark, list(enumerate(messages)))))
    found = {r.id: (r.brand, r.full_brand, r.sentiment, r.full_sentiment, r.changed) for r in compare_full_texts(statuses, ["Nike", "Coke"], *lookups).collect()}
    assert found == {1: (None, "Nike", "neu", "neg", True), 2: ("Coke", "Coke", "pos", "pos", False)}
    posts = posts_of(spark, [post(1, "I hate it", score=None), post(1, "I hate it", sentiment="neg", score=0.1), post(2, "it is", sentiment=None)])
    once = rescore_posts(posts, *lookups)
    assert sorted((r.id, r.sentiment) for r in once.collect()) == [(1, "neg"), (2, "neu")]
    assert sorted(map(tuple, rescore_posts(once, *lookups).collect())) == sorted(map(tuple, once.collect()))


def test_planted_topics_give_their_number(spark):
    # Three disjoint word sets, long posts drawn from one each, plus frequent filler words.
    sets = [[f"{a}{b}word" for b in "abcdefgh"] for a in "xyz"]
    filler = " ".join(f"common{c}" for c in "abcdefghijkl")
    rows = [post(i, " ".join(sets[i % 3][(i * k + k // 3) % 8] for k in range(1, 400)) + f" {filler}" * 400) for i in range(120)]
    found = {r.k: r for r in search_topic_counts(spark, posts_of(spark, rows), candidates=(2, 3)).collect()}
    assert found[3].is_best and not found[2].is_best and found[3].n_train == 96
    assert 1 <= found[3].perplexity < found[2].perplexity
