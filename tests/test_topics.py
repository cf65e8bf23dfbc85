"""Topic models: the laws every fit must obey, the text report format and a planted-topic recovery."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from brandlens.operators import topics as tp
from brandlens.operators import vocabulary as voc
from brandlens.plans.topics import TopicRun
from brandlens.sources.tables import POSTS_SCHEMA, table


@pytest.fixture(scope="module")
def run(spark, sf001):
    return TopicRun(spark, table(spark, sf001, "posts"))


def test_models_obey_laws(spark, run):
    stats = {(r.brand, r.sentiment): r.vocab_size for r in run.features.stats().collect()}
    modelled = {k for k, v in stats.items() if v > 0}
    assert {(m.brand, m.sentiment) for m in run.models} == modelled
    top = run.top_terms().collect()
    vocab = {(r.brand, r.sentiment, r.term) for r in run.vocab_index.collect()}
    by_topic: dict = {}
    for r in top:
        by_topic.setdefault((r.brand, r.sentiment, r.topic), []).append(r)
    assert {(b, s) for b, s, _ in by_topic} == modelled
    for (b, s, t), rows in by_topic.items():
        assert t in (0, 1, 2)
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, min(10, stats[(b, s)]) + 1))
        assert len({r.term for r in rows}) == len(rows)
        assert all((b, s, r.term) in vocab for r in rows)
        weights = [r.weight for r in rows]
        assert all(0 < w <= 1 for w in weights)
        assert weights == sorted(weights, reverse=True)
        assert sum(weights) <= 1 + 1e-9
    sums = run.distributions.groupBy("brand", "sentiment", "topic").agg(F.sum("weight").alias("s")).collect()
    assert all(abs(r.s - 1) < 1e-6 for r in sums)


def test_assignment_laws(spark, run):
    assigned = run.assign_topics()
    counts = voc.document_term_counts(run.features.tokens, run.vocab_index).select("brand", "sentiment", "id").distinct()
    joined = assigned.join(counts.withColumn("has", F.lit(True)), ["brand", "sentiment", "id"], "left").collect()
    assert joined
    for r in joined:
        assert (r.topic is None) == (r.has is None)
        if r.topic is not None:
            assert r.topic in (0, 1, 2)
            assert 1 / 3 - 1e-9 <= r.probability <= 1 + 1e-9


def test_report_lines_format(spark):
    terms = spark.createDataFrame(
        [("Nike", "pos", 0, 1, "shoe", 0.25), ("Nike", "pos", 0, 2, "lace", 1 / 3), ("Nike", "pos", 2, 1, "sole", 1e-5)],
        "brand string, sentiment string, topic int, rank int, term string, weight double",
    )
    stats = spark.createDataFrame([("Nike", "pos", 7, 20, 9, 4)], "brand string, sentiment string, n_documents long, n_tokens long, n_terms long, vocab_size long")
    lines = [r.line for r in tp.report_lines(terms, stats).orderBy("line_no").collect()]
    assert lines == [
        "*************  Nike  POSITIVE  ****************",
        "Topic #1", "shoe\t0.25", "lace\t0.333333333333", "",
        "Topic #2", "",
        "Topic #3", "sole\t1e-05", "",
        "3 topics distributed over 7 documents and 4 unique words",
        "-" * 67,
    ]


def test_planted_topics_are_recovered(spark):
    # Made-up posts: three disjoint word sets, each post drawn from one, plus frequent filler words.
    sets = [["alpha", "bravo", "charlie", "delta"], ["echo", "foxtrot", "golf", "hotel"], ["india", "juliet", "kilo", "lima"]]
    filler = ["common%s" % c for c in "abcdefghij"]
    rows = []
    for i in range(300):
        words = sets[i % 3]
        text = " ".join(words[(i + k) % 4] for k in range(40)) + " " + " ".join(filler * 40)
        rows.append((i, "Nike", text, "pos", dt.date(2024, 1, 10), 0.5, 0, 0, i, "X", dt.datetime(2024, 1, 10)))
    posts = spark.createDataFrame(rows, POSTS_SCHEMA)
    run = TopicRun(spark, posts)
    top = run.top_terms(4).collect()
    found = {}
    for r in top:
        found.setdefault(r.topic, set()).add(r.term)
    assert sorted(sorted(v) for v in found.values()) == sorted(sorted(s) for s in sets)
    assigned = {r.id: r.topic for r in run.assign_topics().collect()}
    for k in range(3):
        assert len({assigned[i] for i in range(k, 300, 3)}) == 1


def _vectors_of(spark, n_brands):
    """Made-up documents of several brands: term counts as stored vectors, and the vocabulary."""
    ids = spark.range(40 * n_brands).select(F.format_string("Brand%d", F.col("id") % n_brands).alias("brand"), F.lit("pos").alias("sentiment"), "id")
    counts = ids.select("*", F.explode(F.sequence(F.lit(0), F.lit(5))).alias("t")).select(
        "brand", "sentiment", "id", ((F.col("id") + F.col("t")) % 9).cast("int").alias("term_id"), F.lit(1).cast("long").alias("n")
    )
    vocab_index = counts.select("brand", "sentiment", "term_id", F.format_string("term%d", "term_id").alias("term")).distinct()
    return tp.term_vectors(counts, vocab_index), vocab_index


def _n_jobs(spark):
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup())


def test_all_groups_are_fitted_in_the_same_passes(spark):
    taken = []
    for n_brands in (1, 6):
        vectors, _ = _vectors_of(spark, n_brands)
        before = _n_jobs(spark)
        models = tp.fit_group_models(vectors, k=2, max_iter=3)
        taken.append(_n_jobs(spark) - before)
        assert [m.brand for m in models] == [f"Brand{i}" for i in range(n_brands)]
    assert taken[1] <= taken[0] + 2


def test_token_vectors_count_each_document_in_place(spark):
    rows = [
        ("Nike", "pos", 1, ["shoe", "lace", "shoe", "rare"]),
        ("Nike", "neg", 2, ["lace", "shoe"]),
        ("Nike", "pos", 3, ["rare"]),
        ("Nike", "pos", 4, []),
        ("Coke", "pos", 5, ["shoe"]),
    ]
    documents = spark.createDataFrame(rows, "brand string, sentiment string, id long, tokens array<string>")
    terms = [("Nike", "pos", "lace", 0), ("Nike", "pos", "shoe", 1), ("Nike", "neg", "shoe", 0)]
    vocab_index = spark.createDataFrame(terms, "brand string, sentiment string, term string, term_id int")
    vectors = tp.token_vectors(documents, tp.shared_vocabulary(vocab_index))
    assert "Exchange" not in vectors._jdf.queryExecution().executedPlan().toString()
    joined = tp.term_vectors(voc.document_term_counts(documents, vocab_index), vocab_index)
    assert sorted(map(tuple, vectors.collect())) == sorted(map(tuple, joined.select(*vectors.columns).collect())) == [
        (1, 2, [0, 1], [1.0, 2.0], "Nike", "pos"),
        (2, 1, [0], [1.0], "Nike", "neg"),
    ]
