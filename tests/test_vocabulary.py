"""Text features and stand-in topics against DuckDB SQL, plus the worked examples."""

from __future__ import annotations


import pytest
from pyspark.sql import functions as F

from brandlens.functions.text import topic_tokens
from brandlens.operators import vocabulary as voc
from brandlens.operators.ranking import row_number_within
from brandlens.plans import vocabulary as jobs
from tests.oracle import assert_same

CASES = [
    (jobs.post_tokens_job, jobs.POST_TOKENS_SQL),
    (jobs.term_counts_job, jobs.TERM_COUNTS_SQL),
    (jobs.term_ranking_job, jobs.TERM_RANKING_SQL),
    (jobs.stopword_threshold_job, jobs.STOPWORD_THRESHOLD_SQL),
    (jobs.vocabulary_job, jobs.VOCABULARY_SQL),
    (jobs.vocabulary_index_job, jobs.VOCABULARY_INDEX_SQL),
    (jobs.corpus_stats_job, jobs.CORPUS_STATS_SQL),
    (jobs.document_term_counts_job, jobs.DOCUMENT_TERM_COUNTS_SQL),
    (jobs.cluster_label_table_job, jobs.CLUSTER_LABEL_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_tokenizer_example(spark):
    df = spark.createDataFrame([("Love my #Nike shoes, great! @nike nike2 Nike's;COKE the",)], "t string")
    assert df.select(topic_tokens(F.col("t")).alias("x")).first().x == ["love", "nike", "shoes", "coke"]


def test_threshold_example(spark):
    counts = spark.createDataFrame(
        [("B", "pos", t, n) for t, n in zip("abcdef", [9, 5, 5, 2, 1, 1])],
        "brand string, sentiment string, term string, n long",
    )
    th = voc.stopword_threshold(counts).first()
    assert (th.n_terms, th.stop_rank, th.threshold) == (6, 2, 5)
    vocab = sorted((r.term, r.n) for r in voc.vocabulary(counts, voc.stopword_threshold(counts)).collect())
    assert vocab == [("d", 2), ("e", 1), ("f", 1)]
    ids = {r.term: r.term_id for r in voc.vocabulary_index(voc.vocabulary(counts, voc.stopword_threshold(counts))).collect()}
    assert ids == {"d": 0, "e": 1, "f": 2}


def test_skipped_groups(spark):
    counts = spark.createDataFrame(
        [("A", "pos", "x", 3), ("A", "pos", "y", 1), ("B", "neg", "p", 2), ("B", "neg", "q", 2), ("B", "neg", "r", 2)],
        "brand string, sentiment string, term string, n long",
    )
    th = voc.stopword_threshold(counts)
    assert [(r.brand, r.threshold) for r in th.collect()] == [("B", 2)]
    assert voc.vocabulary(counts, th).count() == 0


def test_distributed_row_numbers_match_a_window(spark):
    rows = [("g%d" % (i % 3), i % 7, "t%03d" % i) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, n int, term string")
    ranked = row_number_within(df, ["g"], [F.col("n").desc(), F.col("term")], "rk", num_partitions=5)
    got = sorted((r.g, r.term, r.rk) for r in ranked.collect())
    want = []
    for g in ("g0", "g1", "g2"):
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        want += [(g, r[2], i + 1) for i, r in enumerate(members)]
    assert got == sorted(want)
