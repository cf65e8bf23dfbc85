"""Post-table reports against their DuckDB reference SQL, plus hand-made edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from brandlens.operators import reports
from brandlens.plans import reports as jobs
from brandlens.sources.tables import POSTS_SCHEMA
from tests.oracle import assert_same

CASES = [
    (jobs.brand_switchers_job, jobs.BRAND_SWITCHERS_SQL),
    (jobs.sentiment_counts_job, jobs.SENTIMENT_COUNTS_SQL),
    (jobs.sentiment_share_job, jobs.SENTIMENT_SHARE_SQL),
    (jobs.sentiment_breakdown_job, jobs.SENTIMENT_BREAKDOWN_SQL),
    (jobs.sentiment_pivot_job, jobs.SENTIMENT_PIVOT_SQL),
    (jobs.brand_totals_job, jobs.BRAND_TOTALS_SQL),
    (jobs.latest_posts_job, jobs.LATEST_POSTS_SQL),
    (jobs.brand_dashboard_job, jobs.BRAND_DASHBOARD_SQL),
    (jobs.daily_sentiment_trend_job, jobs.DAILY_SENTIMENT_TREND_SQL),
    (jobs.user_locations_job, jobs.USER_LOCATIONS_SQL),
    (jobs.brands_present_job, jobs.BRANDS_PRESENT_SQL),
    (jobs.eligible_brands_job, jobs.ELIGIBLE_BRANDS_SQL),
    (jobs.sentiment_labels_job, jobs.SENTIMENT_LABELS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def _post(i, brand="Nike", sentiment="pos", day=10, score=0.5, text=None, rt=1, fav=2, user=7, loc="X"):
    return (
        i, brand, text or f"post {i}", sentiment, dt.date(2024, 1, day), score, rt, fav, user, loc,
        dt.datetime(2024, 1, day, 12, 0, 0),
    )


def test_edge_cases(spark):
    rows = [
        _post(9, day=8),  # first day of the range
        _post(10, day=21),  # last day of the range
        _post(10, day=21),  # the same row appended twice
        _post(11, day=22, sentiment="neg"),  # outside the range, newest negative
        _post(12, brand=" ", day=10),  # blank brand
        _post(13, sentiment="Pos", day=10),  # case variant label
        _post(14, sentiment=None, day=10),
    ]
    posts = spark.createDataFrame(rows, POSTS_SCHEMA)
    counts = {(r.brand, r.sentiment): r.n_posts for r in reports.sentiment_counts(posts).collect()}
    assert counts == {("Nike", "pos"): 2}
    latest = reports.latest_posts(posts).collect()
    assert [(r.sentiment, r.rank, r.id) for r in sorted(latest, key=lambda r: (r.sentiment, r.rank))] == [
        ("neg", 1, 11), ("pos", 1, 10), ("pos", 2, 9),
    ]
    pivot = reports.sentiment_pivot(posts).collect()[0]
    assert (pivot.neu_count, pivot.neu_avg, pivot.neg_count) == (0, 0.0, 1)
    totals = reports.brand_totals(posts).collect()
    assert {r.brand: r.n_posts for r in totals} == {"Nike": 5}
    present = {r.brand: r.n_rows for r in reports.brands_present(posts).collect()}
    assert present == {"Nike": 5, " ": 1}


def test_label_thresholds(spark):
    rows = [_post(i, score=s) for i, s in enumerate([-0.2501, -0.25, 0.25, 0.2501, None])]
    posts = spark.createDataFrame(rows, POSTS_SCHEMA)
    got = {r.score: r.label for r in reports.sentiment_labels(posts).collect()}
    assert got == {-0.2501: "neg", -0.25: "neu", 0.25: "neu", 0.2501: "pos"}


def test_eligibility_boundary(spark):
    rows = [_post(i, brand="A") for i in range(61)] + [_post(100 + i, brand="B") for i in range(62)]
    posts = spark.createDataFrame(rows, POSTS_SCHEMA)
    assert [r.brand for r in reports.eligible_brands(posts).collect()] == ["B"]
