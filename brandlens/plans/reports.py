"""Report jobs over the stored post table, and their DuckDB reference SQL.

Each ``*_job(spark, folder)`` reads ``posts`` (and ``tracked_brands``) from
``folder`` and returns the report for every brand.  The ``*_SQL`` constants
state the same results in DuckDB SQL over views named after the tables; the
test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brandlens.functions.brands import brand_list
from brandlens.operators import posts as post_ops
from brandlens.operators import reports, trends
from brandlens.session import fresh_dir
from brandlens.sources.tables import POST_COLUMNS, table

_REPORT_POSTS = """
    (SELECT DISTINCT * FROM posts
     WHERE trim(brand) <> '' AND sentiment IN ('pos', 'neu', 'neg'))"""


def sentiment_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Posts per brand and label from 8 to 21 January 2024."""
    return reports.sentiment_counts(table(spark, folder, "posts"))


SENTIMENT_COUNTS_SQL = f"""
SELECT brand, sentiment, count(*) AS n_posts
FROM {_REPORT_POSTS} p
WHERE created_date BETWEEN DATE '2024-01-08' AND DATE '2024-01-21'
GROUP BY brand, sentiment
"""


def sentiment_share_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each label's share of a brand's posts from 8 to 21 January 2024."""
    return reports.sentiment_share(table(spark, folder, "posts"))


SENTIMENT_SHARE_SQL = f"""
SELECT brand, sentiment, n_posts, n_posts / sum(n_posts) OVER (PARTITION BY brand) AS share
FROM ({SENTIMENT_COUNTS_SQL}) c
"""


def sentiment_breakdown_job(spark: SparkSession, folder: str) -> DataFrame:
    """All-time count and mean score per brand and label."""
    return reports.sentiment_breakdown(table(spark, folder, "posts"))


SENTIMENT_BREAKDOWN_SQL = f"""
SELECT brand, sentiment, count(*) AS n_posts, avg(score) AS avg_score
FROM {_REPORT_POSTS} p
GROUP BY brand, sentiment
"""


def sentiment_pivot_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per brand: count and mean of each label, 0 where missing."""
    return reports.sentiment_pivot(table(spark, folder, "posts"))


SENTIMENT_PIVOT_SQL = f"""
SELECT brand,
  count(*) FILTER (WHERE sentiment = 'pos') AS pos_count,
  coalesce(avg(score) FILTER (WHERE sentiment = 'pos'), 0) AS pos_avg,
  count(*) FILTER (WHERE sentiment = 'neu') AS neu_count,
  coalesce(avg(score) FILTER (WHERE sentiment = 'neu'), 0) AS neu_avg,
  count(*) FILTER (WHERE sentiment = 'neg') AS neg_count,
  coalesce(avg(score) FILTER (WHERE sentiment = 'neg'), 0) AS neg_avg
FROM {_REPORT_POSTS} p
GROUP BY brand
"""


def brand_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per brand: posts, total retweets and favourites, mean score."""
    return reports.brand_totals(table(spark, folder, "posts"))


BRAND_TOTALS_SQL = """
SELECT brand, count(*) AS n_posts,
  CAST(sum(coalesce(retweet_count, 0)) AS BIGINT) AS total_retweets,
  CAST(sum(coalesce(fav_count, 0)) AS BIGINT) AS total_favs,
  avg(score) AS avg_score
FROM (SELECT DISTINCT * FROM posts WHERE trim(brand) <> '') p
GROUP BY brand
"""


def latest_posts_job(spark: SparkSession, folder: str) -> DataFrame:
    """The three newest posts per brand and label."""
    return reports.latest_posts(table(spark, folder, "posts"))


LATEST_POSTS_SQL = f"""
SELECT brand, sentiment, CAST(rank AS INTEGER) AS rank, id, text FROM (
  SELECT brand, sentiment, id, text,
         row_number() OVER (PARTITION BY brand, sentiment ORDER BY id DESC) AS rank
  FROM (SELECT brand, sentiment, id, min(text) AS text FROM {_REPORT_POSTS} p GROUP BY brand, sentiment, id) d
) r WHERE rank <= 3
"""


def brand_dashboard_job(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard for every tracked brand: counts from 8 to 21 January 2024 and the latest texts."""
    return reports.brand_dashboard(table(spark, folder, "posts"), table(spark, folder, "tracked_brands"))


BRAND_DASHBOARD_SQL = f"""
WITH c AS ({SENTIMENT_COUNTS_SQL}), l AS ({LATEST_POSTS_SQL})
SELECT b.brand,
  coalesce((SELECT n_posts FROM c WHERE c.brand = b.brand AND sentiment = 'pos'), 0) AS pos_count,
  coalesce((SELECT n_posts FROM c WHERE c.brand = b.brand AND sentiment = 'neu'), 0) AS neu_count,
  coalesce((SELECT n_posts FROM c WHERE c.brand = b.brand AND sentiment = 'neg'), 0) AS neg_count,
  coalesce((SELECT list(text ORDER BY rank) FROM l WHERE l.brand = b.brand AND sentiment = 'pos'), []) AS latest_pos,
  coalesce((SELECT list(text ORDER BY rank) FROM l WHERE l.brand = b.brand AND sentiment = 'neu'), []) AS latest_neu,
  coalesce((SELECT list(text ORDER BY rank) FROM l WHERE l.brand = b.brand AND sentiment = 'neg'), []) AS latest_neg
FROM (SELECT DISTINCT brand FROM tracked_brands) b
"""


def daily_sentiment_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily posts and mean score per brand and label."""
    return reports.daily_sentiment_trend(table(spark, folder, "posts"))


DAILY_SENTIMENT_TREND_SQL = f"""
SELECT brand, created_date, sentiment, count(*) AS n_posts, avg(score) AS avg_score
FROM {_REPORT_POSTS} p
GROUP BY brand, created_date, sentiment
"""


def user_locations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users and posts per brand and stated location."""
    return reports.user_locations(table(spark, folder, "posts"))


USER_LOCATIONS_SQL = """
SELECT brand, user_location, count(DISTINCT user_id) AS n_users, count(*) AS n_posts
FROM (SELECT DISTINCT * FROM posts WHERE trim(brand) <> '') p
GROUP BY brand, user_location
"""


def brands_present_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every brand value with its distinct rows and ids."""
    return reports.brands_present(table(spark, folder, "posts"))


BRANDS_PRESENT_SQL = """
SELECT brand, count(*) AS n_rows, count(DISTINCT id) AS n_ids
FROM (SELECT DISTINCT * FROM posts) p
GROUP BY brand
"""


def eligible_brands_job(spark: SparkSession, folder: str) -> DataFrame:
    """Brands with at least 62 posts."""
    return reports.eligible_brands(table(spark, folder, "posts"))


ELIGIBLE_BRANDS_SQL = """
SELECT brand, count(*) AS n_posts
FROM (SELECT DISTINCT * FROM posts WHERE trim(brand) <> '') p
GROUP BY brand HAVING count(*) >= 62
"""


def sentiment_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored posts relabelled from their score, with agreement."""
    return reports.sentiment_labels(table(spark, folder, "posts"))


SENTIMENT_LABELS_SQL = """
SELECT id, score, sentiment AS stored, label, coalesce(sentiment = label, false) AS agrees
FROM (SELECT *, CASE WHEN score < -0.25 THEN 'neg' WHEN score > 0.25 THEN 'pos' ELSE 'neu' END AS label
      FROM (SELECT DISTINCT * FROM posts) d WHERE score IS NOT NULL) p
"""


def posts_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the post table with one row per id, and return the written table."""
    out = fresh_dir(spark, "posts_dedup")
    post_ops.one_row_per_id(table(spark, folder, "posts")).write.parquet(out)
    return spark.read.parquet(out).select(*POST_COLUMNS)


def brand_posts_job(
    spark: SparkSession,
    folder: str,
    brand: str | None = "Apple",
    sentiment: str | None = "pos",
    topic: int | None = 0,
    start: str | None = reports.DEFAULT_START,
    end: str | None = reports.DEFAULT_END,
) -> DataFrame:
    """The posts behind a figure: one brand, label, topic and date range; pass None to leave a condition out."""
    posts, members = table(spark, folder, "posts"), table(spark, folder, "cluster_members")
    return post_ops.brand_posts(posts, members, brand, sentiment, topic, start, end)


BRAND_POSTS_SQL = """
SELECT DISTINCT * FROM posts p
WHERE brand = 'Apple' AND sentiment = 'pos' AND created_date BETWEEN DATE '2024-01-08' AND DATE '2024-01-21'
  AND EXISTS (SELECT 1 FROM cluster_members m
              WHERE m.tweet_id = p.id AND m.brand = p.brand AND m.sentiment = p.sentiment AND m.topic = 0)
"""


def brand_comparisons_job(spark: SparkSession, folder: str) -> DataFrame:
    """Posts that name two tracked brands together, with their labels and mean score."""
    return reports.brand_comparisons(table(spark, folder, "posts"), brand_list(table(spark, folder, "tracked_brands")))


BRAND_COMPARISONS_SQL = """
SELECT a.brand AS brand_a, b.brand AS brand_b, count(*) AS n_posts,
  count(*) FILTER (WHERE sentiment = 'pos') AS pos_count, count(*) FILTER (WHERE sentiment = 'neu') AS neu_count,
  count(*) FILTER (WHERE sentiment = 'neg') AS neg_count, avg(score) AS avg_score
FROM (SELECT DISTINCT * FROM posts WHERE sentiment IN ('pos', 'neu', 'neg')) p
JOIN tracked_brands a ON contains(p.text, a.brand)
JOIN tracked_brands b ON contains(p.text, b.brand) AND a.list_order < b.list_order
GROUP BY a.brand, b.brand
"""


def trending_terms_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per brand and day, the terms that appear in far more posts than in the week before."""
    return trends.trending_terms(table(spark, folder, "posts"))


TRENDING_TERMS_SQL = r"""
WITH d AS (SELECT brand, created_date, id, min(text) AS text FROM posts WHERE trim(brand) <> '' GROUP BY ALL),
t AS (SELECT DISTINCT brand, created_date, id, unnest(regexp_split_to_array(lower(text), '[ \t\n\r\f\v;,#]')) AS term FROM d),
c AS (SELECT brand, created_date, term, count(*) AS n_posts FROM t WHERE regexp_full_match(term, '[a-z]{4,}') GROUP BY ALL),
s AS (SELECT brand, created_date, count(*) AS n FROM d GROUP BY ALL),
b AS (SELECT c.*, s.n,
        (SELECT coalesce(sum(n_posts), 0) FROM c x WHERE x.brand = c.brand AND x.term = c.term
           AND x.created_date BETWEEN c.created_date - 7 AND c.created_date - 1) AS n_before,
        (SELECT sum(n) FROM s x WHERE x.brand = c.brand AND x.created_date BETWEEN c.created_date - 7 AND c.created_date - 1) AS before
      FROM c JOIN s USING (brand, created_date))
SELECT brand, created_date, term, n_posts, CAST(n_before AS BIGINT) AS n_before, n * (n_before + 1) / before AS expected
FROM b WHERE before > 0 AND created_date >= (SELECT min(created_date) + 7 FROM posts)
  AND n_posts - n * (n_before + 1) / before - 3 * sqrt(n * (n_before + 1) / before) > 1e-9
"""


def brand_voices_job(spark: SparkSession, folder: str) -> DataFrame:
    """How accounts, each with one voice, judge each brand."""
    return trends.brand_voices(table(spark, folder, "posts"))


BRAND_VOICES_SQL = """
WITH u AS (
  SELECT brand, user_id, count(*) AS n, count(*) FILTER (WHERE sentiment = 'pos') AS pos, count(*) FILTER (WHERE sentiment = 'neg') AS neg
  FROM (SELECT DISTINCT * FROM posts WHERE trim(brand) <> '' AND sentiment IN ('pos', 'neu', 'neg')) p GROUP BY brand, user_id)
SELECT brand, count(*) AS n_users, count(*) FILTER (WHERE pos > neg) AS pos_users, count(*) FILTER (WHERE pos = neg) AS neu_users,
  count(*) FILTER (WHERE pos < neg) AS neg_users, CAST(sum(n) AS BIGINT) AS n_posts, max(n) AS top_posts,
  sum(sign(pos - neg)) / count(*) AS user_balance, sum(pos - neg) / sum(n) AS post_balance
FROM u GROUP BY brand
"""


def brand_switchers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Who complains about a brand and praises a rival within the next two weeks."""
    return trends.brand_switchers(table(spark, folder, "posts"))


BRAND_SWITCHERS_SQL = """
WITH c AS (SELECT DISTINCT user_id, brand, id, created_at FROM posts WHERE sentiment = 'neg' AND trim(brand) <> ''),
l AS (
  SELECT c.*, p.brand AS to_brand, min(p.created_at) AS praised_at FROM c
  JOIN posts p ON p.user_id = c.user_id AND p.sentiment = 'pos' AND trim(p.brand) <> '' AND p.brand <> c.brand
    AND p.created_at > c.created_at AND p.created_at <= c.created_at + INTERVAL 336 HOUR
  GROUP BY ALL)
SELECT l.brand AS from_brand, to_brand, count(DISTINCT user_id) AS n_users, count(*) AS n_complaints,
  count(DISTINCT user_id) / (SELECT count(DISTINCT user_id) FROM c WHERE c.brand = l.brand) AS share,
  avg(epoch_us(praised_at) - epoch_us(created_at)) / 86400e6 AS avg_days
FROM l GROUP BY l.brand, to_brand
"""
