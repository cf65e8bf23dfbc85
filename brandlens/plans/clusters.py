"""Cluster report jobs over ``cluster_members`` and ``cluster_labels``, with DuckDB reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandlens.operators import clusters
from brandlens.session import fresh_dir
from brandlens.sources.tables import table


def cluster_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic cluster: posts, distinct users, retweets, favourites and mean score."""
    return clusters.cluster_stats(table(spark, folder, "cluster_members"))


_MEMBERS = "(SELECT DISTINCT * FROM cluster_members WHERE topic IS NOT NULL)"

CLUSTER_STATS_SQL = f"""
SELECT brand, sentiment, topic, count(*) AS n_posts, count(DISTINCT user_id) AS n_users,
  CAST(sum(coalesce(retweet_count, 0)) AS BIGINT) AS total_retweets,
  CAST(sum(coalesce(fav_count, 0)) AS BIGINT) AS total_favs,
  avg(sentiment_score) AS avg_score
FROM {_MEMBERS} m GROUP BY brand, sentiment, topic
"""


def topic_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily posts, users and mean score per topic cluster."""
    return clusters.topic_trend(table(spark, folder, "cluster_members"), table(spark, folder, "posts"))


TOPIC_TREND_SQL = f"""
SELECT m.brand, m.sentiment, m.topic, d.created_date, count(*) AS n_posts,
  count(DISTINCT m.user_id) AS n_users, avg(m.sentiment_score) AS avg_score
FROM {_MEMBERS} m
JOIN (SELECT id, min(created_date) AS created_date FROM posts GROUP BY id) d ON d.id = m.tweet_id
GROUP BY m.brand, m.sentiment, m.topic, d.created_date
"""


def approx_cluster_users_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic cluster: posts and an estimate of distinct users."""
    return clusters.approx_cluster_users(table(spark, folder, "cluster_members"))


def cluster_samples_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic cluster: its three lowest post ids."""
    return clusters.cluster_samples(table(spark, folder, "cluster_members"))


CLUSTER_SAMPLES_SQL = f"""
SELECT brand, sentiment, topic, list(tweet_id ORDER BY tweet_id) AS sample_ids FROM (
  SELECT *, row_number() OVER (PARTITION BY brand, sentiment, topic ORDER BY tweet_id) AS rk
  FROM (SELECT DISTINCT brand, sentiment, topic, tweet_id FROM {_MEMBERS} m) d
) r WHERE rk <= 3 GROUP BY brand, sentiment, topic
"""


def topic_words_split_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each topic label as its list of words."""
    return clusters.topic_words(table(spark, folder, "cluster_labels"))


TOPIC_WORDS_SPLIT_SQL = """
SELECT brand, sentiment, topic,
  CASE WHEN length(tw) = 0 THEN []::VARCHAR[] ELSE string_split(tw[1:length(tw) - 1], '|') END AS words
FROM (SELECT brand, sentiment, topic, min(topic_words) AS tw FROM cluster_labels
      WHERE sentiment IS NOT NULL GROUP BY brand, sentiment, topic) l
"""


def cluster_numbering_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each brand's clusters numbered (neg, pos, neu) and positioned (neg, neu, pos)."""
    return clusters.cluster_numbering(clusters.cluster_stats(table(spark, folder, "cluster_members")))


_NUMBERING_SQL = f"""
SELECT brand, sentiment, topic,
  CAST(row_number() OVER (PARTITION BY brand ORDER BY
    CASE sentiment WHEN 'neg' THEN 0 WHEN 'pos' THEN 1 WHEN 'neu' THEN 2 ELSE 3 END, sentiment, topic) AS INTEGER)
    AS cluster_id,
  CAST(row_number() OVER (PARTITION BY brand ORDER BY
    CASE sentiment WHEN 'neg' THEN 0 WHEN 'neu' THEN 1 WHEN 'pos' THEN 2 ELSE 3 END, sentiment, topic) AS INTEGER)
    AS list_position
FROM (SELECT DISTINCT brand, sentiment, topic FROM {_MEMBERS} m) k
"""

CLUSTER_NUMBERING_SQL = _NUMBERING_SQL


def cluster_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per cluster with statistics, numbering, samples and words."""
    return clusters.cluster_summary(table(spark, folder, "cluster_members"), table(spark, folder, "cluster_labels"))


CLUSTER_SUMMARY_SQL = f"""
SELECT s.brand, s.sentiment, s.topic, n.cluster_id, n.list_position, s.n_posts, s.n_users,
  s.total_retweets, s.total_favs, s.avg_score,
  coalesce(x.sample_ids, []::BIGINT[]) AS sample_ids, coalesce(w.words, []::VARCHAR[]) AS words
FROM ({CLUSTER_STATS_SQL}) s
JOIN ({_NUMBERING_SQL}) n USING (brand, sentiment, topic)
LEFT JOIN ({CLUSTER_SAMPLES_SQL}) x USING (brand, sentiment, topic)
LEFT JOIN ({TOPIC_WORDS_SPLIT_SQL}) w USING (brand, sentiment, topic)
"""


def brand_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per brand: totals, per-label figures and the list of its topic clusters."""
    return clusters.brand_report(
        table(spark, folder, "posts"),
        table(spark, folder, "cluster_members"),
        table(spark, folder, "cluster_labels"),
    )


def brand_report_json_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write each brand's report as one JSON document and return the documents."""
    docs = clusters.brand_report_json(brand_report_job(spark, folder))
    out = fresh_dir(spark, "brand_reports")
    docs.write.partitionBy("brand").text(out)
    return spark.read.schema("value string, brand string").text(out).select("brand", F.col("value").alias("json"))


def typical_posts_job(spark: SparkSession, folder: str) -> DataFrame:
    """The three posts that best show what each topic cluster is about."""
    return clusters.typical_posts(table(spark, folder, "cluster_members"), table(spark, folder, "posts"))


TYPICAL_POSTS_SQL = r"""
WITH m AS (SELECT DISTINCT brand, sentiment, topic, tweet_id AS id FROM cluster_members WHERE topic IS NOT NULL),
d AS (
  SELECT brand, sentiment, id, min(text) AS text,
    list_sort(list_filter(regexp_split_to_array(lower(min(text)), '[ \t\n\r\f\v;,#]'), lambda x: regexp_full_match(x, '[a-z]{4,}'))) AS tokens
  FROM posts WHERE (brand, sentiment, id) IN (SELECT (brand, sentiment, id) FROM m) GROUP BY ALL),
t AS (SELECT brand, sentiment, id, term, count(*) AS tf FROM (SELECT *, unnest(tokens) AS term FROM d) x GROUP BY ALL),
w AS (
  SELECT t.*, tf * ln(n / count(*) OVER (PARTITION BY t.brand, t.sentiment, term)) AS w
  FROM t JOIN (SELECT brand, sentiment, count(*) AS n FROM d GROUP BY ALL) s USING (brand, sentiment)),
v AS (SELECT brand, sentiment, id, term, w / sqrt(sum(w * w) OVER (PARTITION BY brand, sentiment, id)) AS v FROM w WHERE w > 0),
c AS (SELECT brand, sentiment, topic, term, sum(v) AS c FROM m JOIN v USING (brand, sentiment, id) GROUP BY ALL),
s AS (
  SELECT brand, sentiment, topic, id, sum(v * c) / any_value(norm) AS similarity
  FROM m JOIN v USING (brand, sentiment, id) JOIN c USING (brand, sentiment, topic, term)
  JOIN (SELECT brand, sentiment, topic, sqrt(sum(c * c)) AS norm FROM c GROUP BY ALL) n USING (brand, sentiment, topic)
  GROUP BY ALL),
r AS (
  SELECT brand, sentiment, topic, max(id) AS id, round(arg_max(similarity, id), 9) AS similarity
  FROM s JOIN d USING (brand, sentiment, id) GROUP BY brand, sentiment, topic, tokens)
SELECT r.brand, r.sentiment, topic, id, text, similarity,
  CAST(row_number() OVER (PARTITION BY r.brand, r.sentiment, topic ORDER BY similarity DESC, id DESC) AS INTEGER) AS rank
FROM r JOIN d USING (brand, sentiment, id) QUALIFY rank <= 3
"""
