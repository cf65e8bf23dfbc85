"""Feed jobs: validation, quarantine, tagging, scoring, folding, the producer filter and ingest.

Each ``*_job(spark, folder)`` reads ``feed_messages`` and the lookups
(``tracked_brands``, ``lexicon``, ``modifiers``) from ``folder``.  The ingest
jobs write the post table (partitioned by ``created_date``) and the quarantine
below the session's work folder and return what they wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandlens.functions.brands import brand_list
from brandlens.functions.sentiment import with_sentiment_score
from brandlens.operators import feed as feed_ops
from brandlens.operators.classify import classify, compare_full_texts, rescore_posts
from brandlens.operators.posts import merge_posts
from brandlens.session import fresh_dir
from brandlens.sources.feed import feed_table
from brandlens.sources.publish import publish_values
from brandlens.sources.tables import POST_COLUMNS, append_posts, by_date, read_posts_table, table

# Languages the producer keeps.
TRACK_LANGUAGES = ["en"]


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return feed_table(spark, os.path.join(folder, "feed_messages.parquet"))


def parse_feed_job(spark: SparkSession, folder: str) -> DataFrame:
    """Valid statuses of the feed, one row per record."""
    return feed_ops.parse_statuses(_feed(spark, folder))


def feed_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the rejected records with their reason to a quarantine table and return it."""
    out = fresh_dir(spark, "feed_quarantine")
    feed_ops.quarantine(_feed(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


def tag_brand_job(spark: SparkSession, folder: str) -> DataFrame:
    """The brand of every valid status, and whether it came from the quoted text."""
    brands = brand_list(table(spark, folder, "tracked_brands"))
    tagged = feed_ops.tag_brands(feed_ops.parse_statuses(_feed(spark, folder)), brands)
    return tagged.select("kafka_partition", "kafka_offset", "id", "brand", "via_quote")


def sentiment_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """The sentiment score of every valid status's own text."""
    statuses = feed_ops.parse_statuses(_feed(spark, folder))
    scored = with_sentiment_score(
        statuses, "text", table(spark, folder, "lexicon"), table(spark, folder, "modifiers")
    )
    return scored.select("kafka_partition", "kafka_offset", "id", "score")


def fold_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid status's text folded to ASCII."""
    folded = feed_ops.fold_texts(feed_ops.parse_statuses(_feed(spark, folder)))
    return folded.select("kafka_partition", "kafka_offset", "id", "folded")


def feed_dates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The instant and local date of every record's ``created_at`` text."""
    return feed_ops.timestamp_readings(_feed(spark, folder))


def track_and_publish_job(spark: SparkSession, folder: str) -> DataFrame:
    """Keep English statuses naming a tracked brand as a whole word; publish their raw values to a folder."""
    brands = brand_list(table(spark, folder, "tracked_brands"))
    valid = feed_ops.valid_records(_feed(spark, folder))
    kept = feed_ops.track_filter(valid, brands, TRACK_LANGUAGES)
    records = kept.select("kafka_partition", "kafka_offset", "value").dropDuplicates(feed_ops.RECORD_KEY)
    out = fresh_dir(spark, "published")
    publish_values(records, "parquet", {"path": out})
    return records


def mention_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per brand and creation date: statuses tagged from their own text and from the quoted text.

    One count per status id (its first delivery), so redeliveries count once.
    Shows how much of a brand's volume comes only through quotes.
    """
    brands = brand_list(table(spark, folder, "tracked_brands"))
    valid = feed_ops.valid_records(_feed(spark, folder))
    tagged = feed_ops.tag_brands(valid, brands).filter(F.col("brand").isNotNull())
    key = F.struct("kafka_ts", "kafka_partition", "kafka_offset")
    first = tagged.groupBy("id").agg(F.min_by(F.struct("brand", "created_date", "via_quote"), key).alias("_f"))
    return (
        first.select("_f.*")
        .groupBy("brand", "created_date")
        .agg(
            F.count_if(~F.col("via_quote")).cast("long").alias("n_own_text"),
            F.count_if(F.col("via_quote")).cast("long").alias("n_quoted"),
        )
    )


def classified_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The feed's valid, branded statuses as post rows, one per status id."""
    brands = brand_list(table(spark, folder, "tracked_brands"))
    valid = feed_ops.valid_records(_feed(spark, folder))
    return classify(valid, brands, table(spark, folder, "lexicon"), table(spark, folder, "modifiers"))


def ingest_feed_job(spark: SparkSession, folder: str) -> DataFrame:
    """Batch ingest: classify the feed, append it to a post table and quarantine rejects.

    The post table and the quarantine go to a fresh folder below the work
    folder; the stored post table is returned.
    """
    base = fresh_dir(spark, "ingest")
    posts_path, quarantine_path = os.path.join(base, "posts"), os.path.join(base, "quarantine")
    brands = brand_list(table(spark, folder, "tracked_brands"))
    checked = feed_ops.checked_once(_feed(spark, folder))
    try:
        valid = checked.filter(F.col("reason").isNull())
        posts = classify(valid, brands, table(spark, folder, "lexicon"), table(spark, folder, "modifiers"))
        append_posts(posts, posts_path)
        feed_ops.rejected_records(checked).write.mode("overwrite").parquet(quarantine_path)
    finally:
        checked.unpersist()
    return read_posts_table(spark, posts_path)


def posts_merge_job(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the classified feed into the stored post table; write and return the merged table."""
    merged = merge_posts(table(spark, folder, "posts"), classified_feed(spark, folder))
    out = fresh_dir(spark, "posts_merged")
    by_date(merged).write.partitionBy("created_date").parquet(out)
    return read_posts_table(spark, out).select(*POST_COLUMNS)


def cut_off_statuses_job(spark: SparkSession, folder: str) -> DataFrame:
    """Statuses that arrived cut off: what their full text changes in brand and label."""
    statuses = feed_ops.with_full_text(feed_ops.validate_feed(_feed(spark, folder)))
    brands = brand_list(table(spark, folder, "tracked_brands"))
    return compare_full_texts(statuses, brands, table(spark, folder, "lexicon"), table(spark, folder, "modifiers"))


def rescore_posts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score and label the whole post table anew; write and return it."""
    out = fresh_dir(spark, "posts_rescored")
    rescored = rescore_posts(table(spark, folder, "posts"), table(spark, folder, "lexicon"), table(spark, folder, "modifiers"))
    by_date(rescored).write.partitionBy("created_date").parquet(out)
    return read_posts_table(spark, out)


# DuckDB reference SQL over views named after the tables.  DuckDB's own JSON
# parser and time parser check the same validation rules independently.

_CHECKED_FEED = r"""
WITH r AS (SELECT DISTINCT kafka_partition, kafka_offset, kafka_ts, value FROM feed_messages),
p AS (SELECT *, CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS j FROM r),
c AS (
  SELECT *,
    coalesce(j IS NULL OR json_type(j) <> 'OBJECT', true) AS malformed,
    coalesce(json_type(j, '$.id_str'), 'NULL') = 'NULL' OR coalesce(json_type(j, '$.created_at'), 'NULL') = 'NULL'
      OR coalesce(json_type(j, '$.text'), 'NULL') = 'NULL' OR coalesce(json_type(j, '$.user'), 'NULL') = 'NULL'
      AS missing,
    json_extract_string(j, '$.id_str') AS id_str,
    json_extract_string(j, '$.created_at') AS created_raw
  FROM p),
v AS (
  SELECT *, CASE WHEN malformed THEN 'malformed' WHEN missing THEN 'missing_field'
    WHEN NOT regexp_full_match(id_str, '[0-9]{1,19}') OR try_cast(id_str AS BIGINT) IS NULL THEN 'bad_id'
    WHEN NOT regexp_full_match(created_raw, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}')
         OR try_strptime(created_raw, '%a %b %d %H:%M:%S %z %Y') IS NULL THEN 'bad_time'
    WHEN json_type(j, '$.text') <> 'VARCHAR' OR json_type(j, '$.user') <> 'OBJECT' THEN 'bad_type' END AS reason
  FROM c)
"""

PARSE_FEED_SQL = _CHECKED_FEED + r"""
SELECT kafka_partition, kafka_offset, CAST(id_str AS BIGINT) AS id,
  strptime(created_raw, '%a %b %d %H:%M:%S %z %Y') AS created_at,
  CAST(strptime(substr(created_raw, 5, 6) || ' ' || right(created_raw, 4), '%b %d %Y') AS DATE) AS created_date,
  json_extract_string(j, '$.text') AS text,
  json_extract_string(j, '$.quoted_status.text') AS quoted_text,
  try_cast(json_extract_string(j, '$.user.id') AS BIGINT) AS user_id,
  CASE WHEN json_type(j, '$.user.location') IS NULL THEN 'None'
       WHEN json_type(j, '$.user.location') = 'NULL' THEN NULL
       ELSE json_extract_string(j, '$.user.location') END AS user_location,
  json_extract_string(j, '$.lang') AS lang,
  coalesce(try_cast(json_extract_string(j, '$.retweet_count') AS BIGINT), 0) AS retweet_count,
  coalesce(try_cast(json_extract_string(j, '$.favorite_count') AS BIGINT), 0) AS fav_count
FROM v WHERE reason IS NULL
"""

FEED_QUARANTINE_SQL = _CHECKED_FEED + """
SELECT kafka_partition, kafka_offset, kafka_ts, value, reason FROM v WHERE reason IS NOT NULL
"""

TAG_BRAND_SQL = f"""
WITH s AS ({PARSE_FEED_SQL}),
t AS (
  SELECT kafka_partition, kafka_offset, id,
    (SELECT b.brand FROM tracked_brands b WHERE contains(s.text, b.brand) ORDER BY b.list_order LIMIT 1) AS own,
    (SELECT b.brand FROM tracked_brands b WHERE contains(s.quoted_text, b.brand) ORDER BY b.list_order LIMIT 1)
      AS quoted
  FROM s)
SELECT kafka_partition, kafka_offset, id, coalesce(own, quoted) AS brand,
  CASE WHEN own IS NOT NULL THEN false WHEN quoted IS NOT NULL THEN true END AS via_quote
FROM t
"""

FEED_DATES_SQL = """
WITH r AS (SELECT DISTINCT kafka_partition, kafka_offset, value FROM feed_messages),
p AS (SELECT *, CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS j FROM r),
s AS (SELECT kafka_partition, kafka_offset, json_extract_string(j, '$.created_at') AS raw FROM p
      WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.created_at') = 'VARCHAR'),
d AS (SELECT *, CASE WHEN regexp_full_match(raw, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}')
                      THEN try_strptime(raw, '%a %b %d %H:%M:%S %z %Y') END AS created_at FROM s)
SELECT kafka_partition, kafka_offset, raw, created_at,
  CASE WHEN created_at IS NOT NULL
       THEN CAST(strptime(substr(raw, 5, 6) || ' ' || right(raw, 4), '%b %d %Y') AS DATE) END AS created_date
FROM d
"""

MENTION_SOURCES_SQL = f"""
WITH t AS ({TAG_BRAND_SQL}),
s AS ({PARSE_FEED_SQL}),
k AS (SELECT DISTINCT kafka_partition, kafka_offset, kafka_ts FROM feed_messages),
f AS (
  SELECT t.id, arg_min(struct_pack(brand := t.brand, created_date := s.created_date, via_quote := t.via_quote),
                       struct_pack(ts := k.kafka_ts, p := t.kafka_partition, o := t.kafka_offset)) AS x
  FROM t JOIN s USING (kafka_partition, kafka_offset) JOIN k USING (kafka_partition, kafka_offset)
  WHERE t.brand IS NOT NULL GROUP BY t.id)
SELECT x.brand AS brand, x.created_date AS created_date,
  count(*) FILTER (WHERE NOT x.via_quote) AS n_own_text, count(*) FILTER (WHERE x.via_quote) AS n_quoted
FROM f GROUP BY 1, 2
"""
