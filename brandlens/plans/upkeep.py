"""Jobs that keep lasting tables: refresh everything, apply deletions, compact streamed posts, audit the ingest.

Each job takes the folder of its input tables and the ``target`` folder of a
:class:`~brandlens.sources.store.TableStore`, and switches all its tables there in one step.  A later run to
the same target goes on from the tables in it.  Without a target a job uses a fresh one below the work folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandlens.operators import audit
from brandlens.operators.classify import DELIVERY_ORDER, first_delivery
from brandlens.operators.clusters import brand_report, brand_report_json
from brandlens.operators.feed import RECORD_KEY, withdrawn_ids
from brandlens.operators.posts import distinct_posts
from brandlens.plans.feed import PARSE_FEED_SQL, classified_feed
from brandlens.plans.topics import build_clusters
from brandlens.session import fresh_dir
from brandlens.sources.feed import feed_table
from brandlens.sources.store import TableStore
from brandlens.sources.tables import POST_COLUMNS, table


def _store(spark: SparkSession, target: str | None) -> TableStore:
    return TableStore(spark, target or fresh_dir(spark, "tables"))


def _kept(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Rows that several steps read, stored once."""
    folder = fresh_dir(spark, name)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def put_posts(store: TableStore, fresh: DataFrame) -> bool:
    """Let ``fresh``, one row per id, take the place of all stored rows of its ids; tell if anything changed.

    Only dates with a new, changed or removed row are written again.
    """
    fresh = fresh.select(*POST_COLUMNS)
    stored = store.read("posts")
    if stored is None:
        store.write("posts", fresh, split_by="created_date")
        return True
    whole = F.struct(*POST_COLUMNS)
    old = stored.join(fresh.select("id"), "id", "left_semi").select("id", whole.alias("row"))
    alike = old.groupBy("id").agg(F.count("*").alias("n"), F.min("row").alias("row")).where("n = 1")
    same = fresh.select("id", whole.alias("new")).join(alike, "id").where(F.col("new").eqNullSafe(F.col("row")))
    changed = _kept(store.spark, "changed_posts", fresh.join(same.select("id"), "id", "left_anti").select(*POST_COLUMNS))
    if changed.isEmpty():
        return False
    ids = changed.select("id")
    moved = stored.join(ids, "id", "left_semi").select("created_date")
    dates = [r[0] for r in changed.select("created_date").union(moved).distinct().collect()]  # one for each day
    others = stored.where(F.col("created_date").isin(dates)).join(ids, "id", "left_anti").select(*POST_COLUMNS)
    store.write("posts", others.unionByName(changed), split_by="created_date", replace=dates)
    return True


def refresh_reports_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Bring the feed into the post table, rebuild the topic clusters and publish every brand's report.

    The first run to a target starts from the ``posts`` in ``folder``.  Of stored posts that the feed does not
    hold, each distinct row stays.  Withdrawn ids, if the target has a list of them, stay out.  Members, labels
    and reports of the previous run are replaced.
    """
    store = _store(spark, target)
    fresh = classified_feed(spark, folder)
    withdrawn = store.read("withdrawn")
    if withdrawn is not None:
        fresh = fresh.join(withdrawn, "id", "left_anti")
    fresh = _kept(spark, "fresh_posts", fresh.select(*POST_COLUMNS))
    if store.read("posts") is None:
        others = distinct_posts(table(spark, folder, "posts")).join(fresh.select("id"), "id", "left_anti")
        store.write("posts", others.select(*POST_COLUMNS).unionByName(fresh), split_by="created_date")
    else:
        put_posts(store, fresh)
    posts = store.read("posts")
    members, labels = build_clusters(spark, posts)
    store.write("cluster_members", members)
    store.write("cluster_labels", labels)
    store.write("reports", brand_report(posts, store.read("cluster_members"), store.read("cluster_labels")))
    store.write("report_documents", brand_report_json(store.read("reports")))
    store.commit()
    return store.read("reports")


def apply_deletions_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Remove every post that the feed withdraws from posts and clusters; return the posts that stay.

    All copies of a withdrawn id go; other rows stay as they are, repeats included.  The list of withdrawn ids
    is kept, so that later refreshes leave them out.
    """
    store = _store(spark, target)
    ids = withdrawn_ids(feed_table(spark, os.path.join(folder, "feed_messages.parquet")))
    known = store.read("withdrawn")
    ids = _kept(spark, "withdrawn", ids if known is None else ids.union(known).distinct())
    stored = store.read("posts")
    if stored is None:
        left = table(spark, folder, "posts").join(ids, "id", "left_anti")
        store.write("posts", left.select(*POST_COLUMNS), split_by="created_date")
    else:
        dates = [r[0] for r in stored.join(ids, "id", "left_semi").select("created_date").distinct().collect()]
        if dates:
            left = stored.where(F.col("created_date").isin(dates)).join(ids, "id", "left_anti")
            store.write("posts", left.select(*POST_COLUMNS), split_by="created_date", replace=dates)
    members = store.read("cluster_members")
    members = table(spark, folder, "cluster_members") if members is None else members
    gone = ids.withColumnRenamed("id", "tweet_id")
    store.write("cluster_members", members.join(gone, "tweet_id", "left_anti").select(*members.columns))
    store.write("withdrawn", ids)
    store.commit()
    return store.read("posts")


def compact_deliveries(store: TableStore, deliveries: DataFrame) -> None:
    """Merge streamed deliveries into the post table, one row per id: the first delivery in the feed.

    ``deliveries`` may hold ones that were merged before; only new ones are used, and without any nothing
    changes.  Deliveries may come in any order, split into runs in any way.
    """
    place = ["id", "created_date", *DELIVERY_ORDER]
    known = store.read("deliveries")
    new = deliveries if known is None else deliveries.join(known.select(*RECORD_KEY), RECORD_KEY, "left_anti")
    new = _kept(store.spark, "new_deliveries", new.select(*POST_COLUMNS, *DELIVERY_ORDER).dropDuplicates(RECORD_KEY))
    if new.isEmpty() and known is not None:
        return
    first = first_delivery(new, [*POST_COLUMNS[1:], *DELIVERY_ORDER])
    if known is not None:
        earlier = known.join(new.select("id"), "id", "left_semi").groupBy("id").agg(F.min(F.struct(*DELIVERY_ORDER)).alias("was"))
        first = first.join(earlier, "id", "left").where(F.col("was").isNull() | (F.struct(*DELIVERY_ORDER) < F.col("was")))
    put_posts(store, first)
    store.extend("deliveries", new.select(*place))
    store.commit()


def compaction_report(store: TableStore) -> DataFrame:
    """``created_date, n_deliveries, n_posts, n_files`` of a compacted post table."""
    posts = store.read("posts").select("created_date", F.input_file_name().alias("file"))
    posts = posts.groupBy("created_date").agg(F.count("*").alias("n_posts"), F.count_distinct("file").alias("n_files"))
    deliveries = store.read("deliveries").groupBy("created_date").agg(F.count("*").alias("n_deliveries"))
    return posts.join(deliveries, "created_date").select("created_date", "n_deliveries", "n_posts", "n_files")


def ingest_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the feed with the post table day by day; write the ids that are missing from the table."""
    fresh = _kept(spark, "fresh_posts", classified_feed(spark, folder).select("id", "brand", "sentiment", "created_date"))
    compared = audit.compare_ids(fresh, table(spark, folder, "posts"))
    missing = compared.where("in_feed and not in_store").select("id", F.col("day").alias("created_date"))
    missing.write.parquet(fresh_dir(spark, "missing_posts"))
    return audit.differences_by_day(compared)


def feed_throughput_job(spark: SparkSession, folder: str) -> DataFrame:
    """Records and statuses arriving in each minute, and how long new statuses took to arrive."""
    return audit.feed_throughput(feed_table(spark, os.path.join(folder, "feed_messages.parquet")))


# DuckDB reference SQL over views named after the tables.

APPLY_DELETIONS_SQL = r"""
WITH n AS (SELECT CAST(value AS JSON) AS j FROM feed_messages WHERE json_valid(value)),
w AS (SELECT try_cast(json_extract_string(j, '$.delete.status.id_str') AS BIGINT) AS id FROM n
      WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.delete.status.id_str') = 'VARCHAR'
        AND regexp_full_match(json_extract_string(j, '$.delete.status.id_str'), '[0-9]{1,19}'))
SELECT * FROM posts WHERE id NOT IN (SELECT id FROM w WHERE id IS NOT NULL)
"""

FEED_THROUGHPUT_SQL = f"""
WITH s AS ({PARSE_FEED_SQL}),
k AS (SELECT DISTINCT kafka_partition, kafka_offset, kafka_ts FROM feed_messages),
r AS (SELECT date_trunc('minute', k.kafka_ts) AS minute, k.kafka_ts, s.id, s.created_at,
        row_number() OVER (PARTITION BY s.id ORDER BY k.kafka_ts, kafka_partition, kafka_offset) = 1 AND s.id IS NOT NULL AS fresh
      FROM k LEFT JOIN s USING (kafka_partition, kafka_offset)),
d AS (SELECT *, CASE WHEN fresh THEN (epoch_us(kafka_ts) - epoch_us(created_at)) / 1e6 END AS delay FROM r)
SELECT minute, count(*) AS n_records, count(id) AS n_statuses, count(delay) AS n_new,
  quantile_disc(delay, 0.5) AS median_delay, quantile_disc(delay, 0.95) AS p95_delay, max(delay) AS max_delay
FROM d GROUP BY minute
"""
