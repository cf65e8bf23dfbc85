"""Topic-cluster reports and the nested brand report.

A cluster is a ``(brand, sentiment, topic)`` of the cluster member table; the
label table names each cluster with words.  Clusters are numbered per brand in
the report's order (neg, pos, neu) and listed in another (neg, neu, pos).
Per-cluster statistics are plain aggregations; the per-brand lists hold one
entry per cluster, so they stay small however many posts a brand has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brandlens.functions.text import topic_tokens
from brandlens.operators.posts import LABELS
from brandlens.operators.reports import brand_figures

CLUSTER = ["brand", "sentiment", "topic"]
# Sample post ids shown per cluster.
SAMPLE_IDS = 3
# Order in which the report hands out cluster ids, and the order it lists them.
NUMBERING_ORDER = ["neg", "pos", "neu"]
LISTING_ORDER = ["neg", "neu", "pos"]


def cluster_rows(members: DataFrame) -> DataFrame:
    """Distinct member rows that have a topic."""
    return members.distinct().filter(F.col("topic").isNotNull())


def cluster_stats(members: DataFrame) -> DataFrame:
    """Per cluster: rows, distinct users, total retweets and favourites, mean score."""
    return cluster_rows(members).groupBy(*CLUSTER).agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_distinct("user_id").alias("n_users"),
        F.sum(F.coalesce(F.col("retweet_count"), F.lit(0))).cast("long").alias("total_retweets"),
        F.sum(F.coalesce(F.col("fav_count"), F.lit(0))).cast("long").alias("total_favs"),
        F.avg("sentiment_score").alias("avg_score"),
    )


def topic_trend(members: DataFrame, posts: DataFrame) -> DataFrame:
    """Daily volume of each topic cluster: posts, distinct users and mean score per creation date.

    Members take the creation date of their post (the earliest if stored
    copies differ); members whose post is no longer stored have no date and
    are left out.  Both sides are aggregated on the post id before the join.
    """
    dates = posts.groupBy("id").agg(F.min("created_date").alias("created_date"))
    rows = cluster_rows(members).join(dates, members["tweet_id"] == dates["id"])
    return rows.groupBy(*CLUSTER, "created_date").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("sentiment_score").alias("avg_score"),
    )


def approx_cluster_users(members: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per cluster: exact row count and a HyperLogLog++ estimate of distinct users."""
    return cluster_rows(members).groupBy(*CLUSTER).agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.approx_count_distinct("user_id", rsd).cast("long").alias("approx_users"),
    )


def cluster_samples(members: DataFrame, n: int = SAMPLE_IDS) -> DataFrame:
    """Per cluster: the ``n`` lowest distinct post ids, ascending."""
    ids = cluster_rows(members).select(*CLUSTER, "tweet_id").distinct()
    w = Window.partitionBy(*CLUSTER).orderBy("tweet_id")
    lowest = ids.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= n)
    return lowest.groupBy(*CLUSTER).agg(F.sort_array(F.collect_list("tweet_id")).alias("sample_ids"))


def typical_posts(members: DataFrame, posts: DataFrame, n: int = SAMPLE_IDS) -> DataFrame:
    """Per cluster: the ``n`` posts whose words lie closest to those of the whole cluster, best first.

    Words weigh more the fewer posts of their brand and sentiment hold them; every post counts alike, however
    long.  ``similarity`` is the cosine between a post and the sum of its cluster.  Posts of a cluster with the
    same words equally often stand once, as the highest id; those without a telling word are left out.
    """
    group, post = ["brand", "sentiment"], ["brand", "sentiment", "id"]
    listed = members.filter(F.col("topic").isNotNull()).select(*CLUSTER, F.col("tweet_id").alias("id")).distinct()
    docs = posts.join(listed, post, "left_semi").groupBy(*post).agg(F.min("text").alias("text"))
    docs = docs.select(*post, "text", F.sort_array(topic_tokens(F.col("text"))).alias("tokens"))

    counts = docs.select(*post, F.explode("tokens").alias("term")).groupBy(*post, "term").agg(F.count("*").alias("tf"))
    held = counts.groupBy(*group, "term").agg(F.count("*").alias("held"))
    sizes = docs.groupBy(*group).agg(F.count("*").alias("size"))
    weights = held.join(sizes, group).select(*group, "term", F.log(F.col("size") / F.col("held")).alias("weight"))
    weights = counts.join(weights.where("weight > 0"), [*group, "term"]).withColumn("weight", F.col("tf") * F.col("weight"))
    lengths = weights.groupBy(*post).agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    vectors = weights.join(lengths, post).select(*post, "term", (F.col("weight") / F.col("length")).alias("weight"))

    placed = listed.join(vectors, post)
    centres = placed.groupBy(*CLUSTER, "term").agg(F.sum("weight").alias("centre"))
    norms = centres.groupBy(*CLUSTER).agg(F.sqrt(F.sum(F.col("centre") ** 2)).alias("norm"))
    words = F.sha2(F.array_join("tokens", " "), 256).alias("words")
    single = listed.join(docs.select(*post, words), post).groupBy(*CLUSTER, "words").agg(F.max("id").alias("id")).drop("words")
    near = placed.join(single, [*CLUSTER, "id"], "left_semi").join(centres, [*CLUSTER, "term"])
    near = near.groupBy(*CLUSTER, "id").agg(F.sum(F.col("weight") * F.col("centre")).alias("dot")).join(norms, CLUSTER)
    near = near.select(*CLUSTER, "id", F.round(F.col("dot") / F.col("norm"), 9).alias("similarity"))
    best = Window.partitionBy(*CLUSTER).orderBy(F.desc("similarity"), F.desc("id"))
    top = near.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= n)
    return top.join(docs.select(*post, "text"), post).select(*CLUSTER, "rank", "id", "text", "similarity")


def topic_words(labels: DataFrame) -> DataFrame:
    """Each label row's word list: drop the trailing delimiter, split on ``|``, keep pieces verbatim.

    Legacy rows without a sentiment are ignored; of differing rows for one
    cluster, the smallest ``topic_words`` counts.
    """
    rows = labels.filter(F.col("sentiment").isNotNull()).groupBy(*CLUSTER).agg(
        F.min("topic_words").alias("topic_words")
    )
    tw = F.col("topic_words")
    words = F.when(F.length(tw) == 0, F.array().cast("array<string>")).otherwise(
        F.split(F.expr("substring(topic_words, 1, length(topic_words) - 1)"), "\\|", -1)
    )
    return rows.select(*CLUSTER, words.alias("words"))


def _order_rank(order: list[str]) -> Column:
    rank = F.lit(len(order))
    for i, label in reversed(list(enumerate(order))):
        rank = F.when(F.col("sentiment") == label, F.lit(i)).otherwise(rank)
    return rank


def cluster_numbering(stats: DataFrame) -> DataFrame:
    """Per brand: ``cluster_id`` in neg, pos, neu order and ``list_position`` in neg, neu, pos order.

    Other sentiment values come last in both, by sentiment, then topic.  The
    windows run over one row per cluster.
    """
    keys = stats.select(*CLUSTER)
    by_id = Window.partitionBy("brand").orderBy(_order_rank(NUMBERING_ORDER), "sentiment", "topic")
    by_list = Window.partitionBy("brand").orderBy(_order_rank(LISTING_ORDER), "sentiment", "topic")
    return keys.select(
        *CLUSTER,
        F.row_number().over(by_id).cast("int").alias("cluster_id"),
        F.row_number().over(by_list).cast("int").alias("list_position"),
    )


def cluster_summary(members: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per cluster with statistics, numbering, sample ids and topic words (empty if unlabelled)."""
    stats = cluster_stats(members)
    out = (
        stats.join(cluster_numbering(stats), CLUSTER)
        .join(cluster_samples(members), CLUSTER, "left")
        .join(topic_words(labels), CLUSTER, "left")
    )
    return out.select(
        *CLUSTER,
        "cluster_id",
        "list_position",
        "n_posts",
        "n_users",
        "total_retweets",
        "total_favs",
        "avg_score",
        F.coalesce(F.col("sample_ids"), F.array().cast("array<bigint>")).alias("sample_ids"),
        F.coalesce(F.col("words"), F.array().cast("array<string>")).alias("words"),
    )


CLUSTER_ENTRY = (
    "struct<id: int, num_tweets: bigint, num_users: bigint, num_retweet: bigint, "
    "favorite_count: bigint, senti_score: double, tweet_ids: array<bigint>, topics: array<string>>"
)


def brand_report(posts: DataFrame, members: DataFrame, labels: DataFrame) -> DataFrame:
    """Per brand: totals, per-label counts and means, and its clusters in listing order."""
    summary = cluster_summary(members, labels)
    entry = F.struct(
        F.col("cluster_id").alias("id"),
        F.col("n_posts").alias("num_tweets"),
        F.col("n_users").alias("num_users"),
        F.col("total_retweets").alias("num_retweet"),
        F.col("total_favs").alias("favorite_count"),
        F.col("avg_score").alias("senti_score"),
        F.col("sample_ids").alias("tweet_ids"),
        F.col("words").alias("topics"),
    )
    clusters = summary.groupBy("brand").agg(
        F.array_sort(F.collect_list(F.struct(F.col("list_position").alias("_pos"), entry.alias("_e")))).alias("_c")
    )
    clusters = clusters.select("brand", F.transform("_c", lambda s: s["_e"]).alias("clusters"))
    out = brand_figures(posts).join(clusters, "brand", "left")
    per_label = [f"{label}_{figure}" for label in LABELS for figure in ("count", "avg")]
    return out.select(
        "brand",
        F.col("n_posts").alias("total_posts"),
        "total_retweets",
        "total_favs",
        "avg_score",
        *per_label,
        F.coalesce(F.col("clusters"), F.array().cast(f"array<{CLUSTER_ENTRY}>")).alias("clusters"),
    )


def brand_report_json(report: DataFrame) -> DataFrame:
    """Each brand's report as one JSON document; null means stay as JSON null."""
    doc = F.struct(
        F.col("brand"),
        F.col("total_posts").alias("total_num_tweets"),
        F.col("total_retweets").alias("total_retweet_cnt"),
        F.col("total_favs").alias("total_fav_cnt"),
        F.col("avg_score").alias("total_avg_sentiment_score"),
        F.col("pos_count").alias("pos_tweet_count"),
        F.col("pos_avg").alias("pos_sentiment_avg"),
        F.col("neu_count").alias("neutral_tweets_cnt"),
        F.col("neu_avg").alias("neu_sentiment_avg"),
        F.col("neg_count").alias("neg_tweets_cnt"),
        F.col("neg_avg").alias("neg_sentiment_avg"),
        F.col("clusters"),
    )
    return report.select("brand", F.to_json(doc, {"ignoreNullFields": "false"}).alias("json"))
