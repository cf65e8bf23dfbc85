"""Brand reports over the post table.

Every report starts from the distinct rows of the post table (rows appended
twice count once) and aggregates per brand, label, date or location.  The
aggregations are hash aggregations with map-side partial aggregation, so the
skew of a large brand is absorbed before the shuffle; the few windows run on
already-aggregated rows or behind a per-group limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brandlens.functions.brands import all_brands
from brandlens.functions.sentiment import sentiment_label
from brandlens.operators.posts import LABELS, branded, distinct_posts, in_date_range, labelled, report_posts

# Date range of the dashboard's default view, both ends included.
DEFAULT_START = "2024-01-08"
DEFAULT_END = "2024-01-21"
# Fewest posts, over all labels, for a brand to get topic models.
MIN_POSTS_FOR_TOPICS = 62
# Latest posts shown per brand and label.
LATEST_N = 3


def sentiment_counts(posts: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Posts per brand and label created from ``start`` to ``end`` (both included)."""
    return (
        in_date_range(report_posts(posts), start, end)
        .groupBy("brand", "sentiment")
        .agg(F.count(F.lit(1)).alias("n_posts"))
    )


def sentiment_share(posts: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Each label's share of its brand's posts in the date range (the pie chart)."""
    counts = sentiment_counts(posts, start, end)
    total = F.sum("n_posts").over(Window.partitionBy("brand"))
    return counts.withColumn("share", F.col("n_posts") / total)


def sentiment_breakdown(posts: DataFrame) -> DataFrame:
    """All-time count and mean score per brand and label."""
    return report_posts(posts).groupBy("brand", "sentiment").agg(
        F.count(F.lit(1)).alias("n_posts"), F.avg("score").alias("avg_score")
    )


def _label_figures() -> list[Column]:
    """Count and mean score of each label, 0 where a label has none."""
    aggs = []
    for label in LABELS:
        is_label = F.col("sentiment") == label
        aggs.append(F.count_if(is_label).cast("long").alias(f"{label}_count"))
        aggs.append(F.coalesce(F.avg(F.when(is_label, F.col("score"))), F.lit(0.0)).alias(f"{label}_avg"))
    return aggs


def _totals() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n_posts"),
        F.sum(F.coalesce(F.col("retweet_count"), F.lit(0))).cast("long").alias("total_retweets"),
        F.sum(F.coalesce(F.col("fav_count"), F.lit(0))).cast("long").alias("total_favs"),
        F.avg("score").alias("avg_score"),
    ]


def sentiment_pivot(posts: DataFrame) -> DataFrame:
    """One row per brand: count and mean score of each label, 0 where a label has none."""
    return report_posts(posts).groupBy("brand").agg(*_label_figures())


def brand_totals(posts: DataFrame) -> DataFrame:
    """Per brand, over every label: posts, total retweets and favourites, mean score."""
    return branded(distinct_posts(posts)).groupBy("brand").agg(*_totals())


def brand_figures(posts: DataFrame) -> DataFrame:
    """The columns of :func:`brand_totals` and :func:`sentiment_pivot` from one pass, for every brand of the first."""
    return branded(distinct_posts(posts)).groupBy("brand").agg(*_totals(), *_label_figures())


def latest_posts(posts: DataFrame, n: int = LATEST_N) -> DataFrame:
    """The ``n`` highest ids per brand and label, whatever their date; rank 1 is the newest.

    Copies of an id with different texts give the smallest text.  The rank
    bound lets Spark cut each group to ``n`` rows before the shuffle.
    """
    ids = report_posts(posts).groupBy("brand", "sentiment", "id").agg(F.min("text").alias("text"))
    w = Window.partitionBy("brand", "sentiment").orderBy(F.col("id").desc())
    return (
        ids.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("brand", "sentiment", F.col("rank").cast("int"), "id", "text")
    )


def brand_dashboard(
    posts: DataFrame,
    tracked_brands: DataFrame,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    n: int = LATEST_N,
) -> DataFrame:
    """One row per tracked brand: label counts in the range and the latest texts of each label."""
    counts = sentiment_counts(posts, start, end)
    count_cols = [
        F.sum(F.when(F.col("sentiment") == label, F.col("n_posts"))).alias(f"{label}_count") for label in LABELS
    ]
    per_brand = counts.groupBy("brand").agg(*count_cols)
    latest = latest_posts(posts, n)
    latest_cols = []
    for label in LABELS:
        picked = F.collect_list(F.when(F.col("sentiment") == label, F.struct("rank", "text")))
        latest_cols.append(F.transform(F.array_sort(picked), lambda s: s["text"]).alias(f"latest_{label}"))
    texts = latest.groupBy("brand").agg(*latest_cols)
    brands = tracked_brands.select("brand").distinct()
    out = brands.join(per_brand, "brand", "left").join(texts, "brand", "left")
    empty = F.array().cast("array<string>")
    return out.select(
        "brand",
        *[F.coalesce(F.col(f"{label}_count"), F.lit(0)).cast("long").alias(f"{label}_count") for label in LABELS],
        *[F.coalesce(F.col(f"latest_{label}"), empty).alias(f"latest_{label}") for label in LABELS],
    )


def daily_sentiment_trend(posts: DataFrame) -> DataFrame:
    """Posts and mean score per brand, creation date and label."""
    return report_posts(posts).groupBy("brand", "created_date", "sentiment").agg(
        F.count(F.lit(1)).alias("n_posts"), F.avg("score").alias("avg_score")
    )


def user_locations(posts: DataFrame) -> DataFrame:
    """Per brand and stated location: distinct users and posts (null is one location)."""
    return (
        branded(distinct_posts(posts))
        .groupBy("brand", "user_location")
        .agg(F.count_distinct("user_id").alias("n_users"), F.count(F.lit(1)).alias("n_posts"))
    )


def brands_present(posts: DataFrame) -> DataFrame:
    """Every brand value of the table, blanks included: distinct rows and distinct ids."""
    return (
        distinct_posts(posts)
        .groupBy("brand")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("id").alias("n_ids"))
    )


def eligible_brands(posts: DataFrame, min_posts: int = MIN_POSTS_FOR_TOPICS) -> DataFrame:
    """Brands with at least ``min_posts`` distinct posts over every label value."""
    return (
        branded(distinct_posts(posts))
        .groupBy("brand")
        .agg(F.count(F.lit(1)).alias("n_posts"))
        .filter(F.col("n_posts") >= min_posts)
    )


def sentiment_labels(posts: DataFrame) -> DataFrame:
    """Relabel scored posts with the fixed thresholds and flag stored labels that disagree."""
    scored = distinct_posts(posts).filter(F.col("score").isNotNull())
    label = sentiment_label(F.col("score"))
    return scored.select(
        "id",
        "score",
        F.col("sentiment").alias("stored"),
        label.alias("label"),
        F.coalesce(F.col("sentiment") == label, F.lit(False)).alias("agrees"),
    )


def brand_comparisons(posts: DataFrame, brands: list[str]) -> DataFrame:
    """Per pair of brands named in one post, the first in list order first: posts, labels and mean score.

    Counts posts with one of the three labels, whatever brand they are stored under; a post that names three
    brands counts for three pairs.
    """
    named = labelled(distinct_posts(posts)).select("sentiment", "score", all_brands(F.col("text"), brands).alias("named"))
    pairs = F.flatten(
        F.transform(
            "named", lambda a, i: F.transform(F.slice("named", i + 2, F.size("named")), lambda b: F.struct(a.alias("a"), b.alias("b")))
        )
    )
    rows = named.where(F.size("named") > 1).select("sentiment", "score", F.explode(pairs).alias("pair"))
    labels = [F.count_if(F.col("sentiment") == label).cast("long").alias(f"{label}_count") for label in LABELS]
    return rows.groupBy(F.col("pair.a").alias("brand_a"), F.col("pair.b").alias("brand_b")).agg(
        F.count(F.lit(1)).alias("n_posts"), *labels, F.avg("score").alias("avg_score")
    )
