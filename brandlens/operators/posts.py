"""The post table: distinct rows, label and brand filters, deduplication and upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandlens.sources.tables import POST_COLUMNS

LABELS = ["pos", "neu", "neg"]


def distinct_posts(posts: DataFrame) -> DataFrame:
    """The distinct rows of the post table: rows appended twice count once."""
    return posts.select(*POST_COLUMNS).distinct()


def branded(posts: DataFrame) -> DataFrame:
    """Posts whose brand is not blank (empty after trimming spaces)."""
    return posts.filter(F.trim(F.col("brand")) != "")


def labelled(posts: DataFrame, labels: list[str] = LABELS) -> DataFrame:
    """Posts whose sentiment is exactly one of the labels; case variants and nulls are left out."""
    return posts.filter(F.col("sentiment").isin(labels))


def report_posts(posts: DataFrame) -> DataFrame:
    """Distinct, branded posts with one of the three labels: the input of the label reports."""
    return labelled(branded(distinct_posts(posts)))


def in_date_range(posts: DataFrame, start: str, end: str) -> DataFrame:
    """Posts created from ``start`` to ``end``, both included."""
    return posts.filter(F.col("created_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def brand_posts(
    posts: DataFrame,
    members: DataFrame,
    brand: str | None = None,
    sentiment: str | None = None,
    topic: int | None = None,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """The distinct posts behind a figure of the reports; a condition left out restricts nothing.

    Brand and sentiment compare exactly, and both dates are included.  With a ``topic``, ``members`` must list
    the post in it under the post's own brand and sentiment.
    """
    # The conditions come first, so that repeats are removed among the chosen posts only.
    chosen = posts.select(*POST_COLUMNS)
    if brand is not None:
        chosen = chosen.filter(F.col("brand") == brand)
    if sentiment is not None:
        chosen = chosen.filter(F.col("sentiment") == sentiment)
    if start is not None:
        chosen = chosen.filter(F.col("created_date") >= F.lit(start).cast("date"))
    if end is not None:
        chosen = chosen.filter(F.col("created_date") <= F.lit(end).cast("date"))
    if topic is not None:
        listed = members.filter(F.col("topic") == topic).select(F.col("tweet_id").alias("id"), "brand", "sentiment")
        chosen = chosen.join(listed, ["id", "brand", "sentiment"], "left_semi")
    return chosen.distinct().select(*POST_COLUMNS)


def one_row_per_id(posts: DataFrame) -> DataFrame:
    """Collapse the post table to one row per id.

    Exact repeats collapse; of copies that differ, the smallest row (by all
    columns in order) is kept unchanged, so reruns give the same table.  An
    aggregation on ``id`` with map-side partial aggregation.
    """
    rest = [c for c in POST_COLUMNS if c != "id"]
    kept = posts.groupBy("id").agg(F.min(F.struct(*rest)).alias("_row"))
    return kept.select("id", *[F.col(f"_row.{c}").alias(c) for c in rest])


def merge_posts(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Upsert ``fresh`` posts into ``stored``: a fresh id replaces every stored copy of it.

    Other ids keep one stored row (as :func:`one_row_per_id`); nothing else is
    dropped or altered.
    """
    fresh = fresh.select(*POST_COLUMNS)
    kept = one_row_per_id(stored.join(fresh.select("id"), "id", "left_anti"))
    return kept.select(*POST_COLUMNS).unionByName(fresh)
