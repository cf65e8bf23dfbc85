"""Statuses to classified posts: tag, drop unbranded, pick one delivery, score, label, fold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandlens.functions.brands import first_brand
from brandlens.functions.sentiment import sentiment_label, with_sentiment_score
from brandlens.functions.text import ascii_fold
from brandlens.operators.feed import tag_brands

POST_COLUMNS = [
    "id", "brand", "text", "sentiment", "created_date", "score", "retweet_count",
    "fav_count", "user_id", "user_location", "created_at",
]

# Where a delivery stands in the feed; of several deliveries of one status the smallest counts.
DELIVERY_ORDER = ["kafka_ts", "kafka_partition", "kafka_offset"]

_CARRIED = ["created_at", "created_date", "text", "user_id", "user_location", "retweet_count", "fav_count", "brand"]


def first_delivery(statuses: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per status id, with ``columns``: the delivery with the smallest (kafka_ts, kafka_partition, kafka_offset).

    An aggregation on ``id``, so byte-identical copies collapse in the
    map-side partial aggregate before the shuffle.
    """
    picked = statuses.groupBy("id").agg(F.min_by(F.struct(*(columns or _CARRIED)), F.struct(*DELIVERY_ORDER)).alias("_p"))
    return picked.select("id", "_p.*")


def score_posts(
    tagged: DataFrame, lexicon: DataFrame, modifiers: DataFrame, keep: tuple[str, ...] = (), columns: list[str] = POST_COLUMNS
) -> DataFrame:
    """Rows of the post table, or some ``columns`` of it, from statuses with their brand; and the columns named in ``keep``."""
    scored = with_sentiment_score(tagged, "text", lexicon, modifiers, out="score")
    made = {"text": ascii_fold(F.col("text")), "sentiment": sentiment_label(F.col("score"))}
    return scored.select(*[made.get(c, F.col(c)).alias(c) for c in columns], *keep)


def classify(
    statuses: DataFrame,
    brands: list[str],
    lexicon: DataFrame,
    modifiers: DataFrame,
    dedupe: bool = True,
) -> DataFrame:
    """Turn parsed statuses (with ``kafka_ts``) into rows of the post table.

    Brand from the own text, else the quoted text; unbranded statuses are
    dropped before any scoring.  The score is taken on the raw text and the
    stored text is its ASCII folding.
    """
    tagged = tag_brands(statuses, brands).filter(F.col("brand").isNotNull())
    if dedupe:
        tagged = first_delivery(tagged)
    return score_posts(tagged, lexicon, modifiers)


def compare_full_texts(statuses: DataFrame, brands: list[str], lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """What the full text of cut-off statuses changes: brand, score and label of both texts, one row per status.

    ``statuses`` have ``text``, ``full_text`` and ``quoted_text``; the first delivery of each counts.
    """
    rows = first_delivery(statuses, ["text", "full_text", "quoted_text"])
    quoted = first_brand(F.col("quoted_text"), brands)
    for text, prefix in (("text", ""), ("full_text", "full_")):
        rows = rows.withColumn(f"{prefix}brand", F.coalesce(first_brand(F.col(text), brands), quoted))
        rows = with_sentiment_score(rows, text, lexicon, modifiers, out=f"{prefix}score")
        rows = rows.withColumn(f"{prefix}sentiment", sentiment_label(F.col(f"{prefix}score")))
    same = F.col("brand").eqNullSafe(F.col("full_brand")) & (F.col("sentiment") == F.col("full_sentiment"))
    columns = ["id", *[f"{prefix}{c}" for c in ("brand", "score", "sentiment") for prefix in ("", "full_")]]
    return rows.select(*columns, (~same).alias("changed"))


def rescore_posts(posts: DataFrame, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """Stored posts with a new score and label of their stored text; rows that are then equal become one."""
    scored = with_sentiment_score(posts.drop("score"), "text", lexicon, modifiers, out="score")
    return scored.withColumn("sentiment", sentiment_label(F.col("score"))).select(*POST_COLUMNS).distinct()
