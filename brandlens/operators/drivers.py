"""What drives sentiment: the word stems that set a brand's negative posts apart from its positive ones."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from brandlens.functions.stem import porter_stem


@F.pandas_udf(StringType())
def stems(words: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Porter's stem of each word."""
    for batch in words:
        yield batch.map(porter_stem)


def _log_odds(holding: Column, every: Column) -> Column:
    return F.log((holding + 0.5) / (every - holding + 0.5))


def sentiment_drivers(tokens: DataFrame) -> DataFrame:
    """Per brand and stem: the posts that hold it, and how far it leans to negative posts (above 0) or positive ones.

    ``tokens`` is ``(brand, sentiment, id, tokens)``; only labels ``pos`` and ``neg`` count.  ``word`` is the
    token most often seen with the stem.  Each distinct term is stemmed once.
    """
    tokens = tokens.where(F.col("sentiment").isin("pos", "neg"))
    negative = F.col("sentiment") == "neg"
    sizes = tokens.groupBy("brand").agg(F.count_if(~negative).alias("_pos"), F.count_if(negative).alias("_neg"))
    held = tokens.select("brand", "sentiment", "id", F.explode("tokens").alias("term"))
    counts = held.groupBy("brand", "term").agg(F.count("*").alias("n"))
    stemmed = counts.select("term").distinct().withColumn("stem", stems("term"))
    counts = counts.join(stemmed, "term")
    most = Window.partitionBy("brand", "stem").orderBy(F.desc("n"), "term")
    words = counts.withColumn("_rank", F.row_number().over(most)).where("_rank = 1").select("brand", "stem", F.col("term").alias("word"))
    # One row for each document and term before the join, one for each document and stem after it.
    of_stem = held.distinct().join(stemmed, "term").select("brand", "sentiment", "id", "stem").distinct()
    posts = of_stem.groupBy("brand", "stem").agg(
        F.count_if(~negative).cast("long").alias("pos_posts"), F.count_if(negative).cast("long").alias("neg_posts")
    )
    leaning = _log_odds(F.col("neg_posts"), F.col("_neg")) - _log_odds(F.col("pos_posts"), F.col("_pos"))
    return (
        posts.join(words, ["brand", "stem"])
        .join(F.broadcast(sizes), "brand")  # one row for each brand
        .select("brand", "stem", "word", "pos_posts", "neg_posts", leaning.alias("log_odds"))
    )
