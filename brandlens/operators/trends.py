"""What people newly talk about, how people, rather than posts, judge each brand, and who turns to a rival."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brandlens.functions.text import topic_tokens
from brandlens.operators.posts import branded, report_posts

# Days before a day that its terms are compared with.
BASELINE_DAYS = 7
# Days after a complaint in which praise of a rival counts as a move to it.
SWITCH_DAYS = 14


def trending_terms(posts: DataFrame) -> DataFrame:
    """Per brand and day, the terms in far more posts than the seven days before suggest.

    A post counts once for each of its terms.  ``expected`` follows from the share of posts that held the term
    before; a term is listed when it exceeds that by more than three times its root.  The first seven days of
    the table, and days without posts in the seven before, have no rows.
    """
    docs = branded(posts).groupBy("brand", "created_date", "id").agg(F.min("text").alias("text"))
    terms = docs.select("brand", "created_date", F.explode(F.array_distinct(topic_tokens(F.col("text")))).alias("term"))
    counts = terms.groupBy("brand", "created_date", "term").agg(F.count("*").alias("n_posts"))
    day = F.unix_date("created_date")

    def before(*group: str) -> Window:
        """The days before a row's; a group has one row a day."""
        return Window.partitionBy(*group).orderBy(day).rangeBetween(-BASELINE_DAYS, -1)

    days = docs.groupBy("brand", "created_date").agg(F.count("*").alias("_day"))
    days = days.withColumn("_before", F.sum("_day").over(before("brand"))).where("_before > 0")
    first = posts.agg(F.min("created_date")).first()[0]
    days = days.where(F.datediff("created_date", F.lit(first).cast("date")) >= BASELINE_DAYS)
    counts = counts.withColumn("n_before", F.coalesce(F.sum("n_posts").over(before("brand", "term")), F.lit(0)))
    expected = F.col("_day") * (F.col("n_before") + 1) / F.col("_before")
    found = counts.join(F.broadcast(days), ["brand", "created_date"]).withColumn("expected", expected)  # a row for each brand and day
    return found.where(F.col("n_posts") - F.col("expected") - 3 * F.sqrt("expected") > 1e-9).select(
        "brand", "created_date", "term", "n_posts", "n_before", "expected"
    )


def brand_voices(posts: DataFrame) -> DataFrame:
    """Per brand: how many accounts lean positive, neutral and negative, beside the same figures for posts.

    An account has one voice: that of the label, positive or negative, which more of its posts have.
    """
    label = F.col("sentiment")
    users = report_posts(posts).groupBy("brand", "user_id").agg(
        F.count("*").alias("n"), F.count_if(label == "pos").alias("pos"), F.count_if(label == "neg").alias("neg")
    )
    lean = F.signum(F.col("pos") - F.col("neg"))
    count = lambda c: F.count_if(c).cast("long")
    return users.groupBy("brand").agg(
        F.count("*").alias("n_users"),
        count(lean > 0).alias("pos_users"),
        count(lean == 0).alias("neu_users"),
        count(lean < 0).alias("neg_users"),
        F.sum("n").alias("n_posts"),
        F.max("n").alias("top_posts"),
        (F.sum(lean) / F.count("*")).alias("user_balance"),
        (F.sum(F.col("pos") - F.col("neg")) / F.sum("n")).alias("post_balance"),
    )


def brand_switchers(posts: DataFrame, days: int = SWITCH_DAYS) -> DataFrame:
    """Per ordered pair of brands: complaints about the first whose author praises the second within ``days`` days.

    A complaint counts once for each brand praised after it, however often; ``share`` is the part of all who
    complain about the first brand, and ``avg_days`` the mean time until the first praise.

    Complaints and praise never meet pair by pair.  Time is cut into periods of ``days`` days, and each complaint
    meets only the brands that its author praises in its own period or the next; one ordered pass per author,
    praised brand and period then finds the first praise after each.  So a very busy account costs no more per post.
    """
    span = days * 86_400_000_000
    said = branded(posts).select("user_id", "brand", "id", F.unix_micros("created_at").alias("at"), "sentiment")
    complaints = said.where("sentiment = 'neg'").drop("sentiment").distinct()
    complaints = complaints.withColumn("period", F.floor(F.col("at") / F.lit(span)))
    own = F.floor(F.col("at") / F.lit(span))
    praise = said.where("sentiment = 'pos'").select("user_id", F.col("brand").alias("to_brand"), "at").distinct()
    praise = praise.withColumn("period", F.explode(F.array(own - 1, own)))
    author = ["user_id", "period"]
    open_pairs = complaints.join(praise.select(*author, "to_brand").distinct(), author).where("brand != to_brand")
    rows = open_pairs.withColumn("praised_at", F.lit(None).cast("long")).unionByName(
        praise.withColumn("praised_at", F.col("at")), allowMissingColumns=True
    )
    later = Window.partitionBy(*author, "to_brand").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    waits = rows.withColumn("wait", F.min("praised_at").over(later) - F.col("at")).where(
        F.col("brand").isNotNull() & (F.col("wait") <= span)
    )
    authors = complaints.groupBy("brand").agg(F.count_distinct("user_id").alias("n_authors"))
    found = waits.groupBy("brand", "to_brand").agg(
        F.count_distinct("user_id").alias("n_users"), F.count("*").alias("n_complaints"), F.avg("wait").alias("wait")
    )
    return found.join(authors, "brand").select(
        F.col("brand").alias("from_brand"),
        "to_brand",
        "n_users",
        "n_complaints",
        (F.col("n_users") / F.col("n_authors")).alias("share"),
        (F.col("wait") / 86_400_000_000).alias("avg_days"),
    )
