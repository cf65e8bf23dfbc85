"""Text features for topic modelling, per brand and sentiment group.

Groups are ``(brand, sentiment)`` for brands with enough posts and the three
labels.  A document is one post id of a group.  From the documents' tokens
come the term counts of each group, a stop-word threshold (the count of the
term ranked ``min(50, V div 3)`` among the ``V`` distinct terms), the
vocabulary below that threshold with dense term ids, and sparse per-document
term counts over the vocabulary.

Everything is computed for all groups in one plan keyed by the group columns;
nothing loops over groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brandlens.functions.text import topic_tokens
from brandlens.operators.posts import LABELS, branded, labelled
from brandlens.operators.ranking import row_number_within
from brandlens.operators.reports import MIN_POSTS_FOR_TOPICS, eligible_brands

GROUP = ["brand", "sentiment"]
# Most frequent terms treated as stop words, at most.
MAX_STOP_WORDS = 50
# Shortest token kept.
MIN_TOKEN_LENGTH = 4


def of_eligible_brands(rows: DataFrame, posts: DataFrame, min_posts: int = MIN_POSTS_FOR_TOPICS, inline: int = 10_000) -> DataFrame:
    """The ``rows`` whose brand has at least ``min_posts`` distinct posts.

    A list of at most ``inline`` brands becomes a filter, so that no row is shuffled by its brand, of which
    there may be few; a longer one is joined.
    """
    eligible = eligible_brands(posts, min_posts).select("brand")
    brands = [r.brand for r in eligible.limit(inline + 1).collect()]
    if len(brands) > inline:
        return rows.join(eligible, "brand", "left_semi")
    return rows.filter(F.col("brand").isin(brands))


def group_posts(posts: DataFrame, min_posts: int = MIN_POSTS_FOR_TOPICS) -> DataFrame:
    """One row per document: each distinct id of an eligible brand and label, with its smallest text."""
    docs = of_eligible_brands(labelled(branded(posts), LABELS), posts, min_posts)
    return docs.groupBy("brand", "sentiment", "id").agg(F.min("text").alias("text"))


def post_tokens(posts: DataFrame, min_posts: int = MIN_POSTS_FOR_TOPICS) -> DataFrame:
    """Tokens of every document of every modelled group."""
    docs = group_posts(posts, min_posts)
    return docs.select("brand", "sentiment", "id", topic_tokens(F.col("text"), MIN_TOKEN_LENGTH).alias("tokens"))


def term_counts(tokens: DataFrame) -> DataFrame:
    """Total occurrences of each term per group (not document frequency)."""
    return (
        tokens.select(*GROUP, F.explode("tokens").alias("term"))
        .groupBy(*GROUP, "term")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def term_ranking(counts: DataFrame) -> DataFrame:
    """Rank each group's terms from 1 by descending count, ties by term."""
    return row_number_within(counts, GROUP, [F.col("n").desc(), F.col("term").asc()], "rank")


def stopword_threshold(counts: DataFrame, max_stop: int = MAX_STOP_WORDS) -> DataFrame:
    """Per group: ``V`` distinct terms, ``r = min(max_stop, V div 3)`` and the count of the rank-``r`` term.

    Only the top ``max_stop`` terms of a group are ranked, which Spark limits
    per group before the shuffle.  Groups with ``r = 0`` have no row.
    """
    sizes = counts.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n_terms"))
    sizes = sizes.withColumn("stop_rank", F.least(F.lit(max_stop), F.floor(F.col("n_terms") / 3)).cast("int"))
    w = Window.partitionBy(*GROUP).orderBy(F.col("n").desc(), F.col("term").asc())
    top = counts.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= max_stop)
    return (
        sizes.filter(F.col("stop_rank") > 0)
        .join(top, GROUP)
        .filter(F.col("_rank") == F.col("stop_rank"))
        .select(*GROUP, "n_terms", "stop_rank", F.col("n").alias("threshold"))
    )


def vocabulary(counts: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Terms whose count is strictly below their group's threshold; ties with it go too."""
    return (
        counts.join(thresholds.select(*GROUP, "threshold"), GROUP)
        .filter(F.col("n") < F.col("threshold"))
        .select(*GROUP, "term", "n")
    )


def vocabulary_index(vocab: DataFrame) -> DataFrame:
    """Dense term ids from 0 per group, by descending count, ties by term."""
    ranked = row_number_within(vocab, GROUP, [F.col("n").desc(), F.col("term").asc()], "_rank")
    return ranked.withColumn("term_id", (F.col("_rank") - 1).cast("int")).drop("_rank")


def stop_words(counts: DataFrame, thresholds: DataFrame, max_stop: int = MAX_STOP_WORDS) -> DataFrame:
    """``brand, sentiment, stop_words``: each group's most frequent terms at or above its threshold, at most ``max_stop``."""
    w = Window.partitionBy(*GROUP).orderBy(F.col("n").desc(), F.col("term").asc())
    top = counts.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= max_stop)
    top = top.join(thresholds.select(*GROUP, "threshold"), GROUP).filter(F.col("n") >= F.col("threshold"))
    return top.groupBy(*GROUP).agg(F.collect_set("term").alias("stop_words"))


def without_stop_words(tokens: DataFrame, stops: DataFrame) -> DataFrame:
    """Drop the stop words of each document's group from its tokens.

    They make up much of the text and would crowd into a few tasks of any join by term.
    """
    joined = tokens.join(F.broadcast(stops), GROUP, "left")  # a few dozen words per group
    kept = F.filter("tokens", lambda t: ~F.array_contains("stop_words", t))
    return joined.select(*GROUP, "id", F.when(F.col("stop_words").isNull(), F.col("tokens")).otherwise(kept).alias("tokens"))


def document_term_counts(tokens: DataFrame, vocab_index: DataFrame, stops: DataFrame | None = None) -> DataFrame:
    """Sparse term counts of each document over its group's vocabulary, in long form.

    Counts are taken per document and term first (map-side combined), then
    joined to the vocabulary; out-of-vocabulary tokens drop out in the join,
    most of them before it if the groups' ``stops`` are given.
    """
    if stops is not None:
        tokens = without_stop_words(tokens, stops)
    per_doc = (
        tokens.select(*GROUP, "id", F.explode("tokens").alias("term"))
        .groupBy(*GROUP, "id", "term")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_doc.join(vocab_index.select(*GROUP, "term", "term_id"), [*GROUP, "term"]).select(
        *GROUP, "id", "term_id", "n"
    )


def corpus_stats(tokens: DataFrame, counts: DataFrame, vocab: DataFrame) -> DataFrame:
    """Documents, tokens, distinct terms and vocabulary size per group; 0 for skipped groups."""
    docs = tokens.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n_documents"), F.sum(F.size("tokens")).cast("long").alias("n_tokens")
    )
    terms = counts.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n_terms"))
    vsize = vocab.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("vocab_size"))
    return (
        docs.join(terms, GROUP, "left")
        .join(vsize, GROUP, "left")
        .select(
            *GROUP,
            "n_documents",
            "n_tokens",
            F.coalesce(F.col("n_terms"), F.lit(0)).cast("long").alias("n_terms"),
            F.coalesce(F.col("vocab_size"), F.lit(0)).cast("long").alias("vocab_size"),
        )
    )


def stand_in_topics(tokens: DataFrame, vocab: DataFrame, n_topics: int = 3, n_terms: int = 10) -> DataFrame:
    """Top terms of fixed topics (``topic = id mod n_topics``): a stand-in for a fitted model.

    Per group and topic: the ``n_terms`` vocabulary terms with the most tokens
    among the topic's documents (ties by term), and their share of all of the
    topic's vocabulary tokens as ``weight``.  Output: ``brand, sentiment,
    topic, rank, term, weight``.
    """
    per_topic = (
        tokens.select(*GROUP, (F.col("id") % n_topics).cast("int").alias("topic"), F.explode("tokens").alias("term"))
        .groupBy(*GROUP, "topic", "term")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(vocab.select(*GROUP, "term"), [*GROUP, "term"], "left_semi")
    )
    w = Window.partitionBy(*GROUP, "topic").orderBy(F.col("n").desc(), F.col("term").asc())
    totals = per_topic.groupBy(*GROUP, "topic").agg(F.sum("n").alias("_total"))
    ranked = per_topic.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n_terms)
    return ranked.join(totals, [*GROUP, "topic"]).select(
        *GROUP, "topic", F.col("rank").cast("int"), "term", (F.col("n") / F.col("_total")).alias("weight")
    )


def topic_words_table(topic_terms: DataFrame) -> DataFrame:
    """The label table: per group and topic, its terms in rank order joined by ``|`` with a trailing ``|``."""
    grouped = topic_terms.groupBy(*GROUP, "topic").agg(F.array_sort(F.collect_list(F.struct("rank", "term"))).alias("_t"))
    return grouped.select(
        *GROUP,
        F.col("topic").cast("int"),
        F.concat(F.array_join(F.transform("_t", lambda s: s["term"]), "|"), F.lit("|")).alias("topic_words"),
    )
