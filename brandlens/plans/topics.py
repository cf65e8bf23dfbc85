"""Topic jobs: fit per-group LDA models on the post table and derive term tables, assignments and labels."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brandlens.operators import topics as tp
from brandlens.operators import vocabulary as voc
from brandlens.operators.vocabulary import GROUP
from brandlens.plans.vocabulary import Features
from brandlens.session import fresh_dir
from brandlens.sources.store import TableStore
from brandlens.sources.tables import table


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """Rows that every fit reads, stored once."""
    folder = fresh_dir(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


class TopicRun:
    """One fit of every group's model on a post table, shared by the topic jobs."""

    def __init__(self, spark: SparkSession, posts: DataFrame):
        self.features = Features(posts)
        self.features.tokens = self.features.tokens.persist()
        self.features.counts = self.features.counts.persist()
        self.vocab_index = _stored(self.features.vocab_index(), "vocabulary")
        vocabulary = tp.shared_vocabulary(self.vocab_index)
        self.vectors = _stored(tp.token_vectors(self.features.tokens, vocabulary), "term_vectors")
        self.models = tp.fit_group_models(self.vectors)
        self.distributions = tp.topic_distributions(self.vocab_index, self.models)

    def assign_topics(self) -> DataFrame:
        return tp.assign_topics(self.features.tokens, self.vectors, self.models)

    def top_terms(self, n: int = tp.TERMS_PER_TOPIC) -> DataFrame:
        return tp.top_terms(self.distributions, n)


def _run(spark: SparkSession, folder: str) -> TopicRun:
    return TopicRun(spark, table(spark, folder, "posts"))


def brand_topics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fit three topics per modelled group; write the topic-term table and the text report; return the terms."""
    run = _run(spark, folder)
    terms = run.top_terms().select(*GROUP, "topic", "rank", "term", "weight")
    base = fresh_dir(spark, "brand_topics")
    terms.write.parquet(os.path.join(base, "topic_terms"))
    lines = tp.report_lines(terms, run.features.stats())
    lines.orderBy(*GROUP, "line_no").coalesce(1).select("line").write.text(os.path.join(base, "report"))
    return spark.read.parquet(os.path.join(base, "topic_terms"))


def topic_models_job(spark: SparkSession, folder: str) -> DataFrame:
    """Save the fitted models and return every topic's full term distribution."""
    run = _run(spark, folder)
    tp.save_models(run.vocab_index, run.models, fresh_dir(spark, "topic_models"))
    return run.distributions.select(*GROUP, "topic", "term", "weight")


def topic_terms_job(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten terms per topic with their term ids."""
    return _run(spark, folder).top_terms(10)


def topic_assignment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Most probable topic of every document of a modelled group."""
    return _run(spark, folder).assign_topics()


def build_clusters(spark: SparkSession, posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cluster members and labels from a fresh fit on ``posts``."""
    run = TopicRun(spark, posts)
    one_row = (
        posts.groupBy("id", *GROUP)
        .agg(F.min(F.struct("user_id", "retweet_count", "fav_count", "score")).alias("_p"))
        .select("id", *GROUP, "_p.*")
    )
    members = run.assign_topics().join(one_row, ["id", *GROUP], "left").select(
        F.col("id").alias("tweet_id"),
        "user_id",
        *GROUP,
        "topic",
        "retweet_count",
        "fav_count",
        F.col("score").alias("sentiment_score"),
    )
    return members, voc.topic_words_table(run.top_terms())


def cluster_refresh_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Rebuild the cluster member and label tables from a fresh fit; return the members.

    Both tables take the place of those in ``target``, a lasting folder of tables; without one a fresh folder is used.
    """
    members, labels = build_clusters(spark, table(spark, folder, "posts"))
    store = TableStore(spark, target or fresh_dir(spark, "clusters"))
    store.write("cluster_members", members)
    store.write("cluster_labels", labels)
    store.commit()
    return store.read("cluster_members")


def topic_count_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """Find how many topics suit each brand and sentiment."""
    return search_topic_counts(spark, table(spark, folder, "posts"))


def search_topic_counts(spark: SparkSession, posts: DataFrame, candidates: tuple[int, ...] = (2, 3, 5, 8)) -> DataFrame:
    """Per group and number of topics: how well topics fitted on four fifths of the posts predict the others.

    In each post kept out, every other vocabulary token tells its mix of topics and the rest are predicted.
    The number with the lowest perplexity is marked, the smallest on ties.
    """
    features = Features(posts)
    features.tokens = features.tokens.persist()
    vocab_index = _stored(features.vocab_index(), "vocabulary")
    held_out = F.col("id") % 5 == 0
    counts = _stored(features.document_terms(vocab_index).where(~held_out), "training_terms")
    trained = vocab_index.join(counts.select(*GROUP, "term_id").distinct(), [*GROUP, "term_id"], "left_semi")
    tokens = features.tokens.where(held_out).select(*GROUP, "id", F.posexplode("tokens").alias("pos", "term"))
    tokens = tokens.join(trained.select(*GROUP, "term", "term_id"), [*GROUP, "term"])
    number = F.row_number().over(Window.partitionBy(*GROUP, "id").orderBy("pos"))
    tokens = tokens.withColumn("told", number % 2 == 1).groupBy(*GROUP, "id", "term_id", "told").agg(F.count("*").alias("n"))
    tokens = _stored(tokens, "held_out_terms")
    vectors = tp.term_vectors(counts, vocab_index)
    told = tp.term_vectors(tokens.where("told").drop("told"), vocab_index)
    sizes = counts.groupBy(*GROUP).agg(F.count_distinct("id").alias("n_train"))
    found = spark.createDataFrame([], "brand string, sentiment string, n_predicted long, perplexity double, k int")
    for k in candidates:
        models = tp.fit_group_models(vectors, k=k)
        measured = tp.held_out_perplexity(tp.topic_mixes(told, models), tp.topic_distributions(vocab_index, models), tokens.where("not told"))
        found = found.unionByName(measured.withColumn("k", F.lit(k)))
    found = _stored(found, "perplexities")
    best = F.row_number().over(Window.partitionBy(*GROUP).orderBy("perplexity", "k")) == 1
    return found.join(sizes, GROUP).select(*GROUP, "k", "n_train", "n_predicted", "perplexity", best.alias("is_best"))
