"""Corpus jobs: each applies one operator to its whole table in ``folder`` and returns the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandlens.llm import (
    decontaminate,
    html_text,
    jaccard_join,
    language,
    language_model,
    line_runs,
    mixing,
    quality,
    search,
    surrogates,
    token_shards,
    toxicity,
    whitening,
)
from brandlens.session import fresh_dir


def shared_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the lines that at least ten documents share; return counts and the digest of what stays."""
    kept = line_runs.drop_shared_lines(spark.read.parquet(f"{folder}/documents.parquet"), min_docs=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all sources to weights 1, 2, 3; return the words that the mix takes of each document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.select("doc_id", "source", mixing.count_words(F.col("text")).alias("size"))
    mixed = mixing.mix_sources(docs)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether it stays once its host's common lines are gone."""
    return quality.judge_documents(spark.read.parquet(f"{folder}/documents.parquet")).drop("text")


def benchmark_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Find benchmark passages of ten words in every document."""
    docs, benchmark = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    found = decontaminate.find_passages(docs, benchmark)
    return found.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def token_shards_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as token shards in training order; return where each sequence is."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return token_shards.write_token_shards(docs, fresh_dir(spark, "token_shards"))


def text_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a bigram model trained on four fifths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    model = language_model.train(docs.where(~held_out), fresh_dir(spark, "language_model"))
    scores = language_model.score_texts(docs, model)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def page_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = html_text.extract_text(spark.read.parquet(f"{folder}/pages.parquet"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a classifier trained on three quarters of the labels."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = labels.where(~held_out)
    classifier = toxicity.fit_dictionaries(docs, labels)
    measured = toxicity.measure(docs, classifier)
    scores = toxicity.score_evidence(measured, toxicity.set_threshold(classifier, measured, labels))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def similar_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents that share at least three quarters of their five-word shingles."""
    return jaccard_join.similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))


def surrogates_job(spark: SparkSession, folder: str, key: str = "change me") -> DataFrame:
    """Replace the personal data of every document by surrogates."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return surrogates.replace_personal_data(docs.select("doc_id", "text"), key)


def ranked_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    docs, benchmark = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    return search.search_documents(docs, benchmark, k=10)


def whitened_embeddings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Eight whitened components of every embedding, one row each, with measures of the whole fit."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    columns = "vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"
    fit = whitening.fit_whitening(vectors, components=8)
    if fit is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    explained = F.array(*[F.lit(float(e / fit.total_variance)) for e in fit.variances])
    rows = whitening.whiten(vectors, fit).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fit.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(whitening.identity_error(vectors, fit)).alias("identity_error"),
    ).select(*columns)


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """Name the language of every document, with a model of two thirds of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = language.predict_language(docs, language.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
