"""From raw documents to token shards: five stages, each reading what the one before it wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandlens.llm import decontaminate, jaccard_join, mixing, token_shards, toxicity
from brandlens.session import fresh_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out the documents that the toxicity classifier rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return toxicity.keep_ordinary(docs, toxicity.train(docs, labels))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of similar ones.

    Of rows that repeat one id, a single one stays.  Rows without an id and those without a word are
    similar to nothing and stay.
    """
    groups = jaccard_join.similar_documents(docs)
    others = groups.where("doc_id != component_id").select("doc_id").distinct()
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return docs.join(others, "doc_id", "left_anti").select(*docs.columns)
    once = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    rows = docs.join(repeated, "doc_id", "left_anti").unionByName(once)
    return rows.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out the documents that hold a passage of the benchmark."""
    found = decontaminate.find_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    hit = found.where(F.size("hits") > 0).select("doc_id").distinct()
    return docs.join(hit, "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their weights; an empty one counts no word."""
    size = mixing.count_words(F.col("text")).alias("size")
    mixed = mixing.mix_sources(docs.select("doc_id", "source", size, F.struct("*").alias("row")))
    return mixing.emit_copies(mixed).select("row.*")


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token shards in training order; return where each sequence is."""
    return token_shards.write_token_shards(docs, fresh_dir(spark, "token_shards"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark", drop_benchmark_passages),
    ("mix", mix),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each stage's result is written and read again."""
    folder = fresh_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
