"""Corpus files: each brand-and-sentiment group's post texts, one post per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def export_corpus(texts: DataFrame, path: str, max_records_per_file: int = 100_000) -> None:
    """Write ``(brand, sentiment, text)`` rows as text files in one folder per group.

    Folders are ``brand=<b>/sentiment=<s>``; each task writes its own files,
    so no group is funnelled through one writer, and no file holds more than
    ``max_records_per_file`` posts, which bounds a document read back whole.
    """
    (
        texts.select("brand", "sentiment", "text")
        .write.option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("brand", "sentiment")
        .text(path)
    )


def read_corpus_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read exported corpus folders back as ``(brand, sentiment, line)``, one row per line."""
    df = spark.read.schema("value string, brand string, sentiment string").text(path)
    return df.select("brand", "sentiment", F.col("value").alias("line"))


def read_corpus_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read exported corpus folders back with one document per file: ``(brand, sentiment, path, text)``."""
    df = spark.read.schema("value string, brand string, sentiment string").text(path, wholetext=True)
    return df.select(
        "brand", "sentiment", F.col("_metadata.file_path").alias("path"), F.col("value").alias("text")
    )
