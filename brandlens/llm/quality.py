"""Quality rules: text statistics of each document, and lines repeated across a host's documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandlens.llm.line_runs import LINE, line_keys, without_lines
from brandlens.llm.text import SPACE_RUN, SPACES, let, row_key, with_column_names, words
from brandlens.session import fresh_dir

WINDOW = 8


def repeated_words(tokens: Column, window: int = WINDOW) -> Column:
    """Words of ``tokens`` inside runs of ``window`` words that occur at least twice, the first included."""

    def covered(starts: Column) -> Column:
        gaps = F.transform(
            starts,
            lambda s, i: F.least(F.lit(window), F.coalesce(F.get(starts, i + 1), s + window) - s),
        )
        return F.aggregate(gaps, F.lit(0), lambda a, b: a + b)

    def repeated(runs: Column) -> Column:
        ordered = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = let(
            ordered,
            lambda o: F.filter(
                o,
                lambda x, i: (x["h"] == F.get(o, i + 1)["h"]).eqNullSafe(True)
                | (x["h"] == F.get(o, i - 1)["h"]).eqNullSafe(True),
            ),
        )
        return let(F.sort_array(F.transform(same, lambda x: x["i"])), covered)

    hashes = F.transform(tokens, lambda w: F.xxhash64(w))
    runs = let(
        hashes,
        lambda h: F.transform(
            F.sequence(F.lit(0), F.size(h) - window),
            lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(window)]),
        ),
    )
    found = let(runs, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), repeated(r)).otherwise(0))
    return F.when(F.size(tokens) > window, found).otherwise(0).cast("long")


def text_statistics(docs: DataFrame) -> DataFrame:
    """``row_key, doc_id, source, text`` and each document's counts; null text counts as empty.

    ``n_words``; ``word_chars``, code points inside words; ``n_symbols``, characters of ``#*$%&|<>``;
    ``n_dup_lines``, lines with a word that equal an earlier line; ``n_repeat_words``, see
    ``repeated_words``.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    return docs.select(
        "row_key",
        "doc_id",
        "source",
        text.alias("text"),
        let(words(F.col("text")), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words"))).alias("w"),
        F.length(text).cast("long").alias("n_chars"),
        F.length(F.regexp_replace(text, SPACE_RUN, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ).select("*", "w.*").drop("w")


def host_lines(docs: DataFrame, min_docs: int) -> DataFrame:
    """``row_key, lost``: place and length of each line of a document that its host repeats.

    A line is repeated if more than ``min_docs`` documents of the host hold it, however large the host is.
    Copies of one text count as one document, so that copying alone makes no line common.
    """
    sized = F.arrays_zip(
        line_keys(F.col("text")).alias("key"),
        F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), F.length).alias("n"),
    )
    host = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("host")
    rows = docs.select("row_key", host, F.xxhash64("text").alias("copy"), sized.alias("lines"))
    lines = rows.select("row_key", "host", "copy", F.posexplode("lines").alias("place", "x"))
    lines = lines.where("x.key is not null").select("row_key", "host", "copy", "place", "x.key.*", "x.n")
    held = lines.select("host", *LINE, "copy").distinct().groupBy("host", *LINE).agg(F.count("*").alias("n_docs"))
    common = held.where(F.col("n_docs") > min_docs).select("host", *LINE)
    # Stored first: a join of two plain inputs is one that Spark can split where a line is very common.
    folder = fresh_dir(docs.sparkSession, "host_lines")
    common.write.parquet(folder)
    common = docs.sparkSession.read.parquet(folder)
    return lines.join(common, ["host", *LINE]).groupBy("row_key").agg(F.collect_set(F.struct("place", "n")).alias("lost"))


def judge_documents(docs: DataFrame, min_docs: int = 20, max_loss: float = 0.7) -> DataFrame:
    """Take out the lines that a host repeats, and judge what is left of each document.

    ``docs`` needs ``doc_id, text, source``; other columns are ignored.  ``text`` comes back without the
    lines that more than ``min_docs`` documents of its ``source``, the host, hold; the other columns describe
    the whole text.  ``base_failed``: fewer than 20 words, or over 30 % of them in repeated runs of eight.
    ``kept``: not failed, and the lines taken out (``lost_chars``) held at most ``max_loss`` of the characters.
    Documents without a source share a host of their own.  Repeated rows each get a row; null and empty
    texts fail and come back empty.
    """
    docs = with_column_names(docs, {c: F.col(c) for c in ("doc_id", "text", "source")})
    docs = docs.withColumn("row_key", row_key(F.col("doc_id"), F.col("text")))
    found = text_statistics(docs).withColumn(
        "base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    )
    lost = F.aggregate("lost", F.lit(0), lambda total, line: total + line["n"])
    return (
        found.join(host_lines(docs, min_docs), "row_key", "left")
        .withColumn("lost_chars", F.coalesce(lost, F.lit(0)).cast("long"))
        .withColumn("kept", ~F.col("base_failed") & (F.col("lost_chars") <= max_loss * F.col("n_chars")))
        .withColumn("text", without_lines(F.col("text"), F.col("lost.place")))
        .drop("row_key", "lost")
    )
