"""Drop lines that many documents share, with line counts kept as levelled sorted runs.

A run is a table of ``line`` (128-bit hash of the normalised line, as two longs) and ``n_docs``,
bucketed and sorted by hash.  Each batch of documents adds one run at level 0; when a level holds
``fan_in`` runs they are merged into one run of the next level.  So a batch costs its own size plus a
logarithmic share of merging, however much the runs already hold, and joins and merges of runs need
no shuffle of what is stored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brandlens.llm.text import SPACES, ascii_lower, let, row_key, with_column_names
from brandlens.session import fresh_dir

LINE = ["line_a", "line_b"]


def line_keys(text: Column) -> Column:
    """For each line of ``text``: hash of the line stripped and lower-cased (A-Z); null for blank lines."""

    def key(line: Column) -> Column:
        return let(
            F.btrim(line, F.lit(SPACES)),
            lambda s: F.when(
                s != "", F.struct(F.xxhash64(s).alias("line_a"), F.xxhash64(F.lit(1), s).alias("line_b"))
            ),
        )

    return F.transform(F.split(ascii_lower(F.coalesce(text, F.lit(""))), "\n"), key)


def count_lines(docs: DataFrame) -> DataFrame:
    """``line_a, line_b, n_docs``: rows of ``docs`` that hold each line, blank lines left out."""
    lines = docs.select(F.explode(F.array_distinct(line_keys(F.col("text")))).alias("line"))
    return lines.where("line is not null").groupBy("line.line_a", "line.line_b").agg(F.count("*").alias("n_docs"))


class LineRuns:
    """Levelled sorted runs of line counts below the shared work folder."""

    def __init__(self, spark: SparkSession, fan_in: int = 4, buckets: int | None = None):
        self.spark = spark
        self.fan_in = fan_in
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.folder = fresh_dir(spark, "line_runs")
        self.levels: list[list[str]] = []

    def _write(self, counts: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        rows = counts.repartition(self.buckets, *LINE)
        rows.write.bucketBy(self.buckets, *LINE).sortBy(*LINE).option("path", f"{self.folder}/{name}").saveAsTable(name)
        return name

    def _merged(self, names: list[str]) -> DataFrame:
        runs = [self.spark.table(n) for n in names]
        out = runs[0]
        for other in runs[1:]:
            out = out.unionByName(other)
        return out.groupBy(*LINE).agg(F.sum("n_docs").alias("n_docs"))

    def add(self, counts: DataFrame) -> None:
        """Add one batch's ``count_lines`` as a run, and merge every level that is full."""
        run, level = self._write(counts), 0
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) < self.fan_in:
                return
            full, self.levels[level] = self.levels[level], []
            run, level = self._write(self._merged(full)), level + 1
            for name in full:
                self.spark.sql(f"DROP TABLE {name}")

    def counts(self) -> DataFrame:
        """``line_a, line_b, n_docs`` over all batches so far."""
        names = [n for level in self.levels for n in level]
        if not names:
            return self.spark.createDataFrame([], "line_a long, line_b long, n_docs long")
        return self._merged(names)

    def new_lines(self, counts: DataFrame) -> DataFrame:
        """The lines of a batch's ``count_lines`` that no earlier batch held."""
        for name in [n for level in self.levels for n in level]:
            counts = counts.join(self.spark.table(name).select(*LINE), LINE, "left_anti")
        return counts


def without_lines(text: Column, dropped: Column) -> Column:
    """``text`` less the lines at the places ``dropped``, counted from 0; null places drop none."""
    kept = let(
        F.split(text, "\n"),
        lambda lines: F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped), lambda i: F.get(lines, i)
        ),
    )
    return F.when(dropped.isNull(), text).otherwise(F.array_join(kept, "\n"))


def drop_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Take every line listed in ``lines`` (``line_a, line_b``) out of the documents.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns ``doc_id``, ``n_lines``
    (a null or empty text is one empty line), ``n_dropped`` and ``text``, the other lines joined by line
    feeds.  Repeated rows each get a row.
    """
    rows = with_column_names(docs, {"doc_id": F.col("doc_id"), "text": F.col("text")})
    rows = rows.withColumn("row_key", row_key(F.col("doc_id"), F.col("text")))
    # Only hashes and positions meet the listed lines; a line that a third of all documents hold is
    # split by Spark's skew handling, since nothing after the join needs its rows together.
    places = rows.select("row_key", F.posexplode(line_keys(F.col("text"))).alias("pos", "line"))
    dropped = (
        places.where("line is not null")
        .select("row_key", "pos", "line.*")
        .join(lines.select(*LINE), LINE)
        .groupBy("row_key")
        .agg(F.collect_set("pos").alias("dropped"))
    )
    text = F.coalesce(F.col("text"), F.lit(""))
    return rows.join(dropped, "row_key", "left").select(
        "doc_id",
        F.size(F.split(text, "\n")).cast("long").alias("n_lines"),
        F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"),
        without_lines(text, F.col("dropped")).alias("text"),
    )


def drop_shared_lines(docs: DataFrame, min_docs: int = 10, batches: int = 4) -> DataFrame:
    """Drop the lines that at least ``min_docs`` documents hold; see ``drop_lines`` for the result.

    Lines are compared stripped of white space and with A-Z lower-cased; blank lines always stay.
    The documents are counted in ``batches`` parts, as a growing corpus would be, each adding its run.
    """
    runs = LineRuns(docs.sparkSession)
    part = F.pmod(F.xxhash64("doc_id"), F.lit(batches))
    for i in range(batches):
        runs.add(count_lines(docs.where(part == i)))
    # Stored first: a join of two plain inputs is one that Spark can split where a line is very common.
    runs.counts().where(F.col("n_docs") >= min_docs).write.parquet(f"{runs.folder}/shared")
    return drop_lines(docs, docs.sparkSession.read.parquet(f"{runs.folder}/shared"))
