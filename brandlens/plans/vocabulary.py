"""Vocabulary jobs: tokens, term counts, stop-word thresholds, vocabularies and stand-in topics.

Each ``*_job(spark, folder)`` reads ``posts`` from ``folder``.  The stand-in
topic jobs (``cluster_label_table_job``, ``topic_report_text_job``) give every
document the fixed topic ``id mod 3`` so that the label table and the text
report can be checked without fitting a model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandlens.operators import vocabulary as voc
from brandlens.operators.drivers import sentiment_drivers
from brandlens.operators.posts import LABELS, distinct_posts
from brandlens.operators.topics import report_lines
from brandlens.session import fresh_dir
from brandlens.sources.corpus import export_corpus, read_corpus_documents, read_corpus_lines
from brandlens.sources.tables import table

GROUP = voc.GROUP


class Features:
    """The text features of one post table, built lazily and shared by the jobs."""

    def __init__(self, posts: DataFrame):
        self.tokens = voc.post_tokens(posts)
        self.counts = voc.term_counts(self.tokens)
        self.thresholds = voc.stopword_threshold(self.counts)
        self.vocab = voc.vocabulary(self.counts, self.thresholds)

    def vocab_index(self) -> DataFrame:
        return voc.vocabulary_index(self.vocab)

    def document_terms(self, vocab_index: DataFrame) -> DataFrame:
        return voc.document_term_counts(self.tokens, vocab_index, voc.stop_words(self.counts, self.thresholds))

    def stats(self) -> DataFrame:
        return voc.corpus_stats(self.tokens, self.counts, self.vocab)


def _features(spark: SparkSession, folder: str) -> Features:
    return Features(table(spark, folder, "posts"))


def post_tokens_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document of every modelled brand and sentiment."""
    return _features(spark, folder).tokens


def term_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each term per group."""
    return _features(spark, folder).counts


def term_ranking_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each group's terms ranked by count."""
    return voc.term_ranking(_features(spark, folder).counts)


def stopword_threshold_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per group, the stop-word rank and count threshold."""
    return _features(spark, folder).thresholds


def vocabulary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each group's modelling vocabulary."""
    return _features(spark, folder).vocab


def vocabulary_index_job(spark: SparkSession, folder: str) -> DataFrame:
    """Dense term ids of each group's vocabulary."""
    return _features(spark, folder).vocab_index()


def corpus_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents, tokens, terms and vocabulary size of every group."""
    return _features(spark, folder).stats()


def document_term_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-document term counts over the group vocabulary, in long form."""
    f = _features(spark, folder)
    return f.document_terms(f.vocab_index())


def sentiment_drivers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per brand, the word stems that set negative posts apart from positive ones."""
    return sentiment_drivers(_features(spark, folder).tokens)


def cluster_label_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the topic label table built from stand-in topics (``id mod 3``)."""
    f = _features(spark, folder)
    labels = voc.topic_words_table(voc.stand_in_topics(f.tokens, f.vocab))
    out = fresh_dir(spark, "cluster_labels")
    labels.write.parquet(out)
    return spark.read.parquet(out)


def topic_report_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the plain-text topic report, with stand-in topics (``id mod 3``)."""
    f = _features(spark, folder)
    lines = report_lines(voc.stand_in_topics(f.tokens, f.vocab), f.stats())
    out = fresh_dir(spark, "topic_report")
    lines.orderBy(*GROUP, "line_no").coalesce(1).select("line").write.text(out)
    return lines


def _corpus_groups(posts: DataFrame) -> DataFrame:
    kept = distinct_posts(posts).filter(F.col("sentiment").isin(LABELS))
    return voc.of_eligible_brands(kept, posts).select("brand", "sentiment", "text")


def corpus_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write each modelled group's post texts, one per line, and return the lines written."""
    out = fresh_dir(spark, "corpus")
    export_corpus(_corpus_groups(table(spark, folder, "posts")), out)
    return read_corpus_lines(spark, out)


def corpus_files_read_job(spark: SparkSession, folder: str) -> DataFrame:
    """Export the corpus, then read it back with one document per file and the file's path."""
    out = fresh_dir(spark, "corpus")
    export_corpus(_corpus_groups(table(spark, folder, "posts")), out)
    return read_corpus_documents(spark, out)


# DuckDB reference SQL over views named after the tables.

POST_TOKENS_SQL = """
WITH d AS (SELECT DISTINCT * FROM posts WHERE trim(brand) <> ''),
elig AS (SELECT brand FROM d GROUP BY brand HAVING count(*) >= 62),
docs AS (
  SELECT brand, sentiment, id, min(text) AS text FROM d
  WHERE sentiment IN ('pos', 'neu', 'neg') AND brand IN (SELECT brand FROM elig)
  GROUP BY brand, sentiment, id)
SELECT brand, sentiment, id,
  list_filter(regexp_split_to_array(lower(text), '[ \\t\\n\\r\\f\\v;,#]'),
              lambda x: regexp_full_match(x, '[a-z]{4,}')) AS tokens
FROM docs
"""

TERM_COUNTS_SQL = f"""
SELECT brand, sentiment, term, count(*) AS n
FROM (SELECT brand, sentiment, unnest(tokens) AS term FROM ({POST_TOKENS_SQL}) t) x
GROUP BY brand, sentiment, term
"""

TERM_RANKING_SQL = f"""
SELECT brand, sentiment, term, n,
  CAST(row_number() OVER (PARTITION BY brand, sentiment ORDER BY n DESC, term) AS INTEGER) AS rank
FROM ({TERM_COUNTS_SQL}) c
"""

STOPWORD_THRESHOLD_SQL = f"""
WITH r AS ({TERM_RANKING_SQL}),
v AS (SELECT brand, sentiment, count(*) AS n_terms,
             CAST(least(50, floor(count(*) / 3)) AS INTEGER) AS stop_rank
      FROM r GROUP BY brand, sentiment)
SELECT v.brand, v.sentiment, v.n_terms, v.stop_rank, r.n AS threshold
FROM v JOIN r ON r.brand = v.brand AND r.sentiment = v.sentiment AND r.rank = v.stop_rank
WHERE v.stop_rank > 0
"""

VOCABULARY_SQL = f"""
SELECT c.brand, c.sentiment, c.term, c.n
FROM ({TERM_COUNTS_SQL}) c JOIN ({STOPWORD_THRESHOLD_SQL}) s USING (brand, sentiment)
WHERE c.n < s.threshold
"""

VOCABULARY_INDEX_SQL = f"""
SELECT brand, sentiment, term, n,
  CAST(row_number() OVER (PARTITION BY brand, sentiment ORDER BY n DESC, term) - 1 AS INTEGER) AS term_id
FROM ({VOCABULARY_SQL}) v
"""

CORPUS_STATS_SQL = f"""
WITH t AS ({POST_TOKENS_SQL})
SELECT t.brand, t.sentiment, count(*) AS n_documents, CAST(sum(len(tokens)) AS BIGINT) AS n_tokens,
  coalesce(max(c.n_terms), 0) AS n_terms, coalesce(max(v.vocab_size), 0) AS vocab_size
FROM t
LEFT JOIN (SELECT brand, sentiment, count(*) AS n_terms FROM ({TERM_COUNTS_SQL}) x GROUP BY ALL) c
  USING (brand, sentiment)
LEFT JOIN (SELECT brand, sentiment, count(*) AS vocab_size FROM ({VOCABULARY_SQL}) y GROUP BY ALL) v
  USING (brand, sentiment)
GROUP BY t.brand, t.sentiment
"""

DOCUMENT_TERM_COUNTS_SQL = f"""
SELECT d.brand, d.sentiment, d.id, v.term_id, count(*) AS n
FROM (SELECT brand, sentiment, id, unnest(tokens) AS term FROM ({POST_TOKENS_SQL}) t) d
JOIN ({VOCABULARY_INDEX_SQL}) v USING (brand, sentiment, term)
GROUP BY d.brand, d.sentiment, d.id, v.term_id
"""

CLUSTER_LABEL_TABLE_SQL = f"""
WITH tok AS (
  SELECT brand, sentiment, CAST(id % 3 AS INTEGER) AS topic, unnest(tokens) AS term FROM ({POST_TOKENS_SQL}) t),
c AS (
  SELECT tok.brand, tok.sentiment, tok.topic, tok.term, count(*) AS n
  FROM tok JOIN ({VOCABULARY_SQL}) v USING (brand, sentiment, term)
  GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY brand, sentiment, topic ORDER BY n DESC, term) AS rk FROM c)
SELECT brand, sentiment, topic, string_agg(term, '|' ORDER BY rk) || '|' AS topic_words
FROM r WHERE rk <= 10 GROUP BY brand, sentiment, topic
"""
