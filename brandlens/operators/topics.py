"""Per-group topic models (latent Dirichlet allocation), their term tables and the text report.

One model is fitted per brand and sentiment group, with expectation-maximisation
(3 topics, 35 iterations, document concentration ``50/3 + 1``, topic concentration
1.1, fixed seed).  The models of all groups are fitted together: an iteration is one
pass over the documents, which are packed into blocks of arrays and stay cached.  Its
tasks share out each document's terms among the topics and Spark adds up the shares
by term.  Only the topics (topics x terms) and the vocabulary pass through the driver, never a document.

Documents are stored as sparse term counts.  Term ids turn into terms in a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brandlens.session import fresh_dir
from brandlens.sources.tables import path_exists

GROUP = ["brand", "sentiment"]

# Settings of the topic job.
N_TOPICS = 3
MAX_ITERATIONS = 35
TERMS_PER_TOPIC = 10
TOPIC_CONCENTRATION = 1.1
SEED = 20240319
# A document's mix of topics is settled when no share moves by more than this in a step, or after so many steps.
FIT_PRECISION, MIX_PRECISION = 1e-3, 1e-9
MAX_STEPS = 200

VECTOR_SCHEMA = "id long, size int, term_ids array<int>, counts array<double>, brand string, sentiment string"
WEIGHT_SCHEMA = "brand string, sentiment string, topic int, term_id int, weight double"

# Headings of the text report, per label.
LABEL_NAMES = {"pos": "POSITIVE", "neu": "NEUTRAL", "neg": "NEGATIVE"}


@dataclass
class GroupModel:
    """The model of one group: each topic's probability of every term id of its vocabulary, a row per topic."""

    brand: str
    sentiment: str
    topics: np.ndarray


def doc_concentration(k: int = N_TOPICS) -> float:
    return 50.0 / k + 1.0


def term_vectors(counts: DataFrame, vocab_index: DataFrame, folder: str | None = None) -> DataFrame:
    """Store documents as sparse term counts: ``id, size, term_ids, counts, brand, sentiment``, one folder per group.

    ``counts`` has ``brand, sentiment, id, term_id, n``; ``size`` is that of the group's vocabulary.  Documents
    without a vocabulary term have no row.
    """
    spark = counts.sparkSession
    folder = folder or fresh_dir(spark, "term_vectors")
    sizes = vocab_index.groupBy(*GROUP).agg((F.max("term_id") + 1).alias("size"))
    terms = F.array_sort(F.collect_list(F.struct("term_id", "n")))
    docs = counts.groupBy(*GROUP, "id").agg(terms.alias("_terms")).join(F.broadcast(sizes), GROUP)  # one row per group
    docs = docs.select(
        "id", "size", F.col("_terms.term_id").alias("term_ids"), F.col("_terms.n").cast("array<double>").alias("counts"), *GROUP
    )
    docs.hint("rebalance", *GROUP).write.partitionBy(*GROUP).parquet(folder)
    return spark.read.schema(VECTOR_SCHEMA).parquet(folder)


def shared_vocabulary(vocab_index: DataFrame) -> Broadcast:
    """The id of every term of each group's vocabulary, for use in every task."""
    vocabulary: dict[tuple[str, str], dict[str, int]] = {}
    for batch in vocab_index.select(*GROUP, "term", "term_id").toArrow().to_batches():
        for brand, sentiment, term, term_id in zip(*(column.to_pylist() for column in batch.columns)):
            vocabulary.setdefault((brand, sentiment), {})[term] = term_id
    return vocab_index.sparkSession.sparkContext.broadcast(vocabulary)


def token_vectors(documents: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """The rows of :func:`term_vectors`, from documents with their ``tokens``.

    Each document is counted where it is, so nothing is shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in batches:
            groups = list(zip(*(batch.column(c).to_pylist() for c in GROUP)))
            numbers = {group: i for i, group in enumerate(dict.fromkeys(groups))}
            names, tokens = list(numbers), batch.column("tokens")
            row = np.repeat(np.arange(len(groups)), tokens.value_lengths().fill_null(0).to_numpy())
            encoded = tokens.flatten().dictionary_encode()
            terms = encoded.dictionary.to_pylist()
            # Each different term of a group is looked up once a batch.
            own = np.array([numbers[group] for group in groups], np.int64)[row] * len(terms) + encoded.indices.to_numpy()
            pairs, place = np.unique(own, return_inverse=True)
            found = [known.get(names[p // len(terms)], {}).get(terms[p % len(terms)], -1) for p in pairs.tolist()]
            term_ids = np.array(found, np.int64)[place]
            if not (term_ids >= 0).any():
                continue
            width = term_ids.max() + 1
            keys, counts = np.unique((row * width + term_ids)[term_ids >= 0], return_counts=True)
            rows, lengths = np.unique(keys // width, return_counts=True)
            ends = np.append(0, np.cumsum(lengths)).astype(np.int32)
            kept = batch.take(pa.array(rows))
            sizes = pa.array([len(known[groups[r]]) for r in rows.tolist()], pa.int32())
            lists = [pa.ListArray.from_arrays(ends, a) for a in ((keys % width).astype(np.int32), counts.astype(float))]
            columns = [kept.column("id"), sizes, *lists, *(kept.column(c) for c in GROUP)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "size", "term_ids", "counts", *GROUP])

    return documents.select(*GROUP, "id", "tokens").mapInArrow(count, VECTOR_SCHEMA)


def _share_out(
    terms: np.ndarray, counts: np.ndarray, lengths: np.ndarray, topics: np.ndarray, precision: float
) -> tuple[np.ndarray, np.ndarray]:
    """Share out the terms of some documents among the topics: ``(shares, mixes)``, a row per topic.

    The documents' terms follow each other in ``terms`` and ``counts``; ``lengths`` has the number of each, above 0.
    Starting from an even mix, terms go to topics by mix and topic, and the mix follows from them, until it is settled.
    """
    prior = doc_concentration(len(topics)) - 1
    starts = np.cumsum(lengths) - lengths
    document = np.repeat(np.arange(len(lengths)), lengths)
    total = np.add.reduceat(counts, starts) + prior * len(topics)
    likely = topics[:, terms]
    mixes = np.full((len(topics), len(lengths)), 1 / len(topics))
    for _ in range(MAX_STEPS):
        shares = likely * mixes[:, document]
        shares *= counts / shares.sum(axis=0)
        before, mixes = mixes, (np.add.reduceat(shares, starts, axis=1) + prior) / total
        if np.abs(mixes - before).max() <= precision:
            break
    return shares, mixes


def _lists(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Terms, counts and lengths of a batch of documents."""
    terms, counts = batch.column("term_ids"), batch.column("counts")
    return terms.flatten().to_numpy(), counts.flatten().to_numpy(), terms.value_lengths().to_numpy()


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch of documents as one row of arrays; term ids move on by their group's ``start``."""
    for batch in batches:
        if batch.num_rows:
            terms, counts, lengths = _lists(batch)
            terms = terms + np.repeat(batch.column("start").to_numpy(), lengths)
            arrays = (terms.astype(np.int64), counts, lengths.astype(np.int64))
            yield pa.RecordBatch.from_pylist([dict(zip(("terms", "counts", "lengths"), (a.tobytes() for a in arrays)))])


def _term_shares(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per task: how much of each term goes to each topic of ``shared``, a broadcast array."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        topics = shared.value
        sums = np.zeros_like(topics)
        for batch in batches:
            for block in batch.to_pylist():
                terms, lengths = (np.frombuffer(block[c], np.int64) for c in ("terms", "lengths"))
                shares, _ = _share_out(terms, np.frombuffer(block["counts"]), lengths, topics, FIT_PRECISION)
                for own, share in zip(sums, shares):
                    np.add.at(own, terms, share)
        topic, term = np.nonzero(sums)
        yield pa.RecordBatch.from_pydict({"topic": topic.astype(np.int32), "term": term, "n": sums[topic, term]})

    return add_up


def fit_group_models(vectors: DataFrame, k: int = N_TOPICS, max_iter: int = MAX_ITERATIONS, seed: int = SEED) -> list[GroupModel]:
    """Fit one model per group of :func:`term_vectors`, all of them in the same passes.

    The same vectors and seed give the same start, however the documents are partitioned.
    """
    spark = vectors.sparkSession
    groups = sorted(map(tuple, vectors.groupBy(*GROUP).agg(F.max("size")).collect()))
    if not groups:
        return []
    sizes = np.array([size for *_, size in groups])
    starts = np.cumsum(sizes) - sizes

    def normalised(weights: np.ndarray) -> np.ndarray:
        return weights / np.repeat(np.add.reduceat(weights, starts, axis=1), sizes, axis=1)

    topics = normalised(np.hstack([np.random.default_rng(seed).random((k, size)) + 0.5 for size in sizes]))
    places = [(brand, sentiment, int(start)) for (brand, sentiment, _), start in zip(groups, starts)]
    places = spark.createDataFrame(places, "brand string, sentiment string, start long")
    blocks = vectors.join(F.broadcast(places), GROUP).select("start", "term_ids", "counts")  # one row per group
    blocks = blocks.mapInArrow(_pack, "terms binary, counts binary, lengths binary").persist()
    try:
        for _ in range(max_iter):
            shared = spark.sparkContext.broadcast(topics)
            shares = blocks.mapInArrow(_term_shares(shared), "topic int, term long, n double")
            sums = shares.groupBy("topic", "term").agg(F.sum("n").alias("n")).toArrow()
            weights = np.full_like(topics, TOPIC_CONCENTRATION - 1)
            weights[sums["topic"].to_numpy(), sums["term"].to_numpy()] += sums["n"].to_numpy()
            topics = normalised(weights)
            shared.destroy()
    finally:
        blocks.unpersist()
    return [GroupModel(*group[:2], topics[:, start : start + group[2]]) for group, start in zip(groups, starts)]


def _store_weights(spark: SparkSession, models: list[GroupModel], folder: str) -> DataFrame:
    """Store every term's probability in every topic, group by group."""
    for i, own in enumerate(models):
        topic, term_id = np.indices(own.topics.shape, dtype=np.int32).reshape(2, -1)
        rows = spark.createDataFrame(pa.table({"topic": topic, "term_id": term_id, "weight": own.topics.ravel()}))
        rows = rows.select(F.lit(own.brand).alias("brand"), F.lit(own.sentiment).alias("sentiment"), "*")
        rows.write.parquet(f"{folder}/{i:05d}")
    return spark.read.schema(WEIGHT_SCHEMA).parquet(f"{folder}/*") if models else spark.createDataFrame([], WEIGHT_SCHEMA)


def topic_distributions(vocab_index: DataFrame, models: list[GroupModel]) -> DataFrame:
    """Every term's probability in every topic of every model: ``(brand, sentiment, topic, term_id, term, weight)``."""
    spark = vocab_index.sparkSession
    weights = _store_weights(spark, models, fresh_dir(spark, "topic_weights"))
    return weights.join(vocab_index.select(*GROUP, "term_id", "term"), [*GROUP, "term_id"]).select(
        *GROUP, "topic", "term_id", "term", "weight"
    )


def top_terms(distributions: DataFrame, n: int = TERMS_PER_TOPIC) -> DataFrame:
    """The ``n`` heaviest terms of each topic, rank from 1, ties by term."""
    w = Window.partitionBy(*GROUP, "topic").orderBy(F.col("weight").desc(), F.col("term").asc())
    return (
        distributions.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select(*GROUP, "topic", F.col("rank").cast("int"), "term_id", "term", "weight")
    )


def topic_mixes(vectors: DataFrame, models: list[GroupModel]) -> DataFrame:
    """``brand, sentiment, id, mix``: the share of each topic in every document of a modelled group."""
    spark = vectors.sparkSession
    schema = "brand string, sentiment string, id long, mix array<double>"
    if not models:
        return spark.createDataFrame([], schema)
    sizes = np.array([own.topics.shape[1] for own in models])
    places = [(own.brand, own.sentiment, int(start)) for own, start in zip(models, np.cumsum(sizes) - sizes)]
    places = spark.createDataFrame(places, "brand string, sentiment string, start long")
    shared = spark.sparkContext.broadcast(np.hstack([own.topics for own in models]))

    def mix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                terms, counts, lengths = _lists(batch)
                terms = terms + np.repeat(batch.column("start").to_numpy(), lengths)
                _, mixes = _share_out(terms, counts, lengths, shared.value, MIX_PRECISION)
                ends = np.arange(batch.num_rows + 1, dtype=np.int32) * len(mixes)
                kept = [batch.column(c) for c in (*GROUP, "id")]
                yield pa.RecordBatch.from_arrays([*kept, pa.ListArray.from_arrays(ends, mixes.T.ravel())], [*GROUP, "id", "mix"])

    placed = vectors.join(F.broadcast(places), GROUP)  # one row per group
    return placed.select(*GROUP, "id", "start", "term_ids", "counts").mapInArrow(mix, schema)


def assign_topics(documents: DataFrame, vectors: DataFrame, models: list[GroupModel]) -> DataFrame:
    """Most probable topic of every document of a modelled group (lowest index on ties).

    ``documents`` has ``brand, sentiment, id``; those without a vector get a null topic and probability.
    """
    modelled = documents.sparkSession.createDataFrame([(m.brand, m.sentiment) for m in models], "brand string, sentiment string")
    documents = documents.select(*GROUP, "id").join(F.broadcast(modelled), GROUP, "left_semi")  # one row per group
    topic = (F.array_position("mix", F.array_max("mix")) - 1).cast("int")
    mixes = topic_mixes(vectors, models).select(*GROUP, "id", topic.alias("topic"), F.array_max("mix").alias("probability"))
    return documents.join(mixes, [*GROUP, "id"], "left")


def held_out_perplexity(mixes: DataFrame, distributions: DataFrame, held_out: DataFrame) -> DataFrame:
    """Per group: ``n_predicted`` held-out tokens and the ``perplexity`` of their documents' mixes on them.

    ``held_out`` has ``brand, sentiment, id, term_id, n``.
    """
    by_topic = F.array_sort(F.collect_list(F.struct("topic", "weight")))
    weights = distributions.groupBy(*GROUP, "term_id").agg(by_topic.alias("_w")).select(*GROUP, "term_id", F.col("_w.weight").alias("weights"))
    likelihood = F.aggregate(F.zip_with("mix", "weights", lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
    tokens = held_out.join(weights, [*GROUP, "term_id"]).join(mixes, [*GROUP, "id"])
    return tokens.groupBy(*GROUP).agg(
        F.sum("n").cast("long").alias("n_predicted"), F.exp(-F.sum(F.col("n") * F.log(likelihood)) / F.sum("n")).alias("perplexity")
    )


def save_models(vocab_index: DataFrame, models: list[GroupModel], path: str) -> None:
    """Save the topics of each model and the vocabulary for later reuse."""
    _store_weights(vocab_index.sparkSession, models, f"{path}/models")
    vocab_index.write.parquet(f"{path}/vocabulary")


def load_models(spark: SparkSession, path: str) -> tuple[DataFrame, list[GroupModel]]:
    """The vocabulary and the models saved by :func:`save_models`."""
    vocab_index, models = spark.read.parquet(f"{path}/vocabulary"), []
    if path_exists(spark, f"{path}/models"):
        weights = spark.read.schema(WEIGHT_SCHEMA).parquet(f"{path}/models/*")
        for brand, sentiment in sorted(map(tuple, weights.select(*GROUP).distinct().collect())):
            own = weights.filter((F.col("brand") == brand) & (F.col("sentiment") == sentiment)).toArrow()
            topic, term_id = own["topic"].to_numpy(), own["term_id"].to_numpy()
            topics = np.zeros((topic.max() + 1, term_id.max() + 1))
            topics[topic, term_id] = own["weight"].to_numpy()
            models.append(GroupModel(brand, sentiment, topics))
    return vocab_index, models


def _strip_zeros(s):
    return F.when(s.contains("."), F.regexp_replace(F.regexp_replace(s, "0+$", ""), "\\.$", "")).otherwise(s)


def with_g12(df: DataFrame, col: str, out: str) -> DataFrame:
    """Add ``out``: ``col`` formatted like C's ``printf("%.12g")``."""
    x = F.col(col)
    df = df.withColumn("_g", x).withColumn("_gexp", F.floor(F.log10(F.abs(x))))
    fixed = F.expr("format_string(concat('%.', CAST(greatest(0, 11 - _gexp) AS STRING), 'f'), _g)")
    mant = F.expr("format_string('%.11f', _g / power(10D, _gexp))")
    sci = F.concat(
        _strip_zeros(mant),
        F.lit("e"),
        F.when(F.col("_gexp") < 0, F.lit("-")).otherwise(F.lit("+")),
        F.lpad(F.abs(F.col("_gexp")).cast("string"), 2, "0"),
    )
    text = (
        F.when(x == 0, F.lit("0"))
        .when((F.col("_gexp") < -4) | (F.col("_gexp") >= 12), sci)
        .otherwise(_strip_zeros(fixed))
    )
    return df.withColumn(out, text).drop("_g", "_gexp")


def report_lines(topic_terms: DataFrame, stats: DataFrame, n_topics: int = N_TOPICS) -> DataFrame:
    """The plain-text topic report as ``(brand, sentiment, line_no, line)``.

    Per modelled group (vocabulary size above 0): a heading, then per topic a
    ``Topic #k`` line, one ``term<TAB>weight`` line per term by rank and an
    empty line, then a footer with the document and vocabulary counts and a
    rule of 67 hyphens.  Each group has a bounded number of lines, so numbering
    them is a window over a few dozen rows.
    """
    groups = stats.filter(F.col("vocab_size") > 0).select(*GROUP, "n_documents", "vocab_size")
    label = F.coalesce(
        F.element_at(F.create_map(*[F.lit(x) for kv in LABEL_NAMES.items() for x in kv]), F.col("sentiment")),
        F.upper(F.col("sentiment")),
    )
    heading = groups.select(
        *GROUP,
        F.lit(0).alias("_s"), F.lit(0).alias("_t"), F.lit(0).alias("_k"), F.lit(0).alias("_r"),
        F.concat(F.lit("*" * 13 + "  "), F.col("brand"), F.lit("  "), label, F.lit("  " + "*" * 16)).alias("line"),
    )
    topics = groups.select(*GROUP, F.explode(F.sequence(F.lit(0), F.lit(n_topics - 1))).alias("_t"))
    topic_heads = topics.select(
        *GROUP, F.lit(1).alias("_s"), "_t", F.lit(0).alias("_k"), F.lit(0).alias("_r"),
        F.concat(F.lit("Topic #"), (F.col("_t") + 1).cast("string")).alias("line"),
    )
    blanks = topics.select(*GROUP, F.lit(1).alias("_s"), "_t", F.lit(2).alias("_k"), F.lit(0).alias("_r"), F.lit("").alias("line"))
    terms = with_g12(topic_terms.join(groups.select(*GROUP), GROUP, "left_semi"), "weight", "_w").select(
        *GROUP, F.lit(1).alias("_s"), F.col("topic").alias("_t"), F.lit(1).alias("_k"), F.col("rank").alias("_r"),
        F.concat(F.col("term"), F.lit("\t"), F.col("_w")).alias("line"),
    )
    footer = groups.select(
        *GROUP, F.lit(2).alias("_s"), F.lit(0).alias("_t"), F.lit(0).alias("_k"), F.lit(0).alias("_r"),
        F.format_string(f"{n_topics} topics distributed over %d documents and %d unique words", "n_documents", "vocab_size").alias("line"),
    )
    rule = groups.select(*GROUP, F.lit(3).alias("_s"), F.lit(0).alias("_t"), F.lit(0).alias("_k"), F.lit(0).alias("_r"), F.lit("-" * 67).alias("line"))
    lines = heading.unionByName(topic_heads).unionByName(blanks).unionByName(terms).unionByName(footer).unionByName(rule)
    w = Window.partitionBy(*GROUP).orderBy("_s", "_t", "_k", "_r")
    return lines.select(*GROUP, F.row_number().over(w).cast("int").alias("line_no"), "line")
