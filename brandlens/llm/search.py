"""Ranked lexical search: the best documents for every query text, found in trees of documents.

Each document is reduced to the query terms that it holds, in falling order of their frequency, with
their counts.  Documents that begin with the same terms share a path of a tree.  Every node knows the
highest count of each term below it and the smallest length norm, which together bound the score of any
document below it.  For each query the tree is searched depth first, best bound first, and a subtree is
left out once its bound is below the score of the last document that still ranks.

Documents are split over tasks and are never shuffled; each task brings back only the rows that can rank.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brandlens.llm.decontaminate import split_words
from brandlens.llm.text import as_bytes, small_batches, with_column_names
from brandlens.session import fresh_dir

# Documents of a leaf, which are scored together.
LEAF = 64
# Cells (terms x documents) of one tree.
TREE_CELLS = 8 << 20


@dataclass
class Node:
    """Documents ``start`` to ``end`` of a tree, with bounds over them."""

    start: int
    end: int
    depth: int = 0
    children: list[int] = field(default_factory=list)


class DocumentTree:
    """Documents sorted by their terms, and the nodes over them.

    ``terms`` and ``counts`` hold, for each document, its query terms as ranks by frequency and how often
    it has them; ``norms`` its length norm.
    """

    def __init__(self, terms: list[np.ndarray], counts: list[np.ndarray], norms: np.ndarray, n_terms: int):
        paths = [np.sort(own).astype(">u4").tobytes() for own in terms]
        self.order = sorted(range(len(paths)), key=paths.__getitem__)
        self.paths = [paths[i] for i in self.order]
        self.norms = norms[self.order]
        self.counts = np.zeros((n_terms, len(paths)), np.int32)
        for place, i in enumerate(self.order):
            self.counts[terms[i], place] = counts[i]
        self.nodes = [Node(0, len(paths))]
        for node in self.nodes:  # grows while it is read
            self._split(node)
        self.most = np.zeros((n_terms, len(self.nodes)), np.int32)
        self.least = np.zeros(len(self.nodes), np.int64)
        for i in range(len(self.nodes) - 1, -1, -1):
            node = self.nodes[i]
            if node.children:
                self.most[:, i] = self.most[:, node.children].max(1)
                self.least[i] = self.least[node.children].min()
            else:
                self.most[:, i] = self.counts[:, node.start : node.end].max(1)
                self.least[i] = self.norms[node.start : node.end].min()

    def _split(self, node: Node) -> None:
        """Give ``node`` a child for each next term; neighbours of few documents share one."""
        first, last = self.paths[node.start], self.paths[node.end - 1]
        if node.end - node.start <= LEAF or first == last:
            return
        at = 4 * (len(commonprefix([first, last])) // 4)
        starts = [node.start]
        for i in range(node.start + 1, node.end):
            if self.paths[i][at : at + 4] != self.paths[i - 1][at : at + 4]:
                starts.append(i)
        cuts = [node.start]
        for start, end in zip(starts, [*starts[1:], node.end]):
            if end - cuts[-1] > LEAF and start > cuts[-1]:
                cuts.append(start)
        for start, end in zip(cuts, [*cuts[1:], node.end]):
            node.children.append(len(self.nodes))
            self.nodes.append(Node(start, end, at))

    def search(self, ranks: np.ndarray, weights: np.ndarray, floor: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield places and scores of the documents of each leaf that may reach ``floor``; ``send`` a higher one."""
        stack = [(1 << 62, 0)]
        while stack:
            bound, i = stack.pop()
            if bound < floor:
                continue
            node = self.nodes[i]
            if node.children:
                bounds = score(self.most[np.ix_(ranks, node.children)], self.least[node.children], weights)
                order = np.argsort(bounds, kind="stable")
                stack += [(int(bounds[j]), node.children[j]) for j in order if bounds[j] >= floor]
            else:
                scores = score(self.counts[ranks, node.start : node.end], self.norms[node.start : node.end], weights)
                found = np.flatnonzero(scores >= floor)
                if len(found):
                    floor = (yield found + node.start, scores[found]) or floor


def score(counts: np.ndarray, norms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Score of each column of ``counts`` (terms x documents).

    It grows with a count and falls with a norm, so highest counts and smallest norms give a bound.
    """
    tf = counts.astype(np.int64)
    return (weights[:, None] * ((1_000_000_000 * tf) // (1000 * tf + 8 * norms))).sum(0)


def term_weight(n_docs: int, n_holding: int) -> int:
    """Weight of a term that ``n_holding`` of ``n_docs`` documents hold; never below 0."""
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n_holding + 1)))


def query_vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, terms, counts`` of each document with a word: ``n`` counts all words, the lists the query terms."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get = known.value.get
        for batch in small_batches(batches):
            sizes, terms, counts, kept = [], [], [], []
            for i, text in enumerate(as_bytes(batch.column("text"))):
                words = split_words(text)
                if words:
                    found = Counter([t for w in words if (t := get(w)) is not None])
                    kept.append(i)
                    sizes.append(len(words))
                    terms.append(list(found))
                    counts.append(list(found.values()))
            lists = [pa.array(x, pa.list_(pa.int32())) for x in (terms, counts)]
            ids = batch.column("doc_id").take(pa.array(kept, pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, n long, terms array<int>, counts array<int>")


def _rank_in_tasks(vectors: DataFrame, queries: list, ranks: np.ndarray, norm: tuple[int, int], floors: list[int], k: int) -> DataFrame:
    """``item, doc_id, score``: of each task's documents, the ``k`` best of every query that reach its floor."""
    kind = vectors.schema["doc_id"].dataType.simpleString()
    shared = vectors.sparkSession.sparkContext.broadcast((queries, ranks, floors))
    n_docs, n_words = norm

    def best_first(row: tuple) -> tuple:
        return -row[0], row[1] is None, row[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, ranks, floors = shared.value
        best: list[list] = [[] for _ in queries]
        floors, id_type = list(floors), None
        size = max(LEAF, TREE_CELLS // max(1, len(ranks)))
        for batch in batches:
            id_type = batch.column("doc_id").type
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                lists = [part.column(c) for c in ("terms", "counts")]
                ends = np.cumsum(lists[0].value_lengths().to_numpy())[:-1]
                terms, counts = (np.split(x.flatten().to_numpy(), ends) for x in lists)
                norms = 10 + 90 * part.column("n").to_numpy() * n_docs // n_words
                tree = DocumentTree([ranks[t] for t in terms], counts, norms, len(ranks))
                ids = part.column("doc_id").take(pa.array(tree.order)).to_pylist()
                for i, (own, weights) in enumerate(queries):
                    search = tree.search(own, weights, floors[i])
                    found = next(search, None)
                    while found:
                        rows = best[i] + [(int(s), ids[p]) for p, s in zip(*found)]
                        best[i] = sorted(rows, key=best_first)[:k]
                        if len(best[i]) == k:
                            floors[i] = max(floors[i], best[i][-1][0])
                        try:
                            found = search.send(floors[i])
                        except StopIteration:
                            break
        rows = [(i, doc_id, s) for i, own in enumerate(best) for s, doc_id in own if s >= floors[i]]
        if rows:
            items, ids, scores = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(items, pa.int32()), pa.array(ids, id_type), pa.array(scores, pa.int64())], ["item", "doc_id", "score"]
            )

    return vectors.mapInArrow(run, f"item int, doc_id {kind}, score long")


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 10, block_words: int = 100_000, first: int = 4096) -> DataFrame:
    """The ``k`` best documents of each query: ``item_id, rank, doc_id, score``, rank from 1, scores above 0.

    ``docs`` needs ``doc_id`` and ``text``, ``queries`` ``item_id`` and ``text``; other columns are ignored.
    Terms are runs of letters, digits and non-ASCII characters with A-Z lower-cased.  Equal scores rank by
    ``doc_id``, null last; repeated rows are documents of their own.  Null texts hold no term, and a query
    without a term has no rows.

    The queries are searched in blocks of about ``block_words`` words, and each block is sent to all
    tasks.  The best of ``first`` documents give every task a score to beat from the start; all documents
    are searched.
    """
    spark = docs.sparkSession
    docs = with_column_names(docs, {"doc_id": F.col("doc_id"), "text": F.col("text")})
    items = with_column_names(queries, {"item_id": F.col("item_id"), "text": F.col("text")}).where("text is not null")
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // (6 * block_words)
    id_types = {name: df.schema[name].dataType.simpleString() for df, name in ((items, "item_id"), (docs, "doc_id"))}
    ranked = spark.createDataFrame([], f"item_id {id_types['item_id']}, rank int, doc_id {id_types['doc_id']}, score long")
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        asked = [sorted(set(split_words(r.text.encode()))) for r in rows]
        vocabulary = {w: i for i, w in enumerate(sorted({w for own in asked for w in own}))}
        if not vocabulary:
            continue
        folder = fresh_dir(spark, "query_vectors")
        query_vectors(docs, vocabulary).write.parquet(folder)
        vectors = spark.read.parquet(folder)
        n_docs, n_words = vectors.agg(F.count("*"), F.sum("n")).first()
        if not n_docs:
            continue
        holding = np.zeros(len(vocabulary), np.int64)
        for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[term] = n
        ranks = np.empty(len(holding), np.int64)
        ranks[np.argsort(-holding, kind="stable")] = np.arange(len(holding))
        weights = np.array([term_weight(n_docs, int(n)) for n in holding], np.int64)
        own = [np.array([vocabulary[w] for w in words if holding[vocabulary[w]]], np.int64) for words in asked]
        wanted = [(ranks[t], weights[t]) for t in own]
        floors = [1] * len(wanted)
        reached = _rank_in_tasks(vectors.limit(first), wanted, ranks, (n_docs, n_words), floors, k)
        for r in reached.groupBy("item").agg(F.count("*").alias("n"), F.min("score").alias("score")).collect():
            if r.n == k:
                floors[r["item"]] = r.score
        found = _rank_in_tasks(vectors, wanted, ranks, (n_docs, n_words), floors, k)
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], f"item int, item_id {id_types['item_id']}")
        ranked = ranked.unionByName(found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    return ranked
