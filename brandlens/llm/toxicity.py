"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on ordinary and one on toxic text.  A window of text that
the toxic dictionary compresses better than the ordinary one speaks for toxicity.

A window is one word: insults are single words, and in longer windows the bytes they save drown in those
of the words around them.  Before compression a word is written as one 4-byte code for each run of four
letters, edges included.  The codes don't compress by themselves, so the length counts the letter runs
that a dictionary lacks, and inflected or compounded forms of a known word still match in part.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandlens.llm.decontaminate import split_words
from brandlens.llm.text import as_bytes, send_small_batches, small_batches, with_column_names
from brandlens.session import fresh_dir

RUN = 4
# Words whose savings a task remembers.
CACHED_WORDS = 200_000
# Different pieces that a task counts before it hands them on.
COUNTED_PIECES = 200_000


def letter_runs(word: bytes) -> list[bytes]:
    """Runs of four bytes of a word with its edges marked; the whole of a shorter one."""
    marked = b"^" + word + b"$"
    return [marked[i : i + RUN] for i in range(len(marked) - RUN + 1)] or [marked]


def code(runs: list[bytes]) -> bytes:
    return b"".join([(zlib.crc32(r) * 2654435761 & 0xFFFFFFFF).to_bytes(4, "little") for r in runs])


def _compressor(words: list[bytes]) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(b"".join(words), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=3, dict_data=content, write_content_size=False, write_dict_id=False)


@dataclass(frozen=True)
class Classifier:
    """Contents of both dictionaries, and the evidence (bytes saved) at which a text counts as toxic."""

    ordinary: tuple[bytes, ...]
    toxic: tuple[bytes, ...]
    threshold: float = 1.0


def word_savings(classifier: Classifier) -> Callable[[bytes], int]:
    """Bytes that the toxic dictionary saves on a word, against the ordinary one.

    The function remembers words; each task makes its own, so the memory is free once the task ends.
    """
    if not classifier.toxic or not classifier.ordinary:
        return lambda word: 0
    ordinary, toxic, known = _compressor(classifier.ordinary), _compressor(classifier.toxic), {}

    def saved(word: bytes) -> int:
        if (n := known.get(word)) is None:
            if len(known) >= CACHED_WORDS:
                known.clear()
            coded = code(letter_runs(word))
            n = known[word] = len(ordinary.compress(coded)) - len(toxic.compress(coded))
        return n

    return saved


def evidence(texts: list[bytes], saved: Callable[[bytes], int]) -> list[int]:
    """Bytes that the toxic dictionary saves on the different words of each text; other words don't count against it."""
    return [sum([n for w in set(split_words(text)) if (n := saved(w)) > 0]) for text in texts]


def to_score(found: float, threshold: float, cut: float = 0.3) -> float:
    """Between 0 and 1, and ``cut`` at the threshold."""
    return found / (found + threshold * (1 - cut) / cut)


def _count(docs: DataFrame, pieces: Callable[[bytes], set[bytes]]) -> DataFrame:
    """``piece, ordinary, toxic``: labelled documents of each kind that hold a piece."""

    def emptied(counts: tuple[Counter, Counter]) -> pa.RecordBatch:
        every = list(counts[0].keys() | counts[1].keys())
        columns = [pa.array(every, pa.binary()), *[pa.array([c[x] for x in every], pa.int64()) for c in counts]]
        for c in counts:
            c.clear()
        return pa.RecordBatch.from_arrays(columns, ["piece", "ordinary", "toxic"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter(), Counter()
        for batch in small_batches(batches):
            for text, toxic in zip(as_bytes(batch.column("text")), batch.column("toxic").to_pylist()):
                counts[toxic].update(pieces(text))
                if len(counts[0]) + len(counts[1]) >= COUNTED_PIECES:
                    yield emptied(counts)
        yield emptied(counts)

    send_small_batches(docs.sparkSession)
    counted = docs.select("text", "toxic").mapInArrow(run, "piece binary, ordinary long, toxic long")
    return counted.groupBy("piece").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))


def fit_dictionaries(
    docs: DataFrame, labels: DataFrame, sample: int = 8000, ordinary_words: int = 4000, toxic_pieces: int = 1000
) -> Classifier:
    """The dictionaries for ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    They come from at most ``sample`` documents of each label, drawn by a hash of their id, and hold the
    ``ordinary_words`` most frequent ordinary words and the ``toxic_pieces`` most frequent telling parts of
    toxic ones.  Rows without an id or label are left out; repeated rows count each time.  Without toxic or
    without ordinary examples both are empty.
    """
    labels = _labels(labels)
    drawn = [
        labels.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for kind in (0, 1)
    ]
    chosen = F.broadcast(drawn[0].unionByName(drawn[1]))  # at most twice the sample
    docs = with_column_names(docs, {"doc_id": F.col("doc_id"), "text": F.col("text")}).join(chosen, "doc_id")
    sizes = dict(docs.groupBy("toxic").count().collect())
    n0, n1 = sizes.get(0, 0), sizes.get(1, 0)
    if not n0 or not n1:
        return Classifier((), ())

    # Letter runs that toxic texts hold more often than chance explains, over all the runs looked at.
    runs = _count(docs, lambda text: {r for w in set(split_words(text)) for r in letter_runs(w)}).where("toxic > 0")
    share, seen = n1 / (n0 + n1), F.col("ordinary") + F.col("toxic")
    part = F.col("toxic") / seen
    surprise = F.col("toxic") * F.log(part / share) + F.when(
        part < 1, F.col("ordinary") * F.log((1 - part) / (1 - share))
    ).otherwise(0)
    frequent = (F.col("toxic") / n1) > 8 * F.col("ordinary") / n0
    marked = runs.where(frequent).withColumn("surprise", surprise)
    need = math.log(max(2, runs.count()))
    telling = {bytes(r.piece) for r in marked.where(F.col("surprise") >= max(6, need)).collect()}  # runs of the sample

    def stretches(text: bytes) -> set[bytes]:
        out = set()
        for word in set(split_words(text)):
            stretch: list[bytes] = []
            for run in [*letter_runs(word), b""]:
                if run in telling:
                    stretch.append(run)
                else:
                    if len(stretch) > 1:
                        out.add(code(stretch))
                    stretch = []
        return out

    def words(text: bytes) -> set[bytes]:
        return {code(letter_runs(w)) for w in set(split_words(text))}

    def most(counted: DataFrame, column: str, n: int) -> tuple[bytes, ...]:
        """The most frequent last: zstandard reaches the end of a dictionary at the least cost."""
        top = counted.where(F.col(column) > 0).orderBy(F.desc(column), "piece").limit(n).collect()
        return tuple(bytes(r.piece) for r in reversed(top))

    return Classifier(
        most(_count(docs.where("toxic = 0"), words), "ordinary", ordinary_words),
        most(_count(docs.where("toxic = 1"), stretches), "toxic", toxic_pieces),
    )


def _labels(labels: DataFrame) -> DataFrame:
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    return labels.where("doc_id is not null and toxic in (0, 1)")


def measure(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """``doc_id`` and ``found``, the evidence of every document; null and empty texts have none.

    The result is stored, as each text is costly to compress and several steps read it.  ``docs`` needs
    ``doc_id`` and ``text``; other columns are ignored.
    """
    docs = with_column_names(docs, {"doc_id": F.col("doc_id"), "text": F.col("text")})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        saved = word_savings(classifier)
        for batch in small_batches(batches):
            found = pa.array(evidence(as_bytes(batch.column("text")), saved), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], ["doc_id", "found"])

    folder = fresh_dir(docs.sparkSession, "toxicity")
    kind = docs.schema["doc_id"].dataType.simpleString()
    send_small_batches(docs.sparkSession)
    docs.mapInArrow(run, f"doc_id {kind}, found long").write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def set_threshold(classifier: Classifier, measured: DataFrame, labels: DataFrame) -> Classifier:
    """Set the evidence from which on all labelled documents are told apart with the fewest errors.

    ``measured`` comes from :func:`measure`.  The threshold is above all that was found if any other would
    reject more ordinary documents than toxic ones.
    """
    known = measured.where("found > 0").join(_labels(labels), "doc_id")
    levels = known.groupBy("found").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).orderBy(F.desc("found"))
    rows = levels.collect()  # one for each number of bytes saved
    best, threshold, right = 0, rows[0].found + 1 if rows else 1, 0
    for row in rows:
        right += row.toxic - (row.n - row.toxic)
        if right >= best:
            best, threshold = right, row.found
    return replace(classifier, threshold=float(threshold))


def train(docs: DataFrame, labels: DataFrame, **settings: int) -> Classifier:
    """Fit the dictionaries, with the ``settings`` of :func:`fit_dictionaries`, and set the threshold."""
    classifier = fit_dictionaries(docs, labels, **settings)
    return set_threshold(classifier, measure(docs, classifier), labels) if classifier.toxic else classifier


def score_evidence(measured: DataFrame, classifier: Classifier) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document that :func:`measure` has read."""
    return measured.select("doc_id", to_score(F.col("found"), classifier.threshold).alias("score"))


def score_documents(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document; null and empty texts score 0."""
    return score_evidence(measure(docs, classifier), classifier)


def keep_ordinary(docs: DataFrame, classifier: Classifier, cut: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score below ``cut``, with all their columns, repeated rows each time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        saved = word_savings(classifier)
        for batch in small_batches(batches):
            found = evidence(as_bytes(batch.column("text")), saved)
            yield batch.filter(pa.array([to_score(n, classifier.threshold) < cut for n in found]))

    send_small_batches(docs.sparkSession)
    return docs.mapInArrow(run, docs.schema)
