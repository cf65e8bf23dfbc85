"""Name the language of texts by prediction by partial matching.

For each language a tree holds the bytes that followed every context of up to ``ORDER`` bytes in its
training texts.  A byte is coded from the longest context that knows it; every longer context that does
not adds the cost of its escape.  The language whose tree codes a text in the fewest bits is the one named,
with a limit on what a single word counts against a language: a passage quoted in another one, which is very
dear to code, does not outweigh the text around it.
The trees don't change while they score, so the cost of each byte in each context is worked out beforehand
and a text is scored by table lookups.

Texts are read in lower case with everything but letters as one space: digits and signs tell no language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandlens.llm.text import as_bytes, small_batches, with_column_names

ORDER = 4
UNKNOWN = "und"


@dataclass(frozen=True)
class Level:
    """Bits for the byte after each context of one length, by language.

    ``grams`` are the contexts with their next byte, sorted; ``contexts`` the contexts alone.
    """

    grams: np.ndarray
    bits: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    levels: tuple[Level, ...]  # the longest contexts first


def letters(text: Column) -> Column:
    """Lower-case letters, with one space for everything between them and none at the ends."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), "[^\\p{L}\\p{M}]+", " "))


def _grams(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each byte with the ``order`` bytes before it as one number, and where the bytes of each text start and end.

    A text is preceded by spaces and followed by one.
    """
    blank = b" " * order
    stream = np.frombuffer(b"".join([blank + t + b" " for t in texts]) + blank, np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + order + 1
    ends = np.cumsum(sizes)
    grams = np.zeros(len(stream), np.uint64)
    for i in range(order + 1):
        grams[order:] |= stream[order - i : len(stream) - i].astype(np.uint64) << np.uint64(8 * i)
    grams[:order] = 32
    return grams, ends - sizes + order, ends


def count_grams(docs: DataFrame, order: int) -> DataFrame:
    """``lang, gram, n``: how often each byte follows each context of ``order`` bytes in the texts of a language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            langs = np.array(batch.column("lang").to_pylist(), object)
            texts = np.array(as_bytes(batch.column("text")), object)
            for lang in sorted(set(langs)):
                grams, starts, ends = _grams(list(texts[langs == lang]), order)
                own = np.concatenate([grams[a:b] for a, b in zip(starts, ends)])
                found, n = np.unique(own, return_counts=True)
                columns = [pa.array([lang] * len(found)), pa.array(found.astype(np.int64)), pa.array(n, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "gram", "n"])

    counted = docs.select("lang", letters(F.col("text")).alias("text")).mapInArrow(run, "lang string, gram long, n long")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _place(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key is in ``sorted_keys``, and whether it is there."""
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return at, sorted_keys[at] == keys


def build_model(languages: list[str], counts: list[tuple[np.ndarray, np.ndarray]], order: int) -> LanguageModel:
    """The trees of all languages from the sorted grams and counts of each."""
    levels: list[Level] = []
    for length in range(order + 1):
        low = np.uint64((1 << 8 * (length + 1)) - 1)
        own = []
        for grams, n in counts:
            found, back = np.unique(grams & low, return_inverse=True)
            own.append((found, np.bincount(back, n, len(found))))
        grams = np.unique(np.concatenate([g for g, _ in own]))
        contexts, context_of = np.unique(grams >> np.uint64(8), return_inverse=True)
        if levels:  # what a shorter context says, in every language
            bits = levels[-1].bits[_place(levels[-1].grams, grams & (low >> np.uint64(8)))[0]].copy()
        else:
            bits = np.full((len(grams), len(own)), 8.0, np.float32)
        escapes = np.zeros((len(contexts), len(own)), np.float32)
        for i, (found, n) in enumerate(own):
            at = _place(grams, found)[0]
            total = np.bincount(context_of[at], n, len(contexts))
            kinds = np.bincount(context_of[at], minlength=len(contexts))
            seen = total > 0
            escapes[seen, i] = np.log2((total[seen] + kinds[seen]) / kinds[seen])
            bits[:, i] += escapes[context_of, i]
            bits[at, i] = np.log2((total + kinds)[context_of[at]] / n)
        levels.append(Level(grams, bits, contexts, escapes))
    return LanguageModel(tuple(languages), tuple(reversed(levels)))


def train(docs: DataFrame, sample: int = 3000, order: int = ORDER) -> LanguageModel:
    """Learn the languages of ``docs`` (``doc_id``, ``text``, ``lang``).

    Each language learns from about ``sample`` documents, drawn by a hash of their id, or from all if it has
    fewer.  Rows without a language or id are left out; repeated rows count each time.
    """
    docs = with_column_names(docs, {"doc_id": F.col("doc_id"), "text": F.col("text"), "lang": F.col("lang")})
    docs = docs.where("lang is not null and doc_id is not null and text is not null")
    sizes = {r.lang: r["count"] for r in docs.groupBy("lang").count().collect()}  # one row for each language
    if not sizes:
        return LanguageModel((), ())
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample / n))])
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.element_at(share, F.col("lang")) * (1 << 30)
    found = count_grams(docs.where(drawn), order).toPandas()  # no more than the sample holds
    languages = sorted(found["lang"].unique())
    counts = []
    for lang in languages:
        own = found[found["lang"] == lang].sort_values("gram")
        counts.append((own["gram"].to_numpy().astype(np.uint64), own["n"].to_numpy().astype(float)))
    return build_model(languages, counts, order) if languages else LanguageModel((), ())


def code_lengths(texts: list[bytes], model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Bits that each language's tree needs for each word, and the place of each text's first word."""
    order = len(model.levels) - 1
    grams, starts, ends = _grams(texts, order)
    bits = np.zeros((len(grams), len(model.languages)), np.float32)
    inside = np.zeros(len(grams) + 1, np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    open_ = np.flatnonzero(np.cumsum(inside[:-1]))  # all bytes but those between two texts
    for level, length in zip(model.levels, range(order, -1, -1)):
        keys = grams[open_] & np.uint64((1 << 8 * (length + 1)) - 1)
        at, known = _place(level.grams, keys)
        bits[open_[known]] += level.bits[at[known]]
        open_, keys = open_[~known], keys[~known]
        at, known = _place(level.contexts, keys >> np.uint64(8))
        bits[open_[known]] += level.escapes[at[known]]
    bits[open_] += 8  # bytes that no language has seen
    # A word ends with its space.
    words = np.concatenate([[0], np.flatnonzero((grams & np.uint64(255)) == 32)[:-1] + 1])
    return np.add.reduceat(bits, words), np.searchsorted(words, starts)


def predict_language(docs: DataFrame, model: LanguageModel, most: float = 8.0) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every document.

    No word counts more than ``most`` bits against a language.  ``score`` is the probability of the language
    if all are equally likely beforehand.  Ties go to the
    first language by name.  A text that is null or has no letter is ``und`` with score 0, as is every
    text if no language was learned.  ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    """
    docs = with_column_names(docs, {"doc_id": F.col("doc_id"), "text": letters(F.col("text"))})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in small_batches(batches, 1 << 20):
            texts = as_bytes(batch.column("text"))
            names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            real = np.flatnonzero([bool(t) for t in texts])
            if model.languages and len(real):
                bits, first = code_lengths([texts[i] for i in real], model)
                excess = np.minimum(bits - bits.min(1, keepdims=True), most)
                bits = np.add.reduceat(excess.astype(float), first)
                best = bits.argmin(1)
                names[real] = np.array(model.languages, object)[best]
                scores[real] = 1 / np.exp2(bits.min(1)[:, None] - bits).sum(1)
            columns = [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")
