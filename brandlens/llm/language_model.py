"""Interpolated modified Kneser-Ney bigram model: counted in Spark, kept as sorted hash arrays.

Every text is a chain of words with an end mark before and after it.  Tasks count their own word pairs
and send them, packed by first word, to the bucket of that word's hash; each bucket becomes one file of
sorted arrays.  A second pass gathers in how many different pairs each word comes second.  Workers map
the files into memory to score texts, so the model is neither collected by the driver nor copied into
the workers' memory.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandlens.llm.text import as_bytes, map_batches, mix, with_column_names, word_hashes

END = np.uint64(xxhash.xxh3_64_intdigest(b"\n"))  # no word holds a line feed
BUCKET_BYTES = 32 << 20
CHUNK_TOKENS = 3_000_000


def chains(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, each text closed by the end mark, and each text's length."""
    out, sizes = [], []
    for text in texts:
        words = text.lower().split()  # bytes: lower-cases A-Z only, splits at 0x20 and 0x09-0x0D
        out += [word_hashes(words), [END]]
        sizes.append(len(words) + 1)
    return np.concatenate(out).astype(np.uint64) if out else np.empty(0, np.uint64), np.array(sizes, np.int64)


def before(tokens: np.ndarray) -> np.ndarray:
    """The token before each one; texts are closed by the end mark, so it also opens the next."""
    return np.concatenate([[END], tokens[:-1]]).astype(np.uint64)


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(mix(first) + second)


def summed(keys: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, where each first stood, and the sums of the counts of each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    sums = [np.add.reduceat(c[order], starts) if len(keys) else c for c in counts]
    return keys[starts], order[starts], *sums


def pack(*arrays: np.ndarray) -> bytes:
    """Arrays after one another, behind their number of values; all have the same length."""
    return np.int64(len(arrays[0])).tobytes() + b"".join(np.ascontiguousarray(a).tobytes() for a in arrays)


def unpack(data: bytes | np.ndarray, *kinds: str) -> list[np.ndarray]:
    """The arrays of ``pack``, as views of ``data``."""
    data = np.frombuffer(data, np.uint8) if isinstance(data, bytes) else data
    n, at, out = int(data[:8].view(np.int64)[0]), 8, []
    for kind in kinds:
        end = at + n * np.dtype(kind).itemsize
        out.append(data[at:end].view(kind))
        at = end
    return out


def to_buckets(words: np.ndarray, buckets: int, *arrays: np.ndarray) -> Iterator[tuple[int, list[np.ndarray]]]:
    """``arrays`` cut by the bucket of ``words``."""
    bucket = (words % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for b in range(buckets):
        if edges[b] < edges[b + 1]:
            yield b, [a[order[edges[b] : edges[b + 1]]] for a in arrays]


def blobs(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.int32()), pa.array([r[2] for r in rows], pa.binary())],
        ["kind", "bucket", "value"],
    )


BLOB = "kind string, bucket int, value binary"


def write_blobs(df: DataFrame, folder: str) -> None:
    """Store each row's bytes as a file of its own, ``kind=k/bucket=b/part-*``, plus a line feed."""
    df.withColumn("value", F.col("value").cast("string")).write.mode("append").partitionBy("kind", "bucket").text(folder)


@dataclass(frozen=True)
class Model:
    """A trained model: its folder and the few numbers that hold for all of it."""

    folder: str
    buckets: int = 0
    tokens: int = 0
    vocabulary: int = 0
    pairs: int = 1
    pair_discounts: tuple[float, float, float] = (0.5, 0.5, 0.5)
    word_discounts: tuple[float, float, float] = (0.5, 0.5, 0.5)
    spare: float = 1.0  # share that single words leave to unknown ones


def discounts(counts: list[int]) -> tuple[float, float, float]:
    """Modified Kneser-Ney discounts for counts of 1, 2 and more, from how many counts are 1, 2, 3, 4."""
    n1, n2, n3, n4 = counts
    if not (n1 and n2 and n3):
        return 0.5, 0.5, 0.5
    y = n1 / (n1 + 2 * n2)
    found = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return tuple(min(max(d, 0.05), k) for d, k in zip(found, (0.95, 1.95, 2.95)))


def how_often(counts: np.ndarray) -> np.ndarray:
    """How many counts are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5), minlength=5)[1:5]


def _count_pairs(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def flush() -> pa.RecordBatch:
            tokens = np.concatenate(held)
            first = before(tokens)
            _, at, times = summed(pair_keys(first, tokens), np.ones(len(tokens), np.int64))
            first, second = first[at], tokens[at]
            rows = []
            for b, (f, s, t) in to_buckets(first, buckets, first, second, times):
                order = np.argsort(f, kind="stable")
                f, s, t = f[order], s[order], t[order]
                heads, _, followers = summed(f, np.ones(len(f), np.int64))
                often = np.flatnonzero(t > 1)
                value = pack(heads, followers.astype(np.uint32)) + pack(s) + pack(often.astype(np.uint32), t[often].astype(np.uint32))
                rows.append(("pairs", b, value))
            return blobs(rows)

        for batch in batches:
            tokens, _ = chains(as_bytes(batch.column("text")))
            held.append(tokens)
            n += len(tokens)
            if n >= CHUNK_TOKENS:
                yield flush()
                held, n = [], 0
        if n:
            yield flush()

    return run


def _read_pairs(value: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    heads, followers = unpack(value, "u8", "u4")
    value = value[8 + 12 * len(heads) :]
    (second,) = unpack(value, "u8")
    often, times = unpack(value[8 + 8 * len(second) :], "u4", "u4")
    count = np.ones(len(second), np.int64)
    count[often] = times
    return np.repeat(heads, followers), second, count


def _merge_pairs(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_bucket: dict[int, list] = {}
        for batch in batches:
            for b, value in zip(batch.column("bucket").to_pylist(), batch.column("value").to_pylist()):
                by_bucket.setdefault(b, []).append(_read_pairs(value))
        for b in list(by_bucket):
            first, second, count = (np.concatenate(x) for x in zip(*by_bucket.pop(b)))
            keys, at, count = summed(pair_keys(first, second), count)
            first, second = first[at], second[at]
            heads, _, total, n1, n2, n3 = summed(
                first, count, *[x.astype(np.int64) for x in (count == 1, count == 2, count > 2)]
            )
            often = count > 1
            seconds, _, different = summed(second, np.ones(len(second), np.int64))
            yield blobs(
                [
                    ("once", b, pack(keys[~often])),
                    ("often", b, pack(keys[often], count[often].astype(np.uint32))),
                    ("context", b, pack(heads, *[x.astype(np.uint32) for x in (total, n1, n2, n3)])),
                    ("second", b, pack(seconds, different.astype(np.uint32))),
                    ("pair_sizes", b, np.array([count.sum(), len(count), *how_often(count)], np.int64).tobytes()),
                ]
            )

    return run


def _split_seconds(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column("content").to_pylist():
                words, different = unpack(value, "u8", "u4")
                yield blobs([("word", b, pack(w, d)) for b, (w, d) in to_buckets(words, buckets, words, different)])

    return run


def _merge_seconds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    by_bucket: dict[int, list] = {}
    for batch in batches:
        for b, value in zip(batch.column("bucket").to_pylist(), batch.column("value").to_pylist()):
            by_bucket.setdefault(b, []).append(unpack(value, "u8", "u4"))
    for b in list(by_bucket):
        words, different = (np.concatenate(x) for x in zip(*by_bucket.pop(b)))
        words, _, different = summed(words, different.astype(np.int64))
        sizes = np.array([len(words), *how_often(different)], np.int64)
        yield blobs([("word", b, pack(words, different.astype(np.uint32))), ("word_sizes", b, sizes.tobytes())])


def _totals(files: DataFrame) -> list[int]:
    """Sums of the small count files of all buckets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column("content").to_pylist():
                sizes = np.frombuffer(value[:-1], np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(range(len(sizes))), pa.array(sizes)], ["i", "n"])

    return [r.n for r in files.mapInArrow(run, "i long, n long").groupBy("i").agg(F.sum("n").alias("n")).orderBy("i").collect()]


def train(docs: DataFrame, folder: str) -> Model:
    """Train on the column ``text`` of ``docs`` and store the model in the new folder ``folder``.

    A null text counts as empty; an empty text is one end mark.  With no documents at all every word is
    unknown.
    """
    spark = docs.sparkSession
    docs = with_column_names(docs, {"text": F.coalesce(F.col("text"), F.lit(""))})
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES
    pairs = docs.mapInArrow(_count_pairs(buckets), BLOB).repartitionById(buckets, F.col("bucket"))
    write_blobs(pairs.mapInArrow(_merge_pairs(buckets), BLOB), folder)
    files = lambda kind: spark.read.format("binaryFile").load(f"{folder}/kind={kind}/bucket=*/part-*").select("content")
    if not docs.take(1):
        return Model(folder)
    seconds = files("second").mapInArrow(_split_seconds(buckets), BLOB).repartitionById(buckets, F.col("bucket"))
    write_blobs(seconds.mapInArrow(_merge_seconds, BLOB), folder)
    tokens, pairs, *pair_sizes = _totals(files("pair_sizes"))
    vocabulary, *word_sizes = _totals(files("word_sizes"))
    by = discounts(word_sizes)
    spare = np.dot(by, [*word_sizes[:2], vocabulary - sum(word_sizes[:2])]) / pairs
    return Model(folder, buckets, tokens, vocabulary, pairs, discounts(pair_sizes), by, float(spare))


@lru_cache(maxsize=1)
def _opened(folder: str, buckets: int) -> list[dict[str, list[np.ndarray]]]:
    """The model's arrays, mapped into this worker's address space."""
    out = []
    layout = {"once": ["u8"], "often": ["u8", "u4"], "context": ["u8", *["u4"] * 4], "word": ["u8", "u4"]}
    for b in range(buckets):
        part = {}
        for kind, kinds in layout.items():
            where = f"{folder}/kind={kind}/bucket={b}"
            names = [x for x in os.listdir(where) if x.startswith("part-")] if os.path.isdir(where) else []
            data = np.memmap(f"{where}/{names[0]}", np.uint8, "r") if names else np.zeros(8, np.uint8)
            part[kind] = unpack(data, *kinds)
        out.append(part)
    return out


def _find(table: list[np.ndarray], keys: np.ndarray) -> list[np.ndarray]:
    """For each key the values beside it in a sorted table; 1 or 0 for a table of keys alone, 0 if absent."""
    sorted_keys = table[0]
    if not len(sorted_keys):
        return [np.zeros(len(keys))] * max(1, len(table) - 1)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    found = sorted_keys[at] == keys
    return [np.where(found, c[at], 0).astype(float) for c in table[1:]] or [found.astype(float)]


def _discount(count: np.ndarray, by: tuple[float, float, float]) -> np.ndarray:
    return np.where(count > 0, count - np.array((0.0, *by))[np.minimum(count, 3).astype(int)], 0)


def token_scores(model: Model, folder: str, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each token after the one before it, and how often training held the token."""
    first = before(tokens)
    keys, at, back = np.unique(pair_keys(first, tokens), return_index=True, return_inverse=True)
    first, second, place = first[at], tokens[at], np.arange(len(at))
    p, known = np.full(len(at), model.spare / (model.vocabulary + 1)), np.zeros(len(at))
    if model.buckets:
        parts = _opened(folder, model.buckets)
        for b, (i,) in to_buckets(second, model.buckets, place):
            (different,) = _find(parts[b]["word"], second[i])
            p[i] += _discount(different, model.word_discounts) / model.pairs
            known[i] = _find(parts[b]["context"], second[i])[0]
        for b, (i,) in to_buckets(first, model.buckets, place):
            total, *sizes = _find(parts[b]["context"], first[i])
            count = _find(parts[b]["once"], keys[i])[0] + _find(parts[b]["often"], keys[i])[0]
            mass = _discount(count, model.pair_discounts) + np.dot(model.pair_discounts, sizes) * p[i]
            p[i] = np.where(total > 0, mass / np.maximum(total, 1), p[i])
    return p[back], known[back]


def shared_path(spark: SparkSession, folder: str) -> tuple[str, bool]:
    """Where workers find ``folder``: on a mount that all machines share, or (True) among the files Spark sends."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getScheme() == "file":
        return path.toUri().getPath(), False
    spark.sparkContext.addFile(folder, recursive=True)
    return path.getName(), True


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """Score every text of ``docs`` (``doc_id``, ``text``); a null text counts as empty.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens that training held),
    ``base_score``, the log10 probability under single words with 0.5 added to each count, and ``score``,
    that under the model.
    """
    docs = with_column_names(docs, {"doc_id": F.col("doc_id"), "text": F.col("text")})
    where, sent = shared_path(docs.sparkSession, model.folder)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens, sizes = chains(as_bytes(batch.column("text")))
        p, known = token_scores(model, SparkFiles.get(where) if sent else where, tokens)
        base = np.log10((known + 0.5) / (model.tokens + 0.5 * (model.vocabulary + 1)))
        starts = np.cumsum(sizes) - sizes
        sums = [np.add.reduceat(x, starts) for x in ((known > 0).astype(np.int64), base, np.log10(p))]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes), *map(pa.array, sums)],
            ["doc_id", "n_tokens", "n_known", "base_score", "score"],
        )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs, run, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")
