"""Write a corpus as token sequences in training order, in shards of fixed stride.

Documents are turned into token ids and packed end to end into sequences of one length.  A keyed
Feistel permutation gives each sequence its place in the training order, so the order is random, the
same on every run, and needs no sort key to be stored.  Shard ``s`` holds the sequences of places
``s * shard_size`` onwards, one after the other, each ``length`` token bytes and a line feed.  A reader
that stopped at place ``p`` goes on at byte ``(p % shard_size) * (length + 1)`` of shard
``p // shard_size``.

Tokens are the bytes of the UTF-8 text.  UTF-8 never uses the two highest byte values: ``END`` closes
each document and ``PAD`` fills the last sequence of a partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandlens.llm.text import as_bytes, mix, small_batches, with_column_names

END, PAD = b"\xff", b"\xfe"


def permute(places: np.ndarray, size: int, key: int, rounds: int = 4) -> np.ndarray:
    """A keyed permutation of 0 .. size-1, applied to ``places``.

    A balanced Feistel network permutes the next even power of two; values that leave the range walk on
    along their cycle until they are back in it.
    """
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)
    keys = mix(np.arange(1, rounds + 1, dtype=np.uint64) + np.uint64(key % (1 << 63)))
    out = places.astype(np.uint64)
    walking = np.ones(len(out), bool)
    while walking.any():
        x = out[walking]
        left, right = x >> np.uint64(half), x & low
        for k in keys:
            left, right = right, left ^ (mix(right + k) & low)
        out[walking] = (left << np.uint64(half)) | right
        walking = out >= size
    return out.astype(np.int64)


def plan_sequences(docs: DataFrame, length: int) -> dict[int, tuple[int, int]]:
    """For each partition of ``docs``: sequences before it, and its own."""
    tokens = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    sizes = docs.groupBy(F.spark_partition_id().alias("part")).agg(F.sum(tokens)).collect()
    before, plan = 0, {}
    for part, n in sorted(map(tuple, sizes)):
        plan[part] = (before, -(-n // length))
        before += plan[part][1]
    return plan


def pack_sequences(docs: DataFrame, plan: dict, length: int, key: int, with_tokens: bool) -> DataFrame:
    """``slot``, ``doc_ids`` and, if asked for, ``tokens`` of every sequence."""
    total = sum(n for _, n in plan.values())
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, expected = plan.get(TaskContext.get().partitionId(), (0, 0))
        made, rest, rest_ids, rest_starts, ids_type = 0, b"", [], np.empty(0, np.int64), None

        def rows(stream: bytes, starts: np.ndarray, ids: pa.Array, n: int) -> pa.RecordBatch:
            slots = permute(np.arange(first + made, first + made + n), total, key)
            # A sequence holds the documents from the one its first token is in to that of its last.
            edge = np.arange(n, dtype=np.int64) * length
            low = np.searchsorted(starts, edge, "right") - 1
            high = np.searchsorted(starts, edge + length, "left")
            offsets = np.concatenate([[0], np.cumsum(high - low)])
            flat = np.arange(offsets[-1]) - np.repeat(offsets[:-1] - low, high - low)
            columns = [pa.array(slots), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids.take(pa.array(flat)))]
            if with_tokens:
                columns.append(pa.array([stream[i * length : (i + 1) * length] for i in range(n)], pa.binary()))
            return pa.RecordBatch.from_arrays(columns, ["slot", "doc_ids", "tokens"][: len(columns)])

        for batch in small_batches(batches):
            ids_type = batch.column("doc_id").type
            ids = pa.concat_arrays([pa.array(rest_ids, ids_type), batch.column("doc_id")])
            texts = as_bytes(batch.column("text"))
            stream = rest + b"".join([t + END for t in texts])
            sizes = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
            starts = np.concatenate([rest_starts, len(rest) + np.cumsum(sizes) - sizes])
            n = len(stream) // length
            if n:
                yield rows(stream, starts, ids, n)
                made += n
            rest = stream[n * length :]
            keep = max(0, int(np.searchsorted(starts, n * length, "right")) - 1) if rest else len(ids)
            rest_ids = ids[keep:].to_pylist()
            rest_starts = starts[keep:] - n * length
        if rest:
            last = pa.array(rest_ids, ids_type)
            yield rows(rest.ljust(length, PAD), rest_starts, last, 1)
            made += 1
        if made != expected:
            raise ValueError("the documents came in another order than they were counted in; store them as a table first")

    schema = f"slot long, doc_ids array<{kind}>" + ", tokens binary" * with_tokens
    return docs.mapInArrow(run, schema)


def write_token_shards(docs: DataFrame, folder: str, key: int = 20, length: int = 2048, shard_size: int = 8192) -> DataFrame:
    """Write the shards to ``folder`` and return where each sequence is.

    ``docs``, a stored table, needs ``doc_id`` and ``text``; other columns are ignored.  A null text counts
    as empty, and an empty document is one ``END``.  Returns ``slot`` (place in the training order),
    ``shard``, ``byte_offset`` and ``doc_ids`` (documents with a token in it, in order).
    Folder ``shard=s`` holds one file.
    """
    docs = with_column_names(docs, {"doc_id": F.col("doc_id"), "text": F.col("text")})
    plan = plan_sequences(docs, length)
    total = sum(n for _, n in plan.values())
    shards = max(1, -(-total // shard_size))
    parts = min(shards, 1 << 16)
    shard = F.floor(F.col("slot") / shard_size).cast("int")
    sequences = pack_sequences(docs, plan, length, key, with_tokens=True).withColumn("shard", shard)
    ranges = sequences.repartitionById(parts, F.floor(F.col("shard") * parts / shards).cast("int"))
    # The text writer stores the bytes as they are, each row followed by one line feed.
    ranges.sortWithinPartitions("shard", "slot").select(F.col("tokens").cast("string").alias("value"), "shard").write.partitionBy(
        "shard"
    ).text(folder)
    where = pack_sequences(docs, plan, length, key, with_tokens=False)
    return where.select(
        "slot", shard.alias("shard"), (F.col("slot") % shard_size * (length + 1)).alias("byte_offset"), "doc_ids"
    )


def read_shard(data: bytes, length: int = 2048, start: int = 0) -> np.ndarray:
    """The sequences of a shard file's bytes from the ``start``-th on, one row each."""
    return np.frombuffer(data, np.uint8).reshape(-1, length + 1)[start:, :length]
