"""Find benchmark passages in documents: a prefix-filtered join on exact windows of words.

An item is cut into windows of ten words.  A document that contains a window contains every word of
it, so it is enough to look at the places of the window's rarest word.  At each such place the window
must fit between the ends of the document, and its words are then compared.

Windows are kept as sorted arrays of hashes beside their places in the items' text: about 30 bytes each.
"""

from __future__ import annotations

from array import array
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandlens.llm.text import as_bytes, map_batches, row_key, with_column_names, word_hashes

WINDOW = 10
# Separators are ASCII characters other than letters and digits; A-Z become a-z.
WORD_BYTES = bytes(ord(chr(i).lower()) if chr(i).isalnum() else 32 for i in range(128)) + bytes(range(128, 256))


def split_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, ASCII digits and any other non-ASCII characters."""
    return text.translate(WORD_BYTES).split()


@dataclass(frozen=True)
class WindowIndex:
    """The windows of some items; all but ``places`` and ``text`` have one value for each."""

    places: dict[bytes, tuple[tuple[int, int], ...]]  # of a rarest word: where it stands in windows, their lengths
    text: bytes
    keys: np.ndarray  # sorted hashes
    ids: list
    begin: np.ndarray
    end: np.ndarray


def window_index(items: list[tuple], counts: dict[bytes, int], length: int) -> WindowIndex:
    """Index all runs of ``length`` words of each item, or its whole text if it is shorter but holds a word."""
    places, pairs = defaultdict(set), {}
    text, item, begin, end = bytearray(), array("I"), array("Q"), array("Q")
    for number, (_, words) in enumerate(items):
        size = min(length, len(words))
        starts = len(text) + np.cumsum([0, *[len(w) + 1 for w in words]])
        text += b" ".join([*words, b""])
        rank = [(counts.get(w, 0), w) for w in words]
        for i in range(len(words) - size + 1 if words else 0):
            rarest = min(range(i, i + size), key=rank.__getitem__)
            place = (rarest - i, size)
            places[words[rarest]].add(pairs.setdefault(place, place))
            item.append(number)
            begin.append(starts[i])
            end.append(starts[i + size] - 1)
    text = bytes(text)
    keys = word_hashes([text[b:e] for b, e in zip(begin, end)])
    item, begin, end = (np.array(x, np.int64) for x in (item, begin, end))
    order = np.lexsort((item, keys))
    # A window that an item repeats stands once.
    new = np.diff(keys[order], prepend=0).astype(bool) | (np.diff(item[order], prepend=-1) != 0)
    order = order[new]
    ids = [items[i][0] for i in item[order]]
    return WindowIndex({w: tuple(p) for w, p in places.items()}, text, keys[order], ids, begin[order], end[order])


def find_windows(words: list[bytes], index: WindowIndex) -> tuple[list[int], list]:
    """Positions of the words inside any indexed window, and the ids of the items found."""
    spans, texts = [], []
    for at in [i for i, w in enumerate(words) if w in index.places]:
        for offset, length in index.places[words[at]]:
            start = at - offset
            if start >= 0 and start + length <= len(words):
                spans.append((start, start + length))
                texts.append(b" ".join(words[start : start + length]))
    if not texts:
        return [], []
    keys = word_hashes(texts)
    first, last = np.searchsorted(index.keys, keys), np.searchsorted(index.keys, keys, "right")
    hit: set[int] = set()
    items: set = set()
    seen: set[bytes] = set()
    for i in np.flatnonzero(first < last):
        if index.text[index.begin[first[i]] : index.end[first[i]]] == texts[i]:
            hit.update(range(*spans[i]))
            if texts[i] not in seen:
                seen.add(texts[i])
                items.update(index.ids[first[i] : last[i]])
    return sorted(hit), sorted(x for x in items if x is not None)


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_words: int = 2_000_000) -> DataFrame:
    """Find every occurrence of the benchmark's windows in the documents.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``; other columns are
    ignored.  Returns for each document ``doc_id``, ``n_words``, ``hits`` (positions of the words inside a
    window, from 0) and ``items`` (ids of the items found, as text).  Null and empty texts have no words.
    An item without an id is searched, but has no id to list.

    The benchmark is a query set: it is searched in blocks of about ``block_words`` words, and each block
    is sent to all tasks.  Documents are neither shuffled nor grouped unless there are several blocks.
    """
    spark = docs.sparkSession
    docs = with_column_names(docs, {"doc_id": F.col("doc_id"), "text": F.col("text")})
    items = with_column_names(benchmark, {"item_id": F.col("item_id").cast("string"), "text": F.col("text")}).where(
        "text is not null"
    )
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // (6 * block_words)
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        part = [(r.item_id, split_words(r.text.encode())) for r in rows]
        vocabulary = spark.sparkContext.broadcast({w for _, words in part for w in words})

        def count(batch: pa.RecordBatch, vocabulary=vocabulary) -> pa.RecordBatch:
            known, c = vocabulary.value, Counter()
            for text in as_bytes(batch.column("text")):
                c.update([w for w in split_words(text) if w in known])
            return pa.RecordBatch.from_arrays(
                [pa.array(list(c), pa.binary()), pa.array(list(c.values()), pa.int64())], ["word", "n"]
            )

        counted = map_batches(docs.select("text"), count, "word binary, n long").groupBy("word").agg(F.sum("n"))
        counts = {bytes(w): n for w, n in counted.collect()}  # no more than the words of the block
        index = spark.sparkContext.broadcast(window_index(part, counts, window))

        def search(batch: pa.RecordBatch, index=index) -> pa.RecordBatch:
            n_words, hits, ids = [], [], []
            for text in as_bytes(batch.column("text")):
                words = split_words(text)
                hit, item = find_windows(words, index.value)
                n_words.append(len(words))
                hits.append(hit)
                ids.append(item)
            return pa.RecordBatch.from_arrays(
                [
                    *[batch.column(c) for c in range(batch.num_columns - 1)],
                    pa.array(n_words, pa.int64()),
                    pa.array(hits, pa.list_(pa.int32())),
                    pa.array(ids, pa.list_(pa.string())),
                ],
                [*batch.schema.names[:-1], "n_words", "hits", "items"],
            )

        schema = f"doc_id {doc_type}, n_words long, hits array<int>, items array<string>"
        if blocks == 1:
            return map_batches(docs, search, schema)
        keyed = docs.select("doc_id", row_key(F.col("doc_id"), F.col("text")).alias("row_key"), "text")
        found.append(map_batches(keyed, search, schema.replace("n_words", "row_key binary, n_words", 1)))
    every = found[0]
    for other in found[1:]:
        every = every.unionByName(other)
    # Repeated rows share a key; each block lists every one of them once.
    merged = every.groupBy("row_key", "doc_id", "n_words").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("hits")))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        (F.count("*") / blocks).cast("int").alias("rows"),
    )
    return merged.withColumn("_", F.explode(F.sequence(F.lit(1), "rows"))).select("doc_id", "n_words", "hits", "items")
