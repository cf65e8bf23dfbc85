"""Link documents whose word-shingle sets are similar, with partition signatures.

Sets are handled in bands of sizes that differ by at most two.  In a band the space of shingle hashes is
cut into equal parts, and each part that a set touches gives a signature: the hash of what the set holds
there.  Two sets that differ in ``k`` shingles differ in at most ``k`` parts, so a document with ``q``
signatures that has a similar partner shares at least ``q - k`` of them with other documents.

1. All signatures are counted.  A document that shares fewer with others than that has no partner and
   is left out; this also settles documents that merely hold a common passage.
2. Each document left is compared with the most typical document that a few of its signatures lead to.
3. Where a signature still joins documents of different groups, those are compared with each other if
   small bitmaps of their shingles leave room for similarity.

Every comparison counts the shingles of both sets, so links are exact.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandlens.llm.text import as_bytes, distinct, map_batches, mix, run_hashes, with_column_names, word_hashes
from brandlens.session import fresh_dir

WORDS = 5
BUCKET_BYTES = 48 << 20  # of text, behind one bucket of signatures
CHUNK = 2_000_000  # signatures that a task combines before it sends them
FIRST_LOOK = 24  # signatures that the first search of a set uses
BITMAP = 16  # 64-bit numbers in the bitmap of a set
SMALL = 64  # below this size each shingle is a part of its own


def shingles(text: bytes, words: int = WORDS) -> np.ndarray:
    """Sorted hashes of the different runs of ``words`` words; of all words if there are fewer."""
    found = word_hashes(text.lower().split())
    return distinct(run_hashes(found, max(1, min(words, len(found)))))


def set_key(found: np.ndarray) -> int:
    """Hash of a whole set, as a signed 64-bit number."""
    return int(np.add.reduce(mix(found + np.uint64(1)), dtype=np.uint64).view(np.int64))


def bitmap(found: np.ndarray) -> np.ndarray:
    """Bits that each shingle of a set flips.  Two sets differ in at least as many shingles as bits."""
    flips = np.bincount((found % np.uint64(64 * BITMAP)).astype(np.int64), minlength=64 * BITMAP)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64)


def signatures(found: np.ndarray, percent: int) -> list[tuple[np.ndarray, int]]:
    """For each band that a similar set can be in: the signatures, and how many a partner shares at least.

    Two sets meet in the band of the larger one, so only the next band up can come into it.
    """
    size, out = len(found), []
    largest = size * 100 // percent
    mixed = mix(found)
    for band in {size.bit_length(), largest.bit_length()}:
        top = (1 << band) - 1
        if top < SMALL:
            parts, edges = found, np.arange(size)
        else:
            # The hashes are in order, so each part is a stretch of them.
            parts = ((found >> np.uint64(32)) * np.uint64(top // 2)) >> np.uint64(32)
            edges = np.flatnonzero(np.concatenate([[True], parts[1:] != parts[:-1]]))
        sums = np.add.reduceat(mixed, edges)
        marks = mix(sums + parts[edges] * np.uint64(64) + np.uint64(band))
        both = size + min(top, largest)
        need = len(marks) - both * (100 - percent) // (100 + percent)
        if need < 1:  # parts fell so unevenly that a partner may share none: such sets share this one
            marks, need = np.append(marks, mix(np.array([band], np.uint64))), 1
        out.append((marks, need))
    return out


def _member(key: int, band: int) -> int:
    """Key of a set in its own band (0) or the next (1)."""
    return (key & ~1) | band


def _described(words: int):
    """Key and size of each document's set; no key without words."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text in as_bytes(batch.column("text")):
            found = shingles(text, words)
            rows.append((set_key(found) & ~1 if len(found) else None, len(found)))
        keys, sizes = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(keys, pa.int64()), pa.array(sizes, pa.int64())], ["doc_id", "set", "size"]
        )

    return run


def _groups(marks: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by signature, and whether each row's signature belongs to more than one set."""
    order = np.argsort(marks)
    m, s = marks[order], members[order] | 1
    new = np.concatenate([[True], m[1:] != m[:-1]])
    edges = np.flatnonzero(new)
    several = np.minimum.reduceat(s, edges) != np.maximum.reduceat(s, edges)
    return order, np.repeat(several, np.diff(np.append(edges, len(m))))


def _send_signatures(buckets: int, percent: int, words: int):
    """Packed signatures for each bucket, and what the task's own documents already tell.

    Rows: ``bucket`` and ``value`` (a packed chunk), or ``member`` with ``shared``, ``need`` and ``total``.
    A signature that several sets of a chunk have is known to be shared; it is sent once for all of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, keys, needs, seen, n = [], [], [], set(), 0

        def flush() -> pa.RecordBatch:
            marks = np.concatenate(held)
            members = np.repeat(np.array(keys, np.int64), [len(x) for x in held])
            order, several = _groups(marks, members)
            marks, members = marks[order], members[order]
            own, times = np.unique(members[several], return_counts=True)
            shared = dict(zip(own.tolist(), times.tolist()))
            first = np.concatenate([[True], marks[1:] != marks[:-1]])
            send = ~several | first
            marks, members = marks[send], np.where(several, np.int64(0), members)[send]
            bucket = ((marks >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
            edges = np.searchsorted(bucket, np.arange(buckets + 1).astype(np.uint64))  # in order, as signatures are
            out = [(None, None, k, shared.get(k, 0), *need) for k, need in zip(keys, needs)]
            for b in range(buckets):
                i = edges[b] + np.argsort(members[edges[b] : edges[b + 1]])
                if len(i):
                    sets, counts = np.unique(members[i], return_counts=True)
                    value = np.int64(len(sets)).tobytes() + sets.tobytes() + counts.astype(np.uint32).tobytes()
                    out.append((b, value + marks[i].astype(np.uint32).tobytes(), None, None, None, None))
            return _rows(out)

        for batch in batches:
            for text in as_bytes(batch.column("text")):
                found = shingles(text, words)
                if not len(found) or (key := set_key(found)) in seen:
                    continue
                seen.add(key)
                for band, (marks, need) in enumerate(signatures(found, percent)):
                    held.append(marks)
                    keys.append(_member(key, band))
                    needs.append((need, len(marks)))
                    n += len(marks)
                if n >= CHUNK:
                    yield flush()
                    held, keys, needs, seen, n = [], [], [], set(), 0
        if held:
            yield flush()

    return run


SENT = "bucket int, value binary, member long, shared long, need long, total long"


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.binary(), *[pa.int64()] * 4]
    columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
    return pa.RecordBatch.from_arrays(columns, ["bucket", "value", "member", "shared", "need", "total"])


def _count_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each set of a bucket: signatures that other chunks' sets have too.  Other rows pass through."""
    chunks = defaultdict(list)
    for batch in batches:
        plain = batch.filter(pc.is_null(batch.column("bucket")))
        if plain.num_rows:
            yield plain
        for i, (b, value) in enumerate(zip(batch.column("bucket").to_pylist(), batch.column("value").to_pylist())):
            if value is not None:
                n = int(np.frombuffer(value, np.int64, 1)[0])
                sets, counts = np.frombuffer(value, np.int64, n, 8), np.frombuffer(value, np.uint32, n, 8 + 8 * n)
                # A chunk's own number stands for the sets that it has counted itself.
                sets = np.where(sets == 0, -2 * (len(chunks[b]) + 1), sets)
                chunks[b].append((np.repeat(sets, counts), np.frombuffer(value, np.uint32, -1, 8 + 12 * n)))
    for b in list(chunks):
        members, marks = (np.concatenate(x) for x in zip(*chunks.pop(b)))
        order, several = _groups(marks, members)
        found, times = np.unique(members[order][several], return_counts=True)
        if len(found):
            yield _rows([(None, None, k, t, None, None) for k, t in zip(found.tolist(), times.tolist())])


def _candidates(percent: int, words: int):
    """Sets with their shingles and bitmap, and each band's signatures.

    A pair has at least ``need`` signatures in common.  So in any one order of all signatures it meets in
    the first ``total - need + 1`` of each set, which is ``reach``; the others need no search.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [shingles(t, words) for t in as_bytes(batch.column("text"))]
        # Where an id is repeated, only the row that the set was taken from counts.
        own = [set_key(f) & ~1 == k for f, k in zip(found, batch.column("set").to_pylist())]
        batch, found = batch.filter(pa.array(own)), [f for f, right in zip(found, own) if right]
        bands = [
            [{"marks": np.sort(m).view(np.int64), "reach": len(m) - need + 1} for m, need in signatures(f, percent)] for f in found
        ]
        kind = pa.list_(pa.struct([("marks", pa.list_(pa.int64())), ("reach", pa.int64())]))
        hashes = pa.array([f.view(np.int64) for f in found], pa.list_(pa.int64()))
        maps = pa.array([bitmap(f) for f in found], pa.list_(pa.int64()))
        return pa.RecordBatch.from_arrays(
            [batch.column("set"), batch.column("lonely"), hashes, maps, pa.array(bands, kind)],
            ["set", "lonely", "shingles", "bitmap", "bands"],
        )

    return run


def small(df: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """``df``, a narrow stored table, to be broadcast if it has at most ``rows`` rows."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` of sets whose intersection is at least ``percent`` of their union."""
    left = sets.select(F.col("set").alias("a"), F.col("shingles").alias("_a"))
    right = sets.select(F.col("set").alias("b"), F.col("shingles").alias("_b"))
    both = F.size(F.array_intersect("_a", "_b"))
    sized = pairs.join(left, "a").join(right, "b").select("a", "b", both.alias("n"), (F.size("_a") + F.size("_b")).alias("m"))
    return sized.where(100 * F.col("n") >= percent * (F.col("m") - F.col("n"))).select("a", "b")


def components(links: DataFrame, folder: str) -> DataFrame:
    """``node, root``: the smallest node that each linked node can reach.

    Each round gives a node the smallest root among its neighbours, then follows roots of roots.  Rounds
    are written to ``folder``, so no round depends on the plans or machines of earlier ones.
    """
    spark = links.sparkSession
    both = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    both.unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("other"))).distinct().write.parquet(f"{folder}/links")
    edges = spark.read.parquet(f"{folder}/links")
    roots = edges.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
    step, last = 0, None
    while True:
        roots.write.parquet(f"{folder}/{step}")
        roots = spark.read.parquet(f"{folder}/{step}")
        total = roots.agg(F.sum(F.col("root").cast("decimal(38,0)"))).first()[0]
        if total == last:  # roots only ever get smaller
            return roots
        last, step = total, step + 1
        near = edges.join(roots.select(F.col("node").alias("other"), F.col("root").alias("new")), "other")
        low = near.groupBy("node").agg(F.min("new").alias("new")).join(roots, "node")
        low = low.select("node", F.least("root", "new").alias("via"))
        up = roots.select(F.col("node").alias("via"), F.col("root").alias("top"))
        roots = low.join(up, "via", "left").select("node", F.least("via", "top").alias("root"))


def similar_documents(docs: DataFrame, percent: int = 75, words: int = WORDS) -> DataFrame:
    """Group all documents that similarity links, directly or through others.

    Two documents are linked if their sets of ``words``-word shingles have at least ``percent`` per cent of
    their union in common.  Words are what white space separates, A-Z lower-cased; a document with fewer
    words has one shingle of them all, and one without words is linked with nothing.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns for each row ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest id of its group.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "jaccard_join")
    docs = with_column_names(docs, {"doc_id": F.col("doc_id"), "text": F.col("text")})
    kind = docs.schema["doc_id"].dataType.simpleString()
    map_batches(docs, _described(words), f"doc_id {kind}, set long, size long").write.parquet(f"{folder}/docs")
    described = spark.read.parquet(f"{folder}/docs")
    first = described.where("set is not null").groupBy("set").agg(F.min("doc_id").alias("doc_id"), F.max("size").alias("size"))

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES
    sent = docs.select("text").mapInArrow(_send_signatures(buckets, percent, words), SENT)
    place = F.coalesce(F.col("bucket"), F.pmod(F.xxhash64("member"), F.lit(buckets)).cast("int"))
    counted = sent.repartitionById(buckets, place).mapInArrow(_count_shared, SENT)
    tally = counted.groupBy("member").agg(F.sum("shared").alias("n"), F.max("need").alias("need"), F.max("total").alias("total"))
    left = tally.where("n >= need").groupBy(F.col("member").bitwiseAND(~1).alias("set")).agg(F.min(F.col("total") - F.col("n")).alias("lonely"))
    left.join(first, "set").write.parquet(f"{folder}/left")

    chosen = docs.join(small(spark.read.parquet(f"{folder}/left")), "doc_id").select("set", "lonely", "text")
    schema = "set long, lonely long, shingles array<long>, bitmap array<long>, bands array<struct<marks: array<long>, reach: long>>"
    map_batches(chosen, _candidates(percent, words), schema).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    # First look: a few signatures lead each set to the most typical one behind them.
    few = sets.select("set", "lonely", F.explode(F.slice(F.col("bands")[0]["marks"], 1, FIRST_LOOK)).alias("mark"))
    typical = few.groupBy("mark").agg(F.min(F.struct("lonely", "set")).alias("typical"), F.count("*").alias("n"))
    met = few.join(typical.where("n > 1"), "mark").select(F.col("set").alias("a"), F.col("typical.set").alias("b"))
    best = met.where("a != b").groupBy("a", "b").count().groupBy("a").agg(F.max(F.struct("count", "b")).alias("best"))
    similar_pairs(best.select("a", "best.b"), sets, percent).write.parquet(f"{folder}/near")
    near = spark.read.parquet(f"{folder}/near")
    roots = components(near, f"{folder}/first").withColumnRenamed("node", "set")

    # Full search: every signature that still joins sets of different groups.
    group = F.coalesce("root", "set").alias("root")
    sized = sets.select("set", "lonely", F.size("shingles").alias("size")).join(roots, "set", "left")
    sized.select("set", "lonely", "size", group).write.parquet(f"{folder}/sized")
    sized = small(spark.read.parquet(f"{folder}/sized"))
    # Rare signatures come first.  Those that no other set has are the rarest: they use up reach, and a
    # document that merely holds common passages has none left for these.
    by_band = sets.select("set", F.posexplode("bands").alias("band", "x")).select("set", "band", "x.*")
    marks = by_band.select("set", "band", F.explode("marks").alias("mark"))
    often = marks.groupBy("mark").agg(F.count("*").alias("n")).where("n > 1")
    ranked = marks.join(often, "mark").groupBy("set", "band").agg(F.array_sort(F.collect_list(F.struct("n", "mark"))).alias("found"))
    reach = by_band.select("set", "band", (F.col("reach") - F.size("marks")).alias("spare"))
    open_marks = F.slice("found", F.lit(1), F.greatest(F.lit(0), F.col("spare") + F.size("found")).cast("int"))
    searched = ranked.join(reach, ["set", "band"]).select("set", F.explode(F.transform(open_marks, lambda x: x["mark"])).alias("mark"))
    searched.join(sized, "set").write.parquet(f"{folder}/searched")
    rooted = spark.read.parquet(f"{folder}/searched")
    mixed = rooted.groupBy("mark").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    bitmaps = sets.select("set", *[F.col("bitmap")[i].alias(f"bits{i}") for i in range(BITMAP)])
    rooted.join(mixed.select("mark"), "mark").join(small(bitmaps, 200_000), "set").write.parquet(f"{folder}/mixed")
    mixed = spark.read.parquet(f"{folder}/mixed")
    pairs = mixed.alias("x").join(mixed.alias("y"), "mark").where(_may_be_similar(percent))
    rest = similar_pairs(pairs.select(F.col("x.set").alias("a"), F.col("y.set").alias("b")).distinct(), sets, percent)
    rest.write.parquet(f"{folder}/rest")
    links = near.unionByName(spark.read.parquet(f"{folder}/rest"))
    roots = components(links, f"{folder}/all").withColumnRenamed("node", "set")

    named = first.join(roots, "set", "left").withColumn("root", F.coalesce("root", "set"))
    lowest = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    groups = named.select("set", "root").join(lowest, "root").select("set", "component_id")
    return described.join(groups, "set", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _may_be_similar(percent: int) -> Column:
    """Pairs of different groups whose sizes, signatures and bitmaps leave room for similarity.

    Each signature that no other set has stands for at least one shingle by which the two sets differ, and
    so does each bit in which their bitmaps differ.
    """
    x, y = F.col("x.size"), F.col("y.size")
    bits = sum((F.bit_count(F.col(f"x.bits{i}").bitwiseXOR(F.col(f"y.bits{i}"))) for i in range(BITMAP)), F.lit(0))
    differ = F.greatest("x.lonely", "y.lonely", bits)
    return (
        (F.col("x.set") < F.col("y.set"))
        & (F.col("x.root") != F.col("y.root"))
        & (100 * F.least(x, y) >= percent * F.greatest(x, y))
        & ((100 + percent) * differ <= (100 - percent) * (x + y))
    )
