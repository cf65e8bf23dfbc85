"""Mix sources to target weights by systematic sampling.

Every document of a source is expected ``target / source size`` times in the mix.  With the documents
of a source in order of size, the expected copies are summed from the first to the last, one random
offset is added, and a document is emitted once for each whole number that its sum crosses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandlens.llm.text import SPACE_RUN
from brandlens.session import fresh_dir

WEIGHTS = (1, 2, 3)


def count_words(text: Column) -> Column:
    """Runs of characters between white space; 0 for null."""
    n = F.regexp_count(text, F.lit(SPACE_RUN.replace("[", "[^")))
    return F.coalesce(n, F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...], max_repeat: int) -> DataFrame:
    """Add ``target`` to one row per source (``source, source_size, place``).

    The sources share the size of all by weight, the weights repeating along ``place``.  No target goes
    above ``max_repeat`` times the source's own size; what is over is shared again by weight.  Each
    round adds up the table and brings back sums only.
    """
    weight = F.get(F.array(*[F.lit(w) for w in weights]), F.col("place") % len(weights))
    sources = sources.withColumn("weight", weight).withColumn("limit", max_repeat * F.col("source_size"))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0
    while True:
        full = F.col("limit") <= level * F.col("weight")
        held, open_weight = sources.agg(
            F.sum(F.when(full, F.col("limit")).otherwise(0)), F.sum(F.when(full, 0).otherwise(F.col("weight")))
        ).first()
        new = (total - held) / open_weight if open_weight else level
        if new <= level:
            break
        level = new
    share = level * F.col("weight")
    return sources.withColumn("target", F.least(share, F.col("limit").cast("double"))).drop("weight", "limit")


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeat: int = 3, seed: int = 17, draws: int = 16
) -> DataFrame:
    """Decide how often each document enters the mix.

    ``docs`` needs ``doc_id``, ``source`` and ``size``; its other columns stay, whatever their names.  Adds
    ``source_size``, ``target`` and ``copies`` (0 to ``max_repeat``), in place of columns so named.  Sources are weighted in order of their name by code
    point, documents without one last.  Repeated rows are documents of their own; those of size 0 are
    sampled like others.  The same table and seed give the same mix.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "mixing")
    own, added = ("doc_id", "source", "size"), ("source_size", "target", "copies")
    rest = [c for c in docs.columns if c.lower() not in own + added]
    docs = docs.select(*own, F.struct(F.lit(0).alias("_"), *rest).alias("_rest"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # One sort by source and size puts a source of any size into as many partitions as it needs.  It is
    # written, so that all later steps see one order even when a lost executor's tasks run again.
    order = [F.col("source").asc_nulls_last(), F.col("size"), F.xxhash64("doc_id"), F.col("doc_id")]
    ranged = docs.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    ranged.withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder).withColumn("_part", F.shiftright("_row", 33))
    # Rows before each partition: one number for each partition.
    sizes = sorted((r[0], r[1]) for r in rows.groupBy("_part").count().collect())
    before, starts = 0, []
    for part, n in sizes:
        starts.append((part, before))
        before += n
    offsets = F.broadcast(spark.createDataFrame(starts, "_part long, _before long"))
    place = F.col("_before") + F.col("_row").bitwiseAND((1 << 33) - 1)
    rows = rows.join(offsets, "_part").withColumn("_place", place)
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("_place").alias("_first"))
    ranked = sources.rdd.map(tuple).sortBy(lambda r: r[2], numPartitions=8).zipWithIndex().map(lambda x: (*x[0], x[1]))
    kind = docs.schema["source"].dataType.simpleString()
    sources = spark.createDataFrame(ranked, f"source {kind}, source_size long, _first long, place long")
    sources.write.parquet(f"{folder}-sources")
    plan = source_targets(spark.read.parquet(f"{folder}-sources"), weights, max_repeat)
    plan = plan.withColumn("_per_doc", F.col("target") / F.greatest("source_size", F.lit(1))).withColumnRenamed(
        "source", "_source"
    )
    at = F.col("_place") - F.col("_first")

    def copies(offset: Column) -> Column:
        upto = lambda n: F.floor(n * F.col("_per_doc") + offset)
        return F.least(upto(at + 1) - upto(at), F.lit(max_repeat))

    def draw(i: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), F.lit(i), F.col("place")), F.lit(1 << 30)) / float(1 << 30)

    # A few very long documents can move a small source's sum; of several offsets drawn, the one that
    # lands nearest to the target is used.
    joined = F.col("source").eqNullSafe(F.col("_source"))
    sums = [F.sum(F.col("size") * copies(draw(i))).alias(f"_sum{i}") for i in range(draws)]
    tried = rows.join(plan, joined).groupBy("place", "target").agg(*sums)
    nearest = F.array_min(
        F.array(*[F.struct(F.abs(F.col(f"_sum{i}") - F.col("target")), draw(i).alias("offset")) for i in range(draws)])
    )
    plan = plan.join(tried.select("place", nearest["offset"].alias("_offset")), "place").drop("place")
    return (
        rows.join(plan, joined)
        .withColumn("copies", copies(F.col("_offset")))
        .select(*own, *[F.col("_rest")[c].alias(c) for c in rest], *added)
    )


def emit_copies(mixed: DataFrame) -> DataFrame:
    """Each row as often as its ``copies`` say, without the columns that ``mix_sources`` added."""
    times = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    return mixed.where(F.col("copies") > 0).withColumn("_copy", times).drop("source_size", "target", "copies", "_copy")
