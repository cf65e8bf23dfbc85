"""Row numbers within very large groups, without putting a group in one task.

``row_number().over(Window.partitionBy(g).orderBy(o))`` sends every row of a
group to a single task.  When a group can hold a large share of a table (one
brand's whole vocabulary, say) that task becomes the bottleneck.  Here the
rows are range-partitioned on ``(g, o)`` instead, so a group may span many
partitions of bounded size; each partition numbers its own rows, and a small
table of per-partition counts supplies each partition's offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brandlens.session import work_dir


def row_number_within(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    out: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: 1, 2, ... within each group of ``group_cols`` in ``order``.

    ``order`` must make rows unique within a group (add a tie-break), so the
    numbering is deterministic.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in group_cols]
    work_dir(spark)
    ranged = df.repartitionByRange(n, *keys, *order).withColumn("_rn_part", F.spark_partition_id())
    local_w = Window.partitionBy("_rn_part", *group_cols).orderBy(*order)
    # The range boundaries come from a sample; checkpointing the numbered rows
    # fixes one set of boundaries for both the offsets and the final join, even
    # if a stage has to be recomputed after losing an executor.
    local = ranged.withColumn("_rn_local", F.row_number().over(local_w)).checkpoint(eager=True)
    sizes = local.groupBy("_rn_part", *group_cols).agg(F.count(F.lit(1)).alias("_rn_size"))
    before = Window.partitionBy(*group_cols).orderBy("_rn_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_rn_offset", F.coalesce(F.sum("_rn_size").over(before), F.lit(0))).drop(
        "_rn_size"
    )
    return (
        local.join(offsets, ["_rn_part", *group_cols])
        .withColumn(out, (F.col("_rn_offset") + F.col("_rn_local")).cast("int"))
        .drop("_rn_part", "_rn_local", "_rn_offset")
    )
