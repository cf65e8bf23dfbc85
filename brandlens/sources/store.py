"""Lasting tables below one folder, whose versions are switched in a single step.

New data goes to folders that no reader looks at.  A commit then lists, for every table, the folders that
make up its current version; it appears as one file, so readers see either all of a change or none of it,
and a run that fails leaves the previous tables as they are.  Data that a commit no longer lists stays on
disk, for readers that still use it, until its owner removes it.

One job at a time may commit to a store; of two at once the later one fails.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brandlens.sources.tables import path_exists

COMMIT_SCHEMA = "name string, schema string, part string, number int"
# Rows of a file, about.
FILE_ROWS = 1_000_000
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
ESCAPED = "\"#%'*/:=?\\\x7f{[]^"


class TableStore:
    """The tables below ``root``.  A table may be split by one column, and then be replaced value by value."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.number, self.tables = -1, {}
        if path_exists(spark, f"{self.root}/commits"):
            commits = spark.read.schema(COMMIT_SCHEMA).json(f"{self.root}/commits/*")
            self.number = commits.agg(F.max("number")).first()[0]
            for row in commits.where(F.col("number") == self.number).collect():
                schema, parts = self.tables.setdefault(row.name, (row.schema, []))
                if row.part:
                    parts.append(row.part)

    def read(self, name: str) -> DataFrame | None:
        """The current version of a table, or none if it was never written."""
        if name not in self.tables:
            return None
        schema = T.StructType.fromJson(json.loads(self.tables[name][0]))
        parts = [f"{self.root}/{name}/{p}" for p in self.tables[name][1]]
        if not parts:
            return self.spark.createDataFrame([], schema)
        found = self.spark.read.schema(schema).option("basePath", f"{self.root}/{name}").parquet(*parts)
        return found.select(*schema.names)

    def write(self, name: str, rows: DataFrame, split_by: str | None = None, replace: list | None = None) -> None:
        """Write rows for the next commit of a table.

        With ``replace``, a list of values of the column ``split_by``, they take the place of the rows with
        those values only; the others are not touched.  A value has one file for each million rows, at least one.
        """
        version = f"version={uuid.uuid4().hex[:12]}"
        path, kept = f"{self.root}/{name}/{version}", []
        if split_by is None:
            rows.write.parquet(path)
            parts = [version]
        else:
            # Counted once and kept: the rows may take long to compute.
            counts = rows.groupBy(split_by).count().collect()
            schema = T.StructType([T.StructField("_value", rows.schema[split_by].dataType), T.StructField("_buckets", T.LongType())])
            sizes = self.spark.createDataFrame([(value, max(1, n // FILE_ROWS)) for value, n in counts], schema)
            dealt = rows.join(F.broadcast(sizes), F.col(split_by).eqNullSafe(F.col("_value")))
            dealt = dealt.withColumn("_bucket", F.pmod(F.xxhash64(*rows.columns), F.col("_buckets")))
            dealt.repartition(split_by, "_bucket").select(*rows.columns).write.partitionBy(split_by).parquet(path)
            parts = [f"{version}/{self._folder(split_by, value)}" for value, _ in counts]
            if replace is not None:
                gone = {self._folder(split_by, v) for v in replace}
                kept = [p for p in self.tables[name][1] if p.split("/", 1)[1] not in gone]
        self.tables[name] = (rows.schema.json(), kept + parts)

    @staticmethod
    def _folder(column: str, value: object) -> str:
        """The folder that Spark gives a value, with the characters that paths reserve in hexadecimal."""
        escaped = "".join(f"%{ord(c):02X}" if c < " " or c in ESCAPED else c for c in str(value))
        return f"{column}={NULL_FOLDER if value in (None, '') else escaped}"

    def extend(self, name: str, rows: DataFrame, fan_in: int = 8) -> None:
        """Add rows to a table that is not split; every ``fan_in`` additions are merged into one folder."""
        old = self.tables.get(name, (None, []))[1]
        if len(old) + 1 >= fan_in:
            rows, old = self.read(name).unionByName(rows).coalesce(len(old)), []
        self.write(name, rows)
        self.tables[name] = (self.tables[name][0], old + self.tables[name][1])

    def commit(self) -> None:
        """Switch readers to everything written since the last commit."""
        self.number += 1
        rows = [(name, schema, part, self.number) for name, (schema, parts) in self.tables.items() for part in parts or [None]]
        found = self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1)
        found.write.json(f"{self.root}/commits/commit-{self.number:08d}")
