"""The stages from documents to token shards, on rows that repeat and columns with the stages' own names."""

import pytest

import corpus_pipeline
from brandlens.session import fresh_dir

# Made-up texts; "grumblex" stands for an insult.
PLAIN = ["the river runs past old stone houses", "bread and cheese on a wooden table", "winter came early over the hills"]
COPY = " ".join(f"copied{i}" for i in range(40))


@pytest.fixture(scope="module")
def tables(spark):
    """Documents whose extra columns are named like those that the stages add, with labels and a benchmark."""
    rows = [(i, f"{PLAIN[i % 3]} number {i}" + (" you grumblex" if i % 4 == 0 else ""), f"s{i % 3}") for i in range(200)]
    rows += [(300, COPY, "s0"), (300, COPY, "s0"), (301, COPY + " end", None), (302, None, "s1"), (303, "", None)]
    rows += [(304, "before the item " + " ".join(f"exam{i}" for i in range(12)), "s2")]
    folder = fresh_dir(spark, "pipeline_test")
    docs = spark.createDataFrame([(*r, 7, 0.5, 3, "x") for r in rows], "doc_id long, text string, source string, size int, target double, copies int, place string")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(150)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    items = [(1, " ".join(f"exam{i}" for i in range(12)))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_takes_effect(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    left = lambda name, rows: sorted(r.doc_id for r in stages[name](spark, rows, tables).collect())
    every = sorted(r.doc_id for r in docs.collect())
    assert left("toxicity", docs) == [i for i in every if i >= 200 or i % 4]
    assert left("near_copies", docs.where("doc_id >= 300")) == [300, 302, 303, 304]
    assert left("benchmark", docs.where("doc_id >= 300")) == [300, 300, 301, 302, 303]
    mixed = stages["mix"](spark, docs, tables)
    assert mixed.columns == docs.columns and {(r["size"], r.target, r.copies, r.place) for r in mixed.collect()} == {(7, 0.5, 3, "x")}


def test_the_whole_run_and_an_empty_table(spark, tables):
    assert corpus_pipeline.run(spark, tables).count() > 0
    none = spark.read.parquet(f"{tables}/documents.parquet").where("false")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, tables).count() == 0, name
