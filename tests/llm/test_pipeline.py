"""The corpus pipeline from documents to tokens, with odd rows among them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

# Rows made up for the test: nulls, an empty text, copies and a very long text.
ODD = [
    (900_001, None, "en", "web"),
    (900_002, "", None, None),
    (None, "no id " * 40, "en", "web"),
    (900_003, None, None, None),
    (900_004, "long words run on " * 60_000, "en", "books"),
]


@pytest.fixture(scope="module")
def folder(spark, data_dir, tmp_path_factory):
    """The smallest corpus with odd rows, each document once more under a new id, and columns named like the operators' own."""
    path = str(tmp_path_factory.mktemp("corpus"))
    source = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{source}/documents.parquet")
    odd = spark.createDataFrame(ODD, "doc_id long, text string, lang string, source string").withColumn(
        "n_chars", F.length("text")
    )
    copies = docs.withColumn("doc_id", F.col("doc_id") + 1_000_000)
    rows = docs.unionByName(odd.select([F.col(f.name).cast(f.dataType) for f in docs.schema])).unionByName(copies)
    for name in ("record", "size", "key", "copies", "component", "label"):
        rows = rows.withColumn(name, F.lit("x"))
    rows.write.parquet(f"{path}/documents.parquet")
    spark.read.parquet(f"{source}/labels.parquet").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_columns_and_take_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns, name

    good = stages["quality classifier"](spark, docs, folder)
    assert 0 < good.count() < docs.count()
    single = stages["SimHash near-dedup"](spark, docs, folder)
    assert single.where("doc_id >= 1000000").count() == 0
    assert single.where("doc_id is null").count() == 1
    hidden = stages["PII"](spark, docs, folder)
    assert hidden.count() == docs.count()
    assert hidden.where("length(text) <> n_chars").count() == docs.where("length(text) <> n_chars").count()


def test_whole_run_gives_tokens(spark, folder):
    tokens = corpus_pipeline.run(spark, folder)
    assert tokens.columns == ["doc_id", "ids", "n_tokens"]
    assert tokens.count() > 0 and tokens.where("n_tokens <> size(ids)").count() == 0


def test_stages_on_an_empty_table(spark, folder):
    empty = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0, name
