"""From raw documents to training tokens: quality filter, near-duplicates, privacy, mixing, encoding.

Every stage takes (session, documents, folder of the tables) and returns a
DataFrame; it is written as Parquet under the cluster's checkpoint folder and
read again as the next stage's documents. All but the last return the columns
of the documents they get.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm import bpe, jobs, mixing, pseudonyms, quality, simhash
from pitchside.llm.text import shared_folder, word_count


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(quality.quality_score(F.col("text"), model) >= jobs.GOOD_FROM)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the least id of each group of near-duplicates, and rows without an id.

    Rows that share an id, or have none, are compared by text, so that repeated rows
    stay once. Only such rows are shuffled with their texts.
    """
    groups = simhash.near_duplicates(docs, F.col("doc_id"), F.col("text"))
    others = groups.where("key <> component").select(F.col("key").alias("doc_id")).distinct()
    kept = docs.join(others, "doc_id", "left_anti").select(docs.columns)
    repeated = docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id")
    once = kept.where("doc_id is not null").join(repeated, "doc_id", "left_anti").select(docs.columns)
    several = kept.where("doc_id is null").union(kept.join(repeated, "doc_id", "left_semi").select(docs.columns))
    return once.union(several.dropDuplicates(["doc_id", "text"]))


def hide_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Puts personal data under pseudonyms; ``n_chars`` stays right, as formats keep their length."""
    return docs.withColumn("text", pseudonyms.pseudonymised(F.col("text"), jobs.pseudonym_key(spark)))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes each document as often as its source's target asks, none to three times."""
    mixed = mixing.mix_sources(docs, F.col("source"), word_count(F.col("text")), F.col("doc_id"))
    copies = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return mixed.where("copies > 0").select("record", copies).select("record.*")


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, ids, n_tokens): the tokens to train on, one row for each time a document is taken."""
    tokens = bpe.encode(docs, F.col("doc_id"), F.col("text"), jobs.vocabulary())
    return tokens.select(F.col("key").alias("doc_id"), "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("quality classifier", keep_good),
    ("SimHash near-dedup", keep_one_of_each),
    ("PII", hide_private_data),
    ("mixing sources to target weights", mix_sources),
    ("BPE encoding and decoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Runs all stages on ``<folder>/documents.parquet`` and returns the last one's result."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    path = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
