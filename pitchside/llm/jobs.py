"""Jobs over the corpus tables: each takes a session and the folder that holds ``<table>.parquet``."""

from __future__ import annotations

import os
import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm import bpe, mixing, pitman_yor, pseudonyms, quality, sharding, simhash, substring_dedup, topk, toxicity
from pitchside.llm.labelled import held_out
from pitchside.llm.text import shared_folder, word_count

# Scores from which on a document counts as good, and as toxic.
GOOD_FROM = 0.3
TOXIC_FROM = 0.5
NEIGHBOURS = 10
# Vectors are searched in whole steps of 1 / VECTOR_SCALE, for each hundredth id.
VECTOR_SCALE = 1024
QUERY_EVERY = 100
# Of seven folds by checksum of the document's id, this one is kept to test the language model.
LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 7, 2
# Where the pseudonyms' key is kept if PSEUDONYM_KEY sets none.
KEY_FILE = "pseudonym-key"


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def pseudonym_key(spark: SparkSession) -> str:
    """The secret in PSEUDONYM_KEY, else one drawn at random once and kept in the shared folder."""
    if os.environ.get("PSEUDONYM_KEY"):
        return os.environ["PSEUDONYM_KEY"]
    folder = spark.conf.get("spark.checkpoint.dir", None) or shared_folder(spark)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{KEY_FILE}")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path):
        stream = files.create(path, False)
        stream.write(bytearray(secrets.token_hex(32).encode()))
        stream.close()
    stream = files.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def vocabulary() -> bpe.BytePairs:
    """The byte-level vocabulary in the folder named by TOKENIZER_DIR."""
    return bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words per document, words removed as repeated, and the checksum of the rest."""
    kept = substring_dedup.remove_repeats(_documents(spark, folder), F.col("doc_id"), F.col("text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document and whether it is good enough to keep."""
    docs = _documents(spark, folder)
    model = quality.fit_quality(docs, _labels(spark, folder))
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), quality.quality_score(F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of each document, next to its size and its source's size and target."""
    docs = _documents(spark, folder).select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mixing.mix_sources(docs, F.col("source"), F.col("size"), F.col("doc_id"))
    return mixed.select(
        "record.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every text with personal data under pseudonyms, and whether it had any."""
    docs = _documents(spark, folder)
    changed = docs.select("doc_id", F.col("text").alias("given"), pseudonyms.pseudonymised(F.col("text"), pseudonym_key(spark)).alias("text"))
    return changed.select("doc_id", "text", (~F.col("text").eqNullSafe(F.col("given"))).alias("changed"))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents in shuffled shards and lists what the files hold: shard, slot, size and checksum.

    The shards are in a new folder of the shared folder; their document counts differ by one at most.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    shuffled = sharding.shuffle_into_shards(_documents(spark, folder), F.col("doc_id"), size)
    placed = sharding.write_shards(shuffled, f"{shared_folder(spark)}/shards-{uuid.uuid4().hex}")
    text = F.coalesce("record.text", F.lit(""))
    return placed.select(
        "record.doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the least id among its near-duplicates."""
    groups = simhash.near_duplicates(_documents(spark, folder), F.col("doc_id"), F.col("text"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select(F.col("key").alias("doc_id"), digits.alias("fingerprint"), F.col("component").alias("component_id"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with checksums of its tokens and of the text they decode to."""
    words = vocabulary()
    tokens = bpe.decode(bpe.encode(_documents(spark, folder), F.col("doc_id"), F.col("text"), words), words)
    return tokens.select(
        F.col("key").alias("doc_id"),
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors with the highest inner products for every hundredth vector."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet")
    vectors = topk.whole_vectors(table, F.col("vec_id"), F.col("embedding"), VECTOR_SCALE)
    return topk.top_k(vectors, F.col("id") % QUERY_EVERY == 0, NEIGHBOURS)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, whether it counts as toxic, and its toxic passages."""
    docs = _documents(spark, folder)
    model = toxicity.fit_toxicity(docs, _labels(spark, folder))
    found = docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity.toxic_passages(F.col("text"), model).alias("found")
    )
    return found.select(
        "doc_id",
        "held_out",
        "found.score",
        (F.col("found.score") >= TOXIC_FROM).cast("int").alias("predicted"),
        "found.passages",
    )


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a language model of all others but one fold, next to single words'."""
    docs = _documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % LANGUAGE_FOLDS == LANGUAGE_HELD_OUT
    scores = pitman_yor.score_texts(docs, F.col("doc_id"), F.col("text"), ~held_out)
    return scores.select(
        F.col("key").alias("doc_id"),
        (~F.col("learned")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )
