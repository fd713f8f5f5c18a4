"""Corpus jobs: each applies one operator to the whole tables of a folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm import (alignment, bpe, decontamination, language, near_dedup, neighbours, quality, secrets,
                         sharding, toxicity)
from airshed.llm.scoring import labelled_sample, labelled_texts
from airshed.sources.tables import read_table

#: Labelled documents from which the language and quality models learn, at most.
LANGUAGE_ROWS, LABEL_ROWS = 3_000, 10_000


def _held_out(folds: int, fold: int):
    """Whether a document belongs to the fold that no classifier learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents"),
                                      width=3, percent=85)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from two thirds of the known ones."""
    docs = read_table(spark, tables_dir, "documents")
    known = docs.where(~_held_out(3, 1)).select("doc_id", F.col("lang").alias("label"))
    model = language.fit(labelled_sample(docs, known, LANGUAGE_ROWS))
    return (language.identify(docs, model, ["doc_id"])
            .select("doc_id", _held_out(3, 1).alias("held_out"), "lang_pred", "score", "rejected"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """The toxicity model learnt from three quarters of the labelled documents."""
    # Labels grow with the documents, so no task may hold them all.
    known = labels.where(~_held_out(4, 2)).select("doc_id", F.col("toxic").alias("label")).hint("merge")
    return toxicity.fit(labelled_texts(docs.where(~_held_out(4, 2)), known))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance of every document to be toxic."""
    docs = read_table(spark, tables_dir, "documents")
    model = toxicity_model(docs, read_table(spark, tables_dir, "labels"))
    return _predicted(toxicity.score(docs, model, ["doc_id"]), _held_out(4, 2))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance of every document to be of good quality."""
    docs = read_table(spark, tables_dir, "documents")
    known = (read_table(spark, tables_dir, "labels").where(~_held_out(5, 0))
             .select("doc_id", F.col("quality").alias("label")))
    model = quality.fit(labelled_sample(docs, known, LABEL_ROWS), quality.word_vectors(docs))
    return _predicted(quality.score(docs, model, ["doc_id"]), _held_out(5, 0))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards with near-equal bytes."""
    docs = read_table(spark, tables_dir, "documents")
    crc = F.crc32(F.coalesce("text", F.lit("")))
    sharded = sharding.shard_documents(docs.select("doc_id", "text", crc.alias("text_crc32")), 16)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is copied from benchmark items."""
    found = decontamination.benchmark_overlap(read_table(spark, tables_dir, "documents"),
                                              read_table(spark, tables_dir, "benchmark"), ["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
                        decontamination.contaminated().alias("contaminated"),
                        F.size("near_ids").cast("long").alias("n_near"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials and keys in every document, as counts and places."""
    found = secrets.find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(secrets.listed(base), 256).alias("base_sha256"),
                        secrets.listed(F.col("spans")).alias("spans"))


def tokenizer_file() -> str:
    """The word-level BPE file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and the decoded text."""
    def digests(encoder, ids, offsets):
        return [offsets[1:] - offsets[:-1],
                [hashlib.sha256(ids[a:b].astype("<u4").tobytes()).hexdigest()
                 for a, b in zip(offsets[:-1], offsets[1:])],
                [hashlib.sha256(text).hexdigest() for text in encoder.decode(ids, offsets)]]
    return bpe.encode(read_table(spark, tables_dir, "documents"), tokenizer_file(), ["doc_id"],
                      adds="n_tokens long, ids_sha256 string, decoded_sha256 string", finish=digests)


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies overlap in every document, and across all of them."""
    folder = os.environ["TOKENIZER_DIR"]
    return alignment.align_tokens(
        read_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
        os.path.join(folder, "piece_bpe_32k.model"), ["doc_id"],
        groups=lambda text: hashlib.sha256(text).hexdigest(),
    ).documents.withColumnRenamed("groups", "groups_sha256")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), 5)


def _predicted(scored: DataFrame, held_out) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
