"""The corpus pipeline: documents in, clean training tokens out.

Each stage works on what the stage before it kept and is written as Parquet, so
a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm import bpe, decontamination, jobs, near_dedup, secrets, toxicity
from airshed.session import written
from airshed.sources.tables import read_table

#: Toxicity score from which a document is dropped.
TOXIC = 0.3


def _boxed(docs: DataFrame) -> DataFrame:
    """doc_id and text, with all columns but the text packed into one.

    Whatever a corpus names its further columns, none meets an operator's own.
    """
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("_row"))


def _unboxed(boxed: DataFrame, columns: list[str]) -> DataFrame:
    """The original columns again, in their order."""
    return boxed.select(*[F.col(c) if c == "text" else F.col("_row")[c].alias(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not toxic, by a model learnt from the labelled ones."""
    model = jobs.toxicity_model(docs, read_table(spark, tables_dir, "labels"))
    scored = toxicity.score(_boxed(docs), model, ["text", "_row"])
    return _unboxed(scored.where(F.col("score") < TOXIC), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles.

    The one with the smallest id stays; documents without an id give way to those
    with one. Sources may number their documents alike: different texts with one
    id are different documents. Texts without words are no copies and all stay.
    """
    boxed = _boxed(docs).withColumn("_key", F.xxhash64("doc_id", "text"))
    has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    texts = boxed.where(has_words)
    groups = (near_dedup.near_duplicates(texts, doc_id="_key")
              .select(F.col("doc_id").alias("_key"), "component_id").distinct())
    # Keys grow with the corpus, so they are never broadcast.
    kept = (texts.select("_key", "doc_id").distinct().join(groups.hint("merge"), "_key")
            .groupBy("component_id")
            .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_key")).alias("first"))
            .select(F.col("first._key").alias("_key")).hint("merge"))
    single = texts.join(kept, "_key", "left_semi").dropDuplicates(["_key"])
    return _unboxed(single.unionByName(boxed.where(~has_words)), docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is copied from benchmark items."""
    found = decontamination.benchmark_overlap(
        _boxed(docs), read_table(spark, tables_dir, "benchmark"), ["text", "_row"])
    return _unboxed(found.where(~decontamination.contaminated()), docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with credentials and keys in their texts masked."""
    found = secrets.find_secrets(_boxed(docs)).withColumn("text", secrets.redacted())
    masked = _unboxed(found, docs.columns)
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents: doc_id, lang, source, n_tokens, ids."""
    return bpe.encode(docs, jobs.tokenizer_file(), ["doc_id", "lang", "source"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scans", mask_secrets),
    ("BPE encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
