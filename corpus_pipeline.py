"""Turns raw documents into packed training sequences.

``STAGES`` are applied in order, each to all rows that the one before
kept: toxic documents are dropped, one document of each near-duplicate
group stays, passages that occur more than once are cut out, and what is
left is packed into sequences of 1024 tokens.  Every stage takes and
returns the columns of ``documents``; the last returns the places of the
packed pieces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from deliverlens.llm import bpe, near_dedup, packing, substring_dedup, toxicity
from deliverlens.llm.jobs import table
from deliverlens.sources.sinks import scratch_dir


def set_aside(docs: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The columns of ``docs`` after ``work``, which sees all but id and text under names that it doesn't use itself."""
    others = {c: f"own_{c}" for c in docs.columns if c not in ("doc_id", "text")}
    return work(docs.withColumnsRenamed(others)).select([F.col(others.get(c, c)).alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` without those that a model learned from the labelled documents finds toxic."""
    model = toxicity.fit(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    return set_aside(docs, lambda own: toxicity.score(own, model).where("predicted = 0"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id, and all others."""
    return near_dedup.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` without passages of 50 words or more that occur more than once, and with ``n_chars`` to match."""
    length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("own_n_chars"))
    return set_aside(docs, lambda own: substring_dedup.remove_repeats(own, width=50).withColumn("own_n_chars", length))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The places of all ``docs`` in sequences of 1024 tokens."""
    return packing.pack_documents(docs, bpe.default_vocabulary())


STAGES = [("toxicity", drop_toxic), ("near-duplicates", drop_near_duplicates), ("repeated passages", cut_repeats), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` under ``sf_dir``, each saved before the next reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        saved = scratch_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(saved)
        docs = spark.read.parquet(saved)
    return docs
