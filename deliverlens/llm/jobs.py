"""Entry points: one function per operator, over the text tables under a folder.

Each takes a ``SparkSession`` and the folder that holds ``documents``,
``labels``, ``pages`` and ``embeddings`` as Parquet, and applies its
operator to the whole table with production parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from deliverlens.llm import bpe, fingerprints, licenses, mixing, near_dedup, packing, resampling, substring_dedup, toxicity, vector_search, warc


def table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The table ``name`` under the folder ``path``."""
    return spark.read.parquet(f"{path}/{name}.parquet")


def packed_sequences(spark: SparkSession, path: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return packing.pack_documents(table(spark, path, "documents"), bpe.default_vocabulary())


def toxicity_scores(spark: SparkSession, path: str) -> DataFrame:
    """Toxicity of all documents, learned from the labelled rows that aren't held out."""
    docs, labels = table(spark, path, "documents"), table(spark, path, "labels")
    model = toxicity.fit(docs, labels.where(~toxicity.held_out()))
    scored = toxicity.score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", toxicity.held_out().alias("held_out"), "score", "predicted")


def page_archives(spark: SparkSession, path: str) -> DataFrame:
    """All pages written to WARC archives and read back."""
    return warc.archive_round_trip(table(spark, path, "pages"))


def nearest_vectors(spark: SparkSession, path: str) -> DataFrame:
    """The 5 best matches of every fiftieth vector among all others."""
    return vector_search.top_k(table(spark, path, "embeddings"), F.col("vec_id") % 50 == 0)


def token_round_trip(spark: SparkSession, path: str) -> DataFrame:
    """All documents encoded to ids and decoded again."""
    return bpe.round_trip(table(spark, path, "documents"), bpe.default_vocabulary())


def document_fingerprints(spark: SparkSession, path: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited version and with the next document."""
    return fingerprints.compare_with_edits(table(spark, path, "documents"))


def repeats_removed(spark: SparkSession, path: str) -> DataFrame:
    """All documents without passages of 35 words or more that occur elsewhere too."""
    docs = table(spark, path, "documents").select("doc_id", "text")
    kept = substring_dedup.remove_repeats(docs, width=35)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, path: str) -> DataFrame:
    """Groups of all documents that share 80 per cent of their four-word shingles."""
    return near_dedup.near_duplicates(table(spark, path, "documents"), width=4, percent=80)


def license_notices(spark: SparkSession, path: str) -> DataFrame:
    """License notices in all documents."""
    return licenses.find_notices(table(spark, path, "documents"), licenses.default_notices(spark))


def resampled_documents(spark: SparkSession, path: str) -> DataFrame:
    """A quarter of all documents, drawn for their likeness to the texts of ``benchmark``, and the weights of all."""
    ranked = resampling.ranked_documents(table(spark, path, "documents"), table(spark, path, "benchmark"))
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def source_mixture(spark: SparkSession, path: str) -> DataFrame:
    """Half as many words again as all documents have, from sources that weigh 3, 1 and 2 in turn."""
    docs = table(spark, path, "documents")
    turn = F.expr("row_number() over (order by source nulls last) % 3")
    weights = docs.select("source").distinct().withColumn("weight", F.when(turn == 1, 3).when(turn == 2, 1).otherwise(2))
    return mixing.mix(docs, weights).select("document.doc_id", "size", "source_size", "target", "taken")
