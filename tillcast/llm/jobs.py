"""Ready-made corpus queries over a folder of Parquet tables.

Every query takes ``(spark, data_dir)``, applies one operator with production
settings to the whole table and returns one row per document or vector.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm import bpe, mixing, near_duplicates, privacy, quality_rules, sharding, vector_neighbours
from tillcast.llm.archives import archived_pages
from tillcast.llm.centroid_clusters import clustered_vectors
from tillcast.llm.repeated_lines import without_repeated_lines
from tillcast.llm.repeated_passages import without_repeated_passages
from tillcast.llm.resampling import resampled
from tillcast.llm.storage import read_table
from tillcast.llm.toxicity import toxicity

VOCABULARY = "byte_bpe_50k.json"


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and checksums of ids and decoded text of every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    definition = bpe.read_definition(os.path.join(folder, VOCABULARY))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = bpe.with_token_ids(docs, definition).drop("text")
    ids = F.concat_ws(",", F.col("token_ids").cast("array<string>"))
    return bpe.with_decoded_text(encoded, definition).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document after the two-pass shuffle, and its shard with one shard more."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    content = F.coalesce("text", F.lit("")).cast("binary")
    return sharding.write_shards(docs).select(
        "doc_id",
        (F.octet_length(content) + 1).cast("long").alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_of(F.col("doc_id"), sharding.SHARDS + 1).alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources at weights 3, 1 and 2 takes of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether base rules and learned rules keep it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return quality_rules.judged_documents(docs, read_table(spark, data_dir, "labels")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document by shingles of four words, and whether it is the one to keep."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicates.near_duplicate_groups(docs, words=4).withColumn(
        "kept", F.col("doc_id") == F.col("component_id")
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct links and group of every embedding at a cosine of 0.95, and whether it is the one to keep."""
    vectors = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return vector_neighbours.linked_vectors(vectors).select(
        F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document, with the terms that reveal it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = privacy.personal_spans(docs)
    values = F.filter("spans", lambda s: s["kind"] != "term")

    def places(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, privacy.KINDS[:4]),
        F.sha2(places(values), 256).alias("base_sha256"),
        places(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    return toxicity(docs, labels).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document that lie in passages occurring more than once, and a checksum of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return without_repeated_passages(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that nearly repeat an earlier line: how many every document loses, and the text that is left."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return without_repeated_lines(docs).select("doc_id", "n_removed_lines", "text")


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding with 64 finite components, its distance, and a checksum of the centroid."""
    vectors = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return clustered_vectors(vectors).select(
        F.col("id").alias("vec_id"),
        "cluster",
        "distance",
        "cluster_inertia",
        "inertia",
        F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256).alias("centroid_sha256"),
    )


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as read back from its archive, in the order of the capture history.

    The table has no capture times; ids count up as pages are fetched, so they stand for seconds.
    """
    pages = read_table(spark, data_dir, "pages").withColumn("captured_at", F.timestamp_seconds("page_id"))
    return archived_pages(pages).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at"
    )


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likeness of every document to the benchmark texts, and the rank of those drawn for it."""
    docs, target = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return resampled(docs, target).select("doc_id", "n_features", "weight", "score", F.col("rank").cast("long").alias("rank"))
