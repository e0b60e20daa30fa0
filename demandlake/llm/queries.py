"""Named queries that run each corpus operator on a full input table with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, crc32, lit, sha2, size

from demandlake.llm import (
    embedding_dedup,
    line_dedup,
    minhash,
    mixing,
    packing,
    quality_rules,
    suffix_dedup,
    token_store,
    warc,
)
from demandlake.llm.recipe import SEQUENCE_END_ID, STORE_END_ID, build_mixture_levels
from demandlake.sources.scratch import materialize, create_scratch_folder


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``embeddings`` or ``pages`` Parquet table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a 0.8 similarity threshold."""
    config = minhash.SimilarityConfig(shingle_words=4)
    return minhash.find_near_duplicate_groups(read_table(spark, data_dir), config)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of at least 200 bytes; return per-document stats and a digest of the rest."""
    zero = lit(0).cast("long")
    removed_bytes = aggregate(
        "spans", zero, lambda acc, span: acc + span.end - span.start
    )
    return suffix_dedup.remove_repeated_substrings(read_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failure bits and whether it passes the standard policy."""
    rule_results = materialize(
        quality_rules.evaluate_rules(read_table(spark, data_dir)), "ledger"
    )
    policy_results = quality_rules.apply_policy(rule_results).withColumn(
        "base_failed", ~quality_rules.BASE_POLICY.keeps(col("failure_bits"))
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return policy_results.select(
        "doc_id", *metric_cols, "base_failed", "kept", "failure_bits", "policy"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to the recipe's proportions: same token count, at most four epochs."""
    return mixing.mix_sources(read_table(spark, data_dir), build_mixture_levels())


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return the location of each chunk."""
    chunks = packing.pack_documents(read_table(spark, data_dir), end_id=SEQUENCE_END_ID)
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that recur across documents from the same source."""
    docs = read_table(spark, data_dir).select("doc_id", "source", "text")
    return line_dedup.drop_boilerplate_lines(docs)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and group near-duplicate vectors within each label at a cosine similarity of 0.98."""
    return embedding_dedup.near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back and return each record's metadata."""
    output_dir = create_scratch_folder(spark, "archive")
    warc.write_archive(read_table(spark, data_dir, "pages"), output_dir)
    return warc.read_archive(spark, output_dir).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token ids to the token store, read them back and summarize each document."""
    output_dir = create_scratch_folder(spark, "tokens")
    token_store.write_tokens(
        read_table(spark, data_dir), output_dir, end_id=STORE_END_ID
    )
    return token_store.read_tokens(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
