"""Queries that run each operator with production settings over the ``documents`` table, one row per document.

Rewritten texts and token lists are reported as SHA-256 digests so that runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    expr,
    format_string,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from hellometer.llm.batches import text_or_empty
from hellometer.llm.bpe import encode_texts
from hellometer.llm.decontamination import find_contamination
from hellometer.llm.quality import judge_quality
from hellometer.llm.sharding import assign_shards
from hellometer.llm.simhash import group_near_duplicates
from hellometer.llm.substrings import remove_repeated_passages
from hellometer.llm.suffix_array import remove_repeated_bytes
from hellometer.llm.suffix_tree import score_texts
from hellometer.llm.token_counts import count_tokens
from hellometer.llm.vocabularies import resolve_tokenizer_path
from hellometer.session import prepare_session

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 1024


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return prepare_session(spark).read.parquet(f"{folder}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that match ten-word benchmark passages, and report the matched items."""
    return find_contamination(
        read_table(spark, folder), read_table(spark, folder, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 13-word passages, removing those that also occur in a document with a smaller id."""
    normalized_text = trim(regexp_replace("kept_text", r"\s\s+|[\t-\r]", " "))
    return remove_repeated_passages(
        read_table(spark, folder).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log probability under a suffix tree model trained on six sevenths of the corpus."""
    held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    return score_texts(
        read_table(spark, folder).select("doc_id", "text"), held_out
    ).drop("text")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filters."""
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    reasons = array_join("reasons", ",").alias("reasons")
    return judge_quality(read_table(spark, folder)).select(
        "doc_id", *metric_columns, "base_failed", "kept", reasons
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Count each document's tokens and flag documents that exceed the model's context length."""
    counts_df = count_tokens(
        read_table(spark, folder),
        resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_folder),
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component.

    Two documents are connected when their fingerprints are within a Hamming distance of 2.
    """
    fingerprint = format_string("%016x", "fingerprint").alias("fingerprint")
    return group_near_duplicates(read_table(spark, folder)).select(
        "doc_id", fingerprint, "component_id"
    )


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot across 16 shards of equal byte size.

    Changing the shard count recomputes all shards, so ``grown_shard`` is always null.
    """
    return assign_shards(
        read_table(spark, folder).withColumn("text_crc32", crc32(text_or_empty()))
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Remove the 200-byte substrings that occur more than once in the corpus from each document."""
    return remove_repeated_bytes(
        read_table(spark, folder).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Encode each document with byte-level BPE and decode the tokens back to bytes."""
    ranks_file = resolve_tokenizer_path(ENCODING_RANKS, tokenizer_folder)
    return encode_texts(
        read_table(spark, folder), ranks_file, ["packed_ids", "decoded"]
    ).select(
        "doc_id",
        expr("length(packed_ids) DIV 4 AS n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
