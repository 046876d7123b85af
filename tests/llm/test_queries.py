"""Tests comparing the named queries with brute-force references on the generated tables."""

from __future__ import annotations

import struct
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from hellometer.llm import queries
from hellometer.llm.vocabularies import resolve_tokenizer_path
from tests.llm import plain
from tests.llm.corpora import sort_rows, collect_sorted
from tests.llm.plain import digest


@pytest.fixture(scope="module")
def folder(data_folder) -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="module")
def docs(folder) -> list[tuple]:
    return read(folder, "documents", "doc_id", "text")


def read(folder: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def test_benchmark_overlap(spark, folder, docs):
    expected = plain.contamination(docs, read(folder, "benchmark", "item_id", "text"))
    assert any(n_hit for _, _, n_hit, _ in expected)
    assert collect_sorted(queries.benchmark_overlap(spark, folder)) == sort_rows(
        (doc_id, n_words, n_hit, len(items), digest(",".join(items)), n_hit > 0)
        for doc_id, n_words, n_hit, items in expected
    )


def test_repeated_passages(spark, folder, docs):
    expected = (
        (*counts, digest(" ".join(kept_words)))
        for *counts, kept_words in plain.passages(docs)
    )
    assert collect_sorted(queries.repeated_passages(spark, folder)) == sort_rows(
        expected
    )


def test_repeated_bytes(spark, folder, docs):
    expected = (
        (*counts, len(spans), digest(kept_bytes))
        for *counts, spans, kept_bytes in plain.byte_repeats(docs)
    )
    assert collect_sorted(queries.repeated_bytes(spark, folder)) == sort_rows(expected)


def test_language_model_scores(spark, folder, docs):
    expected = sort_rows(
        plain.tree_scores(
            docs, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2
        )
    )
    scores_df = queries.language_model_scores(spark, folder)
    actual = collect_sorted(
        scores_df,
        "doc_id",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )
    assert actual == [pytest.approx(row) for row in expected]
    assert (
        scores_df.where("held_out")
        .selectExpr("sum(score) > sum(base_score)")
        .first()[0]
    )


def test_quality_verdicts(spark, folder, docs):
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    expected = (
        (doc_id, *map(plain.quality_measures(text).get, columns))
        for doc_id, text in docs
    )
    assert collect_sorted(
        queries.quality_verdicts(spark, folder), "doc_id", *columns
    ) == sort_rows(expected)


def test_quality_verdicts_agree_with_labels(spark, data_folder):
    folder = data_folder("sf0.1")
    labelled_df = queries.quality_verdicts(spark, folder).join(
        queries.read_table(spark, folder, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        collect_sorted(labelled_df.where("NOT base_failed"), "quality", "kept")
    )
    assert confusion_matrix[1, False] < 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > confusion_matrix[0, True]


def test_token_counts(spark, folder, docs):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.COUNTING_TOKENIZER))
    counts = map(
        len,
        tokenizer.encode_batch([text for _, text in docs], add_special_tokens=False),
    )
    expected = (
        (doc_id, len(text.encode()), count, count > 1024)
        for (doc_id, text), count in zip(docs, counts)
    )
    assert collect_sorted(queries.token_counts(spark, folder)) == sort_rows(expected)


def test_near_duplicate_groups(spark, folder, docs):
    expected = (
        (doc_id, f"{fp:016x}", component_id)
        for doc_id, fp, component_id in plain.near_duplicates(docs)
    )
    assert collect_sorted(queries.near_duplicate_groups(spark, folder)) == sort_rows(
        expected
    )


def test_shard_assignment(spark, folder, docs):
    assignments_df = queries.shard_assignment(spark, folder)
    expected = (
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in docs
    )
    assert collect_sorted(
        assignments_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == sort_rows(expected)
    assignments_pdf = assignments_df.toPandas()
    shard_sizes = assignments_pdf.groupby("shard")["size"].sum()
    assert list(shard_sizes.index) == list(range(16))
    assert (shard_sizes - shard_sizes.mean()).abs().max() <= assignments_pdf[
        "size"
    ].max()
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments_pdf.groupby("shard")["slot"]
    )
    assert assignments_pdf.groupby("text_crc32")["shard"].nunique().max() == 1


def test_token_round_trip(spark, folder, docs):
    encoding = plain.library_encoding(resolve_tokenizer_path(queries.ENCODING_RANKS))
    encoded = ((doc_id, text, encoding.encode_ordinary(text)) for doc_id, text in docs)
    assert collect_sorted(queries.token_round_trip(spark, folder)) == sort_rows(
        (doc_id, len(ids), digest(struct.pack(f"<{len(ids)}I", *ids)), digest(text))
        for doc_id, text, ids in encoded
    )
