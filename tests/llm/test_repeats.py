"""Tests for passage-level and byte-level substring deduplication."""

from __future__ import annotations

import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import GroupedData

from hellometer.llm import sorted_runs, substrings, suffix_array
from hellometer.llm.arrays import unpack_array
from hellometer.llm.bundles import DocumentBundles, PartitionLayout
from hellometer.llm.lookups import DistributedLookup
from hellometer.llm.substrings import remove_repeated_passages
from hellometer.llm.suffix_array import remove_repeated_bytes
from tests.llm import plain
from tests.llm.corpora import (
    LAYOUTS,
    EDGE_CASE_DOCS,
    make_overlapping_corpus,
    make_docs_df,
    sort_rows,
    random_text,
    collect_sorted,
)


def assert_passages_match(spark, docs, window=13, **kwargs):
    result = remove_repeated_passages(make_docs_df(spark, docs), window, **kwargs)
    rows = collect_sorted(result, "doc_id", "n_words", "n_removed", "kept_text")
    assert sort_rows(
        (*counts, plain.split_words(kept_text)) for *counts, kept_text in rows
    ) == sort_rows(plain.passages(docs, window))


def assert_bytes_match(spark, docs, length=200, **kwargs):
    result = remove_repeated_bytes(make_docs_df(spark, docs), length, **kwargs)
    assert collect_sorted(result.drop("text")) == sort_rows(
        plain.byte_repeats(docs, length)
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_passage_dedup_matches_brute_force_for_each_layout(spark, layout):
    assert_passages_match(
        spark, make_overlapping_corpus(1) + EDGE_CASE_DOCS, layout=LAYOUTS[layout]
    )


@pytest.mark.parametrize(("window", "first_length"), [(1, 4), (3, 4), (16, 2), (9, 4)])
def test_passage_dedup_handles_any_window_when_all_short_ngrams_repeat(
    spark, window, first_length
):
    docs = [(i, random_text(i, i, vocabulary=2)) for i in range(90)]
    assert_passages_match(spark, docs, window, first_length=first_length)


def test_removes_13_shared_words_but_not_12_and_preserves_remaining_text(spark):
    shared_words = random_text(1, 13).split()
    docs = [
        (1, " ".join(shared_words)),
        (2, " é\n\n" + "\t".join(shared_words) + "  end\n"),
        (3, " ".join(shared_words[1:])),
    ]
    result = remove_repeated_passages(make_docs_df(spark, docs))
    assert collect_sorted(result, "doc_id", "removed_spans", "kept_text") == [
        (1, [], docs[0][1]),
        (2, [(5, len(docs[1][1].encode()) - 4)], " é\n\nend\n"),
        (3, [], docs[2][1]),
    ]


def test_doubling_stops_early_when_no_candidates_remain(spark, monkeypatch):
    rounds, original_ask = [], DistributedLookup.ask
    monkeypatch.setattr(
        substrings.DistributedLookup,
        "ask",
        lambda *args: rounds.append(original_ask(*args)),
    )
    assert_passages_match(
        spark, [(i, f"a b c d e {random_text(i, 70)}") for i in (1, 2)], window=64
    )
    assert len(rounds) == 2


def test_texts_larger_than_a_bundle_are_fully_scanned(spark):
    docs = [
        (2, f"{random_text(1, 60_000)} {random_text(2, 50)}"),
        (1, f"{random_text(3, 60_000)} {random_text(2, 50)}"),
        (3, "x " * 40_000),
    ]
    assert_passages_match(
        spark, docs, layout=PartitionLayout(bundle_bytes=50_000, part_bytes=200_000)
    )
    assert_bytes_match(
        spark,
        [*docs, (4, "y" * 80_000)],
        layout=PartitionLayout(bundle_bytes=50_000, part_bytes=200_000),
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_byte_dedup_matches_brute_force_for_each_layout(spark, layout):
    assert_bytes_match(
        spark, make_overlapping_corpus(2) + EDGE_CASE_DOCS, layout=LAYOUTS[layout]
    )


@pytest.mark.parametrize("length", [8, 21, 50])
def test_byte_dedup_handles_any_length_when_all_seeds_repeat(spark, length):
    rng = random.Random(length)
    docs = [
        (i, "".join(rng.choices("ab", [length // 5, 1], k=3 * i))) for i in range(70)
    ]
    assert_bytes_match(spark, docs, length, layout=LAYOUTS["relayed"])


def test_keeps_199_shared_bytes_and_never_matches_across_document_boundaries(spark):
    text = random.Random(1).randbytes(300).hex()
    docs = [
        (1, text),
        (2, f"<{text[:200]}>"),
        (3, f"<{text[200:399]}>"),
        (4, text[400:500]),
        (5, text[500:]),
    ]
    docs.append((6, f"{text[400:500]}\n{text[500:]}"))
    spans = collect_sorted(
        remove_repeated_bytes(make_docs_df(spark, docs)).filter("n_removed > 0"),
        "doc_id",
        "removed_spans",
    )
    assert spans == [(1, [(0, 200)]), (2, [(1, 201)])]


def test_passage_in_every_document_does_not_skew_partitions(spark, monkeypatch):
    visit_results = []
    original_visit = DocumentBundles.visit
    monkeypatch.setattr(
        suffix_array.DocumentBundles,
        "visit",
        lambda *args: visit_results.append(original_visit(*args)) or visit_results[-1],
    )
    docs = [
        (
            i,
            f"{random_text(i, 25)} {random_text(10_000, 60)} {random_text(5_000 + i, 25)}",
        )
        for i in range(1_500)
    ]
    assert_bytes_match(spark, docs, layout=PartitionLayout(part_bytes=10_000))
    partition_sizes = {}
    for block in visit_results[1].collect():
        partition_sizes[block.part] = (
            partition_sizes.get(block.part, 0)
            + len(unpack_array(bytes(block.run[0]))) // 5
        )
    assert max(partition_sizes.values()) < len(docs) / 4


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_shuffle_group_size_stays_bounded_for_large_corpus(spark, monkeypatch, remove):
    original_apply = GroupedData.applyInArrow

    def apply_with_size_limit(grouped, func, schema):
        def check_size_and_apply(blocks):
            if blocks.nbytes > 60_000:
                raise MemoryError(f"a receiver got {blocks.nbytes} bytes")
            return func(blocks)

        return original_apply(grouped, check_size_and_apply, schema)

    monkeypatch.setattr(GroupedData, "applyInArrow", apply_with_size_limit)
    docs_df = make_docs_df(spark, [(i, random_text(i, 100)) for i in range(1_500)])
    assert (
        remove(
            docs_df,
            layout=PartitionLayout(bundle_bytes=4_000, part_bytes=10_000, fan_out=5),
        ).count()
        == 1_500
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.text("a\0", max_size=9).map(str.encode), max_size=7).map(sorted),
        max_size=9,
    )
)
def test_merging_front_coded_runs_returns_sorted_order_and_lcp_array(runs):
    strings, lcps = [], []
    for run in runs:
        run_lcps = sorted_runs.compute_lcp_array(run)
        strings += sorted_runs.front_decode(
            sorted_runs.front_encode(run, run_lcps), run_lcps, map(len, run)
        )
        lcps += run_lcps
    order, merged_lcps = sorted_runs.merge_runs(
        strings, lcps, [len(run) for run in runs]
    )
    expected = sorted(string for run in runs for string in run)
    assert [strings[i] for i in order] == expected and len(set(order)) == len(order)
    assert merged_lcps == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *expected], expected)
    ]


def test_loser_tree_skips_known_common_prefixes(monkeypatch):
    runs = [
        [b"x" * 100 + bytes([run + 4 * step]) for step in range(20)] for run in range(4)
    ]
    lcps = [length for run in runs for length in sorted_runs.compute_lcp_array(run)]
    start_offsets = []
    original_common_prefix = sorted_runs.common_prefix

    def spy_common_prefix(left: bytes, right: bytes, known: int = 0) -> int:
        start_offsets.append(known)
        return original_common_prefix(left, right, known)

    monkeypatch.setattr(sorted_runs, "common_prefix", spy_common_prefix)
    sorted_runs.merge_runs([string for run in runs for string in run], lcps, [20] * 4)
    assert start_offsets[:3] == [0, 0, 0] and set(start_offsets[3:]) == {100}


def test_bundles_round_trip_any_column_type_in_non_utc_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    docs_df = session.sql(
        """SELECT 1 AS doc_id, 'a' AS text, timestamp_seconds(5) AS seen, array(struct(timestamp_seconds(6))) AS log,
        map('k', 1.5) AS weights, NULL AS nothing, X'FF' AS raw, INTERVAL 1 DAY AS age, parse_json('[1]') AS extra"""
    )
    assert (
        remove_repeated_bytes(docs_df).select(docs_df.columns).toJSON().collect()
        == docs_df.toJSON().collect()
    )
