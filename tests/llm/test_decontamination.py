from __future__ import annotations

import re

import pytest

from hellometer.llm.decontamination import find_contamination
from hellometer.operators import joins
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    make_overlapping_corpus,
    make_docs_df,
    sort_rows,
    random_text,
    collect_sorted,
)


def assert_matches_brute_force(spark, docs, items, window=10):
    result = find_contamination(
        make_docs_df(spark, docs), make_docs_df(spark, items, "item_id"), window
    )
    assert collect_sorted(result, "doc_id", "n_words", "n_hit", "items") == sort_rows(
        plain.contamination(docs, items, window)
    )


@pytest.mark.parametrize("max_broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_matches_brute_force_with_and_without_broadcast(
    spark, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    corpus = make_overlapping_corpus(3)
    short_items = [
        (9, "ONE!"),
        (10, "ab, ab-ab"),
        (11, "àé"),
        (12, "ÀÉ"),
        (13, random_text(3, 7)),
        (None, random_text(5, 12)),
    ]
    items = [
        *corpus[:6],
        *corpus[:2],
        *short_items,
        (14, None),
        (15, "?!"),
        (100, "one"),
    ]
    assert_matches_brute_force(spark, corpus[6:] + EDGE_CASE_DOCS, items)


def test_windows_with_reordered_shingles_do_not_match(spark):
    docs = [(i, random_text(i, i, vocabulary=2)) for i in range(60)]
    assert_matches_brute_force(
        spark, docs, [(i, random_text(100 + i, i, 2)) for i in range(6, 14)]
    )


def test_finds_match_at_end_of_long_text_without_python_udfs(spark, capsys):
    docs_df = make_docs_df(
        spark,
        [
            (1, f"{random_text(1, 100_000)} {random_text(2, 11).replace('w', 'W')}."),
            (2, random_text(2, 9)),
        ],
    )
    result = find_contamination(
        docs_df, make_docs_df(spark, [(7, random_text(2, 30))], "item_id")
    )
    actual = collect_sorted(result, "doc_id", "n_hit", "matches", "contaminated")
    assert actual == [
        (1, 11, [(100_000, 100_010), (100_001, 100_011)], True),
        (2, 0, [], False),
    ]
    result.explain()
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", capsys.readouterr().out)


def test_empty_benchmark_flags_no_documents(spark):
    assert_matches_brute_force(spark, EDGE_CASE_DOCS, [])
