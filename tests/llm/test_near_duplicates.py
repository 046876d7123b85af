from __future__ import annotations

import random
from itertools import combinations

import pytest

from hellometer.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    find_hamming_pairs,
)
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    make_docs_df,
    sort_rows,
    random_text,
    collect_sorted,
)


def make_near_duplicate_chain(num_docs: int) -> list[tuple[int, str]]:
    """Generate texts that each differ from the previous one by a word, so the ends are only transitively connected."""
    words = random_text(9, 900).split()
    return [
        (100 + num_docs - edits, " ".join(["new"] * edits + words[edits:]))
        for edits in range(num_docs)
    ]


@pytest.mark.parametrize(("width", "distance"), [(3, 2), (1, 5)])
def test_groups_match_brute_force(spark, width, distance):
    docs = [
        *EDGE_CASE_DOCS,
        *make_near_duplicate_chain(30),
        (50, random_text(1, 40_000)),
        (51, "two words"),
        (52, "TWO\nWords"),
    ]
    groups_df = group_near_duplicates(make_docs_df(spark, docs), width, distance)
    expected = [
        (doc_id, f"{fp:016x}", component_id)
        for doc_id, fp, component_id in plain.near_duplicates(docs, width, distance)
    ]
    assert collect_sorted(
        groups_df, "doc_id", "format_string('%016x', fingerprint)", "component_id"
    ) == sort_rows(expected)
    assert len({fp for _, fp, _ in expected}) > len(
        {component_id for _, _, component_id in expected}
    )


@pytest.mark.parametrize(
    ("distance", "segments", "max_cell"),
    [(0, 2, 256), (2, 2, 256), (3, 3, 256), (2, 2, 32)],
)
def test_finds_all_pairs_when_many_fingerprints_share_a_segment(
    spark, distance, segments, max_cell
):
    rng = random.Random(distance)
    bit_positions = [0, 3, 7, 12, 18, 25, 30, 31, 32, 47, 63]
    centres = [0, -1, rng.getrandbits(63)]
    flip_masks = [
        sum(
            1 << pos
            for pos in bit_positions
            if rng.random() < (0.5 if pos < 32 else 0.1)
        )
        for _ in range(300)
    ]
    fingerprints = sorted(
        {
            centre ^ (mask - (mask >> 63 << 64))
            for centre in centres
            for mask in flip_masks
        }
    )
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint long"
    ).coalesce(2)
    pairs = combinations(fingerprints, 2)
    expected = [
        (left, right)
        for left, right in pairs
        if ((left ^ right) % 2**64).bit_count() <= distance
    ]
    assert collect_sorted(
        find_hamming_pairs(fingerprints_df, distance, segments, max_cell)
    ) == sort_rows(expected)


def test_keeps_exactly_one_row_per_group(spark):
    duplicates = [
        (doc_id, random_text(1, 50)) for doc_id in (None, 7, 3, 3, *range(10, 400))
    ]
    docs = [
        *duplicates,
        (None, random_text(2, 50)),
        (None, random_text(2, 50)),
        (3, random_text(3, 50)),
        (5, None),
        (6, ""),
    ]
    expected = [
        (3, random_text(1, 50)),
        (None, random_text(2, 50)),
        (3, random_text(3, 50)),
        (5, None),
    ]
    assert collect_sorted(drop_near_duplicates(make_docs_df(spark, docs))) == sort_rows(
        expected
    )
