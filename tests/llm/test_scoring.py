"""Tests for the suffix-tree language model and the quality rules."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, lit

from hellometer.llm.quality import QualityThresholds, judge_quality
from hellometer.llm.suffix_tree import TreeGrowthConfig, score_texts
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

SCORE_COLUMNS = "doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"


def make_trigram_text(seed: int, num_phrases: int) -> str:
    """Generate random trigrams whose last word depends on the first word but not on the middle one."""
    return " ".join(
        random.Random(seed).choices(
            ["Up then down", "left then right", "in then out"], k=num_phrases
        )
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_scores_match_reference_implementation(spark, layout):
    docs = [
        *EDGE_CASE_DOCS,
        *(
            (20 + n, f"{make_trigram_text(n, n)} {random_text(n, 40, vocabulary=9)}")
            for n in range(40)
        ),
    ]
    growth_config = TreeGrowthConfig(min_count=3, min_divergence=1)
    scores_df = score_texts(
        make_docs_df(spark, docs),
        col("doc_id") % 4 == 1,
        growth_config,
        LAYOUTS[layout],
    )
    expected = plain.tree_scores(
        docs, lambda doc_id: doc_id is not None and doc_id % 4 == 1, growth_config
    )
    assert collect_sorted(scores_df, *SCORE_COLUMNS) == [
        pytest.approx(row) for row in sort_rows(expected)
    ]


def test_longer_contexts_improve_held_out_score_only_for_unshuffled_text(spark):
    words = make_trigram_text(1, 100).split()
    shuffled = " ".join(random.Random(1).sample(words, len(words)))
    docs_df = make_docs_df(
        spark, [(1, " ".join(words)), (2, shuffled), (3, make_trigram_text(3, 50_000))]
    )
    scores_by_depth = [
        dict(
            collect_sorted(
                score_texts(
                    docs_df, col("doc_id") < 3, TreeGrowthConfig(max_depth=depth)
                ),
                "doc_id",
                "score",
            )
        )
        for depth in (0, 1, 2)
    ]
    assert scores_by_depth[0][1] < scores_by_depth[1][1] < scores_by_depth[2][1] - 30
    assert (
        scores_by_depth[2][2]
        < scores_by_depth[0][2]
        == pytest.approx(scores_by_depth[0][1])
    )


def test_no_context_is_retained_when_words_are_independent(spark):
    scores_df = score_texts(
        make_docs_df(spark, [(1, random_text(1, 30_000, vocabulary=20))]),
        growth=TreeGrowthConfig(min_divergence=8),
    )
    assert collect_sorted(scores_df, "mean_depth", "score = base_score") == [(0, True)]


def test_scores_are_zero_without_training_rows(spark):
    scores_df = score_texts(make_docs_df(spark, [(1, "a b"), (2, None)]), lit(True))
    assert collect_sorted(scores_df, *SCORE_COLUMNS) == [
        (1, 3, 0, 0, 0, 0),
        (2, 1, 0, 0, 0, 0),
    ]


def test_quality_metrics_match_brute_force(spark):
    repetitive_docs = [
        (20, "a\n\n \n\n \na\na \na\r\né*\né*"),
        (21, f"{random_text(1, 9)} {random_text(2, 120_000)} {random_text(1, 9)}"),
    ]
    docs = [
        *EDGE_CASE_DOCS,
        *repetitive_docs,
        *make_overlapping_corpus(4),
        *((n, random_text(n, n, vocabulary=2)) for n in range(60)),
    ]
    expected = [
        (doc_id, *plain.quality_measures(text).values()) for doc_id, text in docs
    ]
    assert collect_sorted(
        judge_quality(make_docs_df(spark, docs)), "doc_id", *plain.quality_measures("")
    ) == sort_rows(expected)


def test_each_rule_rejects_only_beyond_its_threshold(spark):
    def make_filler(count: int, start: int = 0) -> str:
        return " ".join(f"filler{i:04d}" for i in range(start, start + count))

    nine_words = "a b c d e f g h i"
    reasons_by_text = {
        make_filler(20): [],
        make_filler(19): ["too_short"],
        None: ["too_short"],
        f"{nine_words} {make_filler(42)} {nine_words}": [],
        f"{nine_words} {make_filler(41)} {nine_words}": ["repeated_words"],
        f"{make_filler(5)} {make_filler(18, 5)} {make_filler(5)}": ["repeated_5grams"],
        "\n".join(f"{make_filler(2, 2 * i)}\nnavigation" for i in range(10)): [
            "repeated_lines"
        ],
        f"{make_filler(19)} {'#' * 10}": [],
        f"{make_filler(19)} {'#' * 11}": ["symbols"],
    }
    docs_df = make_docs_df(spark, enumerate(reasons_by_text))
    assert collect_sorted(
        judge_quality(docs_df), "text", "reasons", "kept"
    ) == sort_rows((*x, not x[1]) for x in reasons_by_text.items())
    lenient_thresholds = QualityThresholds(
        min_words=0,
        max_repeat_percent=100,
        max_ngram_shares={},
        max_line_share=1,
        max_symbol_share=1,
    )
    assert judge_quality(docs_df, lenient_thresholds).filter("NOT kept").isEmpty()
