"""Repetition-based quality filters that measure how much of a text is covered by duplicate n-grams and lines."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, size, try_divide, when

from hellometer.llm.arrays import (
    TextBuffer,
    WordSpans,
    bounds_of,
    combine_hashes,
    segment_sums,
)
from hellometer.llm.batches import map_text_batches

# Characters that are common in markup and spam but rare in prose.
SYMBOLS = b"#*$%&|<>"

_BATCH_BYTES = 1 << 19
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "dup_line_chars",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityThresholds:
    """Quality filter thresholds. A value exactly at a threshold passes. Shares are fractions of ``word_chars``."""

    min_words: int = 20
    # Maximum percentage of words in repeated windows of ``repeat_window`` words.
    repeat_window: int = 8
    max_repeat_percent: int = 30
    # Maximum share in duplicate n-grams, by n-gram length. Short n-grams repeat by chance in long texts.
    max_ngram_shares: Mapping[int, float] = field(
        default_factory=lambda: {3: 0.5, 5: 0.35, 7: 0.3, 10: 0.25}
    )
    max_line_share: float = 0.2
    max_symbol_share: float = 0.05


def judge_quality(
    docs: DataFrame, rules: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Add quality metrics, a ``kept`` flag and the rejection ``reasons`` for each text.

    Words are split on ASCII whitespace and compared without normalization. The added metrics are:

        n_words, word_chars    number of words, and of code points in them
        n_symbols              number of characters in ``SYMBOLS``
        n_dup_lines            non-blank lines that duplicate an earlier line, and their ``dup_line_chars``
        n_repeat_words         words in windows that occur more than once, including the first occurrence
        dup_<n>gram_chars      code points of the words in repeated n-grams, for each length in ``rules``
        base_failed            whether the text has too few words or too many repeated words

    Rows are evaluated independently, so ids and duplicate rows have no effect. A null or empty text has zero
    counts and is rejected as too short.
    """
    coverage = {length: f"dup_{length}gram_chars" for length in rules.max_ngram_shares}
    fields = ", ".join(
        f"{name} long" for name in (*_METRIC_COLUMNS, *coverage.values())
    )
    metrics_df = map_text_batches(
        docs,
        partial(_compute_metrics, window=rules.repeat_window, coverage=coverage),
        fields,
        _BATCH_BYTES,
    )

    share_thresholds = {
        **{
            f"repeated_{n}grams": (coverage[n], share)
            for n, share in rules.max_ngram_shares.items()
        },
        "repeated_lines": ("dup_line_chars", rules.max_line_share),
        "symbols": ("n_symbols", rules.max_symbol_share),
    }
    violations = {
        "too_short": col("n_words") < rules.min_words,
        "repeated_words": 100 * col("n_repeat_words")
        > rules.max_repeat_percent * col("n_words"),
        **{
            reason: try_divide(name, "word_chars") > share
            for reason, (name, share) in share_thresholds.items()
        },
    }
    reasons = array_compact(
        array(*(when(condition, reason) for reason, condition in violations.items()))
    )
    base_failed = violations["too_short"] | violations["repeated_words"]
    return metrics_df.withColumns(
        {"base_failed": base_failed, "reasons": reasons, "kept": size(reasons) == 0}
    )


def _compute_metrics(
    column: pa.Array, window: int, coverage: Mapping[int, str]
) -> dict:
    texts = TextBuffer(column)
    words = texts.words()
    continuation_word_indices = (
        np.searchsorted(
            words.starts, np.flatnonzero(texts.data & 0xC0 == 0x80), "right"
        )
        - 1
    )
    char_offsets = bounds_of(
        words.ends
        - words.starts
        - np.bincount(continuation_word_indices, minlength=len(words.starts))
    )
    symbol_positions = np.flatnonzero(
        np.logical_or.reduce([texts.data == symbol for symbol in SYMBOLS])
    )

    def sum_per_text(start_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        return segment_sums(values, np.searchsorted(start_indices, words.bounds))

    ngram_spans = dict(
        _find_repeated_ngrams(words, min([window, *coverage]), max([window, *coverage]))
    )
    line_spans = _find_duplicate_lines(words)
    return {
        "n_words": words.counts,
        "word_chars": np.diff(char_offsets[words.bounds]),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, texts.bounds)),
        "n_dup_lines": sum_per_text(line_spans[0], np.ones_like(line_spans[0])),
        "dup_line_chars": sum_per_text(
            line_spans[0], char_offsets[line_spans[1]] - char_offsets[line_spans[0]]
        ),
        "n_repeat_words": sum_per_text(
            ngram_spans[window][0], ngram_spans[window][1] - ngram_spans[window][0]
        ),
        **{
            name: sum_per_text(
                ngram_spans[n][0],
                char_offsets[ngram_spans[n][1]] - char_offsets[ngram_spans[n][0]],
            )
            for n, name in coverage.items()
        },
    }


def _find_repeated_ngrams(
    words: WordSpans, min_length: int, max_length: int
) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
    """Yield, for each length, disjoint word ranges covering the n-grams that repeat within a text.

    Hashes are extended one word at a time, and only where the shorter n-gram repeats.
    """
    starts, hashes = words.windows(min_length)
    hashes = combine_hashes(hashes, words.text_of[starts].astype(np.uint64))
    for length in range(min_length, max_length + 1):
        _, group_ids, counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        is_repeated = counts[group_ids] > 1
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
        yield length, (
            starts,
            np.minimum(starts + length, np.append(starts, len(words.starts))[1:]),
        )
        can_extend = starts + length < words.bounds[words.text_of[starts] + 1]
        starts = starts[can_extend]
        hashes = combine_hashes(hashes[can_extend], words.hashes[starts + length])


def _find_duplicate_lines(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return the word ranges of non-blank lines that duplicate an earlier line in the same text."""
    texts = words.texts
    ends = np.flatnonzero(texts.data == ord("\n"))
    starts = np.append(0, ends[:-1] + 1)
    hashes = combine_hashes(
        texts.hashes(starts, ends), texts.text_at(starts).astype(np.uint64)
    )
    start_indices = np.searchsorted(words.starts, starts)
    end_indices = np.searchsorted(words.starts, ends)
    is_duplicate = end_indices > start_indices
    is_duplicate[np.unique(hashes, return_index=True)[1]] = False
    return start_indices[is_duplicate], end_indices[is_duplicate]
