"""Substring deduplication by prefix doubling: remove passages that also occur in an earlier document.

A window of words can repeat only if every shorter window inside it repeats. Short windows are therefore counted
first, and only the repeated ones are paired into windows of twice the length, identified by the hashes of their
two halves (Karp, Miller and Rosenberg, 1972). Doubling stops when no candidates remain or at the target window
length, since every longer repeat is covered by its windows of that length.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hellometer.llm.arrays import (
    SPANS_TYPE,
    HashGroups,
    TextBuffer,
    combine_hashes,
    merge_spans,
    segment_sums,
)
from hellometer.llm.bundles import DocumentBundles, PartitionLayout
from hellometer.llm.lookups import (
    DistributedLookup,
    LookupRequest,
    LookupSpec,
    get_response_values,
)

_LOOKUP_SPECS = {
    "repeated": LookupSpec(conclude=lambda totals: totals[0] > 1),
    "first_document": LookupSpec(np.minimum),
}

# Number of hash bits used to prefilter candidates, in addition to those that select the partition. A false positive
# only keeps a candidate for one more level.
_PREFILTER_BITS = 28


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    first_length: int = 4,
    layout: PartitionLayout = PartitionLayout(),
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Adds ``n_words``, ``n_removed``, ``removed_spans`` (half-open byte ranges) and ``kept_text``. Words are split on
    ASCII whitespace and compared by 64-bit hash, without normalization. Each word is removed with its trailing
    whitespace; the rest of the text is unchanged. Duplicates are detected on the input, not on the remaining text.

    Null text has no words and yields an empty ``kept_text``. Repeats within a document, or across rows with the same
    id, are kept. Null ids are unordered, so those rows are left intact and never cause removals from other rows.
    """
    if window < 1 or first_length < 2:
        raise ValueError("window must be at least 1 and first_length at least 2")
    lengths = [min(first_length, window)]
    while lengths[-1] < window:
        lengths.append(min(2 * lengths[-1], window))

    bundles = DocumentBundles.of(docs, layout)
    unused_bits = max(64 - _PREFILTER_BITS - bundles.hops[-1].bit_length(), 0)
    search = partial(_PrefixDoublingSearch, lengths=lengths, unused_bits=unused_bits)
    lookups = DistributedLookup(bundles, _LOOKUP_SPECS)
    for length in lengths:
        lookups.ask(lambda documents, responses: search(documents, responses).questions)
        if length < window and lookups.tally("repeated", length)[0] == 0:
            break
    result_schema = (
        f"n_words long, n_removed long, removed_spans {SPANS_TYPE}, kept_text string"
    )
    return bundles.with_results(
        lambda documents, responses: search(documents, responses).cut(),
        result_schema,
        lookups.replies,
    )


class _PrefixDoublingSearch:
    """Prefix doubling over one bundle's word windows, advanced as far as the available lookup responses allow."""

    def __init__(
        self,
        documents: pa.Table,
        responses: pa.Table | None,
        lengths: Sequence[int],
        unused_bits: int,
    ) -> None:
        self.words = TextBuffer(documents["text"]).words()
        self.window = lengths[-1]
        self.questions: list[LookupRequest] = []
        self.copied = np.empty(0, np.int64)

        window_starts, hashes = self.words.windows(lengths[0])
        for length, next_length in zip(lengths, lengths[1:]):
            groups = HashGroups(hashes >> unused_bits << unused_bits)
            is_repeated = get_response_values(responses, "repeated", length)
            if is_repeated is None:
                self.questions.append(
                    LookupRequest(
                        "repeated", length, groups.keys, [np.minimum(groups.sizes, 2)]
                    )
                )
                return
            candidate_indices = np.flatnonzero(groups.spread(is_repeated.astype(bool)))
            window_starts, hashes = _extend_windows(
                window_starts[candidate_indices],
                hashes[candidate_indices],
                next_length - length,
            )

        doc_ids = documents["doc_id"].cast(pa.int64())
        has_doc_id = doc_ids.is_valid().to_numpy()[self.words.text_of[window_starts]]
        window_starts = window_starts[has_doc_id]
        hashes = hashes[has_doc_id]
        window_doc_ids = doc_ids.fill_null(0).to_numpy()[
            self.words.text_of[window_starts]
        ]
        groups = HashGroups(hashes)
        min_doc_ids = get_response_values(responses, "first_document", self.window)
        if min_doc_ids is None:
            min_doc_ids = np.minimum.reduceat(
                window_doc_ids[groups.order], groups.firsts
            )
            self.questions.append(
                LookupRequest("first_document", self.window, groups.keys, [min_doc_ids])
            )
        else:
            self.copied = window_starts[groups.spread(min_doc_ids) < window_doc_ids]

    def cut(self) -> dict:
        words, texts = self.words, self.words.texts
        next_word_starts = np.append(words.starts, len(texts.data))[
            self.copied + self.window
        ]
        window_ends = np.minimum(
            next_word_starts, texts.ends[words.text_of[self.copied]]
        )
        starts, ends = merge_spans(words.starts[self.copied], window_ends)
        removed_counts = np.searchsorted(words.starts, ends) - np.searchsorted(
            words.starts, starts
        )
        return {
            "n_words": words.counts,
            "n_removed": segment_sums(
                removed_counts, np.searchsorted(starts, texts.bounds)
            ),
            "removed_spans": texts.spans(starts, ends),
            "kept_text": texts.without(starts, ends).view(pa.string()),
        }


def _extend_windows(
    window_starts: np.ndarray, hashes: np.ndarray, step: int
) -> tuple[np.ndarray, np.ndarray]:
    """Extend windows by ``step`` words, keeping only those followed by ``step`` consecutive candidate windows."""
    left_indices = np.flatnonzero(window_starts[step:] - window_starts[:-step] == step)
    return window_starts[left_indices], combine_hashes(
        hashes[left_indices], hashes[left_indices + step]
    )
