"""Text scoring with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Each tree node is a context: the preceding few tokens. The root predicts the next token from add-one smoothed unigram
counts. A longer context is smoothed by interpolating its own frequencies with the prediction of its longest retained
suffix, and is retained only if the result diverges enough from that prediction. The criterion is Kullback-Leibler
divergence, weighted by the context's count. It uses a leave-one-out estimate, because the plug-in estimate would
retain every context whose next tokens are merely rare.

The tree grows by one level per round, using counts over the whole training corpus. It is never collected in one
place: each bundle looks up only the nodes that its own tokens visit.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from hellometer.llm.arrays import (
    GOLDEN_RATIO_64,
    HashGroups,
    TextBuffer,
    bounds_of,
    combine_hashes,
    segment_sums,
)
from hellometer.llm.bundles import DocumentBundles, PartitionLayout
from hellometer.llm.lookups import (
    DistributedLookup,
    LookupRequest,
    LookupSpec,
    get_response_values,
)

# Candidate weights for a context's own frequencies. A weight of 0 means the context is pruned.
INTERPOLATION_WEIGHTS = np.array([0, 0.05, 0.3, 0.8])

# Divergences are quantized to integers so that summation order cannot change the tree.
_STEPS_PER_NAT = 256
_END_TOKEN_HASH = GOLDEN_RATIO_64


@dataclass(frozen=True)
class TreeGrowthConfig:
    """Thresholds that control which contexts the tree retains."""

    # Maximum context length, in tokens.
    max_depth: int = 3
    # Minimum number of training occurrences for a context to be evaluated.
    min_count: int = 16
    # Minimum divergence of a context from its suffix, in nats, summed over those occurrences.
    min_divergence: float = 3.0

    def __post_init__(self) -> None:
        if self.max_depth < 0 or self.min_count < 2:
            raise ValueError("max_depth must be at least 0 and min_count at least 2")


def score_texts(
    docs: DataFrame,
    held_out: Column | None = None,
    growth: TreeGrowthConfig = TreeGrowthConfig(),
    layout: PartitionLayout = PartitionLayout(),
) -> DataFrame:
    """Train a tree on the rows where ``held_out`` is not true, then score every row.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Tokens are compared by
    64-bit hash. Adds ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` and ``score`` (the text's log10 probability under the root alone and under the full tree), and
    ``mean_depth`` (the mean length of the contexts used). All out-of-vocabulary words count as a single outcome.

    A null or empty text consists of the end token only. IDs are ignored and training rows are not deduplicated.
    If there are no training rows, all scores are 0.
    """
    is_held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    bundles = DocumentBundles.of(docs.withColumn("held_out", is_held_out), layout)
    weight_spec = LookupSpec(
        conclude=partial(
            _select_best_weights, threshold=growth.min_divergence * _STEPS_PER_NAT
        )
    )
    lookups = DistributedLookup(bundles, {"count": LookupSpec(), "weight": weight_spec})

    def build_requests(
        documents: pa.Table, responses: pa.Table | None, outcomes: int
    ) -> list[LookupRequest]:
        return _TreeTraversal(documents, responses, growth, outcomes).questions

    lookups.ask(partial(build_requests, outcomes=1))
    vocab_size, train_tokens = lookups.tally("count", 0)
    outcomes = train_tokens + vocab_size + 1
    # Each round counts next tokens for one level's contexts and evaluates the previous level's contexts.
    for _ in range(growth.max_depth + 1 if growth.max_depth else 0):
        lookups.ask(partial(build_requests, outcomes=outcomes))

    def compute_scores(documents: pa.Table, responses: pa.Table) -> dict:
        traversal = _TreeTraversal(documents, responses, growth, outcomes)
        lengths = np.diff(traversal.bounds)
        starts = traversal.bounds[:-1]
        frequencies, (probabilities, depths) = (
            traversal.frequencies,
            traversal.predict(),
        )
        return {
            "n_tokens": lengths,
            "n_known": segment_sums(frequencies > 0, traversal.bounds),
            "train_tokens": np.full(len(lengths), train_tokens),
            "base_score": np.add.reduceat(
                np.log10((frequencies + 1) / outcomes), starts
            ),
            "score": np.add.reduceat(np.log10(probabilities), starts),
            "mean_depth": segment_sums(depths, traversal.bounds) / lengths,
        }

    result_schema = "n_tokens long, n_known long, train_tokens long, base_score double, score double, mean_depth double"
    return bundles.with_results(compute_scores, result_schema, lookups.replies)


def _select_best_weights(divergences: np.ndarray, threshold: float) -> np.ndarray:
    return np.where(
        divergences.max(axis=0) >= threshold, divergences.argmax(axis=0) + 1, 0
    )


class _TreeLevel(NamedTuple):
    """Positions of the tokens that follow a frequent context of a given length, grouped by (context, token) n-gram."""

    places: np.ndarray
    # Per position: the training count of the (context, token) n-gram, and the context's index.
    seen: np.ndarray
    context_of: np.ndarray
    # Per context: its training count, and the index of its selected interpolation weight.
    totals: np.ndarray
    choices: np.ndarray | None

    def own_share(self, rows: np.ndarray, left_out: int) -> np.ndarray:
        return (self.seen.take(rows) - left_out) / (self.totals - left_out).take(
            self.context_of.take(rows)
        )


class _TreeTraversal:
    """Traverses the tree for one bundle's tokens, as deep as the lookup responses received so far allow."""

    def __init__(
        self,
        documents: pa.Table,
        responses: pa.Table | None,
        growth: TreeGrowthConfig,
        outcomes: int,
    ) -> None:
        words = TextBuffer(documents["text"], lower=True).words()
        tokens = np.insert(words.hashes, words.bounds[1:], _END_TOKEN_HASH)
        self.bounds = bounds_of(words.counts + 1)
        self.questions: list[LookupRequest] = []
        self._training = np.repeat(~documents["held_out"].to_numpy(), words.counts + 1)
        self._replies = responses
        self._outcomes = outcomes
        self._levels: list[_TreeLevel] = []

        self._root = ngrams = HashGroups(tokens)
        positions = ngrams.order.astype(np.int32)
        self._root_counts = counts = self._counts(0, ngrams, positions)
        for depth in range(1, growth.max_depth + 1):
            if counts is None:
                return
            # Frequent n-grams become contexts for the next token. A single end token doubles as the start-of-text
            # context, which has the same count; longer contexts never cross it.
            frequent = np.flatnonzero(counts >= growth.min_count)
            if depth > 1:
                frequent = frequent[
                    tokens[positions[ngrams.firsts[frequent]]] != _END_TOKEN_HASH
                ]
            contexts = ngrams.keys.take(frequent)
            totals = counts.take(frequent)
            sizes = ngrams.sizes.take(frequent)
            context_ids = np.arange(len(frequent), dtype=np.int32).repeat(sizes)
            offsets = ngrams.firsts.take(frequent) - bounds_of(sizes)[:-1]
            positions = (
                positions.take(offsets.take(context_ids) + np.arange(len(context_ids)))
                + 1
            )
            positions[positions == len(tokens)] = 0

            ngrams = HashGroups(
                combine_hashes(contexts.take(context_ids), tokens.take(positions))
            )
            positions = positions.take(ngrams.order)
            counts = self._counts(depth, ngrams, positions)
            if counts is not None:
                weight_indices = get_response_values(responses, "weight", depth)
                level = _TreeLevel(
                    positions,
                    counts.repeat(ngrams.sizes),
                    context_ids.take(ngrams.order),
                    totals,
                    weight_indices,
                )
                if weight_indices is None:
                    self.questions.append(
                        LookupRequest(
                            "weight", depth, contexts, self._divergences(level)
                        )
                    )
                else:
                    self._levels.append(level)

    @cached_property
    def frequencies(self) -> np.ndarray:
        """The count of each token in the training corpus."""
        return self._root.spread(self._root_counts)

    def predict(
        self, mask: np.ndarray | None = None, left_out: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's probability and context depth. Tokens excluded by ``mask`` use the root only."""
        probabilities = (self.frequencies + (1 - left_out)) / max(
            self._outcomes - left_out, 1
        )
        depths = np.zeros(len(probabilities), np.int16)
        for depth, level in enumerate(self._levels, start=1):
            retained = (level.choices > 0).take(level.context_of)
            rows = np.flatnonzero(
                retained if mask is None else retained & mask.take(level.places)
            )
            positions = level.places.take(rows).astype(np.intp)
            weights = INTERPOLATION_WEIGHTS[level.choices].take(
                level.context_of.take(rows)
            )
            backoff_probs = probabilities.take(positions)
            probabilities[positions] = backoff_probs + weights * (
                level.own_share(rows, left_out) - backoff_probs
            )
            depths[positions] = depth
        return probabilities, depths

    def _divergences(self, level: _TreeLevel) -> list[np.ndarray]:
        """Return this bundle's contribution to each context's divergence from its suffix, per candidate weight."""
        rows = np.flatnonzero(self._training.take(level.places))
        positions = level.places[rows]
        context_ids = level.context_of[rows]
        mask = np.zeros(len(self._training), bool)
        mask[positions] = True
        relative_diff = (
            level.own_share(rows, left_out=1)
            / self.predict(mask, left_out=1)[0].take(positions)
            - 1
        )
        gains = (
            np.rint(np.log1p(weight * relative_diff) * _STEPS_PER_NAT)
            for weight in INTERPOLATION_WEIGHTS[1:]
        )
        return [np.bincount(context_ids, gain, len(level.totals)) for gain in gains]

    def _counts(
        self, depth: int, ngrams: HashGroups, positions: np.ndarray
    ) -> np.ndarray | None:
        """Return each n-gram's training count, or queue a lookup request and return None if it is not yet available."""
        counts = get_response_values(self._replies, "count", depth)
        if counts is None:
            local_counts = segment_sums(
                self._training.take(positions), np.append(ngrams.firsts, len(positions))
            )
            self.questions.append(
                LookupRequest("count", depth, ngrams.keys, [local_counts])
            )
        return counts
