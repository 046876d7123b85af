"""Brute-force reference implementations of the operators, over lists of (doc_id, text)."""

from __future__ import annotations

import base64
import math
import re
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from pathlib import Path

import tiktoken
import xxhash

from hellometer.llm.pretokens import SPLIT_PATTERN
from hellometer.llm.suffix_tree import INTERPOLATION_WEIGHTS, TreeGrowthConfig


def digest(content: str | bytes) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(sequence, length: int) -> list:
    sequence = sequence if isinstance(sequence, bytes) else tuple(sequence)
    return [
        sequence[start : start + length] for start in range(len(sequence) - length + 1)
    ]


def covered_positions(sequence, length: int, predicate) -> set[int]:
    """Return the positions covered by n-grams of the given length that satisfy ``predicate``."""
    starts = (
        start
        for start, ngram in enumerate(sliding_windows(sequence, length))
        if predicate(ngram)
    )
    positions, prev_end = set(), 0
    for start in starts:
        positions.update(range(max(start, prev_end), start + length))
        prev_end = start + length
    return positions


def contamination(docs, items, window: int = 10) -> list[tuple]:
    """Return (doc_id, n_words, n_hit, items) for each document."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in sliding_windows(
            tokenize(text), min(window, len(tokenize(text))) or 1
        ):
            items_by_ngram[ngram].add(item_id)
    lengths, rows = set(map(len, items_by_ngram)), []
    for doc_id, text in docs:
        words = tokenize(text)
        hit_positions = {
            pos
            for length in lengths
            for pos in covered_positions(words, length, items_by_ngram.__contains__)
        }
        matched_items = {
            item
            for length in lengths
            for ngram in sliding_windows(words, length)
            for item in items_by_ngram.get(ngram, ())
        }
        rows.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(str(item) for item in matched_items - {None}),
            )
        )
    return rows


def passages(docs, window: int = 13) -> list[tuple]:
    """Return (doc_id, n_words, n_removed, kept words) for each document."""
    min_doc_id = {}
    for doc_id, text in sorted(
        (doc for doc in docs if doc[0] is not None), key=lambda doc: -doc[0]
    ):
        min_doc_id.update(
            dict.fromkeys(sliding_windows(split_words(text), window), doc_id)
        )
    rows = []
    for doc_id, text in docs:
        words = split_words(text)
        removed = (
            set()
            if doc_id is None
            else covered_positions(
                words, window, lambda ngram: min_doc_id[ngram] < doc_id
            )
        )
        rows.append(
            (
                doc_id,
                len(words),
                len(removed),
                [word for pos, word in enumerate(words) if pos not in removed],
            )
        )
    return rows


def byte_repeats(docs, length: int = 200) -> list[tuple]:
    """Return (doc_id, n_bytes, n_removed, spans, kept bytes) for each document."""
    contents = [(text or "").encode() for _, text in docs]
    counts = Counter(
        ngram for content in contents for ngram in sliding_windows(content, length)
    )
    rows = []
    for (doc_id, _), content in zip(docs, contents):
        removed = covered_positions(content, length, lambda ngram: counts[ngram] > 1)
        starts = sorted(pos for pos in removed if pos - 1 not in removed)
        ends = sorted(pos + 1 for pos in removed if pos + 1 not in removed)
        kept_bytes = bytes(
            byte for pos, byte in enumerate(content) if pos not in removed
        )
        rows.append(
            (doc_id, len(content), len(removed), list(zip(starts, ends)), kept_bytes)
        )
    return rows


def repeated_positions(words, length: int) -> set[int]:
    counts = Counter(sliding_windows(words, length))
    return covered_positions(words, length, lambda ngram: counts[ngram] > 1)


def quality_measures(text: str | None) -> dict:
    words = split_words(text)
    line_counts = Counter(
        line for line in (text or "").split("\n") if split_words(line)
    )
    n_repeat_words = len(repeated_positions(words, 8))
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": line_counts.total() - len(line_counts),
        "dup_line_chars": sum(
            (count - 1) * len("".join(split_words(line)))
            for line, count in line_counts.items()
        ),
        "n_repeat_words": n_repeat_words,
        **{
            f"dup_{n}gram_chars": sum(
                len(words[pos]) for pos in repeated_positions(words, n)
            )
            for n in (3, 5, 7, 10)
        },
        "base_failed": len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
    }


def fingerprint(text: str | None, width: int = 3) -> int:
    words = split_words(ascii_lower(text))
    shingles = sliding_windows(words, min(width, len(words)) or 1)
    hash_bits = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return sum(
        1 << 63 - pos
        for pos, votes in enumerate(zip(*hash_bits))
        if 2 * votes.count("1") > len(hash_bits)
    )


def near_duplicates(docs, width: int = 3, max_distance: int = 2) -> list[tuple]:
    """Return (doc_id, fingerprint, component_id) for each document."""
    fingerprints = [fingerprint(text, width) for _, text in docs]
    components = {fp: {fp} for fp in fingerprints}
    for left in components:
        for right in components:
            if (left ^ right).bit_count() <= max_distance and components[
                left
            ] is not components[right]:
                merged = components[left] | components[right]
                components.update(dict.fromkeys(merged, merged))
    docs_with_id = [
        (doc_id, fp)
        for (doc_id, _), fp in zip(docs, fingerprints)
        if doc_id is not None
    ]
    return [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in docs_with_id
                    if other_fp in components[fp]
                ),
                default=None,
            ),
        )
        for (doc_id, _), fp in zip(docs, fingerprints)
    ]


def tree_scores(
    docs, is_held_out, config: TreeGrowthConfig = TreeGrowthConfig()
) -> list[tuple]:
    """Return (doc_id, n_tokens, n_known, train_tokens, base_score, score) using a dict-based suffix tree."""
    sequences = [
        ("<start of text>", *split_words(ascii_lower(text)), "<end of text>")
        for _, text in docs
    ]
    next_token_counts = defaultdict(Counter, {(): Counter()})
    for (doc_id, _), sequence in zip(docs, sequences):
        for pos in range(1, 0 if is_held_out(doc_id) else len(sequence)):
            for depth in range(min(config.max_depth, pos) + 1):
                next_token_counts[sequence[pos - depth : pos]][sequence[pos]] += 1
    totals = {context: counts.total() for context, counts in next_token_counts.items()}
    unigram_counts = next_token_counts[()]
    weights = {}
    smoothed_total = totals[()] + len(unigram_counts) + 1

    def predict(context: tuple, token: str, left_out: int = 0) -> float:
        if not context:
            return (unigram_counts[token] - left_out + 1) / (smoothed_total - left_out)
        backoff_prob = predict(context[1:], token, left_out)
        if context not in weights:
            return backoff_prob
        context_prob = (next_token_counts[context][token] - left_out) / (
            totals[context] - left_out
        )
        return weights[context] * context_prob + (1 - weights[context]) * backoff_prob

    for context in sorted(
        (ctx for ctx in next_token_counts if ctx and totals[ctx] >= config.min_count),
        key=len,
    ):
        divergences = {}
        for weight in INTERPOLATION_WEIGHTS[1:]:
            weights[context] = weight
            divergences[weight] = sum(
                count
                * round(
                    256
                    * math.log(
                        predict(context, token, 1) / predict(context[1:], token, 1)
                    )
                )
                / 256
                for token, count in next_token_counts[context].items()
            )
        weights[context] = max(divergences, key=divergences.get)
        if max(divergences.values()) < config.min_divergence:
            del weights[context]

    def score(sequence: tuple, depth: int = config.max_depth) -> float:
        positions = range(1, len(sequence))
        return sum(
            math.log10(predict(sequence[max(pos - depth, 0) : pos], sequence[pos]))
            for pos in positions
        )

    return [
        (
            doc_id,
            len(seq) - 1,
            sum(map(unigram_counts.__contains__, seq)),
            totals[()],
            score(seq, 0),
            score(seq),
        )
        for (doc_id, _), seq in zip(docs, sequences)
    ]


@cache
def library_encoding(ranks_file: str) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
