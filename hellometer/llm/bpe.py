"""Vectorized byte-level BPE encoding and decoding.

A conventional encoder searches each word for its next merge. Here each task stores the distinct words of a slab
(a large batch of texts) as one linked list of bytes, with an inverted index from each mergeable pair to its
positions. Merges are applied in a single pass, in rank order. Each merge is applied at all its positions at once,
and only the adjacent pairs are looked up again. Slabs are independent, so no shuffle is needed.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from hellometer.llm.arrays import build_binary_array, bounds_of, build_list_array
from hellometer.llm.batches import (
    rebatch_by_bytes,
    map_text_batches,
    configure_python_workers,
)
from hellometer.llm.pretokens import character_classes, pretokenize
from hellometer.llm.vocabularies import read_tokenizer_file

# Available output columns: the token ids as a list; the ids packed as little-endian uint32, the format trainers
# read; and the decoded bytes, for checking the round trip while the ids are still in memory.
OUTPUT_TYPES = {"token_ids": "array<int>", "packed_ids": "binary", "decoded": "binary"}

_CHUNK_BYTES = 1 << 19
_NO_TOKEN = np.iinfo(np.int32).max


def encode_texts(
    docs: DataFrame,
    ranks_file: str,
    outputs: Sequence[str] = ("token_ids",),
    slab_bytes: int = 16 << 20,
) -> DataFrame:
    """Encode each text with a tiktoken rank file and add the requested ``OUTPUT_TYPES`` columns.

    The result matches tiktoken's encoding without special tokens. Each match of ``pretokens.SPLIT_PATTERN`` is
    encoded separately. A null or empty text has no tokens. Invalid UTF-8 is encoded as the replacement character.
    Each row's result depends only on its text, so document ids and duplicate rows have no effect.
    """
    fields = ", ".join(f"{name} {OUTPUT_TYPES[name]}" for name in outputs)
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        _Vocabulary.parse(read_tokenizer_file(ranks_file))
    )
    char_classes = docs.sparkSession.sparkContext.broadcast(character_classes())

    def encode_slab(texts: pa.Array) -> Iterator[dict]:
        converters = {
            "token_ids": lambda lists: lists,
            "packed_ids": _pack_token_ids,
            "decoded": vocabulary.value.decode,
        }
        words, word_counts = zip(
            *(
                pretokenize(chunk, char_classes.value)
                for (chunk,) in rebatch_by_bytes([texts], _CHUNK_BYTES)
            )
        )
        words = pa.chunked_array(words).dictionary_encode().combine_chunks()
        encoded = vocabulary.value.encode(words.dictionary)
        word_offset = 0
        for bounds in map(bounds_of, word_counts):
            tokens = encoded.take(words.indices[word_offset : word_offset + bounds[-1]])
            lists = build_list_array(tokens.offsets.to_numpy()[bounds], tokens.values)
            yield {name: converters[name](lists) for name in outputs}
            word_offset += bounds[-1]

    return map_text_batches(docs, encode_slab, fields, slab_bytes)


def decode_tokens(df: DataFrame, ranks_file: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column. A null list gives empty bytes; an unknown id is an error."""
    configure_python_workers(df.sparkSession)
    vocabulary = df.sparkSession.sparkContext.broadcast(
        _Vocabulary.parse(read_tokenizer_file(ranks_file))
    )

    @arrow_udf("binary")
    def decode_udf(lists: pa.Array) -> pa.Array:
        return vocabulary.value.decode(lists)

    return df.withColumn("decoded", decode_udf("token_ids"))


@dataclass(frozen=True)
class _Vocabulary:
    # Token bytes indexed by rank, and the rank of each single byte.
    tokens: pa.BinaryArray
    byte_ranks: np.ndarray
    # Sorted token pairs that concatenate to another token, and that token's rank. The last pair is a sentinel.
    pairs: np.ndarray
    pair_ranks: np.ndarray
    # Whether each token is part of a pair with a lower rank than its own. If so, its merges may have to be deferred.
    outranked: np.ndarray

    @staticmethod
    @lru_cache(maxsize=2)
    def parse(content: bytes) -> _Vocabulary:
        lines = (line.split() for line in content.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        merges = sorted(
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        outranked = np.zeros(max(tokens_by_rank) + 1, bool)
        outranked[left[merged < left]] = outranked[right[merged < right]] = True
        return _Vocabulary(
            tokens=pa.array(
                map(tokens_by_rank.get, range(len(outranked))), pa.binary()
            ),
            byte_ranks=np.array(
                [ranks[bytes([byte])] for byte in range(256)], np.int32
            ),
            pairs=np.append(left << 32 | right, np.iinfo(np.int64).max),
            pair_ranks=np.append(merged, _NO_TOKEN).astype(np.int32),
            outranked=outranked,
        )

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = self.pairs.searchsorted(pairs)
        return np.where(
            self.pairs[indices] == pairs, self.pair_ranks[indices], _NO_TOKEN
        )

    def encode(self, words: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each word. A word already in the vocabulary is one token and bypasses merging."""
        word_ranks = pc.index_in(words, self.tokens).fill_null(-1).to_numpy()
        bounds = bounds_of(pc.binary_length(words))
        symbols = self.byte_ranks[np.frombuffer(b"".join(words.to_pylist()), np.uint8)]
        symbols[np.repeat(word_ranks >= 0, np.diff(bounds))] = _NO_TOKEN
        symbols[bounds[:-1][word_ranks >= 0]] = word_ranks[word_ranks >= 0]
        symbols = _MergeState(self, symbols, bounds).run()
        positions = np.flatnonzero(symbols != _NO_TOKEN)
        return build_list_array(np.searchsorted(positions, bounds), symbols[positions])

    def decode(self, lists: pa.ListArray) -> pa.BinaryArray:
        token_bytes = self.tokens.take(lists.flatten())
        if token_bytes.null_count:
            raise ValueError("a token id is null or not in the vocabulary")
        return build_binary_array(
            bounds_of(pc.binary_length(token_bytes))[_get_list_offsets(lists)],
            token_bytes.buffers()[2],
        )


class _MergeState:
    """Words stored as a doubly linked list of symbols, with one shared sentinel node at both ends of every word."""

    def __init__(
        self, vocabulary: _Vocabulary, symbols: np.ndarray, bounds: np.ndarray
    ) -> None:
        sentinel = len(symbols)
        self._vocabulary = vocabulary
        self._bounds = bounds
        self._symbols = np.append(symbols, np.int32(_NO_TOKEN))
        self._next = np.arange(1, sentinel + 2, dtype=np.int32)
        self._previous = np.arange(-1, sentinel, dtype=np.int32)
        self._next[bounds - 1] = self._previous[bounds] = sentinel
        # Rank of the pair starting at each position. Index entries that disagree with it are stale.
        self._ranks = np.full(sentinel + 1, _NO_TOKEN, np.int32)
        self._index: dict[int, list[np.ndarray]] = {}
        self._waiting: list[int] = []
        for positions in np.array_split(
            np.arange(sentinel, dtype=np.int32), sentinel // (1 << 18) + 1
        ):
            self._post(positions)

    def run(self) -> np.ndarray:
        """Apply all merges and return the symbols, with ``_NO_TOKEN`` at the positions that were merged away."""
        for rank, positions in self._merges():
            right_positions = self._next[positions]
            successors = self._next[right_positions]
            self._symbols[positions] = rank
            self._symbols[right_positions] = self._ranks[right_positions] = _NO_TOKEN
            self._next[positions], self._previous[successors] = successors, positions
            predecessors = self._previous[positions]
            # Skip predecessors that merged in this step, since they are already in positions.
            self._post(
                np.concatenate(
                    [positions, predecessors[self._ranks[predecessors] != rank]]
                )
            )
        return self._symbols[:-1]

    def _merges(self) -> Iterator[tuple[int, np.ndarray]]:
        while self._waiting:
            rank = heapq.heappop(self._waiting)
            positions = np.concatenate(self._index.pop(rank))
            positions = np.sort(positions[self._ranks[positions] == rank])
            if not len(positions):
                continue
            selected = positions
            overlapping = self._next[positions[:-1]] == positions[1:]
            if overlapping.any():
                # In a run of overlapping pairs, merge every other pair, starting from the left.
                indices = np.arange(len(positions))
                run_starts = np.maximum.accumulate(
                    np.where(np.append(False, overlapping), 0, indices)
                )
                selected = positions[(indices - run_starts) % 2 == 0]
            if self._vocabulary.outranked[rank]:
                selected = self._until_outranked(rank, selected, positions)
            yield rank, selected

    def _until_outranked(
        self, rank: int, selected: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the positions to merge now, deferring the rest of a word once a merge creates a lower-rank pair."""
        merged = np.full(len(selected), rank)
        successors = self._next[self._next[selected]]
        left = np.where(
            np.append(False, successors[:-1] == selected[1:]),
            rank,
            self._symbols[self._previous[selected]],
        )
        ranks = self._vocabulary.rank_of(
            np.stack([left, merged]), np.stack([merged, self._symbols[successors]])
        )
        preempting = selected[ranks.min(axis=0) < rank]
        if not len(preempting):
            return selected
        word_starts = self._bounds[
            np.searchsorted(self._bounds, positions, "right") - 1
        ]
        deferred = positions[
            np.searchsorted(preempting, positions)
            > np.searchsorted(preempting, word_starts)
        ]
        self._post(deferred)
        return np.setdiff1d(selected, deferred)

    def _post(self, positions: np.ndarray) -> None:
        """Look up the pairs starting at these positions and add the mergeable ones to the inverted index."""
        ranks = self._ranks[positions] = self._vocabulary.rank_of(
            self._symbols[positions], self._symbols[self._next[positions]]
        )
        mergeable = np.flatnonzero(ranks != _NO_TOKEN)
        if not len(mergeable):
            return
        order = mergeable[ranks[mergeable].argsort()]
        ranks, positions = ranks[order], positions[order]
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(positions)]
        ):
            if rank not in self._index:
                self._index[rank] = []
                heapq.heappush(self._waiting, rank)
            self._index[rank].append(positions[start:end])


def _pack_token_ids(lists: pa.ListArray) -> pa.BinaryArray:
    return build_binary_array(
        4 * _get_list_offsets(lists), lists.flatten().to_numpy().astype("<u4")
    )


def _get_list_offsets(lists: pa.ListArray) -> np.ndarray:
    return bounds_of(pc.list_value_length(lists).fill_null(0))
