"""Token counting with the tokenizer's native library, in Arrow UDFs that return only lengths.

Texts are split at safe boundaries (positions that no token spans), so the counts of the pieces sum to the count of
the full text. Pieces are encoded in batches of equal byte size, regardless of text length. Most pieces repeat, so
each worker caches their token counts to avoid re-encoding them.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Sequence
from functools import cache, cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hellometer.llm.arrays import HashGroups, TextBuffer, segment_sums
from hellometer.llm.batches import rebatch_by_bytes, map_text_batches
from hellometer.llm.vocabularies import read_tokenizer_file

_ENCODE_BATCH_BYTES = 1 << 18
_MAX_CACHED_PIECES = 1 << 22


def count_tokens(
    docs: DataFrame, tokenizer_file: str, batch_bytes: int = 4 << 20
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 size) and ``n_tokens`` columns for each text.

    ``tokenizer_file`` is a Hugging Face ``tokenizers`` file (.json) or a SentencePiece model (.model). No BOS, EOS or
    other special tokens are added, and truncation and padding are disabled. Special-token strings in the text get
    the library's default handling. Texts are encoded unsplit if whitespace is not a safe boundary for the tokenizer.

    A null or empty text has zero tokens. Invalid UTF-8 is decoded as the replacement character. Rows are counted
    independently, so IDs and duplicate rows have no effect.
    """
    if not tokenizer_file.endswith((".json", ".model")):
        raise ValueError(f"{tokenizer_file} is neither a .json nor a .model file")
    counter_cls = (
        _HuggingFaceCounter
        if tokenizer_file.endswith(".json")
        else _SentencePieceCounter
    )
    model = read_tokenizer_file(tokenizer_file)
    counter_bc = docs.sparkSession.sparkContext.broadcast(
        counter_cls(model, _is_safe_to_split(counter_cls, model))
    )

    def count_batch(column: pa.Array) -> dict:
        texts = TextBuffer(column)
        return {"n_bytes": texts.sizes, "n_tokens": counter_bc.value.count(texts)}

    return map_text_batches(
        docs, count_batch, "n_bytes long, n_tokens long", batch_bytes
    )


class _TokenCounter:
    """Base class that counts tokens per piece. Subclasses wrap a tokenizer library and define its safe boundaries."""

    def __init__(self, model: bytes, split: bool) -> None:
        self.model, self._split = model, split
        self._forget()

    def lengths(self, pieces: list[str]) -> Sequence[int]:
        raise NotImplementedError

    def vocabulary_text(self) -> str:
        raise NotImplementedError

    def boundaries(
        self, texts: TextBuffer, spaces: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets where pieces end and the next ones start, given the whitespace offsets that follow words."""
        raise NotImplementedError

    def count(self, texts: TextBuffer) -> np.ndarray:
        spaces = texts.words().ends if self._split else np.empty(0, np.int64)
        spaces = spaces[
            ~_whitespace_end_byte_mask()[texts.data[spaces - 1]]
            & ~np.isin(spaces, texts.ends, kind="table")
        ]
        ends, starts = self.boundaries(texts, spaces)
        starts = np.sort(np.append(texts.starts, starts), kind="stable")
        ends = np.sort(np.append(texts.ends, ends), kind="stable")

        pieces = HashGroups(texts.hashes(starts, ends))
        keys = pieces.keys
        first_indices = pieces.order[pieces.firsts]
        if len(self._keys) > _MAX_CACHED_PIECES:
            self._forget()
        slots = np.searchsorted(self._keys[:-1], keys)
        lengths = self._lengths[slots]
        misses = np.flatnonzero(self._keys[slots] != keys)
        lengths[misses] = self._encode(
            texts.slices(starts[first_indices[misses]], ends[first_indices[misses]])
        )
        self._keys = np.insert(self._keys, slots[misses], keys[misses])
        self._lengths = np.insert(self._lengths, slots[misses], lengths[misses])
        return segment_sums(
            pieces.spread(lengths), np.searchsorted(starts, texts.bounds)
        )

    def _encode(self, pieces: list[bytes]) -> list[int]:
        lengths = []
        for (batch,) in rebatch_by_bytes(
            [pa.array(pieces, pa.binary())], _ENCODE_BATCH_BYTES
        ):
            lengths += self.lengths(
                [piece.decode(errors="replace") for piece in batch.to_pylist()]
            )
        return lengths

    def _forget(self) -> None:
        """Reset the cache of sorted piece hashes and their token counts. The last entry is a sentinel."""
        self._keys, self._lengths = np.array(
            [np.iinfo(np.uint64).max], np.uint64
        ), np.zeros(1, np.int32)


class _HuggingFaceCounter(_TokenCounter):
    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self.model)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def lengths(self, pieces: list[str]) -> Sequence[int]:
        return list(
            map(
                len, self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
            )
        )

    def vocabulary_text(self) -> str:
        return self._tokenizer.decode(
            list(range(self._tokenizer.get_vocab_size())), skip_special_tokens=False
        )

    def boundaries(
        self, texts: TextBuffer, spaces: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return spaces, spaces


class _SentencePieceCounter(_TokenCounter):
    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    def lengths(self, pieces: list[str]) -> Sequence[int]:
        return list(map(len, self._processor.encode(pieces, num_threads=1)))

    def vocabulary_text(self) -> str:
        return self._processor.decode(list(range(len(self._processor))))

    def boundaries(
        self, texts: TextBuffer, spaces: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split on spaces and drop the separator, since SentencePiece prepends a space to each non-empty piece."""
        spaces = spaces[
            (texts.data[spaces] == ord(" "))
            & ~np.isin(spaces + 1, texts.ends, kind="table")
        ]
        return spaces, spaces + 1


@lru_cache(maxsize=4)
def _is_safe_to_split(kind: type[_TokenCounter], model: bytes) -> bool:
    """Check that splitting preserves token counts on the tokenizer's full vocabulary and on mixed whitespace."""
    counter = kind(model, split=True)
    vocabulary = counter.vocabulary_text()
    separators = [first + second for first in " \t\n\r" for second in ("", *" \t\n\r")]
    samples = [
        vocabulary[start : start + 200] for start in range(0, len(vocabulary), 200)
    ]
    samples += [
        f"{word}{sep}{word}{sep}" for word in ("word", "1", ".") for sep in separators
    ]
    return counter.count(TextBuffer(pa.array(samples))).tolist() == counter.lengths(
        samples
    )


@cache
def _whitespace_end_byte_mask() -> np.ndarray:
    """Return a mask of the byte values that end the UTF-8 encoding of any whitespace character."""
    mask = np.zeros(256, bool)
    mask[
        [
            character.encode()[-1]
            for character in filter(str.isspace, map(chr, range(sys.maxunicode)))
        ]
    ] = True
    return mask
