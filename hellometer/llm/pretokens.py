"""Vectorized pre-tokenization: split a batch of texts into the words that byte-level BPE encodes separately.

Words are the matches of ``SPLIT_PATTERN``. A word boundary depends on only a few neighbouring characters, so
array operations find all boundaries several times faster than a regular expression.
"""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken

from hellometer.llm.arrays import build_binary_array, bounds_of

# Matches contractions, letters, digits, other characters and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

_OTHER, _LETTER, _DIGIT, _WHITE = range(4)


@cache
def character_classes() -> np.ndarray:
    """Return the class of every code point according to tiktoken, since Unicode versions differ between libraries."""
    characters = (
        np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, pattern in {
        _LETTER: r"\p{L}",
        _DIGIT: r"\p{N}",
        _WHITE: r"\s",
    }.items():
        matcher = tiktoken.Encoding(
            "sieve", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        classes[_decode_code_points(bytes(matcher.encode_ordinary(characters)))] = (
            char_class
        )
    return classes


def pretokenize(
    texts: pa.BinaryArray, classes: np.ndarray
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return a flat array of all words and the word count of each text. Invalid UTF-8 is replaced first."""
    utf8_texts = [
        text.decode(errors="replace").encode()
        for text in texts.fill_null(b"").to_pylist()
    ]
    bounds = bounds_of(list(map(len, utf8_texts)))
    data = np.frombuffer(b"".join(utf8_texts), np.uint8)
    # For each byte, compute its character's class and its offset within that character.
    byte_classes = classes[:256].take(data)
    offset_in_char = np.zeros(len(data), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    is_lead_byte = data[non_ascii] >= 0xC0
    char_indices = np.cumsum(is_lead_byte) - 1
    byte_classes[non_ascii] = classes[_decode_code_points(data[non_ascii].tobytes())][
        char_indices
    ]
    offset_in_char[non_ascii] = non_ascii - non_ascii[is_lead_byte][char_indices]

    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[bounds] = True
    is_word_start = is_text_boundary.copy()
    is_word_start[1:-1] |= byte_classes[1:] != byte_classes[:-1]
    # Split off the last character of a whitespace run. If it is a space, attach it to the next word.
    is_whitespace = byte_classes == _WHITE
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_boundary[1:-1]
    )
    is_word_start[last_whitespace - offset_in_char[last_whitespace]] = True
    is_word_start[last_whitespace + 1] = data[last_whitespace] != ord(" ")

    apostrophes = np.flatnonzero((data == ord("'")) & is_word_start[:-1])
    remaining_bytes = (
        bounds[np.searchsorted(bounds, apostrophes, "right")] - apostrophes
    )
    for contraction in CONTRACTIONS:
        matches = apostrophes[remaining_bytes >= len(contraction)]
        for offset, byte in enumerate(contraction):
            matches = matches[data[matches + offset] == byte]
        is_word_start[matches + 1], is_word_start[matches + len(contraction)] = (
            False,
            True,
        )

    word_offsets = np.flatnonzero(is_word_start)
    return build_binary_array(word_offsets, data), np.diff(
        np.searchsorted(word_offsets, bounds)
    )


def _decode_code_points(content: bytes) -> np.ndarray:
    return np.frombuffer(content.decode().encode("utf-32-le"), "<u4")
