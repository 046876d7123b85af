"""Tests for token counting, encoding and decoding against the reference tokenizer libraries."""

from __future__ import annotations

import base64
import random
import sys

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from hellometer.llm import token_counts
from hellometer.llm.bpe import decode_tokens, encode_texts
from hellometer.llm.queries import ENCODING_RANKS
from hellometer.llm.token_counts import count_tokens
from hellometer.llm.vocabularies import read_tokenizer_file, resolve_tokenizer_path
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    make_docs_df,
    sort_rows,
    random_text,
    collect_sorted,
)


def make_edge_case_docs() -> list[tuple]:
    rng = random.Random(1)
    fragments = [
        *"    \n\n\t\r\x0b\x1c\x85\xa0 　▁'.,-0é́語😀",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
        "</s>",
    ]
    mixed_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3_000)
    ]
    characters = [
        chr(code)
        for code in range(0, sys.maxunicode, 97)
        if not 0xD800 <= code < 0xE000
    ]
    long_texts = [
        random_text(1, 30_000),
        "".join(rng.choices("acgt", k=5_000)),
        "-" * 3_001,
        " " * 999,
        "'s".join(characters),
    ]
    return [*EDGE_CASE_DOCS, *enumerate(mixed_texts + long_texts)]


def reference_token_counts(path: str, texts: list[str]) -> list[int]:
    if path.endswith(".model"):
        return list(map(len, SentencePieceProcessor(model_file=path).encode(texts)))
    return list(
        map(
            len, Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
        )
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_split_text_token_counts_match_whole_text_counts(spark, name):
    docs = make_edge_case_docs()
    path = resolve_tokenizer_path(name)
    texts = [text or "" for _, text in docs]
    expected = zip(
        (doc_id for doc_id, _ in docs),
        (len(text.encode()) for text in texts),
        reference_token_counts(path, texts),
    )
    counts_df = count_tokens(make_docs_df(spark, docs), path, batch_bytes=20_000)
    assert collect_sorted(counts_df, "doc_id", "n_bytes", "n_tokens") == sort_rows(
        expected
    )
    counter_cls = (
        token_counts._SentencePieceCounter
        if name.endswith(".model")
        else token_counts._HuggingFaceCounter
    )
    assert token_counts._is_safe_to_split(counter_cls, read_tokenizer_file(path))


def test_text_is_not_split_or_truncated_when_tokens_span_spaces(spark, tmp_path):
    tokenizer = Tokenizer(
        models.BPE(
            {"a": 0, " ": 1, "b": 2, "a ": 3, "a b": 4}, [("a", " "), ("a ", "b")]
        )
    )
    tokenizer.enable_truncation(2)
    tokenizer.save(str(tmp_path / "phrases.json"))
    assert collect_sorted(
        count_tokens(
            make_docs_df(spark, [(1, "a b a b")]), str(tmp_path / "phrases.json")
        ),
        "n_tokens",
    ) == [(3,)]


def assert_round_trip(spark, docs, path):
    encoding = plain.library_encoding(path)
    result_df = decode_tokens(
        encode_texts(make_docs_df(spark, docs), path, slab_bytes=50_000), path
    )
    expected = (
        (doc_id, encoding.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in docs
    )
    assert collect_sorted(result_df, "doc_id", "token_ids", "decoded") == sort_rows(
        expected
    )


@pytest.mark.parametrize("name", [ENCODING_RANKS, "byte_bpe_50k.tiktoken"])
def test_bpe_encoding_matches_library_and_round_trips(spark, name):
    assert_round_trip(spark, make_edge_case_docs(), resolve_tokenizer_path(name))


def test_batch_of_null_and_empty_texts_has_no_tokens(spark):
    assert_round_trip(
        spark, [(1, None), (2, "")], resolve_tokenizer_path(ENCODING_RANKS)
    )


@pytest.mark.parametrize("seed", range(4))
def test_bpe_encoding_matches_library_with_shuffled_merge_ranks(spark, tmp_path, seed):
    rng = random.Random(seed)
    merged_tokens = sorted(
        {bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(45)}
    )
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(
        merged_tokens, len(merged_tokens)
    )
    path = tmp_path / "shuffled.tiktoken"
    path.write_bytes(
        b"".join(
            b"%s %d\n" % (base64.b64encode(token), 2 * rank)
            for rank, token in enumerate(tokens)
        )
    )
    docs = [(n, "".join(rng.choices("aaaaaaaabbbbbb\n", k=n))) for n in range(300)]
    assert_round_trip(spark, docs, str(path))


def test_null_array_decodes_to_empty_bytes_and_unknown_id_raises(spark):
    path = resolve_tokenizer_path(ENCODING_RANKS)
    assert collect_sorted(
        decode_tokens(spark.sql("SELECT CAST(NULL AS array<int>) token_ids"), path),
        "decoded",
    ) == [(b"",)]
    with pytest.raises(Exception, match="out of bounds"):
        decode_tokens(spark.sql("SELECT array(99999) AS token_ids"), path).collect()
