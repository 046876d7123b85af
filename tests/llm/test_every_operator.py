"""Contract tests for all document operators: empty input and pass-through columns."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit, struct

from hellometer.llm.bpe import encode_texts
from hellometer.llm.decontamination import find_contamination
from hellometer.llm.quality import judge_quality
from hellometer.llm.queries import COUNTING_TOKENIZER, ENCODING_RANKS
from hellometer.llm.sharding import assign_shards
from hellometer.llm.simhash import group_near_duplicates
from hellometer.llm.substrings import remove_repeated_passages
from hellometer.llm.suffix_array import remove_repeated_bytes
from hellometer.llm.suffix_tree import score_texts
from hellometer.llm.token_counts import count_tokens
from hellometer.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpora import EDGE_CASE_DOCS, make_docs_df, random_text, collect_sorted

OPERATORS = {
    "contamination": lambda df: find_contamination(
        df, make_docs_df(df.sparkSession, [(1, random_text(3, 12))], "item_id")
    ),
    "passages": remove_repeated_passages,
    "scores": score_texts,
    "quality": judge_quality,
    "token_counts": lambda df: count_tokens(
        df, resolve_tokenizer_path(COUNTING_TOKENIZER)
    ),
    "near_duplicates": group_near_duplicates,
    "shards": assign_shards,
    "bytes": remove_repeated_bytes,
    "tokens": lambda df: encode_texts(df, resolve_tokenizer_path(ENCODING_RANKS)),
}
# Names that collide with the operators' intermediate columns, and names that require quoting.
EXTRA_COLUMNS = [
    "key",
    "words",
    "bundle",
    "documents",
    "start",
    "place",
    "token",
    "first",
    "row",
    "_salt",
    "a.b",
    "c d",
]

pytestmark = pytest.mark.parametrize("name", OPERATORS)


def test_overwrites_output_columns_and_preserves_other_columns(spark, name):
    empty_result = OPERATORS[name](make_docs_df(spark, []))
    assert empty_result.isEmpty()
    output_columns = [
        column for column in empty_result.columns if column not in ("doc_id", "text")
    ]

    added_columns = {
        column: struct(lit(None).cast("date").alias("day"), "doc_id")
        for column in (*EXTRA_COLUMNS, *output_columns)
    }
    # The last text is deliberately invalid UTF-8.
    corrupt_df = spark.sql("SELECT 11L, string(unhex('61FF20C3'))")
    docs_df = (
        make_docs_df(spark, EDGE_CASE_DOCS).union(corrupt_df).withColumns(added_columns)
    )
    result = OPERATORS[name](docs_df)
    assert sorted(result.columns) == sorted(docs_df.columns)
    assert (
        result.select(output_columns).dtypes
        == empty_result.select(output_columns).dtypes
    )
    passthrough_exprs = (
        "doc_id",
        "binary(text)",
        *(f"`{column}`" for column in EXTRA_COLUMNS),
    )
    outputs_not_null = " AND ".join(
        f"{column} IS NOT NULL" for column in output_columns
    )
    assert collect_sorted(
        result, *passthrough_exprs, f"doc_id IS NULL OR {outputs_not_null}"
    ) == collect_sorted(docs_df, *passthrough_exprs, "true")
