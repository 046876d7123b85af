"""Small synthetic test corpora and helpers for comparing results."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hellometer.llm.bundles import PartitionLayout

# One bundle and one partition; many of both; and enough partitions to require a multi-stage shuffle through relays.
LAYOUTS = {
    "single": PartitionLayout(),
    "spread": PartitionLayout(bundle_bytes=3_000, part_bytes=9_000),
    "relayed": PartitionLayout(bundle_bytes=3_000, part_bytes=3_000, fan_out=3),
}


def random_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    """Generate random words. Texts from different seeds share no passage unless the vocabulary is tiny."""
    rng = random.Random(seed)
    return " ".join(
        f"{'wéк語'[word_id % 4]}{word_id}"
        for word_id in rng.choices(range(vocabulary), k=num_words)
    )


def make_overlapping_corpus(seed: int, num_docs: int = 80) -> list[tuple[int, str]]:
    """Generate documents with shuffled ids, each combining new text with substrings of earlier documents."""
    rng = random.Random(seed)
    texts = [random_text(seed, 120)]
    while len(texts) < num_docs:
        fragments = []
        for _ in range(rng.randint(1, 4)):
            source = (
                rng.choice(texts)
                if rng.random() < 0.5
                else random_text(rng.getrandbits(32), 60)
            )
            start = rng.randrange(len(source) // 3 + 1)
            fragments.append(
                source[start : start + rng.choice([30, 75, 90, 165, 180, 400])]
            )
        texts.append(rng.choice([" ", "\n", "", " \t "]).join(fragments))
    return list(zip(rng.sample(range(-5, 10 * num_docs), num_docs), texts))


EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (
        5,
        "ÀÉ İstanbul ΟΔΟΣ no break em space \x1cfile\x00nul 👩‍👩‍👧 it's <|endoftext|>  <s> ▁ 12345\r\n",
    ),
    (None, None),
    (None, random_text(1, 60)),
    (None, random_text(2, 60)),
    (6, random_text(1, 60)),
    (7, random_text(3, 60)),
    (7, random_text(3, 60)),
    (7, random_text(4, 60)),
    (8, f"  {random_text(4, 60).upper()}\n\n{random_text(3, 60)}  "),
    (9, "a" * 3_000),
    (10, "ab ab\n" * 300),
    (2**63 - 1, random_text(5, 60)),
    (-(2**63), random_text(5, 60)),
]


def make_docs_df(
    spark: SparkSession, rows: Iterable[tuple], id_column: str = "doc_id"
) -> DataFrame:
    schema = pa.schema({id_column: pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(3)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in a deterministic order, converting structs to tuples."""

    def structs_to_tuples(value):
        if isinstance(value, (dict, list)):
            return (
                tuple(map(structs_to_tuples, value.values()))
                if isinstance(value, dict)
                else list(map(structs_to_tuples, value))
            )
        return value

    return sort_rows(
        map(structs_to_tuples, df.selectExpr(*columns or "*").toArrow().to_pylist())
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)
