"""Near-duplicate detection using SimHash fingerprints and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

If two fingerprints are within a small Hamming distance, at least one of their segments is within a smaller one. Each
fingerprint is indexed by every segment and probes a small Hamming ball around each. Candidates are verified on all
64 bits. Fingerprints are deduplicated first, so a group of exact duplicates costs the same as one document.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    isnull,
    map_from_arrays,
    struct,
)

from hellometer.llm.batches import (
    map_text_batches,
    row_key,
    temp_column_name,
    with_struct_fields,
)
from hellometer.operators.graph import connected_components
from hellometer.operators.joins import join_salted
from hellometer.session import cached, materialize

HASH_SEED = 42

_BATCH_BYTES = 1 << 20
_VOTE_BATCH_SIZE = 1 << 15
_BUCKET_KEYS = ["mask", "value"]


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Add each row's ``fingerprint`` and ``component_id``, the smallest ``doc_id`` in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Null or empty text has
    fingerprint 0, which is matched like any other. Each row is grouped by its own text, even when ids are duplicated.
    Rows with a null id are grouped too; a group with only null ids has a null ``component_id``.
    """
    key_col = temp_column_name()
    result_col = temp_column_name()
    groups_df = _assign_duplicate_groups(docs, shingle_words, max_distance).select(
        col("key").alias(key_col),
        struct("fingerprint", col("first.doc_id").alias("component_id")).alias(
            result_col
        ),
    )
    return with_struct_fields(
        docs.withColumn(key_col, row_key()).join(groups_df, key_col), col(result_col)
    ).drop(key_col, result_col)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per ``group_near_duplicates`` group, with its columns unchanged.

    The row with the smallest id is kept. Null ids sort last and ties are broken by a digest of the text. Among rows
    with the same id and text, an arbitrary one is kept.
    """
    representatives_df = _assign_duplicate_groups(
        docs, shingle_words, max_distance
    ).filter("key = first.key")
    keyed_df = docs.select(row_key().alias("key"), struct("*").alias("row"))
    return (
        keyed_df.dropDuplicates(["key"])
        .join(representatives_df, "key", "semi")
        .select("row.*")
    )


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint``: the bits set in more than half of the XXH64 hashes of the text's shingles.

    Text is split on ASCII whitespace and only ASCII letters are lowercased. Repeated shingles are counted on every
    occurrence, and a text with fewer than ``shingle_words`` words forms a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def fingerprint_batch(texts: pa.Array) -> dict:
        fingerprints = map(
            partial(_compute_simhash, width=shingle_words),
            texts.fill_null(b"").to_pylist(),
        )
        return {"fingerprint": np.frombuffer(b"".join(fingerprints), "<i8")}

    return map_text_batches(docs, fingerprint_batch, "fingerprint long", _BATCH_BYTES)


def find_hamming_pairs(
    fingerprints_df: DataFrame,
    max_distance: int,
    num_segments: int = 2,
    max_cell: int = 256,
) -> DataFrame:
    """Return all pairs (src, dst) of distinct ``fingerprint`` values within ``max_distance`` bits, with src < dst.

    Each probe is compared with at most ``max_cell`` entries. Larger buckets are re-indexed on their unused bits, which
    are split into ``max_distance + 1`` parts. Every match agrees exactly on at least one part, so no pair is missed.
    """
    if not 0 <= max_distance < max_cell.bit_length():
        raise ValueError(
            "max_distance must be between 0 and the binary logarithm of max_cell"
        )
    # Pigeonhole principle: if every segment exceeded its radius, the total distance would exceed max_distance.
    base_radius, remainder = divmod(max_distance, num_segments)
    radii = {
        mask: base_radius - (i > remainder)
        for i, mask in enumerate(_split_mask(-1, num_segments))
    }
    probe_structs = [
        f"struct({_long_literal_sql(mask)} AS mask, {_long_literal_sql(sum(bits))} AS flip, {_long_literal_sql(max(bits, default=0))} AS top)"
        for mask, radius in radii.items()
        for num_flips in range(radius + 1)
        for bits in combinations(_get_set_bits(mask), num_flips)
    ]
    masks = [mask for mask, radius in radii.items() if radius >= 0]
    index_df = fingerprints_df.select(
        col("fingerprint").alias("dst"),
        explode(_long_array_literal(masks)).alias("mask"),
    )
    # Probe in one direction only: from the fingerprint that has the highest flipped bit set.
    probes_df = (
        fingerprints_df.selectExpr(
            "fingerprint AS src", f"inline(array({', '.join(probe_structs)}))"
        )
        .filter("src & top = top")
        .selectExpr("src", "src ^ flip AS target", "mask")
    )

    candidate_dfs = []
    while True:
        index_df = index_df.withColumn("value", expr("dst & mask"))
        probes_df = probes_df.withColumn("value", expr("target & mask"))
        hot_buckets_df = materialize(
            index_df.groupBy(_BUCKET_KEYS)
            .count()
            .filter(col("count") > max_cell)
            .select(_BUCKET_KEYS),
            "cells",
        )
        done = hot_buckets_df.isEmpty()
        # Spark estimates one probe per fingerprint, so hint a sort-merge join to keep it from broadcasting them.
        candidate_dfs.append(
            probes_df.hint("merge").join(
                (
                    index_df
                    if done
                    else index_df.join(hot_buckets_df, _BUCKET_KEYS, "anti")
                ),
                _BUCKET_KEYS,
            )
        )
        if done:
            break
        refined_masks = {
            mask: [mask | part for part in _split_mask(~mask, max_distance + 1)]
            for mask in masks
        }
        masks = [mask for child_masks in refined_masks.values() for mask in child_masks]
        next_masks = map_from_arrays(
            _long_array_literal(refined_masks),
            array(*map(_long_array_literal, refined_masks.values())),
        )[col("mask")]
        index_df, probes_df = (
            materialize(
                df.join(hot_buckets_df, _BUCKET_KEYS, "semi"), "crowd"
            ).withColumn("mask", explode(next_masks))
            for df in (index_df, probes_df)
        )
    matches_df = reduce(DataFrame.unionByName, candidate_dfs).filter(
        f"bit_count(src ^ dst) <= {max_distance}"
    )
    # Fingerprints in the same bucket match in both directions, so keep only one.
    pairs_df = matches_df.filter("src != target OR src < dst")
    return pairs_df.selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    ).distinct()


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each distinct row ``key`` with its ``fingerprint`` and its group representative's id and key (``first``)."""
    fingerprints_df = with_fingerprints(docs.select("doc_id", "text"), shingle_words)
    fingerprints_df = materialize(
        fingerprints_df.select(row_key().alias("key"), "doc_id", "fingerprint"),
        "fingerprints",
    )
    representative = F.min(
        struct(isnull("doc_id").alias("unnamed"), "doc_id", "key")
    ).alias("first")
    with cached(
        fingerprints_df.groupBy("fingerprint").agg(representative)
    ) as distinct_df:
        nodes_df = distinct_df.selectExpr("fingerprint AS node", "first")
        components_df = connected_components(
            nodes_df.select("node"), find_hamming_pairs(distinct_df, max_distance)
        )
        nodes_df = materialize(nodes_df.join(components_df, "node"), "components")
    representatives_df = nodes_df.groupBy("component").agg(
        F.min("first").alias("first")
    )
    groups_df = join_salted(
        nodes_df.selectExpr("node AS fingerprint", "component"),
        representatives_df,
        "component",
        "fingerprint",
    )
    return join_salted(
        fingerprints_df.select("key", "fingerprint").distinct(),
        groups_df,
        "fingerprint",
        spread_by="key",
    )


def _compute_simhash(text: bytes, width: int) -> bytes:
    words = text.lower().split()
    shingles = zip(*(words[offset:] for offset in range(min(width, len(words)))))
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _VOTE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return np.packbits(2 * bit_counts > num_shingles)[::-1].tobytes()


def _get_set_bits(mask: int) -> list[int]:
    return [1 << position for position in range(64) if mask >> position & 1]


def _split_mask(mask: int, num_parts: int) -> list[int]:
    bits = _get_set_bits(mask)
    return [
        sum(bits[part * len(bits) // num_parts : (part + 1) * len(bits) // num_parts])
        for part in range(num_parts)
    ]


def _long_literal_sql(bits: int) -> str:
    """Format a 64-bit pattern as a signed SQL BIGINT literal."""
    return f"{bits - (bits >> 63 << 64)}L"


def _long_array_literal(patterns: Sequence[int]) -> Column:
    return expr(f"array({', '.join(map(_long_literal_sql, patterns))})")
