"""Split a corpus into shards of equal byte size with a DataFrame-based histogram sort (Kale and Krishnan, 1993).

Documents are ordered by a pseudo-random sort key. Each round computes exact row and byte counts between candidate
key boundaries across all partitions, and refines the histogram only where a splitter is still too far from its target.
The rounds scan only a table of keys and sizes; the documents themselves are shuffled once, at the end.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from math import ceil
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from hellometer.llm.batches import temp_column_name, text_or_empty
from hellometer.session import collect_bounded, materialize

# The sort key is a text hash, which keeps identical texts adjacent, followed by an id hash, which lets them be split.
_TEXT_BITS, _ID_BITS = 42, 20
_FIRST_PROBE_BITS, _PROBE_BITS = 10, 5

# Each shard is sorted by many tasks, one key range per task. The cap on the number of maximum-size ranges, together
# with the shard count, bounds the histogram size regardless of corpus size.
_RANGE_BYTES = 128 << 20
_MIN_RANGES = 256
_MAX_RANGES = 1 << 15


class _KeyRange(NamedTuple):
    """A histogram bucket: its min and max key, row count, total bytes and largest document size."""

    low: int
    high: int
    rows: int
    size: int
    largest: int
    # Number of low bits in which the keys in this range may differ.
    free_bits: int

    @property
    def start(self) -> int:
        return self.low >> self.free_bits << self.free_bits


def assign_shards(
    docs: DataFrame, shards: int = 16, tolerance: float = 0.001, seed: int = 0
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus 1), ``shard`` and ``slot`` (a contiguous, zero-based index within the shard).

    Each shard boundary deviates from its ideal position by at most ``tolerance`` times the shard size in bytes, or by
    the largest document size if that is greater. Identical texts go to the same shard unless their group is too large
    and must be split. The result depends on the rows and the seed, not on the input partitioning.

    Null text is treated as empty, and a null id like any other id. Rows with the same id and text get consecutive
    slots in arbitrary order, and large groups of them are spread across tasks. Small inputs may leave shards empty.
    """
    if shards < 1 or tolerance < 0:
        raise ValueError("shards must be positive and tolerance not negative")
    text_hash = shiftrightunsigned(
        xxhash64(lit(seed), text_or_empty()), 64 - _TEXT_BITS
    )
    id_hash = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 64 - _ID_BITS)
    key_col, start_col, range_info_col, rank_col = (
        temp_column_name() for _ in range(4)
    )
    df = docs.withColumns(
        {
            key_col: shiftleft(text_hash, _ID_BITS) + id_hash,
            "size": octet_length(text_or_empty()).cast("long") + 1,
        }
    )
    keys_df = materialize(df.select(col(key_col).alias("key"), "size"), "keys")
    ranges, splitters, refined_starts = _find_splitters(keys_df, shards, tolerance)

    df = _rank_in_ranges(
        df.withColumn(start_col, _range_start(key_col, refined_starts)),
        ranges,
        key_col,
        start_col,
        rank_col,
    )
    lookup_df = docs.sparkSession.createDataFrame(
        _build_range_lookup(ranges, splitters)
    ).toDF(start_col, range_info_col)
    df = df.join(broadcast(lookup_df), start_col).withColumn(
        rank_col, col(range_info_col)["rank"] + col(rank_col)
    )
    preceding_splitters = F.filter(
        col(range_info_col)["splitters"], lambda splitter: splitter <= col(rank_col)
    )
    output_cols = {
        "shard": col(range_info_col)["shard"] + F.size(preceding_splitters) - 1,
        "slot": col(rank_col) - array_max(preceding_splitters),
    }
    return df.withColumns(output_cols).drop(
        key_col, start_col, range_info_col, rank_col
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _find_splitters(
    keys_df: DataFrame, shards: int, tolerance: float
) -> tuple[list[_KeyRange], list[int], dict[int, list[int]]]:
    """Return the final histogram, each shard's row offset, and the start keys of the refined ranges by bit width."""
    free_bits = _TEXT_BITS + _ID_BITS - _FIRST_PROBE_BITS
    ranges = _compute_histogram(keys_df, free_bits, 1 << _FIRST_PROBE_BITS)
    total_bytes = sum(r.size for r in ranges)
    max_doc_bytes = max((r.largest for r in ranges), default=0)
    tolerance_bytes = tolerance * total_bytes / shards
    max_range_bytes = _max_range_bytes(ranges)
    targets = (
        [total_bytes * shard / shards for shard in range(1, shards)] if ranges else []
    )
    splitters, refined_starts = [0], {}
    while True:
        byte_offsets = [0, *accumulate(r.size for r in ranges)]
        row_offsets = [0, *accumulate(r.rows for r in ranges)]
        to_refine, pending_targets = {
            r for r in ranges if r.size > max_range_bytes and r.low < r.high
        }, []
        for target in targets:
            index = bisect_right(byte_offsets, target) - 1
            target_range = ranges[index]
            bytes_before = target - byte_offsets[index]
            bytes_after = byte_offsets[index + 1] - target
            is_single_text = (
                target_range.low >> _ID_BITS == target_range.high >> _ID_BITS
            )
            if min(bytes_before, bytes_after) <= (
                max(tolerance_bytes, max_doc_bytes)
                if is_single_text
                else tolerance_bytes
            ):
                splitters.append(
                    row_offsets[index if bytes_before <= bytes_after else index + 1]
                )
            elif target_range.low == target_range.high:
                splitters.append(
                    row_offsets[index]
                    + round(target_range.rows * bytes_before / target_range.size)
                )
            else:
                to_refine.add(target_range)
                pending_targets.append(target)
        refined_starts[free_bits], targets = [
            r.start for r in to_refine
        ], pending_targets
        if not to_refine:
            return ranges, sorted(splitters), refined_starts
        keys_to_refine_df = keys_df.filter(
            _in_list_sql(
                _clear_low_bits_sql("key", free_bits), refined_starts[free_bits]
            )
        )
        # Skip common prefixes: refine from the highest bit at which keys differ within any of these ranges.
        free_bits = max(
            max((r.low ^ r.high).bit_length() for r in to_refine) - _PROBE_BITS, 0
        )
        subranges = _compute_histogram(
            keys_to_refine_df, free_bits, len(to_refine) << _PROBE_BITS
        )
        ranges = sorted([*(r for r in ranges if r not in to_refine), *subranges])


def _max_range_bytes(ranges: Sequence[_KeyRange]) -> float:
    """Return the maximum number of bytes a single task should sort."""
    total_bytes = sum(r.size for r in ranges)
    max_doc_bytes = max((r.largest for r in ranges), default=0)
    return max(
        total_bytes / _MAX_RANGES,
        min(_RANGE_BYTES, total_bytes / _MIN_RANGES),
        max_doc_bytes,
    )


def _compute_histogram(
    keys_df: DataFrame, free_bits: int, max_buckets: int
) -> list[_KeyRange]:
    histogram_df = keys_df.groupBy(F.expr(_clear_low_bits_sql("key", free_bits))).agg(
        F.min("key"), F.max("key"), count("*"), F.sum("size"), F.max("size")
    )
    return sorted(
        _KeyRange(*row[1:], free_bits)
        for row in collect_bounded(histogram_df, max_buckets, "the histogram")
    )


def _rank_in_ranges(
    df: DataFrame,
    ranges: Sequence[_KeyRange],
    key_col: str,
    start_col: str,
    rank_col: str,
) -> DataFrame:
    """Add ``rank_col``, the zero-based row number within each key range.

    A range that is still oversized holds a single skewed key, typically from duplicate rows. Those rows are salted and
    materialized so that task retries see the same salts. Each salt bucket's ranks are offset by the preceding buckets.
    """
    max_range_bytes = _max_range_bytes(ranges)
    sort_cols = (key_col, "doc_id", "size")
    skewed_ranges = [r for r in ranges if r.size > max_range_bytes]
    is_skewed = F.expr(_in_list_sql(key_col, [r.low for r in skewed_ranges]))
    ranked_df = df.filter(~is_skewed).withColumn(
        rank_col,
        row_number().over(Window.partitionBy(start_col).orderBy(*sort_cols)) - 1,
    )
    if not skewed_ranges:
        return ranked_df

    salted_key_col = temp_column_name()
    num_salts = ceil(max(r.size for r in skewed_ranges) / max_range_bytes)
    salt = pmod(xxhash64(monotonically_increasing_id()), lit(num_salts)).alias("salt")
    salted_df = df.filter(is_skewed).withColumn(
        salted_key_col, struct(*sort_cols, salt)
    )
    # Use temporary column names, since duplicate names cannot be written to a file.
    salted_df = materialize(
        salted_df.toDF(*(temp_column_name() for _ in salted_df.columns)), "copies"
    ).toDF(*salted_df.columns)
    bucket_offset = F.sum("count").over(
        Window.partitionBy(col(salted_key_col)[key_col]).orderBy(salted_key_col)
    ) - col("count")
    offsets_df = (
        salted_df.groupBy(salted_key_col)
        .count()
        .select(salted_key_col, bucket_offset.alias(rank_col))
    )
    rank_in_bucket = (
        row_number().over(Window.partitionBy(salted_key_col).orderBy(key_col)) - 1
    )
    return ranked_df.union(
        salted_df.join(offsets_df, salted_key_col)
        .withColumn(rank_col, col(rank_col) + rank_in_bucket)
        .drop(salted_key_col)
    )


def _build_range_lookup(
    ranges: Sequence[_KeyRange], splitters: Sequence[int]
) -> pa.Table:
    """Map each range's start key to its row offset, its first shard, and the splitters of the shards it overlaps."""
    entries, row_offset = [], 0
    for r in ranges:
        first_shard = bisect_right(splitters, row_offset) - 1
        end_shard = bisect_right(splitters, row_offset + r.rows - 1)
        entries.append(
            {
                "rank": row_offset,
                "shard": first_shard,
                "splitters": splitters[first_shard:end_shard],
            }
        )
        row_offset += r.rows
    entry_type = pa.struct(
        {"rank": pa.int64(), "shard": pa.int32(), "splitters": pa.list_(pa.int64())}
    )
    return pa.table(
        {
            "start": pa.array([r.start for r in ranges], pa.int64()),
            "place": pa.array(entries, entry_type),
        }
    )


def _range_start(key_col: str, refined_starts: dict[int, list[int]]) -> Column:
    """Return the start of the widest range that contains the key and was not refined further."""
    when_clauses = (
        f"WHEN NOT {_in_list_sql(_clear_low_bits_sql(key_col, free_bits), starts)} THEN {_clear_low_bits_sql(key_col, free_bits)}"
        for free_bits, starts in refined_starts.items()
    )
    return F.expr(f"CASE {' '.join(when_clauses)} END")


def _clear_low_bits_sql(key_col: str, free_bits: int) -> str:
    return f"({key_col} & {-1 << free_bits}L)"


def _in_list_sql(expr: str, values: Sequence[int]) -> str:
    return (
        f"({expr} IN ({', '.join(f'{value}L' for value in values)}))"
        if values
        else "false"
    )
