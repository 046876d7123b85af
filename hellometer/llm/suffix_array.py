"""Exact substring deduplication using a suffix array built by distributed merge sort.

The suffix array is sparse, but the result is exact. Each window of ``min_bytes`` selects a content-defined anchor:
the position of its minimizer, the lowest-ranking seed (a short byte k-gram). Identical windows select the same
offset, and adjacent windows usually share an anchor, so only about one suffix in ninety is sorted. Each suffix is
truncated at the end of its last window and stores its lead: the bytes from its first window's start to the anchor.

Each bundle sorts its suffixes and shuffles them as front-coded runs, partitioned by seed so that all suffixes with
a long common prefix are co-located. Each reducer merges its runs with a loser tree, which also yields the longest
common prefix (LCP) array. The LCP array and the leads identify the repeated windows. Matching compares bytes, never
hashes.

Two measures limit skew from common passages. Each bundle drops suffixes whose windows are already covered by other
suffixes it sends. Frequent seeds also rank last, so windows at the edge of such a passage are anchored outside it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc
from pyspark.sql.pandas.types import from_arrow_schema

from hellometer.llm.arrays import (
    GOLDEN_RATIO_64,
    MIX_MULTIPLIERS,
    SPANS_TYPE,
    TextBuffer,
    bounds_of,
    merge_spans,
    pack,
    segment_sums,
    unpack_array,
)
from hellometer.llm.bundles import DocumentBundles, PartitionLayout, materialize_blocks
from hellometer.llm.lookups import relay_partition_id
from hellometer.llm.sorted_runs import (
    front_decode,
    front_encode,
    merge_runs,
    compute_lcp_array,
)

# Seeds are counted in a fixed-size hash table. At most 1/16 of its slots are marked frequent, which bounds the broadcast.
_SLOT_BITS = 22
_MAX_FREQUENT_SLOTS = 1 << 18
_FREQUENT_SEED_THRESHOLD = 16

# Number of windows anchored per chunk, and number of suffixes sorted per run.
_CHUNK_SIZE = 1 << 15
_MAX_RUN_SUFFIXES = 1 << 16

_RUN_SCHEMA = pa.schema(
    {
        "sender": pa.int64(),
        "part": pa.int64(),
        "run": pa.list_(pa.binary()),
        "repeats": pa.binary(),
    }
)
_REPEAT_SCHEMA = "bundle long, start long, end long"


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, layout: PartitionLayout = PartitionLayout()
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, within or across documents, including overlapping ones. A match never spans a
    document boundary. Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal half-open ranges) and
    ``kept_bytes``, which is binary because a span may split a multi-byte character.

    Null text is treated as empty. IDs are ignored: every row is a document, so duplicate rows match each other.
    """
    if not 8 <= min_bytes <= _CHUNK_SIZE:
        raise ValueError(f"min_bytes must be between 8 and {_CHUNK_SIZE}")
    config = _WindowConfig(
        min_bytes, seed=32 if min_bytes >= 128 else 16 if min_bytes >= 48 else 8
    )
    bundles = DocumentBundles.of(docs, layout)
    frequent_slots_bc = docs.sparkSession.sparkContext.broadcast(
        _find_frequent_slots(bundles, config)
    )
    hops = bundles.hops

    def sort_bundle(bundle_id: int, documents: pa.Table, _: None) -> pa.Table:
        frequent_mask = np.unpackbits(frequent_slots_bc.value)
        runs = _generate_sorted_runs(
            bundle_id, TextBuffer(documents["text"]), config, frequent_mask
        )
        return pa.Table.from_pylist(
            [
                block
                for run in runs
                for block in _blocks(run, config, bundle_id, hops[0])
            ],
            _RUN_SCHEMA,
        )

    schema = from_arrow_schema(_RUN_SCHEMA)
    runs = bundles.visit(sort_bundle, schema)
    for hop, num_partitions in enumerate(hops[1:]):
        relay_groups = runs.withColumn("relay", relay_partition_id(hops[hop:])).groupBy(
            "part", "relay"
        )
        runs = relay_groups.applyInArrow(
            _merge_and_repartition(config, num_partitions), schema
        )
    repeats = runs.groupBy("part").applyInArrow(
        lambda blocks: _collect_repeated_spans(blocks, config), _REPEAT_SCHEMA
    )
    result_schema = (
        f"n_bytes long, n_removed long, removed_spans {SPANS_TYPE}, kept_bytes binary"
    )
    return bundles.with_results(
        _remove_repeated_spans, result_schema, materialize_blocks(repeats, "repeats")
    )


@dataclass(frozen=True)
class _WindowConfig:
    window: int
    seed: int


@dataclass(frozen=True)
class _SortedRun:
    """Sorted suffixes with their LCP array, leads and (bundle, anchor position) origins."""

    suffixes: list[bytes]
    shared: np.ndarray
    leads: list[bytes]
    origins: np.ndarray

    def encode(self, rows: np.ndarray) -> list[bytes]:
        """Front-code the given rows, in order. The LCP of two rows is the minimum LCP over the range between them."""
        lcp = np.append(
            0, np.minimum.reduceat(self.shared[: rows[-1] + 1], rows[:-1] + 1)
        )
        suffixes = _take(self.suffixes, rows)
        leads = _take(self.leads, rows)
        metadata = np.concatenate(
            [lcp, _sizes(suffixes), _sizes(leads), *self.origins[rows].T]
        )
        payload = front_encode(suffixes, lcp.tolist()) + b"".join(leads)
        return [pack(metadata), pack(np.frombuffer(payload, np.uint8))]

    @classmethod
    def merge(cls, encoded_runs: Sequence[list[bytes]]) -> _SortedRun:
        suffixes, lcp, leads, origins, run_sizes = (
            [],
            [],
            [],
            [np.empty((0, 2), np.int64)],
            [],
        )
        for metadata, payload in encoded_runs:
            metadata, payload = (
                unpack_array(metadata).reshape(5, -1),
                unpack_array(payload).tobytes(),
            )
            lead_bounds = (
                bounds_of(metadata[2]) + len(payload) - metadata[2].sum()
            ).tolist()
            suffixes += front_decode(
                payload, metadata[0].tolist(), metadata[1].tolist()
            )
            lcp += metadata[0].tolist()
            leads += [
                payload[start:end] for start, end in zip(lead_bounds, lead_bounds[1:])
            ]
            origins.append(metadata[3:].T)
            run_sizes.append(metadata.shape[1])
        order, lcp = (
            np.array(values, np.int64)
            for values in merge_runs(suffixes, lcp, run_sizes)
        )
        return cls(
            _take(suffixes, order),
            lcp,
            _take(leads, order),
            np.concatenate(origins)[order],
        )


def _hash_seeds(
    texts: TextBuffer, start: int, count: int, seed_size: int
) -> np.ndarray:
    """Hash ``count`` consecutive seeds. Only the high bits of each hash are well mixed."""
    hashes = texts.octets[start : start + count + seed_size - 8] * GOLDEN_RATIO_64
    for width, multiplier in zip((8, 16), MIX_MULTIPLIERS):
        if width < seed_size:
            hashes ^= hashes >> 32
            hashes = (hashes[:-width] * GOLDEN_RATIO_64 + hashes[width:]) * multiplier
    return hashes


def _find_frequent_slots(bundles: DocumentBundles, config: _WindowConfig) -> np.ndarray:
    """Return a bitmap of the hash slots whose seeds repeat most within bundles. It affects load balancing only."""

    def count_slots(_: int, documents: pa.Table, __: None) -> pa.Table:
        texts, tables = TextBuffer(documents["text"]), []
        num_seeds = len(texts.data) - config.seed
        for offset in range(0, max(num_seeds, 1), 1 << _SLOT_BITS):
            slots = np.empty(max(min(num_seeds - offset, 1 << _SLOT_BITS), 0), np.int32)
            for start in range(0, len(slots), _CHUNK_SIZE):
                chunk = slots[start : start + _CHUNK_SIZE]
                chunk[:] = (
                    _hash_seeds(texts, offset + start, len(chunk), config.seed)
                    >> 64 - _SLOT_BITS
                )
            slots.sort()
            shifted = slots[_FREQUENT_SEED_THRESHOLD:]
            excess_counts = np.unique(
                shifted[shifted == slots[: len(shifted)]], return_counts=True
            )
            tables.append(pa.table(list(excess_counts), ["slot", "excess"]))
        return pa.concat_tables(tables)

    totals = (
        bundles.visit(count_slots, "slot int, excess long")
        .groupBy("slot")
        .agg(F.sum("excess").alias("excess"))
    )
    top_slots = (
        totals.orderBy(desc("excess"), "slot").limit(_MAX_FREQUENT_SLOTS).toArrow()
    )
    frequent_mask = np.zeros(1 << _SLOT_BITS, bool)
    frequent_mask[top_slots["slot"].to_numpy()] = True
    return np.packbits(frequent_mask)


def _find_anchors(
    texts: TextBuffer,
    start: int,
    count: int,
    config: _WindowConfig,
    frequent_mask: np.ndarray,
) -> np.ndarray:
    """Return a (start, anchor, end) row for each segment of consecutive windows that share an anchor."""
    seeds_per_window = config.window - config.seed + 1
    hashes = _hash_seeds(texts, start, count + seeds_per_window - 1, config.seed)
    # Rank layout, from high to low bits: frequent-seed flag, hash, position (so the leftmost seed wins ties).
    ranks = hashes >> 17 << 16
    ranks |= (
        frequent_mask.take((hashes >> 64 - _SLOT_BITS).view(np.int64)).astype(np.uint64)
        << 63
    )
    ranks |= np.arange(len(ranks), dtype=np.uint64)
    covered = 1
    while covered < seeds_per_window:
        step = min(covered, seeds_per_window - covered)
        ranks = np.minimum(ranks[:-step], ranks[step:])
        covered += step

    # Also split segments where windows start or stop crossing a document boundary.
    ends = (
        texts.bounds[
            slice(
                *np.searchsorted(texts.bounds, [start, start + count + config.window])
            )
        ]
        - start
    )
    breaks = np.concatenate(
        [[0], np.flatnonzero(ranks[1:] != ranks[:-1]) + 1, ends, ends - config.window]
    )
    breaks = np.unique(breaks[(breaks >= 0) & (breaks < count)])
    anchors = (ranks[breaks] & 0xFFFF).astype(np.int64)
    segments = start + np.column_stack(
        [breaks, anchors, np.append(breaks[1:], count) - 1 + config.window]
    )
    return segments[segments[:, 2] <= texts.ends[texts.text_at(segments[:, 0])]]


def _generate_sorted_runs(
    bundle_id: int, texts: TextBuffer, config: _WindowConfig, frequent_mask: np.ndarray
) -> Iterator[_SortedRun]:
    """Yield a bundle's anchored suffixes as sorted runs of bounded size."""
    num_windows = len(texts.data) - config.window
    chunks = []
    for start in range(0, num_windows, _CHUNK_SIZE):
        chunks.append(
            _find_anchors(
                texts,
                start,
                min(_CHUNK_SIZE, num_windows - start),
                config,
                frequent_mask,
            )
        )
        if (
            sum(map(len, chunks)) >= _MAX_RUN_SUFFIXES
            or start + _CHUNK_SIZE >= num_windows
        ):
            (starts, anchors, ends), chunks = np.concatenate(chunks).T, []
            suffixes = texts.slices(anchors, ends)
            order = np.array(
                sorted(range(len(suffixes)), key=suffixes.__getitem__), np.int64
            )
            suffixes = _take(suffixes, order)
            anchors = anchors[order]
            origins = np.column_stack([np.full(len(order), bundle_id), anchors])
            lcp = np.array(compute_lcp_array(suffixes), np.int64)
            yield _SortedRun(
                suffixes, lcp, texts.slices(starts[order], anchors), origins
            )


def _find_repeated_spans(
    run: _SortedRun, config: _WindowConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (bundle, start, end) spans of a run's repeated windows, and a mask of suffixes that add a new window.

    Two windows that start ``offset`` bytes before their anchors are equal if their suffixes share the first
    ``window - offset`` bytes and their leads share the last ``offset`` bytes. Each condition splits a sort order
    of the suffixes into LCP intervals, so windows are equal when they fall in the same interval in both orders.
    """
    same_seed = run.shared >= config.seed
    rows = np.flatnonzero(same_seed | np.roll(same_seed, -1))
    suffix_lcp = run.shared[rows]
    suffix_sizes = _sizes(_take(run.suffixes, rows))
    reversed_leads = [lead[::-1] for lead in _take(run.leads, rows)]
    order = np.array(sorted(range(len(rows)), key=reversed_leads.__getitem__), np.int64)
    lead_lcp = np.array(compute_lcp_array(_take(reversed_leads, order)))
    lead_ranks = np.argsort(order)
    lead_sizes = _sizes(reversed_leads)

    min_offset = np.full(len(rows), config.window)
    max_offset = np.full(len(rows), -1)
    keep_mask = np.ones(len(run.shared), bool)
    keep_mask[rows] = False
    for offset in range(lead_sizes.max(initial=-1) + 1):
        candidates = np.flatnonzero(
            (lead_sizes >= offset) & (suffix_sizes >= config.window - offset)
        )
        suffix_groups = np.cumsum(suffix_lcp < config.window - offset)[candidates]
        lead_groups = np.cumsum(lead_lcp < offset)[lead_ranks[candidates]]
        group_keys = suffix_groups * (len(rows) + 1) + lead_groups
        group_order = np.argsort(group_keys, kind="stable")
        candidates = candidates[group_order]
        is_duplicate = np.diff(group_keys[group_order], prepend=-1) == 0
        keep_mask[rows[candidates[~is_duplicate]]] = True
        repeated = candidates[is_duplicate | np.roll(is_duplicate, -1)]
        min_offset[repeated], max_offset[repeated] = (
            np.minimum(min_offset[repeated], offset),
            offset,
        )

    # Every window of a suffix contains its anchor, so its repeated windows form one contiguous span.
    has_repeat = max_offset >= 0
    bundle_ids, anchors = run.origins[rows[has_repeat]].T
    return (
        np.column_stack(
            [
                bundle_ids,
                anchors - max_offset[has_repeat],
                anchors - min_offset[has_repeat] + config.window,
            ]
        ),
        keep_mask,
    )


def _blocks(
    run: _SortedRun,
    config: _WindowConfig,
    sender: int,
    num_partitions: int,
    prior_repeats: Sequence[np.ndarray] = (),
) -> list[dict]:
    """Hash-partition a run by seed. Repeats found so far are spread across the blocks and forwarded with them."""
    repeats, keep_mask = _find_repeated_spans(run, config)
    rows = np.flatnonzero(keep_mask)
    if not len(rows):
        return []
    seeds = (suffix[: config.seed] for suffix in _take(run.suffixes, rows))
    partition_ids = np.fromiter(
        map(xxhash.xxh3_64_intdigest, seeds), np.uint64
    ) % np.uint64(num_partitions)
    order = np.argsort(partition_ids, kind="stable")
    partitions, starts = np.unique(partition_ids[order], return_index=True)
    repeat_chunks = np.array_split(
        np.concatenate([repeats, *prior_repeats]), len(partitions)
    )
    return [
        {
            "sender": sender,
            "part": partition,
            "run": run.encode(partition_rows),
            "repeats": pack(chunk.T.ravel()),
        }
        for partition, partition_rows, chunk in zip(
            partitions.tolist(), np.split(rows[order], starts[1:]), repeat_chunks
        )
    ]


def _merge_blocks(blocks: pa.Table) -> tuple[_SortedRun, list[np.ndarray]]:
    prior_repeats = [
        unpack_array(block).reshape(3, -1).T for block in blocks["repeats"].to_pylist()
    ]
    return _SortedRun.merge(blocks["run"].to_pylist()), prior_repeats


def _merge_and_repartition(config: _WindowConfig, num_partitions: int):
    """Return a function for one merge sort level, which merges incoming runs and splits them into finer partitions."""

    def merge_group(blocks: pa.Table) -> pa.Table:
        run, prior_repeats = _merge_blocks(blocks)
        return pa.Table.from_pylist(
            _blocks(
                run, config, blocks["relay"][0].as_py(), num_partitions, prior_repeats
            ),
            _RUN_SCHEMA,
        )

    return merge_group


def _collect_repeated_spans(blocks: pa.Table, config: _WindowConfig) -> pa.Table:
    run, prior_repeats = _merge_blocks(blocks)
    return pa.table(
        list(np.concatenate([_find_repeated_spans(run, config)[0], *prior_repeats]).T),
        ["bundle", "start", "end"],
    )


def _remove_repeated_spans(documents: pa.Table, repeats: pa.Table) -> dict:
    texts = TextBuffer(documents["text"])
    starts, ends = merge_spans(repeats["start"].to_numpy(), repeats["end"].to_numpy())
    return {
        "n_bytes": texts.sizes,
        "n_removed": segment_sums(ends - starts, np.searchsorted(starts, texts.bounds)),
        "removed_spans": texts.spans(starts, ends),
        "kept_bytes": texts.without(starts, ends),
    }


def _take(strings: Sequence[bytes], indices: np.ndarray) -> list[bytes]:
    return [strings[index] for index in indices.tolist()]


def _sizes(strings: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(len, strings), np.int64, len(strings))
