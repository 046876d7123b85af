"""Compute corpus-wide aggregates by 64-bit key and return them to every bundle that contains the key.

This combines a group-by with a join back to the input. Each bundle sends each key once with its partial aggregate,
so even the most frequent word is one entry per bundle. Responses list one value per key in request order, so they
omit the keys. For a large corpus, intermediate relay stages combine the blocks of several senders.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from hellometer.llm.arrays import (
    HashGroups,
    bounds_of,
    pack,
    find_run_starts,
    unpack_array,
)
from hellometer.llm.bundles import DocumentBundles, materialize_blocks

_ROUTING_FIELDS = [
    ("topic", pa.string()),
    ("level", pa.int64()),
    ("part", pa.int64()),
    ("sender", pa.int64()),
]
_REQUEST_SCHEMA = pa.schema(
    [*_ROUTING_FIELDS, ("keys", pa.binary()), ("shares", pa.binary())]
)
_RESPONSE_SCHEMA = pa.schema(
    [
        *_ROUTING_FIELDS,
        ("values", pa.binary()),
        ("nonzero", pa.int64()),
        ("total", pa.float64()),
    ]
)


@dataclass(frozen=True)
class LookupSpec:
    """How to combine a key's partial aggregates and derive the response from the totals (one row per measure)."""

    combine: np.ufunc = np.add
    conclude: Callable[[np.ndarray], np.ndarray] = lambda totals: totals[0]


class LookupRequest(NamedTuple):
    """A bundle's sorted, distinct keys, with one row of integer partial aggregates (``shares``) per measure."""

    topic: str
    level: int
    keys: np.ndarray
    shares: Sequence[np.ndarray]


class DistributedLookup:
    """Run rounds of lookups across all bundles. Each round's responses are materialized and passed to later rounds."""

    def __init__(self, bundles: DocumentBundles, specs: dict[str, LookupSpec]) -> None:
        self._bundles, self._topics = bundles, specs
        self.replies: DataFrame | None = None

    def ask(
        self,
        build_requests: Callable[[pa.Table, pa.Table | None], Iterable[LookupRequest]],
    ) -> None:
        """Run one round, building each bundle's requests from its documents and its earlier responses."""
        hops = self._bundles.hops

        def build_request_blocks(
            bundle_id: int, documents: pa.Table, responses: pa.Table | None
        ) -> pa.Table:
            return _blocks(build_requests(documents, responses), bundle_id, hops[0])

        requests = self._bundles.visit(
            build_request_blocks, from_arrow_schema(_REQUEST_SCHEMA), self.replies
        )
        responses = materialize_blocks(
            _route(requests, self._topics, hops).withColumnRenamed("sender", "bundle"),
            "replies",
        )
        self.replies = (
            responses if self.replies is None else self.replies.union(responses)
        )

    def tally(self, topic: str, level: int) -> tuple[int, int]:
        """Return the number of distinct keys in the corpus with a nonzero value, and the sum of their values."""
        responses = self.replies.where(
            (col("topic") == topic) & (col("level") == level)
        )
        nonzero, total = responses.agg(F.sum("nonzero"), F.sum("total")).first()
        return nonzero or 0, round(total or 0)


def get_response_values(
    responses: pa.Table | None, topic: str, level: int
) -> np.ndarray | None:
    """Return a bundle's response values in key order, or None if it made no request for this topic and level."""
    if responses is None:
        return None
    matching = responses.filter(
        pc.and_(
            pc.equal(responses["topic"], topic), pc.equal(responses["level"], level)
        )
    )
    return _concat_response_values(matching) if len(matching) else None


def relay_partition_id(hops: Sequence[int]) -> Column:
    """Assign each block to a relay. Each of the ``hops[0]`` partitions has one relay per final subpartition."""
    return pmod(xxhash64("sender", "part"), lit(hops[-1] // hops[0]))


def _route(
    requests: DataFrame, specs: dict[str, LookupSpec], hops: Sequence[int]
) -> DataFrame:
    """Return one response per request block. The requests must already be split into ``hops[0]`` partitions."""

    def compute_responses(blocks: pa.Table) -> pa.Table:
        merged = _MergedBlocks(blocks, specs)
        values = merged.topic.conclude(merged.totals())
        return merged.replies(
            values, np.count_nonzero(values), values.sum(dtype=np.float64)
        )

    def forward_requests(blocks: pa.Table) -> pa.Table:
        merged = _MergedBlocks(blocks, specs)
        group_key = blocks.select(["topic", "level", "relay"]).to_pylist()[0]
        combined = LookupRequest(
            group_key["topic"], group_key["level"], merged.groups.keys, merged.totals()
        )
        return _blocks([combined], group_key["relay"], hops[1])

    def scatter_responses(blocks: pa.Table, next_hop_responses: pa.Table) -> pa.Table:
        stats = (
            pc.sum(next_hop_responses[name]).as_py() for name in ("nonzero", "total")
        )
        return _MergedBlocks(blocks, specs).replies(
            _concat_response_values(next_hop_responses), *stats
        )

    if len(hops) == 1:
        return requests.groupBy("topic", "level", "part").applyInArrow(
            compute_responses, from_arrow_schema(_RESPONSE_SCHEMA)
        )
    relay_keys = ("topic", "level", "branch", "relay")
    staged_df = materialize_blocks(
        requests.withColumns(
            {"branch": col("part"), "relay": relay_partition_id(hops)}
        ),
        "questions",
    )
    next_hop_df = _route(
        staged_df.groupBy(*relay_keys).applyInArrow(
            forward_requests, from_arrow_schema(_REQUEST_SCHEMA)
        ),
        specs,
        hops[1:],
    )
    next_hop_df = next_hop_df.selectExpr(
        "*", f"part DIV {hops[1] // hops[0]} AS branch", "sender AS relay"
    )
    return (
        staged_df.groupBy(*relay_keys)
        .cogroup(next_hop_df.groupBy(*relay_keys))
        .applyInArrow(scatter_responses, from_arrow_schema(_RESPONSE_SCHEMA))
    )


def _blocks(
    requests: Iterable[LookupRequest], sender: int, num_partitions: int
) -> pa.Table:
    """Range-partition requests into blocks that cover equal ranges of the key space."""
    blocks = []
    for topic, level, keys, partials in requests:
        partials = _downcast_integers(np.stack(partials))
        partition_ids = (keys >> 32) * np.uint64(num_partitions) >> 32
        bounds = np.append(find_run_starts(partition_ids), len(keys))
        for start, end in zip(bounds[:-1], bounds[1:]):
            payload = pack(keys[start:end]), pack(partials[:, start:end].ravel())
            blocks.append(
                dict(
                    zip(
                        _REQUEST_SCHEMA.names,
                        (topic, level, int(partition_ids[start]), sender, *payload),
                    )
                )
            )
    return pa.Table.from_pylist(blocks, _REQUEST_SCHEMA)


class _MergedBlocks:
    """The request blocks received by one task, grouped by key."""

    def __init__(self, blocks: pa.Table, specs: dict[str, LookupSpec]) -> None:
        self._blocks = blocks
        self.topic = specs[blocks["topic"][0].as_py()]
        keys = [unpack_array(block.as_py()) for block in blocks["keys"]]
        self._sizes = [len(block) for block in keys]
        self.groups = HashGroups(np.concatenate(keys))

    def totals(self) -> np.ndarray:
        blocks = zip(self._blocks["shares"], self._sizes)
        partials = np.hstack(
            [unpack_array(block.as_py()).reshape(-1, size) for block, size in blocks]
        )
        sorted_partials = partials.take(self.groups.order, axis=1)
        return np.stack(
            [
                self.topic.combine.reduceat(row.astype(np.int64), self.groups.firsts)
                for row in sorted_partials
            ]
        )

    def replies(self, values: np.ndarray, nonzero: int, total: float) -> pa.Table:
        """Build each sender's response. Only the first carries ``nonzero`` and ``total``, to avoid double counting."""
        requested_values = self.groups.spread(_downcast_integers(values))
        packed = [
            pack(block_values)
            for block_values in np.split(requested_values, bounds_of(self._sizes)[1:-1])
        ]
        zeros = [0] * (len(packed) - 1)
        routing_columns = [self._blocks[name] for name, _ in _ROUTING_FIELDS]
        return pa.table(
            [*routing_columns, packed, [nonzero, *zeros], [total, *zeros]],
            schema=_RESPONSE_SCHEMA,
        )


def _concat_response_values(responses: pa.Table) -> np.ndarray:
    blocks = responses["values"].to_pylist()
    return np.concatenate(
        [unpack_array(blocks[row]) for row in np.argsort(responses["part"].to_numpy())],
        dtype=np.int64,
    )


def _downcast_integers(values: np.ndarray) -> np.ndarray:
    """Cast integers to the smallest signed dtype that can hold them."""
    max_magnitude = max(int(values.max(initial=0)), ~int(values.min(initial=0)))
    return values.astype(np.min_scalar_type(~max_magnitude))
