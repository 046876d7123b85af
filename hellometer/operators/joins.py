"""Joins for data with skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit, pmod, spark_partition_id

MAX_BROADCAST_BYTES = 64 << 20
NUM_SALTS = 32


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: str | None = "ts",
    max_broadcast_bytes: int | None = None,
    num_salts: int = NUM_SALTS,
) -> DataFrame:
    """Inner, left, semi or anti join ``rows`` to a lookup that has few rows per key and is cheap to read twice.

    The lookup is broadcast if its measured size is small enough. Otherwise each key is salted into ``num_salts``
    buckets. The salt hashes the ``spread_by`` column with the input partition ID, which distributes even exact
    duplicates and is deterministic across task retries. For nearly unique keys, pass ``spread_by=None`` to
    avoid replicating the lookup and leave any remaining skew to adaptive query execution.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    lookup_bytes = lookup_df.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()[0]
    if lookup_bytes <= (
        MAX_BROADCAST_BYTES if max_broadcast_bytes is None else max_broadcast_bytes
    ):
        return rows.join(broadcast(lookup_df), keys, how)
    # Force a sort-merge join: Spark estimates size from the compressed files and might still broadcast the lookup.
    if spread_by is None:
        return rows.join(lookup_df.hint("merge"), keys, how)
    salted_df = rows.withColumn(
        "_salt", pmod(F.hash(spread_by, spark_partition_id()), lit(num_salts))
    )
    replicated_df = lookup_df.withColumn(
        "_salt", expr(f"explode(sequence(0, {num_salts - 1}))")
    ).hint("merge")
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def join_salted(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: str,
    num_salts: int = 1024,
) -> DataFrame:
    """Inner join materialized ``rows`` to a lookup with unique keys that is too large to replicate for every salt.

    Each lookup row is replicated only for the salts that occur with its key. A rare key needs one copy, while a hot
    key is distributed across all ``num_salts`` buckets by the hash of the ``spread_by`` column.
    """
    salted_df = rows.withColumn("_salt", pmod(F.hash(spread_by), lit(num_salts)))
    replicated_df = salted_df.select(key, "_salt").distinct().join(lookup_df, key)
    return salted_df.join(replicated_df, [key, "_salt"]).drop("_salt")
