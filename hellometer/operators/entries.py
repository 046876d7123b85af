"""Flatten nested batches into one row per handshake."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from hellometer.sources.inputs import ENTRY_FIELDS


def explode_entries(
    batches_df: DataFrame, fields: Iterable[str] | None = None
) -> DataFrame:
    """Explode ``entries`` into one row per element, with its position ``entry_no`` and the other batch columns.

    Null and empty arrays produce no rows, and a null element produces null fields. Spark reads every leaf of an
    exploded struct, so pass the required ``fields`` to enable nested column pruning.
    """
    batch_cols = [column for column in batches_df.columns if column != "entries"]
    if fields is None:
        entries_df = batches_df.selectExpr(
            *batch_cols, "posexplode(entries) AS (entry_no, entry)"
        )
        field_exprs = [
            f"entry.raw.{path} AS {name}" for name, path in ENTRY_FIELDS.items()
        ]
        return entries_df.selectExpr(*batch_cols, "entry_no", *field_exprs)
    field_names = list(fields)
    arrays_df = batches_df.selectExpr(
        *batch_cols,
        *(f"entries.raw.{ENTRY_FIELDS[name]} AS {name}" for name in field_names),
    )
    entries_df = arrays_df.selectExpr(
        *batch_cols,
        f"posexplode(arrays_zip({', '.join(field_names)})) AS (entry_no, entry)",
    )
    return entries_df.selectExpr(*batch_cols, "entry_no", "entry.*")
