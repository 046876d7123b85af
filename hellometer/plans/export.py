"""Export the monthly history as nested, newline-delimited JSON documents for downstream consumers.

IDs and timestamps are typed objects. A language version or framework is a string, or an object if it has two parts.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, parse_json

from hellometer.functions.platform import PARSED_COLUMNS
from hellometer.plans.monthly import HISTORY
from hellometer.reports.usage import CONFIG_COLUMNS
from hellometer.sources.tables import Table, TableSpec

MONTHLY_DOCUMENTS = TableSpec(
    "drivers_monthly_documents",
    "document string, month date",
    "month",
    file_format="text",
)

# JSON keys that may hold an object, each mapped to its nested field names and their source columns.
_NESTED_FIELDS = {
    "lver": {"java": "lver_java", "scala": "lver_scala"},
    "fr": {"fname": "fr_name", "fv": "fr_version"},
}
_STRING_COLUMNS = [name for name in CONFIG_COLUMNS if name != "gid"]
_HISTORY_COLUMNS = (*CONFIG_COLUMNS, "m", "y", "ts", *PARSED_COLUMNS)


def export_history(
    spark: SparkSession, output: str, months: Iterable[date] | None = None
) -> Table:
    """Overwrite the documents for the given stored months (default: all) once the staged files pass a round-trip check."""
    history_df = HISTORY.open(spark, output).read(months)
    table = MONTHLY_DOCUMENTS.open(spark, output)
    staged = table.stage(to_documents(history_df))
    round_trip_df = parse_documents(table.read_staged(staged))
    reconciliation_df = history_df.selectExpr(*_HISTORY_COLUMNS, "1 AS copies").union(
        round_trip_df.selectExpr(*_HISTORY_COLUMNS, "-1")
    )
    if (
        not reconciliation_df.groupBy(*_HISTORY_COLUMNS)
        .agg(F.sum("copies").alias("copies"))
        .filter("copies != 0")
        .isEmpty()
    ):
        raise ValueError(
            "the exported documents don't restore the history, and were not published"
        )
    table.publish(staged, drop=staged)
    return table


def to_documents(history: DataFrame) -> DataFrame:
    """Serialize each row to a JSON ``document``. Null lver, fr and prov keys are omitted; other nulls are kept."""
    fraction_sql = "date_format(ts, if(unix_micros(ts) % 1000 = 0, 'SSS', 'SSSSSS'))"
    timestamp_sql = (
        f"""concat(date_format(ts, "yyyy-MM-dd'T'HH:mm:ss."), {fraction_sql}, 'Z')"""
    )
    typed_fields_sql = f"if(gid IS NULL, NULL, named_struct('$oid', gid)) AS gid, named_struct('$date', {timestamp_sql}) AS ts"
    struct_exprs = []
    for key, subfields in _NESTED_FIELDS.items():
        subfields_sql = ", ".join(
            f"{column} AS {name}" for name, column in subfields.items()
        )
        struct_exprs.append(
            f"if(coalesce({', '.join(subfields.values())}) IS NULL, NULL, struct({subfields_sql})) AS {key}"
        )
    json_fragments = [
        f"to_json(struct({', '.join(_STRING_COLUMNS)}, m, y, {typed_fields_sql}), map('ignoreNullFields', 'false'))",
        "to_json(struct(lver, fr, prov), map('ignoreNullFields', 'true'))",
        f"to_json(struct({', '.join(struct_exprs)}), map('ignoreNullFields', 'true'))",
    ]
    unwrapped_sql = f"transform(array({', '.join(json_fragments)}), piece -> nullif(substr(piece, 2, length(piece) - 2), ''))"
    return history.withColumn(
        "document", expr(f"concat('{{', array_join({unwrapped_sql}, ','), '}}')")
    )


def parse_documents(documents: DataFrame) -> DataFrame:
    """Parse each JSON ``document`` back into a history row, adding the sorted ``paths`` of its leaf fields."""

    def extract_field(*keys: str, data_type: str = "string") -> str:
        return f"""variant_get(parsed, '${"".join(f'["{key}"]' for key in keys)}', '{data_type}')"""

    column_exprs = {name: extract_field(name) for name in (*_STRING_COLUMNS, "prov")}
    column_exprs |= {
        "gid": extract_field("gid", "$oid"),
        "ts": extract_field("ts", "$date", data_type="timestamp"),
    }
    column_exprs |= {name: extract_field(name, data_type="int") for name in ("m", "y")}
    for key, subfields in _NESTED_FIELDS.items():
        column_exprs[key] = (
            f"if(schema_of_variant({extract_field(key, data_type='variant')}) = 'STRING', {extract_field(key)}, NULL)"
        )
        column_exprs |= {
            column: extract_field(key, name) for name, column in subfields.items()
        }
    nested_paths_sql = "transform(map_keys(try_cast(member.value AS map<string, variant>)), name -> concat(member.key, '.', name))"
    entries_sql = "map_entries(CAST(parsed AS map<string, variant>))"
    leaf_paths_sql = f"flatten(transform({entries_sql}, member -> coalesce({nested_paths_sql}, array(member.key))))"
    paths_sql = f"array_join(sort_array({leaf_paths_sql}), ',')"
    parsed_df = documents.withColumn("parsed", parse_json("document"))
    return parsed_df.selectExpr(
        *(f"{column_exprs[name]} AS {name}" for name in _HISTORY_COLUMNS),
        f"{paths_sql} AS paths",
        "document",
    )
