"""Sample data and row builders for tests. All names, IDs and platform strings are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hellometer.sources import inputs
from hellometer.sources.catalog import AppRule, Catalog, Driver
from hellometer.sources.warehouse import Warehouse

AS_OF = date(2020, 11, 18)

JAVA = "acme-java"
SCALA = "acme-java|scala"
SPARK = "acme-java|spark"
KAFKA = "acme-java|kafka"
SINK = "acme-java|kafka|sink"
SOURCE = "acme-java|kafka|source"
PYTHON = "PyAcme"
PYTHON_ODM = "PyAcme|Odm"
NODE = "nodejs"
NODE_ODM = "nodejs|Mongoose"
RUBY = "acme-ruby"
GO = "acme-go"
CSHARP = "acme-csharp"
PERL = "Acme Perl"

CATALOG = Catalog(
    (
        Driver(JAVA, True, "java", "java"),
        Driver(SCALA, True, "scala", "scala"),
        Driver(PYTHON, True, "python", "python"),
        Driver(PYTHON_ODM, True, "none", "python"),
        Driver(NODE, True, "node", "node"),
        Driver(NODE_ODM),
        Driver(RUBY, True, "ruby", "ruby"),
        Driver(GO, True, "go", "go"),
        Driver(CSHARP, True, "csharp", "csharp"),
        Driver(PERL, True, "perl", "perl"),
        Driver(SPARK, connector="spark"),
        Driver(KAFKA, connector="kafka"),
        Driver(SINK, in_daily=False, connector="kafka"),
        Driver(SOURCE, in_daily=False, connector="kafka"),
    ),
    (
        AppRule("daily_vendor", "contains", "acmedump"),
        AppRule("daily_vendor", "contains", "hosted|"),
        AppRule("daily_vendor", "contains", "Acme Viewer"),
        AppRule("monthly_vendor", "equals", "acmedump"),
        AppRule("monthly_vendor", "prefix", "acmesh"),
        AppRule("monthly_vendor", "lower_prefix", "acme "),
        AppRule("bic", "equals", "acmesql"),
        AppRule("compass", "contains", "Acme Viewer"),
        AppRule("vscode", "contains", "editor"),
        AppRule("new_shell", "contains", "acmesh"),
    ),
)


def oid(number: int) -> str:
    """Format a number as a valid project or organisation ID (24 hex digits)."""
    return f"{number:024x}"


def at(text: str | None) -> datetime | None:
    return datetime.fromisoformat(text).replace(tzinfo=UTC) if text else None


def on(text: str | None) -> date | None:
    return date.fromisoformat(text) if text else None


def handshake(
    ts: str | None,
    gid: str | None = oid(1),
    d: str | None = JAVA,
    **overrides: str | None,
) -> dict:
    """Build a flat handshake row. ``processed_date`` defaults to the event date unless ``arrived`` is given."""
    fields = {"d": d, **overrides}
    return {
        "rt": at(ts),
        "gid__oid": gid,
        "mv": fields.get("sv"),
        **{
            f"entries__raw__{path.replace('.', '__')}": fields.get(name)
            for name, path in inputs.ENTRY_FIELDS.items()
        },
        "processed_date": fields.get("arrived", ts and ts[:10]),
    }


def entry(d: str | None = JAVA, **overrides: str | None) -> dict:
    return {
        "raw": {
            "driver": {"name": d, "version": overrides.get("dv")},
            "os": {
                "name": overrides.get("os"),
                "architecture": overrides.get("osa"),
                "version": overrides.get("osv"),
            },
            "application": {"name": overrides.get("a")},
            "platform": overrides.get("p"),
        }
    }


def batch(
    ts: str | None, entries: list | None, gid: str | None = oid(1), batch_id: str = "b"
) -> dict:
    return {
        "batch_id": batch_id,
        "rt": at(ts),
        "gid": gid,
        "mv": None,
        "entries": entries,
    }


def project(
    gid: str | None, org_id: str | None, is_internal: bool | None = False
) -> dict:
    return {
        "group_id": {"oid": gid},
        "group_org_id": org_id and {"oid": org_id},
        "group_internal_flag": is_internal,
    }


def charge(
    day: str | None,
    org_id: str | None,
    amount: float | None,
    sku: str | None = "COMPUTE",
) -> dict:
    revenue = None if amount is None else Decimal(f"{amount:.2f}")
    return {
        "usage_date": on(day),
        "org_id": {"oid": org_id},
        "sku_name": sku,
        "daily_net_revenue": revenue,
    }


def snapshot(
    day: str | None,
    cluster_id: str | None,
    bi_enabled: bool | None,
    instance_size: str | None = "M10",
    **overrides,
) -> dict:
    row = {
        "cluster_id": cluster_id,
        "date": on(day),
        "bi_connector": bi_enabled,
        "ca_instance_size": instance_size,
    }
    return {
        "week": day and on(day).isocalendar().week,
        "group_id": oid(1),
        **row,
        **overrides,
    }


def write_rows(path: Path, source: inputs.Source, rows: Iterable[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(source.schema))
        ),
        path,
    )


def write_warehouse(
    spark: SparkSession, folder: Path, **rows: Iterable[Mapping]
) -> Warehouse:
    """Write a warehouse with the sample catalog and the given tables, leaving all other tables empty."""
    sources = {
        "handshakes": inputs.FLAT_HANDSHAKES,
        "batches": inputs.NESTED_HANDSHAKES,
        "dump_lines": inputs.DUMP_LINES,
        "projects": inputs.PROJECTS,
        "billing": inputs.BILLING,
        "clusters": inputs.CLUSTER_HISTORY,
        "drivers": inputs.DRIVER_CATALOG,
        "rules": inputs.APP_RULES,
    }
    rows_by_table = dict.fromkeys(sources, ())
    rows_by_table |= {
        "drivers": map(Driver._asdict, CATALOG.drivers),
        "rules": map(AppRule._asdict, CATALOG.rules),
        **rows,
    }
    for name, table_rows in rows_by_table.items():
        write_rows(folder / f"{sources[name].name}.parquet", sources[name], table_rows)
    return Warehouse(spark, str(folder))


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    )


def collect_dicts(rows: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC regardless of the local time zone."""
    return rows.toArrow().to_pylist()


def values(rows: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples, nulls first. Return scalars if exactly one column is given."""
    tuples = [
        tuple(record.values())
        for record in collect_dicts(rows.selectExpr(*columns or "*"))
    ]
    tuples.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in tuples] if len(columns) == 1 else tuples
