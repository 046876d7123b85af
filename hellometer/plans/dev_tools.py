"""Developer tool job: write one row per month of paid and free organisation counts to each tool's table."""

from __future__ import annotations

from datetime import date

from hellometer.periods import as_day, get_month_start
from hellometer.reports.dev_tools import tool_free_vs_paid
from hellometer.session import materialize
from hellometer.sources.catalog import DEV_TOOLS
from hellometer.sources.tables import (
    TableSpec,
    overwrite_table_partitions,
    split_by_column,
)
from hellometer.sources.warehouse import Warehouse

# ``month`` is null when the tool had no usage, so the tables are partitioned by ``report_month``.
_COLUMNS = """report_month date, month timestamp,
    num_paid_orgs_tool_usage bigint, num_free_orgs_tool_usage bigint,
    num_paid_orgs_total bigint, num_free_orgs_total bigint"""

TOOL_TABLES = {
    tool: TableSpec(f"{tool}_monthly_free_paid", _COLUMNS, "report_month")
    for tool in DEV_TOOLS
}


def run_dev_tools(warehouse: Warehouse, output: str, as_of: date) -> None:
    """Write the report for the last full month before ``as_of``."""
    backfill_dev_tools(
        warehouse, output, get_month_start(as_of, -1), get_month_start(as_of)
    )


def backfill_dev_tools(
    warehouse: Warehouse, output: str, start: date | str, end: date | str
) -> None:
    """Backfill the months in ``[start, end)``. Rerunning a month overwrites only that month's partition."""
    report_df = tool_free_vs_paid(
        warehouse.handshakes,
        warehouse.projects,
        warehouse.billing,
        warehouse.catalog,
        as_day(start),
        as_day(end),
    )
    overwrite_table_partitions(
        split_by_column(materialize(report_df, "tool-report"), "tool", TOOL_TABLES),
        output,
    )
