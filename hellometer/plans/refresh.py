"""Single entry point for the daily, monthly, connector and developer tool jobs."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from hellometer.plans import connectors, daily, dev_tools, monthly
from hellometer.session import run_in_parallel
from hellometer.sources.inputs import InvalidInputError
from hellometer.sources.tables import TableSpec
from hellometer.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class Job(NamedTuple):
    run: Callable[..., object]
    tables: tuple[TableSpec, ...]


JOBS = {
    "daily": Job(daily.run_daily, (daily.INTERNAL_DAILY, daily.EXTERNAL_DAILY)),
    "monthly": Job(
        monthly.run_monthly, (monthly.HISTORY, monthly.LATEST_MONTH, monthly.TRENDS)
    ),
    "connectors": Job(connectors.run_connectors, connectors.CONNECTOR_TABLES),
    "dev_tools": Job(dev_tools.run_dev_tools, tuple(dev_tools.TOOL_TABLES.values())),
}


def run_refresh(
    warehouse: Warehouse,
    output: str,
    as_of: date,
    jobs: Iterable[str] = tuple(JOBS),
    namespace: str | None = None,
    overlap_days: int = 0,
    use_registry: bool = False,
) -> dict[str, Exception]:
    """Run the given jobs in parallel and return the exceptions of failed jobs, keyed by job name.

    The jobs share no tables, so one failure does not block the others, and an interrupted refresh is safe to
    rerun. If ``namespace`` is set, the tables are registered there so they can be queried by name. A job with invalid
    input writes nothing. ``overlap_days`` is passed to the daily job and ``use_registry`` to the connector job.
    """
    selected_jobs = {name: JOBS[name] for name in jobs}
    job_options = {
        "daily": {"overlap_days": overlap_days},
        "connectors": {"use_registry": use_registry},
    }

    def try_run_job(name: str) -> Exception | None:
        try:
            selected_jobs[name].run(
                warehouse, output, as_of, **job_options.get(name, {})
            )
        except Exception as error:
            log.exception("the %s job failed", name)
            return error
        return None

    errors_by_job = dict(
        zip(selected_jobs, run_in_parallel(warehouse.spark, try_run_job, selected_jobs))
    )
    if namespace:
        started_jobs = [
            job
            for name, job in selected_jobs.items()
            if not isinstance(errors_by_job[name], InvalidInputError)
        ]
        tables = [
            spec.open(warehouse.spark, output)
            for job in started_jobs
            for spec in job.tables
        ]
        run_in_parallel(warehouse.spark, lambda table: table.expose(namespace), tables)
    return {name: error for name, error in errors_by_job.items() if error is not None}


def count_table_rows(spark: SparkSession, output: str) -> DataFrame:
    """Return the ``row_count`` of each job's tables, with 0 for tables that have never been written."""
    count_dfs = [
        spec.open(spark, output)
        .read()
        .selectExpr(
            f"'{name}' AS job", f"'{spec.name}' AS table_name", "count(*) AS row_count"
        )
        for name, job in JOBS.items()
        for spec in job.tables
    ]
    return reduce(DataFrame.union, count_dfs)
