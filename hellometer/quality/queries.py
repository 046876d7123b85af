"""Data quality audits exposed as named queries over a folder of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hellometer.quality import (
    catalog_gaps,
    census,
    coverage,
    reconciliation,
    templates,
    validation,
)
from hellometer.session import resolve_output_folder
from hellometer.sources.warehouse import Warehouse


def handshake_validation(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the valid and quarantined handshakes, and return counts by arrival date and validation result."""
    warehouse = Warehouse(spark, folder)
    output = resolve_output_folder(spark, output)
    validation.validate_handshakes(warehouse.handshakes, warehouse.catalog, output)
    return validation.summarize_validation(spark, output)


def late_arrival_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Count the handshakes and projects that each monthly load misses because of its arrival cutoff."""
    return coverage.measure_late_arrival_loss(Warehouse(spark, folder).handshakes)


def arrival_wait_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Report the completeness of each monthly load by days of extra delay, to help choose a cutoff."""
    return coverage.compute_coverage_by_wait_days(Warehouse(spark, folder).activity)


def fingerprint_exclusion(spark: SparkSession, folder: str) -> DataFrame:
    """Compare monthly counts under each mode of matching the excluded client's fingerprint."""
    warehouse = Warehouse(spark, folder)
    return coverage.measure_fingerprint_impact(warehouse.handshakes, warehouse.catalog)


def field_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the completeness of handshake fields per month and driver."""
    return coverage.profile_fields(Warehouse(spark, folder).handshakes)


def source_warehouse_reconciliation(
    spark: SparkSession, folder: str, since: date = date(2020, 9, 1)
) -> DataFrame:
    """Count missing and duplicated warehouse handshakes per day, by default from the start of the nested source."""
    warehouse = Warehouse(spark, folder)
    return reconciliation.reconcile_flat_with_nested(
        warehouse.batches, warehouse.handshakes, since
    )


def resent_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Count source batches duplicated under a new ID, and how much they inflate connection counts."""
    return reconciliation.count_resent_batches(Warehouse(spark, folder).batches)


def account_link_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find projects and organisations that the free-versus-paid reports silently drop or double-count."""
    warehouse = Warehouse(spark, folder)
    return reconciliation.find_account_problems(
        warehouse.handshakes, warehouse.projects, warehouse.billing
    )


def unlisted_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Find driver names missing from the allowlist, along with the listed name each one wraps or resembles."""
    warehouse = Warehouse(spark, folder)
    return catalog_gaps.find_unlisted_drivers(warehouse.handshakes, warehouse.catalog)


def platform_parse_failures(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Report missing and unparseable platform strings per driver, and write out the unparseable ones."""
    warehouse = Warehouse(spark, folder)
    return catalog_gaps.report_parse_failures(
        warehouse.handshakes, warehouse.catalog, resolve_output_folder(spark, output)
    )


def platform_template_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Infer templates for unparsed platform strings, ranked by project count."""
    warehouse = Warehouse(spark, folder)
    return templates.discover_templates(warehouse.handshakes, warehouse.catalog)


def vendor_rule_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Find applications that the daily and monthly jobs classify differently."""
    warehouse = Warehouse(spark, folder)
    return catalog_gaps.find_rule_mismatches(warehouse.handshakes, warehouse.catalog)


def dump_field_census(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the fields and types in the JSON export to catch schema drift before a load."""
    return census.profile_json_fields(Warehouse(spark, folder).dump_lines)
