"""The catalog of known drivers and the rules for matching application names.

Both lists are small, manually maintained configuration. They are compiled into literal predicates instead of
being joined, so they can be pushed down to the file scan and need no shuffle or broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    expr,
    lit,
    lower,
    when,
)

from hellometer.session import collect_bounded

MAX_CATALOG_ROWS = 1000

# The daily and monthly jobs each have their own allowlist, platform styles and vendor tools.
Profile = Literal["daily", "monthly"]

DAILY_VENDOR = "daily_vendor"
MONTHLY_VENDOR = "monthly_vendor"
BI_CONNECTOR = "bic"
DEV_TOOLS = ("compass", "vscode", "new_shell")
DRIVER_CONNECTORS = ("spark", "kafka")
CONNECTORS = (*DRIVER_CONNECTORS, BI_CONNECTOR)

_MATCHERS = {
    "equals": lambda app_name, text: app_name == text,
    "contains": lambda app_name, text: app_name.contains(text),
    "prefix": lambda app_name, text: app_name.startswith(text),
    "lower_prefix": lambda app_name, text: lower(app_name).startswith(text),
}


class Driver(NamedTuple):
    driver_name: str
    in_daily: bool = True
    daily_style: str = "none"
    monthly_style: str = "none"
    connector: str = "none"


class AppRule(NamedTuple):
    rule_set: str
    match_kind: str
    match_text: str

    def met_by(self, app_name: Column) -> Column:
        return _MATCHERS[self.match_kind](app_name, self.match_text)


@dataclass(frozen=True)
class Catalog:
    drivers: tuple[Driver, ...]
    rules: tuple[AppRule, ...]

    def __post_init__(self) -> None:
        unknown_kinds = {rule.match_kind for rule in self.rules} - _MATCHERS.keys()
        if unknown_kinds:
            raise ValueError(f"unknown kinds of application rule: {unknown_kinds}")

    @classmethod
    def from_tables(cls, drivers_df: DataFrame, rules_df: DataFrame) -> Catalog:
        driver_rows = collect_bounded(
            drivers_df, MAX_CATALOG_ROWS, "the list of drivers"
        )
        rule_rows = collect_bounded(
            rules_df, MAX_CATALOG_ROWS, "the list of application rules"
        )
        return cls(
            tuple(sorted(Driver(**row.asDict()) for row in driver_rows)),
            tuple(sorted({AppRule(**row.asDict()) for row in rule_rows})),
        )

    def driver_names(self, profile: Profile = "monthly") -> list[str]:
        """Return the driver names on the profile's allowlist."""
        return [
            driver.driver_name
            for driver in self.drivers
            if driver.in_daily or profile == "monthly"
        ]

    def styles(self, profile: Profile = "monthly") -> dict[str, str]:
        """Map driver names to platform styles, for the drivers whose platform string the profile parses."""
        styles = {
            driver.driver_name: getattr(driver, f"{profile}_style")
            for driver in self.drivers
        }
        return {name: style for name, style in styles.items() if style != "none"}

    def style(self, profile: Profile = "monthly") -> Column:
        """Return the platform style of the driver in column ``d``, or null if it has none."""
        names_by_style: dict[str, list[str]] = {}
        for name, style in self.styles(profile).items():
            names_by_style.setdefault(style, []).append(name)
        driver_name = col("d")
        branches = [
            when(driver_name.isin(names), style)
            for style, names in names_by_style.items()
        ]
        return coalesce(*branches, lit(None).cast("string"))

    def rules_in(self, rule_set: str) -> list[AppRule]:
        return [rule for rule in self.rules if rule.rule_set == rule_set]

    def matches(self, *rule_sets: str) -> Column:
        """Return whether application name ``a`` matches any rule in the sets. A null name gives false, not null."""
        app_name = col("a")
        rules = [rule for rule in self.rules if rule.rule_set in rule_sets]
        exact_match = app_name.isin(
            [rule.match_text for rule in rules if rule.match_kind == "equals"]
        )
        partial_matches = (
            rule.met_by(app_name) for rule in rules if rule.match_kind != "equals"
        )
        return app_name.isNotNull() & reduce(or_, partial_matches, exact_match)

    def rules_met(self, rule_set: str) -> Column:
        """Return an array of the distinct ``match_text`` values of the set's rules that match application ``a``."""
        app_name = col("a")
        matched_texts = [
            when(rule.met_by(app_name), rule.match_text)
            for rule in self.rules_in(rule_set)
        ]
        return array_except(array(*matched_texts), expr("array(string(NULL))"))

    def uses_connector(self, connector: str) -> Column:
        """Detect connector usage: Spark and Kafka by driver name, the BI connector by application name."""
        if connector == BI_CONNECTOR:
            return self.matches(BI_CONNECTOR)
        driver_names = [
            driver.driver_name
            for driver in self.drivers
            if driver.connector == connector
        ]
        return col("d").isin(driver_names)
