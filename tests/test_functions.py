"""Tests for column expressions using hand-written cases. The platform strings and IDs are synthetic."""

from __future__ import annotations

import pytest

from hellometer.functions.calendar import arrival, count_distinct_days
from hellometer.functions.clients import (
    driver_family,
    match_fingerprint,
    parse_version,
    format_version,
)
from hellometer.functions.platform import PARSED_COLUMNS
from hellometer.operators.enrich import enrich_platform, validate_project_ids
from hellometer.sources.catalog import AppRule, Catalog
from tests import samples
from tests.samples import CATALOG, at, make_df, collect_dicts

PLATFORMS = [
    (
        samples.JAVA,
        "Java/Some Vendor/11.0.7+4",
        {"lver": "11.0.7+4", "prov": "Some Vendor"},
    ),
    (
        samples.JAVA,
        "Java/Vendor/1.8|Scala/2.13.1",
        {"lver": "1.8|Scala", "prov": "Vendor"},
    ),
    (samples.JAVA, "//", {"lver": "", "prov": ""}),
    (samples.JAVA, "Java/Vendor", {}),
    (samples.JAVA, None, {}),
    (
        samples.SCALA,
        "Java/V/1.8|Scala/2.13.1",
        {"lver_java": "1.8", "lver_scala": "2.13.1", "prov": "V"},
    ),
    (samples.SCALA, "a|b|c|d|e", {}),
    (samples.SCALA, "Java/V/1.8|Scala", {}),
    (
        samples.PYTHON,
        "CPython 3.8.0.candidate.1|Web 5.1.1|x",
        {"lver": "CPython3.8.0", "fr": "Web5.1.1"},
    ),
    (samples.PYTHON, "CPython 3.7.3.final.10", {"lver": "CPython3.7.30"}),
    (
        samples.PYTHON,
        "CPython 3.9.0.beta.1|",
        {"lver": "CPython3.9.0.beta.1", "fr": ""},
    ),
    (samples.PYTHON, "", {"lver": ""}),
    (samples.NODE, "Node.js v12.16.1, LE, core: 3.0", {"lver": "12.16.1"}),
    (samples.NODE_ODM, "Node.js v12.16.1, LE", {}),
    (
        samples.RUBY,
        "mongoid-7.0.5, 2.7.0, x86_64-linux",
        {"lver": " 2.7.0", "fr": "mongoid-7.0.5"},
    ),
    (samples.RUBY, "2.6.5, x86_64-linux", {"lver": "2.6.5"}),
    (samples.RUBY, "mongoid-7.0.5", {}),
    (samples.GO, "go1.12 gccgo", {"lver": "1.12 gcc"}),
    (
        samples.CSHARP,
        "Mono 6.8.0 (tarball/0a1b2c3)",
        {"fr_name": "Mono", "fr_version": "6.8.0"},
    ),
    (
        samples.CSHARP,
        ".NET Core 3.1.400.02",
        {"fr_name": ".NET Core", "fr_version": "3.1.400.02"},
    ),
    (samples.CSHARP, "1\rMono 5", {"fr_name": "\rMono", "fr_version": "15"}),
    (
        samples.CSHARP,
        "ab " * 20_000 + "1.0",
        {"fr_name": " ".join(["ab"] * 20_000), "fr_version": "1.0"},
    ),
    (samples.CSHARP, "garbage", {}),
    (samples.PERL, "Perl v5.30.0 x86_64-linux", {"lver": "5.30.0"}),
    (samples.PERL, "Perl", {}),
    (None, "go1.12", {}),
]


def evaluate(spark, expression, schema, rows):
    return [
        row["value"]
        for row in collect_dicts(
            make_df(spark, rows, schema).select(expression.alias("value"))
        )
    ]


def collect_parsed_fields(enriched_df):
    return [
        {name: row[name] for name in PARSED_COLUMNS if row[name] is not None}
        for row in collect_dicts(enriched_df)
    ]


def test_platform_parsing_is_all_or_nothing(spark):
    df = make_df(spark, [case[:2] for case in PLATFORMS], "d string, p string")
    assert collect_parsed_fields(enrich_platform(df, CATALOG)) == [
        case[2] for case in PLATFORMS
    ]


def test_platform_parsing_style_depends_on_profile(spark):
    df = make_df(
        spark, [(samples.PYTHON_ODM, "CPython 3.7.3.final.0")], "d string, p string"
    )
    assert collect_parsed_fields(enrich_platform(df, CATALOG, "monthly")) == [
        {"lver": "CPython3.7.3"}
    ]
    assert collect_parsed_fields(enrich_platform(df, CATALOG, "daily")) == [{}]


def test_driver_family_uses_first_matching_marker(spark):
    family_by_driver = {
        "x-java|scala|kafka": "scala",
        "x-java|kafka|spark": "kafka",
        "x-java|spark": "spark",
        "x-java": "java",
        "nodejs|Mongoose": "nodejs | Mongoose",
        "nodejs-core": "nodejs",
        "Java": "Java",
        None: None,
    }
    assert evaluate(spark, driver_family(), "d string", zip(family_by_driver)) == list(
        family_by_driver.values()
    )


def test_parse_version_extracts_leading_major_minor_patch(spark):
    versions = {
        "v3.010.2-rc1": "3.10.2",
        "0.1.2.3": "0.1.2",
        "018.4.1": None,
        "3.1": None,
        " 1.2.3": None,
        None: None,
    }
    df = make_df(spark, zip(versions), "dv string").withColumn(
        "version", parse_version()
    )
    assert [row[0] for row in df.select(format_version("version")).collect()] == list(
        versions.values()
    )


def test_project_ids_must_be_exactly_24_hex_digits(spark):
    ids = ["AB" * 12, None, "ab" * 12 + "\n", "AB" * 11, "", "１" * 24]
    validated = collect_dicts(
        validate_project_ids(make_df(spark, zip(ids), "gid string"))
    )
    assert [row["malformed_id"] for row in validated] == [
        False,
        False,
        True,
        True,
        True,
        True,
    ]
    assert [row["gid"] for row in validated] == ["ab" * 12, *ids[1:]]


def test_arrival_compares_lexicographically_and_includes_first_of_next_month(spark):
    status_by_date = {
        "2020-09-30": "early",
        "2020-10-01": "timely",
        "2020-11-01": "timely",
        "2020-11-02": "late",
        None: "undated",
        "2020-10-5": "timely",
        "2020-11-1": "late",
        "2020-10": "early",
        " 2020-10-02": "early",
    }
    rows = [
        (at("2020-10-31 23:59:59.999"), processed_date)
        for processed_date in status_by_date
    ]
    assert evaluate(
        spark, arrival(), "ts timestamp, processed_date string", rows
    ) == list(status_by_date.values())


def test_fingerprint_matches_only_in_any_mode(spark):
    schema = "d string, dv string, osv string"
    rows = [
        ("x-java", "018.4.1", "3T 10"),
        ("x-java", "019", "3T"),
        ("x-java", "018", None),
        ("go", "018", "3T"),
    ]
    assert evaluate(spark, match_fingerprint("any"), schema, rows) == [
        True,
        True,
        False,
        False,
    ]
    assert evaluate(spark, match_fingerprint("all"), schema, rows) == [False] * 4
    with pytest.raises(ValueError, match="mode"):
        match_fingerprint("either")


def test_count_distinct_days_includes_first_and_last_day_of_month(spark):
    timestamps = ["2020-10-01", "2020-10-01 23:00", "2020-10-31", None]
    assert evaluate(
        spark, count_distinct_days(), "ts timestamp", zip(map(at, timestamps))
    ) == [2]


def test_daily_and_monthly_vendor_rules_differ_and_null_matches_neither(spark):
    app_names = list(
        zip([None, "", "acmedump", "my-acmedump", "ACME tool", "hosted|x", "hosted"])
    )
    assert evaluate(spark, CATALOG.matches("daily_vendor"), "a string", app_names) == [
        0,
        0,
        1,
        1,
        0,
        1,
        0,
    ]
    assert evaluate(
        spark, CATALOG.matches("monthly_vendor"), "a string", app_names
    ) == [0, 0, 1, 0, 1, 0, 0]
    assert (
        evaluate(spark, CATALOG.matches("no such set"), "a string", app_names)
        == [0] * 7
    )


def test_catalog_rejects_unknown_rule_type():
    with pytest.raises(ValueError, match="suffix"):
        Catalog((), (AppRule("bic", "suffix", "x"),))
