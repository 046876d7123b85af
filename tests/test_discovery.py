"""Tests for project panel sampling and platform template discovery. The platform strings are synthetic."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from hellometer.insights import customers
from hellometer.quality.templates import discover_templates
from tests.samples import (
    CATALOG,
    GO,
    JAVA,
    SPARK,
    handshake,
    oid,
    collect_dicts,
    values,
)


def test_panel_samples_ten_percent_per_stratum_with_all_rows_regardless_of_order(
    spark, warehouse_of, output
):
    stratum_sizes = {JAVA: 200, GO: 11, SPARK: 1}
    projects = [
        (name, f"{name} {i}")
        for name, size in stratum_sizes.items()
        for i in range(size)
    ]
    rows = [
        handshake("2020-10-01", gid, driver)
        for name, gid in projects
        for driver in (name, name, JAVA)
    ]
    panel_df = customers.write_panel(
        warehouse_of(handshakes=[*rows, handshake("2020-10-01", None)]).activity, output
    )

    sampled = collect_dicts(panel_df)
    assert Counter(row["main_driver"] for row in sampled) == {
        name: math.ceil(size / 10) for name, size in stratum_sizes.items()
    }
    assert sum(row["weight"] for row in sampled) == pytest.approx(len(projects))
    stored_df = customers.PANEL_HANDSHAKES.open(spark, output).read()
    assert Counter(values(stored_df, "gid")) == {
        row["gid"]: row["handshakes"] for row in sampled
    }

    reversed_df = warehouse_of(handshakes=rows[::-1]).activity
    assert values(customers.sample_stratified_panel(reversed_df)) == values(panel_df)
    assert values(customers.sample_stratified_panel(reversed_df, seed=1)) != values(
        panel_df
    )


def test_templates_mask_values_infer_text_slots_and_cover_all_unparsed_rows(
    warehouse_of,
):
    driver_platforms = [
        *(
            ("other", f"Beam/{vendor}/22.{i}")
            for i, vendor in enumerate(["Ash", "Birch Ltd", "Cedar"])
        ),
        (SPARK, "cc 9.2.1 cfg=0x1f -O=1 -O=2 -O=3"),
        (None, "cc 10.0 cfg=0xa0 -O=7 -O=8"),
        (JAVA, ""),
        (JAVA, "Java/Vendor/11"),
        (JAVA, None),
    ]
    rows = [
        handshake(None, oid(i), driver, p=platform)
        for i, (driver, platform) in enumerate(driver_platforms)
    ]
    templates_df = discover_templates(
        warehouse_of(handshakes=rows * 2).handshakes, CATALOG
    )
    assert values(
        templates_df,
        "rank",
        "template",
        "slots",
        "projects",
        "handshakes",
        "main_driver",
    ) == [
        (1, "Beam/<text>/<version>", 2, 3, 6, "other"),
        (2, "cc <version> cfg=<hex> -O=<number> ...", 3, 2, 4, SPARK),
        (3, "", 0, 1, 2, JAVA),
    ]
