"""Fuzz tests for text handling, using thousands of random synthetic strings."""

from __future__ import annotations

import json
from random import Random

from hellometer.plans.queries import platform_enrichment
from hellometer.quality.catalog_gaps import find_unlisted_drivers
from hellometer.sources.dump import parse_lines
from hellometer.statements import get_query_sql
from tests.comparing import assert_same_table, run_sql
from tests.samples import CATALOG, make_df, handshake, values

FRAGMENTS = [
    *"//||,,   .v1é🙂\n\r\t ",
    "go",
    "Mono",
    "mongoid",
    "Node.js v",
    ".final.",
    ".candidate.7",
    "٣",
]


def edit_distance(source: str, target: str) -> int:
    prev_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        row = [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
        prev_row = row
    return prev_row[-1]


def test_platform_parsing_matches_reference_sql_for_every_style(spark, warehouse_of):
    rng = Random(4)
    platforms = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(16))) for _ in range(2000)
    ]
    rows = [
        handshake(None, d=name, p=platform)
        for name in CATALOG.styles()
        for platform in platforms
    ]
    input_dir = warehouse_of(handshakes=rows).folder
    assert_same_table(
        platform_enrichment(spark, input_dir),
        run_sql(get_query_sql(platform_enrichment), input_dir),
    )


def test_nearest_driver_name_uses_code_point_edit_distance(warehouse_of):
    rng = Random(5)
    catalog_names = CATALOG.driver_names()

    def misspell(name: str) -> str:
        for _ in range(rng.randrange(1, 6)):
            pos = rng.randrange(len(name) + 1)
            name = (
                name[:pos]
                + rng.choice(["", "X", "É", "ж", "語", "🙂"])
                + name[pos + rng.randrange(2) :]
            )
        return name

    def find_nearest(name: str) -> str | None:
        distance, best_match = min(
            (edit_distance(name.lower(), candidate.lower()), candidate)
            for candidate in catalog_names
        )
        return best_match if distance <= 3 else None

    names = {misspell(rng.choice(catalog_names)) for _ in range(1000)} - set(
        catalog_names
    )
    unlisted_df = find_unlisted_drivers(
        warehouse_of(handshakes=[handshake(None, d=name) for name in names]).handshakes,
        CATALOG,
    )
    assert dict(values(unlisted_df, "d", "nearest")) == {
        name: find_nearest(name) for name in names
    }


def test_json_validation_matches_strict_parser_on_corrupt_lines(spark):
    rng = Random(6)
    entries = [{"raw": {"driver": {"name": 'é"'}, "extra": [1.5e3, None, True]}}, {}]
    valid_line = json.dumps(
        {"_id": {"$oid": "a"}, "entries": entries, "z": {"y": [-10, "\\"]}}
    )

    def corrupt(line: str) -> str:
        pos = rng.randrange(len(line) + 1)
        suffix = line[pos + rng.choice([0, 0, 1, 1, 2, len(line)]) :]
        return line[:pos] + rng.choice(["", *"{}[],:\"'\\/ \t\x01-+.0e"]) + suffix

    def is_json_object(line: str) -> bool:
        try:
            return isinstance(json.loads(line), dict)
        except ValueError:
            return False

    lines = {corrupt(valid_line) for _ in range(20_000)}
    parsed_df = parse_lines(
        make_df(spark, enumerate(lines), "line_no bigint, line string")
    )
    assert dict(values(parsed_df, "line", "NOT problem <=> 'not_json'")) == {
        line: is_json_object(line) for line in lines
    }
