"""Tests for JSON export parsing, ingestion and profiling. The malformed lines are synthetic."""

from __future__ import annotations

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hellometer.plans import ingest
from hellometer.plans.queries import dump_ingest
from hellometer.quality.census import profile_json_fields
from hellometer.sources import dump
from hellometer.sources.strict_json import parse_object
from hellometer.streaming.queries import stream_dump_ingest
from tests.samples import at, make_df, values


def line(extra_fields: str = "") -> str:
    return '{"_id":{"$oid":"a"}' + extra_fields + "}"


def timed(text: str) -> str:
    return line(',"rt":{"$date":"' + text + '"}')


def make_lines_df(spark, lines):
    return make_df(spark, enumerate(lines), "line_no bigint, line string")


def test_line_must_be_exactly_one_strict_json_object(spark):
    not_json = [
        None,
        "",
        " ",
        "null",
        "5",
        f"[{line()}]",
        line()[:-1],
        line() + " x",
        line() * 2,
        line() + ",{}]}",
    ]
    not_json += [
        line(',"z":NaN'),
        line(',"z":01'),
        line(',"z":[1,]'),
        line(',"z":"a\tb"'),
        line().replace('"', "'"),
    ]
    no_id = ["{}", '{"_id":null}', '{"_id":{"$oid":null}}', '{"_ID":{"$oid":"a"}}']
    bad_time = [
        timed(text)
        for text in (
            "",
            "2020-08-03",
            "2020-08-03T09:15:00",
            "2020-02-30T09:15:00Z",
            "now",
        )
    ]
    valid = [
        f" {line()}\r",
        line(',"z":1,"z":[{}]'),
        line(',"rt":null'),
        line(',"_seal":{},"unreadable":1'),
    ]
    lines_by_error = {
        "not_json": not_json,
        "no_id": no_id,
        "bad_time": bad_time,
        None: valid,
    }
    error_by_line = {
        text: error for error, texts in lines_by_error.items() for text in texts
    }
    assert (
        dict(
            values(
                dump.parse_lines(make_lines_df(spark, error_by_line)), "line", "problem"
            )
        )
        == error_by_line
    )


def test_parses_timezone_offsets_and_decodes_escapes(spark):
    timestamps = [
        "2020-08-03T09:15Z",
        "2020-08-03T11:15:00+02:00",
        "2020-08-03T08:45:00.000-0030",
    ]
    assert (
        values(dump.parse_lines(make_lines_df(spark, map(timed, timestamps))), "rt")
        == [at("2020-08-03 09:15")] * 3
    )
    escaped = line(r',"mv":" é🙂\n"')
    assert values(dump.parse_lines(make_lines_df(spark, [escaped])), "mv") == [" é🙂\n"]


def test_keeps_first_valid_line_per_batch_and_quarantines_the_rest(spark, output):
    lines = [timed("never"), line(',"mv":"first"'), line(',"mv":"second"'), None]
    ingest.ingest_export(make_lines_df(spark, lines), output)
    assert values(
        ingest.ACCEPTED_BATCHES.open(spark, output).read(), "line_no", "mv"
    ) == [(1, "first")]
    assert values(ingest.QUARANTINED_LINES.open(spark, output).read()) == [
        (0, lines[0], "bad_time"),
        (2, lines[2], "repeat"),
        (3, None, "not_json"),
    ]


def test_numbered_export_round_trips_null_empty_and_tabbed_lines(spark, output):
    lines_df = make_lines_df(spark, [None, "", "a\tb\r", "é"])
    dump.write_numbered_export(lines_df, output)
    assert values(dump.read_numbered_export(spark, output)) == values(lines_df)


def test_line_numbers_are_contiguous_across_files_and_splits(spark, tmp_path):
    lines = [f"line {i}" for i in range(600)]
    (tmp_path / "b.jsonl").write_text("\n".join(lines[100:]))
    (tmp_path / "a.jsonl").write_text("\n".join(lines[:100]))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    assert values(dump.read_export(session, str(tmp_path))) == list(
        enumerate(lines, start=1)
    )


def test_profiler_traverses_nested_fields_and_keeps_last_duplicate_key(spark):
    lines = [
        '{"a":1,"a":[[true,null],[]],"\\u0062":{"":"x"}}',
        '{"a":[[false]]}',
        '{"a":NaN}',
        "[1]",
        None,
    ]
    assert values(profile_json_fields(make_lines_df(spark, lines).repartition(2))) == [
        ("a", "array", 2, 2, 0),
        ("a[]", "array", 3, 2, 0),
        ("a[][]", "boolean", 2, 2, 0),
        ("a[][]", "null", 1, 1, 0),
        ("b", "object", 1, 1, 0),
        ("b.", "string", 1, 1, 0),
    ]


def nest_in_arrays(depth: int, inner: str = "1") -> str:
    return "[" * depth + inner + "]" * depth


def test_profiler_handles_nesting_beyond_recursion_limit(spark):
    profile_df = profile_json_fields(
        make_lines_df(
            spark,
            [
                '{"a":' + nest_in_arrays(12_000) + "}",
                '{"a":' + nest_in_arrays(12_000, "1,") + "}",
            ],
        )
    )
    assert values(profile_df.groupBy("json_type").sum("line_count")) == [
        ("array", 12_000),
        ("number", 1),
    ]


@pytest.mark.parametrize("query", [dump_ingest, stream_dump_ingest])
def test_accepts_batch_with_deeply_nested_or_oversized_unknown_field(
    spark, warehouse_of, query
):
    unknown_values = [
        nest_in_arrays(1_100),
        nest_in_arrays(12_000),
        "9" * 1_200,
        '{"' + "k" * 60_000 + '":0}',
        nest_in_arrays(1_100, "01"),
    ]
    lines = [
        {
            "line_no": i,
            "line": f'{{"z":{value},"_id":{{"$oid":"{i}"}},"entries":[{{}}]}}',
        }
        for i, value in enumerate(unknown_values)
    ]
    accepted_df = query(spark, warehouse_of(dump_lines=lines).folder).filter(
        "batch_id IS NOT NULL"
    )
    assert values(accepted_df, "batch_id") == ["0", "1", "2", "3"]


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*"[]{},: ", '"k"', '{"k":', "[1]", "{}", "-1e3", "null", "01", "NaN"]
        ),
        max_size=6,
    )
)
def test_parsing_is_independent_of_nesting_depth(fragments):
    inner = "".join(fragments)
    shallow, deep = (
        parse_object('{"a":' + nest_in_arrays(depth, inner) + "}")
        for depth in (8, 20_000)
    )
    assert (shallow is None) == (deep is None)
    if deep:
        value = deep["a"]
        for _ in range(20_000 - 8):
            [value] = value
        assert json.dumps(value) == json.dumps(shallow["a"])
