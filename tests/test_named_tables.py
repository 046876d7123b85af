"""Tests for reading inputs and outputs by table name, using lake tables as inputs, and exporting documents."""

from __future__ import annotations

import json
import uuid
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, upper

from hellometer.cli import main
from hellometer.plans import (
    daily,
    export,
    ingest,
    maintenance,
    monthly,
    queries,
    refresh,
)
from hellometer.sources import inputs
from hellometer.sources.tables import TableSpec
from hellometer.sources.warehouse import Warehouse
from hellometer.statements import SHARED_SQL_PATH
from tests.comparing import assert_same_table, run_sql
from tests.samples import (
    AS_OF,
    CATALOG,
    CSHARP,
    GO,
    SCALA,
    batch,
    entry,
    make_df,
    handshake,
    oid,
    on,
    values,
)

# Synthetic batch ID that encodes an ingestion date of 2020-10-05.
OCTOBER_BATCH_ID = "5f7b0000" + "0" * 16


@pytest.fixture
def namespace() -> str:
    return f"test_{uuid.uuid4().hex}"


def test_named_table_returns_only_current_rows_after_rerun_and_delete(
    spark, warehouse_of, output, namespace
):
    batches = [batch(day, [entry()]) for day in ("2020-10-31", "2020-11-01")]
    warehouse = warehouse_of(batches=batches, handshakes=[handshake("2020-10-05")])
    cli_args = [
        "--input",
        warehouse.folder,
        "--output",
        output,
        "--as-of",
        str(AS_OF),
        "--jobs",
        "daily",
        "monthly",
    ]
    assert main(["refresh", *cli_args, "--namespace", namespace]) is None
    assert main(["refresh", *cli_args, "--overlap-days", "5"]) is None
    assert spark.sql(f"SELECT * FROM {namespace}.drivers_latest_month").count() == 1
    assert spark.sql(f"SELECT * FROM {namespace}.stats_internal_daily").isEmpty()
    external_daily = daily.EXTERNAL_DAILY.open(spark, output)
    assert_same_table(
        spark.table(f"{namespace}.stats_external_daily"), external_daily.read()
    )
    maintenance.delete_days(external_daily, on("2020-10-01"), on("2020-11-01"))
    assert values(
        spark.newSession().table(f"{namespace}.stats_external_daily"), "day"
    ) == [1]


def test_named_table_reflects_purge(spark, warehouse_of, output, namespace):
    batches_df = warehouse_of(
        batches=[batch("2020-10-05", [entry(), entry(a="acmedump")])]
    ).batches
    table = maintenance.store_daily_rollup(batches_df, CATALOG, output)
    table.expose(namespace)
    maintenance.purge_external_apps(table, CATALOG, on("2020-10-01"), on("2020-11-01"))
    assert values(spark.table(f"{namespace}.{table.spec.name}"), "a") == ["acmedump"]


def test_named_table_supports_arbitrary_partition_values(spark, output, namespace):
    table = TableSpec("parts", "part string, amount bigint", "part").open(spark, output)
    rows = [(None, 1), ("007", 2), ("it's a/b=%20\\", 3)]
    table.expose(namespace)
    table.replace(make_df(spark, rows, table.spec.schema))
    assert values(spark.table(f"{namespace}.parts")) == rows


def test_named_input_columns_are_resolved_by_name(spark, odd_folder, namespace):
    source_df = spark.read.parquet(f"{odd_folder}/handshakes_nested.parquet")
    source_df.select(lit(1).alias("ts"), *reversed(source_df.columns)).createTempView(
        namespace
    )
    warehouse = Warehouse(spark, tables={"handshakes_nested": namespace})
    assert_same_table(warehouse.batches, Warehouse(spark, odd_folder).batches)


def test_missing_input_table_or_columns_fail_job_before_any_write(
    spark, odd_folder, tmp_path, output, namespace
):
    flat_df = spark.read.parquet(f"{odd_folder}/handshakes_flat.parquet")
    flat_df.drop("mv", "processed_date").write.parquet(str(tmp_path / "narrow table"))
    flat_df.drop("rt").createTempView(namespace)
    cases = {
        "mv, processed_date": Warehouse(
            spark, odd_folder, paths={"handshakes_flat": str(tmp_path / "narrow table")}
        ),
        "handshakes_flat: rt": Warehouse(
            spark, odd_folder, tables={"handshakes_flat": namespace}
        ),
        "no table nowhere": Warehouse(
            spark, odd_folder, tables={"app_rules": "nowhere"}
        ),
    }
    for expected_message, warehouse in cases.items():
        failures = refresh.run_refresh(
            warehouse, output, AS_OF, ["monthly", "connectors", "dev_tools"], namespace
        )
        assert [type(failure) for failure in failures.values()] == [
            inputs.InvalidInputError
        ] * 3
        assert expected_message in str(failures["monthly"])
    assert not Path(output).exists()


def test_monthly_job_reads_current_rows_from_flattened_or_migrated_lake(
    spark, warehouse_of, output
):
    source = warehouse_of(
        batches=[
            batch("2020-10-04", [entry()], batch_id=batch_id)
            for batch_id in (OCTOBER_BATCH_ID, "x")
        ]
    )
    for _ in range(2):
        flattened_lake = ingest.load_flat_lake(source.batches, output)
        migrated_lake = ingest.migrate_to_lake(
            source.batches, source.dump_lines, output
        )
    for lake in (flattened_lake, migrated_lake):
        warehouse = Warehouse(
            spark, source.folder, paths={"handshakes_flat": lake.path}
        )
        assert values(warehouse.handshakes, "processed_date") == [None, "2020-10-05"]
        assert [
            load.usage_rows for load in monthly.run_monthly(warehouse, output, AS_OF)
        ] == [1]


def test_exported_documents_have_typed_values_and_nest_only_two_part_fields(
    spark, warehouse_of, output
):
    rows = [
        handshake("2020-10-03 09:15:00.250", None, SCALA, p="Java/Acme/11|Scala/2.13"),
        handshake("2020-10-03", oid(1), CSHARP, p=".NET Core 3.1"),
        handshake("2020-09-03", oid(1), GO, p="go", os='two\nlines "é"'),
        handshake("2020-09-03", oid(1), GO, p='{"java":"1"}'),
    ]
    data_dir = warehouse_of(handshakes=rows).folder
    for _ in range(2):
        exported_df = queries.result_documents_export(spark, data_dir, output)
    documents = {
        p: json.loads(document) for p, document in values(exported_df, "p", "document")
    }
    assert exported_df.count() == 4
    assert documents["Java/Acme/11|Scala/2.13"] == {
        **dict.fromkeys(["dv", "os", "osa", "osv", "sv", "gid"]),
        **{
            "d": SCALA,
            "p": "Java/Acme/11|Scala/2.13",
            "m": 10,
            "y": 2020,
            "prov": "Acme",
        },
        "ts": {"$date": "2020-10-03T09:15:00.250Z"},
        "lver": {"java": "11", "scala": "2.13"},
    }
    assert documents[".NET Core 3.1"]["fr"] == {"fname": ".NET Core", "fv": "3.1"}
    assert (documents["go"]["lver"], documents["go"]["gid"]) == ("", {"$oid": oid(1)})
    assert set(values(exported_df.filter("m = 9"), "paths")) == {
        "d,dv,gid.$oid,lver,m,os,osa,osv,p,sv,ts.$date,y"
    }


def test_documents_failing_round_trip_check_are_not_published(
    spark, warehouse_of, output, monkeypatch
):
    monthly.run_monthly(
        warehouse_of(handshakes=[handshake("2020-10-05", os="x")]), output, AS_OF
    )
    original_to_documents = export.to_documents
    monkeypatch.setattr(
        export,
        "to_documents",
        lambda df: original_to_documents(df.withColumn("os", upper("os"))),
    )
    with pytest.raises(ValueError, match="don't restore"):
        export.export_history(spark, output)
    assert export.MONTHLY_DOCUMENTS.open(spark, output).paths() == []


def test_export_includes_every_loadable_month(spark, data_folder, odd_folder):
    history_sql = """SELECT r.* EXCLUDE (month, family, ts), month(month)::INT AS m, year(month)::INT AS y, ts,
        x.* EXCLUDE (d, p) FROM loadable_monthly_rows r LEFT JOIN parsed_monthly x USING (d, p)
        WHERE month < '2020-11-01'"""
    for data_dir in (data_folder("sf0.01"), odd_folder):
        exported_df = queries.result_documents_export(spark, data_dir).drop(
            "paths", "document"
        )
        assert_same_table(
            exported_df,
            run_sql(SHARED_SQL_PATH.read_text("utf-8") + history_sql, data_dir),
        )
