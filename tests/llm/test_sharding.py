from __future__ import annotations

import re

import pandas as pd
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from hellometer.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import EDGE_CASE_DOCS, make_docs_df, collect_sorted


@pytest.fixture
def skewed(spark):
    """Return a skewed corpus where a third of the rows share one text and every other text appears twice."""
    text_expr = "if(id % 3 = 0, repeat('hot', 30), concat(id DIV 3, repeat('é', pmod(hash(id DIV 3), 90))))"
    return spark.range(30_000).selectExpr("id AS doc_id", f"{text_expr} AS text")


def assert_contiguous_slots(pdf: pd.DataFrame) -> None:
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in pdf.groupby("shard")["slot"]
    )


@pytest.mark.parametrize(("shards", "tolerance"), [(16, 0.01), (7, 0), (1, 0.001)])
def test_shard_boundaries_meet_tolerance_and_split_only_oversized_groups(
    skewed, shards, tolerance
):
    pdf = assign_shards(skewed, shards, tolerance).toPandas()
    target_size = pdf["size"].sum() / shards
    cumulative_sizes = pdf.groupby("shard")["size"].sum().cumsum()
    assert list(cumulative_sizes.index) == list(range(shards)) and sorted(
        pdf["doc_id"]
    ) == list(range(30_000))
    assert (
        cumulative_sizes - target_size * (cumulative_sizes.index + 1)
    ).abs().max() <= max(tolerance * target_size, pdf["size"].max())
    assert set(
        pdf.groupby("text")["shard"].nunique().loc[lambda count: count > 1].index
    ) <= {"hot" * 30}
    assert_contiguous_slots(pdf)


def test_assignments_depend_only_on_rows_and_seed(skewed):
    def collect_assignments(docs_df, seed=0):
        return collect_sorted(
            assign_shards(docs_df, seed=seed), "doc_id", "shard", "slot"
        )

    assert (
        collect_assignments(skewed.repartition(5))
        == collect_assignments(skewed)
        != collect_assignments(skewed, seed=1)
    )


def test_edge_case_and_duplicate_rows_each_get_a_slot(spark):
    docs = [*EDGE_CASE_DOCS * 3, (20, "x" * 2_000_000)]
    pdf = assign_shards(make_docs_df(spark, docs), shards=100).drop("text").toPandas()
    assert sorted(pdf["size"]) == sorted(
        len((text or "").encode()) + 1 for _, text in docs
    )
    assert pdf["shard"].between(0, 99).all()
    assert_contiguous_slots(pdf)


def test_documents_are_shuffled_once_and_output_is_partitioned_by_shard(
    spark, skewed, output, capsys
):
    sharded_df = assign_shards(skewed, shards=4)
    sharded_df.explain("formatted")
    plan = capsys.readouterr().out
    assert len(re.findall(r"\) Exchange", plan)) == 1 and not re.search(
        "Python|Arrow", plan
    )
    write_shards(sharded_df, output)
    assert collect_sorted(spark.read.parquet(f"{output}/shard=3")) == collect_sorted(
        sharded_df.where("shard = 3").drop("shard")
    )


def test_identical_rows_are_distributed_evenly(spark):
    sharded_df = assign_shards(make_docs_df(spark, [(None, "same")] * 400), shards=4)
    assert sorted(collect_sorted(sharded_df, "shard", "slot")) == [
        (shard, slot) for shard in range(4) for slot in range(100)
    ]


def test_heavily_duplicated_rows_do_not_skew_tasks(spark, skewed):
    docs_df = skewed.withColumn(
        "doc_id",
        expr("CASE WHEN doc_id % 3 = 0 THEN nullif(doc_id % 2, 0) ELSE doc_id END"),
    )
    # AQE would otherwise coalesce the shuffle partitions of such a small input.
    coalesce_conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce_conf_key, "false")
    try:
        pdf = assign_shards(docs_df).withColumn("task", spark_partition_id()).toPandas()
    finally:
        spark.conf.unset(coalesce_conf_key)
    assert (
        pdf.loc[pdf["doc_id"].isna(), "task"].value_counts(normalize=True).max() < 0.5
    )
    shard_sizes = pdf.groupby("shard")["size"].sum()
    assert len(pdf) == 30_000 and shard_sizes.max() < 1.01 * shard_sizes.min()
    assert_contiguous_slots(pdf)


def test_duplicate_row_assignments_are_independent_of_partitioning(spark):
    docs_df = make_docs_df(spark, EDGE_CASE_DOCS * 20).selectExpr(
        "*", "1 AS count", "2 AS salt", "3 AS salt"
    )
    assignments = [
        collect_sorted(assign_shards(df), "doc_id", "size", "shard", "slot")
        for df in (docs_df, docs_df.repartition(5))
    ]
    assert (
        len(assignments[0]) == 20 * len(EDGE_CASE_DOCS)
        and assignments[0] == assignments[1]
    )
