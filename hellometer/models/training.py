"""Shared utilities for the predictive models: point-in-time features, classifier training and model persistence.

An example is a snapshot of an account at a cutoff date. To avoid leakage, its features use only days before the
cutoff and its label only days from the cutoff onwards. A model is trained only on cutoffs whose labels were
known by the cutoff being scored.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, explode, lit

from hellometer.functions.calendar import truncate_to_day
from hellometer.operators.filters import filter_attributable, filter_event_range
from hellometer.session import create_literal_df
from hellometer.sources.files import StorageFolder

# Aggregates over one row per account and active day; ``age`` is the number of days before the cutoff.
ACTIVITY_FEATURES = {
    "silence": "ln(min(age) FILTER (WHERE age > 0))",
    "tenure": "ln(max(age))",
    "days_last_week": "count_if(age BETWEEN 1 AND 7)",
    "days_last_month": "log1p(count_if(age BETWEEN 1 AND 30))",
    "days_month_before": "log1p(count_if(age BETWEEN 31 AND 60))",
    "regularity": "try_divide(count_if(age > 0), max(age))",
    "volume_last_month": "log1p(sum(if(age BETWEEN 1 AND 30, handshakes, 0)))",
    "volume_month_before": "log1p(sum(if(age BETWEEN 31 AND 60, handshakes, 0)))",
}
ACTIVE_LAST_MONTH = "bool_or(age > 0 AND day >= add_months(cutoff, -1))"


def project_days(handshakes: DataFrame, end: date) -> DataFrame:
    """Count ``handshakes`` per project and ``day`` before ``end``."""
    events = filter_attributable(filter_event_range(handshakes, end=end))
    return events.groupBy("gid", truncate_to_day().alias("day")).agg(
        count("*").alias("handshakes")
    )


def aggregate_at_cutoffs(
    daily_df: DataFrame,
    key: str,
    cutoffs: Sequence[date],
    aggregates: Mapping[str, str],
    predicate: str,
) -> DataFrame:
    """Compute the named aggregates per key and ``cutoff``, over the rows matching ``predicate``.

    The predicate and the aggregates can reference ``age``, the number of days before the cutoff.
    """
    exploded = daily_df.withColumn("cutoff", explode(lit(list(cutoffs))))
    exploded = exploded.withColumn("age", datediff("cutoff", "day")).filter(predicate)
    return exploded.groupBy(key, "cutoff").agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in aggregates.items())
    )


def fit_classifier(
    examples: DataFrame, features: Sequence[str], label_col: str
) -> PipelineModel:
    """Fit a regularised logistic regression on a boolean label.

    One low-weight pseudo-observation per class keeps the fit well defined when the examples are empty or
    contain only one class.
    """
    prior = create_literal_df(
        examples.sparkSession,
        [[False, 0.01], [True, 0.01]],
        f"{label_col} boolean, weight double",
    )
    weighted = examples.selectExpr(*features, label_col, "1D AS weight").unionByName(
        prior, allowMissingColumns=True
    )
    stages = [
        VectorAssembler(inputCols=list(features), outputCol="features"),
        LogisticRegression(weightCol="weight", regParam=0.02, tol=1e-5),
    ]
    return Pipeline(stages=stages).fit(
        weighted.fillna(0).withColumn("label", col(label_col).cast("double"))
    )


def score() -> Column:
    """Return the positive-class probability, rounded because the last digits vary with distributed summation order."""
    return F.round(vector_to_array(col("probability"))[1], 6).alias("score")


def save_model(
    spark: SparkSession, model: PipelineModel, output: str, name: str
) -> None:
    """Save a new version of the named model, and mark it as current only after the write completes."""
    folder = StorageFolder(spark, f"{output}/{name}")
    version = f"fit-{uuid.uuid4().hex}"
    model.save(f"{folder.path}/{version}")
    folder.add_record({"fit": version}, after=folder.latest_record())


def load_model(spark: SparkSession, output: str, name: str) -> PipelineModel:
    """Load the latest saved version of the named model."""
    folder = StorageFolder(spark, f"{output}/{name}")
    version = folder.latest_record().get("fit")
    if version is None:
        raise FileNotFoundError(f"no model has been saved in {folder.path}")
    return PipelineModel.load(f"{folder.path}/{version}")
