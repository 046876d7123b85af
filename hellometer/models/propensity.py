"""Propensity models for project churn and for free-to-paid conversion of organisations."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from hellometer.models import training
from hellometer.operators import accounts
from hellometer.periods import get_month_start
from hellometer.session import materialize

CHURN_MODEL = "churn_model"
CHURN_FEATURES = training.ACTIVITY_FEATURES

CONVERSION_MODEL = "conversion_model"
CONVERSION_MONTHS = 2
CONVERSION_FEATURES = {
    **training.ACTIVITY_FEATURES,
    "breadth": "log1p(max(if(age BETWEEN 1 AND 30, projects, 0)))",
}


def build_churn_examples(handshakes: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Return projects active in the month before each cutoff, labelled ``churned`` if inactive in the month after."""
    aggregates = {
        **CHURN_FEATURES,
        "eligible": training.ACTIVE_LAST_MONTH,
        "churned": "NOT bool_or(age <= 0 AND day < add_months(cutoff, 1))",
    }
    daily_activity = training.project_days(handshakes, get_month_start(max(cutoffs), 1))
    return training.aggregate_at_cutoffs(
        daily_activity, "gid", cutoffs, aggregates, "age > -31"
    ).filter("eligible")


def predict_churn(
    handshakes: DataFrame, cutoff: date, output: str, training_months: int = 3
) -> DataFrame:
    """Fit and save a churn model on the months before the cutoff, then score projects active in the prior month.

    Labelled examples are the projects active before each of the previous ``training_months`` monthly cutoffs.
    Features use the full history, and every active project is scored.
    """
    cutoffs = [get_month_start(cutoff, -lag) for lag in range(training_months + 1)]
    examples = build_churn_examples(handshakes, cutoffs)
    scored = _fit_and_score(
        examples, list(CHURN_FEATURES), "churned", cutoff, output, CHURN_MODEL
    )
    return scored.select("gid", "churned", training.score())


def score_churn(handshakes: DataFrame, cutoff: date, output: str) -> DataFrame:
    """Score the projects active in the month before a later cutoff with the saved model, without retraining."""
    model = training.load_model(handshakes.sparkSession, output, CHURN_MODEL)
    return model.transform(build_churn_examples(handshakes, [cutoff])).select(
        "gid", training.score()
    )


def build_conversion_examples(
    handshakes: DataFrame,
    projects: DataFrame,
    billing: DataFrame,
    cutoffs: Sequence[date],
) -> DataFrame:
    """Return active organisations with no payment before each cutoff, labelled by whether they ``converted``."""
    daily_activity = (
        accounts.join_project_orgs(
            training.project_days(handshakes, max(cutoffs)), projects
        )
        .groupBy("org_id", "day")
        .agg(F.sum("handshakes").alias("handshakes"), count("*").alias("projects"))
    )
    aggregates = {**CONVERSION_FEATURES, "eligible": training.ACTIVE_LAST_MONTH}
    return (
        training.aggregate_at_cutoffs(
            daily_activity, "org_id", cutoffs, aggregates, "age > 0"
        )
        .join(
            accounts.get_first_payments(accounts.filter_billable_charges(billing)),
            "org_id",
            "left",
        )
        .filter("eligible AND (first_paid IS NULL OR first_paid >= cutoff)")
        .withColumn(
            "converted",
            expr(f"first_paid < add_months(cutoff, {CONVERSION_MONTHS}) IS TRUE"),
        )
    )


def predict_conversion(
    handshakes: DataFrame,
    projects: DataFrame,
    billing: DataFrame,
    cutoff: date,
    output: str,
    training_months: int = 3,
) -> DataFrame:
    """Fit and save a conversion model, then score the organisations that are active and free at the cutoff.

    Labelled examples are the eligible organisations at each of the latest ``training_months`` monthly cutoffs
    with a known outcome. Features use the full history, and every eligible organisation is scored.
    """
    cutoffs = [
        cutoff,
        *(
            get_month_start(cutoff, -CONVERSION_MONTHS - lag)
            for lag in range(training_months)
        ),
    ]
    examples = build_conversion_examples(handshakes, projects, billing, cutoffs)
    scored = _fit_and_score(
        examples,
        list(CONVERSION_FEATURES),
        "converted",
        cutoff,
        output,
        CONVERSION_MODEL,
    )
    return scored.select("org_id", "converted", training.score())


def score_conversion(
    handshakes: DataFrame,
    projects: DataFrame,
    billing: DataFrame,
    cutoff: date,
    output: str,
) -> DataFrame:
    """Score the organisations that are active and free at a later cutoff with the saved model."""
    model = training.load_model(handshakes.sparkSession, output, CONVERSION_MODEL)
    examples = build_conversion_examples(handshakes, projects, billing, [cutoff])
    return model.transform(examples).select("org_id", training.score())


def _fit_and_score(
    examples: DataFrame,
    features: Sequence[str],
    label_col: str,
    cutoff: date,
    output: str,
    model_name: str,
) -> DataFrame:
    examples = materialize(examples, model_name)
    model = training.fit_classifier(
        examples.filter(col("cutoff") < cutoff), features, label_col
    )
    training.save_model(examples.sparkSession, model, output, model_name)
    return model.transform(examples.filter(col("cutoff") == cutoff))
