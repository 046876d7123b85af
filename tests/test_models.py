"""Tests for model accuracy on held-out data, leakage past the cutoff, and expected results on synthetic rows."""

from __future__ import annotations

import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from hellometer.models import (
    attribution,
    baskets,
    effects,
    forecasts,
    languages,
    propensity,
    queries,
    segments,
)
from hellometer.operators.filters import filter_event_range
from hellometer.periods import add_days, get_month_start
from hellometer.sources.warehouse import Warehouse
from tests.comparing import run_reference_query
from tests.samples import (
    CATALOG,
    GO,
    JAVA,
    SCALA,
    SPARK,
    charge,
    handshake,
    oid,
    on,
    project,
    collect_dicts,
    values,
)

SEPTEMBER = on("2020-09-01")
OCTOBER = on("2020-10-01")


@pytest.fixture
def large(data_folder) -> str:
    return data_folder("sf0.1")


@pytest.fixture
def small(spark, data_folder) -> Warehouse:
    return Warehouse(spark, data_folder("sf0.01"))


def table(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def area_under_curve(outcomes: pd.Series, scores: pd.Series) -> float:
    positives = outcomes.sum()
    negatives = (~outcomes).sum()
    return (scores.rank()[outcomes].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def assert_metrics_close(left_df, right_df, key_col: str, metric_col: str) -> None:
    assert dict(values(left_df, key_col, metric_col)) == pytest.approx(
        dict(values(right_df, key_col, metric_col)), abs=2e-6
    )


def test_churn_model_matches_reference_labels_and_meets_auc_threshold(spark, large):
    scored = table(queries.project_churn_model(spark, large))
    expected = run_reference_query(
        """SELECT gid, NOT bool_or(month = '2020-10-01') AS churned FROM handshakes WHERE gid IS NOT NULL
           GROUP BY gid HAVING bool_or(month = '2020-09-01')""",
        large,
    )
    assert sorted(zip(scored.gid, scored.churned)) == sorted(
        zip(expected.gid, expected.churned)
    )
    assert area_under_curve(scored.churned, scored.score) >= 0.72


def test_conversion_model_matches_reference_labels_and_meets_auc_threshold(
    spark, large
):
    scored = table(queries.paid_conversion_model(spark, large))
    expected = run_reference_query(
        """SELECT DISTINCT org_id, org_id IN (SELECT org_id FROM charges WHERE month < '2020-11-01') AS converted
           FROM handshakes JOIN links USING (gid)
           WHERE month = '2020-08-01' AND org_id NOT IN (SELECT org_id FROM charges WHERE month < '2020-09-01')""",
        large,
    )
    assert sorted(zip(scored.org_id, scored.converted)) == sorted(
        zip(expected.org_id, expected.converted)
    )
    assert area_under_curve(scored.converted, scored.score) >= 0.65


def test_churn_scores_ignore_rows_after_cutoff_and_match_saved_model(small, output):
    scored_df = propensity.predict_churn(small.handshakes, OCTOBER, output)
    pre_cutoff_df = filter_event_range(small.handshakes, end=OCTOBER)
    assert_metrics_close(
        scored_df,
        propensity.predict_churn(pre_cutoff_df, OCTOBER, output),
        "gid",
        "score",
    )
    assert_metrics_close(
        scored_df,
        propensity.score_churn(pre_cutoff_df, OCTOBER, output),
        "gid",
        "score",
    )


def test_conversion_scores_ignore_rows_after_cutoff_and_match_saved_model(
    small, output
):
    pre_cutoff_billing_df = small.billing.where("usage_date < '2020-09-01'")
    pre_cutoff_inputs = (
        filter_event_range(small.handshakes, end=SEPTEMBER),
        small.projects,
        pre_cutoff_billing_df,
    )
    full_inputs = (small.handshakes, small.projects, small.billing)
    pre_cutoff_df, full_df = (
        propensity.predict_conversion(*inputs, SEPTEMBER, output)
        for inputs in (pre_cutoff_inputs, full_inputs)
    )
    assert_metrics_close(pre_cutoff_df, full_df, "org_id", "score")
    assert_metrics_close(
        pre_cutoff_df,
        propensity.score_conversion(*pre_cutoff_inputs, SEPTEMBER, output),
        "org_id",
        "score",
    )


def test_scoring_requires_saved_model(small, output):
    with pytest.raises(FileNotFoundError, match="no model"):
        propensity.score_churn(small.handshakes, OCTOBER, output)


def test_all_projects_are_scored_when_training_data_has_single_class(
    warehouse_of, output
):
    warehouse = warehouse_of(
        handshakes=[handshake(f"2020-0{month}-05") for month in range(5, 10)]
    )
    [(churned, score)] = values(
        propensity.predict_churn(warehouse.handshakes, OCTOBER, output),
        "churned",
        "score",
    )
    assert churned and 0 <= score < 0.1


def test_revenue_forecast_beats_previous_month_baseline(spark, large):
    forecast = (
        table(queries.org_revenue_forecast(spark, large))
        .set_index("org_id")
        .astype(float)
        .sort_index()
    )
    expected = run_reference_query(
        "SELECT org_id, month(month) AS m, revenue::DOUBLE AS revenue FROM org_revenue",
        large,
    )
    expected = (
        expected.pivot(index="org_id", columns="m", values="revenue")[[9, 10]]
        .dropna(subset=9)
        .fillna(0)
    )
    assert forecast[
        ["september_revenue", "october_revenue"]
    ].to_numpy() == pytest.approx(expected.to_numpy())
    mae = forecast.sub(forecast.october_revenue, axis=0).abs().mean()
    assert mae.predicted_revenue < 0.7 * mae.september_revenue


def test_revenue_forecast_ignores_rows_after_cutoff(small):
    pre_cutoff_inputs = (
        small.billing.where("usage_date < '2020-10-01'"),
        filter_event_range(small.handshakes, end=OCTOBER),
    )
    full_inputs = (small.billing, small.handshakes)
    pre_cutoff_df, full_df = (
        forecasts.forecast_revenue(*inputs, small.projects, OCTOBER)
        for inputs in (pre_cutoff_inputs, full_inputs)
    )
    assert_metrics_close(pre_cutoff_df, full_df, "org_id", "forecast")


def test_revenue_forecast_falls_back_to_run_rate_without_training_data(
    spark, warehouse_of
):
    charges = [charge(f"2020-09-{day}", oid(7), 10) for day in (28, 29, 30)] + [
        charge("2020-09-30", oid(7), 500)
    ]
    assert values(
        queries.org_revenue_forecast(spark, warehouse_of(billing=charges).folder)
    ) == [(oid(7), 530, 0, 310)]


def test_adoption_forecast_is_accurate_on_held_out_weeks(spark, large):
    forecast = table(queries.driver_adoption_forecast(spark, large))
    assert set(forecast.groupby("family").size()) == {4}
    assert (
        forecast.predicted_projects - forecast.actual_projects
    ).abs().sum() <= 0.2 * forecast.actual_projects.sum()


def test_adoption_forecast_extrapolates_damped_trend_and_skips_unseen_families(
    warehouse_of,
):
    first_week = on("2020-10-19")
    rows = [
        handshake(str(add_days(first_week, -7 * lag)), oid(n))
        for lag in (1, 2, 3)
        for n in range(4 - lag)
    ]
    activity_df = warehouse_of(
        handshakes=[*rows, handshake("2020-10-20"), handshake("2020-10-20", d=GO)]
    ).activity
    forecast_df = forecasts.forecast_adoption(
        activity_df, first_week, weeks=2, damping=0.5
    )
    assert values(forecast_df) == [
        ("java", first_week, 1, 3.5),
        ("java", on("2020-10-26"), 0, 3.75),
    ]


def test_segments_explain_most_variance_and_persist_centroids(spark, large, output):
    assignments = (
        table(queries.project_segments(spark, large, output))
        .set_index("gid")
        .sort_index()
    )
    counts = run_reference_query(
        "SELECT gid, family, count(*) AS n FROM activity GROUP BY ALL", large
    )
    counts = counts.pivot(index="gid", columns="family", values="n").fillna(0)
    vectors = counts.div(counts.sum(axis=1), axis=0)
    centroids = vectors.groupby(assignments.segment).mean()
    residuals = vectors - centroids.loc[assignments.segment].to_numpy()
    assert assignments.distance.to_numpy() == pytest.approx(
        np.linalg.norm(residuals, axis=1)
    )
    assert (assignments.distance**2).sum() <= 0.5 * (
        (vectors - vectors.mean()) ** 2
    ).to_numpy().sum()
    stored_segments = table(segments.SEGMENTS.open(spark, output).read()).sort_values(
        "segment"
    )
    assert np.stack(stored_segments["mean"]) == pytest.approx(centroids.to_numpy())


def test_recommendation_hit_rate_matches_or_beats_popularity_baseline(spark, large):
    recommendations = table(queries.driver_recommendations(spark, large)).sort_values(
        ["gid", "rank"]
    )
    usage = run_reference_query(
        "SELECT DISTINCT gid, d, ts < '2020-09-01' AS earlier FROM activity", large
    )
    train = usage[usage.earlier]
    held_out_pairs = set(zip(usage[~usage.earlier].gid, usage[~usage.earlier].d))
    popular_drivers = [driver for driver, _ in Counter(sorted(train.d)).most_common()]
    baseline_pairs = {
        (gid, driver)
        for gid, used_drivers in train.groupby("gid").d.agg(set).items()
        for driver in [
            candidate for candidate in popular_drivers if candidate not in used_drivers
        ][:3]
    }
    recommended_pairs = set(zip(recommendations.gid, recommendations.d))
    assert len(recommended_pairs) == len(
        baseline_pairs
    ) and not recommended_pairs & set(zip(train.gid, train.d))
    assert (recommendations.groupby("gid").score.diff().dropna() <= 0).all()
    assert len(recommended_pairs & held_out_pairs) >= len(
        baseline_pairs & held_out_pairs
    )


def test_recommendations_fall_back_to_popularity_without_adoption_history(warehouse_of):
    driver_by_project = {1: JAVA, 2: JAVA, 3: JAVA, 4: GO, 5: GO, 6: SPARK}
    rows = [
        handshake("2020-01-01", oid(number), driver)
        for number, driver in driver_by_project.items()
    ]
    activity_df = warehouse_of(
        handshakes=[*rows, handshake("2020-09-01", oid(6), SCALA)]
    ).activity
    recommendations_df = baskets.recommend_drivers(activity_df, SEPTEMBER)
    assert values(recommendations_df.where(f"gid = '{oid(6)}'"), "rank", "d") == [
        (1, JAVA),
        (2, GO),
    ]


def test_steady_state_matches_power_iteration(spark, odd_folder):
    primary_drivers = run_reference_query(
        """SELECT gid, month, d FROM activity GROUP BY gid, month, d
           QUALIFY row_number() OVER (PARTITION BY gid, month ORDER BY count(DISTINCT usage_date) DESC, d) = 1
           ORDER BY gid, month""",
        odd_folder,
    )
    transitions = {state: [] for state in primary_drivers.d}
    for row, next_row in pairwise(primary_drivers.itertuples()):
        if (row.gid, get_month_start(row.month, 1)) == (next_row.gid, next_row.month):
            transitions[row.d].append(next_row.d)
    shares = dict.fromkeys(transitions, 1 / len(transitions))
    for _ in range(1000):
        previous_shares, shares = shares, dict.fromkeys(
            transitions, 0.05 / len(transitions)
        )
        for state, targets in transitions.items():
            for target in targets or transitions:
                shares[target] += (
                    0.95 * previous_shares[state] / len(targets or transitions)
                )
    expected = [
        (state, len(transitions[state]), pytest.approx(shares[state]))
        for state in sorted(transitions)
    ]
    assert values(queries.driver_share_steady_state(spark, odd_folder)) == expected


def test_language_model_is_accurate_on_held_out_platform_strings(spark, large):
    predictions = table(queries.platform_language_model(spark, large)).sort_values("p")
    labelled = predictions[predictions.label.notna()]
    held_out = labelled[labelled.subset == "test"]
    assert list(held_out.p) == list(labelled.p[4::5])
    assert (held_out.label == held_out.predicted).mean() >= 0.85


def test_unlisted_client_language_is_inferred_from_platform_strings(
    spark, warehouse_of, output
):
    driver_platforms = [
        (JAVA, "Java/A/11"),
        (SCALA, "Java/A/11"),
        (GO, "go1.14"),
        (GO, "?"),
        (JAVA, "?"),
        ("new", "go1.15.2"),
    ]
    handshakes_df = warehouse_of(
        handshakes=[
            handshake(None, None, driver, p=platform)
            for driver, platform in driver_platforms
        ]
    ).handshakes
    predictions_df = languages.classify_platforms(handshakes_df, CATALOG, output)
    assert values(predictions_df, "p", "label") == [
        ("?", None),
        ("Java/A/11", "java"),
        ("go1.14", "go"),
        ("go1.15.2", None),
    ]
    assert values(languages.UNLISTED_LANGUAGES.open(spark, output).read()) == [
        ("new", "go", 1)
    ]


def test_attribution_models_credit_each_conversion_exactly_once(warehouse_of):
    warehouse = warehouse_of(
        handshakes=[
            handshake("2020-06-02", oid(1), GO),
            handshake("2020-06-16", oid(1), a="editor"),
            handshake("2020-06-30", oid(1), SPARK),
            *(handshake("2020-06-02", oid(number), GO) for number in (3, 4, 5)),
        ],
        projects=[project(oid(number), oid(number)) for number in range(1, 6)],
        billing=[
            charge("2020-06-30", oid(1), 5),
            charge("2020-07-01", oid(2), 5),
            charge("2020-04-01", oid(5), 5),
        ],
    )
    inputs = (warehouse.handshakes, warehouse.projects, warehouse.billing, CATALOG)
    credit = table(
        attribution.attribute_conversions(*inputs, on("2020-05-01"))
    ).set_index("channel")
    models = ["first_touch", "last_touch", "linear", "time_decay", "rate_weighted"]
    assert set(credit.index) == {GO, "vscode", "none"}
    assert list(credit[models].sum()) == pytest.approx([2] * 5)
    assert list(credit.loc["vscode", models[:4]]) == pytest.approx([0, 1, 1 / 2, 2 / 3])
    assert credit.conversion_rate[GO] == pytest.approx(1 / 3)
    assert credit.rate_weighted["vscode"] > credit.rate_weighted[GO]


def test_matching_recovers_known_effect_confounded_by_size_and_growth(warehouse_of):
    # Large organisations grow faster and adopt more often. Adoption in July adds 20 to monthly revenue from August.
    large_orgs = range(10)
    adopters = {0, 1, 2, 3, 4, 5, 10}
    months = range(4, 11)

    def simulate_revenue(org: int, month: int) -> int:
        return (2000 + 100 * month if org in large_orgs else 30) + 20 * (
            org in adopters and month > 7
        )

    warehouse = warehouse_of(
        handshakes=[
            handshake(
                f"2020-{month:02d}-05",
                oid(org),
                a="editor" if org in adopters and month == 7 else None,
            )
            for org in range(20)
            for month in months
        ],
        projects=[project(oid(org), oid(org)) for org in range(20)],
        billing=[
            charge(f"2020-{month:02d}-05", oid(org), simulate_revenue(org, month))
            for org in range(20)
            for month in months
        ],
    )
    inputs = (warehouse.handshakes, warehouse.projects, warehouse.billing, CATALOG)
    estimates_df = effects.estimate_tool_effects(
        *inputs, on("2020-04-01"), on("2020-11-01")
    )
    by_tool = {row["tool"]: row for row in collect_dicts(estimates_df)}
    assert (by_tool["vscode"]["matched_adopters"], by_tool["vscode"]["effect"]) == (
        7,
        pytest.approx(20),
    )
    assert math.isclose(by_tool["vscode"]["placebo_effect"], 0, abs_tol=1e-9)
    assert by_tool["vscode"]["naive_difference"] > 1000
    assert (by_tool["compass"]["adopters"], by_tool["compass"]["effect"]) == (0, None)


def test_non_adopter_churn_does_not_bias_effect_estimate(warehouse_of):
    # Every organisation pays 100 a month. Five adopt in July, and ten non-adopters churn just before that.
    active_org_months = [
        (org, month)
        for org in range(20)
        for month in range(4, 11)
        if org < 10 or month < 7
    ]
    warehouse = warehouse_of(
        handshakes=[
            handshake(
                f"2020-{month:02d}-05",
                oid(org),
                a="editor" if org < 5 and month == 7 else None,
            )
            for org, month in active_org_months
        ],
        projects=[project(oid(org), oid(org)) for org in range(20)],
        billing=[
            charge(f"2020-{month:02d}-05", oid(org), 100)
            for org, month in active_org_months
        ],
    )
    estimate_df = queries.tool_effect_on_revenue(
        warehouse.spark, warehouse.folder
    ).where("tool = 'vscode'")
    assert values(
        estimate_df, "matched_adopters", "effect_low", "effect", "effect_high"
    ) == [(5, 0, 0, 0)]


def test_revenue_forecast_learns_from_single_old_training_example(spark, warehouse_of):
    # One organisation's revenue is twice its January run rate in February, then doubles again in March.
    days = [add_days(on("2020-01-01"), offset) for offset in range(91)]
    doubling_charges = [
        charge(str(day), oid(1), 10 * 2**day.month)
        for day in days
        if day < on("2020-03-02")
    ]
    steady_charges = [charge(f"2020-09-{day:02d}", oid(2), 10) for day in range(1, 31)]
    lump_sum_charge = charge("2020-03-02", oid(1), 80 * 30)
    forecast_df = queries.org_revenue_forecast(
        spark,
        warehouse_of(
            billing=[*doubling_charges, lump_sum_charge, *steady_charges]
        ).folder,
    )
    assert values(forecast_df, "predicted_revenue") == [
        pytest.approx(2 * 10 * 31, rel=0.01)
    ]
