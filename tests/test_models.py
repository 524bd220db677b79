"""Tests that models outperform simple baselines on holdout data and do not leak future data."""

from __future__ import annotations

import json
import random
from datetime import date

import numpy as np
import pandas as pd
import pytest

from routebook.models.effects import compute_adjusted_means
from routebook.models.lapse import lapse_risk_model
from routebook.models.linear import LinearModel
from routebook.models.scores import adjusted_territory_scores
from routebook.models.segments import customer_segments
from routebook.models.themes import free_text_reason_themes
from routebook.models.visits import (
    expected_cases_model,
    route_volume_forecast,
    unserved_risk_model,
)
from tests.support.compare import (
    assert_same_rows,
    to_pandas_df,
    run_sql_statement,
    to_sorted_tuples,
)
from tests.support.tables import at, make_dirty_tables, add_seq, write_tables

HOLDOUT_DATE = date(2024, 1, 2)


@pytest.fixture(scope="module")
def visits(sample_dir) -> pd.DataFrame:
    return to_pandas_df(run_sql_statement(sample_dir, "visit_log"))


@pytest.fixture(scope="module")
def past(visits) -> pd.DataFrame:
    return visits[visits.visit_day < HOLDOUT_DATE]


@pytest.fixture(scope="module")
def future(visits) -> pd.DataFrame:
    return visits[visits.visit_day >= HOLDOUT_DATE]


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_unserved_risk_model_beats_baseline_and_is_saved(
    spark, sample_dir, past, future, tmp_path
):
    scored = to_pandas_df(
        unserved_risk_model(spark, sample_dir, output_dir=str(tmp_path))
    )
    assert_same_rows(
        scored.iloc[:, :3].values,
        zip(future.visit_day, future.customer_id, ~future.served),
    )
    assert scored.risk.between(0, 1).all()
    assert area_under_curve(scored.unserved, scored.risk) > 0.75
    assert ((scored.risk - scored.unserved) ** 2).mean() < (
        ((~past.served).mean() - scored.unserved) ** 2
    ).mean()
    assert LinearModel.load(spark, f"{tmp_path}/unserved_risk_model").weights


def test_scoring_uses_latest_saved_model(spark, dirty_dir, tmp_path):
    with pytest.raises(FileNotFoundError):
        LinearModel.load(spark, f"{tmp_path}/lapse_risk_model")
    for intercept in (3.0, 0.0):
        LinearModel(intercept, {}).save(spark, f"{tmp_path}/lapse_risk_model")
    assert set(
        to_pandas_df(
            lapse_risk_model(spark, dirty_dir, output_dir=str(tmp_path), fit=False)
        ).risk
    ) == {0.5}


def test_expected_cases_model_beats_median_baseline(spark, sample_dir, past, future):
    scored = to_pandas_df(expected_cases_model(spark, sample_dir))
    orders = future[future.cases > 0]
    assert_same_rows(
        scored.iloc[:, :3].values,
        zip(orders.visit_day, orders.customer_id, orders.cases),
    )

    def mean_absolute_log_error(prediction) -> float:
        return (np.log1p(prediction) - np.log1p(scored.cases)).abs().mean(skipna=False)

    assert mean_absolute_log_error(
        scored.predicted_cases
    ) < 0.5 * mean_absolute_log_error(past.cases[past.cases > 0].median())


def test_route_forecast_beats_territory_mean_baseline(spark, sample_dir, past, future):
    forecast = to_pandas_df(route_volume_forecast(spark, sample_dir))
    route_totals = (
        future.groupby(["territory", "visit_day"])
        .cases.agg(["size", "sum"])
        .round(6)
        .reset_index()
    )
    assert_same_rows(forecast.iloc[:, :4].values, route_totals.values)
    territory_means = (
        past.groupby(["territory", "visit_day"]).cases.sum().groupby("territory").mean()
    )
    baseline_error = (
        (forecast.territory.map(territory_means).fillna(0) - forecast.cases)
        .abs()
        .mean()
    )
    assert (forecast.forecast_cases - forecast.cases).abs().mean(
        skipna=False
    ) < 0.75 * baseline_error


def test_lapse_risk_model_meets_auc_and_calibration_thresholds(spark, sample_dir):
    sales = to_pandas_df(run_sql_statement(sample_dir, "known_invoices")).query(
        "is_sale"
    )
    dec_buyers = set(
        sales.customer_id[sales.day.between(date(2023, 12, 4), date(2023, 12, 31))]
    )
    jan_buyers = set(
        sales.customer_id[sales.day.between(date(2024, 1, 1), date(2024, 1, 28))]
    )
    scored = to_pandas_df(lapse_risk_model(spark, sample_dir))
    assert_same_rows(
        zip(scored.customer_id, scored.lapsed),
        [(buyer, buyer not in jan_buyers) for buyer in dec_buyers],
    )
    assert area_under_curve(scored.lapsed, scored.risk) > 0.75
    assert scored.risk.mean(skipna=False) == pytest.approx(
        scored.lapsed.mean(), abs=0.02
    )


@pytest.mark.parametrize(
    ("job", "keys", "changed_from", "unchanged_through"),
    [
        (unserved_risk_model, ["visit_day", "customer_id"], "2024-01-15", "2024-01-15"),
        (
            expected_cases_model,
            ["visit_day", "customer_id"],
            "2024-01-15",
            "2024-01-15",
        ),
        (route_volume_forecast, ["visit_day", "territory"], "2024-01-02", None),
        (lapse_risk_model, ["customer_id"], "2024-01-01", None),
    ],
)
def test_future_invoices_and_surveys_do_not_leak_into_predictions(
    spark, dirty_dir, tmp_path, job, keys, changed_from, unchanged_through
):
    tables = make_dirty_tables()
    for name, value in (("invoices", 99.0), ("surveys", "Out Of Business")):
        future_rows = [
            row for row in tables[name] if row[2] and row[2] >= at(changed_from)
        ]
        unchanged_rows = [
            row for row in tables[name] if not row[2] or row[2] < at(changed_from)
        ]
        tables[name] = unchanged_rows + [(*row[:3], value) for row in future_rows[::2]]

    before, after = (
        to_pandas_df(job(spark, data_dir))
        for data_dir in (dirty_dir, write_tables(tmp_path, **tables))
    )
    joined = before.merge(after, on=keys)
    prediction_col = before.columns[-1]
    if unchanged_through:
        joined = joined[joined.visit_day <= at(unchanged_through).date()]
    assert len(joined) > 5
    assert list(joined[f"{prediction_col}_x"]) == list(joined[f"{prediction_col}_y"])


def test_segments_have_low_inertia_and_model_is_saved(
    spark, sample_dir, visits, tmp_path
):
    customers = to_pandas_df(
        customer_segments(spark, sample_dir, output_dir=str(tmp_path))
    ).set_index("customer_id")
    labels = customers.pop("segment").sort_index()
    grouped = visits.assign(
        explained=visits.surveyed & ~visits.served,
        orders=visits.cases[visits.cases > 0],
    )
    grouped = grouped.groupby("customer_id")
    averages = grouped[["served", "explained", "orders"]].mean().fillna(0)
    features = np.c_[
        np.log(grouped.size()),
        averages.served,
        averages.explained,
        np.log1p(averages.orders),
    ]
    np.testing.assert_allclose(customers.sort_index(), features)

    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [scaled_features[labels == cluster_id].mean(axis=0) for cluster_id in range(6)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(scaled_features)), labels].sum()
        <= 0.45 * (scaled_features**2).sum()
    )

    [saved_model] = (
        json.loads(path.read_text())
        for path in (tmp_path / "customer_segments").glob("*.json")
    )
    np.testing.assert_allclose(saved_model["centres"], centroids, atol=0.05)
    np.testing.assert_allclose(
        list(saved_model["scaling"].values()),
        np.c_[features.mean(axis=0), features.std(axis=0)],
    )


def ridge_means(
    observations: pd.DataFrame, factors: list[str], y: pd.Series
) -> dict[str, float]:
    """Return the overall mean plus each level's effect for the first factor, using a dense ridge fit on all rows."""
    design = pd.get_dummies(
        observations[factors].astype(str), prefix_sep="=", dtype=float
    )
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(design.shape[1]), design.T @ (y - y.mean())
    )
    levels = (name.partition("=") for name in design.columns)
    return {
        level: y.mean() + effect
        for (factor, _, level), effect in zip(levels, effects)
        if factor == factors[0]
    }


@pytest.mark.usefixtures("as_on_a_cluster")
def test_adjusted_scores_match_dense_ridge_solution(spark, dirty_dir):
    visit_log = to_pandas_df(run_sql_statement(dirty_dir, "visit_log")).astype(
        {"territory": str}
    )
    scores = (
        to_pandas_df(adjusted_territory_scores(spark, dirty_dir))
        .astype({"territory": str})
        .set_index("territory")
    )
    expected = ridge_means(
        visit_log, ["territory", "visit_day", "channel"], 1.0 - visit_log.served
    )
    assert dict(scores.adjusted_share) == pytest.approx(expected, abs=1e-10)
    assert dict(scores.visits) == dict(visit_log.groupby("territory").size())
    assert dict(scores.unserved_share) == pytest.approx(
        dict(1 - visit_log.groupby("territory").served.mean())
    )


def test_adjusted_means_match_dense_solution_above_max_dense_levels(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice(["a", "b", None]), rng.choice(["x", "", None]), rng.randint(0, 1))
        for _ in range(200)
    ]
    group_stats = spark.createDataFrame(rows, "who string, what string, y int").groupBy(
        "who", "what"
    )
    group_stats = group_stats.agg({"*": "count", "y": "sum"}).withColumnsRenamed(
        {"count(1)": "count", "sum(y)": "total"}
    )
    means_df = compute_adjusted_means(
        group_stats, "who", ["what"], penalty=10, max_dense_levels=2
    )
    observations = pd.DataFrame(rows, columns=["who", "what", "y"])
    expected = ridge_means(observations, ["who", "what"], observations.y)
    assert {
        str(row[0]): row[-1] for row in to_sorted_tuples(means_df)
    } == pytest.approx(expected, abs=1e-9)


def test_themes_group_answers_by_reason_not_by_person(spark, tmp_path):
    # Synthetic survey answers.
    people = [
        "the manager",
        "a porter",
        "their cook",
        "night guard",
        "the old landlord",
        "front desk",
    ]
    reasons = [
        "has no cash",
        "is on holiday",
        "lost the key",
        "wants a new price list",
        "felt ill",
        "moved away",
    ]
    answers = [f"Other: {person} {reason}" for person in people for reason in reasons]
    answers += [
        "a porter has no cash; their cook has NO cash.\nfront desk felt ill",
        "unheard of",
        "Store Closd",
    ]
    answers += ["Store Closed"] * 500 + ["N/A ", None] * 3
    surveys = add_seq([(1, None, answer) for answer in answers])

    themes = to_pandas_df(
        free_text_reason_themes(spark, write_tables(tmp_path, surveys=surveys))
    ).set_index("theme")
    assert tuple(themes.loc[None]) == (1, 1 / 38, 1, "unheard of")
    themes = themes[themes.index.notna()]
    assert dict(themes.surveys) == {
        reason: 7 if reason in ("has no cash", "felt ill") else 6 for reason in reasons
    }
    assert tuple(themes.loc["felt ill"]) == (7, 7 / 38, 6, "front desk felt ill")
