"""Tests that validate fitted models against reference computations and held-out data."""

from datetime import date, datetime
from fractions import Fraction

import numpy as np
import pytest

from brinkwatch.operators import composite
from brinkwatch.operators.composite import CATEGORY_COLUMNS
from brinkwatch.operators.learning import (
    calibration,
    discriminant,
    evaluation,
    prediction,
    profiles,
)
from brinkwatch.operators.learning.logistic import fit_logistic
from brinkwatch.parameters import CODED_WEIGHTS
from brinkwatch.plans import training
from brinkwatch.plans.job import Job
from brinkwatch.queries.sql import statement
from brinkwatch.sources.schemas import (
    COMPANIES,
    COMPOSITE_SCORES,
    DISTRESS_EVENTS,
    STATEMENT_TABLES,
)
from tests.builders import (
    make_companies,
    make_df,
    make_random_panel,
    statements,
    write_input_tables,
    make_company_year_with_z,
)
from tests.support import assert_same_rows, collect_by_key


def auc(risk_scores: np.ndarray, labels: np.ndarray) -> float:
    """Compute ROC AUC as the fraction of (event, non-event) pairs where the event scores higher; ties count as half."""
    return (
        np.sign(risk_scores[labels == 1, None] - risk_scores[labels == 0]).mean() + 1
    ) / 2


def make_next_year_events(rows: list[dict]) -> list[tuple]:
    """Generate credit events in the following year, with higher probability for companies in poor financial health."""
    rng = np.random.default_rng(8)
    distressed_rows = [
        row for row in rows if rng.uniform() < 0.5 * (1 - row["health"]) ** 2
    ]
    return [
        (i, row["ticker"], date(row["year"] + 1, 6, 1), None, datetime(2026, 1, 1))
        for i, row in enumerate(distressed_rows)
    ]


def make_job(spark, base_dir, rows: list[dict], events: list[tuple]) -> Job:
    tables = dict.fromkeys(STATEMENT_TABLES, rows) | {
        DISTRESS_EVENTS: events,
        COMPANIES: make_companies("C0001", "C0002"),
    }
    return Job.between(
        spark,
        write_input_tables(base_dir / "input", tables),
        str(base_dir / "warehouse"),
    )


def fit(spark, features: np.ndarray, labels):
    feature_cols = [f"f{i}" for i in range(features.shape[1])]
    rows = [
        (*map(float, values), int(label)) for values, label in zip(features, labels)
    ]
    return fit_logistic(
        make_df(spark, " double, ".join(feature_cols) + " double, label int", rows),
        feature_cols,
    )


def test_next_year_events_label_rows_without_duplicating_them(spark):
    panel_df = make_df(
        spark, "ticker string, year int", [("A", 2019), ("A", 2020), ("B", 2019)]
    )
    recorded_at = datetime(2026, 1, 1)
    events = [
        (1, "A", date(2020, 1, 1), None, recorded_at),
        (2, "A", date(2020, 12, 31), "bankruptcy", recorded_at),
        (3, "B", None, "bankruptcy", recorded_at),
        (4, None, date(2020, 5, 5), "bankruptcy", recorded_at),
    ]
    labelled_df = evaluation.with_label(
        panel_df, make_df(spark, DISTRESS_EVENTS, events)
    )
    assert sorted(map(tuple, labelled_df.collect())) == [
        ("A", 2019, 1),
        ("A", 2020, 0),
        ("B", 2019, 0),
    ]


def test_auc_matches_pairwise_reference(spark, any_size):
    rng = np.random.default_rng(1)
    scores = rng.integers(0, 30, 400).astype(float)
    labels = (rng.uniform(0, 60, 400) > scores + 20).astype(int)
    rows = [
        *((2020, score, label) for score, label in zip(scores, labels.tolist())),
        (2021, 1.0, 0),
    ]
    auc_by_year = collect_by_key(
        evaluation.compute_roc_auc(
            make_df(spark, "year int, z double, label int", rows), ["z"]
        ),
        "year",
    )
    assert auc_by_year[2020].auc == pytest.approx(auc(-scores, labels))
    assert tuple(auc_by_year[2021])[2:] == (0, 1, None)


def test_logistic_fit_converges_to_zero_gradient(spark):
    rng = np.random.default_rng(2)
    features = np.vstack(
        [rng.normal([50, 1000], [10, 0.1], (500, 2)), [[5000.0, 1000.0]]]
    )
    labels = rng.logistic(size=501) > 0.15 * (features[:, 0] - 45) - 4 * (
        features[:, 1] - 1000
    )
    result = fit(spark, features, labels)
    exponent = result.coefficients[0] + features @ result.coefficients[1:]
    residuals = labels - np.exp(-np.logaddexp(0, exponent))
    gradient = [
        residuals.mean(),
        *(residuals @ (features - features.mean(axis=0)) / 501),
    ]
    assert gradient == pytest.approx([0, 0, 0], abs=1e-8)
    assert result.log_loss == pytest.approx(
        np.logaddexp(0, np.where(labels, exponent, -exponent)).mean(), rel=1e-10
    )
    assert result.unique


@pytest.mark.parametrize(
    ("values", "labels"),
    [
        ([], []),
        ([1, 2, 3], [0, 0, 0]),
        ([1, 2, 3, 4], [1, 1, 0, 0]),
        ([1, 2, 2, 3], [1, 1, 0, 0]),
    ],
    ids=["no rows", "one label", "separated", "separated but for a tie"],
)
def test_logistic_fit_returns_none_without_finite_optimum(spark, values, labels):
    assert fit(spark, np.array(values).reshape(-1, 1), labels) is None


def test_collinear_features_give_non_unique_optimum(spark):
    values = np.arange(6.0)
    labels = [1, 0, 1, 0, 0, 0]
    collinear_fit = fit(
        spark, np.column_stack([values, 2 * values, np.full(6, 0.1)]), labels
    )
    assert not collinear_fit.unique
    assert collinear_fit.log_loss == pytest.approx(
        fit(spark, values[:, None], labels).log_loss
    )


def test_constant_score_yields_no_calibration_curve(spark):
    curve_df = calibration.calibrate_curve(
        make_df(spark, "composite_score double, label int", [(50.0, 0), (50.0, 1)])
    )
    assert tuple(curve_df.first()) == (2, 1, None, None, pytest.approx(np.log(2)), None)
    with pytest.raises(ValueError):
        calibration.with_fitted_curve(CODED_WEIGHTS, curve_df)


def test_scoring_with_stored_fits_reproduces_reported_log_loss(spark, tmp_path):
    rows = make_random_panel(150, range(2018, 2022))
    job = make_job(spark, tmp_path, rows, make_next_year_events(rows))

    def compute_log_loss(model) -> float:
        scores_df = composite.build_composite_panel(
            composite.build_metric_panel(job.statements()), model
        )
        labelled_df = evaluation.with_label(scores_df, job.inputs.read(DISTRESS_EVENTS))
        return labelled_df.selectExpr(
            "avg(-ln(abs(1 - label - distress_probability / 100)))"
        ).first()[0]

    curve = training.fit_curve(job).first()
    weights = collect_by_key(training.fit_weights(job), "term")
    assert [
        row.default_coefficient
        for row in map(weights.get, ["intercept", *CATEGORY_COLUMNS])
    ] == [-5, 0.04, 0.035, 0.02, 0.015]
    assert (
        weights["intercept"].log_loss < curve.fitted_log_loss < curve.default_log_loss
    )
    assert compute_log_loss(CODED_WEIGHTS) == pytest.approx(curve.default_log_loss)
    calibrated_model = training.model_with_stored_curve(job.warehouse, CODED_WEIGHTS)
    assert compute_log_loss(calibrated_model) == pytest.approx(curve.fitted_log_loss)
    learned_model = training.model_with_stored_weights(job.warehouse, CODED_WEIGHTS)
    assert compute_log_loss(learned_model) == pytest.approx(
        weights["intercept"].log_loss
    )


def test_discriminants_match_closed_form_and_are_null_for_degenerate_sectors(spark):
    rng = np.random.default_rng(3)
    labels = np.arange(200) % 5 == 0
    ratios = (
        rng.normal(size=(200, 5)) @ rng.normal(size=(5, 5)) * [1, 1, 0.01, 100, 1]
        - labels[:, None]
    )
    sectors = {
        "Fine": (ratios, labels),
        "One event": (ratios[:30], np.arange(30) == 0),
        "Too few": (ratios[:29], labels[:29]),
        "No events": (ratios, np.zeros(200)),
        "Constant ratio": (np.column_stack([ratios[:, :4], np.full(200, 0.3)]), labels),
        "Dependent ratio": (
            np.column_stack([ratios[:, :4], ratios[:, 0] - ratios[:, 1]]),
            labels,
        ),
    }
    rows = [
        (name, *values, int(label))
        for name, data in sectors.items()
        for values, label in zip(*data)
    ]
    labelled_df = make_df(
        spark,
        "ticker string, x1 double, x2 double, x3 double, x4 double, x5 double, label int",
        rows,
    )
    companies_df = make_df(
        spark, COMPANIES, [(name, None, 1, name) for name in sectors]
    )
    fits_by_sector = collect_by_key(
        discriminant.fit_sector_discriminants(labelled_df, companies_df), "sector"
    )

    for name, (values, is_event) in sectors.items():
        if name in ("Fine", "One event"):
            healthy = values[~is_event]
            distressed = values[is_event]
            centred = np.vstack(
                [healthy - healthy.mean(axis=0), distressed - distressed.mean(axis=0)]
            )
            weights = np.linalg.solve(
                centred.T @ centred / (len(values) - 2),
                healthy.mean(axis=0) - distressed.mean(axis=0),
            )
            assert fits_by_sector[name][3:] == pytest.approx(
                (
                    *weights,
                    weights @ (healthy.mean(axis=0) + distressed.mean(axis=0)) / 2,
                )
            )
        else:
            assert fits_by_sector[name][1:] == (
                len(values),
                is_event.sum(),
                *[None] * 6,
            )


def test_extreme_outlier_does_not_make_sector_covariance_singular(spark):
    labels = np.arange(60) % 5 == 0
    ratios = np.random.default_rng(4).normal(1, 0.3, (60, 5)) - 0.2 * labels[:, None]
    # Simulate a unit error: total assets reported in billions.
    ratios[7] *= [1e9, 1e9, 1e9, 1, 1e9]
    rows = [("A", *values, int(label)) for values, label in zip(ratios, labels)]
    labelled_df = make_df(
        spark,
        "ticker string, x1 double, x2 double, x3 double, x4 double, x5 double, label int",
        rows,
    )
    (result,) = discriminant.fit_sector_discriminants(
        labelled_df, make_df(spark, COMPANIES, [])
    ).collect()

    exact_ratios = np.vectorize(Fraction)(ratios)
    healthy_mean = exact_ratios[~labels].mean(axis=0)
    distressed_mean = exact_ratios[labels].mean(axis=0)
    centred = exact_ratios - np.where(labels[:, None], distressed_mean, healthy_mean)
    augmented_matrix = np.column_stack(
        [centred.T @ centred / 58, healthy_mean - distressed_mean]
    )
    for pivot in range(5):
        pivot_row = augmented_matrix[pivot] / augmented_matrix[pivot, pivot]
        augmented_matrix -= np.outer(augmented_matrix[:, pivot], pivot_row)
        augmented_matrix[pivot] = pivot_row
    assert result[3:8] == pytest.approx(
        augmented_matrix[:, 5].astype(float).tolist(), rel=1e-5
    )


def test_saved_model_reproduces_predictions_without_leaking_future_events(
    spark, tmp_path
):
    rows = make_random_panel(100, range(2016, 2023))
    events = make_next_year_events(rows)
    job = make_job(spark, tmp_path / "all", rows, events)
    past_events_job = make_job(
        spark,
        tmp_path / "early",
        rows,
        [event for event in events if event[2].year <= 2020],
    )
    output_cols = ["ticker", "year", "event_probability"]
    predictions_df = training.fit_event_model(job).select(*output_cols)
    assert_same_rows(
        training.fit_event_model(past_events_job).select(*output_cols), predictions_df
    )
    features_df = prediction.build_prediction_features(
        composite.build_metric_panel(job.statements()), job.companies()
    )
    reloaded_predictions_df = prediction.with_event_probability(
        features_df, training.load_event_model(job.warehouse)
    )
    assert_same_rows(
        reloaded_predictions_df.where("year > 2019").select(*output_cols),
        predictions_df,
    )


def test_training_data_without_events_predicts_zero_probability(spark, tmp_path):
    predictions_df = training.fit_event_model(
        make_job(spark, tmp_path, make_random_panel(5, [2019, 2020]), [])
    )
    assert [row.event_probability for row in predictions_df.collect()] == [0] * 5


def test_empty_training_set_saves_no_model_and_falls_back_to_z_score(spark, tmp_path):
    job = make_job(
        spark,
        tmp_path,
        [
            make_company_year_with_z("A", 2020, 1.81),
            make_company_year_with_z("B", 2020, 1.81 + np.log(3)),
        ],
        [],
    )
    with pytest.warns(UserWarning, match="no company-years"):
        predictions_df = training.fit_event_model(job)
    assert [
        row.event_probability for row in sorted(predictions_df.collect())
    ] == pytest.approx([0.5, 0.25])
    with pytest.raises(LookupError):
        training.load_event_model(job.warehouse)


def cluster(spark, points: np.ndarray) -> list:
    rows = [
        (f"C{i:05d}", 2024, *point, point.mean(), 0.0) for i, point in enumerate(points)
    ]
    return sorted(
        profiles.cluster_profiles(make_df(spark, COMPOSITE_SCORES, rows)).collect()
    )


@pytest.mark.parametrize("scale", [1, 0.001], ids=["spread out", "squeezed together"])
def test_clusters_are_converged_ordered_and_tighter_than_score_bands(spark, scale):
    rng = np.random.default_rng(9)
    points = scale * np.vstack(
        [rng.normal(50, [20, 10, 10, 15], (2000, 4)), np.full((1000, 4), 30.0)]
    )
    rows = cluster(spark, points)
    cluster_ids = np.array([row.cluster for row in rows])
    centroids = np.array(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(1, 6)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert [row.distance for row in rows] == pytest.approx(
        distances[np.arange(len(points)), cluster_ids - 1]
    )
    assert (np.diff(centroids.mean(axis=1)) > 0).all()
    assert (distances.argmin(axis=1) + 1 == cluster_ids).mean() >= 0.99
    assert len(set(cluster_ids[2000:])) == 1
    bands = np.array_split(points[np.argsort(points.mean(axis=1))], 5)
    assert sum(row.distance**2 for row in rows) < sum(
        ((band - band.mean(axis=0)) ** 2).sum() for band in bands
    )


def test_clustering_cost_does_not_exceed_near_optimal_score_bands(spark):
    band_centres = np.repeat([0.0, 1.0, 2.0, 3.0, 1e4], 40)
    points = band_centres[:, None] + np.random.default_rng(5).normal(0, 0.01, (200, 4))
    band_cost = sum(
        ((band - band.mean(axis=0)) ** 2).sum() for band in np.split(points, 5)
    )
    assert sum(row.distance**2 for row in cluster(spark, points)) <= band_cost * (
        1 + 1e-9
    )


def test_heavily_duplicated_profile_leaves_no_empty_clusters(spark):
    points = np.vstack([np.full((500, 4), 0.1), np.arange(20.0).reshape(5, 4)])
    assert {row.cluster for row in cluster(spark, points)} == {1, 2, 3, 4, 5}


@pytest.mark.parametrize("distinct", [0, 1, 3])
def test_each_distinct_profile_gets_own_cluster_when_fewer_than_k(spark, distinct):
    rows = cluster(
        spark, np.repeat(np.arange(distinct * 4.0).reshape(-1, 4), 7, axis=0)
    )
    assert [(row.cluster, row.distance) for row in rows] == [
        (i // 7 + 1, 0) for i in range(7 * distinct)
    ]


def test_peers_match_brute_force_nearest_neighbours(spark):
    latest_df = composite.compute_latest_scores(
        composite.build_metric_panel(
            statements(spark, make_random_panel(30, [2023, 2024]))
        )
    )
    companies = collect_by_key(latest_df, "ticker")
    peers = collect_by_key(
        profiles.find_nearest_peers(latest_df), "ticker", "peer_rank"
    )
    points = {
        ticker: np.array([row[column] for column in CATEGORY_COLUMNS])
        for ticker, row in companies.items()
    }
    assert len(peers) == 5 * len(points)
    for (ticker, rank), row in peers.items():
        distance, peer = sorted(
            (np.linalg.norm(point - points[ticker]), other_ticker)
            for other_ticker, point in points.items()
        )[rank]
        assert row[2:] == (
            peer,
            pytest.approx(distance),
            companies[peer].distress_probability,
        )
