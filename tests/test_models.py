import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from signalmill.functions.times import time_literal
from signalmill.models import predictors, queries
from signalmill.models.adjusted_signal import area_adjusted_signal
from signalmill.models.clipping import clipped_precision
from signalmill.models.forecast import forecast_volume
from signalmill.models.queries import CUTOFF
from signalmill.models.tiers import quality_tiers
from signalmill.schemas import PROVIDERS, RECORD_FIELDS
from signalmill.sources.tables import read_table
from tests.building import time_at, measurements
from tests.comparing import assert_rows

NAN = float("nan")


@pytest.fixture(scope="module")
def archive(spark, data_dir):
    return read_table(spark, data_dir, "measurements").toPandas()


@pytest.fixture(scope="module")
def records(archive):
    return archive.drop_duplicates("record_id")


def clip_row_by_row(pdf):
    gps_pdf = pdf[(pdf.provider == "gps") & np.isfinite(pdf.precision)]
    for operator, values in gps_pdf.precision.astype(float).groupby(
        gps_pdf.operator.str.lower()
    ):
        inliers, iterations = values, 0
        while (
            is_outlier := (inliers - inliers.mean()).abs() > 3 * inliers.std()
        ).any():
            inliers = inliers[~is_outlier]
            iterations = iterations + 1
        yield operator, len(values), values.mean(), len(
            inliers
        ), inliers.mean(), iterations


@pytest.mark.parametrize("further_carriers", [0, 2000])
def test_adjusted_signal_matches_dense_least_squares(
    spark, rough_dir, further_carriers
):
    rare_rows = (
        {"operator": f"c{i}", "postal_code": str(i % 300), "signal": i % 60}
        for i in range(further_carriers)
    )
    df = read_table(spark, rough_dir, "measurements").unionByName(
        measurements(spark, *rare_rows)
    )
    pdf = df.toPandas().dropna(subset=["operator", "postal_code"])
    pdf = pdf[np.isfinite(pdf.signal)].astype({"signal": float})
    x_operator = pd.get_dummies(pdf.operator, dtype=float)
    x_postal = pd.get_dummies(pdf.postal_code, dtype=float)
    penalty = np.hstack(
        [np.zeros((x_postal.shape[1], x_operator.shape[1])), np.eye(x_postal.shape[1])]
    )
    design_matrix = np.vstack([np.hstack([x_operator, x_postal]), penalty])
    coefficients = np.linalg.lstsq(
        design_matrix, np.append(pdf.signal, np.zeros(len(penalty)))
    )[0]
    signals = pdf.groupby("operator").signal
    expected = zip(
        x_operator.columns, signals.size().tolist(), signals.mean(), coefficients
    )
    assert_rows(area_adjusted_signal(df), expected)


def test_adjusted_signal_has_zero_gradient_on_archive(spark, data_dir, archive):
    adjusted = (
        queries.area_adjusted_operator_signal(spark, data_dir)
        .toPandas()
        .set_index("operator")
        .adjusted_signal
    )
    pdf = archive.dropna(subset=["operator", "postal_code", "signal"])
    partial_residual = pdf.signal - pdf.operator.map(adjusted)
    by_postal_code = partial_residual.groupby(pdf.postal_code)
    residual = partial_residual - by_postal_code.transform("sum") / (
        by_postal_code.transform("size") + 1
    )
    assert not residual.isna().any()
    assert residual.groupby(pdf.operator).mean().abs().max() < 1e-9


def test_clipping_matches_pandas_reference_on_archive(spark, data_dir, archive):
    expected = list(clip_row_by_row(archive))
    assert_rows(queries.clipped_gps_precision(spark, data_dir), expected)
    assert_rows(
        clipped_precision(
            read_table(spark, data_dir, "measurements"), max_values_per_task=50
        ),
        expected,
    )


def test_clipping_handles_dirty_data(spark, rough_dir):
    expected = clip_row_by_row(read_table(spark, rough_dir, "measurements").toPandas())
    assert_rows(queries.clipped_gps_precision(spark, rough_dir), expected)


@pytest.mark.parametrize("max_values_per_task", [10**6, 21, 0])
def test_clipping_is_independent_of_max_values_per_task(spark, max_values_per_task):
    precisions = {
        "Wild": [*range(20), 200, 3000, 50000, NAN],
        "wild": [5],
        "even": range(30),
        "same": [0.1] * 7,
        "one": [3],
        None: [1],
    }
    gps_rows = (
        {"operator": name, "precision": float(value)}
        for name in precisions
        for value in precisions[name]
    )
    df = measurements(spark, *gps_rows)
    assert_rows(
        clipped_precision(df, max_values_per_task=max_values_per_task),
        clip_row_by_row(df.toPandas()),
    )


def test_tiers_are_compact_clusters_ordered_by_descending_signal(
    spark, data_dir, archive
):
    tiers_pdf = (
        queries.postal_quality_clusters(spark, data_dir)
        .toPandas()
        .set_index("postal_code")
        .sort_index()
    )
    valid_counts = (
        archive.dropna(subset=["postal_code", "status", "signal"])
        .groupby("postal_code")
        .size()
    )
    assert tiers_pdf.n.to_dict() == valid_counts[valid_counts >= 10].to_dict()
    features = tiers_pdf[["avg_signal_strength", "down_share"]]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(tiers_pdf.tier).mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4]
        and centroids.avg_signal_strength.is_monotonic_decreasing
    )
    distances = ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (distances.argmin(axis=1) + 1 == tiers_pdf.tier).mean() >= 0.99
    assert (
        distances[range(len(tiers_pdf)), tiers_pdf.tier - 1].sum()
        <= 0.6 * (scaled_features**2).sum().sum()
    )


@pytest.mark.parametrize(
    ("signals", "tiers"),
    [
        ([], []),
        ([5, 5], [1, 1]),
        ([5, 9, 9], [2, 1, 1]),
        ([1] * 40 + [2, 3, 60], [4] * 40 + [3, 2, 1]),
    ],
)
def test_tier_count_is_reduced_only_with_too_few_distinct_points(spark, signals, tiers):
    df = measurements(
        spark,
        *(
            {"postal_code": f"{i:02}", "signal": float(s)}
            for i, s in enumerate(signals)
        ),
    )
    assert [
        row.tier
        for row in quality_tiers(df, min_rows=1).orderBy("postal_code").collect()
    ] == tiers


def test_signal_model_beats_median_baseline(spark, data_dir, records):
    scored = queries.signal_estimation_model(spark, data_dir).toPandas()
    is_training = (records.arrived_at < CUTOFF) & np.isfinite(records.signal)
    assert sorted(scored.record_id) == sorted(records.record_id[~is_training])
    assert np.isfinite(scored.predicted_signal).all()
    baseline_mae = (
        (scored.actual_signal - records.signal[is_training].median()).abs().mean()
    )
    assert (
        scored.actual_signal - scored.predicted_signal
    ).abs().mean() <= 0.7 * baseline_mae


def test_outage_classifier_meets_auc_and_calibration_thresholds(
    spark, data_dir, records
):
    scored = queries.down_status_classifier(spark, data_dir).toPandas()
    assert len(scored) == ((records.arrived_at >= CUTOFF) | records.status.isna()).sum()
    assert scored.down_probability.between(0, 1).all()
    labelled = scored.dropna().astype({"is_down": bool})
    num_positive = labelled.is_down.sum()
    num_negative = (~labelled.is_down).sum()
    rank_sum = labelled.down_probability.rank()[labelled.is_down].sum()
    roc_auc = (rank_sum - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    )
    assert roc_auc >= 0.7
    assert abs(labelled.down_probability.mean() - labelled.is_down.mean()) <= 0.05


def test_provider_classifier_beats_majority_class_baseline(spark, data_dir, records):
    scored = queries.location_provider_classifier(spark, data_dir).toPandas()
    assert (
        len(scored)
        == ((records.arrived_at >= CUTOFF) | ~records.provider.isin(PROVIDERS)).sum()
    )
    assert scored.predicted_provider.isin(PROVIDERS).all()
    labelled = scored.dropna()
    accuracy = (labelled.known_provider == labelled.predicted_provider).mean()
    assert accuracy >= labelled.known_provider.value_counts(normalize=True).max() + 0.25


def test_forecast_beats_mean_baseline(spark, data_dir, archive):
    forecast = queries.hourly_volume_forecast(spark, data_dir).toPandas()
    history = archive[archive.arrived_at < CUTOFF].dropna(subset="operator")
    assert (
        len(forecast) == 72 * history.operator.nunique()
        and (forecast.forecast_rows >= 0).all()
    )
    assert (
        forecast.actual_rows.sum()
        == archive.operator[archive.arrived_at >= CUTOFF].isin(history.operator).sum()
    )
    baseline = forecast.operator.map(history.operator.value_counts()) / (11 * 24)
    sse, baseline_sse = (
        ((forecast.actual_rows - pred) ** 2).sum()
        for pred in (forecast.forecast_rows, baseline)
    )
    assert sse <= 0.7 * baseline_sse


def test_forecast_falls_back_to_mean_for_hours_without_history(spark):
    monday = 24 * 60
    df = measurements(
        spark,
        {"operator": None},
        *({"arrived_at": time_at(monday + m)} for m in (0, 0, 120, 200)),
    )
    forecast = (
        forecast_volume(df, time_at(monday + 180), hours=24)
        .orderBy("hour_start")
        .collect()
    )
    assert [row.forecast_rows for row in forecast] == [1.0] * 21 + [2.0, 0.0, 1.0]
    assert [row.actual_rows for row in forecast] == [1] + [0] * 23


@pytest.mark.parametrize(
    ("predict", "field", "other_value"),
    [
        (predictors.estimate_signal, "signal", 1.0),
        (predictors.score_outages, "status", "down"),
        (predictors.infer_providers, "provider", "passive"),
    ],
)
def test_post_cutoff_labels_do_not_leak_into_predictions(
    spark, rough_dir, predict, field, other_value
):
    df = read_table(spark, rough_dir, "measurements")
    relabelled = F.when(
        F.col("arrived_at") < time_literal(CUTOFF), F.col(field)
    ).otherwise(other_value)
    original_predictions, relabelled_predictions = (
        [row[2] for row in predict(input_df, CUTOFF).orderBy("record_id").collect()]
        for input_df in (df, df.withColumn(field, relabelled))
    )
    assert original_predictions == pytest.approx(relabelled_predictions, abs=1e-7)


@pytest.mark.parametrize("training_rows", [0, 1, 40])
def test_predictors_handle_unseen_and_missing_inputs(spark, training_rows):
    rng = random.Random(2)
    templates = [
        {},
        {"signal": 3.0, "status": "down", "provider": "passive", "precision": 900.0},
    ]
    missing = {**dict.fromkeys(RECORD_FIELDS), "arrived_at": time_at(99)}
    unseen = {
        "arrived_at": time_at(99),
        "operator": "new",
        "signal": NAN,
        "precision": float("inf"),
        "provider": "GPS",
    }
    seen = {**templates[1], "arrived_at": time_at(99)}
    df = measurements(
        spark, missing, unseen, seen, *rng.choices(templates, k=training_rows)
    )
    assert (
        np.isfinite(
            predictors.estimate_signal(df, time_at(60)).toPandas().predicted_signal
        ).sum()
        == 3
    )
    assert (
        predictors.score_outages(df, time_at(60))
        .toPandas()
        .down_probability.between(0, 1)
        .sum()
        == 3
    )
    providers = (
        predictors.infer_providers(df, time_at(60))
        .orderBy("record_id")
        .toPandas()
        .predicted_provider
    )
    assert set(providers) <= set(PROVIDERS) and (
        training_rows < 40 or providers[2] == "passive"
    )


@pytest.mark.parametrize("fit", [predictors.estimate_signal, predictors.score_outages])
def test_fit_raises_when_not_converged(spark, rough_dir, monkeypatch, fit):
    monkeypatch.setitem(predictors.CONVERGENCE_PARAMS, "maxIter", 2)
    with pytest.raises(ArithmeticError, match="converge"):
        fit(read_table(spark, rough_dir, "measurements"), CUTOFF)
