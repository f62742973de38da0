"""Test the ML models for holdout accuracy, look-ahead leakage and reproducibility."""

import math
from datetime import timedelta
from random import Random

import numpy as np
import pyarrow.compute as pc
import pytest

from tests.comparing import assert_same_rows, get_expected_rows, collect_rows
from tests.odd_rows import make_hourly_tables, make_edge_case_tables, write_tables
from wattledger import queries
from wattledger.plans.models.clusters import cluster_profiles
from wattledger.plans.models.faults import detect_faults
from wattledger.plans.models.forecast import DEFAULT_SPLIT_TIME, forecast_output
from wattledger.plans.output.current import CURRENT_HOURS


def get_planned_hours(data_dir):
    """Return current plant-hours that have a planned value, at or after the train/test split."""
    rows = get_expected_rows("plant_hour_current", data_dir)
    return [row for row in rows if row[1] >= DEFAULT_SPLIT_TIME and row[4] is not None]


def write_tables_with_perturbed_future(table_name, data_dir):
    """Write the edge-case tables, replacing one feed's values at or after the train/test split."""
    tables = make_edge_case_tables()
    table = tables[table_name]
    is_future = pc.fill_null(
        pc.greater_equal(table["fecha"], DEFAULT_SPLIT_TIME), False
    )
    values = pc.if_else(is_future, "77", table["valor"])
    tables[table_name] = table.set_column(
        table.column_names.index("valor"), "valor", values
    )
    return write_tables(tables, data_dir)


def test_forecast_outperforms_plan_on_held_out_hours(spark, medium_dir):
    rows = collect_rows(queries.output_forecast(spark, medium_dir))
    expected = [
        (row[0], row[1], row[4], row[3]) for row in get_planned_hours(medium_dir)
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(math.isfinite(row[4]) for row in rows)

    planned, actual, predicted = np.array(
        [row[2:] for row in rows if row[3] is not None]
    ).T
    assert np.abs(predicted - actual).mean() <= 0.95 * np.abs(planned - actual).mean()


def test_forecast_falls_back_to_fleet_for_unseen_plant(spark):
    def make_hourly_df(name, days, actual):
        rows = [
            (name, DEFAULT_SPLIT_TIME + timedelta(day), "solar", actual, 10.0, None)
            for day in days
        ]
        return spark.createDataFrame(rows, CURRENT_HOURS.schema)

    predictions = forecast_output(
        make_hourly_df("old", range(-95, 0), 5.0), make_hourly_df("new", [0], None)
    )
    assert predictions.first().predicted_value == pytest.approx(5.0, abs=0.3)


def test_curtailment_risk_meets_auc_threshold_on_held_out_hours(spark, medium_dir):
    rows = collect_rows(queries.curtailment_risk(spark, medium_dir))
    expected = [
        (row[0], row[1], (row[5] or 0) > 0) for row in get_planned_hours(medium_dir)
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(0 <= row[3] <= 1 for row in rows)

    positives, negatives = (
        np.sort([row[3] for row in rows if row[2] is label]) for label in (True, False)
    )
    ranks = (
        np.searchsorted(negatives, positives, "left")
        + np.searchsorted(negatives, positives, "right")
    ) / 2
    assert ranks.mean() / len(negatives) >= 0.85


@pytest.mark.parametrize(
    ("query", "table_name", "outcome"),
    [
        (queries.output_forecast, "plant_real", "real_value"),
        (queries.curtailment_risk, "plant_reductions", "curtailed"),
    ],
)
def test_future_outcomes_do_not_leak_into_scores(
    spark, odd_dir, tmp_path, query, table_name, outcome
):
    baseline = query(spark, odd_dir)
    perturbed = query(spark, write_tables_with_perturbed_future(table_name, tmp_path))
    assert sorted(collect_rows(baseline.drop(outcome))) == sorted(
        collect_rows(perturbed.drop(outcome))
    )
    assert set(collect_rows(baseline.select(outcome))) != set(
        collect_rows(perturbed.select(outcome))
    )


def test_clusters_are_compact_converged_and_deterministic(spark, medium_dir, configure):
    means = {}
    for plant, hour, _, mean, *_ in get_expected_rows(
        "plant_hourly_profile", medium_dir
    ):
        means.setdefault(plant, np.full(24, np.nan))[hour] = mean
    rows = collect_rows(queries.plant_profile_clusters(spark, medium_dir))
    peaks = [
        (plant, float(profile.max()))
        for plant, profile in means.items()
        if profile.max() > 1e-9
    ]
    assert_same_rows([row[:2] for row in rows], peaks)

    profiles = np.array([means[plant] / peak for plant, peak, _, _ in rows])
    cluster_ids, labels = np.unique([row[2] for row in rows], return_inverse=True)
    centroids = np.array(
        [profiles[labels == i].mean(axis=0) for i in range(len(cluster_ids))]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert set(cluster_ids) <= {0, 1, 2, 3}
    assert (distances.argmin(axis=1) == labels).all()
    assert [row[3] for row in rows] == pytest.approx(distances.min(axis=1))
    assert (distances.min(axis=1) ** 2).sum() <= 0.4 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()

    configure({"spark.sql.shuffle.partitions": "7"})
    assert_same_rows(queries.plant_profile_clusters(spark, medium_dir), rows)


def test_identical_profiles_share_a_cluster_even_if_others_are_empty(spark):
    rows = [(name, 1.0, [1.0] * 24) for name in "abc"]
    profiles = spark.createDataFrame(
        rows, "plant_name string, peak_mean double, shape array<double>"
    )
    assert_same_rows(cluster_profiles(profiles, 4), [(name, 1, 0, 0) for name in "abc"])


def test_detects_injected_faults_and_ignores_low_wind_and_curtailment(spark):
    # Synthetic fleet: twelve wind farms with the same weather conditions.
    rng, rows, expected = Random(8), [], []
    injected_faults = {(0, 40): "outage", (0, 41): "outage", (1, 70): "spike"}
    injected_faults |= {(2, step): "stuck_meter" for step in range(100, 105)}
    for step in range(300):
        time = DEFAULT_SPLIT_TIME + timedelta(hours=step)
        weather_factor = 0.01 if step == 200 else rng.uniform(0.8, 1.2)
        for plant in range(12):
            planned = (plant + 5) * rng.uniform(0.7, 1.0)
            actual = planned * weather_factor * rng.uniform(0.85, 0.95)
            curtailed = None
            if (plant, step) == (3, 150):
                actual, curtailed = 0.0, actual
            if fault := injected_faults.get((plant, step)):
                actual = {"outage": 0.0, "spike": 10 * actual, "stuck_meter": 4.0}[
                    fault
                ]
                expected.append((str(plant), time, fault))
            rows.append((str(plant), time, "eolic", actual, planned, curtailed))
    detected = detect_faults(spark.createDataFrame(rows, CURRENT_HOURS.schema))
    assert_same_rows(detected.select("plant_name", "value_date", "fault"), expected)


def test_persistent_faults_are_not_treated_as_baseline(spark, tmp_path):
    # Synthetic fleet. The "RATED" plant often runs at rated capacity, which is not a fault.
    rng, rows, expected = Random(9), [], []
    for step in range(300):
        time = DEFAULT_SPLIT_TIME + timedelta(hours=step)
        weather_factor = 0.01 if step == 250 else rng.uniform(0.8, 1.2)
        for plant in ["DEAD", "LONG", "STUCK", "RATED", "CUT", *"ABCDEFGHI"]:
            planned = 10 * rng.uniform(0.7, 1.0)
            actual = planned * weather_factor * rng.uniform(0.85, 0.95)
            curtailed = None
            if plant == "DEAD" or (plant == "LONG" and step < 180):
                actual = 0.0
                expected += [(plant, time, "outage")] * (step != 250)
            elif plant == "STUCK":
                actual = 7.5
                expected.append((plant, time, "stuck_meter"))
            elif plant == "RATED":
                actual = min(actual, 7.5)
            elif plant == "CUT" and step < 100:
                actual, curtailed = 0.0, actual
            rows.append((plant, time, actual, planned, curtailed))
    detected = queries.plant_fault_detection(
        spark, write_tables(make_hourly_tables(rows), tmp_path)
    )
    assert_same_rows(detected.select("plant_name", "value_date", "fault"), expected)


def test_forecast_fits_plant_producing_ten_times_planned_output(spark, tmp_path):
    rows = [
        ("A", DEFAULT_SPLIT_TIME + timedelta(hours=step), 100, 10, None)
        for step in range(-2400, 1)
    ]
    predictions = queries.output_forecast(
        spark, write_tables(make_hourly_tables(rows), tmp_path)
    )
    assert predictions.first().predicted_value == pytest.approx(100, rel=0.01)
