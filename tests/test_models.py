"""Tests for the models, using reference solutions and held-out data."""

from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from scrapledger.models import causes, clusters, forecast, gap_fill, reviews
from scrapledger.queries import dashboard_sql, models
from scrapledger.queries.gold_sql import COUNTRY_ROWS
from scrapledger.queries.layers import Layers
from tests.builders import country, make_df, observation, write_tables
from tests.compare import assert_same_rows, to_sorted_rows, run_sql

NON_ANOMALOUS_ROWS = (
    f"{COUNTRY_ROWS} WHERE recycling_rate IS NOT NULL AND anomaly_type IS NULL"
)

BACKTEST_SQL = f"""
    SELECT geo, year, recycling_rate AS actual_rate,
           lag(recycling_rate IGNORE NULLS) OVER (PARTITION BY geo ORDER BY year) AS baseline_rate
    FROM {COUNTRY_ROWS}
    QUALIFY year = max(year) OVER () AND actual_rate IS NOT NULL AND baseline_rate IS NOT NULL"""


def make_gold_without_anomalies(spark, rows):
    schema = "geo string, year bigint, recycling_rate double, recovery_rate double"
    rates = make_df(spark, schema, rows)
    return rates.withColumns({"is_aggregate": lit(False), "anomaly_type": lit(None)})


def test_gap_fill_matches_least_squares_on_dummy_variables(spark, data_dir):
    rows = to_sorted_rows(
        run_sql(f"SELECT geo, year, recycling_rate FROM {NON_ANOMALOUS_ROWS}", data_dir)
    )
    observed = {(geo, year): rate for geo, year, rate in rows}
    geos, years = ({key[axis] for key in observed} for axis in (0, 1))
    terms = [*geos, *years]
    design_matrix = np.array(
        [[term in key for term in terms] for key in observed], float, ndmin=2
    )
    solution = (
        np.linalg.lstsq(design_matrix, list(observed.values()))[0] if observed else []
    )
    coefficients = dict(zip(terms, map(float, solution), strict=True))
    expected = [
        (*key, observed.get(key), sum(map(coefficients.get, key)), key not in observed)
        for key in product(geos, years)
    ]
    assert_same_rows(models.panel_gap_fill(spark, data_dir), expected)


def test_gap_fill_fits_country_groups_with_disjoint_years(spark):
    rows = [
        ("A", 1, 10),
        ("A", 2, 12),
        ("B", 1, 20),
        ("C", 3, 50),
        ("C", 4, 45),
        ("D", 4, 60),
    ]
    filled = gap_fill.panel_gap_fill(
        make_gold_without_anomalies(spark, [(*row, None) for row in rows])
    )
    fitted = {(row.geo, row.year): row.fitted_rate for row in filled.collect()}
    assert len(fitted) == 16
    for geo, year, rate in [*rows, ("B", 2, 22), ("D", 3, 65)]:
        assert fitted[geo, year] == pytest.approx(rate)


def test_every_country_with_history_gets_forecast_and_risk_score(spark, data_dir):
    backtest_rows = to_sorted_rows(run_sql(BACKTEST_SQL, data_dir))
    predictions = to_sorted_rows(models.rate_forecast(spark, data_dir))
    assert_same_rows([row[:4] for row in predictions], backtest_rows)
    assert np.isfinite([row[4] for row in predictions]).all()
    risks = to_sorted_rows(models.target_miss_risk(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in risks], [(*row[:2], row[2] < 85) for row in backtest_rows]
    )
    assert all(0 <= row[3] <= 1 for row in risks)


def test_forecast_beats_last_value_baseline_on_held_out_year(spark, medium_data):
    errors = forecast.forecast_errors(models.rate_forecast(spark, medium_data))
    assert errors["model"] < errors["baseline"]


def test_risk_model_beats_base_rate_on_held_out_year(spark, medium_data):
    risks = models.target_miss_risk(spark, medium_data)
    base_rate = risks.where("missed").count() / risks.count()
    assert forecast.brier_score(risks) <= 0.6 * base_rate * (1 - base_rate)


@pytest.mark.parametrize(
    ("model", "output"),
    [
        (forecast.rate_forecast, "predicted_rate"),
        (forecast.target_miss_risk, "miss_probability"),
    ],
)
def test_held_out_year_does_not_leak_into_model(spark, small_data, model, output):
    panel_df = Layers(spark, small_data).named_panel()
    rate = col("recycling_rate")
    is_held_out = col("year") == panel_df.agg(F.max("year")).first()[0]
    perturbed_df = panel_df.withColumn(
        "recycling_rate", when(is_held_out, rate - 3).otherwise(rate)
    )
    before, after = (
        to_sorted_rows(model(df).select("geo", output))
        for df in (panel_df, perturbed_df)
    )
    assert before == after


def test_forecast_falls_back_to_last_rate_without_training_data(spark):
    gold = make_gold_without_anomalies(
        spark, [("A", 2019, 80, None), ("A", 2020, 90, None), ("B", 2020, 70, None)]
    )
    assert_same_rows(forecast.rate_forecast(gold), [("A", 2020, 90.0, 80.0, 80.0)])
    assert_same_rows(forecast.target_miss_risk(gold), [("A", 2020, False, 1.0)])


def test_risk_includes_residuals_of_any_magnitude(spark):
    stable_rows = [(f"S{n}", year, 90, None) for n in range(6) for year in (2018, 2019)]
    large_drops = [("A", 2018, 90), ("A", 2019, 30), ("B", 2018, 200), ("B", 2019, 100)]
    far_above_target = [("C", 2019, 165), ("C", 2020, 165)]
    gold = make_gold_without_anomalies(
        spark, stable_rows + [(*row, None) for row in large_drops + far_above_target]
    )
    assert_same_rows(forecast.target_miss_risk(gold), [("C", 2020, False, 1 / 9)])


def test_clusters_cover_all_countries_and_are_numbered_by_centroid(spark, data_dir):
    means_sql = f"""
        SELECT geo, avg(recycling_rate), avg(recovery_rate)
        FROM {NON_ANOMALOUS_ROWS} AND recovery_rate IS NOT NULL GROUP BY geo"""
    rows = to_sorted_rows(models.country_clusters(spark, data_dir))
    assert_same_rows([row[:3] for row in rows], run_sql(means_sql, data_dir))
    sorted_clusters = sorted({row[3:] for row in rows}, key=lambda cluster: cluster[1:])
    assert len(sorted_clusters) == min(4, len({row[1:3] for row in rows}))
    for position, (cluster_no, *centroid) in enumerate(sorted_clusters, start=1):
        assert cluster_no == position
        assert centroid == pytest.approx(
            np.mean([row[1:3] for row in rows if row[3] == cluster_no], 0)
        )


def test_clusters_are_compact_and_deterministic(spark, medium_data):
    rows = to_sorted_rows(models.country_clusters(spark, medium_data))
    points = np.array([row[1:3] for row in rows])
    centroids = np.array([row[4:] for row in rows])
    assigned_sq_dist = ((points - centroids) ** 2).sum(axis=1)
    nearest_sq_dist = (
        ((points[:, None] - np.unique(centroids, axis=0)) ** 2).sum(axis=2).min(axis=1)
    )
    assert (assigned_sq_dist <= nearest_sq_dist).mean() >= 0.98
    assert assigned_sq_dist.sum() <= ((points - points.mean(axis=0)) ** 2).sum() / 4
    repartitioned_df = Layers(spark, medium_data).gold().repartition(5, "geo")
    assert_same_rows(clusters.cluster_countries(repartitioned_df), rows)


@pytest.mark.parametrize("rates", [[80], [70, 80, 90], [1, 80, 80.0001, 80.0002]])
def test_up_to_k_distinct_points_get_separate_clusters(spark, rates):
    gold = make_gold_without_anomalies(
        spark, [(f"{rate}-{n}", 2020, rate, 90) for rate in rates for n in range(3)]
    )
    assignments = (
        clusters.cluster_countries(gold)
        .select("cluster_no", "mean_recycling")
        .distinct()
    )
    assert_same_rows(assignments, enumerate(map(float, rates), start=1))


def test_every_undiagnosed_anomaly_gets_one_suggestion(spark, data_dir):
    suggestions = models.anomaly_cause_suggestion(spark, data_dir).toArrow()
    undiagnosed = run_sql(dashboard_sql.UNDIAGNOSED_REPORT, data_dir)
    assert_same_rows(
        suggestions.select(["geo", "year"]), undiagnosed.select(["geo", "year"])
    )
    for row in suggestions.to_pylist():
        assert row["suggested_cause"] in causes.POSSIBLE_CAUSES[row["pattern"]]
        assert (
            1 / len(causes.POSSIBLE_CAUSES[row["pattern"]]) <= row["probability"] <= 1
        )


def test_predicts_causes_for_anomalies_with_held_out_notes(spark, tmp_path):
    # Synthetic scenarios: cause -> (second-year rate, second-year tonnes, note).
    scenarios = {
        "stockpiling": (60, 1000, "Yards held hulks back."),
        "backlog_clearing": (115, 1000, "An old stock was worked off."),
        "intake_surge": (60, 2000, "A trade-in bonus drew in more vehicles."),
        "late_booking": (115, 500, "Part of the intake was booked a year late."),
    }
    rng = Random(4)
    totals = []
    notes = []
    held_out = {}
    geos = [f"G{n}" for n in range(400)]
    for geo in geos:
        cause, noise_cause = rng.choices(list(scenarios), k=2)
        rate, tonnes, note = scenarios[cause]
        totals += [observation(geo, 2019, 85), observation(geo, 2019, 1000, "GEN", "T")]
        totals += [
            observation(geo, 2020, rate),
            observation(geo, 2020, tonnes, "GEN", "T"),
        ]
        if rng.random() < 0.5:
            held_out[geo] = cause
        else:
            notes.append(
                (geo, 2020, note if rng.random() < 0.8 else scenarios[noise_cause][2])
            )
    data_dir = write_tables(
        tmp_path, totals_api=totals, anomaly_notes=notes, countries=map(country, geos)
    )
    suggestions = models.anomaly_cause_suggestion(spark, data_dir)
    assert_same_rows(suggestions.select("geo", "suggested_cause"), held_out.items())


def test_reviewed_cause_accuracy_beats_majority_class_baseline(spark, medium_data):
    suggestions = models.reviewed_cause_suggestion(spark, medium_data)
    class_frequencies = suggestions.toPandas().reviewed_cause.value_counts(
        normalize=True
    )
    assert reviews.held_out_accuracy(suggestions) > 1.5 * class_frequencies.max()


def test_review_label_does_not_leak_into_its_own_prediction(spark, tmp_path):
    labels = {"AA": "stockpiling", "BB": " Reporting_Error", "CC": "unclear"}
    rate_drop = [(2019, 85), (2020, 60)]
    data_dir = write_tables(
        tmp_path,
        totals_api=[
            observation(geo, *year_and_rate)
            for geo in labels
            for year_and_rate in rate_drop
        ],
        countries=map(country, labels),
        anomaly_reviews=[(geo, 2020, cause) for geo, cause in labels.items()] * 2,
    )
    suggestions = models.reviewed_cause_suggestion(spark, data_dir)
    expected = [("AA", "reporting_error"), ("BB", "stockpiling"), ("CC", "stockpiling")]
    assert_same_rows(suggestions.select("geo", "suggested_cause"), expected)
