"""Test the models against exact solutions and holdout data, and check for data leakage."""

from __future__ import annotations

import math
import shutil
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyhouse.models.categories import predict_categories
from tallyhouse.models.regression import fit_least_squares
from tallyhouse.models.zones import cluster_points
from tallyhouse.plans import geography, predictions
from tallyhouse.sql_statements import expand_sql
from tests.marketplace import feed, make_daily_orders, write_table
from tests.support import assert_same_rows, column, run_duckdb_query, rows


def copy_exports_with_change(source_dir, target_dir, export, transform):
    """Copy an exports directory, applying `transform` to every record of the given export."""
    for file in target_dir.parent.joinpath(source_dir).iterdir():
        shutil.copyfile(file, target_dir / file.name)
    records = pq.read_table(target_dir / f"{export}.parquet").to_pylist()
    write_table(
        target_dir / f"{export}.parquet",
        export,
        [row | transform(row) for row in records],
    )
    return str(target_dir)


@pytest.mark.parametrize("data", ["odd", "sample"])
def test_demand_regression_matches_numpy(spark, request, data):
    folder = request.getfixturevalue(data)
    sql = """SELECT *, 1 AS intercept, date - DATE '2016-09-04' AS day_index
             FROM {{build_economic_indicators}} JOIN {{build_calendar}} ON date = purchase_date
             LEFT JOIN {{daily_orders}} USING (date)"""
    daily_pdf = run_duckdb_query(folder, expand_sql(sql)).df()
    terms = ["intercept", *predictions.DEMAND_FEATURES]
    design_matrix = daily_pdf[terms].to_numpy(float)
    orders = daily_pdf.orders.fillna(0).to_numpy(float)
    coefficients, (rss,), *_ = np.linalg.lstsq(design_matrix, orders)
    r_squared = 1 - rss / (orders.var() * len(orders))
    expected = [
        (term, coefficient, r_squared) for term, coefficient in zip(terms, coefficients)
    ]
    assert_same_rows(predictions.daily_demand_regression(spark, folder), expected)


def test_least_squares_excludes_constant_and_all_null_features(spark):
    df = spark.range(9).selectExpr(
        "id", "0.1D AS flat", "double(NULL) AS void", "3 + 2 * id AS y"
    )
    fit = fit_least_squares(df, "y", ["flat", "id", "void"])
    assert fit.unique and fit.coefficients == pytest.approx({"id": 2})
    assert (fit.intercept, fit.r_squared) == pytest.approx((3, 1))


def test_collinear_features_yield_null_coefficients(spark, exports):
    collinear_feed = feed(
        "usd_brl_rate", "daily", ("04/09/2016", "2.1"), ("17/10/2018", "3.7")
    )
    orders = make_daily_orders({date(2017, 1, 1): 3})
    folder = exports(indicator_feeds=[collinear_feed], raw_orders=orders)
    results = rows(predictions.daily_demand_regression(spark, folder))
    assert [row[1:] for row in results] == [(None, None)] * 13


@pytest.mark.parametrize("data", ["odd", "sample"])
def test_forecast_reports_actuals_and_beats_seasonal_naive_baseline(
    spark, request, data
):
    folder = request.getfixturevalue(data)
    sql = """SELECT customer_state, purchase_date
             FROM {{period_orders}} JOIN raw_customers USING (customer_id)"""
    order_counts = Counter(run_duckdb_query(folder, expand_sql(sql)).fetchall())
    results = rows(predictions.state_demand_forecast(spark, folder))
    forecast_start = date(2018, 9, 20)
    assert sorted(row[:4] for row in results) == [
        (
            state,
            day,
            order_counts[state, day],
            order_counts[state, forecast_start + timedelta(days=offset % 7 - 7)],
        )
        for (state,) in run_duckdb_query(
            folder, "SELECT state_code FROM state_figures ORDER BY 1"
        ).fetchall()
        for offset, day in enumerate(
            forecast_start + timedelta(days=n) for n in range(28)
        )
    ]
    actual, naive, forecast = np.array([row[2:] for row in results]).T
    assert np.isfinite(forecast).all() and forecast.min() >= 0
    assert sum((forecast - actual) ** 2) < sum((naive - actual) ** 2)


def test_forecast_has_no_leakage_from_future_orders(spark, sample, tmp_path):
    def move_future_order(order):
        is_future = (order["order_purchase_timestamp"] or "") >= "2018-09-20"
        return {"order_purchase_timestamp": "2018-09-21 10:00:00"} if is_future else {}

    before_df, after_df = (
        predictions.state_demand_forecast(spark, folder).drop("actual_orders")
        for folder in (
            sample,
            copy_exports_with_change(sample, tmp_path, "raw_orders", move_future_order),
        )
    )
    assert_same_rows(after_df, rows(before_df))


def test_forecast_is_zero_without_history(spark, exports):
    forecast_df = predictions.state_demand_forecast(
        spark, exports(state_figures=[("SP", "A", "B")])
    )
    assert column(forecast_df, "forecast_orders") == [0] * 28


def test_late_orders_get_higher_risk_scores_without_label_leakage(
    spark, sample, tmp_path
):
    results = rows(predictions.late_delivery_model(spark, sample))
    late_risks = [risk for _, is_late, risk in results if is_late == 1]
    on_time_risks = [risk for _, is_late, risk in results if is_late == 0]
    assert np.greater.outer(late_risks, on_time_risks).mean() > 0.8
    assert np.mean(late_risks + on_time_risks) == pytest.approx(
        len(late_risks) / len(late_risks + on_time_risks), abs=0.03
    )

    def mask_outcome(order):
        if (order["order_purchase_timestamp"] or "") < "2018-05-01":
            return {}
        return {
            "order_status": "created",
            "order_delivered_customer_date": "2017-01-01 00:00:00",
        }

    masked_source = copy_exports_with_change(
        sample, tmp_path, "raw_orders", mask_outcome
    )
    masked_result_df = predictions.late_delivery_model(spark, masked_source).drop(
        "is_late"
    )
    assert_same_rows(
        masked_result_df, [(order_id, risk) for order_id, _, risk in results]
    )


@pytest.mark.parametrize("cutoff", [date(2018, 5, 1), date(2016, 1, 1)])
def test_all_edge_case_orders_are_scored_even_without_history(spark, odd, cutoff):
    result_df = predictions.late_delivery_model(spark, odd, cutoff=cutoff)
    sql = """SELECT order_id, 1 - on_time_delivery, true FROM {{period_orders}}
             WHERE order_estimated_delivery_date NOT NULL AND purchase_date >= '%s'"""
    actual_df = result_df.selectExpr(
        "order_id", "is_late", "late_probability BETWEEN 0 AND 1"
    )
    assert_same_rows(
        actual_df, run_duckdb_query(odd, expand_sql(sql % cutoff)).fetchall()
    )


def test_category_model_beats_majority_baseline_without_label_leakage(
    spark, sample, tmp_path
):
    result_df = predictions.product_category_model(spark, sample)
    holdout_rows = rows(result_df.filter("role = 'holdout'"))
    correct_count = sum(actual == predicted for *_, actual, predicted in holdout_rows)
    majority_count = max(Counter(actual for *_, actual, _ in holdout_rows).values())
    assert (correct_count - majority_count) / len(holdout_rows) > 0.3

    holdout_ids = {product_id for product_id, *_ in holdout_rows}

    def mask_label(product):
        return (
            {"product_category_name": "other"}
            if product["product_id"] in holdout_ids
            else {}
        )

    masked_source = copy_exports_with_change(
        sample, tmp_path, "raw_products", mask_label
    )
    masked_result_df = predictions.product_category_model(spark, masked_source)
    assert_same_rows(
        masked_result_df.drop("actual_category"),
        rows(result_df.drop("actual_category")),
    )


@pytest.mark.parametrize("categories_per_pass", [1, 100])
def test_predict_categories_ignores_missing_features(spark, categories_per_pass):
    schema = "label string, weight double, height double"
    train_rows = [
        ("pin", 1.0, 1.0),
        ("pin", 2.0, 2.0),
        ("pin", 0.0, 1.5),
        ("sofa", 900.0, 80.0),
    ]
    test_rows = [
        ("sofa", None, 70.0),
        ("sofa", 800.0, math.nan),
        ("pin", None, None),
        ("pin", 1.2, -1.0),
    ]
    train_df, test_df = (
        spark.createDataFrame(records, schema) for records in (train_rows, test_rows)
    )
    options = "label", ["weight", "height"], categories_per_pass
    predictions_df = predict_categories(train_df, test_df, *options)
    assert predictions_df.filter("label = predicted_category").count() == 4
    untrained_df = predict_categories(train_df.limit(0), test_df, *options)
    assert column(untrained_df, "predicted_category") == [None] * 4


def test_zone_clustering_assigns_every_point_and_converges(spark, sample):
    sql = """SELECT DISTINCT geolocation_lat AS lat, geolocation_lng AS lng FROM raw_geolocation
             WHERE abs(lat) <= 90 AND abs(lng) <= 180 AND (lat, lng) <> (0, 0)"""
    points = np.array(run_duckdb_query(sample, sql).fetchall())
    zones = np.array(rows(geography.delivery_zone_clusters(spark, sample)))
    centroids = zones[:, 1:3]
    assert zones[:, 0].tolist() == list(range(1, 51))
    assert centroids.tolist() == sorted(centroids.tolist())

    def squared_distances(targets):
        return ((points[:, None] - targets) ** 2).sum(axis=2)

    assignments = squared_distances(centroids).argmin(axis=1)
    squared_errors = squared_distances(centroids).min(axis=1)
    assert (
        zones[:, 3].tolist() == np.bincount(assignments).tolist()
        and zones[:, 3].min() > 0
    )
    assert zones[:, 4] == pytest.approx(np.bincount(assignments, squared_errors))
    updated_centroids = np.array(
        [points[assignments == zone].mean(axis=0) for zone in range(50)]
    )
    assert (
        squared_distances(updated_centroids).min(axis=1).sum()
        >= 0.99 * squared_errors.sum()
    )


@pytest.mark.parametrize(("points", "k"), [(0, 4), (3, 4), (20, 4), (20, 1)])
def test_points_in_single_grid_cell_populate_every_cluster(spark, points, k):
    nearby_points_df = spark.range(points).selectExpr(
        "10 + id / 1000 AS lat", "20D AS lng"
    )
    cluster_sizes = column(cluster_points(nearby_points_df, k), "point_count")
    assert len(cluster_sizes) == min(points, k) and sum(cluster_sizes) == points
