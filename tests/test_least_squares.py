"""Test linear models against hand-computed values and NumPy."""

import numpy as np
import pytest

from tallyforge.operators.fare_models import TOTAL_FEATURES, total_paid_examples
from tallyforge.operators.least_squares import (
    gradient_descent,
    linear_regression,
    simple_ols,
)
from tallyforge.operators.price_models import FEATURES
from tallyforge.operators.trips import clean_trips, clean_trips_for_regression
from tallyforge.plans import prices, taxi
from tallyforge.sources.local import create_local_df
from tallyforge.sources.tables import read_table
from tests.awkward_tables import make_trip
from tests.support import read_rows, collect_sorted_rows, write_tables


def add_intercept_column(matrix):
    return np.column_stack([matrix, np.ones(len(matrix))])


def test_trip_cleaning_is_idempotent(spark, awkward_dir):
    raw = read_table(spark, awkward_dir, "taxi_trips")
    for clean in (clean_trips, clean_trips_for_regression):
        assert collect_sorted_rows(clean(clean(raw))) == collect_sorted_rows(clean(raw))


def test_minimum_payment_filter_can_use_total_instead_of_tolls(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        taxi_trips=[make_trip(tolls_amount="N/A"), make_trip(total_amount="2")],
    )
    valid_trips = clean_trips_for_regression(
        read_table(spark, folder, "taxi_trips"), paid="total_amount"
    )
    assert collect_sorted_rows(valid_trips.select("tolls_amount", "total_amount")) == [
        (None, 19.25)
    ]


def test_gradient_descent_step_matches_hand_computed_values(spark):
    points = create_local_df(spark, [(1.0, 2.0), (2.0, 4.0)], "x double, y double")
    initial, updated = gradient_descent(points, ["x"], "y", steps=1, learning_rate=0.1)
    assert (initial.cost, initial.coefficients) == (20, [0, 0])
    assert updated.coefficients == pytest.approx([0.5, 0.3])


def test_bold_driver_adapts_learning_rate_to_cost_changes(spark):
    points = create_local_df(spark, [(1.0, 2.0), (2.0, 4.0)], "x double, y double")
    steps = gradient_descent(
        points, ["x"], "y", steps=2, learning_rate=1.0, bold_driver=True
    )
    assert [step.learning_rate for step in steps] == pytest.approx([1.0, 0.5, 0.525])


def test_simple_ols_returns_null_coefficients_for_constant_feature(spark):
    points = spark.range(0, 1000, 1, 7).selectExpr("1.1D AS x", "id / 3 AS y")
    assert tuple(simple_ols(points, "x", "y").first()) == (1000, None, None)


def test_linear_regression_handles_collinear_and_constant_features(spark):
    points = spark.range(0, 999, 1, 7).selectExpr(
        "id + 1e6 AS a",
        "id % 7 AS b",
        "a + b AS total",
        "0.1D AS flat",
        "2 * id - b + 3 AS y",
    )
    fit = linear_regression(points, ["a", "b", "total", "flat"], "y")
    assert fit.coefficients["flat"] == 0
    labels, predictions = zip(*points.select("y", fit.prediction()).collect())
    assert predictions == pytest.approx(labels, abs=1e-6)


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_price_predictions_minimise_training_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    markets = {row["country_code"]: row for row in read_rows(data_dir, "plan_prices")}
    codes, *columns = zip(*prices.linear_regression(spark, data_dir).collect())
    labels, is_train, predictions = map(np.array, columns)
    x = add_intercept_column(
        [[markets[code][name] for name in FEATURES] for code in codes]
    )
    ols_coefficients = np.linalg.lstsq(x[is_train], labels[is_train], rcond=1e-12)[0]
    np.testing.assert_allclose(predictions, x @ ols_coefficients, rtol=1e-8)


@pytest.fixture
def collinear_dir(tmp_path):
    """Write trips with constant duration and surcharge, and a fare that is linear in distance."""
    fares = [(miles, 3 * miles + 2, 4 * miles + miles % 3) for miles in range(1, 30)]
    trips = [
        make_trip(
            trip_distance=str(miles), fare_amount=str(fare), total_amount=str(total)
        )
        for miles, fare, total in fares
    ]
    return write_tables(tmp_path, taxi_trips=trips)


@pytest.fixture
def single_trip_dir(tmp_path):
    return write_tables(tmp_path, taxi_trips=[make_trip()])


@pytest.mark.parametrize(
    "folder", ["small_dir", "awkward_dir", "collinear_dir", "single_trip_dir"]
)
def test_gaussian_glm_minimises_deviance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    examples = total_paid_examples(read_table(spark, data_dir, "taxi_trips"))
    values = np.array(examples.select(*TOTAL_FEATURES, "label").collect())
    x = add_intercept_column(values[:, :-1])
    y = values[:, -1]
    fitted = x @ np.linalg.lstsq(x, y, rcond=1e-12)[0]
    n_trips, *coefficients, deviance = taxi.glm_regression(spark, data_dir).first()
    assert n_trips == len(y)
    assert deviance == pytest.approx(np.sum((y - fitted) ** 2), rel=1e-9, abs=1e-9)
    np.testing.assert_allclose(x @ coefficients, fitted, rtol=1e-6)
