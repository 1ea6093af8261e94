"""Tests that evaluate the models on held-out rides."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelake.analytics.queries import read_valid_rides
from farelake.functions.times import DAY, Period
from farelake.models import duckdb_sql, queries
from farelake.models.anomalies import AnomalyModel
from farelake.models.duration import DurationModel
from farelake.models.features import filter_plausible_rides
from farelake.models.forecast import forecast_week
from farelake.models.payment import PaymentModel
from farelake.models.segments import MEASURES, Segmentation
from farelake.schemas import YELLOW_RIDE
from tests import brute_force
from tests.compare import bag
from tests.rows import at, ride

MOSTLY_NULL_RIDE = ride(
    **dict.fromkeys(set(YELLOW_RIDE.names) - {"tripdistance", "totalamount"})
)


def test_tariffs_match_least_squares_fits(spark, data_dir, duck):
    vendors = (
        duck.sql(duckdb_sql.METERED_FARES)
        .df()
        .fillna({"vendorid": -1})
        .groupby("vendorid")
    )
    tariffs_df = queries.fare_tariff_model(spark, data_dir).fillna({"vendorid": -1})
    fitted = {row.vendorid: row for row in tariffs_df.collect()}
    assert fitted.keys() == {vendor for vendor, rides in vendors if len(rides) >= 30}
    for vendor, row in fitted.items():
        rides = vendors.get_group(vendor)
        expected = brute_force.least_squares(
            rides[["tripdistance", "minutes"]], rides.fareamount
        )
        assert row[1:] == pytest.approx([len(rides), *expected], rel=1e-7)


def test_duration_model_beats_median_baseline(spark, data_dir, duck):
    rides = duck.sql(duckdb_sql.PLAUSIBLE_RIDES)
    median = rides.filter("is_past").df().duration_seconds.median()
    predictions = queries.ride_duration_model(spark, data_dir).collect()
    holdout_rows = (
        rides.filter("NOT is_past").select("rideid, duration_seconds").fetchall()
    )
    assert bag([row[:2] for row in predictions]) == bag(holdout_rows)
    absolute_error = sum(
        abs(row.predicted_seconds - row.actual_seconds) for row in predictions
    )
    assert absolute_error <= 0.33 * sum(
        abs(median - row.actual_seconds) for row in predictions
    )


def test_payment_model_beats_majority_class_baseline(spark, data_dir, duck):
    rides = duck.sql(duckdb_sql.PAYMENT_LABELS)
    majority_class = rides.filter("is_lesson").df().paymenttype.mode()[0]
    predictions = queries.payment_type_model(spark, data_dir).collect()
    holdout_rows = (
        rides.filter("NOT is_lesson").select("rideid, paymenttype").fetchall()
    )
    assert bag([row[:2] for row in predictions]) == bag(holdout_rows)

    labeled_rows = [row for row in predictions if row.paymenttype is not None]
    accuracy = np.mean([row.predicted_type == row.paymenttype for row in labeled_rows])
    assert (
        accuracy
        >= np.mean([row.paymenttype == majority_class for row in labeled_rows]) + 0.2
    )
    assert np.mean([row.confidence for row in labeled_rows]) == pytest.approx(
        accuracy, abs=0.02
    )


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir, duck):
    keys = ["pickuplocationid", "hour_start"]
    expected = (
        duck.sql(duckdb_sql.FORECAST_WEEK_AND_WEEK_BEFORE).order(", ".join(keys)).df()
    )
    forecast = (
        queries.location_demand_forecast(spark, data_dir)
        .sort(*keys)
        .toArrow()
        .to_pandas()
    )
    forecast["hour_start"] = forecast.hour_start.dt.tz_convert(None)
    assert forecast[[*keys, "actual_rides"]].equals(expected[[*keys, "actual_rides"]])
    assert forecast.forecast_rides.between(0, math.inf, inclusive="left").all()
    squared_error = ((forecast.forecast_rides - forecast.actual_rides) ** 2).sum()
    assert (
        squared_error
        <= 0.6 * ((expected.week_ago_rides - expected.actual_rides) ** 2).sum()
    )


def test_forecast_repeats_stable_weekly_pattern_without_leakage(frame):
    history = [ride(pickuptime=at(-7 * DAY)), ride(pickuptime=at(-14 * DAY))]
    rides_df = frame(YELLOW_RIDE, *history, *[ride()] * 5, ride(pickuplocationid=2))
    forecast = (
        forecast_week(rides_df, Period(at(-15 * DAY), at(0)))
        .sort("hour_start")
        .collect()
    )
    assert [row[2:] for row in forecast] == [(5, 1.0)] + [(0, 0.0)] * 167


def test_segments_have_low_variance_and_are_ordered_by_distance(spark, data_dir, duck):
    rides = queries.ride_segments(spark, data_dir).toPandas()
    assert len(rides) == len(duck.sql(duckdb_sql.PLAUSIBLE_RIDES))
    distances = rides.groupby("segment").tripdistance.mean()
    assert (
        list(distances.index) == [0, 1, 2, 3, 4] and distances.is_monotonic_increasing
    )

    log_features = np.log(rides[list(MEASURES)])
    z_scores = (log_features - log_features.mean()) / log_features.std()
    squared_residuals = (
        z_scores - z_scores.groupby(rides.segment).transform("mean")
    ) ** 2
    assert squared_residuals.to_numpy().sum() <= 0.13 * (z_scores**2).to_numpy().sum()


def test_detects_injected_anomalies_in_holdout_rides(spark, data_dir):
    rides_df = filter_plausible_rides(read_valid_rides(spark, data_dir)).select(
        *YELLOW_RIDE.names
    )
    is_train = F.col("pickuptime") < queries.TRAINING_ENDS
    model = AnomalyModel.fit(rides_df.where(is_train))
    holdout_df = rides_df.where(~is_train).dropna()
    anomalies = {
        "fare_against_tariff": {
            "fareamount": F.expr("2 * fareamount"),
            "totalamount": F.expr("totalamount + fareamount"),
        },
        "total_against_charges": {"totalamount": F.expr("totalamount + 5")},
    }
    assert (
        model.score(holdout_df).selectExpr("avg(int(is_suspicious))").first()[0] < 0.05
    )
    for signal, overrides in anomalies.items():
        recall_expr = f"avg(int(is_suspicious AND main_signal = '{signal}'))"
        assert (
            model.score(holdout_df.withColumns(overrides))
            .selectExpr(recall_expr)
            .first()[0]
            > 0.95
        )


def test_models_fit_single_ride_and_score_mostly_null_ride(frame):
    train_df = filter_plausible_rides(frame(YELLOW_RIDE, ride()))
    null_df = frame(YELLOW_RIDE, MOSTLY_NULL_RIDE)
    assert DurationModel.fit(train_df).predict(
        null_df
    ).first().predicted_seconds == pytest.approx(600)
    assert PaymentModel.fit(train_df).predict(null_df).first()[-2:] == (1, 1.0)
    assert Segmentation.fit(train_df).assign(train_df).first().segment == 0
    assert AnomalyModel.fit(train_df).score(null_df).first()[-3:] == (0.0, None, False)


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (queries.ride_duration_model, "predicted_seconds"),
        (queries.payment_type_model, "confidence"),
        (queries.ride_segments, "segment"),
        (queries.ride_anomaly_scores, "anomaly_score"),
    ],
)
def test_outputs_are_finite_for_null_and_non_finite_inputs(
    spark, harsh_dir, query, column
):
    values = query(spark, harsh_dir).toArrow()[column].to_numpy()
    assert len(values) and np.isfinite(values).all() and (values >= 0).all()
