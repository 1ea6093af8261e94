"""Ready-to-run model queries over a data directory's yellow taxi rides (November to January)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.analytics.queries import read_valid_rides
from farelake.functions.times import Period, utc
from farelake.models.anomalies import AnomalyModel
from farelake.models.duration import DurationModel
from farelake.models.features import filter_plausible_rides
from farelake.models.forecast import forecast_week
from farelake.models.payment import PaymentModel
from farelake.models.segments import MEASURES, Segmentation
from farelake.models.tariff import fit_tariffs
from farelake.sources.feeds import read_feed
from farelake.trips.prepare import METERED_RATE_CODE

__all__ = [
    "fare_tariff_model",
    "location_demand_forecast",
    "payment_type_model",
    "ride_anomaly_scores",
    "ride_duration_model",
    "ride_segments",
]

TRAINING_ENDS = utc("2025-01-01")
FORECAST_HISTORY = Period(utc("2024-11-01"), utc("2025-01-25"))


def fare_tariff_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vendor's tariff from its metered rides."""
    metered_df = read_valid_rides(spark, data_dir).filter(
        F.col("ratecodeid") == METERED_RATE_CODE
    )
    return fit_tariffs(metered_df, "vendorid")


def ride_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted durations for 2025 rides, training on earlier rides."""
    rides = filter_plausible_rides(read_valid_rides(spark, data_dir))
    is_training = F.col("pickuptime") < TRAINING_ENDS
    predictions = DurationModel.fit(rides.filter(is_training)).predict(
        rides.filter(~is_training)
    )
    return predictions.selectExpr(
        "rideid", "duration_seconds AS actual_seconds", "predicted_seconds"
    )


def payment_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the payment type of every ride outside the training set."""
    rides = read_valid_rides(spark, data_dir)
    is_training = F.isnotnull("paymenttype") & (F.col("pickuptime") < TRAINING_ENDS)
    model = PaymentModel.fit(rides.filter(is_training))
    predictions = model.predict(rides.filter(~is_training.eqNullSafe(True)))
    return predictions.select("rideid", "paymenttype", "predicted_type", "confidence")


def location_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual pickups per location and hour for the last week of January."""
    return forecast_week(read_valid_rides(spark, data_dir), FORECAST_HISTORY)


def ride_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster plausible rides into five segments, numbered by ascending mean distance."""
    rides = filter_plausible_rides(read_valid_rides(spark, data_dir)).select(
        "rideid", *MEASURES
    )
    return Segmentation.fit(rides).assign(rides)


def ride_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ride's anomaly score and the signal that determined it."""
    rides = read_feed(spark, data_dir, "yellow_rides")
    output_cols = ["rideid", "vendorid", "pickuptime", "tripdistance", "totalamount"]
    scored_df = AnomalyModel.fit(rides).score(rides)
    return scored_df.select(
        *output_cols, "anomaly_score", "main_signal", "is_suspicious"
    )
