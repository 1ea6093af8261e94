"""Estimation of the effective meter tariff, for comparison with the official tariff."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.models.features import filter_plausible_rides
from farelake.operators.regression import fit_linear_regressions

MIN_TARIFF_RIDES = 30


def fit_tariffs(rides: DataFrame, group_col: str) -> DataFrame:
    """Estimate each group's base fare and prices per mile and minute by linear regression."""
    training_df = filter_plausible_rides(rides).filter("fareamount > 0")
    return (
        fit_linear_regressions(
            training_df, [group_col], "fareamount", "tripdistance", "minutes"
        )
        .toDF(group_col, "rides", "base_fare", "per_mile", "per_minute", "rmse")
        .filter(F.col("rides") >= MIN_TARIFF_RIDES)
    )
