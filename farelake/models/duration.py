"""Ride duration prediction from features available at pickup."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.times import hour_of_day, is_weekend
from farelake.models.features import MAX_DURATION_SECONDS, MIN_DURATION_SECONDS
from farelake.storage import ScratchSpace

# Pseudo-count of zero-residual rides that shrinks each level's effect towards 0.
_PRIOR_RIDES = 10


@dataclass(frozen=True)
class DurationModel:
    """Linear regression of log duration on log distance, plus hour, location and vendor effects.

    Attributes:
        effects: the `effect` of each `level` of each `factor`. Unseen levels have zero effect.
    """

    intercept: float
    slope: float
    effects: DataFrame

    @classmethod
    def fit(cls, rides: DataFrame) -> DurationModel:
        """Fit on rides with `duration_seconds`: one pass for the regression, one for effects."""
        log_seconds = F.log("duration_seconds")
        log_distance = _log_distance()
        stats = rides.agg(
            F.regr_slope(log_seconds, log_distance),
            F.avg(log_seconds),
            F.avg(log_distance),
        ).first()
        slope, mean_log_seconds, mean_log_distance = (value or 0.0 for value in stats)
        intercept = mean_log_seconds - slope * mean_log_distance

        factors = _build_factors()
        effects = (
            rides.withColumns(
                {**factors, "residual": log_seconds - intercept - slope * log_distance}
            )
            .unpivot("residual", list(factors), "factor", "level")
            .groupBy("factor", "level")
            .agg((F.sum("residual") / (F.count("*") + _PRIOR_RIDES)).alias("effect"))
        )
        return cls(
            intercept,
            slope,
            ScratchSpace(rides.sparkSession, "durations").keep(effects),
        )

    def predict(self, rides: DataFrame) -> DataFrame:
        """Add `predicted_seconds`, clamped to the plausible duration range."""
        joined_df = rides
        log_seconds = self.intercept + self.slope * _log_distance()
        for factor, level in _build_factors().items():
            effects = self.effects.filter(F.col("factor") == factor).selectExpr(
                f"level AS {factor}_level", f"effect AS {factor}_effect"
            )
            joined_df = joined_df.join(
                effects, level == F.col(f"{factor}_level"), "left"
            )
            log_seconds += F.zeroifnull(f"{factor}_effect")
        log_min, log_max = (
            F.lit(math.log(bound))
            for bound in (MIN_DURATION_SECONDS, MAX_DURATION_SECONDS)
        )
        prediction = F.exp(F.least(F.greatest(log_seconds, log_min), log_max))
        return joined_df.select(*rides.columns, prediction.alias("predicted_seconds"))


def _log_distance() -> Column:
    """Return the log distance, adding half a mile to account for start and stop overhead."""
    return F.log(F.col("tripdistance") + 0.5)


def _build_factors() -> dict[str, Column]:
    return {
        "hour": hour_of_day("pickuptime") + 24 * is_weekend("pickuptime").cast("int"),
        "pickup": F.col("pickuplocationid"),
        "dropoff": F.col("droplocationid"),
        "vendor": F.col("vendorid"),
    }
