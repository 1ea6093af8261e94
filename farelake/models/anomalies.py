"""Anomaly scoring of rides relative to others with the same rate code."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.analytics.audits import CHARGES
from farelake.functions.numbers import is_finite, signed_log
from farelake.models.features import with_duration
from farelake.models.tariff import MIN_TARIFF_RIDES, fit_tariffs
from farelake.plans.datasets import filter_valid_rides
from farelake.sources.local import from_rows
from farelake.trips.prepare import METERED_RATE_CODE, SHARED_RATE_CODE

# Rides scoring at or above this threshold are flagged as suspicious.
ANOMALY_THRESHOLD = 6.0

# Signals scored for each ride. `fare_due` is the fare predicted by its rate code's fitted tariff.
SIGNALS = {
    "distance": "tripdistance",
    "duration": "duration_seconds",
    "speed": "try_divide(tripdistance * 60, minutes)",
    "fare_against_tariff": "try_divide(100 * fareamount, fare_due)",
    "total_against_charges": f"totalamount - ({' + '.join(CHARGES)})",
    "tip_against_fare": "try_divide(tipamount, fareamount)",
}

_RATE_CODES = range(METERED_RATE_CODE, SHARED_RATE_CODE + 1)

# The median and, for a normal distribution, two standard deviations either side of it.
_QUANTILES = [0.02275, 0.5, 0.97725]

# Signals are compared on a log scale. The minimum spread stops differences of a few percent from
# being flagged, and the sentinel for NaN and infinity exceeds the log of any finite value.
_MIN_SPREAD = 0.03
_NON_FINITE_SENTINEL = 710.0


@dataclass(frozen=True)
class AnomalyModel:
    """Unsupervised anomaly detector with a baseline for each rate code.

    Both tables have at most six rows, one per known rate code, and are therefore broadcast.

    Attributes:
        tariffs: the base fare and the prices per mile and per minute.
        norms: each signal's lower quantile, median and upper quantile.
    """

    tariffs: DataFrame
    norms: DataFrame

    @classmethod
    def fit(cls, rides: DataFrame) -> AnomalyModel:
        """Fit on the valid rides in two passes, using quantiles for robustness to outliers.

        Rate codes with too few rides fall back to the norms of the most frequent rate code.
        """
        spark = rides.sparkSession
        valid_df = _with_rate(filter_valid_rides(rides))
        fitted_df = fit_tariffs(valid_df.filter(is_finite("fareamount")), "_rate").drop(
            "rides", "rmse"
        )
        tariffs = from_rows(spark, fitted_df.collect(), fitted_df.schema)

        quantiles = [
            F.percentile_approx(name, _QUANTILES, 1000).alias(f"{name}_norm")
            for name in SIGNALS
        ]
        stats_df = (
            _with_signals(valid_df, tariffs)
            .groupBy("_rate")
            .agg(F.count("*"), *quantiles)
        )
        rate_stats = {
            rate: (count, *norms) for rate, count, *norms in stats_df.collect()
        }
        reliable_stats = {
            rate: stats
            for rate, stats in rate_stats.items()
            if stats[0] >= MIN_TARIFF_RIDES
        }
        fallback = max(rate_stats.values(), key=lambda stats: stats[0], default=None)
        norms = [
            (rate, *reliable_stats.get(rate, fallback))
            for rate in _RATE_CODES
            if fallback
        ]
        return cls(tariffs, from_rows(spark, norms, stats_df.schema))

    def score(self, rides: DataFrame) -> DataFrame:
        """Add the `anomaly_score`, `main_signal` and `is_suspicious` columns.

        The score is the largest deviation of any signal from its median, in standard deviations
        estimated on that side of the median, and `main_signal` names that signal. Rides with no
        usable signal score 0.
        """
        deviations = {}
        for name in SIGNALS:
            lower, median, upper = (f"{name}_norm[{index}]" for index in range(3))
            spread = (
                f"if({name} > {median}, {upper} - {median}, {median} - {lower}) / 2"
            )
            deviation = f"abs({name} - {median}) / greatest({spread}, {_MIN_SPREAD})"
            deviations[name] = F.expr(deviation)
        when_clauses = " ".join(f"WHEN {name} THEN '{name}'" for name in SIGNALS)
        return (
            _with_signals(_with_rate(rides), self.tariffs)
            .join(F.broadcast(self.norms), "_rate", "left")
            .withColumns(deviations)
            .withColumn("anomaly_score", F.greatest(F.lit(0.0), *SIGNALS))
            .selectExpr(
                *rides.columns,
                "anomaly_score",
                f"CASE anomaly_score WHEN 0 THEN NULL {when_clauses} END AS main_signal",
                f"anomaly_score >= {ANOMALY_THRESHOLD} AS is_suspicious",
            )
        )


def _with_rate(rides: DataFrame) -> DataFrame:
    """Add `_rate`, treating unknown rate codes as metered to bound the model size."""
    code = F.col("ratecodeid")
    return rides.withColumn(
        "_rate", F.when(code.isin(*_RATE_CODES), code).otherwise(METERED_RATE_CODE)
    )


def _with_signals(rides: DataFrame, tariffs: DataFrame) -> DataFrame:
    log_signals = {
        name: F.when(is_finite(name), signed_log(name)).when(
            F.isnotnull(name), _NON_FINITE_SENTINEL
        )
        for name in SIGNALS
    }
    fare_due = F.expr("base_fare + per_mile * tripdistance + per_minute * minutes")
    return (
        with_duration(rides)
        .join(F.broadcast(tariffs), "_rate", "left")
        .withColumn("fare_due", fare_due)
        .withColumns({name: F.expr(signal) for name, signal in SIGNALS.items()})
        .withColumns(log_signals)
    )
