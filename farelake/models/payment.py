"""Payment type prediction for rides where the meter did not record one."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.numbers import is_finite, signed_log
from farelake.functions.times import hour_of_day
from farelake.storage import ScratchSpace

# Sentinel for missing values. It is below every real value, so the tree can split it off.
_MISSING_SENTINEL = -1000.0


@dataclass(frozen=True)
class PaymentModel:
    """Decision tree classifier over discretised ride features, chiefly the presence of a tip."""

    stages: PipelineModel

    @classmethod
    def fit(cls, rides: DataFrame, seed: int = 0) -> PaymentModel:
        """Fit on rides with a known `paymenttype`.

        The features have low cardinality, so rides are counted per feature combination in one pass
        and the tree is trained with those counts as weights.
        """
        features = _build_features()
        training_df = ScratchSpace(rides.sparkSession, "payments").keep(
            rides.withColumns(features).groupBy(*features, "paymenttype").count()
        )
        if training_df.isEmpty():
            raise ValueError("there are no rides to learn payment types from")
        stages = [
            StringIndexer(
                inputCol="paymenttype", outputCol="label", handleInvalid="keep"
            ),
            VectorAssembler(inputCols=list(features), outputCol="features"),
            DecisionTreeClassifier(
                weightCol="count", maxDepth=4, minWeightFractionPerNode=0.002, seed=seed
            ),
        ]
        return cls(Pipeline(stages=stages).fit(training_df))

    def predict(self, rides: DataFrame) -> DataFrame:
        """Add the most likely type as `predicted_type` and its probability as `confidence`."""
        indexer, assembler, tree = self.stages.stages
        payment_types = F.lit([int(label) for label in indexer.labelsArray[0]])
        return tree.transform(
            assembler.transform(rides.withColumns(_build_features()))
        ).select(
            *rides.columns,
            F.get(payment_types, F.col("prediction").cast("int")).alias(
                "predicted_type"
            ),
            F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
        )


def _build_features() -> dict[str, Column]:
    # Infer a missing tip from the total minus the other charges.
    implied_tip = F.expr(
        "totalamount - fareamount - extra - mtatax - tollsamount - improvementsurcharge"
    )
    features = {
        "tipped": F.coalesce("tipamount", implied_tip) > 0.005,
        "tolled": F.col("tollsamount") > 0,
        "fare_band": F.floor(2 * signed_log("fareamount")),
        "quarter_of_day": F.floor(hour_of_day("pickuptime") / 6),
        "rate": F.col("ratecodeid"),
        "vendor": F.col("vendorid"),
        "counted_passengers": F.col("passengercount").isNotNull(),
    }
    numeric_features = {name: value.cast("double") for name, value in features.items()}
    return {
        name: F.when(is_finite(x), x).otherwise(_MISSING_SENTINEL)
        for name, x in numeric_features.items()
    }
