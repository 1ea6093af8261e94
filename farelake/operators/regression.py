"""Per-group ordinary least squares regression, using moments computed in a single pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Predictors are treated as collinear if their squared correlation is within this tolerance of 1.
_COLLINEARITY_TOLERANCE = 1e-11


def fit_linear_regressions(
    df: DataFrame, keys: Sequence[str], y: str, a: str, b: str
) -> DataFrame:
    """Fit y = `intercept` + `slope_a` * a + `slope_b` * b per group. Inputs must be non-null.

    Also returns `fitted_rows` and `rmse`. The coefficients and `rmse` are null if there is no
    unique solution.
    """
    moments_df = df.groupBy(*keys).agg(
        F.count("*").alias("fitted_rows"),
        *(
            F.avg(name).alias(f"mean_{symbol}")
            for symbol, name in zip("yab", (y, a, b))
        ),
        *(F.var_pop(name).alias(symbol * 2) for symbol, name in zip("yab", (y, a, b))),
        F.covar_pop(a, b).alias("ab"),
        F.covar_pop(y, a).alias("ya"),
        F.covar_pop(y, b).alias("yb"),
    )
    determinant = F.expr(
        f"if(aa * bb - ab * ab > {_COLLINEARITY_TOLERANCE} * aa * bb, aa * bb - ab * ab, NULL)"
    )
    slopes = {
        "slope_a": F.expr("ya * bb - yb * ab") / determinant,
        "slope_b": F.expr("yb * aa - ya * ab") / determinant,
    }
    return moments_df.withColumns(slopes).selectExpr(
        *keys,
        "fitted_rows",
        "mean_y - slope_a * mean_a - slope_b * mean_b AS intercept",
        "slope_a",
        "slope_b",
        "sqrt(abs(yy - slope_a * ya - slope_b * yb)) AS rmse",
    )
