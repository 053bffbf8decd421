"""Models fitted with distributed aggregates and Spark ML.

The per-group least-squares line needs only moments (count, means,
variances, covariance), which Spark merges across partitions with stable
updates, so it is a single partial aggregate however large a group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def linear_fit(df: DataFrame, x: str, y: str, by: Sequence[str]) -> DataFrame:
    """Per group: n, slope, intercept and r_squared of ``y = intercept + slope * x``.

    Rows with NULL ``x`` or ``y`` are skipped.  slope and intercept are NULL
    when n < 2 or all ``x`` are equal; r_squared is also NULL when all ``y``
    are equal.
    """
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    g = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(xs).alias("_mx"),
        F.avg(ys).alias("_my"),
        F.var_pop(xs).alias("_vx"),
        F.var_pop(ys).alias("_vy"),
        F.covar_pop(xs, ys).alias("_cxy"),
    )
    fits = (F.col("n") >= 2) & (F.col("_vx") > 0)
    slope = F.when(fits, F.col("_cxy") / F.col("_vx"))
    r2 = F.when(fits & (F.col("_vy") > 0), F.col("_cxy") * F.col("_cxy") / (F.col("_vx") * F.col("_vy")))
    return g.select(
        *by,
        F.col("n").cast("bigint"),
        slope.alias("slope"),
        F.when(fits, F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        r2.alias("r_squared"),
    )
