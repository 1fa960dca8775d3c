"""Absolute threshold bands, as a dashboard colours values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetscope.functions.timecols import as_column


def threshold_band(value: str | Column, steps: Mapping[float, str] | None = None,
                   base: str = "green") -> Column:
    """Label of the highest step not above ``value``; ``base`` below them all.

    NaN compares above every number in Spark, so it takes the top step;
    a NULL value has no band.
    """
    steps = {80.0: "red"} if steps is None else dict(steps)
    v = as_column(value)
    expr = F.when(v.isNull(), F.lit(None).cast("string"))
    for threshold in sorted(steps, reverse=True):
        expr = expr.when(v >= F.lit(float(threshold)), F.lit(steps[threshold]))
    return expr.otherwise(F.lit(base))
