"""Forecasts of each VM's CPU one tick ahead, learned from the trace."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Earlier readings a forecast looks at, besides the last one.
LAGS = range(2, 7)
#: Readings of the trailing mean.
TRAILING = 12

FEATURES = [*[f"lag_{n}" for n in LAGS], "trailing"]


def lagged_readings(indexed: DataFrame) -> DataFrame:
    """``vm_id, tick_index, actual, held`` and the features of a forecast.

    ``actual`` is the mean of a VM's non-NaN ``avg_cpu`` at a tick, ``held`` that of
    the tick just before; readings without one are left out.  Features are the
    differences of earlier readings from ``held``, 0 where there is no such reading.
    A VM has one reading per tick, so its series is bounded by the trace's length.
    """
    readings = (indexed.where(~F.isnan("avg_cpu")).groupBy("vm_id", "tick_index")
                .agg(F.avg("avg_cpu").alias("actual")))
    series = Window.partitionBy("vm_id").orderBy("tick_index")
    earlier = series.rowsBetween(-TRAILING, -1)
    lags = [(F.coalesce(F.lag("actual", n).over(series) - F.lag("actual").over(series), F.lit(0.0))).alias(f"lag_{n}")
            for n in LAGS]
    return (readings.select("*", F.lag("actual").over(series).alias("held"),
                            F.lag("tick_index").over(series).alias("_at"),
                            *lags, F.avg("actual").over(earlier).alias("_mean"))
            .where("_at = tick_index - 1")
            .select("vm_id", "tick_index", "actual", "held", *FEATURES[:-1], (F.col("_mean") - F.col("held"))
                    .alias("trailing")))


def _assembled(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)


def learn(rows: DataFrame) -> LinearRegressionModel | None:
    """A model of the change from ``held`` to ``actual``; none without rows.

    The Huber loss keeps single bursts from ruling the fit.
    """
    rows = rows.withColumn("change", F.col("actual") - F.col("held")).where("abs(change) < double('infinity')")
    if rows.isEmpty():
        return None
    return LinearRegression(labelCol="change", loss="huber", epsilon=1.1, regParam=1e-4).fit(_assembled(rows))


def forecast(rows: DataFrame, model: LinearRegressionModel | None) -> DataFrame:
    """``vm_id, tick_index, actual, held, predicted``; without a model the last value is held."""
    if model is None:
        change = F.lit(0.0)
    else:
        change, rows = F.col("prediction"), model.transform(_assembled(rows))
    predicted = F.greatest(F.col("held") + change, F.lit(0.0))
    return rows.select("vm_id", "tick_index", "actual", "held",
                       F.when(F.isnan(predicted), F.col("held")).otherwise(predicted).alias("predicted"))
