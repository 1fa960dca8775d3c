"""Property tests on small generated readings."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetscope.functions.codec import encode_reading
from fleetscope.operators import decode, windows

BASE = dt.datetime(2024, 1, 1, 0, 0, 0)
SCHEMA = "event_time timestamp, vm_id string, min_cpu double, max_cpu double, avg_cpu double"

cpu = st.one_of(st.none(), st.floats(min_value=0, max_value=400, allow_nan=False).map(lambda x: round(x, 4)),
                st.just(float("nan")))
reading = st.tuples(st.integers(min_value=-30, max_value=400),
                    st.sampled_from(["a1", "a2", "b1", "B1", "", "a1 "]), cpu, cpu, cpu)
readings_st = st.lists(reading, min_size=1, max_size=40)

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])


def _df(spark, rows):
    return spark.createDataFrame(
        [(BASE + dt.timedelta(seconds=t), vm, lo, hi, avg) for t, vm, lo, hi, avg in rows], SCHEMA)


def _canon(rows):
    cells = [tuple("NaN" if isinstance(v, float) and v != v else
                   round(v, 9) if isinstance(v, float) else v for v in r) for r in rows]
    return sorted(cells, key=lambda r: tuple((v is None, str(type(v)), str(v)) for v in r))


@SETTINGS
@given(rows=readings_st)
def test_moving_average_ignores_order_and_counts_each_reading_thrice(spark, rows):
    df = _df(spark, rows)
    a = windows.moving_average(df).collect()
    b = windows.moving_average(df.repartition(3).orderBy(F.rand(1))).collect()
    assert _canon(a) == _canon(b)
    assert sum(r.record_count for r in a) == 3 * len(rows)


@SETTINGS
@given(rows=readings_st)
def test_two_step_hold_equals_direct_windows(spark, rows):
    df = _df(spark, rows)
    two = windows.sample_hold(df, "300 seconds", "10 seconds").collect()
    valued = F.when(F.col("avg_cpu").isNotNull(), F.struct("event_time", "avg_cpu"))
    direct = (df.groupBy(F.window("event_time", "300 seconds", "10 seconds").alias("w"), "vm_id")
              .agg(F.max(valued).alias("b"), F.max("event_time").alias("last"))
              .select(F.col("w.start"), F.col("w.end"), "vm_id",
                      F.coalesce(F.col("b.avg_cpu"), F.lit(0.0)), "last").collect())
    assert _canon(two) == _canon(direct)


@SETTINGS
@given(rows=readings_st)
def test_decode_undoes_encode(spark, rows):
    df = _df(spark, rows)
    encoded = df.select(encode_reading("event_time", "vm_id", "min_cpu", "max_cpu", "avg_cpu").alias("value"))
    back = decode.readings_from_messages(encoded, keep=()).collect()
    expected = [(BASE + dt.timedelta(seconds=t), vm,
                 *[None if v is None else v if v != v else round(v, 4) for v in (lo, hi, avg)])
                for t, vm, lo, hi, avg in rows]
    assert _canon(back) == _canon(expected)
