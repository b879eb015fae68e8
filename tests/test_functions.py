"""Column expressions: rounding, safe ratios, NaN handling and code lookups."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from bandscope.functions.codes import TECHNOLOGY_LABELS
from bandscope.functions.exprs import (
    finite_or_null,
    lookup,
    micros_to_cents,
    nan_to_null,
    pct_change,
    round_half_even,
    safe_ratio,
    to_micros,
)


def test_round_half_even_on_scaled_double(spark):
    values = [0.125, 1.015, 2.675, -0.125, 0.5, 1.5, 2.5, 12.345678, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert got[:3] == [0.12, 1.01, 2.68]
    for v, g in zip(values, got):
        if v is None:
            assert g is None
        else:
            assert g == np.rint(v * 100.0) / 100.0
    zero = [r[0] for r in df.select(round_half_even("x", 0)).collect()]
    assert zero[4:7] == [0.0, 2.0, 2.0]


def test_tie_heavy_values_match_numpy(spark):
    rng = np.random.default_rng(7)
    values = (rng.integers(0, 100000, 2000) / 1000.0 + 0.005).tolist()
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert got == [float(np.rint(v * 100.0) / 100.0) for v in values]


def test_safe_ratio_and_pct_change(spark):
    df = spark.createDataFrame([(10.0, 4.0), (1.0, 0.0), (None, 2.0), (3.0, None)], "a double, b double")
    rows = df.select(safe_ratio("a", "b"), pct_change("a", "b")).collect()
    assert rows[0][0] == 2.5 and rows[0][1] == 150.0
    assert rows[1] == (None, None)
    assert rows[2] == (None, None)
    assert rows[3] == (None, None)


def test_nan_and_infinity_become_null(spark):
    df = spark.createDataFrame([(float("nan"),), (float("inf"),), (float("-inf"),), (1.5,), (None,)], "x double")
    assert [r[0] for r in df.select(nan_to_null("x")).collect()] == [None, float("inf"), float("-inf"), 1.5, None]
    assert [r[0] for r in df.select(finite_or_null("x")).collect()] == [None, None, None, 1.5, None]


def test_lookup_with_default_and_raw_fallback(spark):
    df = spark.createDataFrame([(10,), (61,), (99,), (None,)], "t int")
    got = [r[0] for r in df.select(lookup("t", TECHNOLOGY_LABELS, "Other")).collect()]
    assert got == ["DSL (Copper)", "LEO Satellite", "Other", "Other"]
    codes = spark.createDataFrame([("S",), ("X",)], "c string")
    raw = [r[0] for r in codes.select(lookup("c", {"S": "School"}, F.col("c"))).collect()]
    assert raw == ["School", "X"]


@pytest.mark.parametrize("amounts", [[0.0000005, 0.0000005], [1234.5678915, 0.1, 0.2], [1e9 / 3, 1e9 / 3, 1e9 / 3]])
def test_micro_dollar_sums_are_order_free(spark, amounts):
    df = spark.createDataFrame([(a,) for a in amounts], "usd double")
    forward = df.agg(micros_to_cents(F.sum(to_micros("usd")))).first()[0]
    backward = df.orderBy(F.col("usd").desc()).repartition(3).agg(micros_to_cents(F.sum(to_micros("usd")))).first()[0]
    assert forward == backward
    expected = int(np.rint(sum(int(np.rint(a * 1e6)) for a in amounts) / 1e4))
    assert forward == expected
