"""Quarter selection, trend changes and the pivot."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from bandscope.operators import speed as ops

SUMMARY = "state_usps string, network_type string, year int, quarter int, tiles long, total_tests long, median_down_mbps double, median_up_mbps double, median_latency_ms double"


def test_latest_quarter_within_window(spark):
    tiles = spark.createDataFrame(
        [("fixed", 2026, 3), ("fixed", 2026, 4), ("fixed", 2025, 2), ("mobile", 2025, 2), ("mobile", 2024, 1)],
        "type string, year int, quarter int",
    )
    got = {r[0]: (r[1], r[2]) for r in ops.latest_quarters(tiles, 2026, 3, 6).collect()}
    assert got == {"fixed": (2026, 3), "mobile": (2025, 2)}


def test_type_without_quarter_in_window_fails(spark):
    tiles = spark.createDataFrame([("fixed", 2026, 3), ("mobile", 2025, 1)], "type string, year int, quarter int")
    with pytest.raises(PySparkException, match="mobile"):
        ops.latest_quarters(tiles, 2026, 3, 6).collect()


def test_change_spans_gaps_and_years(spark):
    rows = [
        ("AK", "fixed", 2025, 4, 1, 1, 100.0, 1.0, 1.0),
        ("AK", "fixed", 2026, 2, 1, 1, 150.0, 1.0, 1.0),
        ("AK", "fixed", 2024, 1, 1, 1, 0.0, 1.0, 1.0),
        ("AK", "fixed", 2024, 2, 1, 1, 50.0, 1.0, 1.0),
        ("AK", "mobile", 2026, 1, 1, 1, 10.0, 1.0, 1.0),
    ]
    got = {(r[1], r[2], r[3]): (r["prev_median_down_mbps"], r["down_mbps_qoq_change_pct"]) for r in ops.period_change(spark.createDataFrame(rows, SUMMARY)).collect()}
    assert got[("fixed", 2024, 1)] == (None, None)
    assert got[("fixed", 2024, 2)] == (0.0, None)
    assert got[("fixed", 2025, 4)] == (50.0, 100.0)
    assert got[("fixed", 2026, 2)] == (100.0, 50.0)
    assert got[("mobile", 2026, 1)] == (None, None)


def test_pivot_drops_rows_without_both_changes(spark):
    rows = [
        ("AK", "fixed", 2026, 1, 100.0),
        ("AK", "fixed", 2026, 2, 110.0),
        ("AK", "fixed", 2026, 3, 99.0),
        ("AK", "fixed", 2025, 3, 1.0),
        ("AK", "mobile", 2026, 1, 10.0),
        ("AK", "mobile", 2026, 2, 20.0),
        ("AL", "fixed", 2026, 1, 0.0),
        ("AL", "fixed", 2026, 2, 5.0),
        ("AL", "fixed", 2026, 3, 6.0),
    ]
    trend = spark.createDataFrame(rows, "state_usps string, network_type string, year int, quarter int, median_down_mbps double")
    got = [tuple(r) for r in ops.trend_pivot(trend, [(2026, 1), (2026, 2), (2026, 3)]).collect()]
    assert got == [("AK", "fixed", 100.0, 110.0, 99.0, 10.0, -10.0)]
