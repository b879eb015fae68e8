"""Medians of whole numbers by value counts equal Spark's median."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bandscope.operators.median import middle_values
from bandscope.operators.speed import speed_summary


def medians(df, width):
    found = middle_values(df, ["g"], ["v"], "w", width)
    return {r["g"]: (r["v_low"] + r["v_high"]) / 2 for r in found.collect() if r["v_low"] is not None}


@settings(max_examples=12, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 2), st.one_of(st.none(), st.integers(-40, 40))), min_size=1, max_size=60),
    st.sampled_from([1, 3, 1024]),
)
def test_matches_median(spark, rows, width):
    df = spark.createDataFrame([(g, v, 1) for g, v in rows], "g int, v long, w long")
    expected = {r["g"]: r["m"] for r in df.groupBy("g").agg(F.median("v").alias("m")).collect() if r["m"] is not None}
    assert medians(df, width) == expected


def test_hot_group_with_many_duplicates(spark):
    rows = [("hot", i % 7, 1) for i in range(5000)] + [("hot", 3, 1)] * 2000 + [("cold", 1, 1), ("cold", 4, 1)]
    assert medians(spark.createDataFrame(rows, "g string, v long, w long").repartition(9), 2) == {"hot": 3, "cold": 2.5}


def test_speed_summary_by_hand(spark):
    columns = "state_usps string, type string, year int, quarter int, tests long, avg_d_kbps long, avg_u_kbps long, avg_lat_ms long"
    rows = [("AR", "fixed", 2026, 1, 5, 1000, 100, 9), ("AR", "fixed", 2026, 1, 7, 4000, 300, 20), ("KS", "fixed", 2026, 1, 1, 50000, None, 3)]
    found = sorted(tuple(r) for r in speed_summary(spark.createDataFrame(rows, columns)).collect())
    assert found == [
        ("AR", "fixed", 2026, 1, 2, 12, 2.5, 0.2, 14.5),
        ("KS", "fixed", 2026, 1, 1, 1, 50.0, None, 3.0),
    ]


def test_no_lists_of_values_are_shuffled(spark):
    rows = spark.createDataFrame([("a", 1, 1)], "g string, v long, w long")
    plan = middle_values(rows, ["g"], ["v"], "w")._jdf.queryExecution().toString()
    assert "Exchange" in plan
    assert not any(gathering in plan for gathering in ("collect_list", "collect_set", "percentile", "median"))
