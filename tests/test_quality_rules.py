"""Every data check finds what was planted for it, and passes rows that are in order."""

from __future__ import annotations

from pyspark.sql import functions as F

from bandscope.operators import quality as ops


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_values_outside_their_set_are_counted(spark):
    df = spark.createDataFrame([("AR", 50), ("ar", 50), ("ar", 99), (None, None)], "state_usps string, technology int")
    found = ops.out_of_domain(df, "offers", {"state_usps": ["AR"], "technology": [50]})
    assert {(r["column_name"], r["value"], r["rows"]) for r in found.collect()} == {("state_usps", "ar", 2), ("technology", "99", 1)}


def test_repeated_keys_are_named(spark):
    df = spark.createDataFrame([("p", 1), ("p", 1), ("p", 2), (None, 3), (None, 3)], "project_id string, location_id long")
    assert rows(ops.repeated_keys(df, "locations", ["project_id", "location_id"])) == [
        ("locations", "p|1", 2),
        ("locations", "|3", 2),
    ]


def test_missing_members_are_reported_per_group(spark):
    df = spark.createDataFrame(
        [("AR", "GSO"), ("AR", "LEO"), ("TX", "LEO"), ("UT", "Fiber")], "state_usps string, technology_label string"
    )
    found = ops.required_members(df, "state_usps", "technology_label", ["GSO", "LEO"], "missing_label")
    assert rows(found) == [("TX", "GSO"), ("UT", "GSO"), ("UT", "LEO")]


def test_absent_keys_are_reported_once(spark):
    expected = spark.createDataFrame([("AR",), ("TX",)], "state_usps string")
    present = spark.createDataFrame([("AR",), ("AR",), ("UT",)], "state_usps string")
    assert rows(ops.missing_keys(expected, present, ["state_usps"])) == [("TX",)]


def test_bounds_are_inclusive_and_nulls_count_where_asked(spark):
    df = spark.createDataFrame([("a", 10.0), ("b", 200.0), ("c", 9.99), ("d", 200.5), ("e", None)], "k string, price double")

    def broken(**bounds):
        return {r["k"] for r in ops.outside_range(df, "price", "price", keys=[F.col("k")], **bounds).collect()}

    assert broken(lo=10, hi=200) == {"c", "d"}
    assert broken(lo=10, hi=200, skip_nulls=False) == {"c", "d", "e"}
    assert broken(above=10) == {"a", "c"}


def test_a_constant_may_not_vary(spark):
    df = spark.createDataFrame([(1.5, 1.5), (1.5, 2.0), (None, None)], "same double, varied double")
    assert rows(ops.distinct_count_check(df, "x", "same")) == [("x", 1, True)]
    assert rows(ops.distinct_count_check(df, "x", "varied")) == [("x", 2, False)]
