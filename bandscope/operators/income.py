"""Annual series operators: latest real value per series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandscope.functions.exprs import finite_or_null
from bandscope.operators.topn import first_per_group


def latest_income(state_figures: DataFrame, figure: str = "median_household_income") -> DataFrame:
    """Per state, the latest dated row whose value is a real number.

    Dates are ``yyyy-MM-dd`` text, so their text order is their time order;
    a missing year is written ``.`` and does not count.
    """
    rows = (
        state_figures.where(F.col("figure") == figure)
        .select(
            F.coalesce(F.col("state_usps"), F.col("state")).alias("state_usps"),
            "series_id",
            "date",
            "source_file",
            "line",
            finite_or_null(F.col("value").try_cast("double")).alias("_value"),
        )
        .where(F.col("_value").isNotNull() & F.col("state_usps").isNotNull())
    )
    latest = first_per_group(
        rows, ["state_usps"], [F.col("date").desc(), F.col("source_file").asc(), F.col("line").asc()]
    )
    return latest.select(
        "state_usps",
        F.substring("date", 1, 4).try_cast("int").alias("year"),
        F.col("_value").alias("median_household_income_usd"),
        "series_id",
    )
