"""Data-quality checks that return violating rows.

Each check is a DataFrame of violations (empty when the data is clean), so
checks compose: the report counts every check's rows in one Spark job.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def out_of_domain(df: DataFrame, table: str, domains: Mapping[str, Sequence]) -> DataFrame:
    """Values outside their column's allowed set (exact; nulls are not violations), from one scan."""
    checked = F.array(
        *(
            F.when(
                ~F.col(c).isin(list(allowed)),
                F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")),
            )
            for c, allowed in domains.items()
        )
    )
    return (
        df.select(F.explode(F.array_compact(checked)).alias("_found"))
        .groupBy("_found.column_name", "_found.value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(table).alias("table_name"), "column_name", "value", "rows")
    )


def key_text(columns: Sequence[str]) -> Column:
    """Key values joined with ``|`` as text; a null is written as empty."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])


def repeated_keys(df: DataFrame, table: str, key: Sequence[str]) -> DataFrame:
    """Key values held by more than one row."""
    return (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(F.lit(table).alias("table_name"), key_text(key).alias("key_value"), "rows")
    )


def missing_keys(expected: DataFrame, present: DataFrame, key: Sequence[str]) -> DataFrame:
    """Expected key rows absent from ``present``."""
    return expected.join(present.select(*key).distinct(), list(key), "left_anti")


def required_members(groups: DataFrame, group: str, member: str, required: Sequence[str], out: str) -> DataFrame:
    """(group, member) pairs from ``required`` that a group lacks."""
    wanted = groups.select(group).distinct().select(group, F.explode(F.array(*[F.lit(r) for r in required])).alias(member))
    return missing_keys(wanted, groups, [group, member]).withColumnRenamed(member, out)


def outside_range(
    df: DataFrame,
    rule: str,
    value: str,
    *,
    lo: float | None = None,
    hi: float | None = None,
    above: float | None = None,
    skip_nulls: bool = True,
    keys: Iterable[Column] = (),
) -> DataFrame:
    """Rows whose ``value`` breaks an inclusive range or a strict lower bound."""
    v = F.col(value).cast("double")
    ok = F.lit(True)
    if lo is not None:
        ok = ok & (v >= lo)
    if hi is not None:
        ok = ok & (v <= hi)
    if above is not None:
        ok = ok & (v > above)
    broken = ~ok if skip_nulls else ~F.coalesce(ok, F.lit(False))
    rows = df.where(v.isNotNull() & broken) if skip_nulls else df.where(broken)
    return rows.select(F.lit(rule).alias("rule"), *keys, v.alias("value"))


def distinct_count_check(df: DataFrame, name: str, column: str) -> DataFrame:
    """One row: distinct non-null values of ``column`` and whether there is at most one."""
    return df.agg(F.count_distinct(column).alias("distinct_values")).select(
        F.lit(name).alias("check_name"), "distinct_values", (F.col("distinct_values") <= 1).alias("passed")
    )
