"""Exact medians of whole numbers that move counts, not values.

``median`` merges one value-to-count map per group, so a group that holds a
large share of a large table ends in one task's memory.  Here two passes select
the middle by rank.  The first counts rows per value range, a few numbers per
group; running totals over the ranges tell which of them holds the middle.  The
second reads that range alone and counts its values.  No list of values is built
or shuffled, however large a group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from bandscope.sinks.tables import publish, scratch_path

#: Rows per value range, with those before it and in the whole group.
_RANGES = """
SELECT *, sum(_rows) OVER (up_to) - _rows AS _before, (sum(_rows) OVER (whole) + 1) div 2 AS _low,
       (sum(_rows) OVER (whole) + 2) div 2 AS _high
FROM (SELECT {keys}, _metric, _value div {width} AS _range, sum(_weight) AS n, sum({total}) AS {total},
             sum(if(_value IS NULL, 0, _weight)) AS _rows
      FROM (SELECT {keys}, {total}, {weight} AS _weight, inline(array({values})) FROM {{df}})
      GROUP BY {keys}, _metric, _range)
WINDOW whole AS (PARTITION BY {keys}, _metric), up_to AS (PARTITION BY {keys}, _metric ORDER BY _range)
"""

#: The values at the two middle ranks, from the ranges that hold them, beside the totals.
_MIDDLE = """
WITH middle AS (SELECT * FROM {{ranges}} WHERE _rows > 0 AND _before < _high AND _before + _rows >= _low),
counted AS (
    SELECT {v_keys}, v._metric, v._value, m._range, m._before, m._low, m._high, sum(v._weight) AS _rows
    FROM (SELECT {keys}, {weight} AS _weight, inline(array({values})) FROM {{df}}) v
    JOIN middle m ON v._metric = m._metric AND v._value div {width} = m._range AND {same}
    GROUP BY ALL),
placed AS (
    SELECT {keys}, _metric, _value, _low, _high, _rows,
           _before + sum(_rows) OVER (PARTITION BY {keys}, _metric, _range ORDER BY _value) AS _up_to
    FROM counted),
found AS (
    SELECT {keys}, _metric, if(_up_to - _rows < _low AND _up_to >= _low, _value, NULL) AS low,
           if(_up_to - _rows < _high AND _up_to >= _high, _value, NULL) AS high, NULL AS n, NULL AS {total}
    FROM placed
    UNION ALL SELECT {keys}, NULL, NULL, NULL, n, {total} FROM {{ranges}} WHERE _metric = '{first}')
SELECT {keys}, sum(n) AS rows, sum({total}) AS {total}, {ends} FROM found GROUP BY {keys}
"""


def middle_values(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], total: str, width: int = 32768, weight: str = "1"
) -> DataFrame:
    """Per group: ``rows``, the sum of ``total``, and each column's middle values.

    The one or two middle values of a column are ``<column>_low`` and
    ``<column>_high``; null values are ignored.  A range has ``width`` values.
    A row counts ``weight`` times (SQL over its columns).  ``df`` is read twice:
    pass a stored table rather than a costly plan.
    """
    spark = df.sparkSession
    names = {
        "keys": ", ".join(keys),
        "v_keys": ", ".join(f"v.{k}" for k in keys),
        "same": " AND ".join(f"v.{k} <=> m.{k}" for k in keys),
        "values": ", ".join(f"struct('{c}' AS _metric, bigint({c}) AS _value)" for c in columns),
        "ends": ", ".join(f"max({end}) FILTER (WHERE _metric = '{c}') AS {c}_{end}" for c in columns for end in ("low", "high")),
        "first": columns[0],
        "total": total,
        "weight": f"bigint({weight})",
        "width": width,
    }
    # A few counts per group, stored: Spark then knows their size and whether they can be sent to every task.
    ranges = publish(spark.sql(_RANGES.format(**names), df=df), scratch_path(spark, "value-ranges"))
    return spark.sql(_MIDDLE.format(**names), df=df, ranges=ranges)
