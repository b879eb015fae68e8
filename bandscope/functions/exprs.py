"""Scalar column expressions used throughout the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them evaluates Python per row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, places: int) -> Column:
    """Round half to even on the double scaled by 10^places.

    ``rint`` rounds the scaled double to the nearest integer with ties to
    even, which is the rounding the published tables use.  Spark's ``round``
    (half up) and ``bround`` (decimal based) both differ from it on ties of
    the binary value.
    """
    scale = float(10**places)
    return F.rint(_col(c).cast("double") * F.lit(scale)) / F.lit(scale)


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double; null when either side is null or den is 0."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def pct_change(new: Column | str, old: Column | str) -> Column:
    """(new - old) / old * 100, null when old is null or 0."""
    return safe_ratio(_col(new) - _col(old), old) * F.lit(100.0)


def nan_to_null(c: Column | str) -> Column:
    """Turn NaN into null so aggregates skip it, as missing values are."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def finite_or_null(c: Column | str) -> Column:
    """Null for NaN and for positive or negative infinity."""
    c = _col(c).cast("double")
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def lookup(c: Column | str, mapping: Mapping, default: Column | str | None = None) -> Column:
    """Map a code to its label through a literal map; unknown codes get ``default``.

    ``default`` may be a column (for example the raw code itself) or a literal.
    """
    pairs = []
    for k, v in mapping.items():
        pairs.extend([F.lit(k), F.lit(v)])
    found = F.try_element_at(F.create_map(*pairs), _col(c))
    if default is None:
        return found
    fallback = default if isinstance(default, Column) else F.lit(default)
    return F.coalesce(found, fallback)


def to_micros(c: Column | str) -> Column:
    """Dollars as whole micro-dollars (long), so sums are exact and order free."""
    return F.rint(_col(c).cast("double") * F.lit(1e6)).cast("long")


def micros_to_cents(c: Column | str) -> Column:
    """Whole micro-dollars rounded half to even to whole cents (long)."""
    return F.rint(_col(c).cast("double") / F.lit(1e4)).cast("long")


def to_cents(c: Column | str) -> Column:
    """Dollars already rounded to cents, as whole cents (long)."""
    return F.rint(_col(c).cast("double") * F.lit(100.0)).cast("long")


def cents_to_usd(c: Column | str) -> Column:
    """Whole cents back to dollars (double)."""
    return _col(c).cast("double") / F.lit(100.0)
