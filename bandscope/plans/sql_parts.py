"""Shared pieces of the reference SQL that states what each job returns.

The SQL is written for DuckDB over the input tables registered as views
under their own names.  It is an independent statement of each job's
result, used by the tests to check the Spark jobs; the jobs never run it.
"""

from __future__ import annotations

from collections.abc import Mapping


def case(expr: str, mapping: Mapping, default: str = "NULL") -> str:
    """CASE expression mapping literal codes to literal labels."""

    def lit(v) -> str:
        return f"'{v}'" if isinstance(v, str) else str(v)

    whens = " ".join(f"WHEN {lit(k)} THEN {lit(v)}" for k, v in mapping.items())
    return f"CASE {expr} {whens} ELSE {default} END"


def rnd(expr: str, places: int) -> str:
    """Half-to-even rounding of the double scaled by 10^places."""
    scale = f"{float(10**places)!r}"
    return f"(round_even(CAST(({expr}) AS DOUBLE) * {scale}, 0) / {scale})"


def div(num: str, den: str) -> str:
    """num / den as a double, null on a zero or null divisor."""
    return f"(CASE WHEN ({den}) = 0 THEN NULL ELSE CAST(({num}) AS DOUBLE) / ({den}) END)"


def is_nan(expr: str) -> str:
    """NaN test; DuckDB's ``isnan`` misses some NaN bit patterns read from Parquet, text does not."""
    return f"(lower(CAST({expr} AS VARCHAR)) IN ('nan', '-nan'))"


def nan_null(expr: str) -> str:
    return f"(CASE WHEN {is_nan(expr)} THEN NULL ELSE CAST({expr} AS DOUBLE) END)"


def finite(expr: str) -> str:
    return f"(CASE WHEN NOT {is_nan(expr)} AND isfinite(CAST({expr} AS DOUBLE)) THEN CAST({expr} AS DOUBLE) END)"
