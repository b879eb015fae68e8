"""Multiset comparison of a Spark result with expected rows, floats within tolerance."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def _norm(v):
    """Plain Python value: structs as tuples of their fields, arrays as tuples, NaN as None."""
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if v is pd.NA or v is pd.NaT:
        return None
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        else:
            out.append((2, repr(v)))
    return out


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def rows_of(df) -> tuple[list[str], list[tuple]]:
    if isinstance(df, DataFrame):
        return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]
    pdf = df
    return list(pdf.columns), [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]


def assert_same_rows(actual, expected, *, rel: float = 1e-9, abs_: float = 1e-9, columns: Sequence[str] | None = None):
    """Same columns and the same rows as a multiset; floats compared with tolerance."""
    a_cols, a_rows = rows_of(actual)
    e_cols, e_rows = rows_of(expected)
    if columns is not None:
        assert a_cols == list(columns), f"columns {a_cols} != {list(columns)}"
    assert a_cols == e_cols, f"columns {a_cols} != {e_cols}"
    assert len(a_rows) == len(e_rows), f"{len(a_rows)} rows != {len(e_rows)} expected"
    a_sorted = sorted(a_rows, key=_sort_key)
    e_sorted = sorted(e_rows, key=_sort_key)
    bad = [(x, y) for x, y in zip(a_sorted, e_sorted) if not _close(x, y, rel, abs_)]
    assert not bad, f"{len(bad)} rows differ, first: actual {bad[0][0]} expected {bad[0][1]}"
