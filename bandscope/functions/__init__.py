"""Column expressions shared by the operators."""

from bandscope.functions.codes import (
    INSTITUTION_TYPE_LABELS,
    OTHER_LABEL,
    PLAN_SLUG_LABELS,
    REASON_LABELS,
    STATES_AND_DC,
    TECHNOLOGY_LABELS,
    TERRITORIES,
    UNKNOWN_PROJECT_LABEL,
    UNRECOGNIZED_REASON,
    WIRED_LABELS,
)
from bandscope.functions.exprs import (
    cents_to_usd,
    finite_or_null,
    lookup,
    nan_to_null,
    pct_change,
    round_half_even,
    safe_ratio,
    to_cents,
    to_micros,
    micros_to_cents,
)

__all__ = [
    "INSTITUTION_TYPE_LABELS",
    "OTHER_LABEL",
    "PLAN_SLUG_LABELS",
    "REASON_LABELS",
    "STATES_AND_DC",
    "TECHNOLOGY_LABELS",
    "TERRITORIES",
    "UNKNOWN_PROJECT_LABEL",
    "UNRECOGNIZED_REASON",
    "WIRED_LABELS",
    "cents_to_usd",
    "finite_or_null",
    "lookup",
    "micros_to_cents",
    "nan_to_null",
    "pct_change",
    "round_half_even",
    "safe_ratio",
    "to_cents",
    "to_micros",
]
