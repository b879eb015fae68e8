"""Code dictionaries of the broadband data sets.

These values must match the published labels exactly, so they are stated
here once, in their natural order, and every job looks them up from here.
"""

from __future__ import annotations

# Availability filing technology codes and their published labels.
TECHNOLOGY_LABELS: dict[int, str] = {
    10: "DSL (Copper)",
    40: "Cable",
    50: "Fiber",
    60: "GSO Satellite",
    61: "LEO Satellite",
    70: "Unlicensed Fixed Wireless",
    71: "Licensed Fixed Wireless",
    72: "LBR Fixed Wireless",
}
# Label for any technology code outside the table above.
OTHER_LABEL = "Other"

# National plan snapshot slugs and the technology label each one prices.
# Code 72 has no slug; the direct_to_cell slug has no label and is dropped.
PLAN_SLUG_LABELS: dict[str, str] = {
    "dsl": "DSL (Copper)",
    "cable": "Cable",
    "fiber": "Fiber",
    "gso_satellite": "GSO Satellite",
    "leo_satellite": "LEO Satellite",
    "unlicensed_fixed_wireless": "Unlicensed Fixed Wireless",
    "licensed_fixed_wireless": "Licensed Fixed Wireless",
}

# Wired technology labels that carry researched local provider prices.
WIRED_LABELS: tuple[str, ...] = ("Fiber", "Cable", "DSL (Copper)")

# Label of the funding bucket for projects that filed no locations.
UNKNOWN_PROJECT_LABEL = "Unknown (no location data)"

# Reasons a location was left out of subsidy funding (descriptive wording).
REASON_LABELS: dict[int, str] = {
    1: "Should not be connected",
    2: "No need for service",
    3: "Removed from the location list",
    4: "Served by another programme",
    5: "Served privately",
    6: "Connectable on request",
    7: "Unaffordable to serve",
}
# Label for any exclusion reason code outside the table above.
UNRECOGNIZED_REASON = "Unrecognized code"

# Grouped exclusion reasons: group name and the reason codes it holds.
REASON_GROUPS: dict[str, tuple[int, ...]] = {
    "already_served": (4, 5),
    "not_needed": (1, 2, 3),
    "on_request": (6,),
    "unaffordable": (7,),
}
# Group name for any reason code outside the groups above.
UNRECOGNIZED_REASON_GROUP = "unrecognized"

# Community anchor institution type codes and their labels.
INSTITUTION_TYPE_LABELS: dict[str, str] = {
    "S": "School",
    "L": "Library",
    "H": "Health clinic",
    "F": "Public safety (fire/police)",
    "P": "Public housing",
    "G": "Government building",
    "C": "Community support org",
}

# The 50 states plus DC, in alphabetical order.
STATES_AND_DC: tuple[str, ...] = (
    "AK", "AL", "AR", "AZ", "CA", "CO", "CT", "DC", "DE", "FL",
    "GA", "HI", "IA", "ID", "IL", "IN", "KS", "KY", "LA", "MA",
    "MD", "ME", "MI", "MN", "MO", "MS", "MT", "NC", "ND", "NE",
    "NH", "NJ", "NM", "NV", "NY", "OH", "OK", "OR", "PA", "RI",
    "SC", "SD", "TN", "TX", "UT", "VA", "VT", "WA", "WI", "WV",
    "WY",
)

# Territories: present in some inputs, outside the state maps and summaries.
TERRITORIES: tuple[str, ...] = ("AS", "GU", "MP", "PR", "VI")

# Territories the institution map cannot place.
UNMAPPED_TERRITORIES: tuple[str, ...] = ("AS", "GU")

# Speed-test network types.
NETWORK_TYPES: tuple[str, ...] = ("fixed", "mobile")
