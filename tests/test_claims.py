"""Exclusion claims, award winners, satellite costs and gap causes on small hand-built tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from bandscope.functions.codes import UNKNOWN_PROJECT_LABEL
from bandscope.operators.claims import (
    award_winners,
    claim_summary,
    company_name,
    company_offers,
    excluded_locations,
    satellite_only_costs,
)
from bandscope.operators.subsidy import reconciliation_causes

OFFER = (
    "state_usps string, location_id long, technology int, brand_name string, "
    "max_advertised_download_speed double, max_advertised_upload_speed double"
)


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_claims_are_judged_by_filings_and_awards(spark):
    unfunded = spark.createDataFrame(
        [
            (1, 3, "AR"), (1, 3, "AR"),  # filed, so a real location
            (2, 3, "AR"),
            (1, 5, "AR"),  # served by satellite alone
            (3, 5, "AR"),  # filed, but too slow
            (4, 9, "AR"),  # funded
            (None, 5, "AR"), (5, 5, None),
        ],
        "location_id long, reason int, state string",
    )
    offers = spark.createDataFrame(
        [("TX", 1, 61, "A", 200.0, 20.0), ("TX", 1, 50, "B", 10.0, 20.0), ("AR", 3, 50, "B", 100.0, None)], OFFER
    )
    facts = excluded_locations(unfunded, offers, spark.createDataFrame([(4,), (4,)], "location_id long"))
    assert rows(claim_summary(facts), "reason") == [
        ("AR", 3, 2, 1, 1, 1, 0, 1, 50.0),
        ("AR", 5, 2, 2, 1, 1, 0, 1, 50.0),
        ("AR", 9, 1, 0, 0, 0, 1, 1, 100.0),
    ]
    assert rows(facts.where("doubtful").select("reason", "location_id"), "reason") == [(3, 1), (5, 3), (9, 4)]


def test_company_names_lose_legal_forms_only_at_their_end(spark):
    names = {
        "Acme  Fiber, L.L.C.": "acme fiber",
        "ACME FIBER HOLDINGS, INC.": "acme fiber",
        "Pine Electric Membership Corporation": "pine",
        "Holdings LLC": "holdings",
        "Incline Inc Networks": "incline inc networks",
        "Zinc": "zinc",
    }
    found = spark.createDataFrame([(n,) for n in names], "n string").select("n", company_name(F.col("n")))
    assert dict(map(tuple, found.collect())) == names


def test_winners_compare_funded_with_own_filings(spark):
    projects = spark.createDataFrame(
        [("p", "AR", 30.0, "Acme LLC"), ("q", "AR", float("nan"), "acme, inc."), ("r", "AR", 10.0, "Birch"), ("s", "TX", None, "Acme")],
        "project_id string, state string, bead_support double, subgrantee string",
    )
    locations = spark.createDataFrame(
        [("p", 1), ("p", 2), ("q", 2), ("r", 1), ("gone", 9)], "project_id string, location_id long"
    )
    offers = spark.createDataFrame(
        [
            ("AR", 1, 50, "ACME", 10.0, 1.0),
            ("AR", 7, 50, "Acme Inc", 10.0, 1.0),
            ("OK", 2, 50, "Acme", 100.0, 20.0),  # adequate, in another state
            ("AR", 1, 50, "Cedar", 100.0, 20.0),  # another company's
        ],
        OFFER,
    )
    filed = company_offers(offers, projects)
    assert rows(award_winners(projects, locations, filed), "company", "state_usps") == [
        ("acme", "AR", 2, 30.0, 75.0, 2, 2, False, 1),
        ("acme", "TX", 1, 0.0, None, 0, 0, True, 0),
        ("birch", "AR", 1, 10.0, 25.0, 1, 0, True, 0),
    ]


def test_satellite_only_locations_pay_the_difference(spark):
    offers = spark.createDataFrame(
        [
            ("AR", 1, 61, "L", 200.0, 20.0), ("AR", 1, 61, "L", 200.0, 20.0), ("AR", 1, 50, "F", 10.0, 20.0),
            ("AR", 2, 60, "G", 100.0, 20.0), ("AR", 2, 70, "W", 100.0, 20.0),
            ("AR", 3, 40, "C", 100.0, 20.0), ("AR", 4, 10, "D", None, 20.0),
            ("TX", 1, 61, "L", 200.0, 20.0),
        ],
        OFFER,
    )
    costs = spark.createDataFrame(
        [("AR", "LEO Satellite", 120.0), ("AR", "Fiber", 70.0), ("AR", "Cable", 50.0), ("AR", "DSL", 1.0),
         ("TX", "LEO Satellite", 120.0), ("TX", "Fiber", None)],
        "state_usps string, technology_label string, monthly_price_usd double",
    )
    assert rows(satellite_only_costs(offers, costs), "state_usps") == [
        ("AR", 4, 1, 1, 120.0, 50.0, 70.0, 840.0),
        ("TX", 1, 0, 1, 120.0, None, None, None),
    ]


def test_causes_of_a_gap(spark):
    flagged = spark.createDataFrame(
        [("AR", 120.0, 100.0, 20.0, True), ("TX", 50.0, 0.0, None, True)],
        "state_usps string, granular_project_total_usd double, site_state_total_usd double, pct_diff double, flagged boolean",
    )
    awards = spark.createDataFrame([("AR", "ntia_pdf"), ("TX", "ntia_pdf")], "state_usps string, source string")
    legacy = spark.createDataFrame([("AR", 120.5)], "state_usps string, amount double")
    funding = spark.createDataFrame(
        [("AR", "Fiber", 90.0), ("AR", UNKNOWN_PROJECT_LABEL, 30.0)],
        "state_usps string, technology_label string, bead_support_usd double",
    )
    lost = spark.createDataFrame([("AR",), ("AR",)], "state_usps string")
    shared = spark.createDataFrame([("TX", 1), ("TX", 1), ("TX", 2)], "state_usps string, location_id long")
    assert rows(reconciliation_causes(flagged, awards, legacy, funding, lost, shared), "state_usps") == [
        ("AR", 120.0, 100.0, 20.0, "ntia_pdf", 120.5, True, 2, 30.0, -10.0, 0),
        ("TX", 50.0, 0.0, None, "ntia_pdf", None, None, 0, 0.0, None, 2),
    ]
