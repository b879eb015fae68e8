"""Results do not depend on how the input rows are partitioned or ordered."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bandscope.operators import market as market_ops
from bandscope.operators import subsidy as subsidy_ops
from bandscope.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("parts", [1, 7, 23])
def test_availability_summary_is_partition_free(spark, parts):
    offers = read_table(spark, data_dir("odd"), "offers")
    base = market_ops.technology_summary(market_ops.resolve_offers(offers))
    shuffled = offers.repartition(parts, F.rand(seed=parts)).sortWithinPartitions(F.rand(seed=1))
    assert_same_rows(market_ops.technology_summary(market_ops.resolve_offers(shuffled)), base, rel=0.0, abs_=0.0)


@pytest.mark.parametrize("parts", [1, 5, 17])
def test_funding_is_partition_free(spark, parts):
    projects = read_table(spark, data_dir("odd"), "projects")
    locations = read_table(spark, data_dir("odd"), "locations")
    base = subsidy_ops.funding_summary(subsidy_ops.allocate(projects, subsidy_ops.location_counts(locations)))
    moved = subsidy_ops.funding_summary(
        subsidy_ops.allocate(
            projects.repartition(parts, F.rand(seed=3)),
            subsidy_ops.location_counts(locations.repartition(parts, F.rand(seed=4))),
        )
    )
    assert_same_rows(moved, base, rel=0.0, abs_=0.0)
