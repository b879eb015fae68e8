"""The site release: published whole, or not at all."""

from __future__ import annotations

import pytest

from bandscope.plans.release import RELEASE_TABLES, read_release, site_release_job
from tests.conftest import data_dir


def passes(spark, base_dir, inputs):
    return spark.range(0)


def blocks(spark, base_dir, inputs):
    return spark.range(2)


def breaks(spark, base_dir, inputs):
    raise RuntimeError("stopped midway")


def test_a_failed_release_leaves_the_one_before(spark, out_dir):
    base = data_dir("sf0.001")
    blocked = site_release_job(spark, base, out_dir, checks=[passes, blocks])
    assert {(r.violations, r.published) for r in blocked.collect()} == {(2, False)}
    with pytest.raises(FileNotFoundError):
        read_release(spark, base, out_dir)

    first = site_release_job(spark, base, out_dir, checks=[passes])
    assert {r.table_name for r in first.where("published").collect()} == set(RELEASE_TABLES)
    tables = read_release(spark, base, out_dir)
    assert {name: df.count() for name, df in tables.items()} == {r.table_name: r.rows for r in first.collect()}

    with pytest.raises(RuntimeError, match="midway"):
        site_release_job(spark, base, out_dir, checks=[breaks])
    site_release_job(spark, base, out_dir, checks=[blocks])
    after = read_release(spark, base, out_dir)
    assert {name: df.inputFiles() for name, df in after.items()} == {name: df.inputFiles() for name, df in tables.items()}
