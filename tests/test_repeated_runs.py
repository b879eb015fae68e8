"""Refreshes, streams and checks over several runs and deliveries."""

from __future__ import annotations

import os
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from bandscope.plans import market, quality, site, subsidy
from bandscope.plans.speed import PIVOT_PERIODS, quarterly_tiles
from bandscope.sinks import tables
from bandscope.sinks.tables import publish, read_published
from bandscope.sources.tables import read_table
from bandscope.sources.zipped import _member_tables
from bandscope.streaming.reliability import sample_ingest_stream
from tests.conftest import data_dir

SCHEMA = "state_usps string, technology_label string, n long"


def files(folder: Path) -> set[str]:
    return {p.name for p in folder.rglob("*.parquet")}


def test_replacing_partitions_leaves_the_files_of_others(spark, tmp_path, monkeypatch):
    table = tmp_path / "summary table"
    prior = spark.createDataFrame([("AR", "Fiber", 1), ("KS", "Fiber", 3), ("TX", "Fiber", 4)], SCHEMA)
    tables.replace_partitions(spark, str(table), prior, ["state_usps"], [("AR",), ("KS",), ("TX",)])
    untouched = files(table / "state_usps=TX")
    fresh = spark.createDataFrame([("AR", "Fiber", 10)], SCHEMA)
    after = tables.replace_partitions(spark, str(table), fresh, ["state_usps"], [("AR",), ("KS",)])
    assert sorted(map(tuple, after.collect())) == [("AR", "Fiber", 10), ("TX", "Fiber", 4)]
    assert files(table / "state_usps=TX") == untouched

    def fail(*args):
        raise OSError("made up for the test")

    monkeypatch.setattr(tables, "overwrite_partitions", fail)
    with pytest.raises(OSError):
        tables.replace_partitions(spark, str(table), fresh, ["state_usps"], [("AR",)])
    assert files(table / "state_usps=TX") == untouched


def test_results_of_two_inputs_stand_side_by_side(spark):
    first = market.cost_comparison_job(spark, data_dir("sf0.001"))
    second = market.cost_comparison_job(spark, data_dir("sf0.01"))
    assert first.count() > 0 and second.count() > 0


def test_old_files_are_streamed(spark, tmp_path):
    logs = read_table(spark, data_dir("sf0.001"), "probe_logs").dropDuplicates().repartition(2)
    logs.write.parquet(str(tmp_path / "staged"))
    new, old = sorted((tmp_path / "staged").glob("part-*.parquet"))
    base = tmp_path / "in"
    (base / "probe_logs.parquet").mkdir(parents=True)
    shutil.copy(new, base / "probe_logs.parquet" / "new.parquet")
    sample_ingest_stream(spark, str(base), str(tmp_path / "out"))
    late = base / "probe_logs.parquet" / "late.parquet"
    shutil.copy(old, late)
    ten_days_ago = os.path.getmtime(base / "probe_logs.parquet" / "new.parquet") - 10 * 86_400
    os.utime(late, (ten_days_ago, ten_days_ago))
    assert sample_ingest_stream(spark, str(base), str(tmp_path / "out")).count() == logs.count()


def test_a_stale_map_is_found_and_left_alone(spark, tmp_path):
    base, out = data_dir("sf0.001"), str(tmp_path)
    assert quality.check_map_consistency(spark, base, out).count() == 0
    path = site.state_map_path(spark, base, out)
    stale = publish(read_published(spark, path).withColumn("cheapest_technology", F.lit("Semaphore")), path)
    for _ in range(2):
        assert quality.check_map_consistency(spark, base, out).count() == stale.count()


def test_zipped_text_stays_as_filed(tmp_path):
    path = tmp_path / "member.csv"
    path.write_text("brand_name,location_id\nNA,1\nNULL,2\nnan,3\n,4\n")
    with path.open("rb") as file:
        brands = [b for t in _member_tables(file, "x/y.csv", "AR") for b in t.column("brand_name").to_pylist()]
    assert brands == ["NA", "NULL", "nan", None]


def test_verified_costs_from_files(spark, tmp_path):
    folder = tmp_path / "verified"
    folder.mkdir()
    assert subsidy.verified_cost_files(spark, str(tmp_path)).count() == 0
    (folder / "b.csv").write_text("state,ntia_total_deployment_cost,ntia_updated_date\nAR,5,01/02/2026\nTX,7,?\n")
    (folder / "a.csv").write_text("as_of_date,ntia_total_deployment_cost,state_usps\n?,?,AR\n03/04/2026,6.5,AR\n,8,AR\n,9,\n")
    found = sorted(map(tuple, subsidy.verified_cost_files(spark, str(tmp_path)).collect()))
    assert found == [("AR", 6.5, "03/04/2026", "verified/a.csv"), ("TX", 7.0, "?", "verified/b.csv")]
    (folder / "c.csv").write_text("state,ntia_total_deployment_cost,ntia_updated_date\nKS,unknown,?\n")
    with pytest.raises(Exception, match="not a number"):
        subsidy.verified_cost_files(spark, str(tmp_path)).collect()


def planned(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def test_scans(spark):
    base = data_dir("sf0.001")
    assert planned(quality.check_domain_values(spark, base)).count("FileScan parquet") == 5
    from bandscope.plans.institutions import institution_summary

    assert planned(institution_summary(spark, base)).count("FileScan parquet") == 1
    pivot = quarterly_tiles(spark, base, PIVOT_PERIODS)._jdf.queryExecution().toString()
    assert "quarter" in pivot.partition("PushedFilters: [")[2].partition("]")[0]


def test_site_rows_export(spark, tmp_path):
    base = data_dir("sf0.001")
    for _ in range(2):
        rows = site.site_rows_export(spark, base, str(tmp_path))
    income = rows.where("kind = 'income'").select("state", "income", "year")
    assert sorted(map(str, income.collect())) == sorted(map(str, site.site_income_rows(spark, base).collect()))
    assert {r[0] for r in rows.select("kind").distinct().collect()} == {"cost", "speed", "trend", "income"}


def test_an_earlier_result_stays_readable(spark, tmp_path):
    path = str(tmp_path / "numbers")
    first = publish(spark.range(3).toDF("n"), path)
    second = publish(first.selectExpr("n + 10 AS n"), path)
    assert sorted(r.n for r in first.collect()) == [0, 1, 2]
    assert sorted(r.n for r in second.collect()) == [10, 11, 12]
    assert sorted(r.n for r in read_published(spark, path).collect()) == [10, 11, 12]


def test_a_failed_run_leaves_the_table(spark, tmp_path):
    path = str(tmp_path / "numbers")
    with pytest.raises(FileNotFoundError, match="nothing has been published"):
        read_published(spark, path)
    publish(spark.range(3).toDF("n"), path)
    with pytest.raises(Exception, match="broken row"):
        publish(spark.range(9).selectExpr("if(id = 8, raise_error('broken row'), id) AS n"), path)
    assert sorted(r.n for r in read_published(spark, path).collect()) == [0, 1, 2]
