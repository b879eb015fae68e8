"""Partition replacement, zipped CSV ingest, declared-schema reads and exports."""

from __future__ import annotations

import json
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from bandscope.operators import market as market_ops
from bandscope.plans.refresh import refresh_states, zipped_offer_ingest
from bandscope.sinks.exports import export_geojson
from bandscope.sinks.tables import replace_partitions
from bandscope.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.conftest import data_dir

SCHEMA = "state_usps string, technology_label string, n long"


def test_replace_partitions(spark, tmp_path):
    table = str(tmp_path / "summary")
    prior = spark.createDataFrame([("AR", "Fiber", 1), ("AR", "Cable", 2), ("KS", "DSL (Copper)", 3), ("TX", "Fiber", 4)], SCHEMA)
    first = replace_partitions(spark, table, prior, ["state_usps"], [("AR",), ("KS",), ("TX",)])
    assert first.count() == 4
    fresh = spark.createDataFrame([("AR", "Fiber", 10)], SCHEMA)
    after = replace_partitions(spark, table, fresh, ["state_usps"], [("AR",), ("KS",)])
    expected = [("AR", "Fiber", 10), ("TX", "Fiber", 4)]
    assert sorted(tuple(r) for r in after.collect()) == expected
    again = replace_partitions(spark, table, fresh, ["state_usps"], [("AR",), ("KS",)])
    assert sorted(tuple(r) for r in again.collect()) == expected


def test_refresh_states_from_a_prior_table(spark, tmp_path):
    base = data_dir("sf0.01")
    offers = read_table(spark, base, "offers")
    table = str(tmp_path / "published")
    even = market_ops.technology_summary(market_ops.resolve_offers(offers.where(F.col("location_id") % 2 == 0)))
    even.write.partitionBy("state_usps").parquet(table)
    refreshed = refresh_states(spark, offers, table, ["AR", "KS"])
    full = market_ops.technology_summary(market_ops.resolve_offers(offers))
    expected = even.where(~F.col("state_usps").isin("AR", "KS")).unionByName(full.where(F.col("state_usps").isin("AR", "KS")))
    assert_same_rows(refreshed.select(*expected.columns), expected)
    rerun = refresh_states(spark, offers, table, ["AR", "KS"])
    assert_same_rows(rerun.select(*expected.columns), expected)
    created = refresh_states(spark, offers, str(tmp_path / "new"), ["AR", "ZZ"])
    assert {r[0] for r in created.select("state_usps").distinct().collect()} == {"AR"}


def test_zipped_csv_ingest(spark, tmp_path):
    archives = tmp_path / "archives"
    # Filings made up for the test: headers in different orders, one without a state column.
    files = {
        "nj_fixed/bdc_NJ_Cable.csv": "frn,provider_id,brand_name,location_id,technology,max_advertised_download_speed,"
        "max_advertised_upload_speed,low_latency,business_residential_code,block_geoid,h3_res8_id\n"
        "0000000001,1,Cable Co,10,40,100,10,1,R,340000000000001,8a\n"
        "0000000001,1,Cable Co,11,40,,10,1,R,340000000000002,8b\n",
        "ak_fixed/bdc_AK_Fiber.csv": "state_usps,technology,brand_name,frn,provider_id,location_id,max_advertised_upload_speed,"
        "max_advertised_download_speed,low_latency,business_residential_code,block_geoid,h3_res8_id\n"
        "AK,50,Glass,0000000002,2,20,1000,1000,1,B,020000000000001,8c\n"
        ",50,Glass,0000000002,2,21,500,2000,1,B,020000000000002,8d\n",
    }
    for name, text in files.items():
        folder, member = name.split("/")
        os.makedirs(archives / folder, exist_ok=True)
        with zipfile.ZipFile(archives / folder / (member + ".zip"), "w") as z:
            z.writestr(member, text)
    landed = zipped_offer_ingest(spark, str(archives), str(tmp_path / "out"))
    rows = sorted((r["state_usps"], r["location_id"], r["technology_label"], r["max_advertised_download_speed"]) for r in landed.collect())
    assert rows == [("AK", 20, "Fiber", 1000.0), ("AK", 21, "Fiber", 2000.0), ("NJ", 10, "Cable", 100.0), ("NJ", 11, "Cable", None)]
    empty = tmp_path / "empty"
    empty.mkdir()
    with pytest.raises(FileNotFoundError):
        zipped_offer_ingest(spark, str(empty), str(tmp_path / "out2"))


def test_declared_schema_binds_by_name(spark):
    df = read_table(spark, data_dir("sf0.001"), "offers", with_order=True)
    assert df.columns[-2:] == ["_file", "_row"]
    assert dict(df.dtypes)["max_advertised_download_speed"] == "float"


def test_geojson_export_keeps_nulls(spark, tmp_path):
    geometry = [[[{"x": 0.0, "y": 0.0}, {"x": 1.0, "y": 0.0}, {"x": 0.0, "y": 1.0}, {"x": 0.0, "y": 0.0}]]]
    df = spark.createDataFrame(
        [("AA", geometry, None, 1.5)],
        "state_usps string, geometry array<array<array<struct<x:double,y:double>>>>, cheapest string, cost double",
    )
    path = str(tmp_path / "geo")
    export_geojson(df, path, ["state_usps", "cheapest", "cost"])
    lines = [r[0] for r in spark.read.text(path).collect()]
    feature = json.loads(lines[0])
    assert feature["type"] == "Feature" and feature["geometry"]["type"] == "MultiPolygon"
    assert feature["geometry"]["coordinates"][0][0][1] == [1.0, 0.0]
    assert feature["properties"] == {"state_usps": "AA", "cheapest": None, "cost": 1.5}


def test_site_report_export_and_csv(spark, tmp_path):
    from bandscope.plans import site
    from bandscope.sinks.exports import export_csv

    base = data_dir("sf0.001")
    folders = site.site_report_export(spark, base, str(tmp_path / "site"))
    assert set(folders) == {"cost", "speed", "trend", "income"}
    cost_lines = [json.loads(r[0]) for r in spark.read.text(folders["cost"]).collect()]
    assert len(cost_lines) == site.site_cost_rows(spark, base).count()
    assert set(cost_lines[0]) == {"state", "tech", "provider", "price", "mbps", "up", "cpm", "providers", "locations", "basis"}
    csv_path = str(tmp_path / "csv")
    income = site.site_income_rows(spark, base)
    export_csv(income, csv_path)
    back = spark.read.option("header", True).schema(income.schema).csv(csv_path)
    assert_same_rows(back, income)


def test_latest_income_skips_missing_years(spark):
    from bandscope.operators.income import latest_income

    schema = "source_file string, line int, figure string, state string, state_usps string, series_id string, date string, value string"
    rows = [
        ("i/A.csv", 1, "median_household_income", None, "AA", "SA", "2023-01-01", "50000"),
        ("i/A.csv", 2, "median_household_income", None, "AA", "SA", "2024-01-01", "52000"),
        ("i/A.csv", 3, "median_household_income", None, "AA", "SA", "2025-01-01", "."),
        ("i/B.csv", 1, "median_household_income", "BB", None, "SB", "2025-01-01", "NaN"),
        ("i/B.csv", 2, "median_household_income", "BB", None, "SB", "2022-01-01", "40000.5"),
        ("i/C.csv", 1, "median_household_income", None, "CC", "SC", "2025-01-01", "."),
        ("v/x.csv", 1, "legacy_award", None, "AA", None, None, "1"),
    ]
    got = sorted(tuple(r) for r in latest_income(spark.createDataFrame(rows, schema)).collect())
    assert got == [("AA", 2024, 52000.0, "SA"), ("BB", 2022, 40000.5, "SB")]


def test_csv_tree_binds_columns_by_name(spark, tmp_path):
    from bandscope.sources.csv_files import read_csv_tree

    schema = "state_usps string, ntia_total_deployment_cost string, ntia_updated_date string, source_file string"
    # Verification files made up for the test: two header orders, an aliased date header, no state column.
    files = {
        "tx_verified/a.csv": "state_usps,ntia_total_deployment_cost,ntia_updated_date\nTX,100,01/02/2026\n",
        "tx_verified/b.csv": "ntia_updated_date,ntia_total_deployment_cost,state_usps\n03/04/2026,\"1,5\",OK\n",
        "vt_verified/c.csv": "as_of_date,ntia_total_deployment_cost\n05/06/2026,?\n",
    }
    for name, text in files.items():
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
    df = read_csv_tree(spark, str(tmp_path), spark.createDataFrame([], schema).schema, aliases={"as_of_date": "ntia_updated_date"})
    got = sorted(tuple(r) for r in df.collect())
    assert got == [
        ("OK", "1,5", "03/04/2026", "tx_verified/b.csv"),
        ("TX", "100", "01/02/2026", "tx_verified/a.csv"),
        ("VT", "?", "05/06/2026", "vt_verified/c.csv"),
    ]
    with pytest.raises(FileNotFoundError):
        read_csv_tree(spark, str(tmp_path / "nothing"), df.schema)


def test_institution_payload(spark, tmp_path):
    from bandscope.plans import institutions

    base = data_dir("sf0.001")
    out = str(tmp_path / "out")
    points = institutions.institution_points_job(spark, base, out)
    payload = f"{out}/institution_payload"
    arrays = [json.loads(r[0]) for r in spark.read.text(f"{payload}/points").collect()]
    assert len(arrays) == points.count()
    expected = sorted((p["latitude"], p["longitude"], p["type"], p["state"]) for p in points.collect())
    assert sorted(tuple(a) for a in arrays) == expected
    labels = {r["code"]: r["label"] for r in spark.read.json(f"{payload}/labels").collect()}
    assert labels["S"] == "School" and len(labels) == 7
    summary = spark.read.json(f"{payload}/summary")
    assert {r["metric"] for r in summary.collect()} >= {"total_usable", "mapped", "rejected", "type_count", "state_covered"}
