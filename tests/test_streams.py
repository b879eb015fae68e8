"""Streaming jobs equal their batch jobs over several files, batches and a restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from bandscope.operators import market as market_ops
from bandscope.operators import reliability as rel_ops
from bandscope.plans import market, speed
from bandscope.sources.tables import read_table
from bandscope.streaming import refresh, reliability
from bandscope.streaming.landing import land as land_batch
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def land(df, folder):
    """Append ``df`` as one new file of the table folder."""
    df.coalesce(1).write.mode("append").parquet(folder)


def test_sample_ingest_exactly_once_across_restart(spark, tmp_path):
    base = str(tmp_path / "in")
    folder = os.path.join(base, "probe_logs.parquet")
    logs = read_table(spark, data_dir("sf0.01"), "probe_logs")
    # Late rows: the second delivery holds rows older than the first's.
    land(logs.where(F.col("ts") >= 1780000000), folder)
    land(logs.where(F.col("ts") < 1770000000), folder)
    out = str(tmp_path / "out")
    first = reliability.sample_ingest_stream(spark, base, out, max_files_per_trigger=1)
    assert first.count() == logs.where((F.col("ts") >= 1780000000) | (F.col("ts") < 1770000000)).count()
    land(logs.where((F.col("ts") >= 1770000000) & (F.col("ts") < 1780000000)), folder)
    again = reliability.sample_ingest_stream(spark, base, out, max_files_per_trigger=1)
    assert_same_rows(again, rel_ops.samples(logs))
    rerun = reliability.sample_ingest_stream(spark, base, out)
    assert rerun.count() == logs.count()


def test_reliability_stream_equals_batch(spark, tmp_path):
    base = str(tmp_path / "in")
    folder = os.path.join(base, "probe_logs.parquet")
    logs = read_table(spark, data_dir("sf0.01"), "probe_logs")
    for k in range(3):
        land(logs.where(F.pmod(F.floor(F.col("ts")), F.lit(3)) == k), folder)
    out = str(tmp_path / "out")
    live = reliability.reliability_stream(spark, base, out, max_files_per_trigger=1)
    batch = rel_ops.reliability_summary(rel_ops.samples(logs))
    assert_same_rows(live, batch)
    approx = {r["label"]: r for r in reliability.reliability_stream_approx(spark, base, out, max_files_per_trigger=2).collect()}
    exact = {r["label"]: r for r in batch.collect()}
    assert set(approx) == set(exact)
    for label, row in exact.items():
        for column, value in row.asDict().items():
            if column.endswith("_median"):
                assert (approx[label][column] is None) == (value is None)
            else:
                assert approx[label][column] == value


def test_offers_refresh_stream_recomputes_whole_states(spark, tmp_path):
    base = str(tmp_path / "in")
    folder = os.path.join(base, "offers.parquet")
    offers = read_table(spark, data_dir("sf0.01"), "offers")
    # Each state arrives in two deliveries, so a batch never holds all of a state.
    land(offers.where(F.col("location_id") % 2 == 0), folder)
    land(offers.where(F.col("location_id") % 2 == 1), folder)
    out = str(tmp_path / "out")
    partial = refresh.offers_state_refresh_stream(spark, base, out, max_files_per_trigger=1)
    assert partial.count() > 0
    assert_same_rows(partial, market.availability_summary(spark, data_dir("sf0.01")))


def test_offers_refresh_stream_restart(spark, tmp_path):
    base = str(tmp_path / "in")
    folder = os.path.join(base, "offers.parquet")
    offers = read_table(spark, data_dir("sf0.01"), "offers")
    land(offers.where(F.col("technology") != 50), folder)
    out = str(tmp_path / "out")
    refresh.offers_state_refresh_stream(spark, base, out)
    land(offers.where(F.col("technology") == 50), folder)
    after = refresh.offers_state_refresh_stream(spark, base, out)
    expected = market_ops.technology_summary(market_ops.resolve_offers(offers))
    assert_same_rows(after, expected)


def test_tiles_refresh_stream_handles_a_late_quarter(spark, tmp_path):
    base = str(tmp_path / "in")
    folder = os.path.join(base, "tiles.parquet")
    tiles = read_table(spark, data_dir("sf0.01"), "tiles")
    late = (F.col("year") == 2025) & (F.col("quarter") == 2)
    land(tiles.where(~late & (F.col("year") < 2026)), folder)
    land(tiles.where(F.col("year") == 2026), folder)
    out = str(tmp_path / "out")
    refresh.tiles_quarter_refresh_stream(spark, base, out, boundaries_dir=data_dir("sf0.01"), max_files_per_trigger=1)
    land(tiles.where(late), folder)
    trend = refresh.tiles_quarter_refresh_stream(spark, base, out, boundaries_dir=data_dir("sf0.01"))
    assert_same_rows(trend, speed.trend(spark, data_dir("sf0.01")))


def test_many_small_batches_leave_few_files(spark, tmp_path):
    def add_up(rows):
        return rows.groupBy("state", "v").agg(F.sum("n").alias("n"))

    folder, expected = tmp_path / "runs", {}
    for batch_id in range(50):
        state, v = "AR" if batch_id % 3 else "KS", batch_id % 5
        expected[state, v] = expected.get((state, v), 0) + 1
        rows = spark.createDataFrame([(state, v, 1)], "state string, v int, n long").coalesce(1)
        for _ in range(2 if batch_id in (7, 12, 49) else 1):  # some batches are repeated
            landed = land_batch(rows, str(folder), batch_id, ["state"], add_up)
    assert {(r.state, r.v): r.n for r in add_up(landed).collect()} == expected
    assert len(list(folder.rglob("state=AR/*.parquet"))) <= 6
