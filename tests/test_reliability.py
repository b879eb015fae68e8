"""Probe-log parsing, throughput and the reliability summary."""

from __future__ import annotations

import pytest

from bandscope.operators import reliability as ops

# Ping transcripts below are made up for the test.
UNIX = """PING 192.0.2.1 (192.0.2.1): 56 data bytes
64 bytes from 192.0.2.1: icmp_seq=0 ttl=57 time=10.5 ms
64 bytes from 192.0.2.1: icmp_seq=1 ttl=57 time=20.5 ms
64 bytes from 192.0.2.1: icmp_seq=2 ttl=57 time=30.5 ms

--- 192.0.2.1 ping statistics ---
4 packets transmitted, 3 received, 25% packet loss, time 3004ms
round-trip min/avg/max/stddev = 10.5/20.5/30.5/8.1 ms
"""

WINDOWS = """Pinging 192.0.2.1 with 32 bytes of data:
Reply from 192.0.2.1: bytes=32 time<1ms TTL=57
Reply from 192.0.2.1: bytes=32 time=3ms TTL=57
Request timed out.

Ping statistics for 192.0.2.1:
    Packets: Sent = 3, Received = 2, Lost = 1 (33%  loss),
Approximate round trip times in milli-seconds:
    Minimum = 0ms, Maximum = 3ms, Average = 2ms
"""

ONE_REPLY = """Pinging 192.0.2.1 with 32 bytes of data:
Reply from 192.0.2.1: bytes=32 time=7ms TTL=57

Ping statistics for 192.0.2.1:
    Packets: Sent = 1, Received = 1, Lost = 0 (0% loss),
"""

ALL_LOST = """PING 192.0.2.1 (192.0.2.1): 56 data bytes

--- 192.0.2.1 ping statistics ---
10 packets transmitted, 0 received, 100% packet loss, time 9012ms
"""

ERROR = "ping: cannot resolve 192.0.2.1: Unknown host"


def parse(spark, texts):
    df = spark.createDataFrame([(float(i), "x", t) for i, t in enumerate(texts)], "ts double, label string, ping_output string")
    return [tuple(r[3:]) for r in ops.parse_ping(df).orderBy("ts").collect()]


def test_parse_unix_and_windows(spark):
    got = parse(spark, [UNIX, WINDOWS, ONE_REPLY, ALL_LOST, ERROR, None])
    assert got[0] == (20.5, 10.0, 25.0)
    assert got[1] == (2.0, 1.41, 33.0)
    assert got[2] == (7.0, 0.0, 0.0)
    assert got[3] == (None, None, 100.0)
    assert got[4] == (None, None, None)
    assert got[5] == (None, None, None)


def test_throughput(spark):
    schema = "ts double, label string, down_bytes long, down_seconds double, down_ok boolean, up_bytes long, up_seconds double, up_ok boolean"
    rows = [
        (1.0, "a", 10_000_000, 0.5, True, 1_000_000, 2.0, True),
        (2.0, "a", 0, None, False, None, None, False),
        (3.0, "a", 5_000_000, 0.0, True, 1_000, 1.0, False),
    ]
    got = [tuple(r[-2:]) for r in ops.transfer_throughput(spark.createDataFrame(rows, schema)).orderBy("ts").collect()]
    assert got == [(160.0, 4.0), (None, None), (None, None)]


def test_summary_by_label(spark):
    schema = "ts double, label string, download_mbps double, upload_mbps double, latency_avg_ms double, latency_jitter_ms double, packet_loss_pct double"
    rows = [
        (1.0, "home", 100.0, 10.0, 5.0, 1.0, 0.0),
        (2.0, "home", 80.0, None, 6.0, 1.0, 0.0),
        (3.0, "home", 90.0, None, 7.0, 1.0, 10.0),
        (4.0, "Home ", 50.0, None, None, None, None),
        (5.0, "Home ", 60.0, None, None, None, None),
    ]
    got = {r["label"]: r for r in ops.reliability_summary(spark.createDataFrame(rows, schema)).collect()}
    home = got["home"]
    assert (home["download_mbps_mean"], home["download_mbps_median"], home["sample_count"]) == (90.0, 90.0, 3)
    assert home["download_mbps_std"] == 10.0
    assert home["upload_mbps_std"] is None and home["upload_mbps_mean"] == 10.0
    other = got["Home "]
    assert (other["sample_count"], other["first_sample_ts"], other["last_sample_ts"]) == (2, 4.0, 5.0)
    assert other["latency_avg_ms_mean"] is None
    assert list(got["home"].asDict()) == ops.SUMMARY_COLUMNS


@pytest.mark.parametrize("n", [1, 2, 7, 400])
def test_approximate_median_is_a_close_value(spark, n):
    values = [float((i * 37) % 101) for i in range(n)]
    df = spark.createDataFrame([(float(i), "x", v) for i, v in enumerate(values)], "ts double, label string, v double")
    approx = df.groupBy("label").agg(ops.approx_median(1000)(df["v"]).alias("m")).first()["m"]
    ordered = sorted(values)
    exact_rank = (n + 1) / 2
    ranks = [i + 1 for i, v in enumerate(ordered) if v == approx]
    assert ranks and min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)
