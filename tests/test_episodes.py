"""Slow areas and incidents on small hand-built tables, and incidents against a plain loop."""

from __future__ import annotations

import random
from itertools import groupby

from bandscope.operators.episodes import FAILURES, incidents, slow_areas

SAMPLE = "label string, ts double, download_mbps double, upload_mbps double, latency_avg_ms double"


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_runs_of_slow_quarters(spark):
    slow, fast = (99_000, 30_000), (150_000, 30_000)
    history = [(2024, 4, slow), (2025, 1, slow), (2025, 2, fast), (2025, 4, slow), (2026, 1, slow), (2026, 2, slow)]
    tiles = [("0123012301", "fixed", y, q, *speed) for y, q, speed in history]
    # Medians of 100 and 20 Mbps are enough; the second area's key is short.
    tiles += [("01230123", "fixed", 2026, 1, d, 20_000) for d in (99_999, 100_001)]
    tiles += [("0123012302", "mobile", 2026, 1, 150_000, 19_999)]
    frame = spark.createDataFrame(
        tiles, "quadkey string, type string, year int, quarter int, avg_d_kbps long, avg_u_kbps long"
    )
    assert rows(slow_areas(frame), "area", "network_type") == [
        ("01230123", "fixed", 1, 0, 0, 0, None, None, 2026, 1, 100.0, 20.0),
        ("012301230", "fixed", 6, 5, 3, 3, 2025, 4, 2026, 2, 99.0, 30.0),
        ("012301230", "mobile", 1, 1, 1, 1, 2026, 1, 2026, 1, 150.0, 19.999),
    ]


def plain_incidents(samples):
    """The definition as a loop over each label's samples in order of time."""
    merged = {}
    for label, ts, *values in samples:
        failed = merged.setdefault((label, ts), [True] * 3)
        merged[label, ts] = [f and v is None for f, v in zip(failed, values)]
    found = []
    for label, moments in groupby(sorted(merged.items()), key=lambda m: m[0][0]):
        moments = [(ts, failed) for (_, ts), failed in moments]
        for broken, run in groupby(enumerate(moments), key=lambda m: any(m[1][1])):
            run = list(run)
            if broken:
                after = run[-1][0] + 1
                recovered = moments[after][0] if after < len(moments) else None
                start = run[0][1][0]
                counts = [sum(failed[i] for _, (_, failed) in run) for i in range(len(FAILURES))]
                found.append((label, start, run[-1][1][0], recovered, recovered and recovered - start, len(run), *counts))
    return sorted(found)


def test_incidents_cross_days_and_ignore_repeats(spark):
    day = 86_400.0
    samples = [
        ("a", 1.0, 5.0, 5.0, 5.0),
        ("a", 2.0, None, 5.0, 5.0),
        ("a", 2.0, None, 5.0, 5.0),
        ("a", day + 1, None, None, 5.0),  # a whole day without success
        ("a", 2 * day + 1, 5.0, 5.0, None),
        ("a", 2 * day + 2, 5.0, 5.0, 5.0),
        ("A", 3.0, None, 5.0, 5.0),
        ("A", 3.0, 5.0, None, 5.0),  # each measurement worked once
        ("b", 9.0, None, None, None),
    ]
    assert rows(incidents(spark.createDataFrame(samples, SAMPLE)), "label", "start_ts") == [
        ("a", 2.0, 2 * day + 1, 2 * day + 2, 2 * day, 3, 2, 1, 1),
        ("b", 9.0, 9.0, None, None, 1, 1, 1, 1),
    ]
    assert plain_incidents(samples) == rows(incidents(spark.createDataFrame(samples, SAMPLE)), "label", "start_ts")


def test_incidents_match_the_loop_on_random_history(spark):
    rng = random.Random(5)
    samples = []
    for label, failing in (("steady", 0.05), ("even", 0.5), ("broken", 0.9)):
        for _ in range(400):
            values = [None if rng.random() < failing / 2 else 1.0 for _ in FAILURES]
            samples.append((label, float(rng.randrange(40) * 20_000 + rng.randrange(5)), *values))
    assert rows(incidents(spark.createDataFrame(samples, SAMPLE)), "label", "start_ts") == plain_incidents(samples)


def test_no_history_gives_no_incidents(spark):
    assert incidents(spark.createDataFrame([], SAMPLE)).count() == 0
