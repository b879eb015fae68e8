"""Connection reliability operators: parse probe logs into samples and summarise them.

Ping transcripts are parsed with built-in regular expression and array
functions, so the parse runs in the JVM inside whole-stage code generation.
Both the Windows form (``time=23ms``, ``time<1ms``, ``(10% loss)``) and
the Unix form (``time=43.187 ms``, ``0% packet loss``) are understood.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandscope.functions.exprs import round_half_even
from bandscope.operators.median import middle_values

METRICS = ["download_mbps", "upload_mbps", "latency_avg_ms", "latency_jitter_ms", "packet_loss_pct"]
STATS = ["mean", "median", "min", "max", "std"]
SAMPLE_COLUMNS = ["ts", "label"] + METRICS
SUMMARY_COLUMNS = (
    ["label"]
    + [f"{m}_{s}" for m in METRICS for s in STATS]
    + ["sample_count", "first_sample_ts", "last_sample_ts"]
)

_NUMBER = r"([0-9]+(?:\.[0-9]+)?)"
# Windows summary: "(10% loss)", white space allowed before "loss".
LOSS_WINDOWS = r"\(" + _NUMBER + r"%\s*loss\)"
# Unix summary: "0% packet loss".
LOSS_UNIX = _NUMBER + r"% packet loss"
# One reply: "time=43.187 ms", "time=23ms" or "time<1ms" (counted as 1).
REPLY_TIME = r"time[=<]" + _NUMBER + r"\s*ms"


def packet_loss_pct(text: Column) -> Column:
    first = F.regexp_extract(text, LOSS_WINDOWS, 1).try_cast("double")
    second = F.regexp_extract(text, LOSS_UNIX, 1).try_cast("double")
    return F.coalesce(first, second)


def reply_times(text: Column) -> Column:
    return F.transform(F.regexp_extract_all(text, F.lit(REPLY_TIME), 1), lambda t: t.cast("double"))


def _mean(times: Column) -> Column:
    return F.try_divide(F.aggregate(times, F.lit(0.0), lambda acc, t: acc + t), F.size(times))


def _sample_std(times: Column, mean: Column) -> Column:
    n = F.size(times)
    squares = F.aggregate(times, F.lit(0.0), lambda acc, t: acc + (t - mean) * (t - mean))
    return F.when(n == 1, F.lit(0.0)).otherwise(F.sqrt(squares / (n - 1)))


def parse_ping(logs: DataFrame, text_col: str = "ping_output") -> DataFrame:
    """Add latency_avg_ms, latency_jitter_ms and packet_loss_pct (2 places) from the transcript."""
    text = F.col(text_col)
    times = F.col("_times")
    mean = F.col("_mean")  # a column of its own, so that it is not computed again for every reply
    has_replies = text.isNotNull() & (F.size(times) > 0)
    return (
        logs.withColumn("_times", reply_times(text))
        .withColumn("_mean", _mean(times))
        .withColumn("latency_avg_ms", round_half_even(F.when(has_replies, mean), 2))
        .withColumn("latency_jitter_ms", round_half_even(F.when(has_replies, _sample_std(times, mean)), 2))
        .withColumn("packet_loss_pct", round_half_even(F.when(text.isNotNull(), packet_loss_pct(text)), 2))
        .drop("_times", "_mean")
    )


def throughput(ok: str, num_bytes: str, seconds: str) -> Column:
    """Mbps = bytes * 8 / seconds / 1e6 (2 places); null for a failed or unusable transfer."""
    usable = F.col(ok) & F.col(seconds).isNotNull() & (F.col(seconds) > 0)
    mbps = F.col(num_bytes).cast("double") * 8.0 / F.col(seconds) / 1e6
    return round_half_even(F.when(usable, mbps), 2)


def transfer_throughput(logs: DataFrame) -> DataFrame:
    return logs.withColumn("download_mbps", throughput("down_ok", "down_bytes", "down_seconds")).withColumn(
        "upload_mbps", throughput("up_ok", "up_bytes", "up_seconds")
    )


def samples(logs: DataFrame) -> DataFrame:
    """One stored sample per probe log row; failed measurements are null, no row is dropped."""
    return parse_ping(transfer_throughput(logs)).select(*SAMPLE_COLUMNS)


def summary_aggregates(median_of=None) -> list[Column]:
    """The 28 summary aggregates; ``median_of`` swaps the exact median for another estimator."""
    median_of = median_of or F.median
    aggs: list[Column] = []
    for m in METRICS:
        c = F.col(m)
        aggs += [
            F.avg(c).alias(f"{m}_mean"),
            median_of(c).alias(f"{m}_median"),
            F.min(c).alias(f"{m}_min"),
            F.max(c).alias(f"{m}_max"),
            F.stddev_samp(c).alias(f"{m}_std"),
        ]
    aggs += [
        F.count(F.lit(1)).alias("sample_count"),
        F.min("ts").alias("first_sample_ts"),
        F.max("ts").alias("last_sample_ts"),
    ]
    return aggs


def round_summary(summary: DataFrame) -> DataFrame:
    """Round every figure to 2 places, sample counts excepted."""
    return summary.select(
        "label",
        *[round_half_even(c, 2).alias(c) for c in SUMMARY_COLUMNS if c not in ("label", "sample_count")],
        "sample_count",
    ).select(*SUMMARY_COLUMNS)


def value_counts(samples_df: DataFrame) -> DataFrame:
    """How often each label measured each value of each metric (null included), and between which times."""
    each = F.inline(F.array(*(F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in METRICS)))
    return samples_df.select("label", "ts", each).groupBy("label", "metric", "value").agg(
        F.count("*").alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )


def merge_value_counts(counts: DataFrame) -> DataFrame:
    """Value counts of several sample sets as one set."""
    return counts.groupBy("label", "metric", "value").agg(
        F.sum("n").alias("n"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
    )


def summary_from_counts(counts: DataFrame) -> DataFrame:
    """:func:`reliability_summary` from value counts of several sample sets.

    Samples have two decimals, so medians are selected among whole hundredths.
    ``counts`` is read more than once.
    """
    keys = ["label", "metric"]
    hundredths = counts.select(*keys, F.rint(F.col("value") * 100).cast("long").alias("h"), F.col("n").alias("times"))
    middle = middle_values(hundredths, keys, ["h"], "times", weight="times")
    median = 0.5 * (F.col("h_low") / 100) + 0.5 * (F.col("h_high") / 100)
    total = F.sum(F.when(F.col("value").isNotNull(), F.col("n")))
    mean = F.sum(F.col("value") * F.col("n")) / total
    # Squares are summed around 0 in exact hundredths, so close values do not cancel out.
    whole = F.rint(F.col("value") * 100).cast("decimal(38,0)")
    first, second = F.sum(whole * F.col("n")), F.sum(whole * whole * F.col("n"))
    spread = (second * total - first * first).cast("double") / F.nullif(total * (total - 1), F.lit(0))
    stats = counts.groupBy(*keys).agg(
        mean.alias("mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        (F.sqrt(spread) / 100).alias("std"),
        F.sum("n").alias("sample_count"),
        F.min("first_ts").alias("first_sample_ts"),
        F.max("last_ts").alias("last_sample_ts"),
    )
    parts = stats.unionByName(middle.select(*keys, median.alias("median")), allowMissingColumns=True)
    figures = {f"{m}_{f}": F.max(F.when(F.col("metric") == m, F.col(f))) for m in METRICS for f in ("mean", "median", "min", "max", "std")}
    whole_label = ("sample_count", "first_sample_ts", "last_sample_ts")
    return round_summary(
        parts.groupBy("label").agg(*(v.alias(k) for k, v in figures.items()), *(F.max(c).alias(c) for c in whole_label))
    )


def reliability_summary(samples_df: DataFrame, median_of=None) -> DataFrame:
    """Per label: mean, median, min, max and sample stddev of each metric, count and time span."""
    return round_summary(samples_df.groupBy("label").agg(*summary_aggregates(median_of)))


def approx_median(accuracy: int = 10000):
    """A bounded-memory median: ``percentile_approx`` with rank error at most 1 / accuracy."""

    def median_of(c: Column) -> Column:
        return F.percentile_approx(c, 0.5, accuracy)

    return median_of
