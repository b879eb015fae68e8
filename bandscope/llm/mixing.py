"""Sources mixed to target weights by subset-sum budgets.

Every source gets a budget of words.  Whole passes over the source use up most
of it; for the rest, its documents are counted by exact length, each length
gives its share, and a bounded-knapsack program over the remaining counts fits
what is then left as closely as any subset of lengths can.  The result is a
number of documents per length, and a seeded order within each length says
which ones.

Only counts by length meet in one task, never documents.  The documents of one
length are numbered within hash buckets, so a length that a third of all rows
share is spread over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bandscope.llm.frames import WORD, materialize

#: Hash buckets that the documents of one source and length are numbered in.
BUCKETS = 64


def word_count(text_col: str) -> Column:
    """Number of words; null has none."""
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")


def fit_budget(lengths: Sequence[int], counts: Sequence[int], budget: int) -> list[int]:
    """How many documents of each length to take so that their words come nearest to ``budget`` from below.

    ``lengths`` are distinct and positive.  Each length first gives its share of
    all but a reserve of a few of the longest documents; the knapsack then fits
    the rest exactly where any choice can.
    """
    if budget >= sum(n * c for n, c in zip(lengths, counts)):
        return list(counts)
    unit = math.gcd(*lengths)
    lengths, budget = [n // unit for n in lengths], budget // unit
    total, reserve = sum(n * c for n, c in zip(lengths, counts)), 4 * max(lengths)
    taken = [c * max(0, budget - reserve) // total for c in counts]
    left = budget - sum(n * t for n, t in zip(lengths, taken))
    # What rounding left over goes to the longest first, down to the reserve.
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        more = min(counts[i] - taken[i], max(0, left - reserve) // lengths[i])
        taken[i] += more
        left -= more * lengths[i]
    items = []
    for i, (n, c) in enumerate(zip(lengths, counts)):
        spare, size = min(c - taken[i], left // n), 1
        while spare > 0:
            items.append((i, min(size, spare)))
            spare -= size
            size *= 2

    # Bit s of a reachable set says that some choice of the items so far has s words.
    def with_item(reachable: int, item: tuple[int, int]) -> int:
        return (reachable | reachable << lengths[item[0]] * item[1]) & full

    # Only every so many sets are kept; those between are made again on the way back.
    reachable, full, every = 1, (1 << (left + 1)) - 1, math.isqrt(len(items)) + 1
    kept, used = [], 0
    for used, item in enumerate(items, 1):
        if used % every == 1 or every == 1:
            kept.append(reachable)
        reachable = with_item(reachable, item)
        if reachable >> left:
            break
    best = reachable.bit_length() - 1
    for block in reversed(range(len(kept))):
        some = items[block * every : min(used, (block + 1) * every)]
        before = [kept[block]]
        for item in some[:-1]:
            before.append(with_item(before[-1], item))
        for (i, copies), earlier in zip(reversed(some), reversed(before)):
            if not earlier >> best & 1:
                taken[i] += copies
                best -= lengths[i] * copies
    return taken


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_repeats: float) -> DataFrame:
    """``sizes`` (``source``, ``source_size``) with each source's ``target``.

    Weights are dealt in the order of the sources' code points, null last, and
    repeat.  Together the targets are ``share`` of all words; a target stops at
    ``most_repeats`` times its source's size and the excess goes to the others
    by weight, until none is above.  Sources stop in the order of size per
    weight, so the level at which sharing settles follows from running sums.
    """
    ranked = sizes.withColumn(
        "n", F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    ).withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("n") % len(weights) + 1).cast("int")))
    everything = Window.partitionBy(F.lit(1))
    before = Window.orderBy("stops_at", "n").rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranked.withColumn("cap", F.col("source_size") * float(most_repeats))
        .withColumn("stops_at", F.col("cap") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everything) * float(share))
        .withColumn(
            "level",
            (F.col("budget") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
            / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))),
        )
        .withColumn(
            "level",
            F.min(F.when(F.col("level") <= F.col("stops_at"), F.struct("stops_at", "n", "level")))
            .over(everything)
            .getField("level"),
        )
        .select("source", "source_size", F.least("cap", F.coalesce(F.col("weight") * F.col("level"), "cap")).alias("target"))
    )


def mix(
    docs: DataFrame,
    *,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most_repeats: int = 2,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    content_col: str | None = None,
) -> DataFrame:
    """Say how often each document goes into the mix.

    Returns one row per input row: ``doc_id``, ``size`` (its words),
    ``source_size``, ``target`` (words wanted from its source), ``copies`` (0
    to ``most_repeats``), ``taken`` (``copies`` times ``size``) and, if given,
    ``content_col``, which tells apart rows that share an id.

    * A null source is a source of its own; a null text has no words, and
      documents without words are never taken.
    * Equal rows are told apart by a running number only where the budget
      splits them, so the counts hold; the same rows give the same mix.
    * An empty table gives an empty result.  Other columns are not read.
    """
    content = [content_col] if content_col else []
    sized = materialize(
        docs.select(
            F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(text_col).alias("size"), *content
        ).withColumn("draw", F.xxhash64("doc_id", F.lit(seed))),
        "document-sizes",
    ).withColumn("bucket", F.pmod("draw", F.lit(BUCKETS)))
    counts = materialize(sized.groupBy("source", "size", "bucket").agg(F.count("*").alias("n")), "length-counts")
    targets = materialize(
        source_targets(
            counts.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")),
            weights,
            share,
            most_repeats,
        ),
        "source-targets",
    )

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("size")
        total, target = int(group.source_size.iloc[0]), float(group.target.iloc[0])
        passes = int(target // total)
        extra = fit_budget(group["size"].tolist(), group["n"].tolist(), int(round(target)) - passes * total)
        return pd.DataFrame({"source": group.source, "size": group["size"], "passes": passes, "extra": extra})

    lengths = (
        counts.where("size > 0").groupBy("source", "size").agg(F.sum("n").alias("n")).join(
            targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))
        ).drop("_source")
    )
    source_type = docs.schema[source_col].dataType.simpleString()
    quotas = lengths.groupBy("source").applyInPandas(fit, f"source {source_type}, size long, passes long, extra long")
    # Buckets give in order: all of their documents until the length's quota runs out.
    earlier = Window.partitionBy("source", "size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    given = counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    given = materialize(
        given.alias("c")
        .join(quotas.alias("q"), F.expr("c.source <=> q.source and c.size = q.size"), "left")
        .join(targets.alias("t"), F.expr("c.source <=> t.source"))
        .selectExpr(
            "c.source as _source",
            "c.size as _size",
            "c.bucket as _bucket",
            "t.source_size",
            "t.target",
            "coalesce(q.passes, 0) as passes",
            "greatest(0, coalesce(q.extra, 0) - c.before) as extra",
        ),
        "bucket-quotas",
    )
    order = Window.partitionBy("source", "size", "bucket").orderBy("draw", "doc_id", *content)
    return (
        sized.withColumn("place", F.row_number().over(order))
        .join(given, F.expr("source <=> _source and size = _size and bucket = _bucket"))
        .withColumn("copies", (F.col("passes") + (F.col("place") <= F.col("extra")).cast("long")).cast("int"))
        .select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"), *content)
    )


def draw_mix(docs: DataFrame, *, id_col: str = "doc_id", **settings) -> DataFrame:
    """``docs`` as the mix has them: each row as often as :func:`mix` takes it.

    Rows are matched to their counts by id, source and text, so null ids take
    part.  Rows that share all three share the largest count among them.
    """
    content = F.xxhash64(settings.get("source_col", "source"), settings.get("text_col", "text"))
    keyed = docs.withColumn("_content", content)
    copies = (
        mix(keyed, id_col=id_col, content_col="_content", **settings)
        .where("copies > 0")
        .groupBy(F.col("doc_id").alias("_mixed_id"), F.col("_content").alias("_mixed_content"))
        .agg(F.max("copies").alias("_copies"))
    )
    same = F.col(id_col).eqNullSafe(F.col("_mixed_id")) & (F.col("_content") == F.col("_mixed_content"))
    return (
        keyed.join(copies, same)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select(*(keyed[c] for c in docs.columns))
    )
