"""How text filters overlap, in every order they could run in.

Filters that run one after another hide each other's work: what a filter
removes depends on those before it.  Every document is reduced to the set of
filters it fails, and each part of the corpus to a table of coalition values:
how many documents each of the 32 sets of filters removes.  The difference
between two coalitions is what a step removes, in whatever order.

A filter's fair share of the removals, its Shapley value, is the additive model
that fits all coalitions best under the Shapley kernel's weights while summing
to the removals of all filters together.  Its normal equations are solved in
rational numbers, so the shares are exact.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandscope.llm.frames import materialize

#: The filters in bit order: short, repetitive, shouting, symbols, copied.
FILTERS = "ABCDE"
COPIED = 1 << FILTERS.index("E")

#: Bytes of a text split into words at a time.
CHUNK = 1 << 20
SPACE = re.compile(rb"[\x20\x09-\x0D]")

AUDIT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text, runs without ASCII white space, in lists of bounded length."""
    start = 0
    while start < len(text):
        space = SPACE.search(text, start + CHUNK)
        end = space.start() if space else len(text)
        yield text[start:end].split()
        start = end


def failed_filters(text: bytes) -> int:
    """Bits of the filters A to D that a UTF-8 text fails.

    A: under 200 words.  B: distinct words are under half of the words.  C:
    capitals A-Z are over 2 % of the characters.  D: has one of ``#$%&*|``.
    """
    count, distinct = 0, set()
    for some in words(text):
        count += len(some)
        distinct.update(some)
    bytes_of = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    characters = len(text) - int(bytes_of[0x80:0xC0].sum())
    fails = (
        count < 200,
        100 * len(distinct) < 50 * count,
        100 * int(bytes_of[ord("A") : ord("Z") + 1].sum()) > 2 * characters,
        bool(bytes_of[list(b"#$%&*|")].any()),
    )
    return sum(1 << bit for bit, fail in enumerate(fails) if fail)


def solve(matrix: list[list[Fraction]], right: list[Fraction]) -> list[Fraction]:
    """The solution of a regular system of linear equations, exactly."""
    rows = [[*row, value] for row, value in zip(matrix, right)]
    for i in range(len(rows)):
        pivot = next(r for r in range(i, len(rows)) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(len(rows)):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [row[-1] for row in rows]


def shapley_values(removed: Sequence[int]) -> list[Fraction]:
    """Each filter's Shapley value from what each coalition of filters removes.

    ``removed`` is indexed by coalition, one bit per filter.  Minimises the
    weighted squared error of the sum of shares over all coalitions but none
    and all, where the sums are held exact by a Lagrange multiplier.
    """
    n = len(removed).bit_length() - 1
    everyone = len(removed) - 1
    matrix = [[Fraction(0)] * (n + 1) for _ in range(n + 1)]
    right = [Fraction(0)] * (n + 1)
    for coalition in range(1, everyone):
        size = coalition.bit_count()
        weight = Fraction(n - 1, comb(n, size) * size * (n - size))
        members = [i for i in range(n) if coalition >> i & 1]
        for i in members:
            right[i] += weight * removed[coalition]
            for j in members:
                matrix[i][j] += weight
    for i in range(n):
        matrix[i][n] = matrix[n][i] = Fraction(1)
    right[n] = Fraction(removed[everyone])
    return solve(matrix, right)[:n]


def removals(failing: np.ndarray) -> list[int]:
    """Documents that each coalition removes, from documents by the set of filters they fail."""
    fail_sets = np.arange(len(failing))
    return [int(failing[(fail_sets & coalition) > 0].sum()) for coalition in fail_sets]


def audit_part(part: str, failing: dict[str, np.ndarray]) -> pd.DataFrame:
    """All orders and steps of one part, from its documents (all, good, toxic) by failed filters."""
    documents = int(failing["docs"].sum())
    removed, good, toxic = (removals(failing[kind]) for kind in ("docs", "good", "toxic"))
    n = len(FILTERS)
    everyone = (1 << n) - 1
    shares = [int(factorial(n) * value) for value in shapley_values(removed)]
    rows = []
    for order in permutations(range(n)):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            here = removed[after] - removed[before]
            rows.append(
                (
                    part,
                    "".join(FILTERS[f] for f in order),
                    step,
                    documents - removed[after],
                    here,
                    removed[1 << i] - here,
                    removed[everyone] - removed[everyone ^ 1 << i],
                    good[after] - good[before],
                    toxic[after] - toxic[before],
                    shares[i],
                )
            )
            before = after
    return pd.DataFrame(rows, columns=[c.split()[0] for c in AUDIT.split(", ")])


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    part_col: str = "source",
) -> DataFrame:
    """What five text filters remove per part of the corpus, in all 120 orders.

    The filters A to D are those of :func:`failed_filters`; E fails a text that
    a smaller id in the whole table has too.  ``labels`` has ``quality`` and
    ``toxic`` (1 or 0) by id.  Returns 600 rows per part: ``part``,
    ``filter_order``, ``step`` and, for the step's filter, the documents
    ``kept`` after it, ``removed`` by it, ``redundant`` (failing it, removed
    before), ``unique_fails`` (failing no other), ``good_lost`` and
    ``toxic_lost`` (labelled ones among the removed) and ``shapley`` (removed
    by it in all orders together).

    * Null texts and parts count as empty ones.  A null id is larger than any
      other, and rows that share the smallest id of a text all pass E.
    * A label counts if any row of its id has it; documents without labels are
      neither good nor toxic.
    * An empty table gives an empty result.  Other columns are not read.
    """

    def examine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fails, digests = [], []
            for text in batch.column(2):
                data = text.as_py()
                fails.append(failed_filters(data))
                digests.append(hashlib.blake2b(data, digest_size=16).digest())
            columns = [batch.column(0), batch.column(1), pa.array(fails, pa.int32()), pa.array(digests, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "part", "fails", "digest"])

    id_type = docs.schema[id_col].dataType.simpleString()
    examined = docs.select(
        F.col(id_col), F.coalesce(F.col(part_col).cast("string"), F.lit("")), F.coalesce(text_col, F.lit("")).cast("binary")
    ).mapInArrow(examine, f"id {id_type}, part string, fails int, digest binary")
    examined = materialize(examined, "failed-filters")
    # A text's first holder is looked up by text and id together, so a text that many rows share stays spread out.
    first = examined.groupBy("digest").agg(F.min("id").alias("id")).select(F.col("digest").alias("_digest"), F.col("id").alias("_first"))
    marks = labels.groupBy(F.col(id_col).alias("_labelled")).agg(
        *(F.max((F.col(c) == 1).cast("int")).alias(k) for c, k in (("quality", "good"), ("toxic", "toxic")))
    )
    tallied = (
        examined.join(first, (F.col("digest") == F.col("_digest")) & F.col("id").eqNullSafe(F.col("_first")), "left")
        .join(marks.where("good = 1 or toxic = 1"), F.col("id") == F.col("_labelled"), "left")
        .groupBy("part", F.expr(f"fails + if(_digest is null, {COPIED}, 0)").alias("fails"))
        .agg(F.count("*").alias("docs"), *(F.coalesce(F.sum(k), F.lit(0)).alias(k) for k in ("good", "toxic")))
    )

    def audit(rows: pd.DataFrame) -> pd.DataFrame:
        failing = {kind: np.zeros(1 << len(FILTERS), np.int64) for kind in ("docs", "good", "toxic")}
        for kind, counts in failing.items():
            counts[rows["fails"]] = rows[kind]
        return audit_part(rows["part"].iloc[0], failing)

    return tallied.groupBy("part").applyInPandas(audit, AUDIT)
