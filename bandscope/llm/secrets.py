"""Secrets in text, told from copied examples by who holds them.

Patterns find credentials that name themselves (assignments, access keys, long
hexadecimal runs) and, beside them, opaque tokens that only look random.  The
hash of every value is counted over the whole corpus: in how many repositories
and with how many owners does it occur?  A value that several owners share is a
copied example; one that a single owner holds looks live.  Opaque tokens are
reported only when they look live.

Only hashes of candidates are shuffled, a value's holders are counted from
distinct (value, owner, repository) rows, and no values leave the tasks.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandscope.llm.frames import materialize

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX_RUN = re.compile(r"[0-9a-f]{32,}")
OPAQUE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: The kinds that patterns alone decide, in the order that ties are listed.
BASE_KINDS = ("assign", "access", "hex")
#: Owners that share a value before it counts as a copied example.
EXAMPLE_OWNERS = 2
#: Bits per character that an opaque token has at least.
OPAQUE_BITS = 3.5


def looks_random(token: str) -> bool:
    """Mixed letters and digits with an even spread of characters."""
    if not (any(c.isdigit() for c in token) and any(c.isalpha() for c in token)):
        return False
    counts = Counter(token).values()
    return -sum(n / len(token) * math.log2(n / len(token)) for n in counts) >= OPAQUE_BITS


def candidates(text: str | None) -> list[tuple[str, int, int, str]]:
    """Kind, start, end (in characters) and value of each candidate, by start."""
    text = text or ""
    found = [("assign", *m.span(), m[2]) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 8]
    found += [("access", *m.span(), m[0]) for m in ACCESS_KEY.finditer(text)]
    found += [("hex", *m.span(), m[0]) for m in HEX_RUN.finditer(text)]
    covered = sorted((start, end) for _, start, end, _ in found)
    place = covered_to = 0
    for m in OPAQUE.finditer(text):
        # Both lists rise, so the furthest end of the spans that start before this one's end decides.
        while place < len(covered) and covered[place][0] < m.end():
            covered_to = max(covered_to, covered[place][1])
            place += 1
        if covered_to <= m.start() and looks_random(m[0]):
            found.append(("opaque", *m.span(), m[0]))
    order = (*BASE_KINDS, "opaque")
    return sorted(found, key=lambda s: (s[1], order.index(s[0])))


def find_secrets(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    repository_col: str = "doc_id",
    owner_col: str = "source",
) -> DataFrame:
    """Every secret in every text, with how widely its value is held.

    Returns one row per input row: ``doc_id`` and ``spans``, an array of
    ``kind``, ``start``, ``end`` (characters, end exclusive), ``owners``,
    ``repositories`` and ``live``, by start and then kind.

    * A null or empty text has no spans.  Null owners count as one owner, null
      repositories as one repository; repeated rows add no holders.
    * Null ids and repeated rows pass through.  An empty table gives an empty
      result.  Other columns are not read.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        kind = pa.list_(
            pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.int64())])
        )
        for batch in batches:
            found = [
                [
                    {"kind": k, "start": a, "end": b, "value": int.from_bytes(blake2b(v.encode(), digest_size=8).digest(), "big", signed=True)}
                    for k, a, b, v in candidates(text.as_py())
                ]
                for text in batch.column(1)
            ]
            rows = pa.array(range(row, row + batch.num_rows), pa.int64())
            row += batch.num_rows
            columns = [rows, batch.column(0), batch.column(2), batch.column(3), pa.array(found, kind)]
            yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "holder", "owner", "found"])

    narrow = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(text_col).alias("text"),
        F.xxhash64(F.col(repository_col)).alias("holder"),
        F.xxhash64(F.col(owner_col)).alias("owner"),
    )
    spans = "array<struct<kind:string,start:long,end:long,value:long>>"
    scanned = materialize(
        narrow.mapInArrow(run, f"row long, doc_id {id_type}, holder long, owner long, found {spans}"), "secret-candidates"
    )
    each = scanned.where(F.size("found") > 0).select("row", "holder", "owner", F.explode("found").alias("span"))
    held = (
        each.select("span.value", "owner", "holder")
        .distinct()
        .groupBy("value", "owner")
        .agg(F.count("*").alias("repositories"))
        .groupBy("value")
        .agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
        .withColumn("live", F.col("owners") < EXAMPLE_OWNERS)
    )
    place = F.array_position(F.array(*map(F.lit, BASE_KINDS)), F.col("span.kind"))
    judged = (
        each.select("row", "span", F.col("span.value").alias("value"))
        .join(held, "value")
        .where(F.col("live") | (F.col("span.kind") != "opaque"))
        .groupBy("row")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("span.start", place.alias("place"), "span.end", "span.kind", "owners", "repositories", "live")
                )
            ).alias("spans")
        )
    )
    listed = F.transform(
        "spans", lambda s: F.struct(s.kind, s.start, s.end, s.owners, s.repositories, s.live)
    )
    return (
        scanned.select("row", "doc_id")
        .join(judged, "row", "left")
        .select("doc_id", F.coalesce(listed, F.filter(listed, lambda s: F.lit(False)), F.array()).alias("spans"))
    )
