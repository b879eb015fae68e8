"""How far the sources of a language differ in their words, from run-length columns.

Every source has a column with its count of each vocabulary term.  Terms whose
counts are equal in all sources are interchangeable, so the vocabulary is
reordered to bring them together and most of it, the rare terms, shrinks to a
few runs.  Each column is then run-length encoded; two sources are compared by
intersecting their run boundaries and counting each intersection as often as it
is long, never term by term.

Texts are read once and leave each task as counts.  The reordered vocabulary is
dealt into blocks of bounded size, whatever a language's share of the corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bandscope.llm.frames import materialize

#: A term's share of its group is given in parts of this.
SCALE = 1_000_000_000
#: Counts held at once when sources are compared: runs times sources.
BLOCK_CELLS = 4_000_000
#: Distinct terms a task gathers before it hands their counts on.
GATHERED_TERMS = 200_000
#: Bytes of a text split into terms at a time.
CHUNK = 1 << 20

#: Letters and everything outside ASCII make terms, capitals as small letters; the rest separates them.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in lists of bounded length."""
    spaced, start = text.translate(TERM_BYTES), 0
    while start < len(spaced):
        end = spaced.find(b" ", start + CHUNK)
        end = len(spaced) if end < 0 else end
        yield spaced[start:end].split()
        start = end


def share(count, total, vocabulary):
    """``1 + floor(SCALE * (count + 1) / (total + vocabulary))`` for numpy arrays and whole numbers.

    The division goes three digits at a time, so nothing overflows below 9e15 words.
    """
    rest, size, result = count + 1, total + vocabulary, 0
    for _ in range(3):
        rest = rest * 1000
        result, rest = result * 1000 + rest // size, rest % size
    return result + 1


def share_column(count: str, total: str, vocabulary: str) -> Column:
    """:func:`share` as a column over columns of these names."""
    size, rest, result = f"({total} + {vocabulary})", f"({count} + 1)", "0L"
    for _ in range(3):
        result, rest = f"({result} * 1000 + ({rest} * 1000) div {size})", f"(({rest} * 1000) % {size})"
    return F.expr(f"{result} + 1")


def count_terms(docs: DataFrame) -> DataFrame:
    """``n`` occurrences of each term in ``docs`` documents, per ``lang`` and ``source``; partial counts repeat."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), (occurrences, holders) in found.items():
                if occurrences:
                    columns = [
                        pa.array([lang] * len(occurrences), pa.string()),
                        pa.array([source] * len(occurrences), pa.string()),
                        pa.array(list(occurrences), pa.binary()),
                        pa.array(list(occurrences.values()), pa.int64()),
                        pa.array([holders[t] for t in occurrences], pa.int64()),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])
            found.clear()

        gathered = 0
        for batch in batches:
            for text, lang, source in zip(batch.column(0), *(c.to_pylist() for c in batch.columns[1:])):
                occurrences, holders = found.setdefault((lang, source), (Counter(), Counter()))
                before, distinct = len(occurrences), set()
                for some in terms(text.as_py()):
                    occurrences.update(some)
                    distinct.update(some)
                holders.update(distinct)
                gathered += len(occurrences) - before
                if gathered >= GATHERED_TERMS:
                    yield from rows()
                    gathered = 0
        yield from rows()

    return docs.mapInArrow(run, "lang string, source string, term binary, n long, docs long")


def compare_block(runs: pa.Table, sources: pa.Table) -> pa.Table:
    """Each pair of sources' divergence over one block of the vocabulary.

    ``runs`` has ``counts`` (source and count, zeros left out) and ``length``,
    the terms that share them; ``sources`` has ``source``, ``total`` and
    ``vocabulary``.
    """
    names = sources["source"].to_pylist()
    totals, vocabulary = sources["total"].to_numpy(), sources["vocabulary"].to_numpy()
    columns = np.zeros((len(names), runs.num_rows), np.int64)
    lists = runs["counts"].combine_chunks()
    if runs.num_rows:
        entries = lists.flatten()
        place = {name: i for i, name in enumerate(names)}
        row = np.repeat(np.arange(runs.num_rows), lists.value_lengths().to_numpy())
        columns[[place[s] for s in entries.field("source").to_pylist()], row] = entries.field("n").to_numpy()
    lengths = runs["length"].to_numpy()
    # Sparse columns decide the order first: they keep long runs of zeros.
    if runs.num_rows and names:
        order = np.lexsort(columns[np.argsort(-np.count_nonzero(columns, axis=1), kind="stable")])
        columns, lengths = columns[:, order], lengths[order]
    position = np.concatenate([[0], np.cumsum(lengths)])
    encoded = []
    for counts, total, size in zip(columns, totals, vocabulary):
        starts = np.flatnonzero(np.diff(counts, prepend=-1))
        encoded.append((starts, share(counts[starts], total, size) if len(starts) else starts))
    pairs = {"source": [], "item": [], "value": []}
    for i, (starts, p) in enumerate(encoded):
        for j, (other_starts, q) in enumerate(encoded[:i]):
            bounds = np.union1d(starts, other_starts)
            here = p[np.searchsorted(starts, bounds, "right") - 1]
            there = q[np.searchsorted(other_starts, bounds, "right") - 1]
            length = np.diff(position[np.append(bounds, runs.num_rows)])
            squared = (here - there) ** 2
            for source, item, base in ((i, j, there), (j, i, here)):
                pairs["source"].append(names[source])
                pairs["item"].append(names[item])
                pairs["value"].append(int((squared // base * length).sum()))
    return pa.table(pairs, pa.schema([("source", pa.string()), ("item", pa.string()), ("value", pa.int64())]))


def diverge(
    docs: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    least_docs: int = 3,
    most_terms: int = 200,
) -> DataFrame:
    """Which sources of a language differ most, and by which terms.

    A term is a run of letters or characters outside ASCII; a language keeps
    those in at least ``least_docs`` of its documents.  With ``p`` a term's
    smoothed share of a source and ``q`` its share elsewhere, both in parts of
    ``SCALE``, the divergence is ``(p - q)^2 / q``, rounded down.  Returns
    ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:

    * part ``pair``: every other source of the language, with the sum over its
      whole vocabulary;
    * part ``term``: the ``most_terms`` terms that the source uses more than
      the language as a whole.

    Null texts, languages and sources count as empty ones.  A source without
    kept terms still has its pairs, a language with one source has none.  Equal
    values rank by the item's UTF-8 bytes.  Repeated rows count as documents of
    their own.  An empty table gives an empty result; other columns are not read.
    """
    named = docs.select(*(F.coalesce(c, F.lit("")).alias(n) for c, n in ((text_col, "text"), (lang_col, "lang"), (source_col, "source"))))
    counted = count_terms(named.select(F.col("text").cast("binary"), "lang", "source"))
    vocabulary = materialize(
        counted.repartition("lang", "term")
        .groupBy("lang", "term", "source")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.array_sort(F.collect_list(F.struct("source", "n"))).alias("counts"))
        .where(F.col("docs") >= least_docs)
        .drop("docs"),
        "vocabulary",
    )
    langs = vocabulary.groupBy("lang").agg(F.count("*").alias("vocabulary"), F.sum("n").alias("lang_total"))
    entries = vocabulary.select("lang", "term", F.col("n").alias("lang_n"), F.inline("counts"))
    sums = entries.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = materialize(
        named.select("lang", "source")
        .distinct()
        .join(sums, ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .select("lang", "source", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "vocabulary", "lang_total"))),
        "source-totals",
    )
    runs = materialize(vocabulary.groupBy("lang", "counts").agg(F.count("*").alias("length")), "vocabulary-runs")
    widest = sources.groupBy("lang").count().agg(F.max("count")).first()[0] or 0
    blocks = 1 + runs.count() * widest // BLOCK_CELLS

    def compare(key: tuple, runs: pa.Table, sources: pa.Table) -> pa.Table:
        pairs = compare_block(runs, sources)
        return pairs.add_column(0, "lang", pa.array([key[0].as_py()] * pairs.num_rows, pa.string()))

    pairs = (
        runs.withColumn("block", F.pmod(F.xxhash64("counts"), F.lit(blocks)))
        .groupBy("lang", "block")
        .cogroup(sources.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>"))).groupBy("lang", "block"))
        .applyInArrow(compare, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
    )
    p, q = share_column("n", "total", "vocabulary"), share_column("lang_n", "lang_total", "vocabulary")
    marked = (
        entries.join(sources, ["lang", "source"])
        .select("lang", "source", F.col("term").cast("string").alias("item"), p.alias("p"), q.alias("q"))
        .where("p > q")
        .select("lang", "source", "item", F.expr("(p - q) * (p - q) div q").alias("value"))
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (
        pairs.withColumns({"part": F.lit("pair"), "rank": rank})
        .select(*columns)
        .unionByName(marked.withColumns({"part": F.lit("term"), "rank": rank}).where(F.col("rank") <= most_terms).select(*columns))
    )
