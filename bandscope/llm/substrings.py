"""Repeated byte passages from suffix arrays.

A byte is removed when a string of ``length`` bytes that covers it also starts
earlier in the corpus.  Suffix arrays show which strings repeat, but one array
over a large corpus fits nowhere, so equal strings are first brought together:
every window of ``length`` bytes is named by its smallest-hashed 32-byte
substring, its anchor.  Equal windows have equal anchors, so windows whose
anchor occurs once are unique, and the others meet in one task by anchor.
Substrings that a sample of the corpus shows to be very common, such as those of
a licence line, come last in the choice: windows around such a line are named by
what they have besides it, which spreads them over many tasks.

Each task then builds suffix arrays over the surroundings of its anchors with
linear grouping construction.  Suffixes are grouped by their Lyndon prefix; the
groups are processed in descending order, each moving the previous smaller
suffixes of its members up into finer groups, and a last ascending sweep emits
every group's order.  Names are never assigned again from one level to the
next.  Letters are blocks of eight bytes aligned to the anchor, which equal
windows share.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of an anchor; a power of two.
ANCHOR = 32
#: Bytes in a letter of the suffix arrays.
LETTER = 8
#: Bytes of text that a suffix array is built over, about.
BATCH_BYTES = 4_000_000
#: Window starts of a text looked at together.
STRETCH = 1 << 20
#: One in so many pieces of text is searched for common substrings.
SAMPLED = 256
#: Characters in such a piece.
PIECE = 1 << 14
#: Times that a common substring occurs in the sample, at least.
COMMON = 16
#: Entries of the table that looks up common substrings by hash; a power of two.
TABLE = 1 << 22


def suffix_array(text: Sequence[int]) -> list[int]:
    """Start of each suffix in ascending order, by linear grouping construction."""
    size = len(text)
    # Positions count from 1.  left and right link those not processed yet.
    left, right, group = list(range(-1, size + 1)), list(range(1, size + 3)), [0] * (size + 2)
    letters: dict[int, list[int]] = {}
    for i, letter in enumerate(text, 1):
        letters.setdefault(letter, []).append(i)
    # Groups form a ring in ascending order; group 0 closes it.
    members: list[list[int]] = [[]]
    for g, letter in enumerate(sorted(letters), 1):
        members.append(letters[letter])
        for i in letters[letter]:
            group[i] = g
    lower = [len(members) - 1, *range(len(members) - 1)]
    higher = [*range(1, len(members)), 0]
    descending = []
    current = lower[0]
    while current:
        own = [i for i in members[current] if group[i] == current]
        if own:
            descending.append(own)
            for i in own:
                before, after = left[i], right[i]
                right[before], left[after] = after, before
            # left[i] is now the previous smaller suffix.  It moves up by how many members it precedes.
            moving: dict[tuple[int, int], list[int]] = {}
            previous = times = 0
            for i in [*own, 0]:
                j = left[i] if i else 0
                if j == previous:
                    times += 1
                    continue
                if previous:
                    moving.setdefault((group[previous], times), []).append(previous)
                previous, times = j, 1
            for key in sorted(moving, reverse=True) if len(moving) > 1 else moving:
                below, new = key[0], len(members)
                above = higher[below]
                members.append(moving[key])
                lower.append(below)
                higher.append(above)
                higher[below] = lower[above] = new
                for j in moving[key]:
                    group[j] = new
        current = lower[current]

    place, filled = [0] * len(members), 1
    for own in reversed(descending):
        place[group[own[0]]] = filled
        filled += len(own)
    order, done = [size + 1] + [0] * size, bytearray(size + 2)
    done[0] = 1
    for rank in range(size + 1):
        i = order[rank] - 1
        while not done[i]:
            done[i] = 1
            g = group[i]
            order[place[g]] = i
            place[g] += 1
            i = left[i]
    return [i - 1 for i in order[1:]]


def substring_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``ANCHOR`` bytes from each position on."""
    hashes, step = data.astype(np.uint64), 1
    while step < ANCHOR:
        hashes = hashes[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * step) + hashes[step:]
        hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
        step *= 2
    return hashes ^ (hashes >> np.uint64(32))


def common_table(hashes: np.ndarray) -> np.ndarray | None:
    """The top bit at the place of each common hash; None without any."""
    if not len(hashes):
        return None
    table = np.zeros(TABLE, np.uint64)
    table[hashes.view(np.uint64) & np.uint64(TABLE - 1)] = np.uint64(1 << 63)
    return table


def anchors(
    text: bytes, length: int, common: np.ndarray | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The windows of a text by anchor: anchor hash, first window start, number of starts, bytes to the anchor.

    Of equally small hashes in a window the leftmost is its anchor.  Hashes in
    the ``common`` table count as larger than all others.
    """
    for begin in range(0, len(text) - length + 1, STRETCH):
        hashes = substring_hashes(np.frombuffer(text, np.uint8, min(len(text) - begin, STRETCH + length - 1), begin))
        smallest = hashes >> np.uint64(1)
        if common is not None:
            smallest |= common[hashes & np.uint64(TABLE - 1)]
        smallest = (smallest & ~np.uint64(2 * STRETCH - 1)) | np.arange(len(hashes), dtype=np.uint64)
        width, span = length - ANCHOR + 1, 1
        while span < width:
            step = min(span, width - span)
            smallest = np.minimum(smallest[:-step], smallest[step:])
            span += step
        at = (smallest & np.uint64(2 * STRETCH - 1)).astype(np.int64)
        first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        yield hashes[at[first]].view(np.int64), first + begin, np.diff(first, append=len(at)), at[first] - first


def repeated_starts(snippets: list[tuple], length: int) -> Iterator[tuple[int, int]]:
    """Window starts that are not the first of their content, as (snippet, start within it).

    A snippet is (text, bytes to the anchor, occurrence), where the occurrence
    (document, version, start) says which of equal windows comes first.
    """
    parts, begins, total = [], [], 0
    for text, to_anchor, _ in snippets:
        pad = -to_anchor % LETTER
        begins.append(total + pad)
        part = bytes(pad) + text + bytes(-(pad + len(text)) % LETTER)
        parts.append(part)
        total += len(part)
    joined = np.frombuffer(b"".join(parts) + bytes(length + LETTER), np.uint8)
    letters = joined[:total].view(">u8")
    names = np.unique(letters, return_inverse=True)[1]
    rank = np.zeros(len(letters) + 1, np.int64)
    rank[np.array(suffix_array(names.tolist()), np.int64)] = np.arange(1, len(letters) + 1)

    counts = np.array([len(text) - length + 1 for text, _, _ in snippets])
    which = np.repeat(np.arange(len(snippets)), counts)
    within = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = np.array(begins)[which] + within
    # The bytes before the next letter, then that letter's suffix: equal windows become neighbours.
    partial = -starts % LETTER
    head = np.zeros(len(starts), np.uint64)
    for k in range(LETTER - 1):
        head = np.where(k < partial, head * np.uint64(256) + joined[starts + k], head)
    document, version, start = np.array([occurrence for _, _, occurrence in snippets], np.int64).T
    order = np.lexsort((rank[(starts + partial) // LETTER], head, partial))
    starts, which, within = starts[order], which[order], within[order]
    same = np.ones(len(starts) - 1, bool)
    for k in range(length):
        same &= joined[starts[1:] + k] == joined[starts[:-1] + k]
    content = np.append(0, np.cumsum(~same))
    order = np.lexsort((start[which] + within, version[which], document[which], content))
    repeats = order[1:][content[order[1:]] == content[order[:-1]]]
    yield from zip(which[repeats].tolist(), within[repeats].tolist())


def merged(stretches: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and adjoining stretches put together, in order."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted(stretches):
        if joined and start <= joined[-1][1]:
            joined[-1] = joined[-1][0], max(joined[-1][1], end)
        else:
            joined.append((start, end))
    return joined


def _version(text: Column) -> Column:
    """19 bits that tell apart texts that share an id."""
    return F.xxhash64(text).bitwiseAND(F.lit((1 << 19) - 1))


def common_substrings(texts: DataFrame) -> np.ndarray:
    """Hashes of the 32-byte strings that occur often in a sample of ``texts`` (``document``, ``version``, ``text``)."""
    pieces = F.filter(
        F.sequence(F.lit(0), F.floor(F.char_length("text") / PIECE).cast("int")),
        lambda i: F.pmod(F.xxhash64("document", "version", i), F.lit(SAMPLED)) == 0,
    )
    sample = texts.select(F.explode(F.transform(pieces, lambda i: F.substring("text", i * PIECE + 1, F.lit(PIECE)))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                data = [np.frombuffer(t.encode("utf-8", "surrogatepass"), np.uint8) for t in part.column(0).to_pylist()]
                hashes = [substring_hashes(d) for d in data if len(d) >= ANCHOR]
                distinct, times = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(times)], ["hash", "times"])

    often = sample.mapInArrow(count, "hash long, times long").groupBy("hash").agg(F.sum("times").alias("times"))
    return often.where(F.col("times") >= COMMON).select("hash").toArrow().column(0).to_numpy()


def remove_repeats(
    docs: DataFrame, *, length: int = 100, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Take out of every text the bytes that a repeated string of ``length`` bytes covers.

    A string is repeated where it also starts earlier: in a document with a
    smaller id, or before in the same one.  Strings are judged on the texts as
    they come and never cross documents.  Returns one row per input row:
    ``doc_id``, ``n_bytes`` (of the UTF-8 text), ``removed`` (start and end of
    each maximal removed run) and ``kept`` (the other bytes in order).

    * A null or empty text has no bytes; one shorter than ``length`` stays whole.
    * Ids are whole numbers.  Null ids come before all others.  Rows that repeat
      id and text are one document and get the same result.
    * An empty table gives an empty result.  Other columns are not read.
    * A task holds the distinct surroundings of one 32-byte string together;
      equal surroundings are passed over as they stream by.  Very common strings
      bring together only windows that consist of such strings throughout.
    * The texts are read once when called, to sample them for common strings;
      the sample has no influence on the result.
    """
    if not 2 * ANCHOR <= length < ANCHOR + 127:
        raise ValueError(f"length must be from {2 * ANCHOR} to {ANCHOR + 126}")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumns(
        {"document": F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))), "version": _version(F.col("text"))}
    )

    often = common_substrings(texts)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Anchors of each text; a window run's start, length, offset and text version share one number.

        Runs whose anchor repeats among the texts at hand are known to be shared:
        their number is inverted, and all but the first get a key of their own, so
        that no task has to gather the runs of a very common anchor.
        """
        common = common_table(often)
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                columns = [[np.zeros(0, np.int64)] for _ in range(3)]
                for document, version, text in zip(*(part.column(i).to_pylist() for i in range(3))):
                    for anchor, first, count, to_anchor in anchors(text.encode("utf-8", "surrogatepass"), length, common):
                        columns[0].append(anchor)
                        columns[1].append(np.full(len(anchor), document))
                        columns[2].append(first << 33 | count << 26 | to_anchor << 19 | version)
                anchor, document, run = (np.concatenate(c) for c in columns)
                _, first, which, times = np.unique(anchor, return_index=True, return_inverse=True, return_counts=True)
                later = first[which] != np.arange(len(anchor))
                anchor[later] ^= (document[later] * 0x9E3779B97F4A7C1 ^ run[later]) * 0x2545F4914F6CDD1D
                run = np.where(times[which] > 1, ~run, run)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (anchor, document, run)], ["anchor", "document", "run"])

    named = texts.select("document", "version", "text").mapInArrow(name, "anchor long, document long, run long")
    shared = (
        named.withColumn("times", F.count("*").over(Window.partitionBy("anchor")))
        .where("times > 1 or run < 0")
        .withColumn("run", F.greatest("run", F.bitwise_not("run")))
        .groupBy("document", (F.col("run").bitwiseAND(F.lit((1 << 19) - 1))).alias("version"))
        .agg(F.collect_set("run").alias("runs"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The text around each shared anchor: all windows that the anchor names.

        Of equal snippets in a batch only the first can be the corpus's first;
        the others are settled here and go on as stretches to remove.
        """
        from xxhash import xxh64_intdigest

        names = ["anchor", "snippet", "to_anchor", "document", "version", "start", "end"]
        for batch in batches:
            first: dict[bytes, tuple[int, int, int]] = {}
            offset: dict[bytes, int] = {}
            settled: dict[tuple[int, int], list[tuple[int, int]]] = {}
            for row in range(batch.num_rows):
                document, version, text, runs = (batch.column(i)[row] for i in range(1, 5))
                document, version, data = document.as_py(), version.as_py(), text.as_py().encode("utf-8", "surrogatepass")
                packed = np.sort(runs.values.to_numpy())
                starts, counts, to_anchors = packed >> 33, packed >> 26 & 127, packed >> 19 & 127
                for start, end, to_anchor in zip(
                    starts.tolist(), (starts + counts + length - 1).tolist(), to_anchors.tolist()
                ):
                    snippet, here = data[start:end], (document, version, start)
                    known = first.get(snippet)
                    if known is None or here < known:
                        first[snippet], offset[snippet] = here, to_anchor
                        here = known
                    if here is not None and here != first[snippet]:
                        settled.setdefault(here[:2], []).append((here[2], here[2] + end - start))
            keys = [xxh64_intdigest(s[o : o + ANCHOR]) for s, o in offset.items()]
            done = [(*of, *stretch) for of, stretches in settled.items() for stretch in merged(stretches)]
            where = np.array([*first.values()], np.int64).reshape(-1, 3)
            gone = np.array(done, np.int64).reshape(-1, 4)
            none = np.zeros(len(gone), np.int64)
            columns = [
                pa.array(np.concatenate([np.array(keys, np.uint64).view(np.int64), gone[:, 0]])),
                pa.array([*first, *[None] * len(gone)], pa.binary()),
                pa.array(np.concatenate([np.array([*offset.values()], np.int64), none])),
                *(pa.array(np.concatenate([where[:, i], gone[:, i]])) for i in range(3)),
                pa.array(np.concatenate([np.zeros(len(where), np.int64), gone[:, 3]])),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)

    # Both joins read the same columns of the texts, so Spark shuffles these once.
    snippets = (
        texts.join(shared, ["document", "version"])
        .select("doc_id", "document", "version", "text", "runs")
        .mapInArrow(
            cut, "anchor long, snippet binary, to_anchor long, document long, version long, start long, end long"
        )
        .repartition("anchor")
        .sortWithinPartitions("anchor", "snippet", "document", "version", "start")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Runs of repeated windows, as stretches of bytes to remove."""
        waiting: list[tuple] = []  # distinct snippets of whole anchors
        group: list[tuple] = []  # distinct snippets of the anchor at hand
        held, at_hand, found = 0, None, []

        def search() -> None:
            runs: dict[int, list[int]] = {}
            for i, start in repeated_starts(waiting, length):
                runs.setdefault(i, []).append(start)
            for i, starts in runs.items():
                document, version, begin = waiting[i][2]
                starts = np.sort(np.array(starts))
                breaks = np.flatnonzero(np.diff(starts) > length)
                for a, b in zip(starts[np.append(0, breaks + 1)].tolist(), starts[np.append(breaks, -1)].tolist()):
                    found.append((document, version, begin + a, begin + b + length))

        def rows() -> pa.RecordBatch:
            columns = list(zip(*found)) or [()] * 4
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["document", "version", "start", "end"])

        for batch in batches:
            for anchor, snippet, to_anchor, *occurrence, end in zip(*(c.to_pylist() for c in batch.columns)):
                if snippet is None:
                    found.append((*occurrence, end))
                    continue
                if anchor != at_hand:
                    if len(group) > 1:
                        waiting += group
                        held += sum(len(s[0]) for s in group)
                    group, at_hand = [], anchor
                    if held >= BATCH_BYTES:
                        search()
                        waiting, held = [], 0
                if not group or group[-1][0] != snippet:
                    group.append((snippet, to_anchor, tuple(occurrence)))
                elif group[-1][2] != tuple(occurrence):
                    found.append((*occurrence[:2], occurrence[2], occurrence[2] + len(snippet)))
            yield rows()
        waiting += group if len(group) > 1 else []
        if waiting:
            search()
        yield rows()

    removed = (
        snippets.mapInArrow(compare, "document long, version long, start long, end long")
        .groupBy("document", "version")
        .agg(F.collect_list(F.struct("start", "end")).alias("stretches"))
    )
    id_type = docs.schema[id_col].dataType.simpleString()

    def take_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                sizes, runs, kept = [], [], []
                for text, stretches in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
                    data, gone = text.encode("utf-8", "surrogatepass"), merged((x["start"], x["end"]) for x in stretches or ())
                    edges = [0, *chain.from_iterable(gone), len(data)]
                    sizes.append(len(data))
                    runs.append([{"start": a, "end": b} for a, b in gone])
                    kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                columns = [part.column(0), pa.array(sizes, pa.int64()), pa.array(runs, kind), pa.array(kept, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "removed", "kept"])

    return (
        texts.join(removed, ["document", "version"], "left")
        .select("doc_id", "text", "stretches")
        .mapInArrow(take_out, f"doc_id {id_type}, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")
    )
