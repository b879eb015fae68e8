"""Near-duplicate groups by a binary-trie self-join of SimHash fingerprints.

Two 64-bit fingerprints that differ in at most ``max_bits`` bits agree on one
of ``max_bits + 1`` equal stretches of bits.  So the join runs once per
stretch: fingerprints are rotated until it leads, and those that share it form
one binary trie.  The trie is joined with itself by walking pairs of nodes
together, adding a differing bit whenever the pair turns different ways, and
dropping the pair once it has more than ``max_bits``.  A trie is a sorted
array, a node a range of it, and all pairs of one level are advanced at once.

Equal fingerprints are one entry throughout, a task passes on a spanning set of
links instead of all pairs, and large tries are split into blocks that meet in
separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandscope.llm.components import connected_components
from bandscope.llm.frames import materialize

#: Fingerprints of one trie that a task holds at most; larger tries are joined block by block.
BLOCK_ROWS = 50_000
#: Node pairs advanced at once.
PAIRS_AT_ONCE = 2_000_000


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Majority of the XXH64 bits (seed 42) of a text's word shingles, A-Z lower-cased; 0 without words."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    last = max(1, len(words) - shingle_words + 1)
    spans = zip(starts[:last].tolist(), ends[-last:].tolist())
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], 42) for a, b in spans), "<u8", last)
    ones = np.zeros(64, np.int64)
    for i in range(0, last, 65_536):
        bits = np.unpackbits(hashes[i : i + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view("<u8")[0])


def merge_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``label`` (each entry's group, named by its first member) after joining the groups of ``a`` and ``b``."""
    while (apart := label[a] != label[b]).any():
        a, b = a[apart], b[apart]
        np.minimum.at(label, np.maximum(label[a], label[b]), np.minimum(label[a], label[b]))
        while not np.array_equal(label, further := label[label]):
            label = further
    return label


def trie_links(keys: np.ndarray, tries: np.ndarray, max_bits: int) -> np.ndarray:
    """Join sorted tries; for each key the first key of the group that links connect it to.

    ``tries`` has a row (start, end, start, end) for each pair of key ranges to
    join; a range joined with itself yields each pair once.
    """
    label = np.arange(len(keys))
    ones: dict[int, np.ndarray] = {}
    work = [(0, np.column_stack([tries, np.zeros(len(tries), np.int64)]))]
    while work:
        level, pairs = work.pop()
        if len(pairs) > PAIRS_AT_ONCE:
            half = len(pairs) // 2
            work += [(level, pairs[:half]), (level, pairs[half:])]
            continue
        single = (pairs[:, 1] - pairs[:, 0] == 1) & (pairs[:, 3] - pairs[:, 2] == 1)
        a, b = pairs[single, 0], pairs[single, 2]
        near = np.bitwise_count(keys[a] ^ keys[b]) <= max_bits
        label = merge_labels(label, a[near], b[near])
        start, end, other_start, other_end, differing = pairs[~single].T
        if not len(start):
            continue
        if level not in ones:
            bit = (keys >> np.uint64(63 - level)) & np.uint64(1)
            ones[level] = np.append(0, np.cumsum(bit.astype(np.int64)))
        turn = end - (ones[level][end] - ones[level][start])
        other_turn = other_end - (ones[level][other_end] - ones[level][other_start])
        same = start == other_start
        children = [
            (start, turn, other_start, other_turn, differing, True),
            (turn, end, other_turn, other_end, differing, True),
            (start, turn, other_turn, other_end, differing + 1, True),
            (turn, end, other_start, other_turn, differing + 1, ~same),
        ]
        kept = []
        for a, b, c, d, e, wanted in children:
            alive = (a < b) & (c < d) & (e <= max_bits) & wanted & ~((a == c) & (b - a == 1))
            kept.append(np.column_stack([a, b, c, d, e])[alive])
        if len(pairs := np.concatenate(kept)):
            work.append((level + 1, pairs))
    return label


def near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_bits: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    content_col: str | None = None,
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` differing bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits),
    ``component_id``, the smallest id its group reaches, and, if given,
    ``content_col``, a number that tells apart rows that share an id.

    * A text with fewer than ``shingle_words`` words is one shingle; a null text
      or one without words has fingerprint zero, which links like any other.
    * Rows that repeat an id are rows of their own.  A null id never names a
      group; a group of null ids alone has a null ``component_id``.
    * An empty table gives an empty result.  Other columns are not read.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            columns = [batch.column(0), *batch.columns[2:], pa.array(found.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *content, "print"])

    content = [content_col] if content_col else []
    narrow = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), *content)
    types = f"doc_id {id_type}, {f'{content_col} long, ' if content else ''}print long"
    printed = materialize(narrow.mapInArrow(prints, types), "fingerprints")
    # Fingerprints are the nodes, so documents that share an id stay apart.
    nodes = materialize(printed.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    components = connected_components(_links(nodes.select("print", F.col("print").alias("node")), max_bits))
    linked = components.join(nodes, F.col("node") == F.col("print")).select("print", "component", "first_id")
    names = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = linked.join(names, "component").select("print", "component_id")
    grouped = nodes.join(linked.withColumn("linked", F.lit(True)), "print", "left").select(
        "print", F.when(F.col("linked"), F.col("component_id")).otherwise(F.col("first_id")).alias("component_id")
    )
    return printed.join(grouped, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id", *content
    )


def _links(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Pairs of nodes (``a``, ``b``) that connect all fingerprints within ``max_bits`` of each other."""
    stretches = max_bits + 1
    edges = [64 * i // stretches for i in range(stretches + 1)]
    turned = F.array(
        *(
            F.struct(
                F.lit(i).alias("stretch"),
                (
                    F.shiftleft("print", edges[i]).bitwiseOR(F.shiftrightunsigned("print", 64 - edges[i]))
                    if i
                    else F.col("print")
                ).alias("key"),
                F.lit(edges[i + 1] - edges[i]).alias("width"),
            )
            for i in range(stretches)
        )
    )
    keyed = nodes.select("node", F.explode(turned).alias("t")).select(
        "node", "t.stretch", "t.key", F.expr("shiftrightunsigned(t.key, 64 - t.width)").alias("lead")
    )
    large = (
        keyed.groupBy("stretch", "lead")
        .count()
        .where(F.col("count") > BLOCK_ROWS)
        .select("stretch", "lead", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks"))
    )
    # A trie of several blocks: each row meets every block, the pair of blocks named smaller first.
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (
        keyed.join(large, ["stretch", "lead"], "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "node",
            "key",
            "stretch",
            "lead",
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
            (F.col("block") > F.col("other")).cast("int").alias("side"),
        )
    )
    group = ["stretch", "lead", "low", "high"]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Join whole tries at a time; rows arrive sorted by trie, side and key."""
        held: list[np.ndarray] = []

        def links(rows: np.ndarray) -> pa.RecordBatch:
            keys, node = rows[:, 1].view(np.uint64), rows[:, 0]
            cut = np.flatnonzero((rows[1:, 2:] != rows[:-1, 2:]).any(axis=1)) + 1
            starts, ends = np.append(0, cut), np.append(cut, len(rows))
            trie, side = rows[starts, 2:6], rows[starts, 6]
            alone = trie[:, 2] == trie[:, 3]
            pairs = [np.column_stack([starts, ends, starts, ends])[alone & (ends - starts > 1)]]
            first = np.flatnonzero((side[:-1] == 0) & (side[1:] == 1) & (trie[:-1] == trie[1:]).all(axis=1))
            pairs.append(np.column_stack([starts[first], ends[first], starts[first + 1], ends[first + 1]]))
            label = trie_links(np.ascontiguousarray(keys), np.concatenate(pairs), max_bits)
            tied = label != np.arange(len(label))
            return pa.RecordBatch.from_arrays([pa.array(node[tied]), pa.array(node[label[tied]])], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns]))
            if sum(map(len, held)) >= 4 * BLOCK_ROWS:
                rows = np.concatenate(held)
                open_trie = (rows[:, 2:6] == rows[-1, 2:6]).all(axis=1)
                whole = int(np.flatnonzero(~open_trie)[-1]) + 1 if not open_trie.all() else 0
                if whole:
                    yield links(rows[:whole])
                held = [rows[whole:]]
        if held:
            yield links(np.concatenate(held))

    return (
        dealt.repartition(*group)
        .sortWithinPartitions(*group, "side", F.col("key") < 0, "key")
        .select("node", "key", *group, "side")
        .mapInArrow(join, "a long, b long")
    )


def drop_near_copies(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group left: the one with the smallest id.

    Rows with a null id stay, since nothing can name them.  Rows are matched to
    their groups by id and text, so different texts of one id are judged apart.
    """
    keyed = docs.withColumn("_content", F.xxhash64(text_col))
    grouped = near_duplicates(keyed, id_col=id_col, text_col=text_col, content_col="_content")
    dropped = grouped.where("doc_id != component_id").select(
        F.col("doc_id").alias("_dropped_id"), F.col("_content").alias("_dropped_content")
    )
    same = (F.col(id_col) == F.col("_dropped_id")) & (F.col("_content") == F.col("_dropped_content"))
    return keyed.join(dropped, same, "left_anti").drop("_content")
