"""Token sequences of near-equal length by multiway differencing.

Documents are tokenized and cut into pieces; pieces that fill a sequence alone
are one, and the rest is packed block by block.  A block is split into windows
with the Karmarkar-Karp differencing method: every piece starts as a partition
of its own, and the two partitions with the largest imbalance are merged, the
heaviest window of one with the lightest of the other, until one is left.  Its
windows are nearly equal, so the number of windows can start at the smallest
that could hold the block; it rises while any window is over capacity.

Blocks are formed within each task as documents stream by: nothing is
shuffled, and a task holds one batch of documents and one block of pieces.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pieces longer than this are cut further before they are balanced.
PIECE_TOKENS = 512
#: Pieces balanced together.
BLOCK_PIECES = 512

#: How byte-level BPE splits text before it merges.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PACKED = (
    "doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


def difference(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window (0 to ``windows`` - 1) of each piece, by multiway differencing."""
    count = len(sizes)
    joined_to = np.arange(count)
    heap = []
    for i, size in enumerate(sizes.tolist()):
        loads = np.zeros(windows, np.int64)
        first = np.full(windows, -1)
        loads[0], first[0] = size, i
        heap.append((-size, i, loads, first))
    heapq.heapify(heap)
    serial = count
    while len(heap) > 1:
        _, _, loads, first = heapq.heappop(heap)
        _, _, other_loads, other_first = heapq.heappop(heap)
        loads, other_first = loads + other_loads[::-1], other_first[::-1]
        both = (first >= 0) & (other_first >= 0)
        joined_to[other_first[both]] = first[both]
        first = np.where(first >= 0, first, other_first)
        order = np.argsort(-loads, kind="stable")
        loads, first = loads[order] - loads[order[-1]], first[order]
        heapq.heappush(heap, (-int(loads[0]), serial, loads, first))
        serial += 1
    while not np.array_equal(joined_to, further := joined_to[joined_to]):
        joined_to = further
    return np.unique(joined_to, return_inverse=True)[1]


def balance(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """A window for each piece, none over ``capacity``, with as few windows as differencing manages."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window = difference(sizes, windows)
        most = np.bincount(window, weights=sizes).max()
        if most <= capacity:
            return window
        windows += max(1, int(windows * (most / capacity - 1) / 4))


def _byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write bytes with.

    Printable Latin-1 characters stand for themselves and the other bytes, in
    order, for the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def encoder(tokenizer_json: str) -> Callable[[str], np.ndarray]:
    """Text to ids, as unsigned 32-bit numbers, by a byte-level BPE tokenizer file.

    The vocabulary runs in tiktoken, which gives the ids that the tokenizers
    library gives for the same file, three times faster.  It gives up on texts
    with a million white-space characters in a row; those go to that library.
    """
    import tiktoken
    from tokenizers import Tokenizer

    content, letters = json.loads(tokenizer_json), _byte_letters()
    special = {t["content"]: t["id"] for t in content.get("added_tokens", ())}
    ranks = {
        bytes(letters[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special
    }
    encoding = tiktoken.Encoding("bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


def pack(
    docs: DataFrame,
    tokenizer_json: str,
    *,
    capacity: int = 2048,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack every document's tokens into sequences of at most ``capacity`` tokens.

    ``tokenizer_json`` is the content of a byte-level BPE tokenizer file.  A
    document is its ids followed by ``end_id``.  Returns one row per piece:
    ``doc_id``, ``start`` (the document's ids before it), ``length``, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` within the sequence, which has no gaps.

    * A null or empty text is the end id alone.  Long documents are cut, never
      shortened.  Rows that repeat an id are packed as documents of their own;
      a null id stays null.
    * An empty table gives an empty result.  Other columns are not read.
    * The same input files split the same way give the same sequences.
    """
    schema = PACKED.format(id_type=docs.schema[id_col].dataType.simpleString())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_json)
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        next_sequence = TaskContext.get().partitionId() << 33
        waiting: list[tuple] = []  # doc_id, start, ids, doc_tokens
        id_type = None

        def rows(placed: list[tuple]) -> pa.RecordBatch:
            ids, starts, pieces, totals, sequences, offsets = zip(*placed)
            columns = [
                pa.array(ids, id_type),
                pa.array(starts, pa.int64()),
                pa.array([len(p) for p in pieces], pa.int64()),
                pa.array([p.tobytes() for p in pieces], pa.binary()),
                pa.array(totals, pa.int64()),
                pa.array(sequences, pa.int64()),
                pa.array(offsets, pa.int64()),
            ]
            return pa.RecordBatch.from_arrays(columns, names)

        def packed(pieces: list[tuple]) -> Iterator[tuple]:
            nonlocal next_sequence
            window = balance(np.array([len(p[2]) for p in pieces]), capacity)
            filled = [0] * (int(window.max()) + 1)
            for piece, w in zip(pieces, window.tolist()):
                yield (*piece, next_sequence + w, filled[w])
                filled[w] += len(piece[2])
            next_sequence += len(filled)

        for batch in batches:
            id_type = batch.schema.field(0).type
            for part in (batch.slice(i, 1024) for i in range(0, batch.num_rows, 1024)):
                placed = []
                keys, texts = part.column(0).to_pylist(), part.column(1).to_pylist()
                for key, text in zip(keys, texts):
                    ids = np.append(encode(text), np.uint32(end_id)).astype("<u4", copy=False)
                    whole = len(ids) - len(ids) % capacity
                    for start in range(0, whole, capacity):
                        placed.append((key, start, ids[start : start + capacity], len(ids), next_sequence, 0))
                        next_sequence += 1
                    for start in range(whole, len(ids), min(PIECE_TOKENS, capacity)):
                        waiting.append((key, start, ids[start : start + min(PIECE_TOKENS, capacity)], len(ids)))
                while len(waiting) >= BLOCK_PIECES:
                    placed += packed(waiting[:BLOCK_PIECES])
                    waiting = waiting[BLOCK_PIECES:]
                if placed:
                    yield rows(placed)
        if waiting:
            yield rows(list(packed(waiting)))

    narrow = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")))
    return narrow.toDF("doc_id", "text").mapInArrow(run, schema)
