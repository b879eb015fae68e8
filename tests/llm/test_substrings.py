import random
from collections import Counter

import numpy as np
import pytest

from bandscope.llm import substrings
from bandscope.llm.substrings import remove_repeats, suffix_array


def by_definition(rows, length):
    """Kept bytes and removed runs of each document, from a set of all earlier strings."""
    seen, found = set(), {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for k in range(len(data) - length + 1):
            if data[k : k + length] in seen:
                covered[k : k + length] = b"\1" * length
            seen.add(data[k : k + length])
        runs = sum(c and (k == 0 or not covered[k - 1]) for k, c in enumerate(covered))
        found[i] = len(data), runs, bytes(b for b, c in zip(data, covered) if not c)
    return found


def test_suffix_array():
    random.seed(1)
    for _ in range(2000):
        text = [random.randint(0, random.randint(1, 4)) for _ in range(random.randint(0, 25))]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("length", [64, 100])
def test_matches_the_definition(make_docs, length):
    random.seed(2)
    passages = ["".join(random.choices("abcé  ", k=random.randint(40, 400))) for _ in range(12)]
    rows = []
    for i in range(60):
        parts = random.choices(passages, k=random.randint(0, 4)) + ["".join(random.choices("xyz ", k=90))]
        random.shuffle(parts)
        rows.append((i, "".join(parts)))
    rows += [(60, "again and " * 400), (61, "n and again" * 30), (62, None), (63, ""), (64, "x" * length), (65, "x" * 5000)]
    rows += [(66, rows[3][1]), (67, rows[3][1])]
    found = remove_repeats(make_docs(rows).repartition(5), length=length).collect()
    assert {r.doc_id: (r.n_bytes, len(r.removed), bytes(r.kept)) for r in found} == by_definition(rows, length)


def test_a_common_line_is_spread_over_anchors(make_docs, monkeypatch):
    random.seed(3)
    line = "Licensed to all readers under the terms of the owner."
    sides = [["".join(random.choices("abcdefgh ", k=120)) for _ in range(2)] for _ in range(400)]
    rows = [(i, a + line + b) for i, (a, b) in enumerate(sides)] + [(400, sides[7][0] + line + sides[8][1])]
    monkeypatch.setattr(substrings, "SAMPLED", 1)
    found = []
    search = substrings.common_substrings
    monkeypatch.setattr(substrings, "common_substrings", lambda texts: found.append(search(texts)) or found[0])
    result = {r.doc_id: (r.n_bytes, len(r.removed), bytes(r.kept)) for r in remove_repeats(make_docs(rows)).collect()}
    assert result == by_definition(rows, 100)

    def largest(common):
        named = Counter(a for _, t in rows for found in substrings.anchors(t.encode(), 100, common) for a in found[0].tolist())
        return max(named.values())

    assert len(found[0]) >= len(line) - substrings.ANCHOR + 1
    assert largest(None) > 300 and largest(substrings.common_table(np.array(found[0]))) < 2 * substrings.COMMON


def test_odd_rows(make_docs, odd_rows):
    twice = "A passage that is longer than one hundred bytes and that stands in two rows of the same table, twice over."
    found = remove_repeats(make_docs([*odd_rows, (8, twice), (8, twice), (9, twice)])).collect()
    assert len(found) == len(odd_rows) + 3
    assert sorted(len(r.kept) for r in found if r.doc_id in (8, 9)) == [0, len(twice), len(twice)]
    assert remove_repeats(make_docs([])).count() == 0
