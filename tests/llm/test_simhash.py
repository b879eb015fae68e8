import random

import numpy as np
import xxhash

from bandscope.llm import simhash
from bandscope.llm.components import connected_components
from bandscope.llm.simhash import drop_near_copies, fingerprint, merge_labels, near_duplicates, trie_links


def slow_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text).replace("\n", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_pairs(prints):
    """Smallest id reachable, from all pairs."""
    ids = sorted(prints)
    reach = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and reach[a] != reach[b]:
                    reach[a] = reach[b] = min(reach[a], reach[b])
                    changed = True
    return reach


def test_fingerprint():
    for text in ["", " \n ", "One", "One TWO", "É One two three four one two three", "a b c " * 50]:
        assert fingerprint(text) == slow_fingerprint(text)


def test_trie_join_matches_all_pairs():
    rng = np.random.default_rng(3)
    keys = [int(x) for x in rng.integers(0, 2**63, 40)]
    keys = np.unique(np.array([k ^ sum(1 << int(b) for b in set(rng.integers(0, 64, n))) for k in keys for n in range(5)], np.uint64))
    a, b = np.nonzero(np.bitwise_count(keys[:, None] ^ keys[None]) <= 3)
    expected = merge_labels(np.arange(len(keys)), a, b)
    assert np.array_equal(trie_links(keys, np.array([[0, len(keys), 0, len(keys)]]), 3), expected)


def test_groups_match_all_pairs(make_docs, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 5)  # so that tries are joined in blocks
    random.seed(5)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for start in range(0, 120, 4):
        text = random.choices(words, k=200)
        for i in range(4):
            changed = list(text)
            for _ in range(i):
                changed[random.randrange(200)] = "changed"
            rows.append((start + i, " ".join(changed)))
    found = {r.doc_id: r for r in near_duplicates(make_docs(rows)).collect()}
    prints = {i: slow_fingerprint(t) for i, t in rows}
    assert {i: int(r.fingerprint, 16) for i, r in found.items()} == prints
    assert {i: r.component_id for i, r in found.items()} == groups_by_pairs(prints)
    assert len({r.component_id for r in found.values()}) < len(rows)


def test_odd_rows(make_docs, odd_rows):
    docs = make_docs(odd_rows)
    found = near_duplicates(docs).collect()
    assert len(found) == len(odd_rows)
    groups = {r.doc_id: (r.fingerprint, r.component_id) for r in found}
    assert groups[1] == groups[2] == groups[3] == ("0" * 16, 1)
    assert groups[6][1] == 5 and groups[7][1] == 7
    left = drop_near_copies(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id for r in left.collect()), key=str) == [1, 4, 5, 7, 7, None]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 101), (5, 5)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, 100: 100, 101: 100}


def test_empty_table(make_docs):
    assert near_duplicates(make_docs([])).count() == 0


def test_null_and_repeated_ids_link_by_their_texts(make_docs):
    from bandscope.llm.simhash import drop_near_copies

    first, second = "one two three four five six", "entirely other words stand in this text"
    rows = [(None, first), (5, first), (5, second), (3, second), (8, "nothing like the rest of them at all")]
    found = {(r.doc_id, r.component_id) for r in near_duplicates(make_docs(rows)).collect()}
    assert found == {(None, 5), (5, 5), (5, 3), (3, 3), (8, 8)}
    kept = {(r.doc_id, r.text) for r in drop_near_copies(make_docs(rows)).collect()}
    assert kept == {(None, first), (5, first), (3, second), (8, rows[-1][1])}
    assert {r.component_id for r in near_duplicates(make_docs([(None, first), (None, first)])).collect()} == {None}
