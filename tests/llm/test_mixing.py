import itertools
import random
from collections import defaultdict

import pytest

from bandscope.llm.mixing import draw_mix, fit_budget, mix


def test_budgets_are_met_exactly_where_a_choice_can():
    random.seed(4)
    for _ in range(200):
        lengths = random.sample(range(1, 40), random.randint(1, 5))
        counts = [random.randint(1, 3) for _ in lengths]
        budget = random.randint(0, 60)
        taken = fit_budget(lengths, counts, budget)
        words = sum(n * t for n, t in zip(lengths, taken))
        assert all(0 <= t <= c for t, c in zip(taken, counts))
        choices = itertools.product(*(range(c + 1) for c in counts))
        best = max(s for s in (sum(n * t for n, t in zip(lengths, x)) for x in choices) if s <= budget)
        assert words <= budget and (words == best if budget <= 4 * max(lengths) else best - words <= max(lengths))


def test_targets_and_words_taken(make_docs):
    # Sources a, b, c and null weigh 3, 1, 2 and 3.  All have 60 words; 360 wanted.
    rows = [(100 * s + i, "w " * (i % 3 + 1), None, name) for s, name in enumerate(["a", "b", "c", None]) for i in range(30)]
    found = mix(make_docs(rows)).collect()
    source = {r[0]: r[3] for r in rows}
    taken, target = defaultdict(int), {}
    for r in found:
        assert r.taken == r.copies * r["size"] and 0 <= r.copies <= 2 and r.source_size == 60
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    # By weight 120, 40, 80 and 120: none is above twice its source.
    assert target == pytest.approx({"a": 120, "b": 40, "c": 80, None: 120})
    assert taken == {"a": 120, "b": 40, "c": 80, None: 120}
    assert sorted(map(tuple, found)) == sorted(map(tuple, mix(make_docs(rows[::-1])).collect()))


def test_excess_of_a_small_source_goes_to_the_others(make_docs):
    rows = [(1, "w " * 10, None, "a"), *((i, "w " * 5, None, "b") for i in range(2, 22))]
    target = {r.source_size: r.target for r in mix(make_docs(rows)).collect()}
    assert target == pytest.approx({10: 20, 100: 145})


def test_odd_rows(make_docs, odd_rows):
    docs = make_docs(odd_rows)
    found = mix(docs).collect()
    assert len(found) == len(odd_rows)
    assert {r.doc_id: r["size"] for r in found}[1] == 0
    drawn = draw_mix(docs)
    assert drawn.columns == docs.columns and drawn.count() > 0


def test_rows_without_an_id_are_drawn(make_docs):
    rows = [(None if i % 2 else i, f"Text {i} " + "word " * (i % 7), None, "ab"[i % 3 == 0]) for i in range(60)]
    docs = make_docs(rows)
    wanted = sum(r.taken for r in mix(docs).collect())
    drawn = draw_mix(docs).collect()
    assert any(r.doc_id is None for r in drawn)
    assert sum(len(r.text.split()) for r in drawn) == wanted


def test_empty_table(make_docs):
    assert mix(make_docs([])).count() == 0
