"""Language and toxicity: learned models on made-up texts."""

import random

import numpy as np
import pytest

from bandscope.llm import language, toxicity


def made_up(letters, n, rng):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


def test_languages_are_told_apart(make_docs, odd_rows):
    rng = random.Random(1)
    alphabets = {"xa": "abcdeé", "xb": "defghi", "xc": "ijklmn"}
    rows = [(i, made_up(alphabets[k], 60, rng), k, None) for i, k in enumerate(list(alphabets) * 30)]
    filters = language.fit(make_docs(rows[:60]))
    found = {r.doc_id: r for r in language.identify(make_docs(rows[60:]), filters).collect()}
    assert all(found[i].lang_pred == k and 0 < found[i].score <= 1 for i, _, k, _ in rows[60:])
    odd = [(r.doc_id, r.lang_pred) for r in language.identify(make_docs(odd_rows), filters).collect()]
    assert len(odd) == len(odd_rows)
    assert all(lang == "und" for i, lang in odd if i in (1, 2, 3))
    assert language.identify(make_docs([]), filters).count() == 0


def test_filters_hold_every_gram_and_few_others():
    rng = np.random.default_rng(2)
    grams = {f"l{i:02}": rng.integers(0, 2**63, 500).astype(np.uint64) for i in range(70)}  # over 64 languages
    filters = language.Filters.build(grams)
    for i in (0, 63, 64, 69):
        held = filters.held(grams[f"l{i:02}"])
        assert held[i] == 500 and np.delete(held, i).max() < 50


def test_no_labels_at_all(make_docs):
    filters = language.fit(make_docs([(1, "text")]))
    assert language.identify(make_docs([(1, "text")]), filters).first().lang_pred == "und"


def best_segments(scores):
    """Maximal scoring segments by their definition: the best one first, then those on either side."""
    best = None
    for a in range(len(scores)):
        for b in range(a + 1, len(scores) + 1):
            total = sum(scores[a:b])
            if total > 0 and (best is None or (total, a - b) > (best[2], best[0] - best[1])):
                best = a, b, total
    if best is None:
        return []
    a, b, _ = best
    right = [(x + b, y + b, s) for x, y, s in best_segments(scores[b:])]
    return best_segments(scores[:a]) + [best] + right


def test_segments_match_their_definition():
    rng = random.Random(3)
    for _ in range(300):
        scores = [rng.choice([-7.1, -3.3, -1.2, 1.7, 2.9, 5.3]) for _ in range(rng.randint(0, 12))]
        assert toxicity.segments(np.array(scores)) == [(a, b, pytest.approx(s)) for a, b, s in best_segments(scores)]


@pytest.fixture(scope="module")
def toxic_texts():
    """Made-up texts; every third holds a few of two invented insults."""
    rng = random.Random(4)
    rows = []
    for i in range(600):
        words = made_up("aeioulnrst", 40, rng).split()
        if i % 3 == 0:
            for _ in range(4):
                words.insert(rng.randrange(15, 25), rng.choice(["zonkhead", "grubwit"]))
        rows.append((i, " ".join(words)))
    return rows


def test_toxicity_on_held_out_texts(spark, make_docs, odd_rows, toxic_texts):
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i, _ in toxic_texts], "doc_id long, toxic int")
    model = toxicity.fit(make_docs(toxic_texts[:450]), labels)
    held_out = make_docs(toxic_texts[450:])
    found = toxicity.score(held_out, model).collect()
    right = [(r.score >= 0.5) == (r.doc_id % 3 == 0) for r in found]
    assert sum(right) >= 0.95 * len(found) and all(0 <= r.score <= 1 for r in found)
    left = toxicity.drop_toxic(held_out, model)
    assert left.columns == held_out.columns
    assert {r.doc_id for r in left.collect()} == {r.doc_id for r in found if r.score < 0.5}
    odd = toxicity.score(make_docs(odd_rows), model).collect()
    assert len(odd) == len(odd_rows) and all(not r.passages and r.score < 0.5 for r in odd if r.doc_id in (1, 2, 3))
    assert toxicity.score(make_docs([]), model).count() == 0


def test_toxicity_without_labels(spark, make_docs):
    model = toxicity.fit(make_docs([(1, "text")]), spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score(make_docs([(1, "text")]), model).first().score < 0.5
