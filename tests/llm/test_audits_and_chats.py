"""Source divergence, the filter audit and chat formatting against plain Python and reference SQL."""

from __future__ import annotations

import hashlib
import itertools
import re
from collections import Counter, defaultdict
from fractions import Fraction

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bandscope.llm import chat_format, divergence, filter_audit, queries
from bandscope.llm.divergence_sql import SOURCE_DIVERGENCE_SQL
from bandscope.llm.filter_audit_sql import FILTER_AUDIT_SQL
from bandscope.sources.tables import table_path
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def text_tables(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in ("documents", "labels"):
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{table_path(base, name)}'")
    return con


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_divergence_matches_reference_sql(spark, dataset):
    base = data_dir(dataset)
    assert_same_rows(queries.source_divergence(spark, base), text_tables(base).sql(SOURCE_DIVERGENCE_SQL).df())


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_filter_audit_matches_reference_sql(spark, dataset):
    base = data_dir(dataset)
    assert_same_rows(queries.filter_overlap(spark, base), text_tables(base).sql(FILTER_AUDIT_SQL).df())


def diverge_plainly(rows, least_docs=3, most_terms=200):
    """The definition, term by term."""
    counts, holders, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        found = re.findall(r"[a-z\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang, source].update(found)
        holders[lang].update(set(found))
        sources[lang].add(source)
    result = set()
    for lang, names in sources.items():
        kept = [t for t, n in holders[lang].items() if n >= least_docs]
        whole = sum((counts[lang, s] for s in names), Counter())

        def shares(count):
            size = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // size for t in kept}

        p = {s: shares(counts[lang, s]) for s in names}
        q = shares(whole)
        for s in names:
            pairs = [(sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in names - {s}]
            terms = [((p[s][t] - q[t]) ** 2 // q[t], t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                ranked = sorted(found, key=lambda v: (-v[0], v[1].encode()))
                for rank, (value, item) in enumerate(ranked, 1):
                    if part == "pair" or rank <= most_terms:
                        result.add((lang, s, part, item, value, rank))
    return result


def test_divergence_by_definition(make_docs, odd_rows, monkeypatch):
    rows = [(r[0], r[1], None, None) for r in odd_rows]
    words = ["Alpha", "beta", "ÉCOLE", "école", "gamma-ray", "x1y", "漢字", "\U0001f600"]
    rows += [(i, " ".join(words[j % 8] for j in range(i % 11)), "en", f"s{i % 3}") for i in range(40)]
    rows += [(50, "lone", "fr", "s0"), (51, "", "fr", "s1"), (52, None, "de", "s1")]
    expected = diverge_plainly(rows)
    assert {tuple(r) for r in divergence.diverge(make_docs(rows)).collect()} == expected
    monkeypatch.setattr(divergence, "BLOCK_CELLS", 8)
    monkeypatch.setattr(divergence, "GATHERED_TERMS", 3)
    monkeypatch.setattr(divergence, "CHUNK", 5)
    found = [tuple(r) for r in divergence.diverge(make_docs(rows).repartition(5)).collect()]
    assert set(found) == expected and len(found) == len(expected)


def test_divergence_of_nothing(make_docs):
    assert divergence.diverge(make_docs([])).collect() == []


@settings(max_examples=50, deadline=None)
@given(st.integers(0, 10**15), st.integers(0, 10**15), st.integers(1, 10**9))
def test_share_is_exact(count, others, vocabulary):
    total = count + others
    assert divergence.share(count, total, vocabulary) == 1 + 10**9 * (count + 1) // (total + vocabulary)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(0, 1000), min_size=16, max_size=16))
def test_shapley_values_by_all_orders(failing):
    """Four players: the fitted shares are the mean of what each removes over all orders."""
    removed = [sum(n for fails, n in enumerate(failing) if fails & coalition) for coalition in range(16)]
    shares = [Fraction(0)] * 4
    for order in itertools.permutations(range(4)):
        before = 0
        for i in order:
            shares[i] += Fraction(removed[before | 1 << i] - removed[before], 24)
            before |= 1 << i
    assert filter_audit.shapley_values(removed) == shares


def test_filter_audit_on_odd_rows(spark, make_docs, odd_rows):
    labels = spark.createDataFrame([(5, 1, 0), (5, 0, 1), (6, None, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(make_docs(odd_rows), labels).where("filter_order = 'EABCD'").orderBy("step").collect()
    # Copies: the empty text of id 2 and the second short text; both rows of id 7 pass.
    assert [(r.step, r.kept, r.removed) for r in found] == [(1, 7, 2), (2, 1, 6), (3, 0, 1), (4, 0, 0), (5, 0, 0)]
    assert (found[0].good_lost, found[0].toxic_lost, found[1].good_lost, found[1].toxic_lost) == (0, 1, 1, 1)
    assert filter_audit.audit_filters(make_docs([]), labels).collect() == []


def test_long_texts_are_judged_whole(monkeypatch):
    text = ("word " * 150 + "x" * 40 + " other" * 60).encode()
    whole = filter_audit.failed_filters(text)
    monkeypatch.setattr(filter_audit, "CHUNK", 7)
    assert filter_audit.failed_filters(text) == whole == 0b0010


# The chat turns below are made up for these tests.
TALK = [("user", "Hi </s>"), ("assistant", "[INST] <\\s> hello"), ("user", ""), ("assistant", "bye")]


def test_layouts_give_the_same_turns(spark):
    single = [(1, i, role, text) for i, (role, text) in enumerate(TALK)]
    messages = "conv_id long, messages array<struct<role:string,content:string,weight:int>>, text string"
    shared = "conv_id long, conversations array<struct<`from`:string,value:string>>"
    speakers = {"user": "human", "assistant": "gpt"}
    tables = [
        spark.createDataFrame(single, "conv_id long, turn long, role string, text string"),
        spark.createDataFrame([(1, [(r, t, 1) for r, t in TALK], "no turn")], messages),
        spark.createDataFrame([(1, [(speakers[r], t) for r, t in TALK])], shared),
    ]
    for table in tables:
        turns = chat_format.canonical_turns(table).orderBy("turn", "part").collect()
        assert [(r.role, r.text) for r in turns] == TALK
    task = spark.createDataFrame([(1, "Add.", "1 2", "3"), (2, "Sing.", "", None)], "conv_id long, instruction string, input string, output string")
    turns = chat_format.canonical_turns(task).orderBy("conv_id", "part").collect()
    assert [r.text for r in turns] == ["Add.\n\n1 2", "3", "Sing.", ""]
    with pytest.raises(ValueError, match="no chat layout"):
        chat_format.canonical_turns(task.select("conv_id", "input"))


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system", "", "[TEXT]"]),
            st.lists(st.sampled_from(["[", "<", "\\", "/", "s>", "INST]", "</s>", "[/ROLE]", "[TEXT]", "é\n", "x"]), max_size=8).map("".join),
        ),
        max_size=12,
    )
)
def test_formatted_turns_read_back(spark, talk):
    rows = [(1, i, role, text) for i, (role, text) in enumerate(talk)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat_format.format_turns(chat_format.canonical_turns(table)).orderBy("turn").collect()
    assert list(chat_format.read_turns("".join(r.formatted for r in formatted))) == talk
    loss = [chat_format.rearm(r.formatted[r.loss_start : r.loss_start + r.loss_length]) for r in formatted]
    assert loss == [text if role == "assistant" else "" for role, text in talk]


def test_chat_digests(spark):
    rows = [(i % 3 if i % 3 else None, None if i == 20 else i, role, text) for i, (role, text) in enumerate(TALK * 10)]
    rows.append((9, 0, None, None))
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("prompt", F.lit(1))
    found = {r.conv_id: r for r in queries.chat_digests(table.repartition(7)).collect()}
    for conv_id in (None, 1, 2, 9):
        own = sorted((r for r in rows if r[0] == conv_id), key=lambda r: (r[1] is None, r[1]))
        turns = "".join(f"{role or ''}\n{text or ''}\n" for *_, role, text in own)
        loss = "".join(text for *_, role, text in own if role == "assistant")
        expected = (len(own), hashlib.sha256(turns.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest())
        assert tuple(found[conv_id])[1:5] == expected
    assert queries.chat_digests(table.limit(0)).collect() == []
