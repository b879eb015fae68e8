"""Every text query and the whole pipeline on written tables, against plain Python statements of their columns.

All texts, labels and credentials here are made up for the tests.
"""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tokenizers

import corpus_pipeline
from bandscope.llm import queries
from bandscope.llm.simhash import fingerprint
from bandscope.sources.tables import table_path

SPACE = r"[^\x20\x09-\x0D]+"


def sha(text):
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


@pytest.fixture(scope="module")
def texts(odd_rows):
    """Texts by id: odd ones, copies, a near copy, a shared passage, credentials and repeated lines."""
    rng = random.Random(8)
    words = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(300)]
    made = {i: text for i, text in odd_rows if i is not None}
    for i in range(100, 160):
        made[i] = " ".join(rng.choices(words, k=120)) + "."
    made[160] = made[100]
    made[161] = made[101] + " end"
    made[162] = "Intro. " + made[102][50:300] + " Outro."
    made[163] = "password = 'hunter2hunter2' AKIAABCDEFGHIJKL " + "0af" * 11 + " token=short " + "é" * 5 + " SECRET:abcdefgh9"
    made[164] = "\n".join(["the same line of six words", "another one"] * 4)
    return made


@pytest.fixture(scope="module")
def base(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, text, "en" if i % 2 else "de", "web" if i % 3 else None) for i, text in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").write.parquet(table_path(folder, "documents"))
    labels = [(i, int(i % 5 == 0), 1) for i in texts]
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(table_path(folder, "labels"))
    pages = [(1, "u", "<html><nav>Menu</nav><article><p>Füße &amp; more of  the text.</p></article></html>"), (2, "v", None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(table_path(folder, "pages"))
    return folder


def found(df, key="doc_id"):
    rows = df.collect()
    by_key = {r[key]: r for r in rows}
    assert len(by_key) == len(rows)
    return by_key


@pytest.mark.parametrize("query", [queries.document_languages, queries.document_toxicity])
def test_model_columns(spark, base, texts, query):
    rows = found(query(spark, base))
    assert rows.keys() == texts.keys()
    for i, row in rows.items():
        assert row.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) and 0 <= row.score <= 1
        if "predicted" in row:
            assert row.predicted == int(row.score >= 0.5)
        else:
            assert row.lang_pred in ({"en", "de"} if re.search("[a-z]", texts[i] or "") else {"und"})


def test_packed_ids(spark, base, texts, tokenizer_json):
    library = tokenizers.Tokenizer.from_str(tokenizer_json)
    pieces, filled = {}, {}
    for row in queries.packed_sequences(spark, base).collect():
        pieces.setdefault(row.doc_id, []).append(row)
        filled.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert pieces.keys() == texts.keys()
    for i, rows in pieces.items():
        ids = np.array([*library.encode(texts[i] or "", add_special_tokens=False).ids, 1], "<u4")
        end = 0
        for row in sorted(rows, key=lambda r: r.start):
            assert (row.start, row.doc_tokens) == (end, len(ids))
            end += row.length
            assert row.ids_crc32 == zlib.crc32(ids[row.start : end].tobytes())
        assert end == len(ids)
    for spans in filled.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 2048


def test_near_duplicate_groups(spark, base, texts):
    prints = {i: fingerprint(text) for i, text in texts.items()}
    group = {i: i for i in texts}
    for _ in texts:
        group = {i: min(group[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 3) for i in texts}
    rows = found(queries.near_duplicate_documents(spark, base))
    assert {i: (r.fingerprint, r.component_id) for i, r in rows.items()} == {i: (f"{prints[i]:016x}", group[i]) for i in texts}


def test_equal_texts(spark, base, texts):
    sizes = Counter(t or "" for t in texts.values())
    last = {t or "": i for i, t in sorted(texts.items())}
    want = {i: (last[t or ""], sizes[t or ""], last[t or ""] == i, sha(t or "")) for i, t in texts.items()}
    rows = found(queries.exact_copies(spark, base))
    assert {i: (r.keep_id, r.group_size, r.kept, r.text_sha256) for i, r in rows.items()} == want


def test_mix_columns(spark, base, texts):
    sizes = {i: len(re.findall(SPACE, t or "")) for i, t in texts.items()}
    totals = Counter()
    for i, size in sizes.items():
        totals[bool(i % 3)] += size
    rows = found(queries.source_mix(spark, base))
    assert {i: (r["size"], r.source_size) for i, r in rows.items()} == {i: (s, totals[bool(i % 3)]) for i, s in sizes.items()}
    assert all(r.taken <= 2 * r["size"] for r in rows.values())
    assert sum({i % 3 > 0: r.target for i, r in rows.items()}.values()) == pytest.approx(1.5 * sum(sizes.values()))


def test_page_length(spark, base):
    rows = found(queries.page_texts(spark, base), "page_id")
    assert (rows[1].text, rows[1].n_chars, rows[2].text, rows[2].n_chars) == ("Füße & more of the text.", 24, "", 0)


def test_secret_columns(spark, base, texts):
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rows = found(queries.document_secrets(spark, base))
    for i, text in texts.items():
        kinds = [
            [m.span() for m in re.finditer(assign, text or "", re.A | re.I) if len(m[2]) >= 8],
            [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 16],
            [m.span() for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 32],
        ]
        spans = sorted((start, k, end) for k, matches in enumerate(kinds) for start, end in matches)
        listed = [f"{('assign', 'access', 'hex')[k]}:{start}:{end}" for start, k, end in spans]
        row = rows[i]
        assert (row.n_assign, row.n_access, row.n_hex, row.base_sha256) == (*map(len, kinds), sha(",".join(listed)))
        assert set(listed) <= set(row.spans.split(","))
    assert rows[163].n_assign == 2


def test_quality_figures(spark, base, texts):
    rows = found(queries.document_quality(spark, base))
    for i, text in texts.items():
        words = re.findall(SPACE, text or "")
        lines = [line for line in (text or "").split("\n") if re.search(SPACE, line)]
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {k + d for k, window in enumerate(windows) if often[window] > 1 for d in range(5)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        row = rows[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (row.base_failed and row.kept)


def test_what_repeats_is_removed(spark, base, texts):
    seen, want = set(), {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, np.int64)
        for start in range(len(data) - 99):
            window = data[start : start + 100]
            if window in seen:
                gone[start] += 1
                gone[min(start + 100, len(data))] -= 1
            seen.add(window)
        removed = np.cumsum(gone)[:-1] > 0
        runs = int((np.diff(np.concatenate([[False], removed])).astype(bool) & removed).sum())
        kept = np.frombuffer(data, np.uint8)[~removed].tobytes()
        want[i] = (len(data), int(removed.sum()), runs, sha(kept))
    rows = found(queries.repeated_passages(spark, base))
    assert {i: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for i, r in rows.items()} == want


def test_the_pipeline_packs_what_its_stages_keep(spark, base, texts):
    packed = corpus_pipeline.run(spark, base)
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert ids and ids <= texts.keys()
    # Of two equal texts one stays at most, and of two near ones too.
    assert not {100, 160} <= ids and not {5, 6} <= ids
