"""Texts that once broke an operator: endless blanks, one huge document, long checksum lists, odd pages."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest
from tokenizers import Tokenizer

from bandscope.llm.html_text import main_text
from bandscope.llm.mixing import fit_budget, mix
from bandscope.llm.packing import pack
from bandscope.llm.secrets import ASSIGNMENT, HEX_RUN, OPAQUE, candidates, looks_random


@pytest.mark.parametrize("character", [" ", "\n"])
def test_packing_survives_endless_blanks(make_docs, tokenizer_json, character):
    text = "a" + character * 3_000_000 + "b"
    pieces = pack(make_docs([(1, text), (2, "short")]), tokenizer_json).where("doc_id = 1").orderBy("start").collect()
    ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in pieces]).tolist()
    assert ids == [*Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids, 1]


def test_the_mix_does_not_depend_on_row_order(make_docs):
    random.seed(3)
    rows = [(i, "w " * random.choice([3, 5, 8, 13, 21]), "en", f"s{i % 4}") for i in range(400)]
    found = [sorted(map(tuple, mix(make_docs(r).repartition(n)).collect())) for r, n in ((rows, 2), (rows[::-1], 7))]
    assert found[0] == found[1]


def test_a_huge_document_among_small_ones():
    lengths = [*range(1, 2001), 10_000_000]
    taken = fit_budget(lengths, [3] * 2000 + [1], 11_234_567)
    assert sum(n * t for n, t in zip(lengths, taken)) == 11_234_567


def test_secrets_in_a_long_list_of_checksums():
    random.seed(5)  # made-up values, not credentials
    lines = [f"{random.getrandbits(160):040x} file{i}_{random.getrandbits(90):x}Q7" for i in range(120_000)]
    began = time.monotonic()
    found = candidates("\n".join(lines))
    assert sum(kind == "hex" for kind, *_ in found) == len(lines)
    assert time.monotonic() - began < 60


def test_opaque_tokens_beside_other_secrets():
    random.seed(6)  # made-up values, not credentials
    parts = ["token=", "Zk9", "q8Lw3ZrT5bNx7Vc1Mj4K", "0123456789abcdef" * 2, " ", "/", "="]
    for _ in range(300):
        text = "".join(random.choices(parts, k=12))
        base = [m.span() for p in (ASSIGNMENT, HEX_RUN) for m in p.finditer(text) if p is HEX_RUN or len(m[2]) >= 8]
        opaque = [m.span() for m in OPAQUE.finditer(text) if looks_random(m[0])]
        expected = [s for s in opaque if not any(a < s[1] and s[0] < b for a, b in base)]
        assert [(a, b) for kind, a, b, _ in candidates(text) if kind == "opaque"] == expected


PROSE = "This is the text of the article, and it has more than enough of the usual words to be read as prose."


def test_linked_titles_and_named_anchors_belong_to_the_article():
    page = f"""<body><div id="site-menu"><a href="/">Home</a></div><article><h1><a href="/x">A linked title</a></h1><p>{PROSE}</p>
    <section id="related-work"><h2 id="search">How we searched</h2><p>{PROSE}</p></section>
    <section id="comments"><p>{PROSE} says a reader</p></section></article></body>"""
    assert main_text(page) == f"A linked title\n\n{PROSE}\n\nHow we searched\n\n{PROSE}"


@pytest.mark.parametrize(
    "prose",
    [
        "Это первый абзац статьи, и в нём говорится о том, что было в городе. Он не очень длинный, но его хватит.",
        "Questa è la prima parte della notizia, che parla di una città e delle persone che ci sono nate. Non è lunga.",
        "ये एक लेख का पहला अनुच्छेद है जिसमें नगर की कहानी लिखी गई है। दूसरा वाक्य भी यहाँ लिखा गया है। पाठक इसे पढ़ते हैं।",
    ],
)
def test_pages_without_an_article_element(prose):
    page = f'<body><ul class="menu"><li><a href="/">Home</a></li></ul><div><p>{prose}</p><p>{prose}</p></div></body>'
    assert main_text(page) == f"{prose}\n\n{prose}"
