"""Article extraction, secrets and line-first cleaning."""

import random
import re
from collections import Counter

from bandscope.llm.html_text import extract, main_text
from bandscope.llm.line_quality import judge, measure, repeated_words
from bandscope.llm.secrets import candidates, find_secrets

PROSE = "This is the text of the article, and it has many of the small words that people use when they write. " * 2


def test_article_without_furniture():
    page = f"""<html><head><title>T</title><style>p{{}}</style></head><body><header>The site of the week</header>
    <nav><a href="/">Home</a></nav><div class="cookie-notice">{PROSE}</div><script>var t="</p>";</script>
    <article><h1>A title &amp; more</h1><p>{PROSE}<br>Second&nbsp;line<p>Short.</p><form>Name <input></form>
    <div id="comments"><p>{PROSE}</p></div><p>{PROSE}</p></article>
    <aside>{PROSE}</aside><footer>&copy; the owner of the site</footer></body></html>"""
    prose = PROSE.strip()
    assert main_text(page) == f"A title & more\n\n{prose} Second line\n\nShort.\n\n{prose}"


def test_blocks_without_an_article_element():
    links = "<p>" + "<a href=x>the page of the week and more of it</a> " * 4 + "</p>"
    page = f"<body>{links}<p>Lonely</p>{links}<p>{PROSE}</p><p>Between</p><p>{PROSE}</p>{links}</body>"
    assert main_text(page) == f"{PROSE.strip()}\n\nBetween\n\n{PROSE.strip()}"


def test_wrappers_named_after_furniture():
    article, prose = f"<article><p>{PROSE}</p></article>", PROSE.strip()
    for name in ("content has-sidebar", "no-sidebar", "page-with-sidebar", "right-sidebar"):
        assert main_text(f'<body><div class="{name}"><p>{PROSE}</p></div></body>') == prose
    assert main_text(f'<div class="menu-layout"><div id="share-area"><h1>Title</h1><main>{PROSE}</main></div></div>') == prose
    assert main_text(f'<div class="social">{article}</div>') == prose
    assert main_text(f'<main><div class="social">{article}</div></main>') == prose
    # Reader comments and real menus stay out.
    assert main_text(f'{article}<div id="comments">{article}</div><div class="menu-item-has-children">{PROSE}</div>') == prose


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "u", ""), (3, "u", "<p"), (4, "u", "<nav>" * 5000), (None, "u", "<article>x"), (4, "u", "<nav>")]
    found = extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert Counter(r.text for r in found) == Counter(["", "", "", "", "", "x"])
    assert extract(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


# The credentials below are made up for the tests.
def test_secret_patterns():
    text = """password = "hunter2hunter2" token: short api-key=no API_KEY='abcd1234' AKIAABCDEFGHIJKL AKIASHORT """ + "0af" * 11
    assert [(k, text[a:b]) for k, a, b, _ in candidates(text)] == [
        ("assign", 'password = "hunter2hunter2'),
        ("assign", "API_KEY='abcd1234"),
        ("access", "AKIAABCDEFGHIJKL"),
        ("hex", "0af" * 11),
    ]
    # A failing match still uses up its text, and only A-Z and a-z match in either case.
    assert candidates("password=token: abcdefgh1") == []
    assert candidates("paſſword=abcdefgh1") == []


def test_who_holds_a_secret(make_docs):
    own, shared = "q7Rz0PxW3mK9vT2bYc5L", "Zt4Hn8Jq1Ws6Fd3Gk0Mx"
    rows = [(1, f"key {own}", None, "a"), (2, f"key {own}", None, "a"), (3, f"key {shared} secret=copied-example", None, "a")]
    rows += [(4, f"key {shared} secret=copied-example", None, "b"), (5, None, None, None), (5, None, None, None)]
    found = {r.doc_id: r.spans for r in find_secrets(make_docs(rows)).collect()}
    assert [(s.kind, s.owners, s.repositories, s.live) for s in found[1]] == [("opaque", 1, 2, True)]
    assert [(s.kind, s.owners, s.repositories, s.live) for s in found[3]] == [("assign", 2, 2, False)]
    assert found[5] == []
    assert find_secrets(make_docs(rows)).count() == 6 and find_secrets(make_docs([])).count() == 0


def test_repeated_words_match_the_definition():
    rng = random.Random(1)
    for _ in range(300):
        words = rng.choices("abc", k=rng.randint(0, 40))
        runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for k in range(5)}
        assert repeated_words(words) == len(covered)
    many = [f"w{i}" for i in range(20_000)]  # more distinct words than five factors of a 64-bit number hold
    assert repeated_words(many + many[:7]) == 14


def test_figures_of_a_text():
    found = measure("One two.\n \nOne two.\nA|b <c>\u00a0d\n")
    assert (found.n_words, found.word_chars, found.n_symbols, found.n_dup_lines) == (6, 22, 3, 1)  # a no-break space is part of a word
    assert found.word_chars == len(re.sub(r"[\x20\x09-\x0D]", "", "One two.One two.A|b <c>\u00a0d"))


def test_use_of_punctuation(make_docs):
    # Made-up junk: shouted words, and a menu without separators.
    shouted = " ".join(f"WORD{i}!!" for i in range(40))
    menu = "\n".join(f"Item {i}\nMore of {i * 7}" for i in range(20))
    speech = "\n".join(f'"What?! You saw {i} of them..." said the guard, etc., and ran to gate {i * 7}.' for i in range(9))
    headed = "\n".join(f"Part {i}\nAbout gate {i}\nThe guard of gate {i} saw {i * 7} people pass on day {i * 3}." for i in range(9))
    found = {r.doc_id: (r.base_failed, r.kept) for r in judge(make_docs([(1, shouted), (2, menu)])).collect()}
    assert found == {1: (False, False), 2: (False, False)}
    for clean in (speech, headed):
        assert measure(clean).kept_chars == measure(clean).word_chars


def test_lines_decide_documents(make_docs, odd_rows):
    menu = "\n".join("Home | News | Sport | Contact" for _ in range(3)) + "\nEnds here with one sentence, really."
    rows = [(10, PROSE + "And a last sentence that differs."), (11, "News | Sport | Weather | Travel | Money | Food\nShort end."), (12, menu)]
    kept = {r.doc_id: (r.base_failed, r.kept) for r in judge(make_docs([*rows, *odd_rows])).collect()}
    assert kept[11] == (False, False) and kept[1] == kept[2] == (True, False)
    assert judge(make_docs([(1, " ".join(f"Word{i} is good." for i in range(9)))])).first().kept
    assert judge(make_docs([])).count() == 0


