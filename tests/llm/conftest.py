"""Small documents that the text operators must all cope with."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, print long, row long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (id, text) or (id, text, lang, source); the other columns clash with names operators use."""

    def make(rows):
        full = [(r[0], r[1], *(r[2:] or (None, None)), None, None, 7, None) for r in rows]
        return spark.createDataFrame(full, SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Nulls, empty and blank texts, a very long text, equal texts and a row that occurs twice."""
    long_text = " ".join(f"word{i % 997} follows." for i in range(60_000))
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, long_text),
        (5, "One short text."),
        (6, "One short text."),
        (7, "Repeated row."),
        (7, "Repeated row."),
        (None, "No id here."),
    ]


@pytest.fixture(scope="session")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()
