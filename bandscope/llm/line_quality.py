"""Line-first cleaning, and figures on repetition within a text.

Lines are judged before documents: a line fails when it reads like navigation,
like boilerplate or like anything but sentences.  Failing lines are taken out,
and a document is rejected when too little of its text is left.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandscope.llm.frames import WORD

#: Share of a document's word characters that failing lines may take.
MOST_LOST = 0.5
#: Symbols for each word character that a line may have.
MOST_SYMBOLS = 0.1
#: Words that a line without any punctuation may have and still be a heading.
HEADING_WORDS = 12
#: Share of a line's words that may have stacked marks ("!!"), once more than two have.
MOST_STACKED = 0.25
#: So many lines in a row, each of a few words and without a sentence end, are a menu.
MENU_LINES, MENU_WORDS = 4, 5
#: Phrases of page furniture, in lower case.
BOILERPLATE = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "privacy policy",
    "sign up for our newsletter",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "we use cookies",
)

find_words = re.compile(WORD).findall
find_symbols = re.compile(r"[#*$%&|<>]").findall
ends_sentence = re.compile(r"[.!?…:;。！？][\"'”’»)\]*#$%&]*\s*$").search
has_punctuation = re.compile(r"[.,;:!?…。，！？]").search
#: Marks in a row, but not an ellipsis or the dot of an abbreviation before another mark.
find_stacked = re.compile(r"[,;:!?，！？][.,;:!?…。，！？]+").findall
is_boilerplate = re.compile("|".join(map(re.escape, BOILERPLATE))).search
separators = re.compile(r"\s[|»›·•>]\s").findall


@dataclass
class Figures:
    """What is counted in one text."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    kept_chars: int


def line_fails(line: str, words: list[str]) -> bool:
    """Whether a line is navigation, symbols, boilerplate or not a sentence."""
    if 3 * len(separators(line)) >= len(words):
        return True
    if len(find_symbols(line)) > MOST_SYMBOLS * sum(map(len, words)) or is_boilerplate(line.lower()):
        return True
    if len(find_stacked(line)) > max(2, MOST_STACKED * len(words)):
        return True
    return len(words) > HEADING_WORDS and not has_punctuation(line)


def repeated_words(words: list[str], window: int = 5) -> int:
    """Words that lie in a run of ``window`` words found more than once, the first one included."""
    count = len(words) - window + 1
    if count < 2:
        return 0
    number: dict[str, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    runs, size = ids[:count], len(number)
    for k in range(1, window):
        if size * len(number) >= 1 << 62:  # number the runs anew before the product overflows
            distinct, runs = np.unique(runs, return_inverse=True)
            size = len(distinct)
        runs, size = runs * len(number) + ids[k : k + count], size * len(number)
    _, which, times = np.unique(runs, return_inverse=True, return_counts=True)
    starts = np.zeros(len(words) + 1, np.int64)
    again = np.flatnonzero(times[which] > 1)
    np.add.at(starts, again, 1)
    np.add.at(starts, again + window, -1)
    return int(np.count_nonzero(np.cumsum(starts)[: len(words)]))


def measure(text: str | None) -> Figures:
    """All figures of one text; null has no words."""
    words, seen = [], set()
    word_chars = duplicates = kept = 0
    run = held = 0  # short lines without a sentence end up to here, and what they added to kept
    for line in (text or "").split("\n"):
        line_words = find_words(line)
        if not line_words:
            continue
        chars = sum(map(len, line_words))
        duplicates += line in seen
        seen.add(line)
        word_chars += chars
        good = 0 if line_fails(line, line_words) else chars
        kept += good
        if len(line_words) <= MENU_WORDS and not ends_sentence(line):
            run, held = run + 1, held + good
            if run >= MENU_LINES:
                kept, held = kept - held, 0
        else:
            run = held = 0
        words += line_words
    return Figures(len(words), word_chars, len(find_symbols(text or "")), duplicates, repeated_words(words), kept)


def judge(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", most_lost: float = MOST_LOST) -> DataFrame:
    """Measure every text and say whether it is worth keeping.

    Returns one row per input row: ``doc_id``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``kept_chars`` (word
    characters left after line cleaning), ``base_failed`` (fewer than 10 words,
    or more than a fifth of them repeated) and ``kept``.

    * A null or empty text has no words and fails.
    * Null ids and repeated rows pass through.  An empty table gives an empty
      result.  Other columns are not read.
    """
    figures = list(Figures.__dataclass_fields__)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [astuple(measure(text.as_py())) for text in batch.column(1)]
            columns = np.array(rows, np.int64).reshape(-1, len(figures)).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], ["doc_id", *figures])

    id_type = docs.schema[id_col].dataType.simpleString()
    narrow = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    measured = narrow.mapInArrow(run, f"doc_id {id_type}, " + ", ".join(f"{name} long" for name in figures))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn(
        "kept", ~failed & (F.col("kept_chars") >= (1 - most_lost) * F.col("word_chars"))
    )
