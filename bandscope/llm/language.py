"""Language of texts from language-bitmask n-gram filters.

Each language's most widespread letter n-grams go into a Bloom filter of its
own, and the filters are stored bit-sliced: row ``i`` of one table holds bit
``i`` of every language's filter as a bitmask.  Looking up an n-gram takes one
AND over a few rows and returns all languages that hold it.  A text's language
is the one with the highest count of n-grams held, after the count is corrected
for the filter's false positives.

The filters come from a bounded sample of labelled texts; every text is then
judged whole, by itself, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Letters (or word gaps) in an n-gram.
GRAM = 4
#: N-grams kept for each language.
GRAMS_PER_LANGUAGE = 4_000
#: Labelled texts of each language that filters are built from, at most; rows are drawn by hash.
TRAINING_TEXTS = 3_000
#: Rows that each n-gram sets and looks up.
HASHES = 3
#: Rows of the table for each n-gram of a full language.
ROWS_PER_GRAM = 12
#: Code points looked at together; longer texts are read in stretches.
STRETCH = 1 << 20
UNDETERMINED = "und"


def letter_table() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def gram_hashes(text: str | None, letters: np.ndarray) -> Iterator[np.ndarray]:
    """Hashes of a text's n-grams, repeats included, in stretches; nothing when it has no letter.

    Case is ignored, and each run of other characters counts as one gap.
    """
    text = text or ""
    for i in range(0, len(text), STRETCH):
        points = np.frombuffer(
            text[max(0, i - GRAM + 1) : i + STRETCH].lower().encode("utf-32-le", "surrogatepass"), np.uint32
        )
        letter = letters[points]
        if not letter.any():
            continue
        points = np.where(letter, points, 0)[letter | np.append(True, letter[:-1])]
        points = np.concatenate([[0], points, np.zeros(max(1, GRAM - 1 - len(points)), np.uint32)]).astype(np.uint64)
        hashes = np.zeros(len(points) - GRAM + 1, np.uint64)
        for j in range(GRAM):
            hashes = (hashes ^ points[j : j + len(hashes)]) * np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(29)
        yield hashes


@dataclass
class Filters:
    """Bit-sliced Bloom filters: ``table[row, i // 64]`` has bit ``i % 64`` of language ``i``."""

    languages: list[str]
    table: np.ndarray
    false_positive: np.ndarray

    @staticmethod
    def build(grams: dict[str, np.ndarray]) -> Filters:
        """From each language's n-gram hashes."""
        languages = sorted(grams)
        most = max((len(g) for g in grams.values()), default=1)
        rows = 1 << int(np.ceil(np.log2(ROWS_PER_GRAM * max(1, most))))
        table = np.zeros((rows, -(-len(languages) // 64) or 1), np.uint64)
        filled = np.zeros(len(languages))
        for i, language in enumerate(languages):
            set_rows = np.unique(Filters.rows(grams[language], rows))
            table[set_rows, i // 64] |= np.uint64(1) << np.uint64(i % 64)
            filled[i] = len(set_rows) / rows
        return Filters(languages, table, filled**HASHES)

    @staticmethod
    def rows(hashes: np.ndarray, size: int) -> np.ndarray:
        """The rows of each n-gram, one column for each hash."""
        step = (hashes >> np.uint64(32)) | np.uint64(1)
        return np.stack([(hashes + np.uint64(k) * step) & np.uint64(size - 1) for k in range(HASHES)], axis=-1).astype(np.int64)

    def held(self, hashes: np.ndarray) -> np.ndarray:
        """How many of the n-grams each language's filter holds."""
        rows = self.rows(hashes, len(self.table))
        masks = self.table[rows[:, 0]]
        for k in range(1, HASHES):
            masks &= self.table[rows[:, k]]
        return np.array(
            [np.count_nonzero(masks[:, i // 64] & (np.uint64(1) << np.uint64(i % 64))) for i in range(len(self.languages))],
            float,
        )

    def decide(self, text: str | None, letters: np.ndarray) -> tuple[str, float]:
        """The language and its share of all corrected counts; ``und`` without a letter or a language."""
        total, held = 0, np.zeros(len(self.languages))
        for hashes in gram_hashes(text, letters):
            total += len(hashes)
            held += self.held(hashes)
        if not total or not self.languages:
            return UNDETERMINED, 0.0
        true = np.maximum(0.0, held - total * self.false_positive) / (1 - self.false_positive)
        best = int(true.argmax())
        return self.languages[best], float(true[best] / true.sum()) if true.any() else 0.0


def fit(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    most_texts: int = TRAINING_TEXTS,
) -> Filters:
    """Build the filters from labelled texts, ``most_texts`` of each language at most.

    An n-gram ranks by how many of a language's texts hold it.  Rows without an
    id, a text or a language are left out.
    """
    labelled = F.col(lang_col).isNotNull() & F.col(id_col).isNotNull() & F.col(text_col).isNotNull()
    ids = docs.where(labelled).select(F.col(id_col).alias("_drawn_id"), F.col(lang_col).alias("_lang"))
    # The lowest hashes are drawn.  Only ids with a hash in twice the wanted share of the
    # range are ranked, so that a language's ids never meet in one task.
    share = ids.groupBy("_lang").agg((F.lit(2.0 * most_texts) / F.count("*")).alias("_share"))
    drawn = Window.partitionBy("_lang").orderBy(F.xxhash64("_drawn_id"), "_drawn_id")
    chosen = (
        ids.join(F.broadcast(share), ["_lang"])
        .where(F.xxhash64("_drawn_id") / 2.0**64 + 0.5 <= F.col("_share"))
        .withColumn("_place", F.row_number().over(drawn))
        .where(F.col("_place") <= most_texts)
        .select("_drawn_id", "_lang")
        .distinct()
    )
    # At most most_texts ids of each language: small enough to send everywhere.
    sample = docs.join(
        F.broadcast(chosen), (F.col(id_col) == F.col("_drawn_id")) & (F.col(lang_col) == F.col("_lang"))
    ).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table()
        for batch in batches:
            found: dict[str, list[np.ndarray]] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found.setdefault(lang, []).extend(np.unique(h) for h in gram_hashes(text, letters))
            for lang, hashes in found.items():
                if hashes:
                    gram, texts = np.unique(np.concatenate(hashes), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(gram)), pa.array(gram.view(np.int64)), pa.array(texts)],
                        ["lang", "gram", "texts"],
                    )

    place = Window.partitionBy("lang").orderBy(F.desc("texts"), "gram")
    top = (
        sample.mapInArrow(count, "lang string, gram long, texts long")
        .groupBy("lang", "gram")
        .agg(F.sum("texts").alias("texts"))
        .withColumn("place", F.row_number().over(place))
        .where(F.col("place") <= GRAMS_PER_LANGUAGE)
        .select("lang", "gram")
        .toPandas()
    )
    return Filters.build({lang: g.to_numpy(np.int64).view(np.uint64) for lang, g in top.groupby("lang")["gram"]})


def identify(docs: DataFrame, filters: Filters, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of each text.

    Returns one row per input row: ``doc_id``, ``lang_pred`` and ``score``, the
    language's share of the n-grams that any language holds.

    * A null text or one without letters is ``und`` with score 0; a text whose
      n-grams no language holds gets the first language and score 0.
    * Null ids and repeated rows pass through; ties go to the language that
      sorts first.  An empty table gives an empty result.  Other columns are
      not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table()
        for batch in batches:
            decided = [filters.decide(text.as_py(), letters) for text in batch.column(1)]
            columns = [
                batch.column(0),
                pa.array([lang for lang, _ in decided], pa.string()),
                pa.array([score for _, score in decided], pa.float64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    narrow = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    return narrow.mapInArrow(run, f"doc_id {id_type}, lang_pred string, score double")
