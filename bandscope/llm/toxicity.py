"""Toxic passages as maximal scoring segments.

Every word scores the log-odds that a text holding it is labelled toxic.  Rare
words lean on their own beginnings: the rate of a prefix is the Dirichlet prior
of the next longer one, down to the rate over all texts.  One linear scan finds
every maximal scoring segment of a text, the passages that no extension or cut
improves.  The best score that clean texts reach by chance follows an
extreme-value law in the text's length, which turns segment scores into
surprise; a logistic curve over a text's summed surprise gives its probability.

The model is fitted on a bounded sample of labelled texts and is small; every
text is scored whole, by itself, without a shuffle.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandscope.llm.frames import materialize

#: Labelled texts that a model learns from at most (about; rows are drawn by hash).
TRAINING_TEXTS = 12_000
#: Shortest and longest prefix of a word that has a rate of its own.
PREFIX_LENGTHS = (3, 12)
#: Texts that must hold a prefix before it has a rate of its own.
LEAST_TEXTS = 4
#: Strength of the Dirichlet priors, in texts.
PRIOR_TEXTS = 4.0
#: Taken off every word's score, so that chance alone does not add up.
WORD_COST = 1.0

find_words = re.compile(r"\w+").findall


def prefixes(word: str) -> list[str]:
    """Beginnings of a word, shortest first; the last is the whole word, marked as such."""
    low, high = PREFIX_LENGTHS
    return [word[:n] for n in range(low, min(len(word), high) + 1)] + [word + "$"]


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, score), in linear time.

    A candidate remembers the running sum before and after it.  A new positive
    score looks for the nearest candidate that starts lower: if that one also
    ends lower, the stretch from there to here is one better segment.
    """
    positive = np.flatnonzero(scores > 0)
    if not len(positive):
        return []
    sums = np.cumsum(scores)
    found: list[tuple[int, int, float, float]] = []
    lower: list[int] = []  # for each candidate, the nearest earlier one that starts lower, or -1
    for at, after in zip(positive.tolist(), sums[positive].tolist()):
        start, before = at, after - float(scores[at])
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= before:
                j = lower[j]
            if j < 0 or found[j][3] >= after:
                break
            start, before = found[j][0], found[j][2]
            del found[j:], lower[j:]
        found.append((start, at + 1, before, after))
        lower.append(j)
    return [(start, end, after - before) for start, end, before, after in found]


@dataclass
class Model:
    """Word scores, the extreme-value law of chance segments and the final logistic curve."""

    rates: dict[str, float] = field(default_factory=dict)
    decay: float = 1.0
    frequency: float = 1.0
    curve: tuple[float, float, float] = (-3.0, 0.0, 0.0)

    def word_scorer(self) -> Callable[[str], float]:
        """Score of a word: that of its longest known beginning."""

        class Scores(dict):
            def __missing__(scores, word: str) -> float:
                score = 0.0
                for prefix in prefixes(word):
                    score = self.rates.get(prefix, score)
                if len(scores) > 300_000:
                    scores.clear()
                scores[word] = score - WORD_COST
                return scores[word]

        return Scores().__getitem__

    def surprise(self, score: float, words: int) -> float:
        """Log of how rarely chance brings a segment of this score to a clean text of this length."""
        return self.decay * score - math.log(self.frequency * words)

    def probability(self, surprises: list[float]) -> float:
        a, b, c = self.curve
        total, most = summary(surprises)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, a + b * total + c * most))))


def summary(surprises: list[float]) -> tuple[float, float]:
    return math.log1p(sum(surprises)), math.log1p(max(surprises, default=0.0))


def scan(text: str | None, scorer: Callable[[str], float]) -> tuple[int, list[tuple[int, int, float]]]:
    """Number of words and the maximal scoring segments of a text."""
    words = find_words((text or "").lower())
    return len(words), segments(np.fromiter(map(scorer, words), np.float64, len(words)))


def word_rates(counts: dict[str, tuple[int, int]], toxic: int, clean: int) -> dict[str, float]:
    """Log-odds of each prefix against the rate over all texts; prefixes that add nothing are left out.

    ``counts`` has the toxic and the clean texts that hold a prefix.
    """
    overall = (toxic + 0.5) / (toxic + clean + 1)
    base, posterior, kept = math.log(overall / (1 - overall)), {}, {}
    for prefix in sorted(counts, key=lambda p: (len(p), p)):
        stem = prefix[:-1]  # of a whole word, the word; else the next shorter prefix
        parents = (stem[:n] for n in range(min(len(stem), PREFIX_LENGTHS[1]), PREFIX_LENGTHS[0] - 1, -1))
        parent = next((p for p in parents if p in posterior), None)
        rate, said = posterior[parent] if parent else (overall, 0.0)
        y, n = counts[prefix]
        rate = (y + PRIOR_TEXTS * rate) / (y + n + PRIOR_TEXTS)
        score = math.log(rate / (1 - rate)) - base
        if abs(score - said) > 0.25:
            kept[prefix] = said = score
        posterior[prefix] = (rate, said)
    return kept


def logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> tuple[float, ...]:
    """Intercept and weights of a logistic regression by Newton's method."""
    x = np.column_stack([np.ones(len(features)), features])
    weights, penalty = np.zeros(x.shape[1]), ridge * np.diag([1e-3, *[1.0] * (x.shape[1] - 1)])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (labels - p) - penalty @ weights)
        weights += step
    return tuple(weights.tolist())


def calibrate(rates: dict[str, float], scanned: list[tuple[int, list[float], int]]) -> Model:
    """Fit the extreme-value law on clean texts, then the curve on all.

    ``scanned`` has each text's number of words, segment scores and label.
    """
    model = Model(rates)
    clean = [(max(scores, default=0.0), words) for words, scores, label in scanned if words and not label]
    if clean:
        best, lengths = np.array(clean, float).T
        # The spread of an extreme-value law gives its decay, the mean its frequency.
        model.decay = math.pi / (max(0.2, float(best.std())) * math.sqrt(6))
        model.frequency = float(len(best) / np.sum(lengths * np.exp(-model.decay * best)))
    if len({label for *_, label in scanned}) == 2:
        surprises = [[x for s in scores if (x := model.surprise(s, words)) > 0] for words, scores, _ in scanned]
        model.curve = logistic(np.array([summary(x) for x in surprises]), np.array([y for *_, y in scanned], float))
    return model


def fit(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    most_texts: int = TRAINING_TEXTS,
) -> Model:
    """Learn from labelled texts (1 toxic, 0 clean), ``most_texts`` of them at most, drawn by hash.

    Rows without an id or a label are left out.  Two thirds of the texts teach
    the word scores and one third the calibration.  Without labelled texts every
    text later scores the same low probability.
    """
    chosen = (
        labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
        .select(F.col(id_col).alias("_labelled_id"), F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("_labelled_id"), "_labelled_id", "label")
        .limit(most_texts)
    )
    # At most most_texts ids and labels: small enough to send everywhere.
    sample = materialize(
        docs.join(F.broadcast(chosen), F.col(id_col) == F.col("_labelled_id")).select(
            F.coalesce(text_col, F.lit("")).alias("text"),
            "label",
            (F.pmod(F.xxhash64("_labelled_id"), F.lit(3)) == 0).alias("calibrates"),
        ),
        "labelled-texts",
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = (Counter(), Counter())
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held[label].update({p for w in set(find_words(text.lower())) for p in prefixes(w)})
            names = list(held[0] | held[1])
            yield pa.RecordBatch.from_pydict(
                {"prefix": names, "toxic": [held[1][p] for p in names], "clean": [held[0][p] for p in names]}
            )

    teaching = sample.where("not calibrates")
    counts = (
        teaching.select("text", "label")
        .mapInArrow(count, "prefix string, toxic long, clean long")
        .groupBy("prefix")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(F.col("toxic") + F.col("clean") >= LEAST_TEXTS)
    )
    texts = {row["label"]: row["count"] for row in teaching.groupBy("label").count().collect()}
    rates = word_rates({r[0]: (r[1], r[2]) for r in counts.collect()}, texts.get(1, 0), texts.get(0, 0))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Model(rates).word_scorer()
        for batch in batches:
            scanned = [scan(text, scorer) for text in batch.column(0).to_pylist()]
            columns = [
                pa.array([words for words, _ in scanned], pa.int64()),
                pa.array([[s for *_, s in found] for _, found in scanned], pa.list_(pa.float64())),
                batch.column(1),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["words", "scores", "label"])

    held_back = sample.where("calibrates").select("text", "label")
    scanned = held_back.mapInArrow(measure, "words long, scores array<double>, label int").collect()
    return calibrate(rates, [tuple(r) for r in scanned])


def _surprising(text: str | None, model: Model, scorer: Callable[[str], float]) -> list[tuple[int, int, float]]:
    words, found = scan(text, scorer)
    return [(a, b, x) for a, b, s in found if (x := model.surprise(s, words)) > 0]


def score(docs: DataFrame, model: Model, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The probability that each text is toxic, and the passages that say so.

    Returns one row per input row: ``doc_id``, ``score`` (0 to 1) and
    ``passages`` (first word, word after the last, surprise).

    * Null, empty and wordless texts have no passages and the lowest score.
    * Null ids and repeated rows pass through.  An empty table gives an empty
      result.  Other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = model.word_scorer()
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("surprise", pa.float64())]))
        for batch in batches:
            found = [_surprising(text.as_py(), model, scorer) for text in batch.column(1)]
            columns = [
                batch.column(0),
                pa.array([model.probability([x for *_, x in p]) for p in found], pa.float64()),
                pa.array([[{"start": a, "end": b, "surprise": x} for a, b, x in p] for p in found], kind),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "passages"])

    narrow = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    passages = "array<struct<start:int,end:int,surprise:double>>"
    return narrow.mapInArrow(run, f"doc_id {id_type}, score double, passages {passages}")


def drop_toxic(docs: DataFrame, model: Model, *, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more; see :func:`score`."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = model.word_scorer()
        for batch in batches:
            scores = (model.probability([x for *_, x in _surprising(t.as_py(), model, scorer)]) for t in batch.column(at))
            yield batch.filter(pa.array([s < threshold for s in scores], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
