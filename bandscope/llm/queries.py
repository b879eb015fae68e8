"""Each text operator applied to a whole input table.

Every function takes a session and the folder of the input tables and returns
one row per document or page; spans, texts and token ids that an operator
yields are summed up in digest columns where they would be bulky.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bandscope.llm import (
    chat_format,
    divergence,
    exact_dedup,
    filter_audit,
    html_text,
    language,
    line_quality,
    mixing,
    packing,
    secrets,
    simhash,
    substrings,
    toxicity,
)
from bandscope.llm.frames import held_out, read


def tokenizer_content(path: str | None = None) -> str:
    """The byte-level BPE tokenizer file at ``path``, or the one in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict every document's language from the other folds' labelled texts."""
    docs = read(spark, base_dir, "documents")
    filters = language.fit(docs.where(~held_out("doc_id")))
    return language.identify(docs, filters).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens; one row per piece."""
    pieces = packing.pack(read(spark, base_dir, "documents"), tokenizer_content(tokenizer))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint every document and name its near-duplicate group."""
    return simhash.near_duplicates(read(spark, base_dir, "documents"))


def toxicity_model(docs: DataFrame, spark: SparkSession, base_dir: str) -> toxicity.Model:
    """A model fitted on the labelled texts among ``docs`` outside the held-out fold."""
    return toxicity.fit(docs, read(spark, base_dir, "labels").where(~held_out("doc_id")))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document's toxicity from the other folds' labels."""
    docs = read(spark, base_dir, "documents")
    scored = toxicity.score(docs, toxicity_model(docs, spark, base_dir))
    return scored.select(
        "doc_id",
        held_out("doc_id").alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group documents of equal text and say which one stays."""
    return exact_dedup.deduplicate(read(spark, base_dir, "documents"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mix all documents to source weights 3, 1, 2 with 150 % of all words."""
    return mixing.mix(read(spark, base_dir, "documents"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article of every page, with its length in characters."""
    return html_text.extract(read(spark, base_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document; a document is a repository and its source the owner."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s.kind.isin(*kinds))

    found = secrets.find_secrets(read(spark, base_dir, "documents"))
    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in secrets.BASE_KINDS),
        F.sha2(listed(of(*secrets.BASE_KINDS)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s.live)).cast("long").alias("n_live"),
    )


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repetition figures of every document and whether line-first cleaning keeps it."""
    return line_quality.judge(read(spark, base_dir, "documents"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that start earlier."""
    cleaned = substrings.remove_repeats(read(spark, base_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each language's sources differ, pair by pair, and the terms that mark each source."""
    return divergence.diverge(read(spark, base_dir, "documents"))


def filter_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five text filters remove from each source in every order they could run in."""
    return filter_audit.audit_filters(read(spark, base_dir, "documents"), read(spark, base_dir, "labels"))


def chat_digests(*tables: DataFrame) -> DataFrame:
    """Format the chat records of all tables and sum up what reads back from the formatted text.

    Returns per conversation: ``conv_id``, ``n_turns``, ``turns_sha256`` (role,
    line feed, text, line feed of each turn), ``loss_chars`` and ``loss_sha256``
    (all text that is trained on) and ``formatted_chars``.  A conversation's
    turns come sorted and stream by, so a long one needs no more memory.
    Null turn numbers come last, and equal ones in the order of their text.
    """
    turns = chat_format.canonical_turns(tables[0])
    for table in tables[1:]:
        turns = turns.unionByName(chat_format.canonical_turns(table))
    formatted = chat_format.format_turns(turns)
    id_type = formatted.schema["conv_id"].dataType.simpleString()
    digests = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", *(c.split()[0] for c in digests.split(", "))]
        done, conv_id, turns_digest = [], None, None

        def finished(id_type: pa.DataType) -> pa.RecordBatch:
            columns = list(zip(*done))
            done.clear()
            return pa.RecordBatch.from_arrays([pa.array(columns[0], id_type), *map(pa.array, columns[1:])], names)

        def close() -> None:
            done.append((conv_id, n_turns, turns_digest.hexdigest(), loss_chars, loss_digest.hexdigest(), formatted_chars))

        for batch in batches:
            for next_id, text, start, length in zip(*(c.to_pylist() for c in batch.columns)):
                if turns_digest is None or next_id != conv_id:
                    if turns_digest:
                        close()
                    conv_id, turns_digest, loss_digest = next_id, hashlib.sha256(), hashlib.sha256()
                    n_turns = loss_chars = formatted_chars = 0
                for role, said in chat_format.read_turns(text):
                    n_turns += 1
                    turns_digest.update(f"{role}\n{said}\n".encode())
                trained_on = chat_format.rearm(text[start : start + length])
                loss_chars += len(trained_on)
                loss_digest.update(trained_on.encode())
                formatted_chars += len(text)
            if done:
                yield finished(batch.schema.field(0).type)
        if turns_digest:
            close()
            yield finished(batch.schema.field(0).type)

    return (
        formatted.repartition("conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_last("turn"), "part", "formatted")
        .select("conv_id", "formatted", "loss_start", "loss_length")
        .mapInArrow(read_back, f"conv_id {id_type}, {digests}")
    )
