"""Exact duplicates against a persistent digest index.

The index is a table of every text seen so far: its SHA-256 digest and the id
of the document that stands for it, bucketed and sorted by digest.  A new
delivery is reduced to one row per digest, anti-joined with the index (a
sort-merge join that reads the index's buckets without shuffling them), and
the digests that are new are appended.  Only digests and ids are shuffled,
never texts, and a text held by a third of all rows is one row per task after
the map-side aggregation.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bandscope.llm.frames import materialize
from bandscope.sinks.tables import scratch_path


def text_digest(text_col: str) -> Column:
    """SHA-256 of the text's UTF-8 bytes in lowercase hex; null counts as empty."""
    return F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)


def _append(rows: DataFrame, index: str, buckets: int, path: str | None) -> None:
    writer = rows.write.mode("append").format("parquet").bucketBy(buckets, "digest").sortBy("digest")
    (writer.option("path", path) if path else writer).saveAsTable(index)


def deduplicate(
    docs: DataFrame,
    index: str | None = None,
    *,
    delivery: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    buckets: int = 64,
) -> DataFrame:
    """Decide for every document whether it stays, and remember its text in ``index``.

    ``index`` names a table of the session's catalog; it is created when
    absent.  Without a name the documents meet an empty index of their own, so
    they are only compared with each other.  Returns one row per input row:
    ``doc_id``, ``keep_id`` (the document that stands for this text),
    ``group_size`` (rows of this delivery with this text), ``kept`` and
    ``text_sha256``.

    ``delivery`` names this set of documents.  Running a named delivery again
    gives the same decisions, also after a failure: what it brought is its own.

    * Of equal texts in one delivery the row with the largest id stays.  A text
      that an earlier delivery brought keeps the id it has in the index, and
      none of the new rows stays.
    * Null texts equal empty ones.  A null id loses against any other; rows
      that repeat both id and text all carry the same decision.
    * An empty table gives an empty result.  Other columns are not read.
    """
    spark: SparkSession = docs.sparkSession
    delivery = delivery or uuid.uuid4().hex
    path = None if index else scratch_path(spark, "text-digests")
    index = index or f"text_digests_{uuid.uuid4().hex}"
    digests = materialize(
        docs.select(F.col(id_col).alias("doc_id"), F.unhex(text_digest(text_col)).alias("digest")), "digests"
    )
    groups = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    entry = [F.col("digest"), F.col("keep_id"), F.lit(delivery).alias("delivery")]
    if not spark.catalog.tableExists(index):
        _append(groups.select(*entry).limit(0), index, buckets, path)
    fresh = groups.join(spark.table(index).hint("merge"), "digest", "left_anti")
    _append(fresh.select(*entry), index, buckets, path)
    standing = spark.table(index).select(
        "digest", F.col("keep_id").alias("standing_id"), (F.col("delivery") == delivery).alias("is_new")
    )
    decided = materialize(
        groups.join(standing.hint("merge"), "digest").select("digest", "standing_id", "is_new", "group_size"),
        "digest-groups",
    )
    if path:
        spark.sql(f"DROP TABLE {index}")
    return digests.join(decided, "digest").select(
        "doc_id",
        F.col("standing_id").alias("keep_id"),
        "group_size",
        (F.col("doc_id").eqNullSafe(F.col("standing_id")) & F.col("is_new")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each text left, all its columns as they were.

    Rows that repeat id and text leave one row; see :func:`deduplicate` for
    nulls and ties.
    """
    decisions = deduplicate(docs, id_col=id_col, text_col=text_col)
    kept = decisions.where("kept").select(
        F.col("doc_id").alias("_kept_id"), F.col("text_sha256").alias("_kept_digest")
    )
    return (
        docs.withColumn("_digest", text_digest(text_col))
        .join(
            kept,
            F.col(id_col).eqNullSafe(F.col("_kept_id")) & (F.col("_digest") == F.col("_kept_digest")),
            "left_semi",
        )
        .dropDuplicates([id_col, "_digest"])
        .drop("_digest")
    )
