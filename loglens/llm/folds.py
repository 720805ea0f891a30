"""Labelled training rows: which may be learned from, their texts, and bounded samples of texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document belongs to the part whose labels are kept for measuring."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == part, F.lit(False))


def known_labels(rows: DataFrame) -> DataFrame:
    """One label (the largest) of each id of ``rows`` (doc_id, label) that is not null."""
    return rows.where("doc_id is not null").groupBy(F.col("doc_id").alias("known_id")).agg(F.max("label").alias("label"))


def sample_texts(docs: DataFrame, rows: DataFrame, size: int) -> DataFrame:
    """(text, label) of at most ``size`` of ``rows`` (doc_id, label), chosen by a hash of the id.

    Only the chosen ids and labels are sent to the tasks that read the texts, so
    what is broadcast is bounded by ``size``. Rows with a null id are left out, an id
    that comes twice counts once, a null text is an empty one.
    """
    chosen = known_labels(rows).orderBy(F.xxhash64("known_id"), "known_id").limit(size)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("known_id")).select(
        F.coalesce("text", F.lit("")).alias("text"), "label")


def learnable(labels: DataFrame, label: str, parts: int, part: int) -> DataFrame:
    """(doc_id, label) of the rows with a label, outside the held-out part."""
    known = labels.where(F.col(label).isNotNull() & ~held_out(F.col("doc_id"), parts, part))
    return known.select("doc_id", F.col(label).cast("int").alias("label"))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, parts: int, part: int, size: int) -> DataFrame:
    """(text, label) of at most ``size`` documents with a label, outside the held-out part."""
    return sample_texts(docs, learnable(labels, label, parts, part), size)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, parts: int, part: int) -> DataFrame:
    """(text, label) of every different text with a label outside the held-out part; of copies the largest label holds.

    Copies are told by a short key and one document stands for all of them, so texts are moved once
    and a frequent one does not fill a task.
    """
    texts = docs.where(~held_out(F.col("doc_id"), parts, part)).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    keyed = texts.select("doc_id", F.md5("text").alias("key"))
    known = known_labels(learnable(labels, label, parts, part))
    chosen = keyed.join(known, F.col("doc_id") == F.col("known_id")).groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.max("label").alias("label"))
    # There can be as many chosen rows as texts, so they are never broadcast.
    found = texts.withColumn("key", F.md5("text")).join(chosen.hint("shuffle_hash"), ["doc_id", "key"])
    return found.distinct().select("text", "label")
