"""Entry points of (spark, data_dir) for the corpus operators over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.divergence import source_divergence
from loglens.llm.domain import domain_losses
from loglens.llm.filter_audit import audit_text_filters
from loglens.llm.folds import held_out
from loglens.llm.languages import fit_languages, language_column
from loglens.llm.leaks import benchmark_leaks
from loglens.llm.licenses import license_notices
from loglens.llm.mixing import mix, word_count
from loglens.llm.nearest import nearest, quantised
from loglens.llm.personal import personal_spans
from loglens.llm.quality import fit_quality, quality_column
from loglens.llm.simhash import near_duplicates
from loglens.llm.toxicity import fit_toxicity, toxicity_column
from loglens.session import checkpoint_root
from loglens.sources.tables import read_table


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document: 3-word shingles, at most 3 differing fingerprint bits."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, max_bits=3)


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item."""
    return benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")).drop("text_key")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; labels of a third of the ids are never learned from."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(docs, read_table(spark, data_dir, "labels"), parts=3, part=1)
    return docs.select("doc_id", held_out(F.col("doc_id"), 3, 1).alias("held_out"), quality_column(F.col("text"), model).alias(
        "score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; labels of a quarter of the ids are never learned from."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"), parts=4, part=2)
    return docs.select("doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), toxicity_column(F.col("text"), model).alias(
        "score")).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes of every document; sources weigh 5, 2, 1 in turn."""
    checkpoint_root(spark)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    docs = docs.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    mixed = mix(docs, weights=[5, 2, 1], ratio=1.5, most=2)
    return mixed.groupBy("row", "doc_id", "size", "source_size", "target").agg(
        F.sum("words").alias("taken"), F.sort_array(F.collect_list("shard")).alias("shards")).drop("row")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the basic spans, and all spans."""
    found = read_table(spark, data_dir, "documents").select("doc_id", personal_spans(F.col("text")).alias("spans"))
    basic = ["email", "ip", "card", "phone"]

    def listed(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))

    def count(kind):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, basic), F.sha2(listed(F.filter("spans", lambda s: s.kind.isin(basic))), 256).alias(
        "base_sha256"), listed(F.col("spans")).alias("spans"))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return license_notices(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one, by inner product of components in steps of 1/64."""
    vectors = quantised(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", 64)
    return nearest(vectors, vectors.where("id % 20 = 0"), 20)


def domain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss of every document under a model of good texts and one of all texts, and their difference."""
    docs = read_table(spark, data_dir, "documents")
    trusted = read_table(spark, data_dir, "labels").where("quality = 1").select("doc_id")
    return domain_losses(docs, trusted).withColumn("difference", F.col("target_loss") - F.col("background_loss"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five text filters removes at every place of every order, by language."""
    return audit_text_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main language of every document and its share; a third of the ids are never learned from."""
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", held_out(F.col("doc_id"), 3, 1).alias("held_out"), language_column(F.col("text"), fit_languages(docs)).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.shares")


def diverging_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much every two sources of a language differ in their words, and the words that mark each source."""
    return source_divergence(read_table(spark, data_dir, "documents"))
