"""From raw documents to training shards: filter, deduplicate, decontaminate, mask, mix.

Every stage works on all documents that the stage before it kept. Stages are written
as Parquet under ``spark.checkpoint.dir`` and read again, so a lost executor never
repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.leaks import without_leaks
from loglens.llm.mixing import in_shards, mix, word_count
from loglens.llm.personal import masked
from loglens.llm.simhash import one_of_each
from loglens.llm.toxicity import fit_toxicity, toxicity_column
from loglens.session import work_path
from loglens.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity stays under 0.3."""
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return docs.where(toxicity_column(docs.text, model) < 0.3)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return one_of_each(docs, shingle=3, max_bits=3)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    return without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data masked and the number of characters brought up to date."""
    return docs.withColumn("text", masked(docs.text)).withColumn("n_chars", F.length("text").cast("bigint"))


def mixed_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Shards with one and a half times the words of all documents, sources weighing 5, 2 and 1 in turn."""
    return in_shards(mix(docs.withColumn("size", word_count(docs.text)), weights=[5, 2, 1], ratio=1.5, most=2))


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_passages),
    ("personal data", without_personal_data),
    ("source mix", mixed_by_source),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
